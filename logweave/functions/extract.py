"""Field extraction from Common Log Format lines.

Each field is an independent regular-expression search over the whole line
(leftmost match, capture group 1); no match gives ``''`` and a NULL line gives
NULL. ``\\d``, ``\\w`` and ``\\s`` are ASCII-only in Spark's (Java) regex
engine, as the format requires. All extraction stays inside Spark's generated
code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extraction patterns of the log format (group 1 is the field).
HOST_PATTERN = r"^(\S+\.[\S+\.]+\S+)"
TIMESTAMP_PATTERN = r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} -\d{4})]"
REQUEST_PATTERN = r'"(\S+)\s(\S+)\s*(\S*)"'
# The same match in linear time. Every quote inside one blank-free run leads
# to the same outcome, so only the first quote of each run is tried; the
# method then takes the rest of that run. The endpoint is either the whole
# next run, when the run after it holds a quote (the protocol is that run up
# to its last quote), or the next run up to its own last quote, with an empty
# protocol. As written above, a line with a long run of quotes or a truncated
# request with a long path costs time quadratic in its length.
REQUEST_RUNS = r'(?:^|\s)[^\s"]*+"(\S++)\s(?:(\S++)\s++(\S*)|(\S+))"'
# Lines up to this length use REQUEST_PATTERN, which Java scans fastest on
# ordinary lines (its worst case at this length is a few milliseconds);
# longer lines use REQUEST_RUNS. Both give the same groups.
REQUEST_RUNS_FROM = 4096
STATUS_PATTERN = r"\s(\d{3})\s"
CONTENT_SIZE_PATTERN = r"(\d+)\z"
# The same match written so that the engine backtracks once from the end of
# the line instead of retrying every digit run from every start position
# (the unanchored form costs several times more per line).
CONTENT_SIZE_ANCHORED = r"(?s)^(?:.*\D)?(\d+)\z"

# Lenient variants: any leading token as host, an offset of either sign.
LENIENT_HOST_PATTERN = r"^(\S+)"
LENIENT_TIMESTAMP_PATTERN = r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})]"
# A line whose last blank-separated token is a dash (no body sent).
DASH_SIZE_PATTERN = r"(^|\s)-\s*$"

# Any written offset, used to report the mix of offsets.
UTC_OFFSET_PATTERN = r"\[\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} ([+-]\d{4})]"

# One final line terminator (\r\n, \r or \n) at the very end of the text.
FINAL_TERMINATOR = r"(?:\r\n|\r|\n)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_end(line: Column | str) -> Column:
    """The line without one final line terminator; NULL stays NULL.

    The regular expression only runs on lines that end in ``\r`` or ``\n``.
    """
    line = _col(line)
    ends = line.endswith("\n") | line.endswith("\r")
    return F.when(ends, F.regexp_replace(line, FINAL_TERMINATOR, "")).otherwise(line)


def extract_host(line: Column | str, lenient: bool = False) -> Column:
    """Client host: the leading token, which must hold a dot unless lenient."""
    return F.regexp_extract(_col(line), LENIENT_HOST_PATTERN if lenient else HOST_PATTERN, 1)


def extract_timestamp(line: Column | str, lenient: bool = False) -> Column:
    """Bracketed time text ``dd/Mon/yyyy:HH:mm:ss -hhmm``.

    If lenient, a time with an offset of either sign when the line has none
    with a negative one.
    """
    strict = F.regexp_extract(_col(line), TIMESTAMP_PATTERN, 1)
    if not lenient:
        return strict
    return F.when(strict == "", F.regexp_extract(_col(line), LENIENT_TIMESTAMP_PATTERN, 1)).otherwise(strict)


def extract_request(line: Column | str) -> tuple[Column, Column, Column]:
    """Method, endpoint and protocol: groups 1-3 of ``REQUEST_PATTERN``."""
    line = _col(line)

    def runs(i: int) -> Column:
        return F.regexp_extract(line, REQUEST_RUNS, i)

    # Groups 2 and 4 of REQUEST_RUNS never both take part in a match.
    linear = (runs(1), F.concat(runs(2), runs(4)), runs(3))
    stated = tuple(F.regexp_extract(line, REQUEST_PATTERN, i) for i in (1, 2, 3))
    short = F.length(line) <= REQUEST_RUNS_FROM
    return tuple(F.when(short, a).otherwise(b) for a, b in zip(stated, linear))


def extract_status(line: Column | str) -> Column:
    """The first three-digit run with a blank on both sides."""
    return F.regexp_extract(_col(line), STATUS_PATTERN, 1)


def had_line_end(line: Column | str) -> Column:
    """Whether :func:`strip_line_end` removes something."""
    return _col(line).endswith("\n") | _col(line).endswith("\r")


def extract_content_size(line: Column | str, stripped: Column | None = None) -> Column:
    """The digits that end the line (the match of ``CONTENT_SIZE_PATTERN``).

    Where no line end was ``stripped``, one of the three Unicode line ends may follow them.
    """
    line = _col(line)
    if stripped is not None:
        open_end = ~stripped & (line.endswith("\u0085") | line.endswith("\u2028") | line.endswith("\u2029"))
        line = F.when(open_end, F.left(line, F.length(line) - 1)).otherwise(line)
    return F.regexp_extract(line, CONTENT_SIZE_ANCHORED, 1)


def extract_utc_offset(line: Column | str) -> Column:
    """The written offset of the bracketed time (any sign), NULL if absent."""
    found = F.regexp_extract(_col(line), UTC_OFFSET_PATTERN, 1)
    return F.when(found != "", found)


def ends_with_dash(line: Column | str) -> Column:
    """True when the last token of the line is ``-``."""
    return _col(line).rlike(DASH_SIZE_PATTERN)


# Whole-line Common Log Format check: fields in order, one blank apart, with
# '-' for ident and user. Built from the same pieces as the extraction.
_WELL_FORMED_REST = (
    r"\s-\s-\s\[\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} -\d{4}]\s"
    r'"\S+\s\S+\s*\S*"\s\d{3}\s\d+\z'
)
WELL_FORMED_PATTERN = r"^\S+\.[\S+\.]+\S+" + _WELL_FORMED_REST
# The same check with the host written deterministically. The host part can
# only end where the first token ends, so it means: the first token has a dot
# with at least one character before it and two after. Written this way the
# engine cannot retry every split of a long first token when the rest of the
# line does not match (the literal form is many times slower on such lines).
WELL_FORMED_DETERMINISTIC = r"^\S[^\s.]*+(?:\.(?!\S\S)[^\s.]*+)*+\.\S{2}\S*+" + _WELL_FORMED_REST


def is_well_formed(line: Column | str) -> Column:
    """True when the whole line matches ``WELL_FORMED_PATTERN``; NULL for NULL."""
    return _col(line).rlike(WELL_FORMED_DETERMINISTIC)
