"""Combined Log Format: a referer and a user agent in quotes after the common fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.extract import strip_line_end
from logweave.operators.clean import clean_logs

# A quoted text read backwards, after its closing quote: a quote in it has an
# odd number of backslashes before it, the quotes at its ends have not. Read
# this way there is one way to match, so that the time is linear in the line.
_ESCAPED = r"(?=(?:\\\\)*+\\(?!\\))"
_TEXT = r'"(?!(?:\\\\)*+\\(?!\\))((?:[^"]++|"' + _ESCAPED + r')*+)"'
REVERSED_TAIL = rf"\A{_TEXT} {_TEXT} (?=[0-9])"
# A backslash takes the next character with it, but no line end.
QUOTED_TEXT = r'\A(?:[^"\\]++|\\.)*+\z'


def split_combined(lines: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Lines as ``keep``, ``rest``, ``referer`` and ``user_agent``.

    A combined line ends in a digit, then two quoted texts, each after one
    space; ``rest`` is the line without these. Any other line is its own rest,
    with NULL in both.
    """
    line = strip_line_end(col)
    backwards = F.when(line.endswith('"'), F.reverse(line))
    found = lines.select(*keep, F.col(col).alias("rest"), line.alias("_line"), *[
        F.reverse(F.regexp_extract(backwards, REVERSED_TAIL, group)).alias(name) for group, name in ((2, "referer"), (1, "user_agent"))
    ], backwards.rlike(REVERSED_TAIL).alias("_tail"))
    combined = F.col("_tail") & F.col("referer").rlike(QUOTED_TEXT) & F.col("user_agent").rlike(QUOTED_TEXT)
    common = F.left("_line", F.length("_line") - F.length("referer") - F.length("user_agent") - F.length(F.lit(' "" ""')))
    return found.select(
        *keep, F.when(combined, common).otherwise(F.col("rest")).alias("rest"),
        F.when(combined, F.col("referer")).alias("referer"), F.when(combined, F.col("user_agent")).alias("user_agent"),
    )


def clean_combined(lines: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Clean records of lines in either format, followed by ``referer`` and ``user_agent`` (NULL for common lines)."""
    extra = ("referer", "user_agent")
    clean = clean_logs(split_combined(lines, col, keep), col="rest", keep=(*keep, *extra))
    return clean.select(*[name for name in clean.columns if name not in extra], *extra)
