"""Conversions of extracted text: time, status and size.

The bracketed time ``dd/Mon/yyyy:HH:mm:ss ±hhmm`` is taken apart by position
(the extraction pattern fixes every position), validated as a calendar date and
clock time, and rebuilt. Nothing depends on the session time zone: the ISO
text keeps the written wall clock and offset, the instant is computed from
epoch arithmetic, and the date is the one written in the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations in calendar order, matched case-insensitively.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_number(ts: Column) -> Column:
    """The written month as two digits; NULL when there is no such month."""
    numbers = F.create_map(*[F.lit(text) for n, name in enumerate(MONTHS, 1) for text in (name, f"{n:02}")])
    return F.try_element_at(numbers, F.lower(F.substring(ts, 4, 3)))


def wall_clock(ts: Column | str) -> Column:
    """The written date and clock time, without offset; NULL when there is no such time (30 Feb, hour 24, second 60).

    One cast checks all parts. Conditions on each part, repeated in every
    column made from a time, grow beyond what Java compiles.
    """
    ts = _col(ts)
    year = F.substring(ts, 8, 4)
    text = F.concat(year, F.lit("-"), month_number(ts), F.lit("-"), F.substring(ts, 1, 2), F.lit(" "), F.substring(ts, 13, 8))
    return F.when(year != "0000", text.try_cast("timestamp_ntz"))


def is_valid_time(ts: Column | str) -> Column:
    """True when the text names a real date and clock time (no 30 Feb, hour 24, second 60)."""
    return wall_clock(ts).isNotNull()


def log_date(ts: Column | str, clock: Column | None = None) -> Column:
    """Calendar date as written in the line (in the line's own offset).

    Here and below ``clock`` is the :func:`wall_clock` of the text, for rows that already have it.
    """
    return (wall_clock(ts) if clock is None else clock).cast("date")


def event_time(ts: Column | str, clock: Column | None = None) -> Column:
    """The instant the written wall clock denotes under its written offset."""
    clock = wall_clock(ts) if clock is None else clock
    # -0430 is read as -430.
    offset = F.substring(_col(ts), 22, 5).try_cast("int")
    offset_minutes = offset % 100
    offset_seconds = (offset - offset_minutes) * 36 + offset_minutes * 60
    local_seconds = F.unix_date(clock.cast("date")).cast("bigint") * 86400 + F.hour(clock) * 3600 + F.minute(clock) * 60 + F.second(clock)
    return F.timestamp_seconds(local_seconds - offset_seconds)


def iso_timestamp(ts: Column | str, clock: Column | None = None) -> Column:
    """``05/Mar/2024:10:15:30 -0400`` -> ``2024-03-05T10:15:30-0400``.

    Keeps the written wall clock and offset; ``-0000`` becomes ``+0000``.
    NULL when the text is not a real date and time.
    """
    ts = _col(ts)
    offset = F.substring(ts, 23, 4)
    sign = F.when(offset == "0000", F.lit("+")).otherwise(F.substring(ts, 22, 1))
    return F.concat(F.translate((wall_clock(ts) if clock is None else clock).cast("string"), " ", "T"), sign, offset)


def status_code(text: Column | str) -> Column:
    """Status text -> INT; NULL when it is not a number."""
    return _col(text).try_cast("int")


def content_bytes(text: Column | str) -> Column:
    """Size text -> BIGINT, leading zeros ignored; NULL beyond BIGINT."""
    return _col(text).try_cast("bigint")
