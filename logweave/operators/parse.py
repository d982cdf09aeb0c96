"""Raw lines -> seven text fields.

The line terminator is removed once in a projection; the extraction is then
one set of regular-expression searches wrapped in a one-row ``inline``, so
that Catalyst keeps it as a single evaluation point: filters on the fields
(completeness, conversion checks) are evaluated on the extracted values
instead of being pushed below the projection, which would run every regular
expression twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import extract as X
from logweave.schema import FIELDS


def _field_columns(line: Column, stripped: Column, lenient: bool) -> list[Column]:
    method, endpoint, protocol = X.extract_request(line)
    host = X.extract_host(line, lenient)
    timestamp = X.extract_timestamp(line, lenient)
    status = X.extract_status(line)
    size = X.extract_content_size(line, stripped)
    if lenient:
        protocol = F.when((protocol == "") & (method != ""), F.lit("-")).otherwise(protocol)
        size = F.when((size == "") & X.ends_with_dash(line), F.lit("0")).otherwise(size)
    cols = [host, timestamp, method, endpoint, protocol, status, size]
    return [c.alias(name) for c, name in zip(cols, FIELDS)]


def parse_logs(
    raw: DataFrame,
    col: str = "value",
    keep: Sequence[str] = (),
    lenient: bool = False,
    raw_alias: str | None = None,
) -> DataFrame:
    """Split each line into host, timestamp, method, endpoint, protocol, status, content_size.

    One output row per input row, in any order; ``keep`` columns (ids) are
    carried through. All seven fields are strings: ``''`` where the field is
    missing, NULL when the line is NULL. One final line terminator is ignored.
    With ``lenient`` a dotless host, a positive offset, a missing protocol
    (``'-'``) and a dash size (``'0'``) are accepted. ``raw_alias`` appends the
    stored line under that name.
    """
    stripped = raw.select(*keep, X.strip_line_end(col).alias("_line"), X.had_line_end(col).alias("_stripped"), *([F.col(col).alias(raw_alias)] if raw_alias else []))
    fields = _field_columns(F.col("_line"), F.col("_stripped"), lenient)
    return stripped.select(*keep, F.inline(F.array(F.struct(*fields))), *([raw_alias] if raw_alias else []))


def parse_with_raw(raw: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """The seven fields plus the original line as the last column ``raw``."""
    return parse_logs(raw, col=col, keep=keep, raw_alias="raw")


def flag_well_formed(raw: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``well_formed``: the whole line is Common Log Format."""
    return raw.select(*keep, X.is_well_formed(X.strip_line_end(F.col(col))).alias("well_formed"))
