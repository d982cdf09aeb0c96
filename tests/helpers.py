"""Comparing query results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9) if v != v.to_integral_value() else int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    """Rows as normalised tuples, sorted, so that two engines' results compare as multisets."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(left, right, label: str = "") -> None:
    a, b = normalise(left), normalise(right)
    assert len(a) == len(b), f"{label}: {len(a)} rows vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{label}: {len(bad)} differing rows, first: {bad[0]}"


def collect(df, drop=()) -> list[tuple]:
    """A Spark DataFrame's rows as tuples, without the ``drop`` columns."""
    cols = [c for c in df.columns if c not in drop]
    return [tuple(r) for r in df.select(*cols).collect()]
