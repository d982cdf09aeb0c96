"""Derived request attributes: client domain, file type, size bucket, status class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# A numeric IPv4-style host: four dot-separated groups of 1-3 ASCII digits.
IPV4_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only; other characters are left as they are."""
    return F.translate(_col(c), _UPPER, _LOWER)


def host_domain(host: Column | str) -> Column:
    """``'ip'`` for a numeric address, else the lower-cased part after the last dot."""
    host = _col(host)
    return F.when(host.rlike(IPV4_PATTERN), F.lit("ip")).otherwise(ascii_lower(F.substring_index(host, ".", -1)))


def request_path(endpoint: Column | str) -> Column:
    """The endpoint up to its first ``?`` (exclusive)."""
    return F.substring_index(_col(endpoint), "?", 1)


def file_extension(endpoint: Column | str) -> Column:
    """Lower-cased text after the last ``.`` of the path's last segment, or ``''``."""
    segment = F.substring_index(request_path(endpoint), "/", -1)
    return F.when(F.instr(segment, ".") > 0, ascii_lower(F.substring_index(segment, ".", -1))).otherwise(F.lit(""))


def size_bucket(size: Column | str) -> Column:
    """0 for an empty body, else k with 2^(k-1) <= size < 2^k (the bit length)."""
    size = _col(size)
    return F.when(size == 0, F.lit(0)).otherwise(F.length(F.bin(size))).cast("int")


def status_class(status: Column | str) -> Column:
    """``'s1xx'`` ... ``'s5xx'`` for 100-599, ``'other'`` for anything else."""
    status = _col(status)
    return (
        F.when(status.between(100, 599), F.concat(F.lit("s"), (status / 100).cast("int").cast("string"), F.lit("xx")))
        .otherwise(F.lit("other"))
    )


def iso_weekday(date: Column | str) -> Column:
    """ISO day of week: 1 = Monday ... 7 = Sunday."""
    return (F.weekday(_col(date)) + 1).cast("int")


def written_hour(iso_ts: Column | str) -> Column:
    """Hour of the wall clock written in the line, from the ISO timestamp text."""
    return F.substring(_col(iso_ts), 12, 2).cast("int")
