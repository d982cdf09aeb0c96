"""Field extraction, completeness, conversion and rejection on hand-built lines."""

import pytest

from logweave.operators import clean as CL
from logweave.operators import parse as P

BASE = 'a.example.com - - [05/Mar/2024:10:15:30 -0400] "GET /x HTTP/1.0" 200 512'
CLEAN_BASE = ("a.example.com", "2024-03-05T10:15:30-0400", "GET", "/x", "HTTP/1.0", 200, 512)


def lines_df(spark, lines):
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")


def parsed(spark, line):
    return P.parse_logs(lines_df(spark, [line]), keep=("line_id",)).drop("line_id").first()


def cleaned(spark, line, lenient=False):
    rows = CL.clean_logs(lines_df(spark, [line]), keep=("line_id",), lenient=lenient).drop("line_id").collect()
    return tuple(rows[0]) if rows else None


def reasons(spark, line):
    row = CL.rejected_rows(lines_df(spark, [line]), keep=("line_id",)).first()
    return list(row["reasons"]) if row else []


def test_base_line(spark):
    assert cleaned(spark, BASE) == CLEAN_BASE


@pytest.mark.parametrize(
    "line, field, value",
    [
        (BASE.replace("a.example.com", "10.1.2.34"), "host", "10.1.2.34"),
        (BASE.replace("a.example.com", "localhost"), "host", ""),
        (BASE.replace("a.example.com", "::1"), "host", ""),
        (BASE.replace("a.example.com", "a.b"), "host", ""),
        (" " + BASE, "host", ""),
        (BASE.replace("-0400", "+0000"), "timestamp", ""),
        (BASE.replace('"GET /x HTTP/1.0"', '"GET /x"'), "protocol", ""),
        (BASE.replace('"GET /x HTTP/1.0"', '"GET /x y HTTP/1.0"'), "method", ""),
        (BASE.replace('"GET /x HTTP/1.0"', '"-"'), "endpoint", ""),
        (BASE.replace('"GET /x HTTP/1.0"', '"GET /x y"'), "protocol", "y"),
        (BASE.replace('"GET /x HTTP/1.0"', '"GET 404 HTTP/1.0"'), "status", "404"),
        (BASE.replace(" 512", " -"), "content_size", ""),
        (BASE + " ", "content_size", ""),
        (BASE + ' "-" "curl/8"', "content_size", ""),
        (BASE[: BASE.rindex(" ")], "content_size", "200"),
        (BASE[: BASE.rindex(" ")], "status", ""),
        (BASE + "\r", "content_size", "512"),
        (BASE + "\r\n", "content_size", "512"),
        (BASE.replace("/x", "/café?q=1&r='s'"), "endpoint", "/café?q=1&r='s'"),
    ],
)
def test_extraction_edge_cases(spark, line, field, value):
    assert parsed(spark, line)[field] == value


def test_empty_and_null_lines(spark):
    assert tuple(parsed(spark, "")) == ("",) * 7
    assert tuple(parsed(spark, None)) == (None,) * 7
    assert reasons(spark, None) == ["host", "timestamp", "method", "endpoint", "protocol", "status", "content_size"]


@pytest.mark.parametrize(
    "line, expected",
    [
        (BASE.replace("-0400", "-0000"), ("a.example.com", "2024-03-05T10:15:30+0000") + CLEAN_BASE[2:]),
        (BASE.replace("Mar", "mar"), CLEAN_BASE),
        (BASE.replace(" 512", " 0"), CLEAN_BASE[:6] + (0,)),
        (BASE.replace(" 512", " 0000512"), CLEAN_BASE),
        (BASE.replace(" 512", " 3000000000"), CLEAN_BASE[:6] + (3000000000,)),
        (BASE.replace("- - [", "- bob ["), CLEAN_BASE),
        (BASE.replace("GET", "get"), ("a.example.com", "2024-03-05T10:15:30-0400", "get") + CLEAN_BASE[3:]),
    ],
)
def test_clean_conversions(spark, line, expected):
    assert cleaned(spark, line) == expected


@pytest.mark.parametrize(
    "change, reason",
    [
        (("05/Mar", "31/Feb"), "timestamp"),
        (("05/Mar", "30/Feb"), "timestamp"),
        (("05/Mar", "32/Mar"), "timestamp"),
        (("05/Mar", "00/Mar"), "timestamp"),
        (("Mar", "Foo"), "timestamp"),
        (("10:15:30", "24:15:30"), "timestamp"),
        (("10:15:30", "10:60:30"), "timestamp"),
        (("10:15:30", "10:15:60"), "timestamp"),
        ((" 512", " 123456789012345678901"), "content_size"),
    ],
)
def test_unconvertible_lines_are_rejected(spark, change, reason):
    line = BASE.replace(*change)
    assert cleaned(spark, line) is None
    assert reasons(spark, line) == [reason]


def test_leap_day(spark):
    assert cleaned(spark, BASE.replace("05/Mar/2024", "29/Feb/2024"))[1] == "2024-02-29T10:15:30-0400"
    assert cleaned(spark, BASE.replace("05/Mar/2024", "29/Feb/2023")) is None


def test_identical_lines_stay_separate(spark):
    df = CL.clean_logs(lines_df(spark, [BASE, BASE]), keep=("line_id",))
    assert sorted(r.line_id for r in df.collect()) == [0, 1]


def test_reasons_in_field_order(spark):
    line = 'localhost - - [05/Mar/2024:10:15:30 +0100] "GET /x" 200 -'
    assert reasons(spark, line) == ["host", "timestamp", "protocol", "content_size"]


def test_clean_and_rejected_partition_the_input(spark):
    lines = [BASE, "", None, BASE.replace("Mar", "Foo"), BASE + " ", "junk", BASE]
    df = lines_df(spark, lines)
    cls = CL.classify_lines(df, keep=("line_id",))
    clean_ids = {r.line_id for r in CL.clean_part(cls, keep=("line_id",)).collect()}
    rejected_ids = {r.line_id for r in CL.rejected_part(cls, keep=("line_id",)).collect()}
    assert clean_ids == {0, 6}
    assert clean_ids | rejected_ids == set(range(len(lines)))
    assert not clean_ids & rejected_ids


@pytest.mark.parametrize(
    "line, expected",
    [
        (BASE.replace("a.example.com", "localhost"), ("localhost",) + CLEAN_BASE[1:]),
        (BASE.replace("-0400", "+0100"), ("a.example.com", "2024-03-05T10:15:30+0100") + CLEAN_BASE[2:]),
        (BASE.replace('"GET /x HTTP/1.0"', '"GET /x"'), CLEAN_BASE[:4] + ("-", 200, 512)),
        (BASE.replace(" 512", " -"), CLEAN_BASE[:6] + (0,)),
        (BASE, CLEAN_BASE),
    ],
)
def test_lenient(spark, line, expected):
    assert cleaned(spark, line, lenient=True) == expected


def test_lenient_keeps_other_rejections(spark):
    assert cleaned(spark, " " + BASE, lenient=True) is None
    assert cleaned(spark, BASE.replace("05/Mar", "31/Feb"), lenient=True) is None


@pytest.mark.parametrize(
    "line, expected",
    [
        (BASE, True),
        (BASE.replace('"GET /x HTTP/1.0"', '"GET /x"'), True),
        (BASE.replace("- - [", "- bob ["), False),
        (BASE + ' "-" "curl/8"', False),
        (BASE.replace("-0400", "+0100"), False),
        (BASE + "\n", True),
        ("", False),
        (None, None),
    ],
)
def test_well_formed(spark, line, expected):
    row = P.flag_well_formed(lines_df(spark, [line]), keep=("line_id",)).first()
    assert row.well_formed == expected


def _python_fields(line):
    """The seven fields by Python's own regex engine (ASCII classes), as an independent check."""
    import re

    if line is None:
        return (None,) * 7
    for end in ("\r\n", "\n", "\r"):
        if line.endswith(end):
            line = line[: -len(end)]
            break
    from logweave.functions import extract as X

    def first(pattern, i=1):
        m = re.search(pattern.replace(r"\z", r"\Z"), line, re.ASCII)
        return m.group(i) if m else ""

    return (first(X.HOST_PATTERN), first(X.TIMESTAMP_PATTERN), first(X.REQUEST_PATTERN, 1),
            first(X.REQUEST_PATTERN, 2), first(X.REQUEST_PATTERN, 3), first(X.STATUS_PATTERN),
            first(X.CONTENT_SIZE_PATTERN))


def test_fields_match_python_regex_on_every_line(spark, data_dir):
    import pyarrow.parquet as pq

    for folder in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        path = f"{folder}/access_lines.parquet"
        want = {r["line_id"]: _python_fields(r["value"])
                for r in pq.read_table(path, columns=["line_id", "value"]).to_pylist()}
        got = {r[0]: tuple(r[1:]) for r in P.parse_logs(spark.read.parquet(path), keep=("line_id",)).collect()}
        assert got == want


def _python_clean(line):
    """The clean record by Python's datetime parsing and formatting, or None when rejected."""
    import datetime as dt

    fields = _python_fields(line)
    if any(x is None or x == "" for x in fields):
        return None
    host, ts, method, endpoint, protocol, status, size = fields
    try:
        moment = dt.datetime.strptime(ts, "%d/%b/%Y:%H:%M:%S %z")
    except ValueError:
        return None
    if int(size) > 2**63 - 1:
        return None
    return (host, moment.strftime("%Y-%m-%dT%H:%M:%S%z"), method, endpoint, protocol, int(status), int(size),
            int(moment.timestamp()), moment.date().isoformat())


def test_clean_records_match_python_datetime_on_every_line(spark, data_dir):
    import pyarrow.parquet as pq

    for folder in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        path = f"{folder}/access_lines.parquet"
        want = {}
        for r in pq.read_table(path, columns=["line_id", "value"]).to_pylist():
            record = _python_clean(r["value"])
            if record:
                want[r["line_id"]] = record
        df = CL.clean_logs(spark.read.parquet(path), keep=("line_id",), with_time=True).selectExpr(
            "line_id", "host", "timestamp", "method", "endpoint", "protocol", "status", "content_size",
            "unix_seconds(event_time)", "CAST(log_date AS STRING)")
        assert {r[0]: tuple(r[1:]) for r in df.collect()} == want


def _python_lenient(line):
    """The lenient clean record by Python's re and datetime, or None when rejected."""
    import datetime as dt
    import re

    if line is None:
        return None
    for end in ("\r\n", "\n", "\r"):
        if line.endswith(end):
            line = line[: -len(end)]
            break
    from logweave.functions import extract as X

    def first(pattern, i=1):
        m = re.search(pattern.replace(r"\z", r"\Z"), line, re.ASCII)
        return m.group(i) if m else ""

    host, ts = first(X.LENIENT_HOST_PATTERN), first(X.TIMESTAMP_PATTERN) or first(X.LENIENT_TIMESTAMP_PATTERN)
    method, endpoint, protocol = (first(X.REQUEST_PATTERN, i) for i in (1, 2, 3))
    status, size = first(X.STATUS_PATTERN), first(X.CONTENT_SIZE_PATTERN)
    if protocol == "" and method != "":
        protocol = "-"
    tokens = [t for t in re.split(r"[ \t\n\r\f\v]+", line) if t]
    if size == "" and tokens and tokens[-1] == "-":
        size = "0"
    if "" in (host, ts, method, endpoint, protocol, status, size):
        return None
    try:
        moment = dt.datetime.strptime(ts, "%d/%b/%Y:%H:%M:%S %z")
    except ValueError:
        return None
    if int(size) > 2**63 - 1:
        return None
    return (host, moment.strftime("%Y-%m-%dT%H:%M:%S%z"), method, endpoint, protocol, int(status), int(size))


def test_lenient_records_match_python_on_every_line(spark, data_dir):
    import pyarrow.parquet as pq

    for folder in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        path = f"{folder}/access_lines.parquet"
        want = {}
        for r in pq.read_table(path, columns=["line_id", "value"]).to_pylist():
            record = _python_lenient(r["value"])
            if record:
                want[r["line_id"]] = record
        got = {r[0]: tuple(r[1:]) for r in CL.clean_logs(spark.read.parquet(path), keep=("line_id",), lenient=True).collect()}
        assert got == want
