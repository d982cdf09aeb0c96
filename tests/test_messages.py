"""Payload decoding, kinds and encoding round trips."""

import json

from pyspark.sql import functions as F

from logweave.functions import messages as M
from logweave.operators import topic as TP

# Made-up payloads for the test: log lines as JSON strings, chat objects and junk.
PAYLOADS = [
    json.dumps("a.b.c - - [05/Mar/2024:10:15:30 -0400] \"GET /x HTTP/1.0\" 200 5\n").encode(),
    json.dumps("a.b.c - - [05/Mar/2024:10:15:30 -0400] \"GET /it's HTTP/1.0\" 200 5\r\n").encode(),
    json.dumps("café 😀 line").encode(),
    b'  "padded"  ',
    b'{"user_id": 1, "recipient_id": 2, "message": "abcdefghijklmnopqrstuvwxyzABCDEF"}',
    b'{"user_id": "12", "recipient_id": 3}',
    b'{"User_id": 5, "message": 7}',
    b"{}",
    b"42",
    b"null",
    b"[1, 2]",
    b'{"user_id": 1, "recip',
    b"plain unquoted line",
    b'"a" "b"',
    b"\xff\xfe\x00",
    None,
]


def envelope(spark, payloads):
    rows = [(p, "weblogs", 0, i) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")


def test_decode_lines(spark):
    got = {r.offset: r.line for r in TP.decode_messages(envelope(spark, PAYLOADS)).collect()}
    assert got[0] == 'a.b.c - - [05/Mar/2024:10:15:30 -0400] "GET /x HTTP/1.0" 200 5'
    assert got[1].endswith("200 5") and "it's" in got[1]
    assert got[2] == "café 😀 line"
    assert got[3] == "padded"
    assert all(got[i] is None for i in range(4, len(PAYLOADS)))


def test_payload_kinds(spark):
    got = [r.k for r in envelope(spark, PAYLOADS).select(M.payload_kind("value").alias("k")).orderBy("offset").collect()]
    assert got == ["log_line"] * 4 + ["chat_message"] * 4 + ["other_json"] * 3 + ["not_json"] * 4 + ["null"]


def test_chat_fields_are_typed(spark):
    got = {r.offset: (r.user_id, r.recipient_id, r.message) for r in TP.decode_chat(envelope(spark, PAYLOADS)).collect()}
    assert got == {
        4: (1, 2, "abcdefghijklmnopqrstuvwxyzABCDEF"),
        5: (None, 3, None),
        6: (None, None, None),
        7: (None, None, None),
    }


def test_encode_decode_round_trip(spark):
    # Made-up lines with quotes, backslashes, apostrophes and non-ASCII text.
    lines = ['x "q" \\ y', "it's", "naïve — 日本 😀", "", "tab\there"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "offset long, value string")
    enc = df.select("offset", M.encode_line("value").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"))
    back = {r.offset: r.line for r in TP.decode_messages(enc).collect()}
    assert back == dict(enumerate(lines))
    raw = {r.offset: json.loads(bytes(r.value).decode()) for r in enc.collect()}
    assert raw == {i: v + "\n" for i, v in enumerate(lines)}


def test_record_encoding(spark):
    df = spark.createDataFrame([("h.x", "2024-03-05T10:15:30-0400", "GET", "/é", "HTTP/1.0", 200, 5)],
                               "host string, timestamp string, method string, endpoint string, protocol string, status int, content_size long")
    value = df.select(M.encode_record(*df.columns).alias("v")).first().v
    assert json.loads(bytes(value).decode()) == {"host": "h.x", "timestamp": "2024-03-05T10:15:30-0400", "method": "GET",
                                                 "endpoint": "/é", "protocol": "HTTP/1.0", "status": 200, "content_size": 5}


def test_documents_and_rejects_cover_every_message(spark):
    env = envelope(spark, PAYLOADS)
    docs = {r.doc_id for r in TP.topic_documents(env).collect()}
    rejected = {r.offset: r.reason for r in TP.rejected_messages(env).collect()}
    assert docs == {"weblogs/0/0", "weblogs/0/1"}
    assert set(rejected) == set(range(2, len(PAYLOADS)))
    assert rejected[2] == "incomplete" and rejected[4] == "not_a_line" and rejected[8] == "not_a_line"
    assert rejected[12] == "not_json" and rejected[14] == "not_json" and rejected[15] == "null"


def _python_kind(value):
    """Kind and decoded line by Python's strict JSON parser (NaN and Infinity refused)."""
    if value is None:
        return "null", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_json", None

    def refuse(constant):
        raise ValueError(constant)

    try:
        obj = json.loads(text, parse_constant=refuse)
    except ValueError:
        return "not_json", None
    if isinstance(obj, str):
        for end in ("\r\n", "\n", "\r"):
            if obj.endswith(end):
                obj = obj[: -len(end)]
                break
        return "log_line", obj
    return ("chat_message" if isinstance(obj, dict) else "other_json"), None


def test_kinds_and_lines_match_python_json(spark, data_dir):
    import pyarrow.parquet as pq

    for folder in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        path = f"{folder}/topic_messages.parquet"
        rows = pq.read_table(path, columns=["partition", "offset", "value"]).to_pylist()
        want = {(r["partition"], r["offset"]): _python_kind(r["value"]) for r in rows}
        got = {
            (r.partition, r.offset): (r.kind, r.line)
            for r in spark.read.parquet(path)
            .select("partition", "offset", M.payload_kind("value").alias("kind"), M.decode_line("value").alias("line"))
            .collect()
        }
        assert got == want
