"""Connector options and message encoding (the brokers themselves are not started here)."""

import datetime as dt
import json

from logweave.operators.topic import decode_messages, encode_messages
from logweave.sinks import kafka
from logweave.sources.kafka import kafka_source_options


def test_kafka_source_options():
    opts = kafka_source_options("broker:9092", "weblogs")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "weblogs", "startingOffsets": "earliest"}
    moment = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)
    timed = kafka_source_options("b:1", "weblogs", starting_timestamp=moment, max_offsets_per_trigger=1000,
                                 allow_data_loss=True)
    assert "startingOffsets" not in timed
    assert timed["startingTimestamp"] == str(int(moment.timestamp() * 1000))
    assert timed["maxOffsetsPerTrigger"] == "1000" and timed["failOnDataLoss"] == "false"


def test_encode_messages_lines_and_records(spark):
    df = spark.createDataFrame([(1, "a line", 200), (2, None, 404)], "id long, value string, status int")
    lines = encode_messages(df, "value").collect()
    assert [r.key for r in lines] == [None]
    assert json.loads(bytes(lines[0].value).decode()) == "a line\n"
    records = encode_messages(df, ["value", "status"]).collect()
    assert sorted(json.loads(bytes(r.value).decode()).get("status") for r in records) == [200, 404]
    envelope = encode_messages(df, "value").selectExpr("value", "'t' AS topic", "0 AS partition", "0L AS offset")
    assert [r.line for r in decode_messages(envelope).collect()] == ["a line"]


def test_publish_log_lines_leaves_null_lines_out(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(kafka, "publish_messages", lambda messages, servers, topic: sent.append((messages.collect(), servers, topic)))
    kafka.publish_log_lines(spark.createDataFrame([("a line",), (None,), ("",)], "value string"), "broker:9092", "weblogs")
    [(messages, servers, topic)] = sent
    assert (servers, topic) == ("broker:9092", "weblogs")
    assert [m.key for m in messages] == [None, None]
    assert sorted(json.loads(m.value) for m in messages) == ["\n", "a line\n"]
