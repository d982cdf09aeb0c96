"""Schemas and column names shared by the whole library."""

from pyspark.sql import types as T

# The seven request fields, in output order.
FIELDS = ("host", "timestamp", "method", "endpoint", "protocol", "status", "content_size")

RAW_LINES = T.StructType([T.StructField("value", T.StringType())])

ACCESS_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType()),
    ]
)

TOPIC_ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

PARSED = T.StructType([T.StructField(f, T.StringType()) for f in FIELDS])

CLEAN = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_size", T.LongType()),
    ]
)

CHAT_MESSAGE = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("recipient_id", T.IntegerType()),
        T.StructField("message", T.StringType()),
    ]
)

OFFSET_COMMITS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("planned_at", T.TimestampType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

FILE_LOG = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("seen_at", T.TimestampType()),
    ]
)
