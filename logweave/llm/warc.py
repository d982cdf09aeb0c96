"""A content-addressed WARC archive.

Crawled pages become WARC records. The archive stores each distinct payload
once, under its SHA-256 digest, and the exact header of every record apart from
it; joins bring the two together again, and the digest is verified on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.stage import scratch_folder

#: Payloads of fewer bytes are never replaced by a revisit record.
LEAST_BYTES = 1000
RECORD_ID = "urn:page:"


def write_archive(pages: DataFrame, path: str, crawled_at: str = "1970-01-01T00:00:00Z") -> None:
    """Archive pages (page_id, url, html) under ``path`` as the tables ``headers`` and ``payloads``.

    Of the pages with equal payloads of at least ``LEAST_BYTES`` bytes, the one
    with the largest page_id is a response record and the others revisit it.
    Smaller ones are all responses. A null html is an empty payload, a null url
    gives a record without target, and a page without id a response without
    record id. Repeated rows are records of their own. ``crawled_at`` is the
    records' date.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    facts = pages.select(
        "page_id", "url", F.sha2(payload, 256).alias("address"), F.sha1(payload).alias("digest"), F.length(payload).alias("n_bytes")
    )
    first = facts.groupBy("address").agg(F.max("page_id").alias("stored"))
    records = facts.join(first, "address")
    revisit = (F.col("n_bytes") >= LEAST_BYTES) & (F.col("page_id") != F.col("stored"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_ID}"), F.col("page_id"), F.lit(">")),
        F.lit(f"WARC-Date: {crawled_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), F.col("stored"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("n_bytes"))),
    ]
    header = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))
    records.select("address", header.cast("binary").alias("header")).write.parquet(f"{path}/headers")
    payloads = pages.select(F.sha2(payload, 256).alias("address"), payload.alias("payload")).dropDuplicates(["address"])
    payloads.write.option("compression", "zstd").parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, one row each.

    ``record`` is the original record's bytes (a revisit has no body), and
    ``payload`` what the page held. A payload that doesn't match its address
    fails the read. Columns that a query doesn't ask for aren't built.
    """
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), "address"))
    verified = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(damaged.cast("binary"))
    payloads = spark.read.parquet(f"{path}/payloads").withColumn("payload", verified)
    payloads = payloads.select("address", "payload", F.length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    headers = spark.read.parquet(f"{path}/headers").withColumn("text", F.decode("header", "UTF-8"))

    def page_in(field: str) -> Column:
        number = F.regexp_extract("text", rf"\r\n{field}: <{RECORD_ID}(-?\d+)>", 1)
        return F.when(number != "", number).cast("bigint")

    kind = F.regexp_extract("text", r"\r\nWARC-Type: (\w+)", 1)
    body = F.when(kind == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    return headers.join(payloads, "address").select(
        page_in("WARC-Record-ID").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        kind.alias("record_type"),
        page_in("WARC-Refers-To").alias("refers_to"),
        "payload",
        F.concat("header", body, F.lit("\r\n\r\n").cast("binary")).alias("record"),
    )


def archived_pages(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Archive every crawled page (by default in a folder that lasts as long as the session), and read the records back.

    ``record_sha256`` is the digest of the whole record as it was rebuilt.
    """
    path = path or f"{scratch_folder(spark)}/archive"
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archive(spark, path).withColumn("record_sha256", F.sha2("record", 256)).drop("payload", "record")
