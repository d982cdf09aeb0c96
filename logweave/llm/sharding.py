"""Shards of bounded size by extendible hashing.

Everything here is DataFrame operations. Rows have a hash address. The directory
starts as one bucket; a bucket over the byte limit is split on the next bit of
the address, and only that one, until every bucket fits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.stage import materialize, scratch_folder

#: Bits of the address that come from the key; rows that share a key part by the others.
KEY_BITS, BITS = 40, 62
#: Bits looked at beyond those needed if all rows were of one size, and in each later turn.
MORE_BITS = 5
#: Rows of a directory, of about 40 bytes each, that are sent to every task; a larger one is joined by a shuffle.
SENT_CELLS = 1_000_000


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of the address."""
    return F.shiftright("address", BITS - bits)


def assign_shards(docs: DataFrame, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``n_bytes`` of text and their ``shard``, which holds ``shard_bytes``, at most ``limit``.

    ``shard`` is the hash prefix in bits, ``all`` if there is one shard. A row
    that alone exceeds the limit can't fit and has a shard of its own, named
    after its number; so have rows that share a whole address but not a shard.
    Null texts count as empty. Repeated and null keys are no problem. Columns
    of ``docs`` that are named like the three new ones are left out.
    """
    spark, new = docs.sparkSession, ("n_bytes", "shard", "shard_bytes")
    kept = [F.col(f"content.`{name}`") for name in docs.columns if name.lower() not in new]
    sized = docs.select(
        F.struct("*").alias("content"), F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.monotonically_increasing_id().alias("row"), F.shiftrightunsigned(F.xxhash64(key), 64 - KEY_BITS).alias("high"),
    )
    low = F.shiftrightunsigned(F.xxhash64("row"), 64 - (BITS - KEY_BITS))
    # Row numbers must not change once they are part of the address. The directory then reads sizes and addresses alone.
    path = f"{scratch_folder(spark)}/addressed"
    sized.withColumn("address", F.shiftleft("high", BITS - KEY_BITS) + low).drop("high").write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)

    def apart(rows: DataFrame, why: str) -> DataFrame:
        return rows.select(*kept, "n_bytes", F.concat_ws("-", F.lit(why), "row").alias("shard"), F.col("n_bytes").alias("shard_bytes"))

    done = apart(rows.where(F.col("n_bytes") > limit), "large")
    waiting = rows.where(F.col("n_bytes") <= limit)
    total = waiting.agg(F.sum("n_bytes")).first()[0] or 0
    known, bits = 0, min(BITS, math.ceil(math.log2(max(1.0, total / limit))) + MORE_BITS)
    while True:
        directory = materialize(_directory(waiting, limit, known, bits))
        looked_up = F.broadcast(directory) if directory.count() <= SENT_CELLS else directory
        placed = waiting.withColumn("cell", _prefix(bits)).join(looked_up, "cell", "left")
        name = F.when(F.col("depth") == 0, "all").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
        done = done.unionByName(placed.where("depth is not null").select(*kept, "n_bytes", name.alias("shard"), "shard_bytes"))
        if not directory.where("depth is null").limit(1).count():
            return done
        waiting = placed.where("depth is null").select(waiting.columns)
        if bits == BITS:
            return done.unionByName(apart(waiting, "single"))
        known, bits = bits, min(BITS, bits + MORE_BITS)


def _directory(rows: DataFrame, limit: int, known: int, bits: int) -> DataFrame:
    """For each prefix of ``bits`` bits (cell) the shortest prefix, longer than ``known`` bits, that fits."""
    cells = rows.groupBy(_prefix(bits).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
    depths = F.explode(F.sequence(F.lit(known + 1 if known else 0), F.lit(bits)))
    levels = cells.select("cell", "n_bytes", depths.alias("depth")).withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
    fitting = levels.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes")).where(F.col("shard_bytes") <= limit)
    best = levels.join(fitting, ["depth", "prefix"], "left").groupBy("cell").agg(
        F.min(F.when(F.col("shard_bytes").isNotNull(), F.struct("depth", "prefix", "shard_bytes"))).alias("best")
    )
    return best.select("cell", "best.depth", "best.prefix", "best.shard_bytes")


def write_shards(shards: DataFrame, path: str) -> DataFrame:
    """Write the rows of :func:`assign_shards` as one folder per shard, and return them as read from there."""
    shards.repartition("shard").write.partitionBy("shard").option("compression", "zstd").parquet(path)
    # With a given schema the bits of a shard's name are not taken for a number.
    return shards.sparkSession.read.schema(shards.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str, limit: int = 64 << 20) -> DataFrame:
    """Write the whole corpus in shards of at most 64 MiB of text; where each document is."""
    shards = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), limit)
    return write_shards(shards, f"{scratch_folder(spark)}/shards").select("doc_id", "n_bytes", "shard", "shard_bytes")
