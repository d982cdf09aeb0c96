"""Ingest of a landing folder of rotated log files, each taken in once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.clean import classify_lines
from logweave.session import names_below
from logweave.sinks.files import write_outcomes
from logweave.sources.files import stream_log_files
from logweave.streaming.ingest import checkpointed_ingest

#: The setting for how many tasks look files up.
LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def ingest_log_folder(spark: SparkSession, landing: str, state: str, archive: str, glob: str = "*.gz", max_files: int | None = None) -> int:
    """Store the lines of files that are new in ``landing``; return the number of this run.

    Clean and rejected lines go below ``<state>/lines`` with the name of their
    file, and progress to ``<state>/checkpoint``, so that the next run goes on
    where this one stopped. Stored files move to ``archive``, outside the landing folder.
    """
    earlier = [int(path.split("run=")[-1]) for path in names_below(spark, f"{state}/batches/run=*")]
    run = 1 + max(earlier, default=0)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_outcomes(classify_lines(batch, keep=("file_name",)), f"{state}/lines", keep=("file_name",), batch_id=batch_id)
        made = spark.range(batch_id, batch_id + 1, numPartitions=1).selectExpr("int(id) AS batch")
        made.write.mode("overwrite").parquet(f"{state}/batches/run={run}/{batch_id}")

    stream = stream_log_files(spark, landing, glob, max_files, with_file=True, archive=archive)
    # By default each new file is looked up by a task of its own, which takes longer than to read it.
    before = spark.conf.get(LOOKUP_TASKS)
    spark.conf.set(LOOKUP_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        checkpointed_ingest(stream, write, f"{state}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    finally:
        spark.conf.set(LOOKUP_TASKS, before)
    return run


def ingested_files(spark: SparkSession, state: str) -> DataFrame:
    """Each file taken in so far: the ``run`` that stored it, its ``lines`` and the clean ones, ``documents``."""
    runs = spark.read.option("recursiveFileLookup", "true").parquet(f"{state}/batches").select(
        "batch", F.regexp_extract("_metadata.file_path", "/run=([0-9]+)/", 1).cast("int").alias("run")
    )
    # A batch that a later run had to repeat belongs to that run.
    runs = runs.groupBy("batch").agg(F.max("run").alias("run"))
    counts = spark.read.parquet(f"{state}/lines").groupBy("file_name", "batch").agg(
        F.count("*").alias("lines"), F.count_if(F.col("outcome") == "clean").alias("documents")
    )
    return counts.join(runs, "batch").select("file_name", "run", "lines", "documents")
