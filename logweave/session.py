"""Session helpers: a tuned builder and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from logweave.operators.stage import scratch_folder


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "logweave") -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time, and splits skewed join partitions; the session time zone is
    pinned to UTC so that window boundaries are the same on every machine.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder on shared storage for one run of a job, deleted when the session's process ends."""
    return f"{scratch_folder(spark)}/{purpose}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any store that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def names_below(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that match a glob, in any store that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(where)
    return [status.getPath().toString() for status in found or ()]
