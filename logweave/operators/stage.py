"""Materialising an intermediate result that several later steps read."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure the session has a checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` (storage that every executor
    reaches) is used when the session has one; a temporary folder is made only
    where nothing is configured, as on a single machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store its rows under the checkpoint folder and go on from there.

    Later steps read the stored rows instead of recomputing the expensive plan,
    and the lineage is cut, so a lost executor does not send the job back to
    the raw input. Spark deletes the files once the result is no longer
    referenced when ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def scratch_folder(spark: SparkSession) -> str:
    """A new folder on shared storage for tables that outlive a call; deleted when the session's process ends."""
    ensure_checkpoint_dir(spark)
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(f"{sc.getCheckpointDir()}/scratch-{uuid.uuid4().hex}")
    files = path.getFileSystem(sc._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return path.toString()
