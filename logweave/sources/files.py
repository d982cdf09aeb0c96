"""Log files and landing folders, read in batch or as a stream of new files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.sources.tables import spread


def read_log_files(spark: SparkSession, paths: str | Sequence[str], with_file: bool = False, glob: str | None = None) -> DataFrame:
    """Read text log files (globs allowed, gzip decompressed), one row per line.

    With ``glob``, ``paths`` are folders, and all files in or below them whose
    names match are read. Many files are found faster so than by a glob in
    ``paths``, for which every single file is looked up.

    Gzip files cannot be split, so each is read by one task; the lines are
    spread over the cluster before any per-line work. ``with_file`` adds the
    source ``file_name``. Only ``\\n`` ends a line.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob) if glob else spark.read
    df = reader.text(paths, lineSep="\n")
    if with_file:
        df = df.withColumn("file_name", F.input_file_name())
    return spread(df)


def name_below(file_path: str | Column, folder: str) -> Column:
    """A file's path below ``folder``, with a leading slash, from the path that Spark gives, in which some characters are escaped."""
    root = urlsplit(folder).path.rstrip("/")
    path = F.url_decode(F.replace(F.col(file_path) if isinstance(file_path, str) else file_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.instr(path, root) + F.lit(len(root)))


def load_log_folder(spark: SparkSession, folder: str, glob: str = "*.gz") -> DataFrame:
    """Every line of the log files below ``folder``: file_name, line_no, value.

    ``file_name`` is the path below the folder, with a leading slash, and
    ``line_no`` counts from 1. Only ``\\n`` ends a line; empty lines stay.
    The files must be gzipped or otherwise read as a whole, one task each, so
    that a file's lines follow each other in one task, where they are numbered.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    lines = reader.text(folder, lineSep="\n").select("_metadata.file_path", "value")
    numbered = lines.mapInArrow(number_lines, "file_path string, line_no bigint, value string")
    return numbered.select(name_below("file_path", folder).alias("file_name"), "line_no", "value")


def number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines (file_path, value) with their numbers in their file, from 1; a file's lines follow each other, also from batch to batch."""
    last, count = None, 0
    for batch in batches:
        if not len(batch):
            continue
        runs = pc.run_end_encode(batch["file_path"])
        ends = runs.run_ends.to_numpy().astype(np.int64)
        starts = np.append(0, ends[:-1])
        before = np.zeros(len(ends), np.int64)
        before[0] = count if runs.values[0].as_py() == last else 0
        numbers = np.arange(1, len(batch) + 1) + np.repeat(before - starts, ends - starts)
        last, count = runs.values[-1].as_py(), int(numbers[-1])
        yield pa.RecordBatch.from_arrays([batch["file_path"], pa.array(numbers), batch["value"]], names=["file_path", "line_no", "value"])


def stream_log_files(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files: int | None = None,
    with_file: bool = False,
    archive: str | None = None,
) -> DataFrame:
    """New text log files arriving in or below ``folder`` as a stream of lines.

    ``with_file`` adds each line's ``file_name``, as :func:`load_log_folder`
    does. Files whose lines are stored move to the folder ``archive``, if given,
    while later batches are planned.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.load(folder)
    return df.select("value", name_below("_metadata.file_path", folder).alias("file_name")) if with_file else df


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    max_files: int | None = None,
    spread_to: int | None = None,
) -> DataFrame:
    """New Parquet files of table ``name`` in ``folder`` as a stream.

    The table is one or more files ``<name>*.parquet``, or folders of part
    files with such names.

    ``spread_to`` redistributes each micro-batch round-robin over that many
    partitions, for landing folders of few large files that a micro-batch
    would otherwise read with one task per file.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
    return df.repartition(spread_to) if spread_to else df
