"""Tables in one folder per date, of which single dates can be replaced.

Every write puts its files into new folders and then stores a new list of the
folders that make up the table. Readers follow the latest complete list, so a
write that fails changes nothing for them. Files that a later list leaves out
stay where they are until the storage's own retention removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.session import names_below


class DatedTable:
    """A Parquet table with the columns of ``schema`` and a ``log_date``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def writes(self) -> list[int]:
        """Numbers of the complete writes, in order."""
        return sorted(int(name.split("/")[-2]) for name in names_below(self.spark, f"{self.path}/lists/*/_SUCCESS"))

    def folders(self) -> list[tuple[str, str]]:
        """The current folders, each with its date."""
        done = self.writes()
        if not done:
            return []
        return [tuple(row) for row in self.spark.read.parquet(f"{self.path}/lists/{done[-1]}").select("log_date", "folder").collect()]

    def next_write(self) -> int:
        """The number of the next write; failed ones keep theirs."""
        begun = names_below(self.spark, f"{self.path}/lists/*") + names_below(self.spark, f"{self.path}/data/*")
        return 1 + max((int(name.split("/")[-1].removeprefix("write=")) for name in begun), default=0)

    def read(self, dates: list[str] | None = None) -> DataFrame:
        """The rows of the table, or of some dates (as yyyy-MM-dd)."""
        wanted = [folder for date, folder in self.folders() if dates is None or date in dates]
        columns = [*self.schema.fieldNames(), "log_date"]
        if not wanted:
            return self.spark.createDataFrame([], T.StructType([*self.schema, T.StructField("log_date", T.DateType())]))
        reader = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*[f"{self.path}/data/{folder}" for folder in wanted]).select(*columns)

    def write(self, rows: DataFrame, replace: bool) -> None:
        """Add rows to the table. With ``replace`` they take the place of all rows of their dates."""
        number = self.next_write()
        rows.write.partitionBy("log_date").parquet(f"{self.path}/data/write={number}")
        written = [name.split("/")[-1] for name in names_below(self.spark, f"{self.path}/data/write={number}/log_date=*")]
        new = [(name.removeprefix("log_date="), f"write={number}/{name}") for name in written]
        dates = {date for date, _ in new} if replace else ()
        kept = [(date, folder) for date, folder in self.folders() if date not in dates]
        listed = self.spark.createDataFrame(kept + new, "log_date string, folder string")
        listed.coalesce(1).write.parquet(f"{self.path}/lists/{number}")


def merge_small_files(table: DatedTable, target_bytes: int = 128 * 2**20) -> DataFrame:
    """Rewrite the dates that have more files than their size needs; report every date.

    One row per date: ``row_count``, and its data files before and after. A
    date whose files hold under ``target_bytes`` together gets one file.
    """
    files = table.read().groupBy("log_date", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).agg(F.count("*").alias("n"))
    days = files.groupBy("log_date").agg(F.sum("n").alias("row_count"), F.count("*").alias("files_before"), F.ceil(F.sum("size") / target_bytes).alias("needed"))
    before = days.select(F.col("log_date").cast("string"), "row_count", "files_before", "needed").collect()  # one row per date
    shared = {row.log_date: row.needed for row in before if row.files_before > row.needed}
    if shared:
        needed = F.create_map(*[F.lit(value) for item in shared.items() for value in item])[F.col("log_date").cast("string")]
        rows = table.read(list(shared)).withColumn("_file", F.pmod(F.xxhash64(*table.schema.fieldNames()), needed))
        # The rows of one new file meet in one task.
        table.write(rows.repartition("log_date", "_file").drop("_file"), replace=True)
    after = table.read().groupBy("log_date").agg(F.count_distinct("_metadata.file_path").alias("files_after"))
    counted = table.spark.createDataFrame([tuple(row)[:3] for row in before], "log_date string, row_count bigint, files_before bigint")
    return counted.select(F.col("log_date").cast("date"), "row_count", "files_before").join(after, "log_date")
