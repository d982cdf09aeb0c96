"""Quality summaries, previews and reading gzip log files by glob."""

import gzip
import os

from logweave.operators import parse as P
from logweave.operators.quality import cached_parse, preview, quality_counts, table_shape
from logweave.plans.cleaning import audit_log_files, log_file_audit

BASE = 'a.example.com - - [05/Mar/2024:10:15:30 -0400] "GET /x HTTP/1.0" 200 512'


def test_table_shape_and_counts(spark):
    df = spark.createDataFrame([(1, BASE), (2, ""), (3, None), (4, BASE.replace("Mar", "Foo"))], "line_id long, value string")
    assert tuple(table_shape(df).first()) == (4, 2)
    parsed = cached_parse(P.parse_logs(df, keep=("line_id",)))
    row = quality_counts(parsed).first()
    parsed.unpersist()
    assert (row.total_lines, row.complete_lines, row.lines_with_nulls, row.lines_without_nulls,
            row.clean_rows, row.rejected_rows) == (4, 2, 1, 3, 1, 3)


def test_preview_is_repeatable_when_ordered(spark):
    df = spark.range(100).repartition(5)
    assert [r.id for r in preview(df, 3, order_by=["id"]).collect()] == [0, 1, 2]
    assert preview(df, 7).count() == 7


def test_audit_of_gzip_files_by_glob(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{folder}/access_lines.parquet").orderBy("line_id")
    rows = [r.value for r in lines.select("value").collect() if r.value is not None]
    half = len(rows) // 2
    os.makedirs(tmp_path / "logs")
    for i, part in enumerate((rows[:half], rows[half:])):
        with gzip.open(tmp_path / "logs" / f"access.log-{i}.gz", "wt", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in part))
    got = audit_log_files(spark, str(tmp_path / "logs" / "*.gz")).first()
    want = log_file_audit(spark, folder).first()
    nulls = want.lines_with_nulls
    # Text files cannot hold NULL lines; every other count matches the table's.
    assert got.total_lines == want.total_lines - nulls
    assert got.clean_rows == want.clean_rows
    assert got.rejected_rows == want.rejected_rows - nulls


def test_command_line_runs_a_job(spark, data_dir, tmp_path):
    from logweave.__main__ import main

    main(["dashboard.top_hosts", f"{data_dir}/sf0.001", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10
