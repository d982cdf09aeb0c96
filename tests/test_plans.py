"""Physical plans: cleaning stays in generated code, scans are pruned, cuts happen early."""

import re

from logweave.llm.decontamination import passages
from logweave.operators.clean import clean_logs
from logweave.operators.topic import resume_from_commits
from logweave.plans import behaviour, daily, dashboard
from logweave.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python_and_no_exchange(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/access_lines.parquet")
    text = plan(clean_logs(raw, keep=("line_id",), with_time=True))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "Exchange" not in text
    assert "*(" in text  # whole-stage code generation


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan(dashboard.top_hosts(spark, f"{data_dir}/sf0.01"))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scans and all("[value#" in s and "file_name" not in s for s in scans)


def test_top_k_per_day_cut_before_shuffle(spark, data_dir):
    text = plan(daily.top_endpoints_per_day(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_bounded_tables_are_broadcast(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    text = plan(resume_from_commits(tables.topic_messages(spark, folder), tables.offset_commits(spark, folder)))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_search_prunes_date_partitions_of_the_clean_table(spark, data_dir, tmp_path):
    from datetime import datetime

    from logweave.operators.traffic import search_logs
    from logweave.plans import cleaning
    from pyspark.sql import functions as F

    table = cleaning.clean_logs_by_date(spark, f"{data_dir}/sf0.01", path=str(tmp_path / "t"))
    found = search_logs(table, datetime(2024, 3, 10), datetime(2024, 3, 12), where=F.col("status") == 404)
    assert "PartitionFilters: [isnotnull(log_date" in plan(found)
    raw = cleaning.clean_logs_with_time(spark, f"{data_dir}/sf0.01")
    want = search_logs(raw, datetime(2024, 3, 10), datetime(2024, 3, 12), where=F.col("status") == 404)
    assert sorted(r.line_id for r in found.collect()) == sorted(r.line_id for r in want.collect())


def test_forecast_does_not_read_the_lines_again(spark, data_dir):
    """What is left to compute starts from the stored hourly series, not from the log lines."""
    assert not behaviour.hourly_traffic_forecast(spark, f"{data_dir}/sf0.001").inputFiles()


def test_java_compiles_the_cleaning(spark, data_dir):
    cleaned = clean_logs(tables.access_lines(spark, f"{data_dir}/sf0.001", parallel=False), keep=("line_id",), with_time=True)
    debug = spark._jvm.org.apache.spark.sql.execution.debug
    code = getattr(debug, "package").codegenString(cleaned._jdf.queryExecution().executedPlan())
    # Java interprets methods of more than 8,000 bytes for good.
    assert max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)) <= 8000


def test_words_are_compared_before_places_are_exchanged(spark):
    text = " ".join(f"w{n}" for n in range(12))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = passages(docs, spark.createDataFrame([("a", text)], "item_id string, text string"))
    # Once on each side of the join, and once in the result.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 3 and plan.count("slice(around") == 3
