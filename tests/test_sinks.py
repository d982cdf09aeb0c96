"""Sinks round-trip their rows and replace, rather than add to, their output on rerun."""

import re

import pytest
from pyspark.sql import types as T

from logweave.operators.clean import classify_lines
from logweave.sinks import files as FS
from logweave.sinks.index import FolderIndex, IndexConnection, index_writer_options

SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("raw", T.StringType())])
# Made-up text with every character class that can break a CSV file.
ODD = [
    ("plain", 'host - - [x] "GET /a,b HTTP/1.0" 200 5'),
    ("quotes", 'say "hi" and ""twice""'),
    ("backslash", "c:\\dir\\ and \\\"escaped\\\""),
    ("blanks", "  leading and trailing  "),
    ("unicode", "naïve — 日本語 😀"),
    ("cr", "line with carriage return\r"),
    ("newline", "two\nlines"),
]


def test_csv_round_trip(spark, tmp_folder):
    df = spark.createDataFrame(ODD, SCHEMA)
    path = f"{tmp_folder}/csv"
    FS.write_csv(df, path)
    back = sorted(tuple(r) for r in FS.read_csv(spark, path, SCHEMA).collect())
    assert back == sorted(ODD)
    with pytest.raises(Exception):
        FS.write_csv(df, path)


def test_folder_index_upserts_by_id(spark, tmp_folder):
    index = FolderIndex(f"{tmp_folder}/idx", id_col="doc_id")
    first = spark.createDataFrame([("d1", 1), ("d2", 2)], "doc_id string, v int")
    index.write_batch(first, 0)
    index.write_batch(first, 0)
    index.write_batch(spark.createDataFrame([("d2", 20), ("d3", 3)], "doc_id string, v int"), 1)
    got = sorted(tuple(r) for r in index.read(spark).collect())
    assert got == [("d1", 1), ("d2", 20), ("d3", 3)]


def test_partitioned_table_rerun_replaces(spark, tmp_folder):
    df = spark.createDataFrame([(1, "2024-03-01"), (2, "2024-03-02")], "id long, d string").selectExpr("id", "CAST(d AS DATE) AS log_date")
    FS.write_partitioned(df, f"{tmp_folder}/t")
    FS.write_partitioned(df, f"{tmp_folder}/t")
    assert sorted(r.id for r in spark.read.parquet(f"{tmp_folder}/t").collect()) == [1, 2]


def test_index_options_name_the_index_once_and_upsert_by_id():
    opts = index_writer_options("weblogs", IndexConnection("es.local", user="u", password="p"), id_col="doc_id")
    assert opts["es.resource"] == "weblogs"
    assert opts["es.mapping.id"] == "doc_id" and opts["es.write.operation"] == "upsert"
    assert opts["es.net.ssl.cert.allow.self.signed"] == "false"


def test_search_index_stream_wiring_with_a_file_format(spark, tmp_folder, data_dir):
    # Parquet stands in for the search connector's format: the same writer,
    # options and checkpoint run end to end.
    from logweave import schema as S
    from logweave.operators.clean import clean_logs
    from logweave.sinks.index import write_search_index
    from logweave.sources.files import stream_table

    lines = stream_table(spark, f"{data_dir}/sf0.001", "access_lines", S.ACCESS_LINES)
    docs = clean_logs(lines, keep=("line_id",)).selectExpr("CAST(line_id AS STRING) AS doc_id", "*")
    q = write_search_index(docs, f"{tmp_folder}/index", IndexConnection("es.local"), f"{tmp_folder}/ckpt",
                           id_col="doc_id", fmt="parquet", trigger={"availableNow": True})
    q.awaitTermination()
    written = spark.read.parquet(f"{tmp_folder}/index")
    want = clean_logs(spark.read.parquet(f"{data_dir}/sf0.001/access_lines.parquet"), keep=("line_id",))
    assert written.count() == want.count()


def test_csv_files_hold_so_many_rows_at_most(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(FS, "CSV_ROWS", 10)
    FS.write_csv(spark.range(0, 95, 1, 1), f"{tmp_path}/csv")
    assert len(list(tmp_path.glob("csv/part-*"))) == 10
    assert sorted(row.id for row in FS.read_csv(spark, f"{tmp_path}/csv", "id long").collect()) == list(range(95))


def test_code_for_outcomes_is_short_enough_to_be_compiled(spark, capsys):
    """Java interprets methods beyond 8,000 bytes, several times slower."""
    lines = spark.range(1).selectExpr("id AS line_id", "string(id) AS value")
    FS.outcome_rows(classify_lines(lines, keep=("line_id",))).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
