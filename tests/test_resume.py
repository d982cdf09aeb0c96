"""Runs that go on where the last one stopped, and files read line by line."""

import gzip

import pyarrow as pa
from pyspark.sql import functions as F

from logweave.plans import live, resume
from logweave.sources.files import load_log_folder, number_lines
from logweave.sources.socket import read_socket


def rows(df):
    return sorted(map(str, df.collect()))


def test_topic_ingest_reads_only_new_messages(spark, data_dir, tmp_path):
    source, folder, state = f"{data_dir}/sf0.001", str(tmp_path / "in"), str(tmp_path / "state")
    messages = spark.read.parquet(f"{source}/topic_messages.parquet")
    spark.read.parquet(f"{source}/offset_commits.parquet").write.parquet(f"{folder}/offset_commits.parquet")
    last = messages.groupBy("partition").agg(F.max("offset").alias("last"))
    early = messages.join(last, "partition").where("offset < last - 20").select(messages.columns)
    early.write.parquet(f"{folder}/topic_messages.parquet")
    first = rows(resume.resume_topic_ingest(spark, folder, state))
    assert rows(resume.resume_topic_ingest(spark, folder, state)) == first

    messages.join(last, "partition").where("offset >= last - 20").select(messages.columns).write.mode("append").parquet(f"{folder}/topic_messages.parquet")
    complete = rows(resume.resume_topic_ingest(spark, folder, state))
    assert len(complete) > len(first) and complete == rows(resume.resume_topic_ingest(spark, source))
    commits = spark.read.parquet(f"{state}/commits/*")
    assert commits.where("committed_at IS NULL").count() == 0 and commits.select("batch_id").distinct().count() == 2
    newest = commits.groupBy("partition").agg(F.max("end_offset").alias("end")).join(last, "partition")
    assert newest.where("end != last + 1").count() == 0


def test_file_ingest_records_its_files(spark, data_dir, tmp_path):
    folder, state = f"{data_dir}/sf0.001", str(tmp_path / "state")
    first = rows(resume.resume_file_ingest(spark, folder, state))
    for _ in range(2):
        assert rows(resume.resume_file_ingest(spark, folder, state)) == first
    recorded = spark.read.parquet(f"{state}/seen/*")
    seen = spark.read.parquet(f"{folder}/file_log.parquet").select("file_name")
    lines = spark.read.parquet(f"{folder}/access_lines.parquet").select("file_name").distinct()
    assert rows(recorded.select("file_name")) == rows(lines.join(seen, "file_name", "left_anti"))


def test_replay_twice_gives_the_same_index(spark, data_dir, tmp_path):
    folder, index = f"{data_dir}/sf0.001", str(tmp_path / "index")
    first = rows(resume.replay_topic_from_time(spark, folder, index_path=index))
    assert first and rows(resume.replay_topic_from_time(spark, folder, index_path=index, batch_id=1)) == first


def test_log_folder_keeps_lines_and_places(spark, tmp_path):
    texts = {"/a b/access.log-1.gz": "one\r\n\n two \nthree", "/c+d/access.log-2.gz": "é x\n", "/c+d/empty.gz": ""}
    for name, text in texts.items():
        path = tmp_path / "logs" / name[1:]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(text.encode()))
    got = load_log_folder(spark, str(tmp_path / "logs")).orderBy("file_name", "line_no").collect()
    assert [tuple(row) for row in got] == [
        ("/a b/access.log-1.gz", 1, "one\r"), ("/a b/access.log-1.gz", 2, ""), ("/a b/access.log-1.gz", 3, " two "),
        ("/a b/access.log-1.gz", 4, "three"), ("/c+d/access.log-2.gz", 1, "é x"),
    ]


def test_socket_source_gives_text_lines(spark):
    lines = read_socket(spark, "localhost", 9999)  # connects only once a query starts
    assert lines.isStreaming and lines.columns == ["value"]


def test_console_goes_on_where_it_stopped(spark, data_dir, tmp_path, capsys):
    folder, state = f"{data_dir}/sf0.001", str(tmp_path / "state")
    assert live.topic_logs_to_console(spark, folder, state=state).count() == spark.read.parquet(f"{folder}/topic_messages.parquet").count()
    assert "endpoint" in capsys.readouterr().out
    assert live.topic_logs_to_console(spark, folder, state=state).count() == 0 and not capsys.readouterr().out


def test_lines_are_numbered_from_batch_to_batch():
    batches = [["a", "a", "b"], [], ["b", "b"], ["b", "c", "d", "d"]]
    rows = [pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(["line"] * len(paths), pa.string())], names=["file_path", "value"]) for paths in batches]
    assert [batch["line_no"].to_pylist() for batch in number_lines(iter(rows))] == [[1, 2, 1], [2, 3], [4, 1, 1, 2]]


def test_log_folder_is_read_once_and_not_shuffled(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"x\ny\n"))
    plan = load_log_folder(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
