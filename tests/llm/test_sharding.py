"""Written shards: every row arrives once and every folder fits its limit."""

from collections import Counter

from logweave.llm.sharding import assign_shards, write_shards


def test_written_shards_hold_every_row_and_fit(spark, tmp_path):
    rows = [(None, "a" * 9, 1), (None, "a" * 9, 1), (7, "b" * 5, 2), (7, None, 3), (8, "c" * 40, 4), *((i, "d" * 6, i) for i in range(10, 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cell long").selectExpr("*", "'old' AS shard")
    written = write_shards(assign_shards(docs, 20), f"{tmp_path}/shards").collect()
    assert Counter((row.doc_id, row.text, row.cell) for row in written) == Counter(rows)
    for folder in (tmp_path / "shards").glob("shard=*"):
        own = [len(row.text or "") for row in written if row.shard == folder.name.removeprefix("shard=")]
        assert own and (sum(own) <= 20 or own == [40])


def test_no_documents_give_no_shards(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert write_shards(assign_shards(docs, 20), f"{tmp_path}/shards").count() == 0
