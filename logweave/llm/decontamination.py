"""Benchmark passages in training documents, by a positional inverted index.

Everything here is DataFrame operations. A window is a run of consecutive words
of a benchmark item. The corpus frequencies of the benchmark's terms tell which
two terms of each window are rarest; only their postings are stored, each with
the words around it. Shifted by the terms' places in the window, the two lists
are intersected. Each place in them is compared word by word with its window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.stage import materialize

#: What separates words once A-Z are lower-cased: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
#: The benchmark is searched for in blocks of so many windows, whose terms are broadcast.
BLOCK = 100_000


def words_of(text: str | Column) -> Column:
    """Lower-case words of a text in order; none for a null text."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), SEPARATORS)
    # Only the first and the last part can be empty.
    return F.filter(parts, lambda word: word != "")


def document_key() -> Column:
    """What tells documents (doc_id, text) apart: the id and a hash of the text, since ids may repeat; where there is no id, a digest.

    A structure equals another one with nulls in the same places, so it can be joined on.
    """
    digest = F.when(F.col("doc_id").isNull(), F.sha2(F.col("text").cast("binary"), 256))
    return F.struct("doc_id", digest.alias("digest"), F.xxhash64("text").alias("hash"))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct runs of ``size`` words of the items as (window_id, words, items).

    An item of fewer words, but not none, is one window.
    """
    words = benchmark.select("item_id", words_of("text").alias("all")).where(F.size("all") > 0)
    last = F.greatest(F.size("all") - size, F.lit(0))
    starts = words.select("item_id", "all", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    runs = starts.select("item_id", F.slice("all", F.col("at") + 1, size).alias("words"))
    return runs.groupBy("words").agg(F.collect_set("item_id").alias("items")).select(F.xxhash64("words").alias("window_id"), "words", "items")


def term_frequencies(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms`` (a bounded table) occurs in all documents."""
    words = docs.select(F.explode(words_of("text")).alias("term"))
    found = words.join(F.broadcast(terms), "term").groupBy("term").agg(F.count("*").alias("n"))
    return terms.join(found, "term", "left").select("term", F.coalesce("n", F.lit(0)).alias("n"))


def postings(docs: DataFrame, terms: DataFrame, reach: int = WINDOW) -> DataFrame:
    """The index: (term, doc_id, position, around) for each occurrence of ``terms`` (a bounded table).

    ``around`` holds the words from ``reach - 1`` before to ``reach - 1`` after
    the position, and ``lead`` how many of them come before it.
    """
    words = docs.select("doc_id", words_of("text").alias("all"))
    placed = words.select("doc_id", "all", F.posexplode("all").alias("position", "term")).join(F.broadcast(terms), "term")
    lead = F.least("position", F.lit(reach - 1))
    return placed.select("term", "doc_id", "position", lead.alias("lead"), F.slice("all", F.col("position") - lead + 1, lead + reach).alias("around"))


def passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, slop: int = 0) -> DataFrame:
    """Where the benchmark's windows occur: (doc_id, window_id, start, length, items, exact).

    With ``slop`` above 0 also proximity matches: the two rarest terms of a
    window stand within ``slop`` words of their distance in it; ``exact`` tells
    phrases from these. Documents whose ``doc_id`` is null are not searched;
    with :func:`document_key` as ``doc_id`` all are.
    """
    windows = materialize(benchmark_windows(benchmark, size))
    blocks = -(-windows.count() // BLOCK)
    found = None
    for block in range(max(1, blocks)):
        own = windows.where(F.pmod("window_id", F.lit(max(1, blocks))) == block)
        part = _passages_of(docs, own, size, slop)
        found = part if found is None else found.unionByName(part)
    return found


def _passages_of(docs: DataFrame, windows: DataFrame, size: int, slop: int) -> DataFrame:
    placed = windows.select("window_id", F.posexplode("words").alias("shift", "term"))
    counted = materialize(term_frequencies(docs, placed.select("term").distinct()))
    ranked = placed.join(counted, "term").groupBy("window_id").agg(F.array_sort(F.collect_list(F.struct("n", "term", "shift"))).alias("terms"))
    # A window with a term that no document has cannot occur.
    rare = ranked.where(F.col("terms")[0]["n"] > 0).join(windows, "window_id")
    rare = rare.select("window_id", "words", "items", F.col("terms")[0].alias("first"), F.element_at("terms", F.least(F.size("terms"), F.lit(2))).alias("second"))
    rare = materialize(rare)
    terms = rare.select("first.term").union(rare.select("second.term")).distinct()
    index = materialize(postings(docs, terms, size))

    same = F.slice("around", F.greatest(F.col("lead") - F.col("shift"), F.lit(0)) + 1, F.size("words")) == F.col("words")

    def starts(which: str, *columns: str) -> DataFrame:
        asked = rare.select("window_id", F.col(f"{which}.term").alias("term"), F.col(f"{which}.shift").alias("shift"), "words", "items")
        hits = index.join(F.broadcast(asked), "term").withColumn("start", F.col("position") - F.col("shift"))
        hits = hits.withColumn("exact", same & (F.col("start") >= 0))
        # Words are compared before the lists meet, so that only places of whole windows are exchanged.
        return (hits if slop else hits.where("exact")).select("doc_id", "window_id", "start", *columns)

    first, second = starts("first", "words", "items", "exact"), starts("second")
    if slop:
        near = second.select("doc_id", "window_id", F.explode(F.sequence(F.col("start") - slop, F.col("start") + slop)).alias("start")).distinct()
    else:
        near = second.distinct()
    both = first.join(near, ["doc_id", "window_id", "start"])
    return both.select("doc_id", "window_id", F.col("start").cast("bigint").alias("start"), F.size("words").alias("length"), "items", "exact")


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with or without id, that hold no window of the benchmark."""
    found = passages(docs.select(document_key().alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("found_in")).distinct()
    return docs.join(found, document_key() == F.col("found_in"), "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and of which items.

    One row each, also without id. Documents that share an id have results of their own.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(document_key().alias("doc_id"), "text")
    found = materialize(passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))
    covered = found.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct()
    hits = covered.groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    items = found.select("doc_id", F.explode("items").alias("item_id")).distinct().groupBy("doc_id").agg(F.collect_list(F.col("item_id").cast("string")).alias("ids"))
    report = hits.join(items, "doc_id")
    ids = F.coalesce("ids", F.array().cast("array<string>"))
    return docs.select("doc_id", F.size(words_of("text")).cast("bigint").alias("n_words")).join(report, "doc_id", "left").select(
        "doc_id.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.size(ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(ids), ",").cast("binary"), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
