"""Corpus operators against brute force, on small documents made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logweave.llm import decontamination, embeddings, html_text, neardup, packing, quality, sharding, tokens, toxicity, warc, wordpiece

DOCS = "doc_id long, text string, length string, key string"


def frame(spark, texts):
    """Documents with two columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    near = []
    for _ in range(60):
        own = base[0].split() if rng.random() < 0.5 else rng.choice(base).split()
        own[rng.randrange(len(own))] = "changed"
        near.append(" ".join(own))
    return [None, "", " \n ", "one", "One", "one\ttwo", *base, *near, *[base[1]] * 30, " ".join(rng.choices(words, k=20_000))]


def test_packing_holds_every_token_once_without_gaps(spark, texts):
    pieces = packing.token_pieces(frame(spark, texts), tokens.tokenizer_path(), end_id=2, capacity=64)
    rows = packing.pack(pieces, 64).orderBy("sequence_id", "offset").collect()
    place = {}
    for row in rows:
        assert row.offset == place.get(row.sequence_id, 0)
        place[row.sequence_id] = row.offset + row.length
    assert max(place.values()) <= 64
    assert len(place) <= 1.1 * sum(place.values()) / 64 + 1
    import tokenizers

    plain = tokenizers.Tokenizer.from_file(tokens.tokenizer_path())
    for doc_id, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), dtype="<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r.length == 64 for r in own[1:])


def test_token_ids_equal_the_tokenizers_library():
    import tokenizers

    plain, own = tokenizers.Tokenizer.from_file(tokens.tokenizer_path()), tokens.token_encoder(tokens.tokenizer_path())
    rng = random.Random(8)
    parts = ["a", "the", " ", "  ", "\n", "\u3000", "'s", "é", "😀", "12", "<|endoftext|>", "<|", "|>", "."]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert own.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    for blank in (" ", "\n"):
        text = f"a{blank * 1_100_000}b<|endoftext|>"
        assert own.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_repeated_and_missing_ids(spark, tmp_path):
    long = " ".join("abcdefghijklmnop")
    rows = [(1, long), (1, long), (2, long), (3, "x y z"), (3, "something else"), (None, long), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in neardup.near_duplicates(docs).where("doc_id is not null").collect()) == [
        (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True), (3, 3, True)
    ]
    assert neardup.near_duplicates(docs).where("doc_id is null and kept and component_id is null").count() == 2
    assert packing.pack(packing.token_pieces(docs, tokens.tokenizer_path(), 2, 64), 64).count() == len(rows)
    assert sharding.assign_shards(docs, 40).count() == len(rows)

    vectors = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [0.0, 1.0], 1), (None, [1.0, 0.0], 1)]
    linked = embeddings.near_duplicate_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int"))
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in linked.collect()) == [
        (0, 0, None, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True)
    ]

    html = "x" * 2000
    pages = [(1, html), (1, html), (2, html), (3, "y"), (3, "z" * 1500), (None, html), (None, "q" * 2000)]
    warc.write_archive(spark.createDataFrame([(i, "u", h) for i, h in pages], "page_id long, url string, html string"), f"{tmp_path}/archive")
    got = [(r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to or 0) for r in warc.read_archive(spark, f"{tmp_path}/archive").collect()]
    assert sorted(got) == [
        (0, 2000, "response", 0), (0, 2000, "response", 0), (1, 2000, "revisit", 2), (1, 2000, "revisit", 2),
        (2, 2000, "response", 0), (3, 1, "response", 0), (3, 1500, "response", 0),
    ]


def test_rows_with_one_address_that_do_not_fit_one_shard_stay(spark, monkeypatch):
    monkeypatch.setattr(sharding, "KEY_BITS", 1)
    monkeypatch.setattr(sharding, "BITS", 2)
    rows = sharding.assign_shards(frame(spark, ["ten bytes!"] * 50), 25).collect()
    assert len(rows) == 50
    assert all(row.shard_bytes <= 25 for row in rows)


def test_near_duplicates_equal_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(neardup, "FEW", 4)  # so that small groups are also linked in blocks
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and 100 * len(one & sets[b]) >= 75 * len(one | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_passages_equal_brute_force(spark, texts):
    items = [texts[7], " ".join(texts[-1].split()[50:75]), "one", None, "never seen anywhere at all", texts[7]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = set()
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        for item in items:
            asked = re.findall(r"[a-z0-9]+", (item or "").lower())
            for at in range(max(1, len(asked) - 9)) if asked else ():
                window = asked[at : at + 10]
                want |= {(doc_id, i, len(window)) for i in range(len(words) - len(window) + 1) if words[i : i + len(window)] == window}
    found = decontamination.passages(frame(spark, texts), benchmark)
    assert {(r.doc_id, r.start, r.length) for r in found.collect()} == want


def test_contaminated_documents_without_id_are_found(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    rows = [(None, f"x {passage} y"), (None, f"x {passage} y"), (None, "nothing of it"), (None, None), (1, passage), (2, "nor here")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    report = decontamination.document_contamination(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r.contaminated) for r in report) == [
        (0, 0, 0, False), (0, 3, 0, False), (0, 12, 10, True), (0, 12, 10, True), (1, 10, 10, True), (2, 2, 0, False)
    ]
    kept = corpus_pipeline.clean_documents(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, "nothing of it"), (2, "nor here")]


def test_proximity_matches_include_phrases_with_a_word_put_in(spark):
    words = [f"t{i}" for i in range(10)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = frame(spark, [" ".join(words), " ".join([words[0], "other", *words[1:]]), "t0 nothing else"])
    found = decontamination.passages(docs, benchmark, slop=2).collect()
    assert {(r.doc_id, r.exact) for r in found} == {(0, True), (1, False)}


def test_embedding_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 40)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(150, 8))
    vectors = [*base, *(base[0] + rng.normal(scale=0.15, size=(90, 8))), *[base[1]] * 20]
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [0.0] * 8, 1), (n + 2, [float("nan")] * 8, 1), (n + 3, base[0].tolist(), None), (n + 4, [None] * 8, 0)]
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array(vectors, dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(n)[:, None] % 2 == np.arange(n) % 2) & ~np.eye(n, dtype=bool)
    group = np.arange(n)
    for a, b in zip(*np.nonzero(near), strict=True):
        group[group == max(group[a], group[b])] = min(group[a], group[b])
    assert [(got[i].n_links, got[i].component_id) for i in range(n)] == list(zip(near.sum(axis=1).tolist(), group.tolist(), strict=True))
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(n, n + 5))


def test_archive_gives_back_every_record(spark, tmp_path):
    pages = [(1, "http://a/1", "x" * 2000), (2, None, "x" * 2000), (3, "http://a/3", "é" * 400), (4, "http://a/4", "é" * 400), (5, "u", None), (-6, "u", "x" * 2000)]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/archive")
    got = {r.page_id: r for r in warc.read_archive(spark, f"{tmp_path}/archive").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None), -6: ("revisit", 2)
    }
    for page_id, _, html in pages:
        assert bytes(got[page_id].payload) == (html or "").encode()
        header, _, body = bytes(got[page_id].record).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n")
        assert body == (b"" if got[page_id].record_type == "revisit" else (html or "").encode()) + b"\r\n\r\n"


def test_archived_pages_are_rebuilt_records(spark, tmp_path):
    pages = [(1, "u", "x" * 2000), (2, "u", "x" * 2000), (3, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r.record_sha256 for r in warc.archived_pages(spark, str(tmp_path), f"{tmp_path}/archive").collect()}
    records = warc.read_archive(spark, f"{tmp_path}/archive").collect()
    assert got == {r.page_id: hashlib.sha256(r.record).hexdigest() for r in records}


@pytest.mark.parametrize("limit", [200, 3000, 10**9])
def test_shards_fit_their_limit(spark, texts, limit):
    docs = frame(spark, texts).unionByName(frame(spark, ["same row"] * 1).crossJoin(spark.range(200)).drop("id"))
    rows = sharding.assign_shards(docs, limit).collect()
    assert len(rows) == docs.count()
    total = {}
    for row in rows:
        total[row.shard] = total.get(row.shard, 0) + row.n_bytes
    assert all(total[r.shard] == r.shard_bytes for r in rows)
    assert all(size <= limit for name, size in total.items() if not name.startswith("large"))
    names = [name for name in total if not name.startswith("large")]
    assert not any(a != b and b.startswith(a) for a in names for b in names)


def test_token_counts_equal_greedy_matching():
    rng = random.Random(5)
    vocabulary = {"▁", "a", "b", "c", *("".join(rng.choices("▁abc", k=rng.randint(2, 6))) for _ in range(60))}
    counts = wordpiece.LongestMatch(vocabulary)
    for _ in range(3000):
        word = "".join(rng.choices("abcd" if rng.random() < 0.1 else "abc", k=rng.randint(0, 14)))
        rest, n = "▁" + word, 0
        while rest:
            size = max((k for k in range(1, len(rest) + 1) if rest[:k] in vocabulary), default=0)
            if not size:
                n = 1
                break
            rest, n = rest[size:], n + 1
        assert counts.count(word) == n


def test_main_text_leaves_page_furniture_out():
    page = """<body class="has-sidebar"><header><a href=/>Home</a></header><div id="cookie-notice">We use cookies, many, many of them.</div>
    <div class=post><h1>Title</h1><p>First, with &amp; and <b>bold</b>\n text, long enough.<p>Second one, also long enough to count.</div>
    <div class="sidebar"><p>Elsewhere, on this site, other, long, texts.</p></div><div class="comments"><p>A reader, who writes, a long comment.</p></div>
    <script>var t="</p>";</script><footer>(c)</footer>"""
    assert html_text.main_text(page) == "Title First, with & and bold text, long enough. Second one, also long enough to count."
    assert [html_text.main_text(t) for t in (None, "", "plain", "<p>x")] == ["", "", "plain", "x"]


ARTICLE = "The town council met on Monday, and after a long debate, it agreed to repair the old bridge."


@pytest.mark.parametrize(
    "start, end",
    [
        ('<div class="layout has-sidebar">', "</div>"),
        ('<article class="post category-social">', "</article>"),
        ('<article class="post comments-open">', "</article>"),
        ('<article class="social">', "</article>"),
        ('<div class="page has-header">', "</div>"),
        ('<div id="widget">', "</div>"),
        ('<div class="sidebar-right"><div class="widget">', "</div></div>"),
        ('<div class="comments">', "</div>"),
    ],
)
def test_main_text_stays_in_elements_named_after_furniture(start, end):
    page = f"<body>{start}<h1>Bridge</h1><p>{ARTICLE}</p><p>{ARTICLE}</p>{end}<div class='site-footer'><p>All rights reserved, by us.</p></div></body>"
    assert html_text.main_text(page) == f"Bridge {ARTICLE} {ARTICLE}"


def test_main_text_goes_on_after_a_script_that_follows_a_dotted_capital_i():
    page = f"<article><p>İstanbul. {ARTICLE}</p><script>var a = 1;</SCRIPT><p>{ARTICLE}</p></article>"
    assert html_text.main_text(page) == f"İstanbul. {ARTICLE} {ARTICLE}"


def test_main_text_leaves_out_furniture_longer_than_the_article():
    thread = "".join(f"<div class=comment-body><p>{ARTICLE}</p></div>" for _ in range(20))
    page = f"<div class='layout sidebar-left'><div class=post><p>{ARTICLE}</p><p>{ARTICLE}</p></div><div class=comments-area>{thread}</div></div>"
    assert html_text.main_text(page) == f"{ARTICLE} {ARTICLE}"
    page = f"<div class=banner><p>{ARTICLE}</p></div><article><h1>Bridge</h1><p>It is open.</p></article>"
    assert html_text.main_text(page) == "Bridge It is open."


@pytest.mark.parametrize("job", [quality.document_quality, toxicity.document_toxicity])
def test_classifiers_hold_up_on_held_out_rows(spark, data_dir, job):
    target = "quality" if job is quality.document_quality else "toxic"
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    scored = job(spark, f"{data_dir}/sf0.1")
    held = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(target)).cast("int"))).first()[0]
    assert held > 0.97
    assert scored.where("score is null or score < 0 or score > 1").count() == 0


def test_empty_tables(spark):
    docs = frame(spark, [None]).limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labelled = spark.createDataFrame([], "text string, label double")
    assert neardup.near_duplicates(docs).count() == 0
    assert packing.pack(packing.token_pieces(docs, tokens.tokenizer_path(), 2, 64), 64).count() == 0
    assert decontamination.passages(docs, benchmark).count() == 0
    assert embeddings.near_duplicate_vectors(vectors).count() == 0
    assert sharding.assign_shards(docs, 100).count() == 0
    assert quality.fit_quality(labelled) is None
    assert toxicity.fit_toxicity(labelled) == toxicity.LEXICON_ONLY
