"""Pages whose article was once lost or mixed with comments, documents that share an id, and calibration."""

import hashlib
import re
import time

import numpy as np
import pytest

from logweave.llm.decontamination import document_contamination
from logweave.llm.html_text import main_text
from logweave.llm.quality import isotonic

LINE = "This is a long sentence of the article, with some commas, so that it reads like text."
REMARKS = f"<div class='comments'><p>{'I think so, and then, well. ' * 20}</p></div>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<article><h1>Head</h1><p class=it's>{LINE}</p><p>We don't know.</p></article>", f"Head {LINE} We don't know."),
        (f'<body><h1>Head</h1><p data-x=5">{LINE}</p></body>', f"Head {LINE}"),
        (f"<p title='a > b' class=\"c > d\">{LINE}</p>", LINE),
        (f"<main><h1>Head</h1><div>A short lead.</div><div><p>{LINE}</p><p>{LINE}</p></div></main>", f"Head A short lead. {LINE} {LINE}"),
        (f"<main><h1>Head</h1><p>{LINE}</p><div><a href=/1>More to read here</a> <a href=/2>And here</a></div></main>", f"Head {LINE}"),
        (f"<body><h1>Head</h1><p>{LINE}</p>{REMARKS}</body>", f"Head {LINE}"),
        (f"<body><article><h1>Head</h1><p>{LINE}</p></article>{REMARKS}</body>", f"Head {LINE}"),
        (f"<div class=ad-content><h1>Head</h1><p>{LINE}</p></div>", f"Head {LINE}"),
    ],
)
def test_article_is_kept_and_only_the_article(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<div>text ", "<i>te<p>xt ", "<span>a</b>", "<ul><li>x <b>"])
def test_unclosed_tags_take_time_in_proportion(part):
    start = time.process_time()
    main_text(part * 100_000)
    assert time.process_time() - start < 30


def test_contamination_equals_a_search_of_every_text(spark, tmp_path):
    """Two documents with one id, an item that is in another, and one of few words."""
    passage = "one two three four five six seven eight nine ten eleven"
    items = [(10, passage.upper()), (9, "three four five six seven eight nine ten eleven twelve"), (2, "rare words"), (3, None), (4, "absent thing")]
    texts = [(1, "clean short text"), (1, f"before {passage}, twelve after"), (2, f"{passage} x {passage} rare-words"), (None, passage), (None, None), (3, "rare words")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    want = []
    for doc_id, text in texts:
        own, hit, found = words(text), set(), set()
        for item, passage_text in items:
            terms = words(passage_text)
            size = min(10, len(terms))
            for at in range(len(terms) - size + 1) if terms else ():
                for start in range(len(own) - size + 1):
                    if own[start : start + size] == terms[at : at + size]:
                        hit.update(range(start, start + size))
                        found.add(str(item))
        want.append((doc_id, len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    got = [tuple(row)[:6] for row in document_contamination(spark, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_calibrated_levels_never_fall():
    draw = np.random.default_rng(3)
    for _ in range(50):
        levels = isotonic(draw.random(200), (draw.random(200) < 0.3).astype(float))[1]
        assert (np.diff(levels) >= 0).all() and 0 < levels[0] and levels[-1] < 1
