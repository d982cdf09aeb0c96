"""Periodic runs against a search that tries every period."""

import random

import numpy as np
import pytest

from logweave.llm.runs import periodic_runs, run_report, runs_of


def tried(words, min_length=6, min_exponent=4):
    """Every run, found by comparing the words with themselves one period later."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(min_length, min_exponent * period):
                found.setdefault((start, length), period)
            start = max(stop, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize(("least", "periods"), [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_those_of_trying_every_period(least, periods):
    pick = random.Random(least)
    for _ in range(2000):
        words = [pick.randrange(pick.choice([1, 2, 3, 5])) for _ in range(pick.randint(1, 50))]
        start, period = pick.randrange(len(words)), pick.randint(1, 8)
        if start + period < len(words):
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        assert runs_of(np.array(words), least, periods) == tried(words, least, periods)


def test_very_long_run_is_one_run():
    assert runs_of(np.arange(300_000) % 7) == [(0, 300_000, 7)]


def test_odd_documents(spark):
    rows = [(1, None), (1, ""), (None, " a\ta\n" * 3), (2, "x " + "b c " * 5 + "b"), (2, "x " + "b c " * 5 + "b"), (3, "a a\xa0a a a a a a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS n_words")
    got = sorted((r.doc_id or 0, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect())
    assert got == [
        (0, 6, [(0, 6, 1)], "a"), (1, 0, [], ""), (1, 0, [], ""), (2, 12, [(1, 11, 2)], "x b c"), (2, 12, [(1, 11, 2)], "x b c"),
        (3, 7, [], "a a\xa0a a a a a a"),
    ]
    assert periodic_runs(docs.limit(0)).count() == 0
    report = {row.doc_id: row for row in run_report(docs.where("doc_id != 3")).collect()}
    assert (report[2].n_runs, report[2].start, report[2].exponent_milli) == (1, 1, 5500)
    assert report[1].n_runs == 0 and report[1].start is None
