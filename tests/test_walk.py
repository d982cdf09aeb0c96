"""Stationary rank against a dense power iteration."""

import numpy as np

from logweave.operators.walk import stationary_rank


def dense(edges, damping=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, t in edges:
        w[idx[a], idx[b]] += t
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = (s[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        s = (1 - damping) / n + damping * (flow + s[out == 0].sum() / n)
    return dict(zip(nodes, s))


def test_stationary_rank(spark):
    # A cycle, a self-loop, a sink with no way out (dangling) and a chain into it.
    edges = [("/a", "/b", 3), ("/b", "/a", 1), ("/b", "/c", 2), ("/c", "/c", 1), ("/c", "/d", 1), ("/e", "/d", 4)]
    df = spark.createDataFrame(edges, "from_endpoint string, to_endpoint string, transitions long")
    got = {r.node: r.score for r in stationary_rank(df).collect()}
    want = dense(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8
