"""Sessions and transitions against a brute-force sort, with a hot host and bucket edges."""

import datetime as dt
import random

from logweave.operators import sessions as SE

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def make_rows(seed=3):
    rnd = random.Random(seed)
    rows, lid = [], 0
    for host, n in [("hot.proxy.test", 400), ("b.x.test", 30), ("c.y.test", 5), ("solo.z.test", 1)]:
        t = T0
        for _ in range(n):
            t += dt.timedelta(seconds=rnd.choice([1, 60, 1799, 1800, 1801, 3600, 7200, 0]))
            rows.append((lid, host, t, f"/p{rnd.randint(0, 6)}", rnd.randint(0, 100)))
            lid += 1
    rows.append((lid, "b.x.test", rows[-2][2], "/dup", 1))  # same time as another row: order by line_id
    rnd.shuffle(rows)
    return rows


def brute(rows):
    by_host = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_host.setdefault(r[1], []).append(r)
    sessions, transitions = [], {}
    for host, rs in by_host.items():
        cur = [rs[0]]
        for prev, r in zip(rs, rs[1:]):
            if r[2] - prev[2] > dt.timedelta(minutes=30):
                sessions.append(cur)
                cur = [r]
            else:
                cur.append(r)
                transitions[(prev[3], r[3])] = transitions.get((prev[3], r[3]), 0) + 1
        sessions.append(cur)
    out = sorted((s[0][1], s[0][2], s[-1][2], len(s), sum(r[4] for r in s), len({r[3] for r in s})) for s in sessions)
    return out, transitions


def test_sessions_and_transitions(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "line_id long, host string, event_time timestamp, endpoint string, content_size long")
    want_sessions, want_transitions = brute(rows)
    for bucket in (600, 3600, 86400):
        got = sorted(tuple(r) for r in SE.sessions(df, bucket_seconds=bucket).collect())
        assert got == want_sessions, bucket
        got_t = {(r.from_endpoint, r.to_endpoint): r.transitions for r in SE.transitions(df, bucket_seconds=bucket).collect()}
        assert got_t == want_transitions, bucket


def test_exact_gap_continues_session(spark):
    rows = [(0, "h.x", T0, "/a", 1), (1, "h.x", T0 + dt.timedelta(minutes=30), "/b", 1),
            (2, "h.x", T0 + dt.timedelta(minutes=60, seconds=1), "/c", 1)]
    df = spark.createDataFrame(rows, "line_id long, host string, event_time timestamp, endpoint string, content_size long")
    got = sorted((r.session_start, r.requests) for r in SE.sessions(df).collect())
    assert got == [(T0, 2), (T0 + dt.timedelta(minutes=60, seconds=1), 1)]


def test_random_hosts_and_bucket_sizes(spark):
    import random

    schema = "line_id long, host string, event_time timestamp, endpoint string, content_size long"
    for seed in (1, 2, 3):
        rnd = random.Random(seed)
        rows, lid = [], 0
        for h in range(rnd.randint(2, 6)):
            t = T0 + dt.timedelta(seconds=rnd.randint(0, 7200))
            for _ in range(rnd.randint(1, 120)):
                # Steps at, just under and just over the gap and the bucket edges.
                t += dt.timedelta(seconds=rnd.choice([0, 1, 599, 600, 1799, 1800, 1801, 3600, 5400, 9000]))
                rows.append((lid, f"h{h}.x.test", t, f"/e{rnd.randint(0, 4)}", rnd.randint(0, 9)))
                lid += 1
        df = spark.createDataFrame(rows, schema)
        want_sessions, want_transitions = brute(rows)
        bucket = rnd.choice([600, 1800, 3600, 7200])
        got = sorted(tuple(r) for r in SE.sessions(df, bucket_seconds=bucket).collect())
        assert got == want_sessions, (seed, bucket)
        got_t = {(r.from_endpoint, r.to_endpoint): r.transitions for r in SE.transitions(df, bucket_seconds=bucket).collect()}
        assert got_t == want_transitions, (seed, bucket)


def test_late_rows_across_chunks(spark):
    import random

    rnd = random.Random(9)
    rows, lid = [], 0
    for f in ("a.gz", "b.gz"):
        t = T0
        for n in range(1, 200):
            t += dt.timedelta(seconds=rnd.choice([10, 60, 600]))
            late = rnd.random() < 0.15
            rows.append((lid, f, n, t - dt.timedelta(hours=rnd.choice([2, 5])) if late else t))
            lid += 1
    rnd.shuffle(rows)
    want = {}
    for f in ("a.gz", "b.gz"):
        best = None
        for r in sorted((r for r in rows if r[1] == f), key=lambda r: (r[2], r[0])):
            if best is not None and (best - r[3]).total_seconds() > 3600:
                want[r[0]] = int((best - r[3]).total_seconds())
            best = r[3] if best is None else max(best, r[3])
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, event_time timestamp")
    assert want
    for chunk in (1, 7, 50, 65536):
        got = {r.line_id: r.lag_seconds for r in SE.late_rows(df, chunk_lines=chunk).collect()}
        assert got == want, chunk
