"""Committed offsets, replay start positions and checkpoint batch ranges on built tables."""

import datetime as dt

from logweave.operators import topic as TP

T0 = dt.datetime(2024, 3, 14, 23, 0)


def envelope(spark, n_per_partition=10):
    rows = []
    for p in range(3):
        for o in range(n_per_partition):
            rows.append((b'"x"', "weblogs", p, o, T0 + dt.timedelta(minutes=10 * o + p)))
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")


def commits(spark):
    c = dt.datetime(2024, 3, 15)
    rows = [
        (0, "weblogs", 0, 0, 4, c, c), (0, "weblogs", 1, 0, 3, c, c),
        (1, "weblogs", 0, 4, 6, c, c), (1, "weblogs", 1, 3, 3, c, c),
        (2, "weblogs", 0, 6, 9, c, None), (2, "weblogs", 1, 3, 5, c, None),
        (1, "weblogs", 0, 4, 6, c, c),  # a copy of a row
    ]
    schema = "batch_id long, topic string, partition int, start_offset long, end_offset long, planned_at timestamp, committed_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_resume_reads_from_last_committed_offsets(spark):
    got = sorted((r.partition, r.offset) for r in TP.resume_from_commits(envelope(spark), commits(spark)).collect())
    want = [(0, o) for o in range(6, 10)] + [(1, o) for o in range(3, 10)] + [(2, o) for o in range(10)]
    assert got == want


def test_replay_starts_at_first_offset_at_or_after_time(spark):
    moment = dt.datetime(2024, 3, 15)
    got = sorted((r.partition, r.offset) for r in TP.replay_from_time(envelope(spark), moment).collect())
    # 23:00 + 10*o + p minutes >= 00:00 needs o >= 6 for every partition.
    assert got == [(p, o) for p in range(3) for o in range(6, 10)]
    assert TP.replay_from_time(envelope(spark), dt.datetime(2025, 1, 1)).count() == 0


def test_batches_cover_their_ranges_for_any_bucket_size(spark):
    for bucket in (1, 2, 4096):
        got = sorted((r.batch_id, r.partition, r.offset)
                     for r in TP.offsets_in_batches(envelope(spark), commits(spark), bucket=bucket).collect())
        want = sorted([(0, 0, o) for o in range(4)] + [(0, 1, o) for o in range(3)] + [(1, 0, 4), (1, 0, 5)]
                      + [(2, 0, o) for o in range(6, 9)] + [(2, 1, 3), (2, 1, 4)])
        assert got == want, bucket
