"""Approximate summaries meet their stated bounds."""

import random

from pyspark.sql import functions as F

from logweave.operators.rank import heavy_hitters


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(5)
    values = ["/hot"] * 3000 + ["/warm"] * 150 + ["/edge"] * 100 + ["/rare"] * 40
    values += [f"/u{rnd.randint(0, 5000)}" for _ in range(6710)]
    rnd.shuffle(values)
    n = len(values)
    df = spark.createDataFrame([(v,) for v in values], "endpoint string").repartition(7)
    got = {r.endpoint: r.count_est for r in heavy_hitters(df, "endpoint", percent=1).collect()}
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    for v, f in exact.items():
        if f >= 0.01 * n:
            assert v in got
        if f < 0.005 * n:
            assert v not in got
    for v, est in got.items():
        assert exact[v] - 0.005 * n <= est <= exact[v]


def test_quantiles_and_distinct(spark):
    df = spark.range(0, 20000).select((F.col("id") % 1000).alias("s"), (F.col("id") % 3000).cast("string").alias("h"))
    q = df.agg(F.percentile_approx("s", [0.5, 0.9], 10000).alias("q")).first().q
    assert abs(q[0] - 500) <= 0.01 * 1000 + 1 and abs(q[1] - 900) <= 0.01 * 1000 + 1
    est = df.agg(F.approx_count_distinct("h", 0.01)).first()[0]
    assert abs(est - 3000) <= 0.05 * 3000


def test_distributed_rank_matches_single_task_rank(spark):
    from pyspark.sql import Window

    from logweave.operators.rank import with_rank_distributed

    df = spark.range(0, 5000).select(
        (F.col("id") % 613).cast("string").alias("v"), ((F.col("id") * 7919) % 97).alias("n")
    ).groupBy("v").agg(F.sum("n").alias("requests")).repartition(9)
    order = [F.col("requests").desc(), F.col("v").asc()]
    got = sorted(tuple(r) for r in with_rank_distributed(df, order).collect())
    want = sorted(tuple(r) for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect())
    assert got == want
