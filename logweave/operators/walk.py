"""Stationary distribution of a random walk with teleport (PageRank).

score(v) = (1 - d)/N + d * (sum over edges u->v of score(u) * w(u,v)/W(u)
                            + sum over dangling u (W(u) = 0) of score(u)/N)

Power iteration on DataFrames: each step joins the edge table with the current
scores and sums contributions per target, so work per step is proportional to
the number of edges. The dangling mass is one scalar per step. Scores are
cached between steps and checkpointed to the shared checkpoint folder every
few steps, so the plan stays small and a lost executor costs a few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def stationary_rank(
    edges: DataFrame,
    src: str = "from_endpoint",
    dst: str = "to_endpoint",
    weight: str = "transitions",
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 300,
    checkpoint_every: int = 4,
) -> DataFrame:
    """``node`` and ``score`` (summing to 1) for every node of ``edges``."""
    spark = edges.sparkSession
    out_w = edges.groupBy(F.col(src).alias("node")).agg(F.sum(weight).cast("double").alias("out_w"))
    nodes = (
        edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node"))).distinct()
        .join(out_w, "node", "left")
        .select("node", F.coalesce("out_w", F.lit(0.0)).alias("out_w"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    probs = (
        edges.join(out_w, edges[src] == out_w["node"])
        .select(F.col(src).alias("u"), F.col(dst).alias("v"), (F.col(weight) / F.col("out_w")).alias("p"))
        .checkpoint()
    )
    scores = nodes.select("node", "out_w", F.lit(1.0 / n).alias("score"))
    dangling = nodes.filter(F.col("out_w") == 0).count() / n
    held: list[DataFrame] = []
    for i in range(1, max_iter + 1):
        base = (1.0 - damping) / n + damping * dangling / n
        # Contributions along edges and each node's own row meet in one
        # aggregation by node (no second join to bring back out_w and the old score).
        contrib = probs.join(scores.select(F.col("node").alias("u"), "score"), "u").select(
            F.col("v").alias("node"), (F.col("score") * F.col("p")).alias("inflow"),
            F.lit(None).cast("double").alias("out_w"), F.lit(None).cast("double").alias("old"),
        )
        own = scores.select("node", F.lit(0.0).alias("inflow"), "out_w", F.col("score").alias("old"))
        new = contrib.unionByName(own).groupBy("node").agg(
            F.sum("inflow").alias("inflow"), F.max("out_w").alias("out_w"), F.max("old").alias("old")
        ).select("node", "out_w", "old", (F.lit(base) + damping * F.col("inflow")).alias("score"))
        # The change since the last step and the next dangling mass are observed
        # on the same job that computes the step.
        obs = Observation(f"walk_step_{i}")
        new = new.observe(
            obs,
            F.sum(F.abs(F.col("score") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("out_w") == 0, F.col("score")).otherwise(F.lit(0.0))).alias("dangling"),
        ).persist()
        new.count()
        stats = obs.get
        for old in held:
            old.unpersist()
        held = [new]
        # The scores are read twice per step, so an uncut plan doubles with every
        # step: a reliable checkpoint every few steps bounds it (and bounds the
        # work a lost executor can cost).
        if i % checkpoint_every == 0:
            new = new.checkpoint()
        scores = new.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    return scores.select("node", "score")
