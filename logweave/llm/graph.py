"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.stage import materialize


def _only_stars(edges: DataFrame) -> bool:
    """Whether every id has one link to a smaller id and none to a larger one, or only links to larger ones."""
    up = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    down = edges.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    ends = up.unionByName(down).groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.agg(F.count_if(F.col("up") + F.col("down") > 1)).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id can reach, as (id, component).

    ``links`` holds (a, b) in any direction, repeated or not. Each round
    replaces every neighbourhood by a star around its smallest id, first
    towards larger and then towards smaller neighbours, until only stars are
    left. Only aggregates and joins see a neighbourhood, so a link to thousands
    of rows is no problem, and there are never more links than at the start.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").where("b != m").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
        edges = materialize(smaller.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
