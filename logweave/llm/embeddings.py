"""Near-duplicate embeddings by an exact metric range join.

Vectors are compared within their label. On the unit sphere a cosine threshold
is a distance, so pivots can divide the vectors into cells: each vector belongs
to its nearest pivot's cell, and the triangle inequality tells which other cells
may hold a vector within reach, to which it is copied. Every cell is then joined
on its own. Equal vectors are one row, and large cells are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.graph import connected_components
from logweave.operators.stage import materialize

#: A task compares at most about BLOCK with BLOCK vectors.
BLOCK = 2000


def _unit(vectors: pd.Series) -> np.ndarray:
    values = np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, space, vector) that can be linked.

    Rows without id, label or vector, and vectors that are zero or hold a null
    or non-finite component, are left out. ``space`` keeps labels and dimensions
    apart; ``vector`` holds 64-bit numbers.
    """

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for vec_id, label, values in zip(batch["vec_id"], batch["label"], batch["embedding"], strict=True):
                vector = np.asarray(values, dtype=np.float64)  # a null component becomes NaN
                scale = np.abs(vector).max(initial=0)
                if np.isfinite(scale) and scale > 0:
                    vector = vector / scale if not 1e-100 < scale < 1e100 else vector
                    rows.append((vec_id, f"{label}/{len(vector)}", vector.tobytes()))
            yield pd.DataFrame(rows, columns=["vec_id", "space", "vector"])

    asked = vectors.where("vec_id is not null and label is not null and embedding is not null")
    return asked.select("vec_id", F.col("label").cast("string").alias("label"), "embedding").mapInPandas(convert, "vec_id bigint, space string, vector binary")


def cells(vectors: DataFrame, pivots: dict[int, np.ndarray], reach: float) -> DataFrame:
    """Each vector once per cell that needs it: adds ``cell`` and ``home``.

    A vector within ``reach`` of one in another cell is at most twice ``reach``
    further from that cell's pivot than from its own.
    """

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["vector"].str.len()
            for width, part in batch.groupby(size):
                own = pivots.get(width // 8)
                if own is None:
                    yield part.assign(cell=0, home=True)
                    continue
                gaps = np.sqrt(np.maximum(0, 2 - 2 * _unit(part["vector"]) @ own.T))
                nearest = gaps.argmin(axis=1)
                rows, cell = np.nonzero(gaps <= gaps.min(axis=1, keepdims=True) + 2 * reach + 1e-9)
                yield part.iloc[rows].assign(cell=cell, home=cell == nearest[rows])

    return vectors.mapInPandas(assign, "vec_id bigint, space string, vector binary, copies bigint, cell int, home boolean")


def links_in_cells(members: DataFrame, similar: float) -> DataFrame:
    """Per vector its number of links (a, null, n), and links (a, b, 0) that span its group."""
    sizes = members.groupBy("space", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    dealt = members.join(sizes, ["space", "cell"]).withColumn("own", own).withColumn("all", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["space", "cell", "vec_id", "vector", "copies"]
    asking = dealt.where("home").select(*columns, F.col("own").alias("i"), F.col("all").alias("j"), F.lit(True).alias("asks"))
    asked = dealt.select(*columns, F.col("all").alias("i"), F.col("own").alias("j"), F.lit(False).alias("asks"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        left, right = group[asks], group[~asks]
        out: list[tuple[int, int | None, int]] = []
        if len(left) and len(right):
            near = _unit(left["vector"]) @ _unit(right["vector"]).T >= similar
            ids, others = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            near[ids[:, None] == others[None, :]] = False
            counts = near @ right["copies"].to_numpy()
            groups = np.arange(len(others))
            for row in np.flatnonzero(counts):
                out.append((ids[row], None, counts[row]))
                linked = np.flatnonzero(near[row])
                joined, first = np.unique(groups[linked], return_index=True)
                out += [(ids[row], others[linked[at]], 0) for at in first]
                groups[np.isin(groups, joined)] = joined[0]
        return pd.DataFrame(out, columns=["a", "b", "n"]).astype({"a": "int64", "b": "Int64", "n": "int64"})

    return asking.unionByName(asked).groupBy("space", "cell", "i", "j").applyInPandas(compare, "a bigint, b bigint, n bigint")


def near_duplicate_vectors(vectors: DataFrame, similar: float = 0.93, pivots: int = 8) -> DataFrame:
    """Groups of vectors linked by a cosine of ``similar`` or more within their label.

    ``vectors`` needs vec_id, embedding and label. Returns vec_id, n_links,
    component_id (the smallest vec_id reachable) and kept. A row without id is
    linked with nothing and kept. Repeated rows are copies that link with each
    other; different vectors under one id share their links.
    """
    usable = materialize(usable_vectors(vectors).withColumn("key", F.sha1(F.concat(F.col("space").cast("binary"), "vector"))))
    same = usable.groupBy("key").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("space").alias("space"), F.first("vector").alias("vector"))
    same = materialize(same)
    distinct = same.select("vec_id", "space", "vector", "copies")
    chosen: dict[int, list[np.ndarray]] = {}
    for row in distinct.select("vector").orderBy(F.xxhash64("vec_id")).limit(pivots).collect():
        chosen.setdefault(len(row.vector) // 8, []).append(_unit(pd.Series([bytes(row.vector)]))[0])
    reach = float(np.sqrt(2 - 2 * similar))
    found = materialize(links_in_cells(cells(distinct, {n: np.stack(p) for n, p in chosen.items()}, reach), similar))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy("a").agg(F.sum("n").alias("n"))
    facts = same.join(counts, F.col("vec_id") == F.col("a"), "left").join(groups, F.col("vec_id") == F.col("id"), "left")
    facts = facts.select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    linked = usable.select("vec_id", "key").join(facts, "key").drop("key")
    rest = vectors.select("vec_id").join(usable.select("vec_id"), "vec_id", "left_anti")
    rest = rest.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(rest).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.93 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
