"""Long count vectors, one per task, summed over all tasks in a tree."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Numbers in one slice of a vector.
SLICE = 65_536
#: Tasks whose vectors are added up first, before the sums of all such groups are.
BRANCH = 32
PARTS = "slot int, branch int, counts binary"


def as_parts(vector: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's vector as rows of :data:`PARTS`; slices without counts are left out."""
    return slices_as_parts(vector[start : start + SLICE] for start in range(0, len(vector), SLICE))


def slices_as_parts(slices: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The same for a vector that comes in its slices."""
    branch = TaskContext.get().partitionId() // BRANCH
    for slot, part in enumerate(slices):
        if part.any():
            yield _row(slot, branch, part)


def packed(part: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs, after a byte that tells how many."""
    width = next(size for size in (1, 2, 4, 8) if part.min() >= 0 and part.max() < 256**size or size == 8)
    return bytes([width]) + part.astype(f"<i{width}" if width == 8 else f"<u{width}").tobytes()


def unpacked(counts: bytes) -> np.ndarray:
    """The counts that :func:`packed` made bytes of."""
    return np.frombuffer(counts, "<i8" if counts[0] == 8 else f"<u{counts[0]}", offset=1).astype(np.int64)


def _row(slot: int, branch: int, part: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([slot], pa.int32()), pa.array([branch], pa.int32()), pa.array([packed(part)], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["slot", "branch", "counts"])


def summed(parts: DataFrame) -> DataFrame:
    """One row per slot with the sum of its slices. A task adds slices as they come and holds one sum per slot."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for slot, branch, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                part, key = unpacked(counts), (slot, branch)
                sums[key] = sums[key] + part if key in sums else part
        for (slot, branch), total in sums.items():
            yield _row(slot, branch, total)

    branches = parts.repartition("slot", "branch").mapInArrow(add, PARTS)
    return branches.selectExpr("slot", "0 AS branch", "counts").repartition("slot").mapInArrow(add, PARTS)


def collected(sums: DataFrame, length: int) -> np.ndarray:
    """The vector of ``length`` numbers that :func:`summed` rows hold, on the driver."""
    vector = np.zeros(length, np.int64)
    for row in sums.toLocalIterator():
        part = unpacked(row.counts)
        vector[row.slot * SLICE : row.slot * SLICE + len(part)] = part
    return vector
