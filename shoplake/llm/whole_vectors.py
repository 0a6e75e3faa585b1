"""Vectors of whole numbers, so that distances and means are exact in any order of summing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 24  # components below this keep all squared distances within 64 bits


def whole_vectors(vectors: DataFrame, scale: int, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """``keep`` columns and ``x``: each component of ``embedding`` times ``scale``, rounded down.

    Vectors that are null or hold a null, non-finite or too large component
    (``LARGEST`` after scaling) are left out.
    """
    e = F.col("embedding")
    usable = F.forall(e, lambda v: F.coalesce(F.abs(v.cast("double") * scale) < LARGEST, F.lit(False))
                      & ~F.isnan(v))
    return vectors.filter(usable).select(
        *keep, F.transform(e, lambda v: F.floor(v.cast("double") * scale).try_cast("int")).alias("x"))


def as_matrix(column: pa.Array, width: int, kind: type = np.int64) -> np.ndarray:
    """A list column whose lists all have ``width`` values, as [row, value]."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(kind)


def as_lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as a list column."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()).cast(kind))


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the whole vectors in the last axis of ``a`` and ``b``."""
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


def group_totals(rows: DataFrame, groups: int, width: int, depths: int,
                 read: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]],
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Per group: how many vectors it has by depth [group, depth], and their sum [group, component].

    ``read`` gives (group, depth, vector) arrays for a batch of ``rows``. Every
    task returns one row for each of its groups, and Spark adds them up, so
    what reaches the driver is the size of the result, however many vectors there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((groups, depths), np.int64), np.zeros((groups, width), np.int64)
        for batch in batches:
            for group, depth, x in read(batch):
                np.add.at(counts, (group, depth), 1)
                order = np.argsort(group, kind="stable")
                found, starts = np.unique(group[order], return_index=True)
                if len(found):
                    sums[found] += np.add.reduceat(x[order], starts, axis=0)
        some = np.flatnonzero(counts.any(axis=1))
        values = np.concatenate([counts[some], sums[some]], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), as_lists(values, pa.int64())],
                                         names=["group", "sums"])

    found = rows.mapInArrow(run, "group int, sums array<bigint>").select("group", F.posexplode("sums").alias("at", "sum"))
    totals = np.zeros((groups, depths + width), np.int64)
    for group, at, value in found.groupBy("group", "at").agg(F.sum("sum")).collect():
        totals[group, at] = value
    return totals[:, :depths], totals[:, depths:]


def moved_means(centres: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The mean of each group, rounded down; groups without vectors keep their centre."""
    means = centres.copy()
    used = counts > 0
    means[used] = sums[used] // counts[used, None]
    return means
