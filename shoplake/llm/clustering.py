"""Clusters of whole-number vectors, with a table of distances to fixed pivots.

The distances of every vector to a few pivots are stored once. By the triangle
inequality, a vector and a centroid are at least as far apart as their
distances to any pivot differ. In each round these bounds rule out most
centroids for most vectors; the others are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.tables import written
from shoplake.llm.whole_vectors import as_lists, as_matrix, group_totals, moved_means, squared, whole_vectors

BLOCK = 1 << 15    # pairs that are compared exactly at a time
ROUNDING = 1e-9    # relative error allowed for in distances


def far_apart(points: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` different points, each the one with the largest sum of distances to those before it."""
    chosen = [points[0]]
    total = np.zeros(len(points))
    while len(chosen) < most:
        apart = squared(points, chosen[-1])
        total = np.where(apart == 0, -np.inf, total + np.sqrt(apart))
        if total.max() <= 0:
            break
        chosen.append(points[total.argmax()])
    return np.array(chosen)


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) of each vector; ties go to the smaller number."""
    centroid_to_pivots = np.sqrt(squared(centroids[:, None], pivots))
    least = np.zeros((len(x), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(least, np.abs(to_pivots[:, p, None] - centroid_to_pivots[:, p]), out=least)
    # The centroid with the least bound gives a distance that all others must reach.
    near = np.sqrt(squared(x, centroids[least.argmin(axis=1)]))
    rows, candidates = np.nonzero(least * (1 - ROUNDING) - ROUNDING <= near[:, None] * (1 + ROUNDING))
    distance = np.full(least.shape, np.iinfo(np.int64).max)
    for i in range(0, len(rows), BLOCK):
        r, c = rows[i:i + BLOCK], candidates[i:i + BLOCK]
        distance[r, c] = squared(x[r], centroids[c])
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(x)), cluster]


def digest(values: np.ndarray) -> str:
    """Lower-case hex SHA-256 of whole numbers, in decimal and joined by commas."""
    return hashlib.sha256(",".join(map(str, values.ravel().tolist())).encode()).hexdigest()


def cluster_vectors(vectors: DataFrame, size: int = 64, scale: int = 256, clusters: int = 40,
                    rounds: int = 5, pivots: int = 12) -> DataFrame:
    """One row per vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    ``vectors`` has vec_id and embedding. Components are multiplied by
    ``scale`` and rounded down. The first centroids are the vectors whose
    id has the smallest SHA-256 after the prefix ``2:``; after each round a
    centroid becomes the mean of its vectors, rounded down, and one without
    vectors stays. ``distance`` is squared; the inertias are its sums over the
    cluster and over all vectors.

    Vectors of another length than ``size``, null ones and those with null,
    non-finite or too large components are left out. Repeated rows count as
    often as they occur; a null id comes last among the first centroids. With
    fewer vectors than ``clusters`` each starts a cluster; an empty table gives
    no rows. Only centroids and their sums pass through the driver.
    """
    rows = whole_vectors(vectors.filter(F.size("embedding") == size), scale)
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "x").limit(clusters).select("x").collect()
    spark = vectors.sparkSession
    if not first:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, "
                                         "inertia bigint, centroid_sha256 string")
    centroids = np.array([r.x for r in first], np.int64)
    fixed = far_apart(centroids, pivots)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.sqrt(squared(as_matrix(batch["x"], size)[:, None], fixed))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["x"], as_lists(apart, pa.float64())],
                                             names=["vec_id", "x", "to_pivots"])

    kept_id = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}"
    table = written(rows.mapInArrow(measured, f"{kept_id}, x array<int>, to_pivots array<double>"), "pivot_table")

    def assigned(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = as_matrix(batch["x"], size)
        return x, *nearest(x, as_matrix(batch["to_pivots"], len(fixed), float), centres, fixed)

    for _ in range(rounds):
        def members(batch, centres=centroids):
            x, cluster, _ = assigned(batch, centres)
            yield cluster, np.zeros(len(x), np.int64), x
        counts, sums = group_totals(table.select("x", "to_pivots"), len(centroids), size, 1, members)
        centroids = moved_means(centroids, counts[:, 0], sums)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    result = written(table.mapInArrow(labelled, f"{kept_id}, cluster int, distance bigint"), "clusters")
    inertia = dict(result.groupBy("cluster").agg(F.sum("distance")).collect())  # one row for each cluster
    facts = [(c, total, sum(inertia.values()), digest(centroids[c])) for c, total in inertia.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return result.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
