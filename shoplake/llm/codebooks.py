"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks are fitted in rounds. Between rounds, every part keeps its b closest
entries in order, an upper bound of the distance to the closest, ordered lower
bounds for the others, and one outer bound for all further entries. When the
entries move, the bounds give way by as much. A part whose upper bound stays
below all lower bounds keeps its entry unseen; the others are compared exactly,
with as many entries as the bounds leave open. Most parts soon need few
entries, and b shrinks with that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.clustering import digest
from shoplake.sources.tables import written
from shoplake.llm.whole_vectors import as_lists, as_matrix, group_totals, moved_means, squared, whole_vectors
from shoplake.session import fresh_dir
from shoplake.sources.fs import delete_folder

UP, DOWN = 1 + 1e-6, 1 - 1e-6  # bounds are stored in single precision
RARE = 0.01  # b covers all but this share of the parts


@dataclass
class Bounds:
    """What a part of each vector knows about the entries: arrays by row, then by closeness.

    ``near`` [row, b]: the b closest entries, ``upper`` [row]: at least the
    distance to the first, ``lower`` [row, b]: at most the distances to the second,
    the third, ..., and to all entries outside ``near``. ``depth`` [row]: how
    many of these the last round could not rule out.
    """

    near: np.ndarray
    upper: np.ndarray
    lower: np.ndarray
    depth: np.ndarray


def compare_all(x: np.ndarray, entries: np.ndarray, b: int) -> Bounds:
    """Bounds from exact distances to all entries; ties go to the lower index."""
    apart = squared(x[:, None], entries)
    order = apart.argsort(axis=1, kind="stable")
    distance = np.full((len(x), max(b + 1, len(entries))), np.inf)
    distance[:, :len(entries)] = np.sqrt(np.take_along_axis(apart, order, axis=1))
    return Bounds(order[:, :b], distance[:, 0] * UP, distance[:, 1:b + 1] * DOWN, np.full(len(x), b))


def follow(x: np.ndarray, entries: np.ndarray, drift: np.ndarray, old: Bounds, b: int) -> Bounds:
    """Bounds after the entries have moved by ``drift`` each, with ``b`` closest entries from now on."""
    upper = (old.upper + drift[old.near[:, 0]]) * UP
    lower = old.lower.copy()
    lower[:, :-1] -= drift[old.near[:, 1:]]
    lower[:, -1] -= drift.max()
    lower *= np.where(lower > 0, DOWN, UP)
    # Ordered again: each bound holds for everything after it too.
    lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1][:, :b]
    near = old.near[:, :b].copy()
    unsure = np.flatnonzero(lower[:, 0] <= upper)
    upper[unsure] = np.sqrt(squared(x[unsure], entries[near[unsure, 0]])) * UP
    depth = (lower <= upper[:, None]).sum(axis=1)

    some = np.flatnonzero((depth > 0) & (depth < b))
    apart = squared(x[some, None], entries[near[some]])
    order = np.lexsort((near[some], apart), axis=1)
    distance = np.sqrt(np.take_along_axis(apart, order, axis=1))
    near[some] = np.take_along_axis(near[some], order, axis=1)
    upper[some], lower[some, :-1] = distance[:, 0] * UP, distance[:, 1:] * DOWN

    far = np.flatnonzero(depth == b)
    again = compare_all(x[far], entries, b)
    near[far], upper[far], lower[far] = again.near, again.upper, again.lower
    return Bounds(near, upper, lower, depth)


def enough(depths: np.ndarray, b: int) -> int:
    """The next b: one more than the depth that all but a few parts stay within, from 2 to b."""
    within = np.cumsum(depths) >= (1 - RARE) * depths.sum()
    return max(min(2, b), min(b, int(within.argmax()) + 1))


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                   scale: int = 4096) -> DataFrame:
    """One row per vector: vec_id, code, error, label_error and codebooks_sha256.

    ``vectors`` has vec_id, embedding and label. Components are multiplied by
    ``scale`` and rounded down, and vectors are cut into ``parts`` equal parts.
    The codebook of a part starts with the vectors of the smallest ids; after
    each round an entry becomes the mean of its parts, rounded down, and an
    unused one stays. ``code`` has two hex digits for the entry of each part,
    ``error`` is the squared distance between a vector and what its code stands
    for, and ``label_error`` its sum over equal labels (nulls together).

    Null vectors and those with null, non-finite or too large components are
    left out, as are vectors of another length than that of the smallest id. A
    length that ``parts`` does not divide is an error. Repeated rows count as
    often as they occur; with fewer vectors than ``entries`` each is an entry;
    an empty table gives no rows. Only codebooks and their sums pass through the driver.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, scale, keep=("vec_id", "label")).filter(F.size("x") > 0)
    smallest = F.col("vec_id").asc_nulls_last()
    first = rows.orderBy(smallest, "x").limit(1).collect()
    if not first:
        return spark.createDataFrame([], "vec_id bigint, code string, error bigint, label_error bigint, "
                                         "codebooks_sha256 string")
    size = len(first[0].x)
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    rows = rows.filter(F.size("x") == size)
    width = size // parts
    first = np.array([r.x for r in rows.orderBy(smallest, "x").limit(entries).collect()], np.int64)
    books = first.reshape(-1, parts, width).swapaxes(0, 1)  # [part, entry, component]
    n = books.shape[1]
    state = rows.withColumns({name: F.lit(None).cast(kind) for name, kind in (
        ("near", "array<tinyint>"), ("upper", "array<float>"), ("lower", "array<float>"), ("depth", "array<tinyint>"))})
    schema = state.schema
    drift, stored = None, n  # how far entries moved; how many bounds a part has stored
    b = max(2, n // 4)

    def bounds(batch: pa.RecordBatch, x: np.ndarray, part: int, now: tuple) -> Bounds:
        books, drift, stored, b = now
        if drift is None:
            return compare_all(x, books[part], b)
        read = lambda name, each, kind: as_matrix(batch[name], parts * each, kind)[:, part * each:(part + 1) * each]
        old = Bounds(read("near", stored, np.int64), read("upper", 1, float)[:, 0], read("lower", stored, float), None)
        return follow(x, books[part], drift[part], old, b)

    def split(batch: pa.RecordBatch) -> np.ndarray:
        return as_matrix(batch["x"], size).reshape(-1, parts, width)

    for _ in range(rounds):
        def advance(batches: Iterator[pa.RecordBatch], now=(books, drift, stored, b)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = split(batch)
                found = [bounds(batch, x[:, p], p, now) for p in range(parts)]
                columns = [as_lists(np.concatenate([getattr(f, name).reshape(len(x), -1) for f in found], axis=1), kind)
                           for name, kind in (("near", pa.int8()), ("upper", pa.float32()), ("lower", pa.float32()),
                                              ("depth", pa.int8()))]
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["x"], *columns],
                                                 names=schema.fieldNames())

        def members(batch: pa.RecordBatch, b=b):
            x, near, depth = split(batch), as_matrix(batch["near"], parts * b), as_matrix(batch["depth"], parts)
            for p in range(parts):
                yield p * n + near[:, p * b], depth[:, p], x[:, p]

        path = fresh_dir(spark, "part_bounds")
        state = written(state.mapInArrow(advance, schema), "part_bounds", path)
        if drift is not None:
            delete_folder(spark, before)  # the last round's bounds, which nothing reads any more
        before = path
        depths, sums = group_totals(state.select("x", "near", "depth"), parts * n, width, b + 1, members)
        moved = moved_means(books.reshape(-1, width), depths.sum(axis=1), sums).reshape(books.shape)
        stored, b = b, b if drift is None else enough(depths.sum(axis=0), b)
        drift, books = np.sqrt(squared(moved, books)), moved

    def coded(batches: Iterator[pa.RecordBatch], now=(books, drift, stored, b)) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = split(batch)
            entry = np.stack([bounds(batch, x[:, p], p, now).near[:, 0] for p in range(parts)], axis=1)
            error = squared(x, books[np.arange(parts), entry]).sum(axis=1)
            codes = [bytes(row).hex() for row in entry.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(codes, pa.string()), pa.array(error)],
                                             names=["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in schema}
    result = written(state.mapInArrow(
        coded, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint"), "codes")
    by_label = result.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return result.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
