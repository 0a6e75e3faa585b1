"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

A random rotation spreads a unit vector evenly over its coordinates, so their
signs, with one correction factor, give an unbiased estimate of its inner
product with any other vector and a bound on the error. Each vector's signs and
factor are stored once, with its coordinates rounded to four bits for the other
side of an estimate. Vectors meet in buckets, whose keys are further sign bits.
Only these codes go there; full vectors follow for those members of a bucket
that have a partner whose upper bound reaches the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.components import components
from shoplake.sources.tables import written

BUCKET = 512   # vectors that a bucket holds on average
CELL = 1024    # vectors of one bucket that a task compares with as many others
MARGIN = 3.0   # error bound in standard deviations
CODE = "signs binary, factor double, steps binary, low double, width double"
CELL_KEY = ["size", "key", "bucket", "i", "j"]


def rotation(size: int, number: int) -> np.ndarray:
    """Random rotation ``number`` of vectors with ``size`` coordinates; the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng((size, number)).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def unit_vectors(embedding: pd.Series) -> np.ndarray:
    """Vectors of one size at length one, however large or small their components are."""
    rows = np.stack(embedding).astype(np.float64)
    rows /= np.abs(rows).max(axis=1)[:, None]
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def plan_buckets(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """(bits per key, number of keys) so that a pair at ``cosine`` shares a bucket with
    probability ``recall`` at least, and buckets keep their average size."""
    bits = max(0, math.ceil(math.log2(max(vectors, 1) / BUCKET)))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, 1 if same == 1 else math.ceil(math.log(1 - recall) / math.log(1 - same))


def bucket_keys(unit: np.ndarray, bits: int, keys: int) -> np.ndarray:
    """[vector, key]: each key is ``bits`` signs of a rotated vector."""
    size = unit.shape[1]
    turns = -(-bits * keys // size)
    signs = np.concatenate([unit @ rotation(size, 1 + i).T > 0 for i in range(turns)]
                           or [np.zeros((len(unit), 0), bool)], axis=1)[:, :bits * keys]
    return signs.reshape(len(unit), keys, bits) @ (1 << np.arange(bits, dtype=np.int64))


def encode(unit: np.ndarray) -> pd.DataFrame:
    """The stored code of each unit vector.

    ``signs`` has one bit for each rotated coordinate and ``factor`` is the inner
    product of the sign vector with the rotated one. ``steps`` has four bits for each
    coordinate, which stand for ``low + width * step``; a fixed random shift before
    rounding keeps their errors free of bias.
    """
    size = unit.shape[1]
    turned = unit @ rotation(size, 0).T
    low = turned.min(axis=1)
    width = np.maximum(turned.max(axis=1) - low, 1e-9) / 15
    shift = np.random.default_rng(size).random(size)
    steps = np.floor((turned - low[:, None]) / width[:, None] + shift).clip(0, 15).astype(np.uint8)
    steps = np.pad(steps, ((0, 0), (0, size % 2)))
    return pd.DataFrame({
        "signs": [row.tobytes() for row in np.packbits(turned > 0, axis=1)],
        "factor": np.abs(turned).sum(axis=1) / math.sqrt(size),
        "steps": [row.tobytes() for row in steps[:, ::2] << 4 | steps[:, 1::2]],
        "low": low, "width": width})


def undecided_pairs(a: pd.DataFrame, b: pd.DataFrame, size: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of codes whose vectors may have an inner product of ``cosine`` or more.

    The sign vector x of a rotated vector o estimates <o, q> as <x, q> / <x, o>. The
    error's deviation is sqrt((1 / <x, o>^2 - 1) * (1 - <o, q>^2) / (d - 1)), so among
    the pairs that reach ``cosine`` it is largest right there. Rounding q adds a
    deviation of half a step at most.
    """
    signs = np.unpackbits(_bytes(a["signs"]), axis=1, count=size).astype(np.float32) * 2 - 1
    packed = _bytes(b["steps"])
    steps = np.stack([packed >> 4, packed & 15], axis=2).reshape(len(b), -1)[:, :size]
    other = (b["low"].to_numpy()[:, None] + b["width"].to_numpy()[:, None] * steps).astype(np.float32)
    factor = a["factor"].to_numpy()
    spread = (1 / factor ** 2 - 1).clip(0) * (1 - cosine ** 2) / max(size - 1, 1)
    rounding = (b["width"].max() / 2 / factor) ** 2
    least = (cosine - MARGIN * np.sqrt(spread + rounding)) * factor * math.sqrt(size)
    return np.nonzero(signs @ other.T >= least[:, None].astype(np.float32))


def _bytes(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), -1)


def pairs_of_cell(cell: pd.DataFrame, match: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
                  ) -> tuple[np.ndarray, np.ndarray]:
    """The row pairs that ``match`` finds between the two parts of a cell (or within its single part).

    A pair that shares several buckets counts where its first common key is.
    """
    key, i, j = (int(cell[c].iloc[0]) for c in ("key", "i", "j"))
    part, buckets = cell["part"].to_numpy(), np.stack(cell["buckets"])
    left, right = np.flatnonzero(part == i), np.flatnonzero(part == j)
    if not len(left) or not len(right):
        return left[:0], right[:0]
    a, b = match(left, right)
    a, b = left[a], right[b]
    if i == j:
        a, b = a[a < b], b[a < b]
    first = np.ones(len(a), bool)
    for earlier in buckets.T[:key]:
        first &= earlier[a] != earlier[b]
    return a[first], b[first]


def tie_together(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` items the smallest index that pairs (i, j) connect it with."""
    label = np.arange(n)
    while True:
        least = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(least, i, low)
        np.minimum.at(least, j, low)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def open_members(cell: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """The members of a cell that have an undecided partner there, judged by the codes alone.

    Either vector of a pair can take the side of the signs; within a part the lower row does.
    """
    cell = cell.sort_values("node", kind="stable")
    size = int(cell["size"].iloc[0])
    a, b = pairs_of_cell(cell, lambda x, y: undecided_pairs(cell.iloc[x], cell.iloc[y], size, cosine))
    return cell.iloc[np.union1d(a, b)][[*CELL_KEY, "part", "node"]]


def compare_cell(cell: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Exact links between the given members of a cell, from their full vectors."""
    unit = unit_vectors(cell["embedding"])
    a, b = pairs_of_cell(cell, lambda x, y: np.nonzero(unit[x] @ unit[y].T >= cosine))
    copies = cell["copies"].to_numpy()
    links = np.zeros(len(cell), np.int64)
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    nodes = cell["node"].to_numpy()
    found = pd.DataFrame({"node": nodes, "links": links, "tied_to": nodes[tie_together(a, b, len(cell))]})
    return found[found["links"] > 0]


def near_duplicates(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.95) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and whether it is kept.

    ``vectors`` has vec_id and embedding. Two vectors of equal length are
    linked if their cosine is ``cosine`` or more; every link reported is exact,
    and of the pairs right at the threshold a share of ``recall`` is found, of
    closer ones more. ``n_links`` counts the other linked vectors,
    ``component_id`` is the smallest vec_id reachable, and the vector with that
    id is kept. Vectors that are null, empty, zero, or hold null or non-finite
    values are linked with nothing. Equal vectors are compared once.
    """
    e = F.col("embedding")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(e, lambda x: x != 0), F.lit(False))
    node = F.when(usable, F.concat(F.hex(F.xxhash64(e)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), e))))
    rows = vectors.select("vec_id", "embedding", node.alias("node"))
    groups = written(rows.filter("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"),
        F.any_value("embedding").cast("array<double>").alias("embedding")), "vectors")
    bits, keys = plan_buckets(groups.count(), cosine, recall)

    @F.pandas_udf(f"{CODE}, buckets array<bigint>")
    def codes(embedding: pd.Series) -> pd.DataFrame:
        found = []
        for _, some in embedding.groupby(embedding.map(len)):
            unit = unit_vectors(some)
            found.append(encode(unit).assign(buckets=bucket_keys(unit, bits, keys).tolist()).set_index(some.index))
        return pd.concat(found).loc[embedding.index]

    coded = written(groups.select("node", F.size("embedding").alias("size"), codes("embedding").alias("code"))
                    .select("node", "size", "code.*"), "vector_codes")
    member = coded.select("*", F.posexplode("buckets").alias("key", "bucket"))
    place = ["size", "key", "bucket"]
    parts = member.groupBy(*place).agg(F.ceil(F.count("*") / CELL).cast("int").alias("parts"))
    member = member.join(parts, place).withColumn("part", F.pmod(F.hash("node"), F.col("parts")))
    # A part meets itself and every other part of its bucket in a cell of its own.
    cells = (member.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("i", F.least("part", "with")).withColumn("j", F.greatest("part", "with"))
             .drop("parts", "with"))
    open_ = written(cells.groupBy(*CELL_KEY).applyInPandas(
        lambda cell: open_members(cell, cosine),
        "size int, key int, bucket bigint, i int, j int, part int, node string"), "undecided_vectors")
    full = groups.select("node", "copies", "embedding").join(coded.select("node", "buckets"), "node")
    found = written(open_.join(full, "node").groupBy(*CELL_KEY).applyInPandas(
        lambda cell: compare_cell(cell, cosine), "node string, links bigint, tied_to string"), "vector_links")
    members = components(found.select("node", "tied_to")).toDF("node", "component")
    smallest = members.join(groups.select("node", "first"), "node").groupBy("component").agg(
        F.min("first").alias("component_id"))
    linked = members.join(smallest, "component").select("node", "component_id")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = written(
        groups.select("node", "first", "copies").join(links, "node", "left").join(linked, "node", "left").select(
            "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "first").alias("component_id")), "vector_groups")
    return rows.select("vec_id", "node").join(result, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
