"""Assigning documents to shards of equal size by vector bin packing.

Copies of a text form a group that stays in one shard, unless the group would
fill more than half a shard; only then is it spread. Each group is a vector of bytes, tokens and
rows, and goes where its dot product with the shards' free capacity is
highest, large groups first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.sources.tables import written

WORD = r"[^\x20\x09-\x0D]+"
SIZES = ["bytes", "tokens", "rows"]
WHOLE = 0.5           # copies that fill up to this part of a shard stay together
PIECES = 256          # into how many pieces a larger group of copies is spread
LARGE = 1000          # a group above one part in so many of a shard is placed on its own
CHUNK_GROUPS = 20_000  # small groups that one task packs
WEIGHTS = np.array([9.0, 1.0, 1.0])  # bytes, tokens and rows in the dot product; bytes must fit best


def pack(groups: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Shard of each group; ``groups`` [group, size] and ``free`` [shard, size] are shares.

    Groups are placed from the largest on; ``free`` is updated in place.
    """
    out = np.zeros(len(groups), np.int64)
    for g in np.argsort(-groups.max(axis=1), kind="stable"):
        out[g] = best = int((free @ (WEIGHTS * groups[g])).argmax())
        free[best] -= groups[g]
    return out


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document with its shard and its place in there.

    Columns: doc_id, size (UTF-8 bytes of the text and one more for a line
    end), text_crc32 (unsigned), shard and slot, both counted from 0; slots of
    a shard have no gap. Bytes, tokens (words) and rows of all shards come out
    nearly equal. Copies of a text share a shard if they fill at most ``WHOLE``
    of one. A null text counts as empty. Reruns give the same shards.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("bytes"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("tokens"), F.lit(1).cast("bigint").alias("rows"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"),
        F.xxhash64("doc_id", text).alias("draw")), "sizes")
    total = rows.agg(*[F.sum(c).alias(c) for c in SIZES]).first()
    if not total.rows:
        return rows.select("doc_id", F.col("bytes").alias("size"), "text_crc32",
                           F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))
    whole = np.array([max(total[c], 1) for c in SIZES], float)
    share = F.greatest(*[F.col(c) / float(w) for c, w in zip(SIZES, whole)])
    sums = [F.sum(c).alias(c) for c in SIZES]

    # Shares add up to 1 in each of three sizes, so at most 3 * shards * LARGE
    # groups are large, whatever the number of documents.
    large = share > 1 / (shards * LARGE)
    spread = rows.groupBy("group").agg(*sums).filter(
        (F.col("rows") > 1) & (share > WHOLE / shards)).select(
        "group", F.lit(PIECES).alias("pieces"))
    rows = written(rows.join(F.broadcast(spread), "group", "left").withColumn(
        "piece", F.pmod("draw", F.coalesce("pieces", F.lit(1)))).drop("pieces"), "pieces")
    groups = written(rows.groupBy("group", "piece").agg(*sums).withColumn("large", large), "groups")

    free = np.full((shards, len(SIZES)), 1 / shards)
    first = groups.filter("large").orderBy("group", "piece").toPandas()
    first["shard"] = pack(first[SIZES].to_numpy(float) / whole, free)
    chunks = -(-groups.count() // CHUNK_GROUPS)

    def pack_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values(["group", "piece"], ignore_index=True)
        sizes = chunk[SIZES].to_numpy(float) / whole
        left = free.clip(0)
        own = left * sizes.sum(axis=0) / left.sum(axis=0).clip(1e-12)  # this chunk's part of what is free
        turn = int(chunk["chunk"].iloc[0]) % shards  # ties start at another shard in each chunk
        placed = pack(sizes, np.roll(own, -turn, axis=0))
        return chunk[["group", "piece"]].assign(shard=(placed + turn) % shards)

    schema = "group bigint, piece bigint, shard bigint"
    small = groups.filter("not large").withColumn("chunk", F.pmod(F.hash("group", "piece"), F.lit(chunks)))
    placed = small.groupBy("chunk").applyInPandas(pack_chunk, schema)
    if len(first):
        placed = placed.union(docs.sparkSession.createDataFrame(first[["group", "piece", "shard"]], schema))
    placed = rows.join(written(placed, "placed"), ["group", "piece"])
    return _with_slots(placed, -(-total.rows // (shards * 4000))).select(
        "doc_id", F.col("bytes").alias("size"), "text_crc32", F.col("shard").cast("int"), "slot")


def _with_slots(rows: DataFrame, parts: int) -> DataFrame:
    """Number the rows of each shard from 0, in parts that are numbered at the same time."""
    rows = written(rows.withColumn("part", F.pmod("draw", F.lit(parts))), "shards")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("shard", "part").orderBy("draw", "doc_id")
    return (rows.withColumn("number", F.row_number().over(inside)).join(offsets, ["shard", "part"])
            .withColumn("slot", (F.col("before") + F.col("number") - 1).cast("bigint")))
