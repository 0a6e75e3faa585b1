"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles, so similar texts differ in few bits. Fingerprints are cut into
blocks; two that differ in at most d bits agree on all but d blocks, so they
meet in a join on some choice of the remaining blocks, and the join verifies
their distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.components import components
from shoplake.llm.per_text import per_text
from shoplake.sources.tables import written

SEED = 42


def simhash(text: bytes, words_per_shingle: int) -> int:
    """Signed 64-bit fingerprint of a text; 0 when it has no word.

    Words are runs other than ASCII white space, A-Z in lower case. A text
    with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    starts = ends - size
    k = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    votes, n = np.zeros(64, np.int64), len(words) - k + 1
    spans = zip(starts[:n].tolist(), ends[k - 1:].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    for i in range(0, n, 1 << 15):  # bits of a part at a time
        part = hashes[i:i + (1 << 15)].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    bits = np.packbits(2 * votes > n)
    return int(bits.view(">i8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3,
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and the ``fingerprint`` (bigint) of every whole text (null: as empty)."""
    return per_text(docs, "fingerprint bigint",
                    lambda: lambda text: (simhash(text or b"", words_per_shingle),), keep=keep)


def close_pairs(prints: DataFrame, max_bits: int = 2, crowded: int = 16) -> DataFrame:
    """Links (a, b) that tie together all distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has one column of distinct fingerprints. With ``max_bits`` + 3
    blocks, each join key holds the same three blocks. Up to ``crowded``
    fingerprints under one key are compared pairwise. For larger groups that
    would be too many pairs; there, two fingerprints at most two bits apart
    have a neighbour in common that is one bit away from each (or is one of
    them), and all that share a neighbour are tied to the smallest. With other
    distances crowded groups are compared pairwise too.
    """
    (name,) = prints.columns
    blocks = max_bits + 3
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << (b - a)) - 1) << a for a, b in (edges[i:i + 2] for i in chosen))
             for chosen in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select(F.col(name).alias("a"), F.posexplode(F.array(
        *[F.col(name).bitwiseAND(F.lit(m).cast("bigint")) for m in signed])).alias("choice", "part"))
    sizes = keyed.groupBy("choice", "part").agg(F.count("*").alias("n")).filter("n > 1")
    keyed = written(keyed.join(sizes, ["choice", "part"]), "blocks")
    pairwise = keyed if max_bits != 2 else keyed.filter(F.col("n") <= crowded)
    other = pairwise.select("choice", "part", F.col("a").alias("b"))
    found = (pairwise.join(other, ["choice", "part"]).filter("a < b")
             .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b"))
    if max_bits != 2:
        return found.distinct()
    flips = [0, *(1 << i for i in range(63)), -(1 << 63)]
    neighbours = keyed.filter(F.col("n") > crowded).select("a").distinct().select(
        "a", F.explode(F.transform(F.array(*[F.lit(f).cast("bigint") for f in flips]),
                                   lambda f: F.col("a").bitwiseXOR(f))).alias("near"))
    # At most 65 distinct fingerprints have a given neighbour.
    tied = (neighbours.groupBy("near").agg(F.min("a").alias("a"), F.collect_list("a").alias("all"))
            .filter(F.size("all") > 1).select("a", F.explode("all").alias("b")).filter("a < b"))
    return found.union(tied).distinct()


def grouped(docs: DataFrame, words_per_shingle: int, max_bits: int,
            keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with the fingerprint, its component and the component's smallest doc_id."""
    prints = written(fingerprints(docs, words_per_shingle, keep), "fingerprints")
    groups = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "groups")
    members = components(close_pairs(groups.select("fingerprint"), max_bits)).toDF("fingerprint", "component")
    smallest = (members.join(groups, "fingerprint").groupBy("component")
                .agg(F.min("first").alias("component_id")))
    linked = members.join(smallest, "component")
    groups = written(groups.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"),
        F.coalesce("component_id", "first").alias("component_id")), "groups")
    return prints.join(groups, "fingerprint")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest doc_id reachable over links, the
    document's own included. Texts without a word have fingerprint zero and
    are linked like any other. Null ids are never a component's id unless all
    of its ids are null; repeated rows stay, with the same component.
    """
    return grouped(docs, words_per_shingle, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id."""
    same = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    prints = grouped(docs.select("doc_id", "text", same.alias("same")), words_per_shingle, max_bits,
                     keep=("doc_id", "same"))
    firsts = prints.groupBy("component").agg(F.min("same").alias("same"))
    repeats = prints.groupBy("same").agg(F.count("*").alias("n"))
    firsts = written(firsts.join(repeats, "same").select("same", "n"), "firsts")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), same.alias("same"))
    kept = rows.join(firsts, "same")
    if not firsts.filter("n > 1").isEmpty():  # rows equal in id and text: any one of them
        number = F.row_number().over(Window.partitionBy("same").orderBy("same"))
        kept = kept.filter("n = 1").select("row").union(
            kept.filter("n > 1").withColumn("number", number).filter("number = 1").select("row"))
    return kept.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
