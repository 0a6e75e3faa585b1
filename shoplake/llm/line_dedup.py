"""Removing lines that repeat across documents, exactly or up to a few edits.

If two lines are at most k edits apart and one of them is cut into k + 1
segments, at least one segment occurs unchanged in the other, near the same
place. Segments of every line form an index; substrings of the same and
slightly longer lines probe it at the few positions where a segment can have
moved to. A bit-parallel edit distance over a narrow band verifies the hits.
Lines with a very common segment, such as one form letter with many names, are
not paired by it: each is mended towards the course most of them take, and
close lines meet in an equal text.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.components import components
from shoplake.sources.tables import written
from shoplake.operators.joins import broadcast_if_small


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether a turns into b by at most ``most`` inserted, deleted or replaced characters.

    State d holds one bit for each diagonal of the band of width 2 * most + 1
    around the main one: bit e is set while the first i + e - most characters
    of ``a`` and the first i of ``b`` are at most d edits apart.
    """
    if abs(len(a) - len(b)) > most:
        return False
    same = _common_prefix(a, b)
    a, b = a[same:], b[same:]
    same = _common_prefix(a[::-1], b[::-1])
    a, b = a[:len(a) - same], b[:len(b) - same]
    band = (1 << (2 * most + 1)) - 1
    places: dict[str, int] = {}
    for j, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << j
    inside = lambda i: (((1 << (len(a) + 1)) - 1) << most >> i) & band  # 0 <= i + e - most <= len(a)
    states = [((1 << (d + 1)) - 1) << most & inside(0) for d in range(most + 1)]
    for i, c in enumerate(b, start=1):
        # Bit e: character i + e - most of a is the i-th of b.
        match = (places.get(c, 0) << (most + 1) >> i) & band
        before, above = 0, 0
        allowed = inside(i)
        for d in range(most + 1):
            old = states[d]
            new = old & match
            if d:
                new |= before | before >> 1 | above << 1
            states[d] = above = new & allowed
            before = old
        if not states[most]:
            return False
    return bool(states[most] >> (len(a) - len(b) + most) & 1)


def _common_prefix(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


def occurrences(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, at, line) for every line of every document, split at line feeds.

    An id that several texts share is told apart by the text's hash.
    """
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       F.posexplode(F.split("text", "\n")).alias("at", "line"))


@dataclass(frozen=True)
class Segment:
    """A segment of a text: its hashed key, and the text without it."""

    key: Column
    rest: Column


def segments(line: Column, edits: int) -> tuple[list[Segment], list[Segment]]:
    """The segments of a line, and the substrings that probe for segments of others.

    A key holds the length of the indexed line, the segment's number and its
    text. A segment that is number i of k + 1 has moved by at most i - 1 places
    from the left, and by at most k + 1 - i from the right.
    """
    n, parts = F.length(line), edits + 1

    def segment(length: Column, i: int) -> tuple[Column, Column]:
        base = F.floor(length / parts).cast("int")
        short = parts - (length - base * parts)  # the later segments are one longer
        start = base * (i - 1) + F.greatest(F.lit(0), F.lit(i - 1) - short)
        return start, base + F.when(F.lit(i) > short, 1).otherwise(0)

    index, probes = [], []
    for shorter in range(edits + 1):
        length = n - shorter
        for i in range(1, parts + 1):
            start, size = segment(length, i)

            def at(moved: int) -> Segment:
                return Segment(F.xxhash64(length, F.lit(i), F.substring(line, start + (moved + 1), size)),
                               F.concat(F.substring(line, F.lit(1), start + moved),
                                        F.substring(line, start + size + (moved + 1), n)))
            if not shorter:
                index.append(at(0))
            for moved in range(max(1 - i, shorter - (parts - i)), min(i - 1, shorter + parts - i) + 1):
                probes.append(at(moved))
    return index, probes


def close_lines(lines: DataFrame, edits: int, crowded: int = 3, share: int = 8) -> DataFrame:
    """Pairs (a, b) of hashes of different lines at most ``edits`` edits apart.

    ``lines`` has columns hash and line; repeats are allowed. Lines that share
    a segment are compared, but for segments that very many lines have; lines with
    such a segment are left to ``close_in_crowds``. A segment is crowded if ``crowded``
    different lines of one in ``share`` have it. That choice changes the work, never the pairs.
    """
    index, probes = segments(F.col("line"), edits)
    keys = lambda found: F.explode(F.array(*[s.key for s in found])).alias("key")
    some = lines.sample(1 / share, seed=1) if share > 1 else lines
    busy = written(some.dropDuplicates(["hash"]).select(keys(index)).groupBy("key").agg(
        F.count("*").alias("n")).filter(F.col("n") >= crowded).select("key"), "crowded_segments")
    once = lines.dropDuplicates(["hash"])  # sends each text once, not its many keys
    # One row without a hash stands for all lines that have a crowded segment.
    indexed = once.select("hash", keys(index)).join(broadcast_if_small(busy), "key", "left_anti").select("hash", "key")
    indexed = indexed.union(busy.select(F.lit(None).cast("bigint"), "key"))
    probing = once.select(F.col("hash").alias("other"), keys(probes))
    met = written(indexed.join(probing, "key").filter("hash is null or hash != other").select(
        F.least("hash", "other").alias("a"), F.when(F.col("hash").isNotNull(), F.greatest("hash", "other")).alias("b"))
        .distinct(), "hits")
    wanted = met.select(F.col("a").alias("hash")).union(met.filter("b is not null").select("b")).distinct()
    # Sent to all tasks only while small; otherwise the texts are shuffled.
    wanted = broadcast_if_small(written(wanted, "hit_lines"))
    texts = written(lines.join(wanted, "hash", "left_semi")
                    .dropDuplicates(["hash"]).select("hash", "line"), "hit_texts")
    hits = met.filter("b is not null")
    if not busy.isEmpty():
        in_crowds = written(met.filter("b is null").select(F.col("a").alias("hash")), "crowd_lines")
        members = texts.join(broadcast_if_small(in_crowds), "hash", "left_semi")
        # All lines in crowds are compared there, so pairs of two such lines need no second look.
        first, second = (broadcast_if_small(in_crowds.select(F.col("hash").alias(c), F.lit(True).alias(f"{c}_in")))
                         for c in "ab")
        hits = (hits.join(first, "a", "left").join(second, "b", "left").filter("a_in is null or b_in is null")
                .select("a", "b").union(close_in_crowds(members, edits)))

    @F.pandas_udf("boolean")
    def close(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([within_edits(a, b, edits) for a, b in zip(left, right)], dtype=bool)

    left, right = texts.toDF("a", "left"), texts.toDF("b", "right")
    return (hits.join(left, "a").join(right, "b").filter(close("left", "right")).select("a", "b"))


ANY = "\ud800"  # stands for any one character; no text can hold it


def main_course(lines: list[str]) -> str:
    """The line reached by going on, wherever lines part, with the character most of them have."""
    left = sorted(set(lines))
    while len(left) > 1:
        at = _common_prefix(left[0], left[-1])
        most = Counter(line[at:at + 1] for line in left).most_common(1)[0][0]
        left = [line for line in left if line[at:at + 1] == most]
    return left[0]


def mended(line: str, models: list[str], edits: int) -> tuple[dict[str, int], set[tuple[int, int, str]]]:
    """Texts that ``line`` becomes when mended towards two models, and where it leaves them.

    Of two lines that leave a model at different places, the one that leaves it
    first differs from the other right there, and the model has the other's
    character. So one edit there brings them closer. If both leave it at one place
    with different characters, ``ANY`` in place of both does, or dropping one.
    This is done in turn from the left towards the first model and from the right
    towards the second, which is given backwards. Each text comes with its number of
    edits. Two lines at most ``edits`` edits apart have an equal text, or leave a
    model at the same place with the same character.
    """
    texts, turns = {line: 0}, set()
    for step in range(edits):
        model, found = models[step % 2], {}
        for text, n in texts.items():
            at = _common_prefix(text, model)
            before, here, after = text[:at], text[at:at + 1], text[at + 1:]
            new = [(text, n)]
            if here:
                turns.add((step, at, here))
                new += [(before + after, n + 1), (before + ANY + after, n)]
            if at < len(model):
                new.append((before + model[at] + here + after, n + 1))
                if here:
                    new.append((before + model[at] + after, n + 1))
            for changed, cost in new:
                backwards = changed[::-1]
                found[backwards] = min(cost, found.get(backwards, cost))
        texts = found
    return {text[::-1] if edits % 2 else text: n for text, n in texts.items()}, turns


def _number(text: str) -> int:
    digest = hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def close_in_crowds(lines: DataFrame, edits: int, most: int = 8, rounds: int = 12, sample: int = 64) -> DataFrame:
    """Pairs (a, b) of hashes that may be close, among all ``lines`` (hash, line; no repeats).

    Each crowd of lines gets two models, from about ``sample`` of its lines. Lines
    with an equal mended text are pairs. Lines that leave a model alike form
    smaller crowds, treated the same way until they have at most ``most`` lines,
    which are all paired. The models change the work, never the pairs.
    """
    @F.udf("array<string>")
    def models(some):
        return [main_course(some), main_course([line[::-1] for line in some])]

    @F.udf("struct<texts: array<struct<text: bigint, cost: int, any: int>>, turns: array<bigint>>")
    def mend(line, towards):
        texts, turns = mended(line, towards or ["", ""], edits)
        return ([(_number(text), n, text.count(ANY)) for text, n in texts.items()],
                [_number(f"{step} {at} {here}") for step, at, here in turns])

    # Close lines have nearly the same length, so they share a band of lengths.
    band = lambda more: F.floor((F.length("line") + more) / (64 + edits))
    bands = F.array_distinct(F.array(band(0), band(edits)))
    rows = written(lines.select("hash", "line", F.explode(bands).alias("crowd")), "crowds")
    pairs = []
    for number in range(1, rounds + 1):
        sizes = written(rows.groupBy("crowd").agg(F.count("*").alias("n")).filter("n > 1"), "crowd_sizes")
        large = F.col("n") > most if number < rounds else F.lit(False)
        few = rows.join(broadcast_if_small(sizes.filter(~large)), "crowd").select("crowd", "hash")
        pairs.append(few.join(few.withColumnRenamed("hash", "other"), "crowd").filter("hash < other")
                     .select(F.col("hash").alias("a"), F.col("other").alias("b")))
        sizes = sizes.filter(large)
        if sizes.isEmpty():
            break
        many = rows.join(broadcast_if_small(sizes), "crowd")
        some = many.filter(F.pmod(F.xxhash64("hash", "crowd"), F.ceil(F.col("n") / sample)) == 0)
        courses = written(some.groupBy("crowd").agg(F.collect_list("line").alias("some"))
                          .select("crowd", models("some").alias("models")), "crowd_models")
        found = written(many.join(broadcast_if_small(courses), "crowd", "left")
                        .select("crowd", "hash", "line", mend("line", "models").alias("mended")), "mended_lines")
        texts = found.select("hash", F.inline("mended.texts"))
        shared = texts.groupBy("text").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).filter("low < high")
        texts = written(texts.join(shared, "text", "left_semi").distinct(), "shared_texts")
        # Both lines' edits and the places left open may be ``edits`` together; the line with more edits asks.
        asking = texts.filter(F.col("cost") + F.col("any") <= edits).select(
            "text", F.col("hash").alias("other"),
            F.explode(F.sequence(F.lit(0), F.least("cost", edits - F.col("any") - F.col("cost")))).alias("cost"))
        pairs.append(texts.join(asking, ["text", "cost"]).filter("hash != other")
                     .select(F.least("hash", "other").alias("a"), F.greatest("hash", "other").alias("b")))
        rows = written(found.select("hash", "line", "crowd", F.explode("mended.turns").alias("turn"))
                       .select("hash", "line", F.xxhash64("crowd", "turn").alias("crowd")), "crowds")
    return written(reduce(DataFrame.union, pairs).distinct(), "crowd_hits")


def repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20, short_repeats: int = 5) -> DataFrame:
    """(doc_id, text_hash, removed): per document, the positions of lines that occur earlier.

    Lines of ``min_chars`` characters or more are classed together when they
    are equal or linked by pairs at most ``edits`` edits apart. Of each class
    the occurrence with the smallest id (then position) stays. Of shorter lines
    with a letter, only exact repeats go, and only if the line occurs more than
    ``short_repeats`` times; other short lines always stay. Documents without such a line, null texts among them, are
    absent. Rows equal in id and text are treated alike.
    """
    every = occurrences(docs).withColumn("hash", F.xxhash64("line"))
    long = F.length("line") >= min_chars
    lines = every.filter(long)
    places = written(every.filter(long | F.col("line").rlike(r"\p{L}")).select(
        "doc_id", "text_hash", "at", "hash", long.alias("long")), "lines")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "at")
    distinct = written(places.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n"),
                                                  F.first("long").alias("long")), "distinct_lines")
    classes = components(close_lines(lines.select("hash", "line"), edits)).withColumnRenamed("node", "hash")
    firsts = (classes.join(distinct, "hash").groupBy("component").agg(F.min("first").alias("class_first")))
    near = classes.join(firsts, "component").select("hash", "class_first")
    # Every hash that occurs twice or is close to another one.
    kept = written(distinct.join(near, "hash", "left").filter(
        F.when(F.col("long"), (F.col("n") > 1) | F.col("class_first").isNotNull()).otherwise(F.col("n") > short_repeats))
                   .select("hash", F.coalesce("class_first", "first").alias("first")), "kept_lines")
    return (places.join(kept, "hash").filter(place != F.col("first"))
            .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("at")).alias("removed")))


def line_report(docs: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """One row per document: doc_id, n_lines, n_removed and the removed positions (from 0).

    A null text has no line. See ``repeated_lines`` for what is removed.
    """
    removed = written(repeated_lines(docs, edits, min_chars), "removed")
    own = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                      F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
                       .cast("bigint").alias("n_lines"))
    return _with_removed(own, removed).select(
        "doc_id", "n_lines", F.size("removed").cast("bigint").alias("n_removed"), "removed")


def drop_repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``; rows and other columns stay."""
    removed = written(repeated_lines(docs, edits, min_chars), "removed")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id",
                       F.xxhash64("text").alias("text_hash"))
    lines = F.split("row.text", "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
    text = F.when(F.size("removed") == 0, F.col("row.text")).otherwise(
        F.array_join(F.transform(rest, lambda at: F.get(lines, at)), "\n"))
    return _with_removed(rows, removed).select(
        *[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def _with_removed(rows: DataFrame, removed: DataFrame) -> DataFrame:
    found = removed.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "removed")
    return (rows.join(found, rows.doc_id.eqNullSafe(found._id) & (rows.text_hash == found._hash), "left")
            .withColumn("removed", F.coalesce("removed", F.array().cast("array<int>"))))
