"""Mixing sources to target weights on a low-discrepancy schedule.

The mix is a row of slots, each one block of equally many words; only the last
block of a source is shorter, so that every source gives as many words as its
target. The blocks of all sources, laid side by side, are visited in steps of
about the golden ratio of their number, so each stretch of the mix holds the
sources in nearly exact proportion. The n-th slot of a source takes the n-th
block of its shuffled documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.sources.tables import written

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (1 + math.sqrt(5)) / 2
MOST_SLOTS = 1 << 31    # about; so that a slot times a step fits 64 bits
SLOT_RUN = 1 << 16      # slots that are numbered together
BUCKET_ROWS = 1000      # documents of a source that are laid out together


@dataclass
class Mix:
    """Where every document lies in its source, and which blocks the mix takes.

    ``layout``: doc_id, source, text_hash, source_no, size, start (words of the source
    before it), source_size, target and drawn (words of the source that the mix
    takes, from its start; past its end it begins again). ``schedule``:
    source_no, block and slot.
    """

    layout: DataFrame
    schedule: DataFrame
    block_words: int


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """``sizes`` (source, source_size) with source_no and target words.

    Sources by code point, null last, take the ``weights`` in turn and share
    ``share`` of all words. No target exceeds ``repeats`` times its source;
    the excess goes to the others by weight. There is one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.get(pick, F.col("source_no") % len(weights))).withColumn(
        "most", F.col("source_size") * float(repeats))
    # From the source that is full first: with everything before it full, the
    # others get this much per unit of weight.
    full_first = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    from_here = full_first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(from_here))
    rows = rows.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    # Later rows take too many sources as full, so their levels are lower.
    return rows.withColumn("level", F.max(fits).over(everything)).select(
        "source", "source_no", "source_size",
        F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))


def even_step(slots: int) -> int:
    """A step, about ``slots`` over the golden ratio, that visits all places once and evenly.

    The visits are even if the continued fraction of step / slots has only small terms.
    """
    def largest_term(step: int) -> int:
        a, b, largest = step, slots, 0
        while b:
            largest = max(largest, a // b)
            a, b = b, a % b
        return largest

    near = round(slots / GOLDEN)
    return min((s for s in range(max(1, near - 32), near + 33) if math.gcd(s, slots) == 1), key=largest_term)


def slot_schedule(targets: DataFrame) -> DataFrame:
    """(slot, source_no, block): a slot for each of the ``blocks`` of every source."""
    slots = targets.agg(F.sum("blocks")).first()[0] or 1
    so_far = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    ends = targets.select("source_no", "blocks", F.sum("blocks").over(so_far).alias("end")).filter("blocks > 0")
    run = F.lit(SLOT_RUN).cast("bigint")
    # In two steps, so that no array grows with a source.
    parts = ends.select("source_no", "end", F.explode(F.sequence(F.col("end") - F.col("blocks"), F.col("end") - 1, run)).alias("from"))
    parts = parts.repartition(-(-slots // SLOT_RUN))
    places = parts.select("source_no", F.explode(F.sequence(
        "from", F.least(F.col("from") + run, F.col("end")) - 1)).alias("place"))
    chosen = places.select("source_no", F.pmod(F.col("place") * even_step(slots), F.lit(slots)).alias("slot")).withColumn(
        "run", F.call_function("div", F.col("slot"), run))
    chosen = written(chosen, "slots")
    earlier = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = chosen.groupBy("source_no", "run").agg(F.count("*").alias("n")).select(
        "source_no", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source_no", "run").orderBy("slot")
    return chosen.withColumn("number", F.row_number().over(inside)).join(runs, ["source_no", "run"]).select(
        "slot", "source_no", (F.col("before") + F.col("number") - 1).alias("block"))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
             repeats: int = 2, block_words: int = 4096, least_slots: int = 1 << 15) -> Mix:
    """Lay out the sources of ``docs`` (doc_id, text, source) and schedule their blocks.

    Small inputs get smaller blocks, so that there are ``least_slots`` slots.
    Each source with words gives its target, rounded, and at least one word.
    A null text has no words; a null source is a source of its own.
    """
    rows = written(docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64("doc_id", "text").alias("draw")), "sizes")
    total = rows.agg(F.sum("size").alias("words"), F.count("*").alias("n")).first()
    wanted = int((total.words or 0) * share)
    block_words = max(1, min(block_words, wanted // least_slots), wanted // MOST_SLOTS)
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats)
    drawn = F.greatest(F.round("target").cast("bigint"), F.least("source_size", F.lit(1)))
    targets = written(targets.withColumn("drawn", drawn).withColumn(
        "blocks", F.call_function("div", F.col("drawn") + (block_words - 1), F.lit(block_words))), "targets")
    schedule = written(slot_schedule(targets), "schedule")
    rows = _laid_out(rows, targets.drop("blocks"), -(-total.n // BUCKET_ROWS) or 1)
    return Mix(rows, schedule, block_words)


def _laid_out(rows: DataFrame, targets: DataFrame, buckets: int) -> DataFrame:
    """Shuffle each source and find the words before every document, in buckets."""
    # One row per source; the planner broadcasts them only if they are few.
    targets = targets.withColumnRenamed("source", "name")
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("words")).select(
        "source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    before = Window.partitionBy("source_no", "bucket").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .join(offsets, ["source_no", "bucket"]).withColumn("start", F.col("offset") + F.col("inside"))
            .drop("bucket", "offset", "inside", "draw"))


def words_taken(turn: Column | int) -> Column:
    """Words of a laid-out document that the mix takes in its source's pass ``turn`` (0 is the first)."""
    begin = F.col("start") + F.lit(turn) * F.col("source_size")
    return F.greatest(F.lit(0), F.least(F.col("size"), F.col("drawn") - begin)).cast("bigint")


def mix_report(docs: DataFrame, repeats: int = 2, **options) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and taken (all in words).

    ``taken`` is summed over the blocks of the schedule that hold a part of the document.
    """
    mix = plan_mix(docs, repeats=repeats, **options)
    rows = written(mix.layout.withColumn("row", F.monotonically_increasing_id()), "layout")
    div = lambda a: F.call_function("div", a, F.lit(mix.block_words))
    turns = rows.filter("size > 0").select(
        "row", "source_no", "drawn", "size", F.explode(F.array(*[F.col("start") + F.lit(t) * F.col("source_size")
                                                                 for t in range(repeats)])).alias("from"))
    until = F.least(F.col("from") + F.col("size"), F.col("drawn"))
    blocks = turns.withColumn("until", until).filter("until > from").select(
        "row", "source_no", "from", "until", F.explode(F.sequence(div(F.col("from")), div(F.col("until") - 1))).alias("block"))
    words = F.least("until", (F.col("block") + 1) * mix.block_words) - F.greatest("from", F.col("block") * mix.block_words)
    taken = blocks.join(mix.schedule, ["source_no", "block"]).groupBy("row").agg(F.sum(words).alias("taken"))
    return rows.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def mix_documents(docs: DataFrame, repeats: int = 2, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``, in the order of the schedule.

    A document comes once for each pass that takes it, always whole. The last
    one of a source's share is taken if at least half of it belongs to the share,
    or if the source would be missing without it. Documents without words belong
    to no block and are left out.
    """
    mix = plan_mix(docs, repeats=repeats, **options)
    pieces = mix.layout.filter("size > 0").withColumn("turn", F.explode(F.array(*[F.lit(t) for t in range(repeats)])))
    taken = words_taken(F.col("turn"))
    pieces = pieces.filter((taken > 0) & ((2 * taken >= F.col("size")) | (F.col("start") + F.col("turn") == 0))).withColumn(
        "from", F.col("start") + F.col("turn") * F.col("source_size"))
    pieces = pieces.withColumn("block", F.call_function("div", F.col("from"), F.lit(mix.block_words)))
    places = written(pieces.join(mix.schedule, ["source_no", "block"]).groupBy(
        F.struct("doc_id", "source", "text_hash").alias("same")).agg(
        F.sort_array(F.collect_list(F.struct("slot", "from"))).alias("places")), "places")

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias("same"))
    # Rows equal in id, source and text share their places in turn.
    alike = Window.partitionBy("same")
    rows = rows.withColumn("number", F.row_number().over(alike.orderBy("same")) - 1).withColumn(
        "rows", F.count("*").over(alike))
    mixed = rows.join(places, "same").select("row", "number", "rows", F.posexplode("places").alias("at", "place"))
    mixed = mixed.filter(F.col("at") % F.col("rows") == F.col("number")).orderBy("place.slot", "place.from")
    return mixed.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
