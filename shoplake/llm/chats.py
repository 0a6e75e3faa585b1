"""Chat transcripts from logged conversations, without their earlier snapshots.

A chat service often logs a conversation again after every turn, so most logs
are the beginning of a longer one. Every beginning of a conversation gets a
hash that rolls on from turn to turn; a conversation whose own hash is that of
a beginning of another one is a snapshot, and only the longest are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.sources.tables import written

START, END = "<|im_start|>", "<|im_end|>"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, at, role, text): the turns of each conversation, counted from 1.

    Turns go by number, then role and text. Repeated rows count once, a null
    role is "unknown" and a null text empty; rows without a conv_id are left out.
    """
    clean = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    this = F.struct("turn", "role", "text")
    return (clean.withColumn("again", this.eqNullSafe(F.lag(this).over(order))).filter("not again")
            .withColumn("at", F.row_number().over(order)).drop("again", "turn"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies) of the conversations that no other one continues.

    Of conversations with the same turns the smallest conv_id stays, and
    ``n_copies`` tells how many there are.
    """
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("conv_id")
    # A turn's hash holds its position, so the exclusive or of all hashes so
    # far stands for the beginning up to here; two of them make 128 bits.
    rolling = [F.bit_xor(F.xxhash64(F.lit(seed), "at", "role", "text")).over(so_far) for seed in (1, 2)]
    beginnings = written(numbered_turns(turns).select(
        "conv_id", "at", F.struct(*[h.alias(f"h{i}") for i, h in enumerate(rolling)]).alias("hash"),
        F.count("*").over(whole).alias("n_turns")), "beginnings")
    complete = beginnings.filter("at = n_turns").groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"), F.first("n_turns").alias("n_turns"), F.count("*").alias("n_copies"))
    continued = beginnings.filter("at < n_turns").select("hash").distinct()
    return complete.join(continued, "hash", "left_anti").select("conv_id", "n_turns", "n_copies")


def render_chats(turns: DataFrame) -> DataFrame:
    """One row per longest conversation: conv_id, n_turns, n_copies and the rendered chat.

    Every turn becomes ``<|im_start|>role``, a line feed, the text and
    ``<|im_end|>``. In roles and texts every ``<|`` becomes ``< |``, so that
    none of them can hold or form a mark. A chat is
    one value, so a conversation must fit in a task's memory.
    """
    kept = written(longest_conversations(turns), "longest")
    plain = lambda c: F.replace(F.col(c), F.lit("<|"), F.lit("< |"))
    said = F.concat(F.lit(START), plain("role"), F.lit("\n"), plain("text"), F.lit(END + "\n"))
    own = turns.join(kept.select("conv_id"), "conv_id", "left_semi")
    chats = numbered_turns(own).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at", said.alias("said")))).alias("turns"))
    return kept.join(chats, "conv_id").select(
        "conv_id", "n_turns", "n_copies", F.array_join("turns.said", "").alias("chat"))
