"""Packing documents into training sequences of a fixed length.

Documents are dealt out to groups at random, and each group is packed by
itself: best fit gives a first packing, then a local search empties bins. It
takes the least filled bin and moves documents out of it, or exchanges one or
two of them for a shorter one of another bin. Each step increases the sum of
squared fills, until bins are empty or the fewest possible are left.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.byte_pairs import PIECES, byte_letters, read_description
from shoplake.llm.per_text import per_text
from shoplake.sources.tables import written

GROUP_PIECES = 20_000   # pieces that are packed together


class FastEncoder:
    """A compiled encoder for a byte-level tokenizer file whose tokens are in the order of its merges."""

    def __init__(self, description: str):
        facts = json.loads(description)
        self.special = {t["content"]: t["id"] for t in facts["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in facts["model"]["vocab"].items() if token not in self.special}
        self.texts, self.pieces = (tiktoken.Encoding(
            "tokenizer", pat_str=pattern, mergeable_ranks=ranks, special_tokens=self.special) for pattern in (PIECES, r"[\s\S]+"))
        self.marks = "(" + "|".join(map(regex.escape, self.special)) + ")"

    def encode(self, text: str) -> np.ndarray:
        """The text's token ids, special tokens included."""
        try:
            return self.texts.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of blanks too long for the library's own splitting
            parts = regex.split(self.marks, text) if self.special else [text]
            ids = [[self.special[part]] if part in self.special else self.pieces.encode_ordinary(piece)
                   for part in parts for piece in ([part] if part in self.special else regex.findall(PIECES, part))]
            return np.concatenate([np.array(some, np.uint32) for some in ids])


@lru_cache(maxsize=1)
def fast_encoder(description: str) -> FastEncoder:
    """The encoder of a tokenizer file's text; a Python worker keeps it between tasks."""
    return FastEncoder(description)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0,
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, piece, start, length and ids of the pieces of every whole text.

    A document is its token ids with ``end_id`` after them. Only one longer
    than ``capacity`` is cut; its first piece takes what the whole pieces
    leave over. ``ids`` are little-endian unsigned 32-bit numbers. A null text
    counts as empty and has ``end_id`` alone; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_description(tokenizer_file))

    def start() -> Callable[[bytes | None], tuple]:
        encoder = fast_encoder(shared.value)

        def cut(text: bytes | None) -> tuple:
            ids = encoder.encode((text or b"").decode("utf-8", "replace"))
            n = len(ids) + 1
            ids = np.append(ids, end_id).astype("<u4").tobytes()
            starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
            ends = [*starts[1:], n]
            return ([(i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(starts, ends))],)
        return cut

    pieces = per_text(docs, "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>", start, keep)
    return pieces.select(*keep, F.inline("pieces"))


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: the longest first, each into the fullest bin that has room for it."""
    bins = np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by their room
    rooms = 0  # bit r: some bin has room r
    opened = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[item] = chosen
        if not with_room[room - size]:
            rooms |= 1 << (room - size)
        with_room[room - size].append(chosen)
    return bins


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    For any k, items over half a bin need a bin each, and in those that share
    one with items of k or more, only so much room is left for the others.
    """
    count = np.bincount(sizes, minlength=capacity + 1)
    total = np.cumsum(count * np.arange(capacity + 1))
    count = np.cumsum(count)
    half, k = capacity // 2, np.arange(1, capacity // 2 + 1)
    large = count[capacity] - count[half]
    sharing = count[capacity - k] - count[half]
    room = sharing * capacity - (total[capacity - k] - total[half])
    rest = total[half] - total[k - 1] - room
    return int(large + max(0, -(-rest // capacity).max(initial=0)))


def empty_bins(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """``bins`` after a local search that tries to empty each underfull one, the least filled first.

    A step takes one or two items out of the bin to empty and puts them into
    another, in exchange for a shorter item of that bin or for none. Of all such
    steps the one with the greatest gain in squared fill is taken. What stays
    behind in one bin can be joined by the rest of the next.
    """
    bins = bins.copy()
    fill = np.bincount(bins, sizes).astype(np.int64)
    least, used = fewest_bins(sizes, capacity), int((fill > 0).sum())
    waiting = np.flatnonzero(fill < capacity)
    while used > least and len(waiting):
        donor = waiting[fill[waiting].argmin()]
        waiting = waiting[waiting != donor]
        while fill[donor]:
            others = (fill > 0) & (fill < capacity)
            others[donor] = False
            items = np.flatnonzero(others[bins])  # what may come back in exchange
            others = np.flatnonzero(others)
            own = np.flatnonzero(bins == donor)
            first = {int(sizes[i]): int(i) for i in own[::-1]}
            last = {int(sizes[i]): int(i) for i in own}
            ways = {a + b: (first[a], last[b]) for a, b in combinations_with_replacement(sorted(first), 2)
                    if first[a] != last[b]}  # tokens that leave: the items
            ways |= {size: (item,) for size, item in first.items()}
            leaving = np.array(sorted(ways))
            # For none and for each item of the other bins: the most that fits in its stead.
            back = np.concatenate([np.zeros(len(others), np.int64), sizes[items]])
            into = np.concatenate([others, bins[items]])
            place = np.searchsorted(leaving, back + capacity - fill[into], side="right") - 1
            moved = np.where(place >= 0, leaving[place] - back, 0)
            gain = np.where(moved > 0, moved * (fill[into] - fill[donor] + moved), 0)
            if gain.max(initial=0) <= 0:
                break
            best = int(gain.argmax())
            target = into[best]
            bins[list(ways[int(leaving[place[best]])])] = target
            if best >= len(others):
                bins[items[best - len(others)]] = donor
            fill[target] += moved[best]
            fill[donor] -= moved[best]
        used -= not fill[donor]
        waiting = waiting[fill[waiting] < capacity]
    return bins


def pack_group(number: int, pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Adds sequence_id and offset to the pieces of group ``number``."""
    sizes = pieces["length"].to_numpy()
    bins = empty_bins(sizes, best_fit(sizes, capacity), capacity)
    offsets = pieces["length"].groupby(bins).cumsum() - sizes
    return pieces.drop(columns="_group").assign(sequence_id=bins + (number << 32), offset=offsets)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, in as few sequences as can be.

    ``pieces`` has ``length`` (1 to ``capacity`` tokens) and any other columns.
    No sequence is longer than ``capacity``, and offsets have no gaps. Whole
    pieces are sequences of their own. Equal rows are packed like any others; an
    empty table gives no rows.
    """
    spot = F.struct(F.monotonically_increasing_id().alias("id"), F.rand(seed=1).alias("draw"))
    rows = written(pieces.withColumn("_spot", spot), "pieces")
    short = rows.filter(F.col("length") < capacity)
    groups = -(-short.count() // GROUP_PIECES) or 1
    dealt = short.withColumn("_group", F.floor(F.col("_spot.draw") * groups)).drop("_spot")
    schema = f"{pieces.schema.simpleString()[7:-1]}, sequence_id: bigint, offset: bigint"
    packed = dealt.groupBy("_group").applyInPandas(lambda key, rows: pack_group(int(key[0]), rows, capacity), schema)
    # Numbers below zero, so that they differ from those of the groups.
    whole = rows.filter(F.col("length") == capacity).select(
        *pieces.columns, (-1 - F.col("_spot.id")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    return packed.union(whole)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, length, ids): the token ids of each sequence, from packed pieces with ``ids``."""
    parts = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.sort_array(
        F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))).alias("parts"))
    return parts.select("sequence_id", "length", F.unhex(F.array_join("parts.ids", "")).alias("ids"))
