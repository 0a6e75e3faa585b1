"""Byte-pair encoding as a streaming transducer, and its incremental decoder.

A merge list cuts each piece of text (a word with its leading blank, a run of
digits, ...) into tokens. Reading a piece byte by byte, the encoding of every
prefix ends in exactly one token, and what stands before that token is the
encoding of the shorter prefix. So it is enough to keep, for each position,
its last token. No token is longer than ``lookahead`` bytes, so whatever
follows can only build on the last ``lookahead`` positions: the tokens that
all of them have in common are final and leave the window at once. Memory
follows the window, not the length of the piece.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.per_text import Remembered, per_text

# The split pattern of byte-level vocabularies: contractions, words, numbers,
# other signs, and white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

NEVER = 1 << 60
WORD_CHARS = 256  # longer pieces are streamed, and never remembered


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 signs stand for themselves; the other bytes follow in
    order from code point 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeTable:
    """Tokens and merges of a vocabulary, with what decides whether two tokens may meet."""

    def __init__(self, description: dict):
        letters = byte_letters()
        to_bytes = lambda s: bytes(letters[c] for c in s)
        model = description["model"]
        self.special = {t["content"]: t["id"] for t in description["added_tokens"]}
        self.bytes_of = {i: to_bytes(s) for s, i in model["vocab"].items() if s not in self.special}
        self.bytes_of |= {i: s.encode() for s, i in self.special.items()}
        id_of = {b: i for i, b in self.bytes_of.items() if i not in self.special.values()}
        self.rank: dict[tuple[int, int], int] = {}
        # The tokens that begin (or end) a token, outermost first, each with
        # the rank of the merge that takes it up.
        single = [i for i, b in self.bytes_of.items() if len(b) == 1]
        self.left_edge = {i: ((i, NEVER),) for i in single}
        self.right_edge = {i: ((i, NEVER),) for i in single}
        self.token_at = {self.bytes_of[i]: i for i in single}
        self._meets: dict[tuple[int, int], bool] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b = id_of[to_bytes(left)], id_of[to_bytes(right)]
            self.rank.setdefault((a, b), rank)
            whole = id_of[self.bytes_of[a] + self.bytes_of[b]]
            # A token is reachable if its halves are, and nothing merges across
            # them earlier.
            if whole in self.left_edge or a not in self.left_edge or b not in self.left_edge:
                continue
            if self._first_across(a, b, rank) < rank:
                continue
            self.left_edge[whole] = ((whole, NEVER), (a, rank), *self.left_edge[a][1:])
            self.right_edge[whole] = ((whole, NEVER), (b, rank), *self.right_edge[b][1:])
            self.token_at[self.bytes_of[whole]] = whole
        #: Bytes after which no later token can begin.
        self.lookahead = max(map(len, self.token_at))

    def _first_across(self, a: int, b: int, before: int = NEVER) -> int:
        """Rank of a merge across the border of adjacent tokens a and b, or NEVER.

        A merge applies while both of its sides exist, and from the left, so
        it comes before a merge of the same rank further right.
        """
        rank = self.rank
        for x, x_until in self.right_edge[a]:
            for y, y_until in self.left_edge[b]:
                r = rank.get((x, y), NEVER)
                if r < before and r < x_until and r <= y_until:
                    return r
        return NEVER

    def may_meet(self, a: int, b: int) -> bool:
        """Whether a and b stay apart when they stand side by side."""
        known = self._meets.get((a, b))
        if known is None:
            if len(self._meets) > 1_000_000:  # bounds memory; entries are found again
                self._meets.clear()
            known = self._meets[a, b] = self._first_across(a, b) == NEVER
        return known

    def tokens(self, piece: bytes) -> list[int]:
        """Tokens of one piece."""
        return [token for some in self.stream(piece) for token in some]

    def stream(self, piece: bytes) -> Iterator[list[int]]:
        """Tokens of one piece, in lists that are given out once no later byte can change them."""
        start, size = 0, 4 * self.lookahead
        last: dict[int, int] = {}  # position: the token that ends there
        while len(piece) - start > size:
            for end in range(start + 1, start + size + 1):
                self._ending_at(end, piece, start, last)
            settled = self._settled(start + size, last)
            if settled > start:
                yield self._back(start, settled, last)
                last = {end: token for end, token in last.items() if end >= settled}
                start, size = settled, 4 * self.lookahead
            else:
                size *= 2
        if len(piece) > start:
            self._ending_at(len(piece), piece, start, last)
            yield self._back(start, len(piece), last)

    def _ending_at(self, end: int, piece: bytes, first: int, last: dict[int, int]) -> int:
        """The last token of ``piece[:end]``, given the final tokens up to ``first``."""
        if end in last:
            return last[end]
        token_at = self.token_at
        for start in range(max(end - self.lookahead, first), end):
            token = token_at.get(piece[start:end])
            if token is not None and (
                    start == 0 or self.may_meet(self._ending_at(start, piece, first, last), token)):
                last[end] = token
                return token
        raise ValueError("the vocabulary lacks a single-byte token")

    def _settled(self, end: int, last: dict[int, int]) -> int:
        """The furthest position on the way back from all of the last ``lookahead`` ones."""
        ends = set(range(end - self.lookahead + 1, end + 1))
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            if end not in last:
                return 0
            ends.add(end - len(self.bytes_of[last[end]]))
        return ends.pop()

    def _back(self, first: int, end: int, last: dict[int, int]) -> list[int]:
        out = []
        while end > first:
            out.append(last[end])
            end -= len(self.bytes_of[last[end]])
        return out[::-1]


def packed_ids(ids: Iterable[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class Encoder:
    """Text to token ids, in chunks of about ``chunk`` characters.

    Ids are kept as packed 32-bit numbers. Those of frequent words are
    remembered, about twice ``remembered`` at most.
    """

    def __init__(self, merges: MergeTable, chunk: int = 1 << 16, remembered: int = 250_000):
        self.merges, self.chunk = merges, chunk
        self.pieces = regex.compile(PIECES)
        # A blank between two signs always starts a new piece.
        self.gap = re.compile(r"\S(?= \S)")
        marks = "|".join(map(re.escape, sorted(merges.special, key=len, reverse=True)))
        self.marks = re.compile(f"({marks})") if marks else None
        self.ids_of_piece = Remembered(
            lambda piece: packed_ids(merges.tokens(piece.encode("utf-8", "replace"))), remembered // 4)
        self.ids_after_blank = Remembered(self._after_blank, remembered)

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """Arrays of ids that together encode the text, special tokens included."""
        for ids in self.packed(text):
            yield np.frombuffer(ids, "<u4")

    def packed(self, text: str) -> Iterator[bytes]:
        """As ``encode``, each array as packed 32-bit numbers."""
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.merges.special:
                yield packed_ids([self.merges.special[part]])
                continue
            start = 0
            while start < len(part):
                cut = self.gap.search(part, start + self.chunk)
                end = cut.end() if cut else len(part)
                yield from self._chunk(part[start:end])
                start = end

    def _chunk(self, text: str) -> Iterator[bytes]:
        first, *words = text.split(" ")
        try:
            ids = b"".join(map(self.ids_after_blank.__getitem__, words))
            yield self._pieces(first)
            yield ids
        except OtherGap:
            for piece in self.pieces.findall(text):
                if len(piece) > WORD_CHARS:
                    yield from map(packed_ids, self.merges.stream(piece.encode("utf-8", "replace")))
                else:
                    yield self.ids_of_piece[piece]

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.ids_of_piece.__getitem__, self.pieces.findall(text)))

    def _after_blank(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace() or len(word) > WORD_CHARS:
            raise OtherGap
        return self._pieces(" " + word)


class OtherGap(Exception):
    """White space other than one blank between words, or a very long word."""


class Decoder:
    """Token ids to text; bytes of a character cut by a token border wait for the rest.

    Bytes that form no character become U+FFFD.
    """

    def __init__(self, merges: MergeTable):
        self.bytes_of = merges.bytes_of
        self.state = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self.state.decode(b"".join(map(self.bytes_of.__getitem__, ids)))

    def finish(self) -> str:
        rest = self.state.decode(b"", final=True)
        self.state.reset()
        return rest


@lru_cache(maxsize=1)
def encoder_of(description: str) -> Encoder:
    """The encoder of a tokenizer file's text; a Python worker keeps it between tasks."""
    return Encoder(MergeTable(json.loads(description)))


def read_description(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_file: str,
                     keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, ``n_tokens`` and the token ids of every whole text.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the tokenizers
    library's JSON format, readable where the job is started; it is sent to the
    executors (a vocabulary has a fixed size of a few MB). A null text counts
    as empty and has no ids; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_description(tokenizer_file))

    def start():
        encoder = encoder_of(shared.value)

        def encode(text):
            ids = np.frombuffer(b"".join(encoder.packed((text or b"").decode("utf-8", "replace"))), "<u4")
            return len(ids), ids.astype(np.int32)
        return encode

    return per_text(docs, "n_tokens bigint, token_ids array<int>", start, keep=keep)


def decode_tokens(encoded: DataFrame, tokenizer_file: str,
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and the text that each row's ``token_ids`` stand for (null: empty)."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_description(tokenizer_file))

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        decoder = Decoder(encoder_of(shared.value).merges)
        return ids.map(lambda row: decoder.feed(row if row is not None else ()) + decoder.finish())

    return encoded.select(*keep, decode("token_ids").alias("text"))


def round_trip_digests(docs: DataFrame, tokenizer_file: str,
                       keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode every whole text and decode it again, returning digests of both streams.

    Ids pass from the encoder to the decoder as they become final, so neither
    the ids nor the decoded text of a document is ever held whole. Columns:
    ``keep``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded text in UTF-8). Nulls and
    empty tables are treated as in ``encode_documents``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_description(tokenizer_file))

    def start():
        encoder = encoder_of(shared.value)
        decoder = Decoder(encoder.merges)
        decimal = {i: b",%d" % i for i in encoder.merges.bytes_of}.__getitem__

        def digest(text):
            ids_sha, text_sha, n = hashlib.sha256(), hashlib.sha256(), 0
            for some in encoder.encode((text or b"").decode("utf-8", "replace")):
                if len(some):
                    ids = some.tolist()
                    joined = b"".join(map(decimal, ids))
                    ids_sha.update(joined if n else joined[1:])
                    text_sha.update(decoder.feed(ids).encode())
                    n += len(ids)
            text_sha.update(decoder.finish().encode())
            return n, ids_sha.hexdigest(), text_sha.hexdigest()
        return digest

    return per_text(docs, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", start, keep=keep)
