"""Language identification by cross-parsing.

Each language is a reference text, held as a suffix automaton. A document is
cut greedily into the longest phrases that occur in the reference; text in the
same language needs few, long phrases. The language with the fewest phrases
per letter wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALPHABET = 64     # codes: 0 the gap between words, the rest frequent letters
STRETCH = 256     # letters parsed in one lane; a phrase also ends with its stretch


def letter_classes(texts: list[str]) -> np.ndarray:
    """Code of each character: frequent lower-case letters 2.., other letters 1, all else 0.

    Upper-case letters share the code of their lower-case form.
    """
    points = np.concatenate([as_points(t.lower()) for t in texts] or [np.zeros(0, np.uint32)])
    seen, counts = np.unique(points, return_counts=True)
    letters = [(n, c) for c, n in zip(seen.tolist(), counts.tolist()) if chr(c).isalpha()]
    frequent = {chr(c): i + 2 for i, (_, c) in enumerate(sorted(letters, reverse=True)[:ALPHABET - 2])}
    codes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            codes[point] = frequent.get(letter.lower(), 1)
    return codes


def as_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def to_codes(text: str, classes: np.ndarray) -> np.ndarray:
    """Letter codes of a text, each run of other characters as one gap."""
    codes = classes[as_points(text)]
    return codes[(codes > 0) | (np.append(1, codes[:-1]) > 0)]


def suffix_automaton(codes: np.ndarray) -> np.ndarray:
    """Transitions [state, code] of the automaton of all substrings; 0 is no transition.

    State 1 is the start. A sequence of ``n`` codes has at most ``2 n`` states.
    """
    size = 2 * len(codes) + 2
    step = np.zeros((size, ALPHABET), np.int32)
    moves: list[dict[int, int]] = [{}, {}]
    length, link, last = [0, 0], [0, 0], 1
    for c in codes.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(1)
        state, last = last, new
        while state and c not in moves[state]:
            moves[state][c] = new
            state = link[state]
        if not state:
            continue
        target = moves[state][c]
        if length[target] == length[state] + 1:
            link[new] = target
            continue
        copy = len(moves)  # the part of the target that is as long as the match
        moves.append(dict(moves[target]))
        length.append(length[state] + 1)
        link.append(link[target])
        link[target] = link[new] = copy
        while state and moves[state].get(c) == target:
            moves[state][c] = copy
            state = link[state]
    for state, own in enumerate(moves):
        for c, target in own.items():
            step[state, c] = target
    return step[:len(moves)]


@dataclass
class LanguageModel:
    """One automaton per language, stacked in a single table of transitions."""

    languages: list[str]
    classes: np.ndarray
    step: np.ndarray    # flat: state * ALPHABET + code
    starts: np.ndarray  # start state of each language


def fit(samples: dict[str, list[str]], letters: int) -> LanguageModel:
    """Build the model from sample texts; each language uses up to ``letters`` of them."""
    classes = letter_classes([t for texts in samples.values() for t in texts])
    tables, starts, size = [np.zeros((1, ALPHABET), np.int32)], [], 1
    for texts in samples.values():
        codes = np.concatenate([np.append(to_codes(t, classes), 0) for t in texts])[:letters]
        table = suffix_automaton(codes.astype(np.uint8))[1:]
        tables.append(np.where(table > 0, table + (size - 1), 0).astype(np.int32))
        starts.append(size)
        size += len(table)
    return LanguageModel(list(samples), classes, np.concatenate(tables).ravel(),
                         np.array(starts, np.int32))


def phrases(model: LanguageModel, texts: list[np.ndarray]) -> np.ndarray:
    """Number of phrases [text, language] that each text of letter codes is cut into.

    All stretches of all texts advance together, one letter at a time.
    """
    n_parts = np.array([-(-len(t) // STRETCH) for t in texts])
    lengths = np.concatenate([np.full(n, STRETCH) for n in n_parts] or [np.zeros(0, int)]).astype(int)
    ends = np.cumsum(n_parts)
    for t, n, end in zip(texts, n_parts, ends):
        if n:
            lengths[end - 1] = len(t) - (n - 1) * STRETCH
    codes = np.zeros((len(lengths), STRETCH), np.uint8)
    row = 0
    for t, n in zip(texts, n_parts):
        codes[row:row + n].reshape(-1)[:len(t)] = t
        row += n
    order = np.argsort(-lengths, kind="stable")  # lanes that end early come last
    columns = np.ascontiguousarray(codes[order].T).astype(np.int32)
    running = np.searchsorted(-lengths[order], -np.arange(STRETCH), side="left")
    counts = np.zeros((len(model.languages), len(lengths)), np.int32)
    for k, start in enumerate(model.starts):
        state = np.full(len(lengths), start, np.int32)
        fresh = model.step[start * ALPHABET:(start + 1) * ALPHABET]
        count = counts[k]
        for i in range(STRETCH):
            n = running[i]
            if not n:
                break
            code = columns[i, :n]
            found = model.step[state[:n] * ALPHABET + code]
            ended = np.flatnonzero(found == 0)
            again = fresh[code[ended]]
            found[ended] = np.where(again > 0, again, start)
            count[ended] += 1
            state[:n] = found
        count += 1
    by_row = np.zeros_like(counts)
    by_row[:, order] = counts
    totals = np.concatenate([np.zeros((len(model.languages), 1), np.int64), np.cumsum(by_row, axis=1)], axis=1)
    return (totals[:, ends] - totals[:, ends - n_parts]).T


def learn(labelled: DataFrame, letters: int = 20_000, rows: int = 400) -> LanguageModel:
    """Fit a model on a bounded sample of ``labelled`` (doc_id, text, lang).

    Every language gives about ``rows`` distinct texts, however often each is
    repeated, drawn by a hash of the text, and at most ``letters`` letters of
    them. Both bound what reaches the process that builds the automata. Rows
    without a letter or a language are left out.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    draw = F.xxhash64("text")
    sizes = {r.lang: r.texts for r in usable.groupBy("lang").agg(F.count_distinct(draw).alias("texts")).collect()}
    if not sizes:
        return fit({}, letters)
    rate = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, rows / n)])[F.col("lang")]
    drawn = (usable.select("lang", draw.alias("draw"), F.substring("text", 1, letters).alias("text"))
             .filter(F.pmod("draw", F.lit(1_000_003)) < rate * 1_000_003)
             .dropDuplicates(["lang", "draw"]).orderBy("lang", "draw"))
    samples: dict[str, list[str]] = {}
    for r in drawn.toLocalIterator():
        samples.setdefault(r.lang, []).append(r.text)
    return fit(samples, letters)


def identify(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",),
             unknown: str = "und") -> DataFrame:
    """``keep`` columns, the predicted language and a score from 0 to 1 for every whole text.

    The score is the share of the winner when each language weighs as the
    eighth power of its inverse phrase count: near 1 for a clear winner. Texts
    that are null or have no letter are ``unknown`` with score 0; of equal
    counts the first language by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*(docs.schema[k] for k in keep), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def run(batches):
        own = shared.value
        for batch in batches:
            column = batch.column(len(keep))
            names, scores = [], []
            for first, texts in portions(column):
                codes = [to_codes(t, own.classes) for t in texts]
                codes = [c if c.any() else c[:0] for c in codes]
                counts = phrases(own, codes) if own.languages else np.zeros((len(codes), 1))
                for c, row in zip(codes, counts):
                    if not len(c) or not own.languages:
                        names.append(unknown)
                        scores.append(0.0)
                        continue
                    best = int(np.argmin(row))
                    names.append(own.languages[best])
                    scores.append(float(1 / ((row[best] / row) ** 8).sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=schema.names)

    return docs.select(*keep, "text").mapInArrow(run, schema)


def portions(column: pa.Array, chars: int = 4_000_000):
    """Texts of a column in lists of about ``chars`` characters (null: empty)."""
    some, size, first = [], 0, 0
    for i, value in enumerate(column):
        some.append(value.as_py() or "")
        size += len(some[-1])
        if size >= chars:
            yield first, some
            some, size, first = [], 0, i + 1
    if some:
        yield first, some
