"""Quality rules as a short-circuit cascade.

Every rule looks at figures of a text and may reject it. The cascade first
times each rule and counts its rejections on a sample, then runs the rules in
the order of rejections per second, and stops at the first that rejects. The
order changes only the time taken, never which documents are kept.
"""

from __future__ import annotations

import copy
import time
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.per_text import per_text

SYMBOLS = b"#*$%&|<>"


class TextFigures:
    """Figures of one text, each computed when first asked for.

    Words are runs of bytes other than ASCII white space.
    """

    def __init__(self, text: bytes | None):
        self.text = text or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_text(self) -> str:
        return b"".join(self.words).decode("utf-8", "replace")

    @cached_property
    def word_chars(self) -> int:
        return len(self.word_text)

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur at least twice in the text."""
        n = self.n_words - 2
        if n < 2:
            return 0
        number = {word: i for i, word in enumerate(dict.fromkeys(self.words))}
        ids = np.fromiter(map(number.__getitem__, self.words), np.int64, self.n_words)
        pairs = ids[:-1] * len(number) + ids[1:]
        if len(number) > 1 << 20:  # three numbers would not fit in 63 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        windows = pairs[:-1] * len(number) + ids[2:]
        ordered = np.sort(windows)
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        if not repeated.size:
            return 0
        starts = np.isin(windows, repeated)
        inside = np.zeros(self.n_words, bool)
        for shift in range(3):
            inside[shift:shift + n] |= starts
        return int(inside.sum())

    @cached_property
    def upper_share(self) -> float:
        letters = self.word_text
        upper, lower = letters.upper(), letters.lower()
        if upper == lower:
            return 0.0
        as_array = lambda s: np.frombuffer(s.encode("utf-32-le", "replace"), np.uint32)
        if len(upper) != len(letters) or len(lower) != len(letters):  # e.g. a sharp s
            cased = [c for c in letters if c.isupper() or c.islower()]
            return sum(map(str.isupper, cased)) / max(len(cased), 1)
        own, up, low = as_array(letters), as_array(upper), as_array(lower)
        cased = up != low
        return float((cased & (own == up)).sum() / max(cased.sum(), 1))

    @cached_property
    def packed_share(self) -> float:
        """Size after fast compression, as a share of the text's size."""
        return len(zlib.compress(self.text, 1)) / max(len(self.text), 1)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextFigures], bool]


# Texts too short to judge, or that mostly repeat themselves.
BASE_RULES = (
    Rule("few_words", lambda t: t.n_words < 50),
    Rule("repeated_words", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)

# Further faults; each limit leaves a wide margin to ordinary prose.
PROSE_RULES = (
    Rule("symbols", lambda t: 10 * t.n_symbols > t.word_chars),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
    Rule("capitals", lambda t: t.upper_share > 0.5),
    Rule("compressible", lambda t: t.packed_share < 0.2),
)

REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rule_costs(docs: DataFrame, rules: tuple[Rule, ...], sample_rows: int,
               given: tuple[str, ...] = ()) -> list[dict]:
    """Per rule, on about ``sample_rows`` documents: seconds taken and texts rejected.

    The figures ``given`` are computed for every text anyway, so they cost a rule nothing.
    """
    total = docs.count()
    fraction = min(1.0, sample_rows / total) if total else 1.0

    def start():
        def measure(text):
            known = TextFigures(text)
            for name in given:
                getattr(known, name)
            out = []
            for rule in rules:
                figures = copy.copy(known)
                began = time.perf_counter()
                rejected = rule.rejects(figures)
                out.append((rule.name, time.perf_counter() - began, int(rejected)))
            return (out,)
        return measure

    sample = docs.sample(fraction=fraction, seed=1) if fraction < 1 else docs
    measured = per_text(sample, "rules array<struct<name: string, seconds: double, rejected: int>>",
                        start, keep=())
    return [r.asDict() for r in (measured.select(F.inline("rules")).groupBy("name")
                                 .agg(F.sum("seconds").alias("seconds"),
                                      F.sum("rejected").alias("rejected")).collect())]


def cascade_order(rules: tuple[Rule, ...], costs: list[dict]) -> tuple[Rule, ...]:
    """Rules by rejections per second, the best first; unmeasured rules keep their order."""
    gain = {c["name"]: c["rejected"] / max(c["seconds"], 1e-9) for c in costs}
    return tuple(sorted(rules, key=lambda rule: -gain.get(rule.name, 0.0)))


def quality_cascade(docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES,
                    rules: tuple[Rule, ...] = PROSE_RULES, sample_rows: int = 2000,
                    keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document with its figures and the verdict of the rules.

    Columns: ``keep``, the reported figures, ``base_failed`` (a base rule
    rejects), ``kept``, and ``rejected_by`` (the rule that stopped the cascade,
    null when kept). ``sample_rows`` is about how many documents are timed
    to order the rules. A null text counts as empty, so it fails as too short;
    repeated rows are judged alike; an empty table gives no rows.
    """
    ordered = cascade_order(rules, rule_costs(docs, rules, sample_rows, given=REPORTED))

    def start():
        def judge(text):
            figures = TextFigures(text)
            reported = tuple(getattr(figures, name) for name in REPORTED)
            failed_base = next((r.name for r in base if r.rejects(figures)), None)
            stopped_by = failed_base or next((r.name for r in ordered if r.rejects(figures)), None)
            return (*reported, failed_base is not None, stopped_by is None, stopped_by)
        return judge

    schema = ", ".join(f"{name} bigint" for name in REPORTED)
    return per_text(docs, f"{schema}, base_failed boolean, kept boolean, rejected_by string",
                    start, keep=keep)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + PROSE_RULES,
              sample_rows: int = 2000) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    Each rule computes the figures it needs, so costly ones are only found for
    texts that get that far. Only texts go to Python, and one verdict for each
    comes back. A null text counts as empty, so it is rejected; an empty table gives no rows.
    """
    ordered = cascade_order(rules, rule_costs(docs, rules, sample_rows))

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        def passes(text: pa.Scalar) -> bool:
            figures = TextFigures(text.as_py())
            return not any(rule.rejects(figures) for rule in ordered)
        return pa.array([passes(text) for text in texts], pa.bool_())

    return docs.filter(good(F.col("text").cast("binary")))
