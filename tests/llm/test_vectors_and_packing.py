"""Clusters, codes and packed sequences on small made-up rows, against plain numpy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm import clustering, codebooks, packing
from shoplake.llm.jobs import tokenizer_file

SCHEMA = "vec_id bigint, embedding array<double>, label string, x int, cluster string, near int"


def _vectors(n, size, seed):
    rng = np.random.default_rng(seed)
    data = (rng.integers(0, 4, (n, size)) / 4 + rng.choice([0, 0.3], (n, size))).round(2)  # with many ties
    data[n // 2:n // 2 + 5] = data[0]
    return data


def _table(spark, data):
    odd = [None, [], [None] * data.shape[1], [float("nan")] * data.shape[1], [float("inf")] * data.shape[1], [1e30] * data.shape[1]]
    rows = [(i, v, None if i % 3 else f"l{i % 2}", 1, "a", 2) for i, v in enumerate(data.tolist() + odd)]
    return spark.createDataFrame(rows, SCHEMA)


def _lloyd(x, centres, rounds):
    apart = lambda: ((x[:, None] - centres) ** 2).sum(axis=2)
    for _ in range(rounds):
        nearest = apart().argmin(axis=1)
        for k in set(nearest):
            centres[k] = x[nearest == k].sum(axis=0) // (nearest == k).sum()
    return apart().argmin(axis=1), apart().min(axis=1)


@pytest.mark.parametrize("n", [300, 7])
def test_clusters_equal_plain_rounds(spark, n):
    data = _vectors(n, 6, 1)
    x = np.floor(256 * data).astype(int)
    first = sorted(range(n), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:12]
    cluster, distance = _lloyd(x, x[first].copy(), 4)
    got = clustering.cluster_vectors(_table(spark, data), size=6, clusters=12, rounds=4, pivots=3).toPandas().sort_values("vec_id")
    assert got.vec_id.tolist() == list(range(n)) and got.cluster.tolist() == cluster.tolist()
    assert got.distance.tolist() == distance.tolist() and set(got.inertia) == {distance.sum()}


@pytest.mark.parametrize("n", [400, 3])
def test_codes_equal_plain_rounds(spark, n):
    data = _vectors(n, 6, 2)
    x = np.floor(4096 * data).astype(int)
    parts = [_lloyd(x[:, p:p + 3], x[:16, p:p + 3].copy(), 5) for p in (0, 3)]
    got = codebooks.encode_vectors(_table(spark, data), parts=2, rounds=5).toPandas().sort_values("vec_id")
    assert got.code.tolist() == [f"{a:02x}{b:02x}" for a, b in zip(parts[0][0], parts[1][0])]
    error = parts[0][1] + parts[1][1]
    assert got.error.tolist() == error.tolist()
    assert got.label_error.iloc[1] == sum(e for i, e in enumerate(error) if i % 3)


def test_empty_tables(spark):
    none = _table(spark, np.zeros((1, 6))).limit(0)
    assert clustering.cluster_vectors(none).count() == codebooks.encode_vectors(none).count() == 0


def test_search_empties_bins_that_best_fit_leaves():
    rng = np.random.default_rng(3)
    sizes = rng.integers(300, 1100, 2000)
    first = packing.best_fit(sizes, 2048)
    bins = packing.empty_bins(sizes, first, 2048)
    assert np.bincount(bins, sizes).max() <= 2048 and set(bins) <= set(first)
    assert packing.fewest_bins(sizes, 2048) <= len(set(bins)) < len(set(first)) - 5


def test_sequences_hold_every_token_once(spark):
    theirs = Tokenizer.from_file(tokenizer_file())
    theirs.no_truncation()
    theirs.no_padding()
    texts = [None, "", "one two", "é 🙂 <|endoftext|> b", "word " * 300, " " * 200_000] + [f"text {i} " * (i % 9) for i in range(60)] + ["copy"] * 20
    docs = spark.createDataFrame([(i, t, 1, "b") for i, t in enumerate(texts)], "doc_id bigint, text string, piece int, length string")
    packed = packing.pack(packing.token_pieces(docs, tokenizer_file(), capacity=64), capacity=64).cache()
    rows = packed.toPandas().sort_values(["doc_id", "piece"])
    for doc_id, pieces in rows.groupby("doc_id"):
        ids = theirs.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == ids
        assert pieces.length.max() <= 64 and (pieces.length[1:] == 64).all() and len(pieces) == -(-len(ids) // 64)
    lengths = rows.groupby("sequence_id").length.sum()
    assert lengths.max() <= 64 and len(lengths) <= -(-lengths.sum() // 64) + 1
    for row in packing.sequences(packed).collect():
        own = rows[rows.sequence_id == row.sequence_id].sort_values("offset")
        assert row.ids == b"".join(own.ids) and row.length == own.length.sum()
    assert packing.pack(packing.token_pieces(docs.limit(0), tokenizer_file(), 64), 64).count() == 0
