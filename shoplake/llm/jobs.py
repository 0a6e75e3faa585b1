"""The operators applied to whole tables: documents, labels, conversations and embeddings.

Each job takes the folder with the tables and returns one row per document,
conversation or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (byte_pairs, chats, clustering, codebooks, language, line_dedup, mixing, packing, quality,
                          sharding, simhash, toxicity, vectors)
from shoplake.llm.sampling import held_out
from shoplake.sources.tables import read_table

TOXIC_FROM = 0.7  # score from which a text is called toxic


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    return quality.quality_cascade(read_table(spark, tables_dir, "documents")).drop("rejected_by")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal size."""
    placed = sharding.shard_documents(read_table(spark, tables_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_pairs.round_trip_digests(read_table(spark, tables_dir, "documents"), tokenizer_file())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.learn(docs.filter(~held_out()))
    return language.identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model,
                             keep=("doc_id", "held_out"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the toxic labels of two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = toxicity.learn(docs.filter(~held_out()), labels.filter(~held_out()))
    scored = toxicity.score(docs.select("doc_id", held_out().alias("held_out"), "text"), model,
                            keep=("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest conversations as rendered chats."""
    return chats.render_chats(read_table(spark, tables_dir, "conversations"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_report(read_table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), words_per_shingle=3, max_bits=2)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines of every document repeat an earlier line."""
    return line_dedup.line_report(read_table(spark, tables_dir, "documents"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vectors.near_duplicates(read_table(spark, tables_dir, "embeddings"), cosine=0.9)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 components."""
    return clustering.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file(), capacity=2048)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code of every embedding: one codebook entry for each eighth of it."""
    return codebooks.encode_vectors(read_table(spark, tables_dir, "embeddings"))
