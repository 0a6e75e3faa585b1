"""From raw documents to the token ids of a training mix, in five stages.

Each stage reads what the one before it has written, so a failed run loses one
stage at most and no stage recomputes another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm import byte_pairs, line_dedup, mixing, quality, simhash
from shoplake.llm.jobs import tokenizer_file
from shoplake.sources.tables import written
from shoplake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality.keep_good(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones have already."""
    return line_dedup.drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each(docs, words_per_shingle=3, max_bits=2)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, in its order; some come twice."""
    return mixing.mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, source, n_tokens and token_ids of every document of the mix."""
    return byte_pairs.encode_documents(docs, tokenizer_file(), keep=("doc_id", "source"))


STAGES = [
    ("quality_rules", quality_rules),
    ("repeated_lines", repeated_lines),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return what the last one wrote."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
