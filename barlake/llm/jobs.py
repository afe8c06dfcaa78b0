"""Each training-data operator applied to a folder of tables.

Jobs take the Spark session and the folder. Those that need a tokenizer's files also take
the folder that holds them, by default the one in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import (
    benchmark_spans,
    budget_mix,
    chunk_dedup,
    host_extraction,
    language_id,
    pattern_packing,
    phrase_dedup,
    sequence_files,
    weighted_minhash,
)

#: Byte-level BPE ranks, for token ids, and a vocabulary of pieces, for language models.
RANK_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return host_extraction.main_texts(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def recurring_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document recurs elsewhere, and a digest of what is left."""
    return phrase_dedup.recurring_removed(_documents(spark, tables_dir)).drop("kept_text")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts each document is in, and whether it stays."""
    return chunk_dedup.exact_groups(_documents(spark, tables_dir))


def packed_files(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as packed token matrices."""
    return sequence_files.packed_sequences(_documents(spark, tables_dir), tokenizer_path(RANK_FILE, tokenizers))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a weighted mix of sources takes from each document."""
    return budget_mix.mix_sources(_documents(spark, tables_dir))


def packing_plan(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The place of each document's pieces in as few sequences as possible."""
    return pattern_packing.pack_documents(_documents(spark, tables_dir), tokenizer_path(RANK_FILE, tokenizers))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate texts each document is in."""
    return weighted_minhash.near_duplicates(_documents(spark, tables_dir))


def languages(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The language of each document, by a model that never saw one in four of them."""
    documents = _documents(spark, tables_dir)
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.learn(documents.filter(~held_out), tokenizer_path(PIECE_FILE, tokenizers))
    return language_id.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is in benchmark items too, and a digest of those items' ids."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return benchmark_spans.benchmark_spans(_documents(spark, tables_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
