"""Turn a table of documents into packed training sequences, stage by stage.

Each stage takes (spark, documents, tables_dir) and works on all that the one before it
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from barlake.llm import budget_mix, chunk_dedup, language_id, pattern_packing, weighted_minhash
from barlake.llm.common import noted_folders, remove_folders, stored
from barlake.llm.jobs import PIECE_FILE, RANK_FILE, tokenizer_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised."""
    return language_id.in_known_language(docs, tokenizer_path(PIECE_FILE))


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return chunk_dedup.without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return weighted_minhash.without_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source to its target weight; documents taken twice are there twice."""
    return budget_mix.mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return pattern_packing.pack_documents(docs, tokenizer_path(RANK_FILE))


#: Intermediate tables of the latest stage; its result reads them until it is written.
_tables_in_use: list[str] = []


def _in_turn(stage: Stage) -> Stage:
    """A stage that first removes the intermediate tables of the one before, whose result is written by then."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        remove_folders(spark, _tables_in_use)
        with noted_folders() as made:
            result = stage(spark, docs, tables_dir)
        _tables_in_use[:] = made
        return result

    return run_stage


#: Each stage's result must be written before the next stage is called.
STAGES = [
    ("language", _in_turn(known_languages)),
    ("exact copies", _in_turn(exact_copies)),
    ("near copies", _in_turn(near_copies)),
    ("source mix", _in_turn(source_mix)),
    ("packing", _in_turn(packing)),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    results: list[str] = []
    for name, stage in STAGES:
        with noted_folders() as made:
            docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        remove_folders(spark, results)
        results = made
    return docs
