"""Exact deduplication by content-defined chunk recipes.

A text is cut where its own content says so, so equal texts have equal chunks.
Each chunk gets a short identifier, which is verified: a second, independent pass
checks that no identifier stands for two different chunks. A document is then the
ordered list of its chunk identifiers (its recipe), and only recipes are compared
and shuffled, never the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import stored, with_verdicts

#: Chunks end after a line break, or after a full stop and a space that follow one of these letters.
CHUNK_END = r"(?<=\n|[aeiou]\. )"

#: The documents of a group of copies are split into this many shares, each for one task.
SHARES = 16

#: Identifier functions, tried in this order until one tells all chunks apart.
IDENTIFIERS: tuple[Callable[[Column], Column], ...] = (
    lambda chunk: F.xxhash64(chunk),
    lambda chunk: F.unhex(F.sha2(chunk, 256)),
    lambda chunk: chunk,
)


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined without a separator they give the text back."""
    return F.split(text, CHUNK_END, -1)


def identifiers_verified(texts: DataFrame, identify: Callable[[Column], Column]) -> bool:
    """Whether ``identify`` gives different identifiers to all different chunks of ``texts.text``.

    Chunks are compared by their length and a second, independent hash. Only those
    short values are shuffled, after each task has merged its own repeats.
    """
    chunk = F.col("chunk")
    found = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).select(
        identify(chunk).alias("id"), F.length(chunk).alias("length"), F.xxhash64(F.lit(1), chunk).alias("check")
    )
    spread = found.groupBy("id").agg(
        F.min("length").alias("a"), F.max("length").alias("b"), F.min("check").alias("c"), F.max("check").alias("d")
    )
    return spread.filter("a <> b or c <> d").isEmpty()


def exact_groups(
    documents: DataFrame, identifiers: tuple[Callable[[Column], Column], ...] = IDENTIFIERS
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical, unchanged; null counts as empty text.
    Of equal texts the row with the largest ``doc_id`` stays. Rows that repeat the
    same ``doc_id`` with an equal text are one document delivered twice: all carry
    ``kept`` true, and ``group_size`` counts each. A null ``doc_id`` stays only
    where its whole group has none. An empty table gives an empty result; other
    columns are not read.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    identify = next(i for i in identifiers if i is identifiers[-1] or identifiers_verified(texts, i))
    recipes = stored(
        texts.select(
            "doc_id",
            F.transform(chunks(F.col("text")), identify).alias("recipe"),
            F.sha2(F.col("text"), 256).alias("text_sha256"),
        ),
        "chunk-recipes",
    )
    # A recipe of its own needs no partner, and the copies of a large group meet it in several tasks.
    groups = (
        recipes.groupBy("recipe")
        .agg(F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    )
    shared = recipes.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int"))
    keep_id = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("last_id"))
    return shared.join(groups, ["recipe", "share"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def without_copies(documents: DataFrame) -> DataFrame:
    """``documents`` without exact copies: the row with the largest ``doc_id`` of each text stays.

    Of rows that repeat both ``doc_id`` and text, one stays. Documents themselves are not shuffled,
    but for the rows whose fate depends on it.
    """
    groups = exact_groups(documents).groupBy("doc_id", "text_sha256").agg(
        F.first("kept").alias("one_stays"), F.count(F.lit(1)).alias("n")
    )
    verdicts = stored(groups.filter("n > 1 or not one_stays").drop("n"), "copies")
    digest = F.sha2(F.coalesce(documents["text"], F.lit("")), 256)
    return with_verdicts(documents, {"doc_id": documents["doc_id"], "text_sha256": digest}, verdicts)
