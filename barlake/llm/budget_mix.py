"""Mix sources to target weights by fitting subset sums over document lengths.

Documents are counted by exact length. Each source takes all its documents as many
whole times as its target allows; what is left of the target is filled by a bounded
knapsack over the length counts. Seeded documents of each length are then selected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.common import broadcast_if_small, bucket_of, numbered, stored, word_count

#: The knapsack settles about this many words of each source; proportional shares settle the rest.
KNAPSACK_WORDS = 1 << 16
#: Documents of one source and length are numbered in this many hash buckets.
BUCKETS = 64
#: What decides a document's place among those of the same source and length.
ORDER = ["order", "doc_id"]


def seeded_order(seed: int) -> Column:
    """A number for each ``doc_id``, in another order for each seed."""
    return F.xxhash64(F.lit(seed), "doc_id")


def subset_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their sum comes nearest ``budget``.

    ``lengths`` are distinct. Every length first gives its share of the budget, so the
    selection keeps the length mix; the words that rounding leaves over are settled by
    dynamic programming over reachable sums.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(lengths), dtype=np.int64)
    if budget >= total:
        return counts.astype(np.int64)
    take = np.array([int(c) * budget // total for c in counts], dtype=np.int64)
    left, rest = counts - take, budget - int((lengths * take).sum())
    for i in np.argsort(-lengths):
        if rest > KNAPSACK_WORDS and lengths[i]:
            more = min(int(left[i]), (rest - KNAPSACK_WORDS) // int(lengths[i]))
            take[i], left[i], rest = take[i] + more, left[i] - more, rest - more * int(lengths[i])
    # Bit s of `sums` tells whether some choice adds up to s; past 2 * rest, taking nothing is nearer.
    mask, sums, steps = (1 << (2 * rest + 1)) - 1, 1, []
    for i in np.argsort(lengths):
        length, copies, size = int(lengths[i]), int(left[i]), 1
        while length and copies and length <= 2 * rest and not sums >> rest & 1:
            size = min(size, copies)
            steps.append((i, size, sums))
            sums |= sums << length * size & mask
            copies, size = copies - size, size * 2
    below = (sums & ((1 << (rest + 1)) - 1)).bit_length() - 1
    above = sums >> rest
    above = rest + (above & -above).bit_length() - 1 if above else 2 * rest + 1
    goal = below if rest - below <= above - rest else above
    for i, size, before in reversed(steps):
        if not before >> goal & 1:
            take[i], goal = take[i] + size, goal - size * int(lengths[i])
    return take


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources ordered by code point (null last) get ``weights`` in turn and share the
    sum of all sizes by them. A target stops at ``max_repeats`` times its source's
    size; the excess goes to the others by weight, until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = F.col("source_size") * max_repeats
    # Sources reach their limit in the order of limit / weight: each level is the share for
    # one unit of weight if all sources before it in that order stop at their limits.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(onward)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", level)
        .withColumn("open_level", F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
        .withColumn("share", F.max("open_level").over(everything) * F.col("weight"))
        .select(
            "source", "source_size", F.least(F.col("share"), F.col("limit").cast("double")).alias("target")
        )
    )


def _fit_source(lengths: pd.DataFrame) -> pd.DataFrame:
    size, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
    repeats = int(target // size) if size else 0
    extra = subset_counts(
        lengths["size"].to_numpy(np.int64), lengths["n"].to_numpy(np.int64), round(target - repeats * size)
    )
    return lengths[["source", "size", "source_size", "target"]].assign(repeats=repeats, extra=extra)


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 7
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, repeats, source, bucket, order``.

    ``size`` counts words (0 for a null text), ``taken`` the words the mix takes from
    the document: ``repeats`` times its size, at most ``max_repeats`` times. The words
    taken from a source come as near its target as whole documents allow. Of a source's
    documents of one length, those first by ``bucket``, ``order`` and ``doc_id`` may be taken
    once more than the others. The same
    input and seed give the same selection. Sources without words get target 0; an
    empty table gives an empty result; other columns are not read.
    """
    sized = stored(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).withColumn("order", seeded_order(seed)),
        "document-sizes",
    )
    lengths = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sources, weights, max_repeats).withColumnRenamed("source", "of")
    quotas = stored(
        lengths.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .groupBy("source")
        .applyInPandas(
            _fit_source,
            "source string, size long, source_size long, target double, repeats long, extra long",
        ),
        "length-quotas",
    )
    keys = ["source", "size"]
    placed = numbered(sized, keys, ORDER, BUCKETS)
    # A length's extra documents come from its first buckets, the last of them in part.
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        placed.groupBy(*keys, "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    )
    same = lambda a, b, names: [F.col(f"{a}.{n}").eqNullSafe(F.col(f"{b}.{n}")) for n in names]
    allowed = (
        buckets.alias("b")
        .join(quotas.alias("q"), same("b", "q", keys))
        .select("b.source", "b.size", "b.bucket", "source_size", "target", "repeats", (F.col("extra") - F.col("before")).alias("room"))
    )
    repeats = F.col("repeats") + F.when(F.col("place") < F.col("room"), 1).otherwise(0)
    return (
        placed.alias("d")
        .join(allowed.alias("a"), same("d", "a", [*keys, "bucket"]))
        .select("d.doc_id", "d.size", "source_size", "target", (F.col("d.size") * repeats).alias("taken"), repeats.alias("repeats"), "d.source", "d.bucket", "d.order")
    )


def mixed_documents(
    documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 7
) -> DataFrame:
    """``documents`` as the mix takes them: each row as many times as it is taken, or not at all.

    A row is decided by its source, its length and its place in the seeded order, so documents
    are not shuffled to meet a list of ids.
    """
    mix = mix_sources(documents, weights, max_repeats, seed)
    place = lambda: F.struct("bucket", *ORDER)
    cuts = stored(
        mix.groupBy("source", "size").agg(
            F.min("repeats").alias("least"), F.max("repeats").alias("most"), F.max(F.struct("repeats", place().alias("place"))).alias("last")
        ).select(F.col("source").alias("of"), F.col("size").alias("length"), "least", "most", F.col("last.place").alias("last")),
        "length-cuts",
    )
    rows = documents.select(
        F.struct("*").alias("row"), "source", "doc_id", word_count(F.col("text")).alias("size"), seeded_order(seed).alias("order")
    ).withColumn("bucket", bucket_of(ORDER, BUCKETS))
    times = F.when(place() <= F.col("last"), F.col("most")).otherwise(F.col("least"))
    return (
        rows.join(broadcast_if_small(cuts), F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")))
        .withColumn("times", times)
        .filter("times > 0")
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times"))))
        .select("row.*")
    )
