"""Near-duplicate documents by weighted MinHash signatures of their word runs.

A document is the bag of its runs of five words. Each run has Poisson processes over
ranges of weight that double: (0, 1], (1, 2], (2, 4] and so on. A point of a process
falls on one signature place, and the earliest point of each place within the runs'
weights is the signature. Two signatures agree in a place with a probability equal to
the weighted Jaccard index of the bags. Bands of the signature find candidates, which
are then verified on the bags themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import broadcast_if_small, stored, with_verdicts
from barlake.llm.components import connected_components
from barlake.llm.word_hashes import mixed, run_hashes, word_hashes

RUN = 5
#: With these, one pair in ten thousand of similarity 0.8 shares no band.
BANDS, BAND_ROWS = 30, 6
#: Runs that a task signs at once; signing takes some 150 bytes for each.
BLOCK_RUNS = 1 << 18
#: Documents of a bucket are compared in blocks of about this many.
BLOCK = 256
#: A bag's runs are also counted in this many cells, which bounds from below by how many runs two bags differ.
CELLS = 256

SKETCH = "row long, doc_id long, content long, n_runs long, bands array<long>, places binary, cells binary, runs binary"


def signatures(document: np.ndarray, run: np.ndarray, weight: np.ndarray, places: int) -> np.ndarray:
    """Signatures of several bags: ``run[i]`` occurs ``weight[i]`` times in ``document[i]``.

    Documents are numbered from 0 in ascending order, and each has at least one run.
    """
    n = int(document[-1]) + 1 if len(document) else 0
    limit = (np.log(places) + 3) / np.bincount(document, weight, n)
    # Ranges of weight that each run reaches into: one for weight 1, two for weight 2, three for 3 and 4.
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    of = np.repeat(np.arange(len(run)), levels)
    level = np.arange(len(of)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    within = np.minimum(weight[of] - low, width)
    seed = mixed(run[of] ^ mixed(level.astype(np.uint64)))
    document = document[of]
    first = np.full(n * places, np.inf)
    point = np.zeros(n * places, dtype=np.uint64)
    todo = np.arange(len(of))
    while len(todo):
        at, time, state = todo, np.zeros(len(todo)), seed[todo]
        while len(at):
            state = mixed(state)
            time = time - np.log(((state >> np.uint64(11)) + 0.5) / 2.0**53) / (places * width[at])
            early = time <= limit[document[at]]
            at, time, state = at[early], time[early], state[early]
            value = mixed(state ^ np.uint64(0xA5A5A5A5))
            inside = (value >> np.uint64(40)) * 2.0**-24 * width[at] < within[at]
            place = document[at] * places + ((value & np.uint64(0xFFFFFF)) % np.uint64(places)).astype(np.int64)
            place = place[inside]
            np.minimum.at(first, place, time[inside])
            won = first[place] == time[inside]
            point[place[won]] = value[inside][won]
        # Where a place has no point yet, look further ahead.
        short = np.isinf(first.reshape(n, places)).any(axis=1)
        limit[short] *= 2
        todo = todo[short[document[todo]]]
    return point.reshape(n, places)


def word_runs(text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
    """A hash of the words, the distinct runs of words and their counts.

    Fewer words than a run has are one run together, also if there are none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").split()
    content = xxhash.xxh3_64_intdigest(b" ".join(words))
    runs = run_hashes(word_hashes(words), RUN) if len(words) >= RUN else np.array([content], dtype=np.uint64)
    return content, *np.unique(runs, return_counts=True)


def sketches(documents: DataFrame) -> DataFrame:
    """``row, doc_id, content, n_runs, bands, places, cells, runs`` of every document.

    ``row`` is unique. ``places`` has one byte of each place of the signature, and two
    documents share a band exactly if the band's bytes agree. ``content`` is the same for
    texts with the same words. ``runs`` holds one sorted 32-bit hash for each occurrence of
    each run, so that shared hashes count shared occurrences. ``cells`` counts these hashes
    by their last bits, one byte a cell.
    """
    places = BANDS * BAND_ROWS

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        row = TaskContext.get().partitionId() << 40

        def signed() -> pa.RecordBatch:
            nonlocal row
            sizes = [len(runs) for _, _, runs, _ in held]
            of = np.repeat(np.arange(len(held)), sizes)
            points = signatures(of, np.concatenate([h[2] for h in held]), np.concatenate([h[3] for h in held]), places)
            points = points.astype(np.uint8)
            bands = np.zeros((len(held), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(BAND_ROWS):
                bands = mixed(bands ^ points[:, i::BAND_ROWS])
            bags = []
            for _, _, runs, counts in held:
                again = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                bags.append(np.sort((mixed(np.repeat(runs, counts) + again.astype(np.uint64)) >> np.uint64(32)).astype("<u4")))
            lists = pa.ListArray.from_arrays(np.arange(len(held) + 1, dtype=np.int32) * BANDS, bands.ravel().view(np.int64))
            contents = np.array([h[1] for h in held], dtype=np.uint64).view(np.int64)
            columns = [
                pa.array(range(row, row + len(held))),
                pa.array([h[0] for h in held], pa.int64()),
                pa.array(contents),
                pa.array([len(b) for b in bags], pa.int64()),
                lists,
                pa.array([p.tobytes() for p in points], pa.binary()),
                pa.array([np.bincount(b % CELLS, minlength=CELLS).astype(np.uint8).tobytes() for b in bags], pa.binary()),
                pa.array([b.tobytes() for b in bags], pa.binary()),
            ]
            row += len(held)
            held.clear()
            return pa.record_batch(columns, names=[c.split()[0] for c in SKETCH.split(", ")])

        n_held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                held.append((doc_id, *word_runs(text.as_py())))
                n_held += len(held[-1][2])
                if n_held >= BLOCK_RUNS:
                    yield signed()
                    n_held = 0
        if held:
            yield signed()

    return documents.select("doc_id", "text").mapInArrow(sketch, SKETCH)


def similar(pairs: DataFrame, bags: DataFrame, at_least: float) -> DataFrame:
    """Those pairs ``a, b`` whose bags share enough: verified on every run of both."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["runs_a"], batch["runs_b"], strict=True):
                one, two = np.frombuffer(left.as_py(), "<u4"), np.frombuffer(right.as_py(), "<u4")
                both = np.sort(np.concatenate([np.unique(one), np.unique(two)]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(shared >= at_least * (len(one) + len(two) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = bags.select(F.col("id").alias("a"), F.col("runs").alias("runs_a"))
    two = bags.select(F.col("id").alias("b"), F.col("runs").alias("runs_b"))
    return pairs.join(two, "b").join(one, "a").select("a", "b", "runs_a", "runs_b").mapInArrow(verify, "a long, b long")


def likely_pairs(blocks: DataFrame, at_least: float) -> DataFrame:
    """Pairs ``a, b`` of two blocks of a bucket that sizes and cells do not rule out.

    Both only exclude pairs that cannot reach ``at_least``.

    Columns ``id``, ``class``, ``n_runs``, ``places`` and ``cells`` list the documents of a
    block; those of the other block end in ``_2``. Documents of one class are not paired.
    A pair is listed once, in the first ``band`` that it shares. The first block has no
    documents of the bucket's ``largest`` class, and the other blocks have all documents.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ones, twos = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for i in range(batch.num_rows):
                ids, classes, sizes = ([batch[c + end][i].values.to_numpy() for end in ("", "_2")] for c in ("id", "class", "n_runs"))
                (one, two), cells = (
                    [np.frombuffer(b"".join(batch[c + end][i].as_py()), np.uint8).reshape(-1, width) for end in ("", "_2")]
                    for c, width in (("places", BANDS * BAND_ROWS), ("cells", CELLS))
                )
                near = np.minimum.outer(*sizes) >= at_least * np.maximum.outer(*sizes) - 1e-6
                likely = near & np.not_equal.outer(*classes)
                # Two documents outside the largest class meet in both orders.
                likely &= np.less.outer(*ids) | (classes[1] == batch["largest"][i].as_py())
                x, y = np.nonzero(likely)
                shared = (one[x] == two[y]).reshape(-1, BANDS, BAND_ROWS).all(axis=2)
                new = shared.argmax(axis=1) == batch["band"][i].as_py()
                x, y = x[new], y[new]
                # Counts are kept modulo 256, so the shorter way round is the least they differ by.
                apart = cells[0][x] - cells[1][y]
                apart = np.minimum(apart, -apart).sum(axis=1, dtype=np.int64)
                most = (1 - at_least) / (1 + at_least) * (sizes[0][x] + sizes[1][y])
                x, y = x[apart <= most + 1e-6], y[apart <= most + 1e-6]
                ones.append(ids[0][x])
                twos.append(ids[1][y])
            yield pa.record_batch([np.concatenate(ones), np.concatenate(twos)], names=["a", "b"])

    found = blocks.mapInArrow(compare, "a long, b long")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def merged_classes(classes: DataFrame, pairs: DataFrame, bags: DataFrame, at_least: float) -> DataFrame:
    """``id, class`` after the classes of all pairs that are similar are joined."""
    of = classes.withColumnRenamed("class", "of")
    links = stored(
        similar(pairs, bags, at_least)
        .join(of.select(F.col("id").alias("a"), F.col("of").alias("x")), "a")
        .join(of.select(F.col("id").alias("b"), F.col("of").alias("y")), "b")
        .select(F.col("x").alias("a"), F.col("y").alias("b"))
        .distinct(),
        "class-links",
    )
    joined = connected_components(links).select(F.col("id").alias("class"), "component")
    joined = classes.join(joined, "class", "left").select("id", F.coalesce("component", "class").alias("class"))
    return stored(joined, "classes")


def near_duplicates(documents: DataFrame, at_least: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id, class_id``, the smallest ``doc_id`` of its class.

    Documents are linked if the weighted Jaccard index of their bags of five-word runs is
    ``at_least`` that, and a class is what links connect. Texts with the same words are
    always in one class; so are all null, empty and blank texts. Documents without a
    ``doc_id`` are classed by text, and a class of such documents alone has a null id. An
    empty table gives an empty result; other columns are not read.

    In each bucket of a band the first document is compared with all others, since it is
    often the one they were copied from. Then the documents outside the bucket's largest
    class are compared with all of other classes, by sizes and cells and in blocks; all
    pairs that may be similar are listed and verified. No bucket is cut short.
    """
    sketched = stored(sketches(documents), "sketches")
    # Texts with the same words are compared once, by the row of one of them.
    texts = stored(
        sketched.groupBy("content").agg(F.min("row").alias("id"), F.min("doc_id").alias("class_id")), "texts"
    )
    entries = sketched.join(broadcast_if_small(texts.select("id")), F.col("row") == F.col("id"))
    entries = entries.select("id", "doc_id", "n_runs", F.posexplode("bands").alias("band", "bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    entries = stored(entries.join(shared.select("bucket"), "bucket"), "buckets")
    classes = stored(entries.select("id", F.col("id").alias("class")).distinct(), "classes")
    bags = stored(
        sketched.join(broadcast_if_small(classes.select("id")), F.col("row") == F.col("id")).select("id", "places", "cells", "runs"), "bags"
    )
    first = entries.groupBy("bucket").agg(F.coalesce(F.min_by("id", "doc_id"), F.min("id")).alias("a"))
    pairs = entries.join(first, "bucket").filter("a <> id").select("a", F.col("id").alias("b")).distinct()
    classes = merged_classes(classes, pairs, bags, at_least)

    placed = entries.join(classes, "id")
    open_buckets = (
        placed.groupBy("bucket", "class")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n_classes"), F.max_by("class", "n").alias("largest"), F.sum("n").alias("n"))
        .filter("n_classes > 1")
    )
    columns = ["id", "class", "n_runs", "places", "cells"]
    placed = stored(
        placed.join(open_buckets, "bucket")
        .join(bags.select("id", "places", "cells"), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK))),
        "open-buckets",
    )
    blocks = lambda rows: rows.groupBy("bucket", "band", "largest", "block").agg(*[F.collect_list(c).alias(c) for c in columns])
    others = blocks(placed).select("bucket", *[F.col(c).alias(f"{c}_2") for c in columns])
    outside = blocks(placed.filter(F.col("class") != F.col("largest")))
    pairs = likely_pairs(outside.join(others, "bucket").select("band", "largest", *columns, *[f"{c}_2" for c in columns]), at_least)
    classes = merged_classes(classes, pairs, bags, at_least)

    texts = texts.join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))
    named = texts.groupBy("class").agg(F.min("class_id").alias("class_id"))
    of_text = stored(texts.select("content", "class").join(named, "class").select("content", "class_id"), "text-classes")
    return sketched.select("doc_id", "content").join(of_text, "content").select("doc_id", "class_id")


def without_near_duplicates(documents: DataFrame, at_least: float = 0.8) -> DataFrame:
    """``documents`` with one document of each near-duplicate class, that with the smallest ``doc_id``.

    Rows that share a ``doc_id`` are one document, of which one row stays. Rows without one all stay.
    """
    ids = near_duplicates(documents, at_least).filter("doc_id is not null").groupBy("doc_id").agg(
        (F.min("class_id") == F.col("doc_id")).alias("one_stays"), F.count(F.lit(1)).alias("n")
    )
    verdicts = stored(ids.filter("n > 1 or not one_stays").drop("n"), "near-duplicates")
    return with_verdicts(documents, {"doc_id": documents["doc_id"]}, verdicts)
