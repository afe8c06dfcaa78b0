"""Find passages of benchmark items in documents, by winnowed fingerprints.

1. Of the runs of ``GRAM`` words in each window of ``SPAN`` words, the one with the smallest
   hash is the window's fingerprint. It depends on the window's words alone, so a passage of
   ``SPAN`` words that a document shares with an item has the same fingerprint in both.
2. Documents keep the windows whose fingerprint some item has. A bit table of fixed size
   tells that while the texts are read, so texts are never shuffled.
3. These hits are extended to whole windows: joined with the windows that items have under
   the same fingerprint. Overlapping windows make up the shared passages.

An item shorter than a window is looked for as a whole, and is its own fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import broadcast_if_small, stored
from barlake.llm.word_hashes import run_hashes, text_blocks, word_hashes

#: Words in a window, and in the runs that fingerprints are chosen from.
SPAN, GRAM = 10, 8
#: The bit table has 2**TABLE_BITS bits (8 MB). If an enormous benchmark fills it, more windows reach the join.
TABLE_BITS = 26

_WINDOW = ["length", "fingerprint", "window"]
_FOUND = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("fingerprint", pa.int64()), ("window", pa.int64())])
#: Letters A to Z in lower case; other ASCII characters than letters and digits separate words.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def item_words(text: str | None) -> list[bytes]:
    """The words that decide what is shared: lower-case letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED).split()


def windows_of(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint and the hash of each window of ``length`` words."""
    windows = run_hashes(hashes, length)
    if length < SPAN:
        return windows, windows
    grams = run_hashes(hashes, GRAM)
    return np.minimum.reduce([grams[i : i + len(windows)] for i in range(SPAN - GRAM + 1)]), windows


def scanned(texts: DataFrame, lengths: list[int], table: np.ndarray | None = None) -> DataFrame:
    """``row, id, n_words, found`` of ``id, text``: the windows of the given lengths in each text.

    With ``table``, only windows whose fingerprint is in it. Without, all of an item: its
    windows of ``SPAN`` words, or the item as a whole if it is shorter. ``row`` is unique.
    """
    sent = None if table is None else texts.sparkSession.sparkContext.broadcast(table)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            at = 0
            for block in text_blocks(item_words(t.as_py()) for t in batch["text"]):
                sizes = np.array([len(words) for words in block])
                ends = np.cumsum(sizes)
                hashes = word_hashes([w for words in block for w in words])
                of = np.repeat(np.arange(len(block)), sizes)
                columns = []
                for length in lengths:
                    fingerprints, windows = windows_of(hashes, length)
                    own = of[: len(windows)]
                    keep = np.arange(len(windows)) + length <= ends[own]
                    if sent is None:
                        keep &= (length == SPAN) | (sizes[own] == length)
                    else:
                        bit = fingerprints >> np.uint64(64 - TABLE_BITS)
                        keep &= (sent.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                    place = np.flatnonzero(keep)
                    columns.append((place, np.full(len(place), length), fingerprints[place], windows[place]))
                place, length, fingerprints, windows = (np.concatenate(c) for c in zip(*columns, strict=True))
                order = np.argsort(place, kind="stable")
                place = place[order]
                parts = (place - (ends - sizes)[of[place]], length[order], fingerprints[order].view(np.int64), windows[order].view(np.int64))
                rows = pa.StructArray.from_arrays(
                    [pa.array(p, f.type) for p, f in zip(parts, _FOUND, strict=True)], fields=list(_FOUND)
                )
                offsets = np.searchsorted(of[place], np.arange(len(block) + 1)).astype(np.int32)
                yield pa.record_batch(
                    [
                        pa.array(range(row, row + len(block)), pa.int64()),
                        batch["id"].slice(at, len(block)),
                        pa.array(sizes, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets), rows),
                    ],
                    names=["row", "id", "n_words", "found"],
                )
                at, row = at + len(block), row + len(block)

    of_id = texts.schema["id"].dataType.simpleString()
    found = "array<struct<start: int, length: int, fingerprint: long, window: long>>"
    return texts.select("id", "text").mapInArrow(scan, f"row long, id {of_id}, n_words long, found {found}")


def bit_table(windows: DataFrame) -> np.ndarray:
    """A bit for each value that the leading bits of a fingerprint can take: whether some item has it."""
    bits = windows.select(F.shiftrightunsigned("fingerprint", 64 - TABLE_BITS).alias("bit"))
    # At most 2**(TABLE_BITS - 5) rows, however large the benchmark is.
    parts = (
        bits.groupBy(F.shiftright("bit", 5).alias("part"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 31 as int)))").alias("mask"))
        .toArrow()
    )
    table = np.zeros(1 << (TABLE_BITS - 5), dtype="<u4")
    table[parts["part"].to_numpy()] = parts["mask"].to_numpy()
    return table.view(np.uint8)


def merged_spans(hits: DataFrame) -> DataFrame:
    """``row, windows, n_hit, spans`` of ``row, windows, places``: overlapping windows become one span."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered, spans = [], []
            for places in batch["places"]:
                start, length = (places.values.field(name).to_numpy() for name in ("start", "length"))
                order = np.argsort(start, kind="stable")
                start, reach = start[order], np.maximum.accumulate((start + length)[order])
                first = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
                stops = reach[np.append(first[1:], len(start)) - 1]
                covered.append(int((stops - start[first]).sum()))
                spans.append([{"start": a, "stop": b} for a, b in zip(start[first].tolist(), stops.tolist(), strict=True)])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.record_batch(
                [batch["row"], batch["windows"], pa.array(covered, pa.int64()), pa.array(spans, kind)],
                names=["row", "windows", "n_hit", "spans"],
            )

    kind = hits.schema["windows"].dataType.simpleString()
    return hits.select("row", "windows", "places").mapInArrow(
        merge, f"row long, windows {kind}, n_hit long, spans array<struct<start: long, stop: long>>"
    )


def benchmark_spans(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, spans, items`` of every document.

    ``spans`` are the words, from ``start`` to before ``stop``, inside any passage of ``SPAN``
    words that a ``benchmark`` item (``item_id, text``) has too, ``n_hit`` counts them, and
    ``items`` lists the ``item_id`` of all items with such a passage, sorted as strings. An
    item with fewer words counts as one passage. Letter case A to Z and ASCII characters
    other than letters and digits make no difference. Null, empty and wordless texts share
    nothing, on either side. Rows that repeat a document each count by themselves; items that
    repeat an ``item_id`` are one item, and those without one are found but not listed. An
    empty table on either side gives no spans; other columns are not read.
    """
    items = scanned(benchmark.select(F.col("item_id").cast("string").alias("id"), "text"), list(range(1, SPAN + 1)))
    filed = stored(items.select("id", F.explode("found").alias("w")).select("id", *[f"w.{c}" for c in _WINDOW]).distinct(), "benchmark-windows")
    lengths = sorted(r["length"] for r in filed.select("length").distinct().collect()) or [SPAN]
    texts = stored(scanned(documents.select(F.col("doc_id").alias("id"), "text"), lengths, bit_table(filed)), "fingerprint-hits")

    found = texts.select("row", F.explode("found").alias("w")).select("row", "w.*")
    known = stored(filed.select(*_WINDOW).distinct(), "known-windows")
    hits = found.join(broadcast_if_small(known), _WINDOW, "left_semi").groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct(*_WINDOW))).alias("windows"),
        F.collect_list(F.struct("start", "length")).alias("places"),
    )
    # Documents with the same passages, such as copies, look their items up once.
    key = [F.xxhash64("windows").alias("key"), F.xxhash64(F.lit(1), "windows").alias("key_2")]
    hits = stored(merged_spans(hits).select("*", *key), "shared-windows")
    listed = (
        hits.groupBy("key", "key_2")
        .agg(F.first("windows").alias("windows"))
        .select("key", "key_2", F.explode("windows").alias("w"))
        .select("key", "key_2", "w.*")
        .join(filed, _WINDOW)
        .groupBy("key", "key_2")
        .agg(F.sort_array(F.collect_set("id")).alias("items"))
    )
    return (
        texts.select("row", "id", "n_words")
        .join(hits.drop("windows").join(listed, ["key", "key_2"]), "row", "left")
        .select(
            F.col("id").alias("doc_id"),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("spans", F.array().cast("array<struct<start: long, stop: long>>")).alias("spans"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
