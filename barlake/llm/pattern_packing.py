"""Pack documents into few fixed-length sequences by fitted length patterns.

Texts are encoded once. Of each piece only its place, length and checksum go on. A plan
made from the length histogram gives each number of a length its place in a sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import numbered, stored
from barlake.llm.length_patterns import plan
from barlake.llm.token_pieces import ID_BYTES, TextEncoder, pieces

#: Pieces of one length are numbered in this many hash buckets.
BUCKETS = 64

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(documents: DataFrame, rank_file: str, length: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece of every document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(rank_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = memoryview(encoder.document(text.as_py()))
                for number, (start, size) in enumerate(pieces(len(ids) // ID_BYTES, length)):
                    checksum = zlib.crc32(ids[start * ID_BYTES : (start + size) * ID_BYTES])
                    rows.append((doc_id, number, start, size, checksum))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select("doc_id", "text").mapInArrow(encode, PIECES)


def _slots(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of numbers of one length: its first ``length, number``, sequence and offset."""
    patterns = plan(histogram)
    used, sequence, rows = [0] * len(histogram), 0, []
    for lengths, count in patterns:
        offset = 0
        for x in lengths:
            rows.append((x, used[x], sequence, offset))
            used[x] += count
            offset += x
        sequence += count
    slots = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return slots[:, 0] << 44 | slots[:, 1], slots[:, 2], slots[:, 3]


def pack_documents(documents: DataFrame, rank_file: str, length: int = 2048) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is the ids of its whole text and an end id; null and empty texts are an
    end id alone. Documents longer than ``length`` are cut into pieces of that length,
    of which the first may be shorter. The pieces of a sequence lie side by side from
    offset 0. An empty table gives an empty result; other columns are not read.
    """
    cut = stored(document_pieces(documents, rank_file, length), "document-pieces")
    # A full piece is a sequence of its own. These are most pieces of long documents, so they are not sorted.
    full = cut.filter(F.col("length") == length).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    placed = numbered(cut.filter(F.col("length") < length), ["length"], ["doc_id", "piece"], BUCKETS)
    counts = placed.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n")).collect()  # length * BUCKETS at most
    sizes = np.zeros((length + 1, BUCKETS), dtype=np.int64)
    for row in counts:
        sizes[row["length"], row["bucket"]] = row["n"]
    before = np.cumsum(sizes, axis=1) - sizes
    shared = documents.sparkSession.sparkContext.broadcast((before, *_slots(sizes.sum(axis=1))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, firsts, sequences, offsets = shared.value
        for batch in batches:
            size, bucket, number = (batch[c].to_numpy() for c in ("length", "bucket", "place"))
            number = number + before[size, bucket]
            slot = np.searchsorted(firsts, size << 44 | number, side="right") - 1
            sequence = sequences[slot] + number - (firsts[slot] & ((1 << 44) - 1))
            yield pa.record_batch(
                [*batch.columns[:5], pa.array(sequence), pa.array(offsets[slot])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return placed.select(*columns, "bucket", "place").mapInArrow(place, f"{PIECES}, sequence_id long, offset long").union(full)
