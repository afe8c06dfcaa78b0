"""Packed token matrices for training: ids, segment lengths and position resets.

Each task packs the documents it reads in bounded blocks, so nothing is shuffled.
Within a block the longest pieces go first, each into the fullest sequence with room
for it; a segment tree over free space finds that sequence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from barlake.llm.token_pieces import ID_BYTES, TextEncoder, pieces

#: Ids that a task holds while it packs them.
BLOCK_IDS = 1 << 22

SEQUENCES = (
    "sequence_id long, n_ids int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_starts array<long>"
)


class FreeSpace:
    """Open sequences by free space, in a segment tree that counts them."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: dict[int, list[int]] = defaultdict(list)

    def _add(self, space: int, n: int) -> None:
        node = space + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, sequence: int, space: int) -> None:
        """Offer a sequence with ``space`` free ids."""
        self.at[space].append(sequence)
        self._add(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return a sequence with the least space of at least ``size``, and that space."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: the next larger spaces are beside an ancestor
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._add(space, -1)
        return self.at[space].pop(), space


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Indexes of ``sizes`` by sequence, none of which holds more than ``length``."""
    free, sequences = FreeSpace(length), []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        sequence, space = free.take(sizes[i]) or (len(sequences), length)
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(i)
        if space > sizes[i]:
            free.put(sequence, space - sizes[i])
    return sequences


def packed_sequences(documents: DataFrame, rank_file: str, length: int = 2048) -> DataFrame:
    """One row per sequence, ready to be written: the rows of a matrix of ``length`` columns.

    ``input_ids`` are ``length`` unsigned 32-bit ids, ``position_ids`` as many unsigned
    32-bit positions that start again at 0 with each segment; both are little-endian
    and padded with 0 after ``n_ids``. ``cu_seqlens`` are the segments' bounds from 0,
    ``doc_ids`` and ``doc_starts`` say which document each segment comes from and how
    many of its ids come before. Documents end with an end id; a null or empty text is
    an end id alone. Longer documents are cut without loss. ``sequence_id`` is unique.
    An empty table gives an empty result; other columns are not read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(rank_file)
        next_id = TaskContext.get().partitionId() << 40
        held: list[tuple[int | None, int, bytes]] = []
        n_held = 0

        def sequences() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            ramp = np.arange(length, dtype="<u4").tobytes()
            rows = []
            for members in best_fit_decreasing([len(ids) // ID_BYTES for _, _, ids in held], length):
                segments = [held[i] for i in members]
                bounds = np.cumsum([0, *(len(ids) // ID_BYTES for _, _, ids in segments)]).tolist()
                width = length * ID_BYTES
                rows.append(
                    {
                        "sequence_id": next_id,
                        "n_ids": bounds[-1],
                        "input_ids": b"".join(ids for _, _, ids in segments).ljust(width, b"\0"),
                        "position_ids": b"".join(ramp[: len(ids)] for _, _, ids in segments).ljust(width, b"\0"),
                        "cu_seqlens": bounds,
                        "doc_ids": [doc_id for doc_id, _, _ in segments],
                        "doc_starts": [start for _, start, _ in segments],
                    }
                )
                next_id += 1
                if len(rows) == 1024:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
            held.clear()

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder.document(text.as_py())
                for start, size in pieces(len(ids) // ID_BYTES, length):
                    held.append((doc_id, start, ids[start * ID_BYTES : (start + size) * ID_BYTES]))
                n_held += len(ids) // ID_BYTES
                if n_held >= BLOCK_IDS:
                    yield from sequences()
                    n_held = 0
        yield from sequences()

    schema = pa.schema(
        [
            ("sequence_id", pa.int64()),
            ("n_ids", pa.int32()),
            ("input_ids", pa.binary()),
            ("position_ids", pa.binary()),
            ("cu_seqlens", pa.list_(pa.int32())),
            ("doc_ids", pa.list_(pa.int64())),
            ("doc_starts", pa.list_(pa.int64())),
        ]
    )
    return documents.select("doc_id", "text").mapInArrow(pack, SEQUENCES)
