"""Token ids of whole texts as bytes, and their lossless division into sequence-sized pieces."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import tiktoken

#: Ids are stored as little-endian unsigned 32-bit integers.
ID_BYTES = 4
#: The id that ends each document.
END_ID = 0
#: The special token of the vocabulary; its id follows those of the rank file.
SPECIAL = "<|endoftext|>"

#: How the vocabulary's public tokenizer splits text before it merges bytes; possessive
#: quantifiers give the same pieces faster.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class TextEncoder:
    """Encodes whole texts with a byte-level BPE rank file."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)}
        )

    def document(self, text: str | None) -> bytes:
        """The ids of a whole text and the end id; only the end id for null or empty text."""
        text = text or ""
        if SPECIAL in text:
            ids = self.encoding.encode(text, allowed_special="all")
        else:
            ids = self.encoding.encode_ordinary(text)
        ids.append(END_ID)
        return array("I", ids).tobytes()


def pieces(n_ids: int, length: int) -> Iterator[tuple[int, int]]:
    """``(start, size)`` of a document's pieces: only the first may be shorter than ``length``."""
    start = 0
    while start < n_ids:
        size = (n_ids - start - 1) % length + 1
        yield start, size
        start += size
