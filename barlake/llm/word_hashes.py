"""64-bit hashes of the words of a text and of runs of words, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal."""
    with np.errstate(over="ignore"):
        values = (values + _STEP) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ values >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
        return values ^ values >> np.uint64(32)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive words, by its first word; none if there are fewer."""
    total = np.zeros(max(0, len(hashes) - n + 1), dtype=np.uint64)
    with np.errstate(over="ignore"):
        if n > 16:  # longer runs are made of two overlapping halves
            half = run_hashes(hashes, (n + 1) // 2)
            return mixed(half[: len(total)] * _BASE + half[n // 2 :][: len(total)])
        for i in range(n):
            total = total * _BASE + hashes[i : i + len(total)]
    return mixed(total)


def text_blocks(texts: Iterable[list[bytes]], words: int = 1 << 18) -> Iterator[list[list[bytes]]]:
    """Texts, each a list of words, in blocks of about ``words`` words; a longer text is its own block."""
    block: list[list[bytes]] = []
    n = 0
    for text in texts:
        if block and n + len(text) > words:
            yield block
            block, n = [], 0
        block.append(text)
        n += len(text)
    if block:
        yield block
