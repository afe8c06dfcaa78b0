"""Plan how pieces of given lengths fill sequences, from their length histogram alone.

The plan is made of patterns: short lists of lengths that fill one sequence, each with
a repeat count. Its work and size depend on the sequence length, not on how many
pieces there are.
"""

from __future__ import annotations

import numpy as np

Pattern = tuple[tuple[int, ...], int]

#: Up to about this many three-length patterns are tried: all that fill 2,048 tokens, and an even share for longer sequences.
MAX_TRIPLES = 350_000
#: Steps of the multiplicative updates that fit the repeat counts.
STEPS = 200


def full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Patterns of one to three lengths that fill a sequence exactly, padded with 0.

    ``histogram[l]`` counts the pieces of length ``l``; its last index is the sequence
    length. All three-length patterns are taken up to ``MAX_TRIPLES``, else an even
    share of them. The shorter patterns are always all taken, so every length can occur.
    """
    full = len(histogram) - 1
    a, b = np.meshgrid(np.arange(full + 1), np.arange(full + 1), indexing="ij")
    c = full - a - b
    stride = -(-full * full // 12 // MAX_TRIPLES) | 1  # an even one would leave out every other smallest length
    kept = (a >= b) & (b >= c) & (c >= 0) & ((c == 0) | ((a - b) % stride == 0))
    found = np.stack([a[kept], b[kept], c[kept]], axis=1)
    present = histogram > 0
    present[0] = True
    return found[present[found].all(axis=1)]


def fitted_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose use of lengths is nearest the histogram in least squares."""
    have = histogram.astype(float)
    have[0] = 0
    wanted = have[patterns].sum(axis=1)
    counts = np.full(len(patterns), have.sum() / max(1, 3 * len(patterns)))
    for _ in range(STEPS):
        used = np.bincount(patterns.ravel(), np.repeat(counts, 3), len(have))
        used[0] = 0
        counts *= wanted / np.maximum(used[patterns].sum(axis=1), 1e-12)
    return counts


def best_fit(left: np.ndarray) -> list[Pattern]:
    """Pack a histogram, longest lengths first, each into the fullest sequence with room for it."""
    full = len(left) - 1
    spaces: dict[int, list[Pattern]] = {}
    open_bits = 0
    for length in range(full, 0, -1):
        n = int(left[length])
        while n:
            fitting = open_bits >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                held, count = spaces[room].pop()
                if count > n:
                    spaces[room].append((held, count - n))
                if not spaces[room]:
                    open_bits &= ~(1 << room)
                used, fill = min(n, count), 1
            else:
                fill = min(n, full // length)
                room, held, used = full, (), n // fill
            n -= used * fill
            room -= length * fill
            spaces.setdefault(room, []).append((held + (length,) * fill, used))
            open_bits |= 1 << room
            open_bits &= ~1
    return [pattern for group in spaces.values() for pattern in group]


def plan(histogram: np.ndarray) -> list[Pattern]:
    """Patterns with repeat counts that use every piece of the histogram exactly once."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    found = full_patterns(left)
    chosen: list[Pattern] = []
    if len(found):
        # Rounding the running sum keeps the total, where rounding each count would lose most.
        rounded = np.diff(np.floor(np.cumsum(fitted_counts(found, left)) + 0.5), prepend=0).astype(int)
        for lengths, count in zip(found[rounded > 0].tolist(), rounded[rounded > 0].tolist(), strict=True):
            parts = tuple(x for x in lengths if x)
            count = min(count, *(int(left[x]) // parts.count(x) for x in parts))
            if count > 0:
                chosen.append((parts, count))
                for x in parts:
                    left[x] -= count
    return chosen + best_fit(left)
