"""Find stretches of words that repeat with a fixed period, by string synchronising sets.

A run repeats its first ``period`` words at least ``REPEATS`` times. Periods of a few words
are found by comparing each word with the one so many places on. Longer periods are found
at scales that double:

1. At scale ``t``, fragments of ``t`` words that lie in a run of period ``t / 4`` or less
   are left out. Smaller scales have found those runs, so no period gets lost.
2. Of the others, a place is selected if its fragment, or the one ``t`` places on, has the
   smallest hash of all fragments between the two. So equal contexts of ``2 t`` words are
   selected alike, and every run with a period from ``t`` to ``2 t - 1`` has such places.
3. Two neighbouring selected places with equal contexts propose their distance as a period.
   The words around them are then compared until the period breaks off.

The work for a text grows with its length times the number of scales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barlake.llm.word_hashes import mixed, run_hashes, text_blocks, word_hashes

#: A run holds its period this many times, and at least ``SHORTEST`` words.
REPEATS, SHORTEST = 4, 6
#: The smallest scale. Smaller periods are found by direct comparison.
FIRST_SCALE = 4

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _stretches(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and stop of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _covered(starts: np.ndarray, stops: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the stretches."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, stops, -1)
    return np.cumsum(change[:n]) > 0


def _agreement(one: np.ndarray, two: np.ndarray) -> int:
    """How many leading values of two arrays agree."""
    at, step, n = 0, 64, min(len(one), len(two))
    while at < n:
        differ = one[at : min(at + step, n)] != two[at : min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return n


def _small_periods(words: np.ndarray) -> list[np.ndarray]:
    """Runs of fewer than ``FIRST_SCALE`` words a period, as rows of start, length and period."""
    found = []
    for period in range(1, FIRST_SCALE):
        start, stop = _stretches(words[period:] == words[:-period])
        long = stop - start >= (REPEATS - 1) * period
        start, stop = start[long], stop[long]
        if period > 1:  # 2 and 3 are prime, so only one word can repeat within the period
            single = np.logical_and.reduce([words[start + i] == words[start + i + 1] for i in range(period - 1)])
            start, stop = start[~single], stop[~single]
        found.append(np.stack([start, stop - start + period, np.full(len(start), period)], axis=1))
    return found


def selected_places(fragments: np.ndarray, left_out: np.ndarray, scale: int) -> np.ndarray:
    """The synchronising set of a scale, from the hash of the fragment at each place."""
    values = np.where(left_out, _NONE, fragments)
    least, width = values, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:-1], values[scale:])
    return np.flatnonzero(((values[:-scale] == least) | (values[scale:] == least)) & (least != _NONE))


def runs_of(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs in several texts, as rows of start, length and period.

    ``words`` holds the texts' word hashes one after another, the longest text first, each
    followed by a value that occurs once. ``sizes`` are the texts' lengths with that value.
    """
    found = _small_periods(words)
    fragments, scale = run_hashes(words, FIRST_SCALE), FIRST_SCALE
    while (n := int(sizes[sizes > REPEATS * scale].sum())) > 0:
        fragments = fragments[: n - scale + 1]
        known = np.concatenate(found)
        known = known[(known[:, 2] * 4 <= scale) & (known[:, 1] >= scale) & (known[:, 0] < n)]
        left_out = _covered(known[:, 0], known[:, 0] + known[:, 1] - scale + 1, len(fragments))
        places = selected_places(fragments, left_out, scale)
        with np.errstate(over="ignore"):
            contexts = mixed(fragments[:-scale] * np.uint64(0x9E3779B97F4A7C15) + fragments[scale:])
        order = np.argsort(contexts[places], kind="stable")
        here, there = places[order[:-1]], places[order[1:]]
        period = there - here
        proposed = (contexts[here] == contexts[there]) & (period >= scale) & (period < 2 * scale)
        here, period = here[proposed], period[proposed]
        for p in np.unique(period).tolist():
            at, i = np.sort(here[period == p]), 0
            while i < len(at):
                place = int(at[i])
                stop = place + _agreement(words[place:], words[place + p :]) + p
                start = place - _agreement(words[:place][::-1], words[: place + p][::-1])
                if stop - start >= REPEATS * p:
                    found.append(np.array([[start, stop - start, p]]))
                i = int(np.searchsorted(at, stop - p, "right"))
        fragments, scale = contexts, scale * 2
    return np.concatenate(found)


def _block_runs(texts: list[list[bytes]]) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without repeats; the longest text comes first."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    words = np.empty(ends[-1], dtype=np.uint64)
    inside = np.ones(len(words), dtype=bool)
    inside[ends - 1] = False
    words[inside] = word_hashes([w for t in texts for w in t])
    words[~inside] = mixed(np.arange(len(texts), dtype=np.uint64) ^ np.uint64(0x5851F42D4C957F2D))
    runs = runs_of(words, sizes)
    runs = runs[runs[:, 1] >= SHORTEST]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    repeated = _covered(runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1], len(words))
    kept = []
    for text, end in zip(texts, ends.tolist(), strict=True):
        again = repeated[end - len(text) - 1 : end - 1]
        left = [w for w, drop in zip(text, again.tolist(), strict=True) if not drop] if again.any() else text
        kept.append(b" ".join(left).decode("utf-8", "surrogatepass"))
    of = np.searchsorted(ends, runs[:, 0], "right")
    rows = pa.StructArray.from_arrays([pa.array(c) for c in (runs[:, 0] - (ends - sizes)[of], runs[:, 1], runs[:, 2])], fields=list(_RUNS.value_type))
    offsets = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), rows), pa.array(kept, pa.string())


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed_text`` of every document.

    A run is a stretch of consecutive words with smallest period ``period`` that cannot be
    extended, of at least ``SHORTEST`` words and ``REPEATS`` periods. ``runs`` lists ``start``
    (from 0), ``length`` and ``period``, by start and then period. ``collapsed_text`` joins by
    one space the words that no run repeats: of each run its first period stays. Words are
    what lies between ASCII white space, unchanged. A null, empty or blank text has no runs
    and an empty ``collapsed_text``. Every row counts by itself, repeated ones too. An empty
    table gives an empty result; other columns are not read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in text_blocks((t.as_py() or "").encode("utf-8", "surrogatepass").split() for t in batch["text"]):
                order = sorted(range(len(block)), key=lambda i: -len(block[i]))
                runs, kept = _block_runs([block[i] for i in order])
                ids = batch["doc_id"].take(pa.array([at + i for i in order]))
                yield pa.record_batch([ids, runs, kept], names=["doc_id", "runs", "collapsed_text"])
                at += len(block)

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        find, f"doc_id {doc_id}, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    )
