"""Remove passages that recur anywhere in the corpus, located by phrase automata.

1. Each text names phrases of ``PHRASE`` words, chosen by hash so that any two copies of
   a window of ``WINDOW`` words name the same phrase. Counting them confirms which recur.
2. A recurring phrase belongs to one source text, the first that names it. A source's
   phrases are compiled into an Aho-Corasick automaton: one shard for each source.
3. Every text that shares a phrase with a source streams through that source's automaton,
   which locates each occurrence. Windows around the occurrences are compared exactly.

Texts only meet the sources they share phrases with, so the work grows with the corpus
and not with its square.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import stored
from barlake.llm.word_hashes import run_hashes, word_hashes

#: A window of this many words counts as a passage.
WINDOW = 35
#: Words in a phrase. A window holds ``WINDOW - PHRASE + 1`` of them, a power of two.
PHRASE = 20

#: If texts and sources make at most this many pairs (some 50 MB), they are sent to every task
#: that reads the texts. Otherwise the texts are shuffled to meet them.
MAX_SENT = 1 << 20


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, unchanged; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def phrase_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every phrase, the one each window names, and the first place of those named.

    A window names its phrase with the smallest hash, which depends on its words alone.
    """
    phrases = run_hashes(hashes, PHRASE)
    least, step = phrases, 1
    while step < WINDOW - PHRASE + 1:
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        step *= 2
    values, first = np.unique(phrases, return_index=True)
    return phrases, least, first[np.isin(values, least)]


def named_phrases(texts: DataFrame) -> DataFrame:
    """``doc_id, content, n_words, full_sha256, phrases`` of ``doc_id, content, text``.

    ``phrases`` has a phrase twice if the text holds it more than once.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, named = [], [], []
            for text in batch["text"]:
                words = split_words(text.as_py())
                phrases, _, first = phrase_places(word_hashes(words))
                chosen = phrases[first]
                values, n = np.unique(phrases, return_counts=True)
                named.append(np.concatenate([chosen, np.intersect1d(values[n > 1], chosen)]).view(np.int64))
                counts.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
            ends = np.cumsum([0, *map(len, named)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([*named, np.empty(0, np.int64)]))
            yield pa.record_batch(
                [batch["doc_id"], batch["content"], pa.array(counts, pa.int64()), pa.array(digests, pa.string()), lists],
                names=["doc_id", "content", "n_words", "full_sha256", "phrases"],
            )

    return texts.mapInArrow(
        name, "doc_id long, content long, n_words long, full_sha256 string, phrases array<long>"
    )


def _letters(hashes: np.ndarray) -> str:
    """One character for each word, so that an automaton steps from word to word."""
    return ((hashes >> np.uint64(44)).astype("<u4") + np.uint32(0x10000)).tobytes().decode("utf-32-le")


class Source:
    """A source text's automaton and windows."""

    def __init__(self, text: str):
        hashes = word_hashes(split_words(text))
        self.windows = run_hashes(hashes, WINDOW)
        letters = _letters(hashes)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        phrases, _, first = phrase_places(hashes)
        self.phrases = phrases[first]
        for place in first.tolist():
            self.automaton.add_word(letters[place : place + PHRASE])
        self.automaton.make_automaton()

    def occurrences(self, hashes: np.ndarray) -> np.ndarray:
        """Which windows of a text hold one of the source's phrases."""
        n = max(0, len(hashes) - WINDOW + 1)
        change = np.zeros(n + 1, dtype=np.int64)
        if n and len(self.automaton):
            last = np.fromiter((end for end, _ in self.automaton.iter(_letters(hashes))), np.int64)
            np.add.at(change, np.clip(last - WINDOW + 1, 0, n), 1)
            np.add.at(change, np.clip(last - PHRASE + 2, 0, n), -1)
        return np.cumsum(change[:n]) > 0


def _stretches(marked: np.ndarray) -> list[tuple[int, int]]:
    """The words, from start to stop, that each run of marked windows covers."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return [(int(a), int(b) + WINDOW - 1) for a, b in edges.reshape(-1, 2)]


def located(texts: DataFrame) -> DataFrame:
    """``content, start, stop, window`` found in ``content, text, source, source_text``.

    Without ``window``, the words from ``start`` to ``stop`` recur. With it, the source does
    not have that window of words, but another text might.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, source = None, None
        for batch in batches:
            found: list[tuple[int, int, int, int | None]] = []
            columns = (batch[c].to_pylist() for c in ("content", "source"))
            for content, source_id, text, source_text in zip(*columns, batch["text"], batch["source_text"], strict=True):
                if at != source_id:
                    at, source = source_id, Source(source_text.as_py())
                if content == source_id:
                    values, n = np.unique(source.windows, return_counts=True)
                    again = np.isin(source.windows, values[n > 1])
                    found += [(content, a, b, None) for a, b in _stretches(again)]
                    continue
                hashes = word_hashes(split_words(text.as_py()))
                windows, near = run_hashes(hashes, WINDOW), source.occurrences(hashes)
                same = near & np.isin(windows, source.windows)
                found += [(content, a, b, None) for a, b in _stretches(same)]
                found += [(source_id, a, b, None) for a, b in _stretches(np.isin(source.windows, windows[same]))]
                # Copies of the other windows are found where the source has the phrase they name.
                named = np.isin(phrase_places(hashes)[1], source.phrases)
                other = np.flatnonzero(near & ~same & named)
                found += [
                    (content, i, i + WINDOW, w)
                    for i, w in zip(other.tolist(), windows[other].view(np.int64).tolist(), strict=True)
                ]
            types = pa.int64(), pa.int32(), pa.int32(), pa.int64()
            rows = zip(*found, strict=True) if found else [[]] * 4
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(rows, types, strict=True)], names=["content", "start", "stop", "window"]
            )

    return texts.select("content", "text", "source", "source_text").mapInArrow(
        locate, "content long, start int, stop int, window long"
    )


def cut(texts: DataFrame) -> DataFrame:
    """``content, n_removed, kept_text`` once the ``spans`` of ``content, text, spans`` are removed."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
                words = split_words(text.as_py())
                keep = np.ones(len(words), dtype=bool)
                for span in spans:
                    keep[span["start"] : span["stop"]] = False
                removed.append(int((~keep).sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(keep)]).decode("utf-8", "surrogatepass"))
            yield pa.record_batch(
                [batch["content"], pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["content", "n_removed", "kept_text"],
            )

    return texts.select("content", "text", "spans").mapInArrow(remove, "content long, n_removed long, kept_text string")


def recurring_removed(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_sha256, kept_text``.

    A word goes if it lies in a window of ``WINDOW`` words that starts anywhere else too, in
    the same or another document; windows are those of the input. Words are what lies
    between ASCII white space, unchanged. The kept words are joined by one space;
    ``kept_text`` is null where nothing was removed, ``kept_sha256`` is always their digest.
    A null text has no words. Rows that repeat a document count as documents of their own.
    An empty table gives an empty result; other columns are not read.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("content", F.xxhash64("text"))
    named = stored(named_phrases(texts.select("doc_id", "content", "text")), "phrases")
    # Equal texts are handled once; all their windows recur.
    contents = named.groupBy("content").agg(
        F.count(F.lit(1)).alias("copies"), F.first("phrases").alias("phrases"), F.min("doc_id").alias("one_id")
    )
    contents = stored(contents, "contents")
    naming = contents.select("content", F.explode("phrases").alias("phrase"))
    recurring = naming.groupBy("phrase").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("source")).filter("n > 1")
    visits = stored(
        naming.join(recurring.select("phrase", "source"), "phrase").select("content", "source").distinct(), "visits"
    )
    sources = stored(
        visits.groupBy("content")
        .agg(F.collect_set("source").alias("sources"))
        .join(contents.select(F.col("content").alias("of"), "one_id"), F.col("content") == F.col("of"))
        .select("of", "one_id", "sources"),
        "phrase-sources",
    )
    if visits.count() <= MAX_SENT:
        sources = F.broadcast(sources)
    sharing = stored(
        texts.join(sources, (F.col("content") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("one_id")))
        .select("content", "text", "sources"),
        "sharing-texts",
    )
    sides = sharing.select("content", "text", F.explode("sources").alias("source")).join(
        sharing.filter(F.array_contains("sources", F.col("content"))).select(
            F.col("content").alias("source"), F.col("text").alias("source_text")
        ),
        "source",
    )
    found = stored(located(sides), "occurrences")
    place = F.xxhash64("content", "start")
    again = (
        found.filter("window is not null")
        .groupBy("window")
        .agg(F.min(place).alias("low"), F.max(place).alias("high"))
        .filter("low <> high")
        .select("window")
    )
    spans = (
        found.filter("window is null")
        .select("content", "start", "stop")
        .union(found.join(again, "window").select("content", "start", "stop"))
        .groupBy("content")
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    )
    remains = stored(cut(sharing.join(spans, "content")), "kept-words").dropDuplicates(["content"])
    gone = (F.col("copies") > 1) & (F.col("n_words") >= WINDOW)
    return (
        named.drop("phrases")
        .join(contents.select("content", "copies"), "content")
        .join(remains, "content", "left")
        .select(
            "doc_id",
            "n_words",
            F.when(gone, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(gone, F.sha2(F.lit(""), 256))
            .otherwise(F.coalesce(F.sha2("kept_text", 256), "full_sha256"))
            .alias("kept_sha256"),
            F.when(gone, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"),
        )
    )
