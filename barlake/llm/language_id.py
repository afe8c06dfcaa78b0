"""Language identification with unigram models that sum over all segmentations.

Each language has a probability for every piece of one fixed, public vocabulary. A
forward pass over a word adds up the probabilities of all ways to segment it into
pieces, so no single segmentation has to be right. A text's score is the sum over its
words. The probabilities are learned by expectation maximisation: Spark counts words
by language, and each step sends back one expected count per piece and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import stored

UNKNOWN = "und"
#: Probability of a character that no piece covers, the same in every language.
UNCOVERED = 1e-7
#: Expected count added to each piece, so a piece unseen in a language stays possible.
SMOOTHING = 0.05
#: Longer words are scored one at a time and not remembered. To learn, they are cut into parts of this length.
MAX_WORD = 40
#: Characters of a long word that are looked up at once; bounds the memory it takes.
STRETCH = 4096
#: A worker remembers the scores of about this many words.
REMEMBERED = 1 << 18
#: Texts predicted at once, and words scored at once.
BLOCK_TEXTS, BLOCK_WORDS = 500, 5_000

_BASE = np.uint64(1_000_003)
_LETTER = regex.compile(r"\p{L}")


@dataclass
class Pieces:
    """A vocabulary as sorted hashes, in the order of the rows of probability tables."""

    hashes: np.ndarray
    longest: int  # characters of the longest piece

    @classmethod
    def read(cls, vocabulary_file: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
        texts = {
            model.id_to_piece(i).lower()
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        return cls(np.unique([_hash(t) for t in texts]), max(map(len, texts)))

    def __len__(self) -> int:
        return len(self.hashes)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)


def _hash(text: str) -> np.uint64:
    value = np.uint64(0)
    with np.errstate(over="ignore"):
        for code in _codes(text):
            value = value * _BASE + code
    return value


class Lattice:
    """All segmentations of many words at once.

    ``piece[k][i]`` is the vocabulary row of the piece of ``k + 1`` characters that
    starts at character ``i`` of the joined words, or the last row for no piece.
    """

    def __init__(self, words: list[str], pieces: Pieces):
        sizes = np.array([len(w) for w in words])
        self.order = np.argsort(-sizes, kind="stable")
        self.sizes = sizes[self.order]
        joined = _codes("".join([words[i] for i in self.order]))
        self.starts = np.cumsum(self.sizes) - self.sizes
        ends = np.repeat(self.starts + self.sizes, self.sizes)
        none, at = len(pieces), np.arange(len(joined))  # at: where a piece of k + 1 characters has room
        self.piece, value = [], np.zeros(len(joined), dtype=np.uint64)
        with np.errstate(over="ignore"):
            for k in range(min(pieces.longest, int(self.sizes.max(initial=0)))):
                at = at[at + k < ends[at]]
                value[at] = value[at] * _BASE + joined[at + k]
                row = np.minimum(np.searchsorted(pieces.hashes, value[at]), none - 1)
                self.piece.append(np.full(len(joined), none))
                self.piece[k][at] = np.where(pieces.hashes[row] == value[at], row, none)
        self.none = none

    def _pieces(self, k: int, at: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the places ``at`` start a piece of ``k + 1`` characters, its row and its probabilities."""
        row = self.piece[k][at]
        if k == 0:  # a single character is always possible
            return np.arange(len(at)), row, np.maximum(table[row], UNCOVERED)
        found = np.flatnonzero(row != self.none)
        return found, row[found], table[row[found]]

    def forward(self, table: np.ndarray) -> np.ndarray:
        """Summed probability of all segmentations of each prefix, by ``[character, word, language]``."""
        longest = int(self.sizes[0]) if len(self.sizes) else 0
        total = np.zeros((longest + 1, len(self.sizes), table.shape[1]))
        total[0] = 1
        for end in range(1, longest + 1):
            n = int(np.searchsorted(-self.sizes, -end, side="right"))  # words that reach this far
            for k in range(min(end, len(self.piece))):
                word, _, p = self._pieces(k, self.starts[:n] + end - k - 1, table)
                total[end, word] += total[end - k - 1, word] * p
        return total

    def log_scores(self, table: np.ndarray) -> np.ndarray:
        """Log-probability of each word in each language, in the order the words were given."""
        total = self.forward(table)
        scores = np.empty((len(self.sizes), table.shape[1]))
        scores[self.order] = np.log(total[self.sizes, np.arange(len(self.sizes))])
        return scores

    def expected(self, table: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Expected piece counts when each word occurs ``weights[word, language]`` times."""
        ahead = self.forward(table)
        words = np.arange(len(self.sizes))
        behind = np.zeros_like(ahead)
        behind[self.sizes, words] = weights[self.order] / ahead[self.sizes, words]
        counts = np.zeros_like(table)
        for start in range(len(ahead) - 2, -1, -1):
            n = int(np.searchsorted(-self.sizes, -start, side="left"))  # words longer than start
            for k in range(min(len(self.piece), len(ahead) - 1 - start)):
                word, row, p = self._pieces(k, self.starts[:n] + start, table)
                step = p * behind[start + k + 1, word]
                behind[start, word] += step
                np.add.at(counts, row, step * ahead[start, word])
        return counts


def long_word_score(word: str, pieces: Pieces, table: np.ndarray) -> np.ndarray:
    """Log-probability of one word of any length in each language, over all its segmentations."""
    # Summed probabilities of the latest prefixes, the last one first and scaled to 1.
    recent, score = np.zeros((pieces.longest, table.shape[1])), np.zeros(table.shape[1])
    recent[0] = 1
    for start in range(0, len(word), STRETCH):
        first = max(0, start - pieces.longest + 1)  # pieces may start before the stretch
        lattice = Lattice([word[first : start + STRETCH]], pieces)
        ends = np.arange(start - first, len(lattice.piece[0]))
        rows = [np.where(ends >= k, row[ends - k], lattice.none) for k, row in enumerate(lattice.piece)]
        steps = table[np.stack(rows, axis=1)]
        steps[:, 0] = np.maximum(steps[:, 0], UNCOVERED)
        for step in steps:
            total = (recent[: len(step)] * step).sum(axis=0)
            recent[1:] = recent[:-1] / total
            recent[0] = 1
            score += np.log(total)
    return score


def _words(text: str) -> list[str]:
    """Lower-case words with a leading word mark, as the vocabulary writes them."""
    return ["▁" + w for w in text.lower().split()]


def _word_parts(text: str) -> list[str]:
    """The words of a text, long ones in parts."""
    return [w[i : i + MAX_WORD] for w in _words(text) for i in range(0, len(w), MAX_WORD)]


@dataclass
class Model:
    """Piece probabilities by language; the last row stands for no piece."""

    languages: list[str]
    pieces: Pieces
    table: np.ndarray


def _normalised(counts: np.ndarray) -> np.ndarray:
    counts = counts + SMOOTHING
    counts[-1] = 0
    return counts / counts.sum(axis=0)


def learn(labelled: DataFrame, vocabulary_file: str, rows_per_language: int = 2000, steps: int = 3) -> Model:
    """Learn from the whole texts of about ``rows_per_language`` rows of each ``lang``.

    That bound keeps the model's cost the same for any corpus; the rows are those with
    the smallest hash of ``doc_id``. Rows without text or ``lang`` teach nothing. Without
    any labelled row the model knows no language.
    """
    usable = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages, pieces = sorted(sizes), Pieces.read(vocabulary_file)
    table = np.full((len(pieces) + 1, max(1, len(languages))), 1 / len(pieces))
    table[-1] = 0
    if not languages:
        return Model(languages, pieces, table)
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, rows_per_language / sizes[lang])])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    known = {lang: i for i, lang in enumerate(languages)}

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_TEXTS):
                block = batch.iloc[start : start + BLOCK_TEXTS]
                words = block.assign(word=block["text"].map(_word_parts)).explode("word").dropna(subset="word")
                yield words.groupby(["word", "lang"], as_index=False).size().rename(columns={"size": "n"})

    words = stored(
        usable.filter(draw < shares[F.col("lang")])
        .mapInPandas(split, "word string, lang string, n long")
        .groupBy("word", "lang")
        .agg(F.sum("n").alias("n")),
        "language-words",
    )
    for _ in range(steps):

        def expect(batches: Iterator[pd.DataFrame], table: np.ndarray = table) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(table)
            for batch in batches:
                weights = np.zeros((len(batch), table.shape[1]))
                weights[np.arange(len(batch)), batch["lang"].map(known)] = batch["n"]
                total += Lattice(batch["word"].tolist(), pieces).expected(table, weights)
            yield pd.DataFrame({"counts": [total.astype("<f8").tobytes()]})

        parts = words.coalesce(8).mapInPandas(expect, "counts binary").collect()
        table = _normalised(sum(np.frombuffer(p["counts"]).reshape(table.shape) for p in parts))
    return Model(languages, pieces, table)


class Identifier:
    """Predicts the languages of texts and remembers the scores of their words."""

    def __init__(self, model: Model):
        self.model = model
        self.rows: dict[str, int] = {}
        self.scores = np.empty((0, len(model.languages)), dtype=np.float32)

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """The language and its score for each text; memory is bounded by a block's words, not by all."""
        names, certain = [], []
        for start in range(0, len(texts), BLOCK_TEXTS):
            block = self._predict_block(texts[start : start + BLOCK_TEXTS])
            names += block[0]
            certain += block[1]
        return names, certain

    def _predict_block(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        names, certain = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if len(self.rows) > REMEMBERED:
            self.rows, self.scores = {}, self.scores[:0]
        found, new, long_words = [], [], {}
        for text in (t.as_py() for t in texts):
            words = _words(text) if text and self.model.languages and _LETTER.search(text) else []
            if words and max(map(len, words)) > MAX_WORD:
                scores = [long_word_score(w, self.model.pieces, self.model.table) for w in words if len(w) > MAX_WORD]
                long_words[len(found)] = np.sum(scores, axis=0)
                words = [w for w in words if len(w) <= MAX_WORD]
            for word in words:
                if word not in self.rows:
                    self.rows[word] = len(self.rows)
                    new.append(word)
            found.append(np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words)))
        blocks = [
            Lattice(new[i : i + BLOCK_WORDS], self.model.pieces).log_scores(self.model.table).astype(np.float32)
            for i in range(0, len(new), BLOCK_WORDS)
        ]
        self.scores = np.concatenate([self.scores, *blocks])
        for i, at in enumerate(found):
            if len(at) or i in long_words:
                total = self.scores[at].sum(axis=0, dtype=np.float64) + long_words.get(i, 0)
                best = int(total.argmax())
                names[i], certain[i] = self.model.languages[best], 1 / float(np.exp(total - total[best]).sum())
        return names, certain


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score``.

    ``score`` is the probability of ``lang_pred`` among the learned languages, from the
    whole text. Texts that are null or have no letter are ``und`` with score 0, and so is
    everything if the model knows no language. Ties go to the first language by name. An
    empty table gives an empty result; only ``doc_id`` and ``text`` are read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(shared.value)
        for batch in batches:
            names, certain = identifier.predict(batch["text"])
            yield pa.record_batch(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(certain, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in four, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def in_known_language(documents: DataFrame, vocabulary_file: str, min_score: float = 0.5) -> DataFrame:
    """``documents`` whose language is recognised; those without letters or a likely language go."""
    model = learn(documents.filter(~held_out(F.col("doc_id"))), vocabulary_file)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(shared.value)
        for batch in batches:
            names, certain = identifier.predict(batch["text"])
            known = [name != UNKNOWN and score >= min_score for name, score in zip(names, certain, strict=True)]
            yield batch.filter(pa.array(known, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
