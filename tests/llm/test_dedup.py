"""Exact, near and passage deduplication against brute force on small made-up texts."""

import hashlib
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm import chunk_dedup, phrase_dedup, weighted_minhash
from barlake.llm.components import connected_components

SCHEMA = "doc_id long, text string, bucket int, id string, size string"


def table(spark, texts):
    """Documents numbered from 0, with columns that share names with the operators' own."""
    return spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    # Made-up words; passages, near copies, repeated words and odd white space on purpose.
    rng = random.Random(5)
    passage, long = prose(rng, 60), prose(rng, 900)
    base = [prose(rng, rng.randrange(1, 200)) for _ in range(25)]
    spaced = [b.replace(" ", "\n ", 3) + " " + passage for b in base[:6]]
    edited = [long.replace(long.split()[k], "edited", 1) for k in (3, 400, 800)]
    return [*base, *spaced, *edited, long, long, long + " ", "a " * 300, "a " * 90, passage, "", None, "  ", "\x85 \xa0", base[0], None]


def test_exact_groups(spark, texts):
    rows = {r.doc_id: r for r in chunk_dedup.exact_groups(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        group = [k for k, t in enumerate(texts) if (t or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert rows[i] == (i, max(group), len(group), i == max(group), digest)


def test_exact_groups_survive_identifier_collisions(spark, texts):
    documents = table(spark, texts)
    weak = lambda chunk: F.length(chunk).cast("long")
    assert not chunk_dedup.identifiers_verified(documents.na.drop(subset="text"), weak)
    groups = chunk_dedup.exact_groups(documents, (weak, chunk_dedup.IDENTIFIERS[0]))
    assert sorted(groups.collect()) == sorted(chunk_dedup.exact_groups(documents).collect())


def test_exact_copies_are_dropped_once(spark, texts):
    documents = table(spark, texts)
    kept = chunk_dedup.without_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for t in texts})


def test_recurring_passages(spark, texts):
    size, seen, words = phrase_dedup.WINDOW, {}, [(t or "").encode().split() for t in texts]
    for i, w in enumerate(words):
        for k in range(len(w) - size + 1):
            seen.setdefault(tuple(w[k : k + size]), []).append((i, k))
    gone = [set() for _ in texts]
    for places in seen.values():
        if len(places) > 1:
            for i, k in places:
                gone[i].update(range(k, k + size))
    rows = {r.doc_id: r for r in phrase_dedup.recurring_removed(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert any(0 < len(g) < len(w) for g, w in zip(gone, words))
    for i, w in enumerate(words):
        left = b" ".join(x for k, x in enumerate(w) if k not in gone[i])
        assert (rows[i].n_words, rows[i].n_removed) == (len(w), len(gone[i]))
        assert rows[i].kept_sha256 == hashlib.sha256(left).hexdigest()


def bag(text):
    _, runs, counts = weighted_minhash.word_runs(text)
    return dict(zip(runs.tolist(), counts.tolist()))


def test_near_duplicate_classes(spark, texts):
    bags, of = [bag(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(bags):
        for k, b in enumerate(bags[:i]):
            shared = sum(min(n, b.get(x, 0)) for x, n in a.items())
            if shared >= 0.8 * (sum(a.values()) + sum(b.values()) - shared):
                low, high = sorted((of[i], of[k]))
                of = [low if x == high else x for x in of]
    found = {r.doc_id: r.class_id for r in weighted_minhash.near_duplicates(table(spark, texts)).collect()}
    assert found == dict(enumerate(of))
    kept = weighted_minhash.without_near_duplicates(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(of))


def test_signatures_estimate_weighted_jaccard():
    rng, errors = np.random.default_rng(3), []
    for _ in range(20):
        runs = rng.integers(0, 1 << 62, 200).astype(np.uint64)
        one, two = rng.integers(0, 7, 200), rng.integers(0, 7, 200)
        two = np.where(rng.random(200) < 0.6, one, two)
        a, b = one > 0, two > 0
        signed = weighted_minhash.signatures(
            np.repeat([0, 1], [a.sum(), b.sum()]), np.concatenate([runs[a], runs[b]]), np.concatenate([one[a], two[b]]), 1000
        )
        errors.append((signed[0] == signed[1]).mean() - np.minimum(one, two).sum() / np.maximum(one, two).sum())
    assert abs(np.mean(errors)) < 0.01


def test_signing_a_block_takes_little_memory():
    n = weighted_minhash.BLOCK_RUNS
    runs = np.random.default_rng(1).integers(0, 1 << 63, n).astype(np.uint64)
    tracemalloc.start()
    weighted_minhash.signatures(np.arange(n) // 300, runs, np.ones(n), weighted_minhash.BANDS * weighted_minhash.BAND_ROWS)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20


def test_pairs_are_only_ruled_out_by_exact_bounds(spark):
    # Equal bags whose signatures, made up for the test, agree in one band alone.
    width = weighted_minhash.BANDS * weighted_minhash.BAND_ROWS
    one, two = bytes(width), bytes(weighted_minhash.BAND_ROWS) + b"\1" * (width - weighted_minhash.BAND_ROWS)
    cells, other = bytes([1]) * weighted_minhash.CELLS, bytes([3]) * weighted_minhash.CELLS
    side = "id{0} array<long>, class{0} array<long>, n_runs{0} array<long>, places{0} array<binary>, cells{0} array<binary>"
    rows = [(0, 9, [1], [1], [256], [one], [cells], [2, 3], [2, 3], [256, 256], [two, two], [cells, other])]
    blocks = spark.createDataFrame(rows, f"band int, largest long, {side.format('')}, {side.format('_2')}")
    assert [tuple(r) for r in weighted_minhash.likely_pairs(blocks, 0.8).collect()] == [(1, 2)]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {i: 0 for i in range(21)} | {30: 30, 40: 30}


@pytest.mark.parametrize(
    "operator", [chunk_dedup.exact_groups, phrase_dedup.recurring_removed, weighted_minhash.near_duplicates]
)
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_null_document_ids(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (None, None), (3, "a b c")], "doc_id long, text string")
    assert sorted(r.kept for r in chunk_dedup.exact_groups(rows).collect()) == [False, False, True, True]
    assert phrase_dedup.recurring_removed(rows).count() == 4
    assert weighted_minhash.near_duplicates(rows).count() == 4
