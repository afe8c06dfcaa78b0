"""Encoding, packing and mixing: exact round trips and brute-force sums on made-up texts."""

import os
import random
import zlib
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from barlake.llm import budget_mix, length_patterns, pattern_packing, sequence_files
from barlake.llm.jobs import RANK_FILE, tokenizer_path

SCHEMA = "doc_id long, text string, source string, length int, size string"
LENGTH = 64


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    made = ["".join(rng.choice("abc dé\n.’ 1") for _ in range(rng.randrange(1, 300))) for _ in range(40)]
    return [*made, "a  b \n c ", " ", "", None, "x<|endoftext|> y", "long " * 500, "long " * 500, None]


@pytest.fixture(scope="module")
def ids(texts):
    """Ids of each text and an end id, by the vocabulary's other file format and library."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "s", 1, "x") for i, t in enumerate(texts)], SCHEMA)


def test_pattern_packing(spark, texts, ids):
    rows = pattern_packing.pack_documents(documents(spark, texts), tokenizer_path(RANK_FILE), LENGTH).collect()
    pieces, places = {}, {}
    for r in rows:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        assert r.length == LENGTH or r.piece == 0
        pieces.setdefault(r.doc_id, {})[r.piece] = part
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {i: sum((p[k] for k in range(len(p))), []) for i, p in pieces.items()} == dict(enumerate(ids))
    for place in places.values():
        ends = [0, *(offset + length for offset, length in sorted(place))]
        assert [offset for offset, _ in sorted(place)] == ends[:-1] and ends[-1] <= LENGTH
    assert len(places) <= 1.05 * sum(map(len, ids)) / LENGTH + 1


def test_sequence_files(spark, texts, ids):
    rows = sequence_files.packed_sequences(documents(spark, texts), tokenizer_path(RANK_FILE), LENGTH).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    found = {}
    for r in rows:
        tokens, positions = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u4")
        assert len(tokens) == len(positions) == LENGTH and r.cu_seqlens[-1] == r.n_ids
        for doc_id, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            found.setdefault(doc_id, []).append((start, tokens[a:b].tolist()))
    assert {i: sum((p for _, p in sorted(parts)), []) for i, parts in found.items()} == dict(enumerate(ids))


def test_best_fit_decreasing_matches_a_plain_search():
    rng = random.Random(4)
    sizes = [rng.randrange(1, 101) for _ in range(400)]
    spaces = []
    for size in sorted(sizes, reverse=True):
        fitting = [s for s in spaces if s >= size]
        if fitting:
            spaces.remove(min(fitting))
        spaces.append(min(fitting, default=100) - size)
    packed = sequence_files.best_fit_decreasing(sizes, 100)
    assert sorted(i for p in packed for i in p) == list(range(400))
    assert sorted(100 - sum(sizes[i] for i in p) for p in packed) == sorted(spaces)


@pytest.mark.parametrize("n", [0, 1, 30, 20_000])
def test_plans_use_every_piece_once(n):
    rng = np.random.default_rng(n)
    histogram = np.bincount(rng.integers(1, 129, n), minlength=129)
    used, sequences = np.zeros(129, int), 0
    for lengths, count in length_patterns.plan(histogram):
        assert sum(lengths) <= 128 and count > 0
        sequences += count
        for x in lengths:
            used[x] += count
    assert (used == histogram).all()
    assert sequences <= 1.02 * (histogram * np.arange(129)).sum() / 128 + 2


def test_all_patterns_of_three_lengths_are_tried():
    found = length_patterns.full_patterns(np.ones(2049, dtype=int))
    triples = found[found[:, 2] > 0]
    assert (found.sum(axis=1) == 2048).all() and len(np.unique(triples, axis=0)) == round(2048**2 / 12)
    assert set(triples[:, 2]) == set(range(1, 683))
    longer = length_patterns.full_patterns(np.ones(4097, dtype=int))
    assert set(longer.ravel()) == set(range(4097)) and {x % 2 for x in longer[longer[:, 2] > 0][:, 2]} == {0, 1}


def test_subset_counts_reach_the_nearest_sum():
    rng = random.Random(8)
    for _ in range(60):
        lengths = np.array(rng.sample(range(0, 40), 4))
        counts = np.array([rng.randrange(1, 4) for _ in lengths])
        budget = rng.randrange(0, int((lengths * counts).sum()) + 3)
        take = budget_mix.subset_counts(lengths, counts, budget)
        assert (take >= 0).all() and (take <= counts).all()
        share = counts * budget // max(1, (lengths * counts).sum())
        sums = {int((lengths * c).sum()) for c in product(*(range(min(s, n), n + 1) for s, n in zip(share, counts)))}
        assert abs(int((lengths * take).sum()) - budget) == min(abs(s - budget) for s in sums)


def test_source_mix(spark):
    # Words per document by source; the third source has one long document, the fourth none.
    sizes = {"a": [5] * 40, "b": [1, 2, 3, 4] * 5, "é": [300], None: [0, 0], "B": [7] * 9}
    rows = [("w " * n if n else None, s) for s, group in sizes.items() for n in group]
    table = spark.createDataFrame([(i, t, s, 1, "x") for i, (t, s) in enumerate(rows)], SCHEMA)
    found = budget_mix.mix_sources(table).collect()
    assert sorted(found) == sorted(budget_mix.mix_sources(table).collect())
    total = {s: sum(g) for s, g in sizes.items()}
    weights = dict(zip(["B", "a", "b", "é", None], [1, 2, 3, 1, 2]))
    targets, open_sources = {}, set(sizes)
    while True:
        rest = sum(total.values()) - sum(targets.values())
        level = rest / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if level * weights[s] > 3 * total[s]}
        if not above:
            break
        targets |= {s: 3 * total[s] for s in above}
        open_sources -= above
    targets |= {s: level * weights[s] for s in open_sources}
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        source = rows[r.doc_id][1]
        assert r.source_size == total[source] and r.target == pytest.approx(targets[source])
        assert r.taken in [k * r.size for k in range(4)]
        taken[source] += r.taken
    for source, group in sizes.items():
        assert abs(taken[source] - targets[source]) <= max(group) / 2 + 1
    mixed = budget_mix.mixed_documents(table)
    assert mixed.columns == table.columns
    assert mixed.count() == sum(r.repeats for r in found)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert budget_mix.mix_sources(empty).count() == 0
    assert pattern_packing.pack_documents(empty, tokenizer_path(RANK_FILE)).count() == 0
    assert sequence_files.packed_sequences(empty, tokenizer_path(RANK_FILE)).count() == 0
