"""Passages shared with benchmark items against a comparison of all windows, on made-up words."""

import random
import re

import pytest

from barlake.llm.benchmark_spans import SPAN, benchmark_spans

DOCUMENTS, ITEMS = "doc_id long, text string, items int, id string", "item_id long, text string, row int"


def words_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def expected(documents, items):
    windows = {}
    for item, text in items:
        words = words_of(text)
        n = min(SPAN, len(words))
        for i in range(len(words) - n + 1) if n else ():
            windows.setdefault(tuple(words[i : i + n]), set()).add(item)
    found = []
    for doc, text in documents:
        words, hit, of = words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    of |= windows[tuple(words[i : i + n])]
        found.append((doc, len(words), len(hit), sorted(str(i) for i in of if i is not None), hit))
    return found


@pytest.mark.parametrize("short_items", [False, True])
def test_spans_equal_a_comparison_of_all_windows(spark, short_items):
    rng = random.Random(11)
    prose = lambda n, kinds=300: [f"W{rng.randrange(kinds)}" for _ in range(n)]
    stem = prose(12)  # many items begin alike
    items = [(i, " ".join((stem if i % 3 == 0 else []) + prose(rng.randrange(10, 60)))) for i in range(40)]
    items += [(7, " ".join(prose(30))), (None, " ".join(prose(20))), (90, None), (91, " ...! ")]
    if short_items:
        items += [(100, "W1"), (101, "w2 W3"), (102, " ".join(prose(9))), (103, "é")]
    documents = []
    for i in range(120):
        words = prose(rng.randrange(0, 150))
        for _ in range(rng.randrange(0, 3)):
            source = words_of(rng.choice(items)[1])
            a = rng.randrange(len(source) + 1)
            at = rng.randrange(len(words) + 1)
            words[at:at] = source[a : a + rng.randrange(5, 40)]
        documents.append((i, rng.choice([" ", ", ", "-\n"]).join(words)))
    documents += [(200, documents[3][1]), (200, documents[3][1]), (None, items[0][1].upper()), (201, None), (202, ""), (203, "é É")]
    found = benchmark_spans(
        spark.createDataFrame([(i, t, 1, "x") for i, t in documents], DOCUMENTS),
        spark.createDataFrame([(i, t, 1) for i, t in items], ITEMS),
    ).collect()
    spans = lambda r: {x for s in r.spans for x in range(s.start, s.stop)}
    key = lambda r: (r[0] is None, r)
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"], spans(r)) for r in found), key=lambda r: key(r[:4]))
    want = sorted(expected(documents, items), key=lambda r: key(r[:4]))
    assert got == want
    assert sum(1 for r in want if r[2]) > 40


def test_nothing_to_compare_with(spark):
    documents = spark.createDataFrame([(1, "some words", 1, "x")], DOCUMENTS)
    (row,) = benchmark_spans(documents, spark.createDataFrame([], ITEMS)).collect()
    assert (row.n_words, row.n_hit, row.spans, row["items"]) == (2, 0, [], [])
    items = spark.createDataFrame([(1, "some words", 1)], ITEMS)
    assert benchmark_spans(spark.createDataFrame([], DOCUMENTS), items).collect() == []
