"""Periodic runs against a search over all periods, on made-up words."""

import random

from barlake.llm.periodic_runs import periodic_runs

SCHEMA = "doc_id long, text string, runs int, start string"


def all_runs(words):
    """Every run, found by comparing each word with the one a period on."""
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(6, 4 * period):
                part = words[start:i + period]
                if not any(part[p:] == part[:-p] for p in range(1, period)):
                    found.append((start, length, period))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_text(rng):
    kinds, words = rng.choice([1, 2, 3, 5, 50]), []
    for _ in range(rng.randrange(1, 12)):
        part = [f"w{rng.randrange(kinds)}" for _ in range(rng.randrange(1, 40))]
        # Nested repeats: a period that itself starts with a run.
        part = (part[:3] * 20)[: rng.randrange(1, 40)] + part if rng.random() < 0.3 else part
        times = rng.choice([1, 1, 3, 4, 6])
        words += (part * times)[: len(part) * times - rng.randrange(len(part))]
    return words


def test_runs_equal_a_search_over_all_periods(spark):
    rng = random.Random(3)
    texts = [made_up_text(rng) for _ in range(150)] + [["a"] * 5, ["a"] * 6, ["a", "b"] * 4, ["a", "b"] * 3]
    table = spark.createDataFrame([(i, "\t ".join(t), 1, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in periodic_runs(table).collect()}
    assert len(rows) == len(texts)
    assert sum(len(r.runs) for r in rows.values()) > 100
    for i, words in enumerate(texts):
        runs = all_runs(words)
        assert [(r.start, r.length, r.period) for r in rows[i].runs] == runs
        gone = {x for start, length, period in runs for x in range(start + period, start + length)}
        assert rows[i].collapsed_text == " ".join(w for x, w in enumerate(words) if x not in gone)


def test_long_text_with_a_long_period(spark):
    period = [f"w{i}" for i in range(60_000)]
    table = spark.createDataFrame([(1, " ".join(["x", *period * 5, "y"]), 1, "x")], SCHEMA)
    (row,) = periodic_runs(table).collect()
    assert [tuple(r) for r in row.runs] == [(1, 300_000, 60_000)]
    assert row.collapsed_text == " ".join(["x", *period, "y"])


def test_texts_without_words_and_repeated_rows(spark):
    rows = [(1, None, 1, "x"), (2, "", 1, "x"), (3, " \n", 1, "x"), (None, "a " * 9, 1, "x"), (None, "a " * 9, 1, "x")]
    found = periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, len(r.runs), r.collapsed_text) for r in found) == [
        (0, 1, "a"), (0, 1, "a"), (1, 0, ""), (2, 0, ""), (3, 0, "")]
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
