"""Loads on small stores built here: admission rules, replays, retries and the cycle.

All bars, tickers and folders below are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barlake.operators import batches as batch_ops
from barlake.operators import reconcile as rec
from barlake.plans import loads, reports
from barlake.schemas import BAR_ROWS, LANDED_FILES, LEDGER, RUN_LOG, SKIP_DAYS
from barlake.sources.store import BarStore
from tests.bars import bar, frame

T = dt.datetime
CLOCK = T(2025, 2, 10, 18, 0)


def day_bars(ticker, day):
    """Two bars on 2025-02-<day>."""
    return [bar(ticker, T(2025, 2, day, 8, 15), 10.0 + day, 11.0), bar(ticker, T(2025, 2, day, 9, 0), 11.0, 12.0)]


def raw_rows(folder, ticker, day):
    return [(f"landing/{folder}/{ticker}.csv", r[1], r[6], r[7], r[8], r[9], r[10]) for r in day_bars(ticker, day)]


# (ticker, stored days, batch days, status, days written with range rule, days written with rows rule)
CASES = [
    ("N", [], [6], "new", [6], [6]),
    ("M", [5], [], "missing", [], []),
    ("U1", [5], [6], "update", [6], [6]),
    ("U2", [6], [5], "update", [5], [5]),
    ("C", [5], [5], "current", [], []),
    ("G", [5, 7], [6], "current", [], [6]),
    ("O", [5, 6], [6, 7], "update", [6, 7], [7]),
]


def make_store(spark, root):
    stored = [r for t, days, *_ in CASES for d in days for r in day_bars(t, d)]
    bars = frame(spark, stored)
    runs = spark.createDataFrame([(0, T(2025, 2, 7, 20, 0), ["C"], None, None, None, None)], RUN_LOG)
    store = BarStore(spark, root).seed(runs=runs, bars=bars)
    store.write_coverage(rec.coverage_stats(bars).withColumn("last_update_date", F.lit(T(2025, 2, 7, 20, 0))), 0)
    return store


def batch(spark):
    raw = [r for t, _, days, *_ in CASES for d in days for r in raw_rows("stocks_2025_02_08", t, d)]
    raw.append(("landing/stocks_2025_02_08/N.csv", None, 1.0, 1.0, 1.0, 1.0, 1))  # no timestamp
    return rec.batch_rows(spark.createDataFrame(raw, BAR_ROWS), "stocks_2025_02_08")


@pytest.mark.parametrize("admit", ["range", "rows"])
def test_classification_and_admission(spark, scratch_dir, admit):
    store = make_store(spark, scratch_dir)
    result = loads.load_batch(store, batch(spark), CLOCK, admit)
    got = {r["ticker"]: (r["status"], r["rows_written"]) for r in result.tickers.collect()}
    for t, _, _, status, range_days, rows_days in CASES:
        days = range_days if admit == "range" else rows_days
        want_status = status if admit == "range" else (
            status if status in ("new", "missing") else ("update" if days else "current"))
        assert got[t] == (want_status, 2 * len(days)), t
    assert result.status.first()["rejected_rows"] == 1
    run = store.runs().where(F.col("run_id") == 1).first()
    assert run["new_tickers"] == ["N"] and run["missing_tickers"] == ["M"]


def test_reload_changes_nothing_and_coverage_is_a_recount(spark, scratch_dir):
    store = make_store(spark, scratch_dir)
    loads.load_batch(store, batch(spark), CLOCK, "rows")
    before = sorted(tuple(r) for r in store.bars().select(*rec.KEY).collect())
    again = loads.load_batch(store, batch(spark), CLOCK + dt.timedelta(hours=1), "rows")
    assert again.status.first()["rows_written"] == 0
    assert sorted(tuple(r) for r in store.bars().select(*rec.KEY).collect()) == before
    recount = {r["ticker"]: tuple(r)[1:] for r in rec.coverage_stats(store.bars()).collect()}
    current = {r["ticker"]: tuple(r)[1:4] for r in store.coverage().collect()}
    assert current == recount
    assert store.runs().where(F.col("run_id") == 2).first()["skip_writing"] is True


def test_retry_after_a_crash_before_commit(spark, scratch_dir):
    clean = make_store(spark, scratch_dir + "/clean")
    loads.load_batch(clean, batch(spark), CLOCK, "rows")
    store = make_store(spark, scratch_dir + "/crash")
    original = BarStore.append_run

    def fail(self, row):
        raise RuntimeError("crash before the run is logged")

    BarStore.append_run = fail
    try:
        with pytest.raises(RuntimeError):
            loads.load_batch(store, batch(spark), CLOCK, "rows")
    finally:
        BarStore.append_run = original
    retry = loads.load_batch(store, batch(spark), CLOCK, "rows")
    assert retry.run_id == 1
    keys = store.bars().groupBy(*rec.KEY).count()
    assert keys.where(F.col("count") > 1).count() == 0
    assert store.bars().count() == clean.bars().count()
    assert sorted(tuple(r) for r in retry.tickers.collect()) == sorted(
        tuple(r) for r in loads.load_batch(make_store(spark, scratch_dir + "/again"), batch(spark), CLOCK).tickers.collect())


def test_first_load_keeps_one_row_per_key(spark, scratch_dir):
    raw = raw_rows("stocks_2025_02_05", "A", 5) * 2 + raw_rows("stocks_2025_02_05", "B", 5)
    rows = rec.batch_rows(spark.createDataFrame(raw, BAR_ROWS), "stocks_2025_02_05")
    store = BarStore(spark, scratch_dir)
    result = loads.first_load(store, rows, CLOCK)
    assert sorted((r["ticker"], r["row_count"]) for r in result.tickers.collect()) == [("A", 2), ("B", 2)]
    assert store.runs().first()["entry_ticker_list"] == ["A", "B"]
    assert store.bars().count() == 4


# Folder-ordering cases; day numbers are in February 2025, where the 5th is a Wednesday.
NEXT_CASES = [
    ([], [5, 6, 7], [5], 5),
    ([5], [6, 7], [], 6),
    ([5], [7], [], None),
    ([5], [7], [6], 7),
    ([7], [8, 10], [], 10),
    ([6], [5, 7], [], 5),
    ([7], [5], [6], None),
    ([6], [11], [7, 10], 11),
    ([], [], [], None),
]


def _name(day):
    return f"stocks_2025_02_{day:02d}"


def _control(spark, processed, waiting, skipped):
    landed = spark.createDataFrame(
        [(f"landing/{_name(d)}/A.csv", 10, T(2025, 2, d, 20, 0)) for d in waiting], LANDED_FILES)
    ledger = spark.createDataFrame(
        [("stocks_initial_seed", 1)] + [(_name(d), i + 2) for i, d in enumerate(processed)], LEDGER)
    skips = spark.createDataFrame([(f"2025-02-{d:02d}",) for d in skipped] + [("2025/02/12",)], SKIP_DAYS)
    return landed, ledger, skips


@pytest.mark.parametrize("processed,waiting,skipped,chosen", NEXT_CASES)
def test_next_batch(spark, processed, waiting, skipped, chosen):
    landed, ledger, skips = _control(spark, processed, waiting, skipped)
    got = batch_ops.next_batch(landed, ledger, skips).collect()
    assert [r["batch"] for r in got] == ([_name(chosen)] if chosen else [])
    seq = batch_ops.choose_sequence(landed, ledger, skips, max_steps=1)
    assert [b for _, b in seq] == ([_name(chosen)] if chosen else [])


def test_cycle_equals_loading_folder_by_folder(spark, scratch_dir):
    days = [3, 4, 5, 6, 7, 10, 11]
    raw = []
    for d in days:
        for t in ("A", "B"):
            raw += raw_rows(_name(d), t, d)
            raw += raw_rows(_name(d), t, d - 1 if d > 3 else d)  # late bars of the previous day
    raw += raw_rows("stocks_2025_02_30", "A", 12)  # an impossible date: never chosen
    raw_df = spark.createDataFrame(raw, BAR_ROWS)
    landed = raw_df.select("file_path").distinct().withColumn("size_bytes", F.lit(10).cast("long")).withColumn(
        "modified_at", F.lit(T(2025, 2, 12)))
    ledger = spark.createDataFrame([(_name(3), 1)], LEDGER)
    skips = spark.createDataFrame([("2025-02-06",)], SKIP_DAYS)

    def fresh(root):
        store = BarStore(spark, root)
        seed = rec.batch_rows(raw_df, _name(3))
        loads.first_load(store, seed, CLOCK)
        store.write_ledger(ledger)
        store.write_skip_dates(skips)
        return store

    one = fresh(scratch_dir + "/one")
    expected = []
    while True:
        nxt = batch_ops.next_batch(landed, one.ledger(), one.skip_dates()).first()
        if nxt is None:
            break
        res = loads.load_batch(one, rec.batch_rows(raw_df, nxt["batch"]), CLOCK, "rows")
        expected.append((len(expected) + 1, nxt["batch"], res.status.first()["rows_written"]))
        one.write_ledger(batch_ops.mark_processed(one.ledger(), nxt["batch"]).checkpoint(eager=True))

    bulk = fresh(scratch_dir + "/bulk")
    seq = batch_ops.choose_sequence(landed, bulk.ledger(), bulk.skip_dates())
    got = loads.load_sequence(bulk, raw_df, seq, CLOCK).orderBy("seq").collect()
    assert [tuple(r) for r in got] == expected
    assert sorted(tuple(r) for r in bulk.bars().select(*rec.KEY, "run_id").collect()) == sorted(
        tuple(r) for r in one.bars().select(*rec.KEY, "run_id").collect())
    assert sorted(tuple(r)[:4] for r in bulk.coverage().collect()) == sorted(
        tuple(r)[:4] for r in one.coverage().collect())
    assert sorted(r["batch"] for r in bulk.ledger().collect()) == sorted(r["batch"] for r in one.ledger().collect())


def keys_of(store):
    return sorted(tuple(r) for r in store.bars().select(*rec.KEY).collect())


def test_a_kept_store_is_opened_as_it_is(spark, scratch_dir):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = scratch_dir + "/kept"
    loads.incremental_load(spark, tables, store_root=root)
    store = BarStore(spark, root)
    bars, coverage, runs = keys_of(store), sorted(r[:4] for r in store.coverage().collect()), store.runs().count()
    again = loads.incremental_load(spark, tables, store_root=root)
    store = BarStore(spark, root)
    assert again.agg(F.sum("rows_written")).first()[0] == 0
    assert keys_of(store) == bars
    assert sorted(r[:4] for r in store.coverage().collect()) == coverage
    assert store.runs().count() == runs + 1


def test_first_load_refuses_a_full_store_and_an_empty_batch(spark, scratch_dir):
    rows = rec.batch_rows(spark.createDataFrame(raw_rows("stocks_2025_02_05", "A", 5), BAR_ROWS), "stocks_2025_02_05")
    store = BarStore(spark, scratch_dir)
    with pytest.raises(ValueError, match="no rows"):
        loads.first_load(store, rows.limit(0), CLOCK)
    assert store.committed_run_id() is None
    loads.first_load(store, rows, CLOCK)
    with pytest.raises(ValueError, match="not empty"):
        loads.first_load(store, rows, CLOCK)
    assert store.bars().count() == 2


def test_a_clock_that_steps_back_does_not_reuse_a_run(spark, scratch_dir):
    store = make_store(spark, scratch_dir)
    first = loads.load_batch(store, batch(spark), CLOCK)
    second = loads.load_batch(store, batch(spark), CLOCK - dt.timedelta(hours=1))
    assert (first.run_id, second.run_id, store.committed_run_id()) == (1, 2, 2)


def test_a_sequence_retried_after_a_crash(spark, scratch_dir, monkeypatch):
    store = make_store(spark, scratch_dir)
    raw = spark.createDataFrame(raw_rows(_name(10), "A", 10) + raw_rows(_name(11), "A", 11), BAR_ROWS)
    sequence = [(1, _name(10)), (2, _name(11))]
    before = store.bars().count()

    def fail(self, row):
        raise RuntimeError("crash before the runs are logged")

    with monkeypatch.context() as crash:
        crash.setattr(BarStore, "append_run", fail)
        with pytest.raises(RuntimeError):
            loads.load_sequence(store, raw, sequence, CLOCK)
    retried = loads.load_sequence(store, raw, sequence, CLOCK)
    assert sorted(r["rows_written"] for r in retried.collect()) == [2, 2]
    assert store.bars().count() == before + 4
    assert store.coverage().where("ticker = 'A'").first()["row_count"] == 4


def statuses(df):
    return [tuple(r) for r in df.orderBy("run_id").collect()]


def test_status_of_every_run(spark, scratch_dir):
    """A first load, an update, a repeat and a folder without rows; the report can be read again."""
    tables, root = scratch_dir + "/tables", scratch_dir + "/store"
    raw = raw_rows(_name(5), "A", 5) + raw_rows(_name(6), "A", 6) + raw_rows(_name(6), "A", 5)
    raw.append((f"landing/{_name(6)}/B.csv", None, 1.0, 1.0, 1.0, 1.0, 1))  # no timestamp
    spark.createDataFrame(raw, BAR_ROWS).write.parquet(f"{tables}/bar_rows.parquet")
    report = loads.load_status_report(spark, tables, [_name(5), _name(9), _name(6), _name(6)], store_root=root)
    want = [
        (0, _name(5), "overwrite", 0, 2, False),
        (1, _name(6), "append", 1, 2, False),
        (2, _name(6), loads.SKIPPED, 1, 0, True),
    ]
    assert statuses(report) == want
    assert statuses(loads.load_status_report(spark, tables, store_root=root)) == want


def test_from_csv_folder_to_report(spark, scratch_dir):
    """CSV files are loaded into a kept store and a report over it finds them."""
    tables, root, landing = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), scratch_dir + "/s", scratch_dir + "/landing"
    os.makedirs(f"{landing}/{_name(3)}")
    os.makedirs(f"{landing}/{_name(4)}")
    with open(f"{landing}/{_name(3)}/MADEUP.csv", "w") as f:
        f.write("date,open,high,low,close,volume\n2025-02-03T09:00:00+00:00,1,9,1,2,5\n2025-02-03T10:00:00+00:00,2,9,1,900,5\n")
    with open(f"{landing}/{_name(4)}/EMPTY.csv", "w") as f:
        f.write("date,open,high,low,close,volume\n")
    loads.incremental_load(spark, tables, _name(3), store_root=root, landing_root=landing)
    top = reports.top_past_week(spark, tables, t="2025-02-03", store_root=root).first()
    assert (top["ticker"], top["first_open"], top["last_close"]) == ("MADEUP", 1.0, 900.0)
    runs = BarStore(spark, root).runs().count()
    with pytest.raises(loads.EmptyBatch):
        loads.incremental_load(spark, tables, _name(4), store_root=root, landing_root=landing)
    assert BarStore(spark, root).runs().count() == runs


def test_one_old_bar_reads_only_the_months_concerned(spark, scratch_dir):
    days = [T(2020 + y, m, 3, 9, 0) for y in range(5) for m in range(1, 13)]
    store = BarStore(spark, scratch_dir).seed(bars=frame(spark, [bar("A", d, 1.0, 2.0) for d in days]))
    rows = frame(spark, [bar("A", T(2020, 2, 3, 9, 0), 1.0, 2.0), bar("A", T(2024, 12, 4, 9, 0), 1.0, 2.0)])
    keys = rec.store_keys_near(store.bars(), rows)
    read = keys.select(F.input_file_name()).distinct().count()
    assert (keys.count(), read) == (2, 2)


def test_compaction_keeps_run_ids(spark, scratch_dir):
    stored = frame(spark, [bar("A", T(2025, 2, 5, 9, 0), 1.0, 2.0)] * 2)
    ids = stored.withColumn("run_id", F.lit(4)).unionByName(
        frame(spark, [bar("B", T(2025, 2, 5, 9, 0), 1.0, 2.0)]).withColumn("run_id", F.lit(None).cast("int")))
    assert sorted(r["run_id"] or 0 for r in loads.compact_bars(ids).collect()) == [0, 4]


def test_loads_do_not_cache_the_batch(spark, scratch_dir, monkeypatch):
    def refuse(*_):
        raise AssertionError("a batch may be larger than the executors' memory")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    monkeypatch.setattr(type(spark.range(1)), "cache", refuse)
    store = BarStore(spark, os.path.join(scratch_dir, "store"))
    untimed = ("landing/f/A.csv", None, 1.0, 1.0, 1.0, 1.0, 1)
    for number, admit in enumerate(("first", "rows", "range")):
        raw = spark.createDataFrame([*raw_rows("f", "A", 5 + number), untimed], BAR_ROWS)
        if admit == "first":
            result = loads.first_load(store, rec.landed_bars(raw), CLOCK)
        else:
            result = loads.load_batch(store, rec.landed_bars(raw), CLOCK, admit)
        status = result.status.first()
        assert (status["rejected_rows"], status["rows_written"]) == (1, 2)
    assert store.bars().count() == 6
    with pytest.raises(loads.EmptyBatch, match="'none'"):
        loads.load_batch(store, rec.landed_bars(raw.limit(0)), CLOCK, batch="none")


def test_first_carried_keeps_the_first_folder_of_a_key_with_one_shuffle(spark):
    # Made-up keys, carried by up to three folders, one of them twice.
    carried = [("A", 1, 3), ("A", 1, 2), ("A", 1, 2), ("A", 2, 3), ("B", 1, 1)]
    rows = spark.createDataFrame(carried, "ticker string, date_time int, seq int")
    first = rec.first_carried(rows, "seq")
    assert first._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, first.collect())) == [("A", 1, 2), ("A", 2, 3), ("B", 1, 1)]
