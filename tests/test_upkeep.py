"""Merges, rollbacks, past states and daily summaries of a store. Folders, tickers and bars are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.operators import reports as report_ops
from barlake.operators.bars import daily_summary
from barlake.operators.reconcile import batch_rows, merge_repeats
from barlake.plans import loads, upkeep
from barlake.schemas import BAR_ROWS, DAYS, LANDED_FILES, RUN_LOG
from barlake.sources.store import STORE_DAYS, BarStore
from tests.bars import bar, frame
from tests.oracle import assert_same, data_dir, duck

T = dt.datetime
CLOCK = T(2025, 3, 10, 18)
FOLDERS = ["d_2025_02_04", "d_2025_02_05", "d_2025_03_03"]


def row(folder, ticker, time, close, **values):
    v = {"open": 10.0, "high": 20.0, "low": 5.0, "volume": 7} | values
    return (f"landing/{folder}/{ticker}.csv", time, v["open"], v["high"], v["low"], close, v["volume"])


def landed(spark):
    return spark.createDataFrame([
        row(FOLDERS[0], "A", T(2025, 2, 4, 9), 11.0), row(FOLDERS[0], "B", T(2025, 2, 4, 9), 12.0),
        row(FOLDERS[1], "A", T(2025, 2, 5, 9), 13.0), row(FOLDERS[1], "A", T(2025, 1, 31, 10), 9.0),
        row(FOLDERS[1], "A", T(2025, 2, 4, 9), 11.5), row(FOLDERS[2], "C", T(2025, 3, 3, 9), 14.0),
        row(FOLDERS[2], "A", T(2025, 1, 31, 9), 10.5, open=None),
    ], BAR_ROWS)


def store_with_history(spark, root):
    """One ticker twice in January, once with a repeated bar, and once in December."""
    old = [bar("A", T(2025, 1, 31, 9), 10.0, 10.0), bar("A", T(2025, 1, 31, 9), 10.0, 10.0), bar("A", T(2024, 12, 2, 9), 8.0, 8.5)]
    runs = spark.createDataFrame([(4, T(2025, 2, 1), ["A"], None, None, None, None)], RUN_LOG)
    store = BarStore(spark, root)
    bars = frame(spark, old)
    store.write_bars(bars, None)
    store.write_coverage(bars.groupBy("ticker").agg(
        F.count("*").alias("row_count"), F.min("date_time").alias("oldest_date"), F.max("date_time").alias("latest_date"),
        F.lit(CLOCK).alias("last_update_date")), 4)
    store.append_run(runs)
    return store


def contents(store, run_id=None):
    """Bars, coverage and run ids as a new reader finds them."""
    store = BarStore(store.spark, store.root)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    return rows(store.bars_as_of(run_id).drop("run_id")), rows(store.coverage(run_id)), rows(store.runs().select("run_id"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_matches_duckdb_and_is_done_once(spark, scratch_dir, scale):
    tables = data_dir(scale)
    changed = upkeep.latest_delivery_merge(spark, tables, store_root=scratch_dir)
    assert_same(changed, duck(tables), upkeep.LATEST_DELIVERY_MERGE_SQL)
    bars = BarStore(spark, scratch_dir).bars_as_of()
    columns = ["ticker", "date_time", "open", "high", "low", "close", "volume"]
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"c.{c}")) for c in columns]
    held = changed.alias("c").join(bars.alias("b"), same).count()
    assert held == changed.count() == bars.join(changed, ["ticker", "date_time"], "left_semi").count()
    before = spark.read.parquet(f"{tables}/price_bars.parquet")
    untouched = before.join(changed, ["ticker", "date_time"], "left_anti").select(columns)
    assert untouched.exceptAll(bars.select(columns)).isEmpty()
    assert bars.count() == untouched.count() + held
    assert upkeep.latest_delivery_merge(spark, tables, store_root=scratch_dir).isEmpty()


@pytest.mark.parametrize(("broken", "after"), [
    ("write_coverage", True), ("write_bars", True), ("write_days", True), ("switch", False), ("switch", True)])
def test_merge_that_breaks_off_changes_nothing(spark, scratch_dir, monkeypatch, broken, after):
    store = store_with_history(spark, scratch_dir)
    upkeep.start_days(store)
    before = contents(store)
    files = spark.createDataFrame([], LANDED_FILES)
    write = getattr(BarStore, broken)

    def stop(self, *args, **options):
        if after:
            write(self, *args, **options)
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(BarStore, broken, stop)
        with pytest.raises(InterruptedError):
            upkeep.merge_deliveries(store, landed(spark), files, CLOCK)
    done = broken == "switch" and after
    assert (contents(store) == before) != done
    again = upkeep.merge_deliveries(BarStore(spark, scratch_dir), landed(spark), files, CLOCK).collect()
    assert len(again) == (0 if done else 6)
    bars, coverage, runs = contents(store)
    assert len(bars) == 7 and runs == [(4,), (5,)]
    assert {c[0]: c[1] for c in coverage} == {"A": 5, "B": 1, "C": 1}
    # The newest file has no open for this bar, so the stored one stays.
    assert [(b[6], b[9]) for b in bars if b[1] == T(2025, 1, 31, 9)] == [(10.0, 10.5)]


def test_merge_leaves_stored_bars_where_they_are_to_drop_corrected_ones(spark, scratch_dir, monkeypatch):
    store = store_with_history(spark, scratch_dir)
    plans = []
    replace_months = BarStore.replace_months

    def planned(self, bars, *rest):
        plans.append(bars._jdf.queryExecution().executedPlan().toString())
        replace_months(self, bars, *rest)

    monkeypatch.setattr(BarStore, "replace_months", planned)
    by_size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        upkeep.merge_deliveries(store, landed(spark), spark.createDataFrame([], LANDED_FILES), CLOCK)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", by_size)
    assert len(plans) == 1 and "LeftAnti" in plans[0] and "Exchange hashpartitioning" not in plans[0]
    # The bar that was stored twice is there once, with its new close.
    assert [b[9] for b in contents(store)[0] if b[0] == "A" and b[1] == T(2025, 1, 31, 9)] == [10.5]


def test_undone_loads_leave_no_trace(spark, scratch_dir):
    store = store_with_history(spark, scratch_dir)
    first = upkeep.load_folders(store, landed(spark), FOLDERS[:1], CLOCK)
    kept = contents(store)
    later = upkeep.load_folders(store, landed(spark), FOLDERS[1:], CLOCK)
    loaded = contents(store)
    store.undo_runs_after(first[0][0])
    assert contents(store) == kept
    assert upkeep.load_folders(store, landed(spark), FOLDERS[1:], CLOCK) == later
    assert contents(store)[::2] == loaded[::2]
    # A merge is a run like any other and can be undone too.
    merged = upkeep.merge_deliveries(store, landed(spark), spark.createDataFrame([], LANDED_FILES), CLOCK)
    assert [r.change for r in merged.collect()] == ["restated"] * 2
    store.undo_runs_after(later[-1][0])
    assert contents(store)[::2] == loaded[::2]
    store.undo_runs_after(4)
    assert len(contents(store)[0]) == 3


def test_landed_rows_are_read_once_for_all_folders(spark, scratch_dir, monkeypatch):
    # A repeated row, one without a time, and files that are no bars of their folder.
    odd = [
        row(FOLDERS[0], "A", T(2025, 2, 4, 9), 12.0), row(FOLDERS[0], "D", None, 1.0),
        row(f"{FOLDERS[0]}/more", "E", T(2025, 2, 4, 9), 1.0), ("B.csv", T(2025, 2, 4, 9), 1.0, 1.0, 1.0, 1.0, 1)]
    landed(spark).union(spark.createDataFrame(odd, BAR_ROWS)).write.parquet(f"{scratch_dir}/rows")
    raw = spark.read.schema(BAR_ROWS).parquet(f"{scratch_dir}/rows")
    alone, together = (store_with_history(spark, f"{scratch_dir}/{name}") for name in ("alone", "together"))
    for folder in FOLDERS:
        loads.load_batch(alone, merge_repeats(batch_rows(raw, folder)), CLOCK, batch=folder)
    sources = []
    load_batch = loads.load_batch

    def watched(store, rows, *args, **options):
        sources.extend(rows.inputFiles())
        return load_batch(store, rows, *args, **options)

    monkeypatch.setattr(loads, "load_batch", watched)
    runs = upkeep.load_folders(together, raw, [*FOLDERS, "d_without_rows"], CLOCK, merge=True)
    assert runs == [(5, FOLDERS[0]), (6, FOLDERS[1]), (7, FOLDERS[2]), (None, "d_without_rows")]
    assert contents(together) == contents(alone) and not sources


def test_days_are_summed_up_once_to_be_written(spark, scratch_dir):
    made = spark.sparkContext.accumulator(0)

    def day(n):
        made.add(1)
        return ("A", dt.date(2025, 1, n), T(2025, 1, n, 9), T(2025, 1, n, 9), 1.0, 2.0, 3.0, 0.5, 7, 1, 2025, 1, 4)

    days = spark.createDataFrame(spark.sparkContext.parallelize(range(1, 11), 2).map(day), STORE_DAYS)
    store = BarStore(spark, scratch_dir)
    store.write_days(days, store.bars_path)
    assert made.value == 10 and spark.read.parquet(store.days_path(store.bars_path)).count() == 10


def test_rollback_that_breaks_off_changes_nothing(spark, scratch_dir, monkeypatch):
    store = store_with_history(spark, scratch_dir)
    upkeep.load_folders(store, landed(spark), FOLDERS, CLOCK)
    before = contents(store)
    with monkeypatch.context() as m:
        m.setattr(BarStore, "switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.undo_runs_after(5)
    assert contents(store) == before


def test_past_states_stay_until_given_up(spark, scratch_dir):
    store = store_with_history(spark, scratch_dir)
    states = {}
    for folder in FOLDERS:
        ((run_id, _),) = upkeep.load_folders(store, landed(spark), [folder], CLOCK)
        states[run_id] = contents(store)[:2]
    upkeep.merge_deliveries(store, landed(spark), spark.createDataFrame([], LANDED_FILES), CLOCK)
    assert all(contents(store, run_id)[:2] == state for run_id, state in states.items())
    store.keep_states(2)
    assert contents(store, 7)[:2] == states[7]
    for gone in (6, 4, 99):
        with pytest.raises(ValueError, match="not kept"):
            store.bars_as_of(gone)


def test_daily_summaries_follow_every_change(spark, scratch_dir):
    store = store_with_history(spark, scratch_dir)
    upkeep.start_days(store)
    raw = landed(spark)

    def check():
        fresh = daily_summary(store.bars_as_of()).select(*DAYS.fieldNames())
        assert sorted(upkeep.days_as_of(store).collect()) == sorted(fresh.collect())
        for day in (dt.date(2025, 2, 5), dt.date(2025, 3, 3)):
            want = report_ops.all_frames_leaderboard(store.bars_as_of(), day).collect()
            assert sorted(upkeep.leaderboard_from_days(store, day).collect()) == sorted(want)

    check()
    for folder in FOLDERS:
        loads.load_batch(store, merge_repeats(batch_rows(raw, folder)), CLOCK, batch=folder)
        check()
    upkeep.merge_deliveries(store, raw, spark.createDataFrame([], LANDED_FILES), CLOCK)
    check()
    store.undo_runs_after(5)
    check()
    upkeep.load_folders(store, raw, FOLDERS[1:], CLOCK)
    check()


def test_leaderboard_from_days_reads_no_bars(spark, scratch_dir):
    store = store_with_history(spark, scratch_dir)
    upkeep.start_days(store)
    plan = upkeep.leaderboard_from_days(store, dt.date(2025, 1, 31))
    assert all("/days/" in f for f in plan.inputFiles()) and plan.count()


def test_rollback_and_states_of_the_given_tables(spark):
    tables = data_dir("odd")
    rows = {r.ticker: r for r in upkeep.store_rollback(spark, tables).collect()}
    con = duck(tables)
    only_first = dict(con.execute(
        "SELECT ticker, sum(rows_written) FROM (" + loads.with_batch_rows(
            loads.INCREMENTAL_LOAD_SQL.format(extra=""), "stocks_2025_02_03") + ") GROUP BY ticker").fetchall())
    stored = dict(con.execute("SELECT ticker, count(*) FROM price_bars GROUP BY ticker").fetchall())
    assert {t: r.stored_rows for t, r in rows.items() if r.stored_rows} == {
        t: n for t in {*stored, *only_first} if (n := stored.get(t, 0) + only_first.get(t, 0))}
    assert sum(r.rows_removed for r in rows.values()) > 0
    states = upkeep.store_time_travel(spark, tables, FOLDERS[:1] + ["stocks_2025_02_03", "stocks_2025_02_04"], 2).collect()
    assert len({r.run_id for r in states}) == 2 and {r.batch for r in states} == {"stocks_2025_02_03", "stocks_2025_02_04"}
    first = min(r.run_id for r in states)
    assert {r.ticker: r.stored_rows for r in states if r.run_id == first} == {t: r.stored_rows for t, r in rows.items() if r.stored_rows or r.row_count is not None}
