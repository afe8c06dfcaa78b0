"""Single-step jobs against DuckDB, and key-only checks where the surviving copy is open."""

import datetime as dt

import pytest

from barlake.plans import audits, bookkeeping, loads, reports, steps
from barlake.sources.store import BarStore
from tests.oracle import assert_same, data_dir, duck

SUMMARY = reports.PERIOD_SUMMARY_SQL.format(start="2025-01-01", end="2025-01-31")

CASES = {
    "coverage_scan": (steps.coverage_scan, steps.COVERAGE_SCAN_SQL),
    "select_columns": (steps.select_columns, steps.SELECT_COLUMNS_SQL),
    "date_range_filter": (steps.date_range_filter, steps.DATE_RANGE_FILTER_SQL.format(start="2025-01-01", end="2025-01-31")),
    "intraday_cutoff": (steps.intraday_cutoff, steps.INTRADAY_CUTOFF_SQL.format(day="2025-01-17", time="12:00:00")),
    "boundary_month_filter": (steps.boundary_month_filter, steps.BOUNDARY_MONTH_FILTER_SQL.format(
        start="2024-01-31", end="2025-01-31", years="2024, 2025", months="1, 1")),
    "daily_batch_scope": (steps.daily_batch_scope, steps.DAILY_BATCH_SCOPE_SQL.format(day="2025-01-31")),
    "historical_batch_scope": (steps.historical_batch_scope, steps.HISTORICAL_BATCH_SCOPE_SQL.format(day="2025-01-31")),
    "profile_having": (steps.profile_having, steps.PROFILE_HAVING_SQL.format(year=2024, min_rows=100)),
    "first_open": (steps.first_open, steps.FIRST_OPEN_SQL.format(start="2025-01-01", end="2025-01-31")),
    "last_close": (steps.last_close, steps.LAST_CLOSE_SQL.format(start="2025-01-01", end="2025-01-31")),
    "top_n": (steps.top_n_report, "SELECT * FROM (" + SUMMARY + ") ORDER BY profit_value DESC NULLS LAST, ticker LIMIT 10"),
    "oldest_batch": (steps.oldest_batch, steps.OLDEST_BATCH_SQL.format(unprocessed=audits.UNPROCESSED_BATCHES_SQL)),
    "new_tickers": (steps.new_tickers, steps.NEW_TICKERS_SQL.format(batch="stocks_2025_02_03")),
    "missing_tickers": (steps.missing_tickers, steps.MISSING_TICKERS_SQL.format(batch="stocks_2025_02_03")),
    "common_tickers": (steps.common_tickers, steps.COMMON_TICKERS_SQL.format(batch="stocks_2025_02_03")),
    "adjacent_business_days": (steps.adjacent_business_days, steps.ADJACENT_BUSINESS_DAYS_SQL.format()),
    "ticker_from_path": (steps.ticker_from_path, steps.TICKER_FROM_PATH_SQL),
    "calendar_parts": (steps.calendar_parts_of_bars, steps.CALENDAR_PARTS_SQL),
    "profit_pct": (steps.profit_pct, steps.PROFIT_PCT_SQL.format(summary=SUMMARY)),
    "profit_label": (steps.profit_label_of, steps.PROFIT_LABEL_SQL.format(summary=SUMMARY)),
    "batch_name_date": (steps.batch_name_date, steps.BATCH_NAME_DATE_SQL.format()),
    "business_day": (steps.business_days, steps.BUSINESS_DAY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_step_matches_duckdb(spark, name, scale):
    job, sql = CASES[name]
    tables = data_dir(scale)
    assert_same(job(spark, tables), duck(tables), sql)


def _keys_sql(batch):
    return loads.with_batch_rows(
        "SELECT DISTINCT ticker, date AS date_time FROM bar_rows_batch WHERE date IS NOT NULL", batch)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keys_of_steps_with_open_copies(spark, scale):
    tables = data_dir(scale)
    con = duck(tables)
    admitted = bookkeeping.ADMITTED_KEYS_SQL.format(batch="stocks_2025_02_03")
    assert_same(bookkeeping.admitted_rows(spark, tables).select("ticker", "date_time"), con, admitted)
    assert_same(steps.append_write(spark, tables).select("ticker", "date_time"), con, admitted)
    assert_same(steps.initial_load_write(spark, tables).select("ticker", "date_time"), con,
                _keys_sql(loads.HISTORICAL_BATCH))
    assert_same(loads.store_compaction(spark, tables).select("ticker", "date_time"), con,
                loads.STORE_COMPACTION_KEYS_SQL)


def test_skip_roll_forward_moves_past_skips(spark):
    rows = steps.skip_roll_forward(spark, data_dir("sf0.01")).collect()
    skips = {r[0] for r in duck(data_dir("sf0.01")).execute(
        "SELECT TRY_CAST(skip_date AS DATE) FROM skip_days").fetchall()}
    days = steps.adjacent_business_days(spark, data_dir("sf0.01")).collect()
    assert {r["business_date"] for r in rows} == {r["allowed_date"] for r in days}
    for r in rows:
        day = r["business_date"]
        while day.weekday() > 4 or day in skips:
            day += dt.timedelta(days=1)
        assert r["allowed_date"] == day


def test_steps_on_a_kept_store(spark, scratch_dir):
    tables = data_dir("odd")
    log, filled, merged = (f"{scratch_dir}/{name}" for name in ("log", "filled", "merged"))
    (first,), (second,) = (steps.run_log_append(spark, tables, store_root=log).collect() for _ in range(2))
    assert second.run_id == first.run_id + 1
    assert BarStore(spark, log).runs().count() == duck(tables).execute("SELECT count(*) + 2 FROM load_runs").fetchone()[0]
    stored = steps.initial_load_write(spark, tables, store_root=filled).count()
    with pytest.raises(ValueError, match="not empty"):
        steps.initial_load_write(spark, tables, store_root=filled)
    assert BarStore(spark, filled).bars().count() == stored
    once, again = (sorted(bookkeeping.coverage_merge(spark, tables, store_root=merged).collect()) for _ in range(2))
    assert once == again


def test_first_coverage_and_run_of_a_batch(spark):
    tables = data_dir("odd")
    con, rows = duck(tables), loads.with_batch_rows("(SELECT * FROM bar_rows_batch WHERE date IS NOT NULL)", loads.HISTORICAL_BATCH)
    stats = "SELECT ticker, count(DISTINCT date), min(date), max(date) FROM " + rows + " GROUP BY ticker"
    assert_same(steps.coverage_init(spark, tables).drop("last_update_date"), con, stats)
    (run,) = steps.run_log_first(spark, tables).collect()
    assert run.run_id == 0 and run.entry_ticker_list == sorted(r[0] for r in con.execute(stats).fetchall())
    coverage = {r[0]: r for r in con.execute("SELECT ticker, oldest_date, latest_date FROM ticker_coverage").fetchall()}
    batch = loads.with_batch_rows("SELECT ticker, min(date), max(date) FROM bar_rows_batch WHERE date IS NOT NULL GROUP BY ticker", "stocks_2025_02_03")
    current = {t for t, lo, hi in con.execute(batch).fetchall() if t in coverage and coverage[t][1] <= lo and hi <= coverage[t][2]}
    left = {r.ticker for r in steps.drop_current_tickers(spark, tables).select("ticker").distinct().collect()}
    assert left and not left & current


def test_sorted_bars_keeps_every_row_in_order(spark):
    tables = data_dir("odd")
    rows = steps.sorted_bars(spark, tables).collect()
    assert len(rows) == duck(tables).execute("SELECT count(*) FROM price_bars").fetchall()[0][0]
    keys = [(r["ticker"], r["date_time"]) for r in rows]
    # NULL timestamps sort first within a ticker.
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] is not None, k[1] or 0))
    first = [(r["ticker"], r["date_time"]) for r in steps.sorted_bars(spark, tables, n=5).collect()]
    assert first == keys[:5]
