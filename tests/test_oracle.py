"""Every job with an exactly stated result against its DuckDB statement.

Runs on the regular tables (sf0.01) and on the small copy with NULLs,
repeated rows and repeated keys (odd).
"""

import pytest

from barlake.plans import audits, bookkeeping, loads, profile, reports
from tests.oracle import assert_same, data_dir, duck

TOP = reports.TOP_REPORT_SQL

CASES = {
    "top_single_day": (reports.top_single_day, TOP.format(start="2025-01-17", end="2025-01-17", extra="", n=10)),
    "top_past_week": (reports.top_past_week, TOP.format(start="2025-01-13", end="2025-01-20", extra="", n=10)),
    "top_past_month": (reports.top_past_month, TOP.format(start="2024-11-30", end="2024-12-31", extra="", n=10)),
    "top_year_to_date": (reports.top_year_to_date, TOP.format(start="2025-01-01", end="2025-01-31", extra="", n=10)),
    "top_past_year": (reports.top_past_year, TOP.format(start="2024-01-31", end="2025-01-31", extra="", n=10)),
    "top_historical": (reports.top_historical, TOP.format(start="2015-02-02", end="2025-01-31", extra="", n=10)),
    "top_intraday_cutoff": (reports.top_intraday_cutoff, TOP.format(
        start="2025-01-17", end="2025-01-17", extra="AND date_time <= TIMESTAMPTZ '2025-01-17 12:00:00+00'", n=10)),
    "top_boundary_months": (reports.top_boundary_months, TOP.format(
        start="2024-01-31", end="2025-01-31", extra="AND year IN (2024, 2025) AND month IN (1, 1)", n=10)),
    "top_full_window": (reports.top_full_window, reports.TOP_FULL_WINDOW_SQL.format(
        start="2024-11-30", end="2024-12-31", n=10)),
    "all_frames_leaderboard": (reports.all_frames_leaderboard,
                               reports.ALL_FRAMES_LEADERBOARD_SQL.format(t="2025-01-31", n=10)),
    "period_summary": (reports.period_summary, reports.PERIOD_SUMMARY_SQL.format(start="2025-01-01", end="2025-01-31")),
    "time_bounds": (reports.time_bounds, reports.TIME_BOUNDS_SQL.format(start="2025-01-01", end="2025-01-31")),
    "daily_returns": (reports.daily_returns, reports.DAILY_RETURNS_SQL),
    "daily_bar_rollup": (reports.daily_bar_rollup, reports.DAILY_BAR_ROLLUP_SQL),
    "request_validation": (reports.request_validation, reports.REQUEST_VALIDATION_SQL.format()),
    "timeframe_start": (reports.timeframe_start, reports.TIMEFRAME_START_SQL.format()),
    "window_availability": (reports.window_availability, reports.WINDOW_AVAILABILITY_SQL.format()),
    "report_request_batch": (reports.report_request_batch, reports.REPORT_REQUEST_BATCH_SQL.format()),
    "report_request_outcomes": (reports.report_request_outcomes, reports.REPORT_REQUEST_OUTCOMES_SQL.format()),
    "volume_profile": (profile.volume_profile, profile.VOLUME_PROFILE_SQL),
    "profile_group_count": (profile.profile_group_count, profile.PROFILE_GROUP_COUNT_SQL.format(year=2024, min_rows=100)),
    "coverage_lookup": (bookkeeping.coverage_lookup, bookkeeping.COVERAGE_LOOKUP_SQL),
    "run_lookup": (bookkeeping.run_lookup, bookkeeping.RUN_LOOKUP_SQL.format(run_id=40)),
    "ledger_state": (bookkeeping.ledger_state, bookkeeping.LEDGER_STATE_SQL),
    "skip_dates_add": (bookkeeping.skip_dates_add,
                       bookkeeping.SKIP_DATES_ADD_SQL.format(values="'2025-05-26', '2025-04-18'")),
    "skip_dates_remove": (bookkeeping.skip_dates_remove,
                          bookkeeping.SKIP_DATES_REMOVE_SQL.format(values="'2025-04-18', '2025-06-30'")),
    "run_log_ticker_events": (bookkeeping.run_log_ticker_events, bookkeeping.RUN_LOG_TICKER_EVENTS_SQL),
    "coverage_stats": (bookkeeping.coverage_stats, bookkeeping.COVERAGE_STATS_SQL),
    "coverage_drift_audit": (bookkeeping.coverage_drift_audit, bookkeeping.COVERAGE_DRIFT_AUDIT_SQL),
    "batch_scope_recount": (bookkeeping.batch_scope_recount,
                            bookkeeping.BATCH_SCOPE_RECOUNT_SQL.format(op="=", day="2025-01-31")),
    "next_run_id": (bookkeeping.next_run_id, bookkeeping.NEXT_RUN_ID_SQL),
    "classify_tickers": (bookkeeping.classify_tickers,
                         bookkeeping.CLASSIFY_TICKERS_SQL.format(batch="stocks_2025_02_03")),
    "coverage_merge": (bookkeeping.coverage_merge, bookkeeping.COVERAGE_MERGE_SQL.format(
        batch="stocks_2025_02_03", clock="2025-02-03 18:00:00+00")),
    "distinct_tickers": (bookkeeping.distinct_tickers, bookkeeping.DISTINCT_TICKERS_SQL.format(batch="stocks_2025_02_03")),
    "ledger_mark_processed": (bookkeeping.ledger_mark_processed,
                              bookkeeping.LEDGER_MARK_PROCESSED_SQL.format(batch="stocks_2025_02_03")),
    "batch_manifest": (audits.batch_manifest, audits.BATCH_MANIFEST_SQL),
    "empty_batch_check": (audits.empty_batch_check, audits.EMPTY_BATCH_CHECK_SQL),
    "unprocessed_batches": (audits.unprocessed_batches, audits.UNPROCESSED_BATCHES_SQL),
    "eligible_batches": (audits.eligible_batches, audits.ELIGIBLE_BATCHES_SQL),
    "next_batch": (audits.next_batch, audits.NEXT_BATCH_SQL),
    "landing_file_audit": (audits.landing_file_audit, audits.LANDING_FILE_AUDIT_SQL),
    "late_row_report": (audits.late_row_report, audits.LATE_ROW_REPORT_SQL),
    "bar_validation_quarantine": (audits.bar_validation_quarantine, audits.BAR_VALIDATION_QUARANTINE_SQL),
    "duplicate_bar_audit": (audits.duplicate_bar_audit, audits.DUPLICATE_BAR_AUDIT_SQL),
    "landing_store_diff": (audits.landing_store_diff, audits.LANDING_STORE_DIFF_SQL),
    "coverage_gap_report": (audits.coverage_gap_report, audits.COVERAGE_GAP_REPORT_SQL),
    "detect_market_holidays": (audits.detect_market_holidays, audits.DETECT_MARKET_HOLIDAYS_SQL),
    "normalize_bars": (audits.normalize_bars, audits.NORMALIZE_BARS_SQL),
    "partitioned_scan": (audits.partitioned_scan, audits.PARTITIONED_SCAN_SQL.format(years="2025", months="1")),
    "sql_view": (audits.sql_view, audits.SQL_VIEW_SQL.format(years="2024", months="12")),
    "initial_load": (loads.initial_load, loads.with_batch_rows(loads.INITIAL_LOAD_SQL, loads.HISTORICAL_BATCH)),
    "incremental_load": (loads.incremental_load, loads.with_batch_rows(
        loads.INCREMENTAL_LOAD_SQL.format(extra=""), "stocks_2025_02_03")),
    "incremental_load_range_admit": (loads.incremental_load_range_admit,
                                     loads.with_batch_rows(loads.RANGE_ADMIT_LOAD_SQL, "stocks_2025_02_03")),
    "historical_backfill_load": (loads.historical_backfill_load, loads.with_batch_rows(
        loads.INCREMENTAL_LOAD_SQL.format(extra=loads.BACKFILL_OLDEST_SQL), loads.HISTORICAL_BATCH)),
    "bulk_history_load": (loads.bulk_history_load, loads.BULK_HISTORY_LOAD_SQL),
    "run_summary": (bookkeeping.run_summary, bookkeeping.RUN_SUMMARY_SQL),
    "stale_tickers": (bookkeeping.stale_tickers, bookkeeping.STALE_TICKERS_SQL.format(min_missed=1)),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    job, sql = CASES[name]
    tables = data_dir(scale)
    assert_same(job(spark, tables), duck(tables), sql)
