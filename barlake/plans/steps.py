"""Single-step jobs: each building block of the loads, reports and scheduler run on its own.

Every job reads the project's tables and returns what that one step
produces, so a step can be inspected or reused without running the whole
pipeline around it. Defaults match the larger jobs: batch folder
``stocks_2025_02_03``, report window January 2025, report target 2025-01-31.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.calendar import business_day, calendar_parts
from barlake.functions.paths import batch_of, folder_date, ticker_of
from barlake.functions.returns import profit_label, profit_value
from barlake.operators import bars as bar_ops
from barlake.operators import batches as batch_ops
from barlake.operators import profile as profile_ops
from barlake.operators import reconcile as rec
from barlake.operators.ranking import resolve_n, top_n
from barlake.plans.loads import HISTORICAL_BATCH, _first_run_row, existing_store, run_row
from barlake.schemas import BAR_COLUMNS, DEFAULT_BAR_COLUMNS
from barlake.session import new_job_dir, prepare_session
from barlake.sources.store import BarStore
from barlake.sources.tables import read_table

BATCH = "stocks_2025_02_03"
START, END = dt.date(2025, 1, 1), dt.date(2025, 1, 31)
CLOCK = dt.datetime(2025, 2, 3, 18, 0, 0)

# DuckDB statements for the steps with an exact result; {batch} etc. are filled by the caller.
SELECT_COLUMNS_SQL = "SELECT ticker, date_time, date, time, open, high, low, close, volume FROM price_bars"
DATE_RANGE_FILTER_SQL = """
SELECT * FROM price_bars WHERE date_time IS NOT NULL AND date BETWEEN DATE '{start}' AND DATE '{end}'
"""
INTRADAY_CUTOFF_SQL = """
SELECT * FROM price_bars WHERE date_time IS NOT NULL AND date = DATE '{day}'
  AND date_time <= TIMESTAMPTZ '{day} {time}+00'
"""
BOUNDARY_MONTH_FILTER_SQL = """
SELECT * FROM price_bars WHERE date_time IS NOT NULL AND date BETWEEN DATE '{start}' AND DATE '{end}'
  AND year IN ({years}) AND month IN ({months})
"""
DAILY_BATCH_SCOPE_SQL = "SELECT * FROM price_bars WHERE date = DATE '{day}'"
HISTORICAL_BATCH_SCOPE_SQL = "SELECT * FROM price_bars WHERE date <= DATE '{day}'"
PROFILE_HAVING_SQL = """
SELECT * FROM (
  SELECT ticker, count(*) AS record_count, min(date) AS min_date, max(date) AS max_date,
         avg(volume) AS avg_volume, stddev_samp(volume) AS std_volume, CAST(sum(volume) AS BIGINT) AS total_volume
  FROM price_bars GROUP BY ticker)
WHERE year(min_date) = {year} AND record_count >= {min_rows}
"""
FIRST_OPEN_SQL = """
WITH w AS (SELECT * FROM price_bars WHERE date_time IS NOT NULL AND date BETWEEN DATE '{start}' AND DATE '{end}'),
b AS (SELECT ticker, min(date_time) AS first_dt FROM w GROUP BY ticker)
SELECT b.ticker, b.first_dt, max(w.open) AS first_open FROM b JOIN w ON w.ticker = b.ticker AND w.date_time = b.first_dt
GROUP BY ALL
"""
LAST_CLOSE_SQL = """
WITH w AS (SELECT * FROM price_bars WHERE date_time IS NOT NULL AND date BETWEEN DATE '{start}' AND DATE '{end}'),
b AS (SELECT ticker, max(date_time) AS last_dt FROM w GROUP BY ticker)
SELECT b.ticker, b.last_dt, max(w.close) AS last_close FROM b JOIN w ON w.ticker = b.ticker AND w.date_time = b.last_dt
GROUP BY ALL
"""
PROFIT_PCT_SQL = """
SELECT ticker, CASE WHEN first_open <> 0 THEN (last_close - first_open) / first_open * 100 END AS profit_value
FROM ({summary})
"""
PROFIT_LABEL_SQL = """
SELECT ticker, CASE WHEN first_open <> 0 THEN format('{{:,.2f}}', (last_close - first_open) / first_open * 100) || '%'
                END AS profit_pct
FROM ({summary})
"""
TICKER_FROM_PATH_SQL = """
SELECT file_path, CASE WHEN file_path LIKE '%.csv' THEN regexp_extract(file_path, '([^/]*)\\.csv$', 1) END AS ticker
FROM landed_files
"""
CALENDAR_PARTS_SQL = """
SELECT file_path, date AS date_time, CAST(year(timezone('UTC', date)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', date)) AS INTEGER) AS month, CAST(timezone('UTC', date) AS DATE) AS date,
       strftime(timezone('UTC', date), '%H:%M:%S') AS time
FROM bar_rows
"""
BATCH_NAME_DATE_SQL = """
WITH f AS (SELECT DISTINCT split_part(file_path, '/', 2) AS batch FROM landed_files),
d AS (SELECT batch, TRY_STRPTIME(regexp_extract(batch, '(\\d{{4}}_\\d{{2}}_\\d{{2}})$', 1), '%Y_%m_%d')::DATE AS batch_date,
             contains(batch, 'historical') AS is_historical FROM f)
SELECT batch, batch_date, CASE WHEN NOT is_historical THEN CAST(year(batch_date) AS INTEGER) END AS year,
       CASE WHEN NOT is_historical THEN CAST(month(batch_date) AS INTEGER) END AS month, is_historical
FROM d
"""
BUSINESS_DAY_SQL = """
SELECT date,
  CAST(CASE isodow(date) WHEN 5 THEN date + 3 WHEN 6 THEN date + 2 ELSE date + 1 END AS DATE) AS next_business_day,
  CAST(CASE isodow(date) WHEN 1 THEN date - 3 WHEN 7 THEN date - 2 ELSE date - 1 END AS DATE) AS previous_business_day
FROM (SELECT DISTINCT date FROM price_bars WHERE date IS NOT NULL)
"""
ADJACENT_BUSINESS_DAYS_SQL = """
WITH p AS (SELECT DISTINCT TRY_STRPTIME(regexp_extract(batch, '(\\d{{4}}_\\d{{2}}_\\d{{2}})', 1), '%Y_%m_%d')::DATE AS d
           FROM processed_batches)
SELECT DISTINCT a AS allowed_date FROM (
  SELECT CAST(CASE isodow(d) WHEN 5 THEN d + 3 WHEN 6 THEN d + 2 ELSE d + 1 END AS DATE) AS a FROM p WHERE d IS NOT NULL
  UNION ALL
  SELECT CAST(CASE isodow(d) WHEN 1 THEN d - 3 WHEN 7 THEN d - 2 ELSE d - 1 END AS DATE) FROM p WHERE d IS NOT NULL)
"""
TICKER_SET_SQL = """
WITH b AS (SELECT DISTINCT regexp_extract(file_path, '^[^/]*/[^/]*/(.*)\\.csv$', 1) AS ticker FROM bar_rows
           WHERE len(string_split(file_path, '/')) = 3 AND split_part(file_path, '/', 2) = '{batch}'
             AND file_path LIKE '%.csv' AND date IS NOT NULL),
c AS (SELECT DISTINCT ticker FROM ticker_coverage)
{select}
"""
NEW_TICKERS_SQL = TICKER_SET_SQL.replace("{select}", "SELECT ticker FROM b EXCEPT SELECT ticker FROM c")
MISSING_TICKERS_SQL = TICKER_SET_SQL.replace("{select}", "SELECT ticker FROM c EXCEPT SELECT ticker FROM b")
COMMON_TICKERS_SQL = TICKER_SET_SQL.replace("{select}", "SELECT ticker FROM b INTERSECT SELECT ticker FROM c")
COVERAGE_SCAN_SQL = "SELECT ticker, oldest_date, latest_date FROM ticker_coverage"
OLDEST_BATCH_SQL = """
SELECT * FROM ({unprocessed}) ORDER BY batch_date, batch LIMIT 1
"""


def _t(spark, tables_dir, name):
    prepare_session(spark)
    return read_table(spark, tables_dir, name)


def _batch_rows(spark, tables_dir, batch):
    return rec.batch_rows(_t(spark, tables_dir, "bar_rows"), batch)


# Sources and sinks


def initial_load_write(spark: SparkSession, tables_dir: str, batch: str = HISTORICAL_BATCH,
                       store_root: str | None = None) -> DataFrame:
    """Fill an empty bar store with one row per key of a batch; returns the stored bars.

    A store that has bars or a logged run is refused and stays as it is.
    """
    store = BarStore(spark, store_root or new_job_dir(spark, "store"))
    if store.committed_run_id() is not None or not store.bars().isEmpty():
        raise ValueError(f"the store {store.root} is not empty")
    keys = rec.timed_rows(_batch_rows(spark, tables_dir, batch)).dropDuplicates(rec.KEY)
    store.write_bars(rec.to_store_layout(keys), 0, mode="overwrite")
    return store.bars().select(*BAR_COLUMNS)


def append_write(spark: SparkSession, tables_dir: str, batch: str = BATCH,
                 store_root: str | None = None) -> DataFrame:
    """Append a batch's keys that the store lacks; returns the appended rows as stored."""
    store = existing_store(spark, tables_dir, store_root)
    run_id = rec.next_run_id(store.runs()).first()["run_id"]
    admitted = rec.admitted_rows(rec.timed_rows(_batch_rows(spark, tables_dir, batch)), store.bars())
    store.write_bars(rec.to_store_layout(admitted.checkpoint(eager=True)), run_id)
    return store.bars().where(F.col("run_id") == run_id).select(*BAR_COLUMNS)


def coverage_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's recorded time range; empty before the first load."""
    return _t(spark, tables_dir, "ticker_coverage").select("ticker", "oldest_date", "latest_date")


def coverage_init(spark: SparkSession, tables_dir: str, batch: str = HISTORICAL_BATCH, clock=CLOCK,
                  store_root: str | None = None) -> DataFrame:
    """The first coverage: per-ticker stats of a batch's keys, stamped with the run clock."""
    store = BarStore(spark, store_root or new_job_dir(spark, "store"))
    keys = rec.timed_rows(_batch_rows(spark, tables_dir, batch)).dropDuplicates(rec.KEY)
    store.write_coverage(rec.coverage_stats(keys).withColumn("last_update_date", F.lit(clock).cast("timestamp")), 0)
    return store.coverage(0)


def run_log_first(spark: SparkSession, tables_dir: str, batch: str = HISTORICAL_BATCH, clock=CLOCK,
                  store_root: str | None = None) -> DataFrame:
    """Record run 0 with the sorted list of tickers of a batch; returns the run log."""
    store = BarStore(spark, store_root or new_job_dir(spark, "store"))
    rows = rec.timed_rows(_batch_rows(spark, tables_dir, batch))
    store.append_run(_first_run_row(rows.select("ticker").distinct(), clock))
    return store.runs()


def run_log_append(spark: SparkSession, tables_dir: str, batch: str = BATCH, clock=CLOCK,
                   store_root: str | None = None) -> DataFrame:
    """Record a later run: missing, new and updated tickers of a batch and the skip flag.

    A store without a run log takes over the given one first; a kept log only grows by the run.
    """
    store = BarStore(spark, store_root or new_job_dir(spark, "store"))
    if store.committed_run_id() is None:
        store.append_run(_t(spark, tables_dir, "load_runs"))
    run_id = rec.next_run_id(store.runs()).first()["run_id"]
    status = rec.classify_tickers(_batch_rows(spark, tables_dir, batch), _t(spark, tables_dir, "ticker_coverage"))
    skip = status.where(F.col("status").isin("new", "update")).isEmpty()
    store.append_run(run_row(status, run_id, clock, skip))
    return store.runs().where(F.col("run_id") == run_id)


# Projections and filters


def select_columns(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Stored bars with the caller's columns, or the nine default columns."""
    return _t(spark, tables_dir, "price_bars").select(*(columns or DEFAULT_BAR_COLUMNS))


def date_range_filter(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Timed bars dated from ``start`` to ``end``, both inclusive."""
    return bar_ops.date_window(_t(spark, tables_dir, "price_bars"), start, end)


def intraday_cutoff(spark: SparkSession, tables_dir: str, day="2025-01-17", cutoff="12:00:00") -> DataFrame:
    """Timed bars of one date up to a UTC time of day, a bar at the cutoff included."""
    bars = bar_ops.date_window(_t(spark, tables_dir, "price_bars"), day, day)
    return bars.where(F.col("date_time") <= F.lit(f"{day} {cutoff}").cast("timestamp"))


def boundary_month_filter(spark: SparkSession, tables_dir: str, start="2024-01-31", end="2025-01-31") -> DataFrame:
    """Timed bars of a window restricted to its boundary years x boundary months."""
    s, e = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    bars = bar_ops.date_window(_t(spark, tables_dir, "price_bars"), s, e)
    return bars.where(F.col("year").isin(s.year, e.year) & F.col("month").isin(s.month, e.month))


def daily_batch_scope(spark: SparkSession, tables_dir: str, batch: str = "stocks_2025_01_31") -> DataFrame:
    """Stored bars a daily folder's recount covers: those on the folder's date."""
    return rec.batch_scope(_t(spark, tables_dir, "price_bars"), batch)


def historical_batch_scope(spark: SparkSession, tables_dir: str, batch: str = HISTORICAL_BATCH) -> DataFrame:
    """Stored bars a historical folder's recount covers: all up to the folder's date."""
    return rec.batch_scope(_t(spark, tables_dir, "price_bars"), batch)


def profile_having(spark: SparkSession, tables_dir: str, year: int = 2024, min_rows: int = 100) -> DataFrame:
    """Volume profiles whose first date falls in ``year`` with at least ``min_rows`` rows."""
    return profile_ops.profile_filter(profile_ops.volume_profile(_t(spark, tables_dir, "price_bars")), year, min_rows)


# Joins and set operations


def first_open(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Each ticker's open at its earliest timestamp in the window (largest non-NULL on a tie)."""
    s = bar_ops.boundary_summary(bar_ops.date_window(_t(spark, tables_dir, "price_bars"), start, end))
    return s.select("ticker", "first_dt", "first_open")


def last_close(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Each ticker's close at its latest timestamp in the window (largest non-NULL on a tie)."""
    s = bar_ops.boundary_summary(bar_ops.date_window(_t(spark, tables_dir, "price_bars"), start, end))
    return s.select("ticker", "last_dt", "last_close")


def drop_current_tickers(spark: SparkSession, tables_dir: str, batch: str = BATCH) -> DataFrame:
    """Timed batch rows without those of tickers classified current."""
    rows = rec.timed_rows(_batch_rows(spark, tables_dir, batch))
    current = rec.classify_tickers(rows, _t(spark, tables_dir, "ticker_coverage")).where(
        F.col("status") == "current").select("ticker")
    return rows.join(current, "ticker", "left_anti").select(*BAR_COLUMNS)


def _ticker_sets(spark, tables_dir, batch):
    batch_set = rec.timed_rows(_batch_rows(spark, tables_dir, batch)).select("ticker").distinct()
    stored = _t(spark, tables_dir, "ticker_coverage").select("ticker").distinct()
    return batch_set, stored


def new_tickers(spark: SparkSession, tables_dir: str, batch: str = BATCH) -> DataFrame:
    """Batch tickers that coverage does not know."""
    b, c = _ticker_sets(spark, tables_dir, batch)
    return b.subtract(c)


def missing_tickers(spark: SparkSession, tables_dir: str, batch: str = BATCH) -> DataFrame:
    """Covered tickers that the batch lacks."""
    b, c = _ticker_sets(spark, tables_dir, batch)
    return c.subtract(b)


def common_tickers(spark: SparkSession, tables_dir: str, batch: str = BATCH) -> DataFrame:
    """Tickers in both the batch and coverage."""
    b, c = _ticker_sets(spark, tables_dir, batch)
    return b.intersect(c)


def skip_roll_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each business day next to a processed date, and the date it rolls forward to past skip dates."""
    ledger = _t(spark, tables_dir, "processed_batches")
    dates = batch_ops.processed_dates(ledger).distinct()
    graph = batch_ops.neighbour_graph(dates, _t(spark, tables_dir, "skip_days"))
    return graph.select(F.col("allowed").alias("business_date"), F.col("batch_date").alias("allowed_date")).distinct()


def adjacent_business_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next and previous business day of every processed folder's date."""
    d = batch_ops.processed_dates(_t(spark, tables_dir, "processed_batches"))
    return d.select(F.explode(F.array(business_day("d", True), business_day("d", False))).alias("allowed_date")).distinct()


# Sorts and limits


def sorted_bars(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """All stored bars in (ticker, date_time) order; ``n`` keeps only the first ``n``.

    The global order is a range-partitioned sort: each task sorts a
    contiguous key range, so no task holds the whole table.
    """
    ordered = _t(spark, tables_dir, "price_bars").orderBy("ticker", "date_time")
    return ordered if n is None else ordered.limit(n)


def top_n_report(spark: SparkSession, tables_dir: str, start=START, end=END, n: int | None = None) -> DataFrame:
    """The N highest returns of a window's period summary, NULLs last, ties by ticker."""
    summary = bar_ops.period_summary(_t(spark, tables_dir, "price_bars"), start, end)
    return top_n(summary, resolve_n(n)).select(
        "ticker", "first_dt", "last_dt", "first_open", "last_close", "profit_value")


def oldest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest-dated unprocessed folder, ties by name."""
    waiting = batch_ops.unprocessed_batches(_t(spark, tables_dir, "landed_files"),
                                            _t(spark, tables_dir, "processed_batches"))
    return waiting.orderBy("batch_date", "batch").limit(1)


# Scalar functions over whole tables


def ticker_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed object's ticker: the file name without ``.csv``, NULL for other files."""
    return _t(spark, tables_dir, "landed_files").select("file_path", ticker_of("file_path").alias("ticker"))


def calendar_parts_of_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, UTC date and time of day of every landed bar timestamp."""
    parts = calendar_parts("date")
    return _t(spark, tables_dir, "bar_rows").select(
        "file_path", F.col("date").alias("date_time"),
        *[parts[k].alias(k) for k in ("year", "month", "date", "time")],
    )


def profit_pct(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Every ticker's percent change over a window (NULL for a zero or NULL price)."""
    s = bar_ops.boundary_summary(bar_ops.date_window(_t(spark, tables_dir, "price_bars"), start, end))
    return s.select("ticker", profit_value("first_open", "last_close").alias("profit_value"))


def profit_label_of(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Every ticker's percent change over a window as a display label."""
    s = bar_ops.boundary_summary(bar_ops.date_window(_t(spark, tables_dir, "price_bars"), start, end))
    return s.select("ticker", profit_label(profit_value("first_open", "last_close")).alias("profit_pct"))


def batch_name_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed folder's date (ending its name), with year and month unless historical."""
    names = _t(spark, tables_dir, "landed_files").select(batch_of("file_path").alias("batch")).distinct()
    d = folder_date("batch", anchored=True)
    hist = F.col("batch").contains("historical")
    return names.select(
        "batch", d.alias("batch_date"),
        F.when(~hist, F.year(d)).alias("year"), F.when(~hist, F.month(d)).alias("month"),
        hist.alias("is_historical"),
    )


def business_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next and previous business day of every stored date."""
    dates = _t(spark, tables_dir, "price_bars").select("date").where(F.col("date").isNotNull()).distinct()
    return dates.select("date", business_day("date", True).alias("next_business_day"),
                        business_day("date", False).alias("previous_business_day"))

