"""Bookkeeping jobs: coverage, run log, ledger, skip calendar and batch classification."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import batches as batch_ops
from barlake.operators import reconcile as rec
from barlake.session import new_job_dir, prepare_session
from barlake.sources.store import BarStore
from barlake.sources.tables import read_table

DEFAULT_BATCH = "stocks_2025_02_03"
DEFAULT_CLOCK = dt.datetime(2025, 2, 3, 18, 0, 0)

# Rows of one batch folder B in DuckDB: files named <bucket>/B/<name>.csv.
BATCH_ROWS_SQL = """
SELECT regexp_extract(file_path, '^[^/]*/[^/]*/(.*)\\.csv$', 1) AS ticker, *
FROM bar_rows
WHERE len(string_split(file_path, '/')) = 3 AND split_part(file_path, '/', 2) = '{batch}'
  AND file_path LIKE '%.csv'
"""

COVERAGE_LOOKUP_SQL = """
SELECT * FROM ticker_coverage WHERE ticker = (SELECT min(ticker) FROM ticker_coverage)
"""

RUN_LOOKUP_SQL = "SELECT * FROM load_runs WHERE run_id = {run_id}"

LEDGER_STATE_SQL = """
SELECT coalesce((SELECT list(batch ORDER BY batch) FROM processed_batches), []) AS folders,
       coalesce((SELECT list(skip_date ORDER BY skip_date) FROM skip_days), []) AS skip_dates,
       (SELECT count(*) FROM processed_batches) AS run_id
"""

SKIP_DATES_ADD_SQL = """
SELECT skip_date FROM skip_days
UNION SELECT unnest([{values}]) AS skip_date
"""

SKIP_DATES_REMOVE_SQL = "SELECT skip_date, skip_date IN ({values}) AS removed FROM skip_days"

RUN_LOG_TICKER_EVENTS_SQL = """
SELECT run_id, run_timestamp, 'entry' AS event, unnest(entry_ticker_list) AS ticker FROM load_runs
UNION ALL SELECT run_id, run_timestamp, 'missing', unnest(missing_tickers) FROM load_runs
UNION ALL SELECT run_id, run_timestamp, 'new', unnest(new_tickers) FROM load_runs
UNION ALL SELECT run_id, run_timestamp, 'update', unnest(tickers_to_update) FROM load_runs
"""

COVERAGE_STATS_SQL = """
SELECT ticker, count(*) AS row_count, min(date_time) AS oldest_date, max(date_time) AS latest_date
FROM price_bars GROUP BY ticker
"""

COVERAGE_DRIFT_AUDIT_SQL = """
WITH a AS (SELECT ticker, count(*) AS actual_rows, min(date_time) AS actual_oldest,
                  max(date_time) AS actual_latest FROM price_bars GROUP BY ticker)
SELECT coalesce(c.ticker, a.ticker) AS ticker, c.row_count AS recorded_rows,
       coalesce(a.actual_rows, 0) AS actual_rows, c.oldest_date AS recorded_oldest, a.actual_oldest,
       c.latest_date AS recorded_latest, a.actual_latest,
       NOT coalesce(c.row_count = coalesce(a.actual_rows, 0) AND c.oldest_date = a.actual_oldest
                    AND c.latest_date = a.actual_latest, false) AS drift
FROM ticker_coverage c FULL OUTER JOIN a ON c.ticker = a.ticker
"""

BATCH_SCOPE_RECOUNT_SQL = """
SELECT ticker, count(*) AS row_count, min(date_time) AS oldest_date, max(date_time) AS latest_date
FROM price_bars WHERE date {op} DATE '{day}' GROUP BY ticker
"""

NEXT_RUN_ID_SQL = """
SELECT CAST(coalesce((SELECT run_id FROM load_runs ORDER BY run_timestamp DESC, run_id DESC LIMIT 1) + 1, 0)
            AS INTEGER) AS run_id
"""

CLASSIFY_TICKERS_SQL = """
WITH b AS (
  SELECT ticker, min(date) AS batch_first, max(date) AS batch_last
  FROM (""" + BATCH_ROWS_SQL + """) WHERE date IS NOT NULL GROUP BY ticker
)
SELECT coalesce(b.ticker, c.ticker) AS ticker,
  CASE WHEN c.ticker IS NULL THEN 'new' WHEN b.ticker IS NULL THEN 'missing'
       WHEN b.batch_last > c.latest_date OR b.batch_first < c.oldest_date THEN 'update'
       ELSE 'current' END AS status,
  b.batch_first, b.batch_last
FROM b FULL OUTER JOIN ticker_coverage c ON b.ticker = c.ticker
"""

ADMITTED_KEYS_SQL = """
SELECT DISTINCT ticker, date AS date_time FROM (""" + BATCH_ROWS_SQL + """) r
WHERE date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM price_bars p WHERE p.ticker = r.ticker AND p.date_time = r.date)
"""

COVERAGE_MERGE_SQL = """
WITH b AS (
  SELECT ticker, count(*) AS n, min(date) AS lo, max(date) AS hi
  FROM (""" + BATCH_ROWS_SQL + """) WHERE date IS NOT NULL GROUP BY ticker
)
SELECT coalesce(c.ticker, b.ticker) AS ticker,
       CAST(coalesce(c.row_count, 0) + coalesce(b.n, 0) AS BIGINT) AS row_count,
       CASE WHEN c.oldest_date IS NULL THEN b.lo WHEN b.lo IS NULL THEN c.oldest_date
            ELSE least(c.oldest_date, b.lo) END AS oldest_date,
       CASE WHEN c.latest_date IS NULL THEN b.hi WHEN b.hi IS NULL THEN c.latest_date
            ELSE greatest(c.latest_date, b.hi) END AS latest_date,
       CASE WHEN b.ticker IS NOT NULL THEN TIMESTAMPTZ '{clock}' ELSE c.last_update_date END AS last_update_date
FROM ticker_coverage c FULL OUTER JOIN b ON c.ticker = b.ticker
"""

DISTINCT_TICKERS_SQL = "SELECT DISTINCT ticker FROM (" + BATCH_ROWS_SQL + ")"

LEDGER_MARK_PROCESSED_SQL = """
SELECT batch, run_id FROM processed_batches
UNION ALL
SELECT '{batch}', CAST(coalesce(max(run_id) + 1, 1) AS INTEGER) FROM processed_batches
WHERE NOT EXISTS (SELECT 1 FROM processed_batches WHERE batch = '{batch}')
"""


def _t(spark, tables_dir, name):
    prepare_session(spark)
    return read_table(spark, tables_dir, name)


def coverage_lookup(spark: SparkSession, tables_dir: str, ticker: str | None = None) -> DataFrame:
    """One ticker's coverage record, or no row; without a name, the first ticker by name."""
    cov = _t(spark, tables_dir, "ticker_coverage")
    if ticker is not None:
        return cov.where(F.col("ticker") == F.lit(ticker))
    first = cov.agg(F.min("ticker").alias("ticker"))
    return cov.join(F.broadcast(first), "ticker", "left_semi")


def run_lookup(spark: SparkSession, tables_dir: str, run_id: int = 40) -> DataFrame:
    """Every run log row of one run id, lists as stored."""
    return _t(spark, tables_dir, "load_runs").where(F.col("run_id") == run_id)


def ledger_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduler's state as one record: processed folders, skip dates and the counter."""
    return batch_ops.ledger_state(_t(spark, tables_dir, "processed_batches"), _t(spark, tables_dir, "skip_days"))


def _calendar_store(spark, tables_dir, store_root):
    store = BarStore(spark, store_root or new_job_dir(spark, "skip-calendar"))
    return store.import_control(skip_dates=_t(spark, tables_dir, "skip_days"))


def skip_dates_add(spark: SparkSession, tables_dir: str, values=("2025-05-26", "2025-04-18"),
                   store_root: str | None = None) -> DataFrame:
    """Add dates to the skip calendar; every value is validated before anything is written."""
    batch_ops.check_skip_dates(list(values))
    store = _calendar_store(spark, tables_dir, store_root)
    store.write_skip_dates(batch_ops.add_skip_dates(store.skip_dates(), list(values)))
    return store.skip_dates()


def skip_dates_remove(spark: SparkSession, tables_dir: str, values=("2025-04-18", "2025-06-30"),
                      store_root: str | None = None) -> DataFrame:
    """Remove dates from the skip calendar; rows flag what was removed (none: nothing matched)."""
    store = _calendar_store(spark, tables_dir, store_root)
    # Cut lineage before the calendar it was computed from is replaced.
    flagged = batch_ops.remove_skip_dates(store.skip_dates(), list(values)).checkpoint(eager=True)
    store.write_skip_dates(flagged.where(~F.col("removed")).select("skip_date"))
    return flagged


def run_log_ticker_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log flattened to one row per run and listed ticker."""
    return rec.run_log_events(_t(spark, tables_dir, "load_runs"))


def coverage_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's stored rows and time range, recounted from the bar store."""
    return rec.coverage_stats(_t(spark, tables_dir, "price_bars"))


def coverage_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded coverage against a recount of the store, per ticker."""
    return rec.coverage_drift(_t(spark, tables_dir, "ticker_coverage"), _t(spark, tables_dir, "price_bars"))


def batch_scope_recount(spark: SparkSession, tables_dir: str, batch: str = "stocks_2025_01_31") -> DataFrame:
    """The post-load recount over the rows a folder's load is taken to cover."""
    scoped = rec.batch_scope(_t(spark, tables_dir, "price_bars"), batch)
    return rec.coverage_stats(scoped)


def next_run_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id the next load run gets."""
    return rec.next_run_id(_t(spark, tables_dir, "load_runs"))


def classify_tickers(spark: SparkSession, tables_dir: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    """Each ticker of a batch or the coverage labelled new, missing, update or current."""
    rows = rec.batch_rows(_t(spark, tables_dir, "bar_rows"), batch)
    return rec.classify_tickers(rows, _t(spark, tables_dir, "ticker_coverage")).select(
        "ticker", "status", "batch_first", "batch_last"
    )


def admitted_rows(spark: SparkSession, tables_dir: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    """Bar keys of a batch that the store does not hold yet, one row each."""
    rows = rec.batch_rows(_t(spark, tables_dir, "bar_rows"), batch)
    return rec.admitted_rows(rows, _t(spark, tables_dir, "price_bars")).select(
        "ticker", "date_time", "open", "high", "low", "close", "volume"
    )


def coverage_merge(spark: SparkSession, tables_dir: str, batch: str = DEFAULT_BATCH,
                   clock: dt.datetime = DEFAULT_CLOCK, store_root: str | None = None) -> DataFrame:
    """Coverage upserted with a batch's counts and ranges, written as a new version.

    The new version is written beside the current one; it becomes current
    only when a run that names it is logged.
    """
    rows = rec.batch_rows(_t(spark, tables_dir, "bar_rows"), batch)
    store = BarStore(spark, store_root or new_job_dir(spark, "coverage-merge"))
    if store.committed_run_id() is None:
        runs = _t(spark, tables_dir, "load_runs")
        store.write_coverage(_t(spark, tables_dir, "ticker_coverage"), rec.next_run_id(runs).first()["run_id"] - 1)
        store.append_run(runs)
    current = store.coverage()
    next_id = rec.next_run_id(store.runs()).first()["run_id"]
    merged = rec.merge_coverage(current, rec.batch_bounds(rows), clock)
    store.write_coverage(merged, next_id)
    return store.coverage(next_id)


def distinct_tickers(spark: SparkSession, tables_dir: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    """The tickers present in one landed batch folder."""
    return rec.batch_rows(_t(spark, tables_dir, "bar_rows"), batch).select("ticker").distinct()


def ledger_mark_processed(spark: SparkSession, tables_dir: str, batch: str = DEFAULT_BATCH,
                          store_root: str | None = None) -> DataFrame:
    """The processed-folder ledger after recording ``batch``, written as a new version."""
    store = BarStore(spark, store_root or new_job_dir(spark, "ledger"))
    store.import_control(ledger=_t(spark, tables_dir, "processed_batches"))
    store.write_ledger(batch_ops.mark_processed(store.ledger(), batch))
    return store.ledger()


RUN_SUMMARY_SQL = """
SELECT run_id, run_timestamp,
       CAST(coalesce(len(entry_ticker_list), 0) AS INTEGER) AS entry_count,
       CAST(coalesce(len(missing_tickers), 0) AS INTEGER) AS missing_count,
       CAST(coalesce(len(new_tickers), 0) AS INTEGER) AS new_count,
       CAST(coalesce(len(tickers_to_update), 0) AS INTEGER) AS update_count,
       skip_writing
FROM load_runs
"""

STALE_TICKERS_SQL = """
WITH last AS (SELECT ticker, max(date) AS last_date FROM price_bars WHERE date_time IS NOT NULL AND date IS NOT NULL
              GROUP BY ticker),
top AS (SELECT max(last_date) AS store_last_date FROM last),
skips AS (SELECT DISTINCT TRY_CAST(skip_date AS DATE) AS d FROM skip_days
          WHERE regexp_matches(skip_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') AND TRY_CAST(skip_date AS DATE) IS NOT NULL),
days AS (SELECT ticker, CAST(unnest(generate_series(last_date + 1, store_last_date, INTERVAL 1 DAY)) AS DATE) AS d
         FROM last, top WHERE last_date < store_last_date)
SELECT last.ticker, last.last_date, top.store_last_date,
       CAST(count(days.d) FILTER (WHERE isodow(days.d) <= 5 AND days.d NOT IN (SELECT d FROM skips)) AS BIGINT)
         AS missed_business_days
FROM last CROSS JOIN top LEFT JOIN days ON days.ticker = last.ticker
GROUP BY ALL
HAVING count(days.d) FILTER (WHERE isodow(days.d) <= 5 AND days.d NOT IN (SELECT d FROM skips)) >= {min_missed}
"""


def _list_size(col: str) -> F.Column:
    """Number of tickers in a list column; 0 for a NULL list."""
    return F.when(F.col(col).isNull(), F.lit(0)).otherwise(F.size(F.col(col))).cast("int")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run log row: how many tickers each list names, and the skip flag.

    For watching loads over time without unpacking the ticker lists.
    """
    runs = _t(spark, tables_dir, "load_runs")
    return runs.select(
        "run_id", "run_timestamp",
        _list_size("entry_ticker_list").alias("entry_count"),
        _list_size("missing_tickers").alias("missing_count"),
        _list_size("new_tickers").alias("new_count"),
        _list_size("tickers_to_update").alias("update_count"),
        "skip_writing",
    )


def stale_tickers(spark: SparkSession, tables_dir: str, min_missed: int = 1) -> DataFrame:
    """Tickers whose last stored bar lags the store's last trading date.

    ``missed_business_days`` counts the weekdays after the ticker's last date
    up to the store's last date that are not skip dates; tickers missing at
    least ``min_missed`` of them are listed (delisted, halted or not loaded).
    Each ticker expands only its own lag, so the work grows with tickers and
    calendar days, not bars.
    """
    bars = _t(spark, tables_dir, "price_bars").where(F.col("date_time").isNotNull() & F.col("date").isNotNull())
    last = bars.groupBy("ticker").agg(F.max("date").alias("last_date")).checkpoint(eager=True)
    store_last = last.agg(F.max("last_date")).first()[0]
    empty = spark.createDataFrame(
        [], "ticker string, last_date date, store_last_date date, missed_business_days bigint")
    if store_last is None:
        return empty
    skips = batch_ops.skip_set(_t(spark, tables_dir, "skip_days")).select(F.col("skip_date").alias("d"))
    end = F.lit(store_last)
    days = (
        last.where(F.col("last_date") < end)
        .select("ticker", F.explode(F.sequence(F.date_add("last_date", 1), end)).alias("d"))
        .where(F.weekday("d") < 5)
        .join(F.broadcast(skips), "d", "left_anti")
        .groupBy("ticker").agg(F.count(F.lit(1)).alias("missed_business_days"))
    )
    return (
        last.join(days, "ticker", "left")
        .select("ticker", "last_date", end.alias("store_last_date"),
                F.coalesce("missed_business_days", F.lit(0)).cast("long").alias("missed_business_days"))
        .where(F.col("missed_business_days") >= min_missed)
    )
