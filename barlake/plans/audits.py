"""Audit, batch-ordering and scan jobs over landed files, landed rows and the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import batches as batch_ops
from barlake.operators import calendar_gaps
from barlake.operators import quality
from barlake.operators import reconcile as rec
from barlake.session import new_job_dir, prepare_session
from barlake.sources import store as store_io
from barlake.sources.tables import read_table

# Folder of a path and the date ending a folder name, in DuckDB.
_FOLDER = "split_part(file_path, '/', 2)"
_ANCHORED_DATE = "TRY_STRPTIME(regexp_extract({n}, '(\\d{{4}}_\\d{{2}}_\\d{{2}})$', 1), '%Y_%m_%d')::DATE"
_FIRST_DATE = "TRY_STRPTIME(regexp_extract({n}, '(\\d{{4}}_\\d{{2}}_\\d{{2}})', 1), '%Y_%m_%d')::DATE"
_SKIP_SET = """(SELECT DISTINCT TRY_CAST(skip_date AS DATE) AS d FROM skip_days
               WHERE regexp_matches(skip_date, '^\\d{4}-\\d{2}-\\d{2}$') AND TRY_CAST(skip_date AS DATE) IS NOT NULL)"""

BATCH_MANIFEST_SQL = f"""
SELECT {_FOLDER} AS batch, {_ANCHORED_DATE.format(n=_FOLDER)} AS batch_date,
       contains({_FOLDER}, 'historical') AS is_historical, count(*) AS files
FROM landed_files GROUP BY 1
"""

EMPTY_BATCH_CHECK_SQL = f"""
WITH f AS (SELECT DISTINCT {_FOLDER} AS batch FROM landed_files),
r AS (SELECT {_FOLDER} AS batch, count(*) AS rows FROM bar_rows GROUP BY 1)
SELECT f.batch, coalesce(r.rows, 0) AS rows, coalesce(r.rows, 0) = 0 AS is_empty
FROM f LEFT JOIN r ON f.batch = r.batch
"""

UNPROCESSED_BATCHES_SQL = f"""
SELECT batch, batch_date FROM (
  SELECT DISTINCT {_FOLDER} AS batch, {_FIRST_DATE.format(n=_FOLDER)} AS batch_date FROM landed_files)
WHERE batch_date IS NOT NULL AND batch NOT IN (SELECT batch FROM processed_batches)
"""

# Waiting folders whose date the business-day rule allows (every one on a
# cold start): neighbours of processed dates, a skip date rolled forward to
# the next weekday that is not one.
ELIGIBLE_BATCHES_SQL = f"""
WITH c AS (""" + UNPROCESSED_BATCHES_SQL + f"""),
p AS (SELECT DISTINCT {_FIRST_DATE.format(n='batch')} AS d FROM processed_batches),
pd AS (SELECT d FROM p WHERE d IS NOT NULL),
nb AS (SELECT CAST(CASE isodow(d) WHEN 5 THEN d + 3 WHEN 6 THEN d + 2 ELSE d + 1 END AS DATE) AS a FROM pd
       UNION SELECT CAST(CASE isodow(d) WHEN 1 THEN d - 3 WHEN 7 THEN d - 2 ELSE d - 1 END AS DATE) FROM pd),
rolled AS (SELECT (SELECT min(x) FROM (SELECT CAST(unnest(generate_series(a, a + 60, INTERVAL 1 DAY)) AS DATE) AS x)
                   WHERE isodow(x) <= 5 AND x NOT IN (SELECT d FROM {_SKIP_SET})) AS batch_date FROM nb)
SELECT batch, batch_date FROM c
WHERE NOT EXISTS (SELECT 1 FROM pd) OR batch_date IN (SELECT batch_date FROM rolled)
"""

NEXT_BATCH_SQL = "SELECT * FROM (" + ELIGIBLE_BATCHES_SQL + ") ORDER BY batch_date, batch LIMIT 1"

LANDING_FILE_AUDIT_SQL = f"""
WITH c AS (SELECT file_path, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS no_ts_rows
           FROM bar_rows GROUP BY file_path)
SELECT l.file_path, {_FOLDER.replace('file_path', 'l.file_path')} AS batch,
       CASE WHEN l.file_path LIKE '%.csv' THEN regexp_extract(l.file_path, '([^/]*)\\.csv$', 1) END AS ticker,
       {_ANCHORED_DATE.format(n=_FOLDER.replace('file_path', 'l.file_path'))} AS batch_date,
       coalesce(c.rows, 0) AS rows, coalesce(c.no_ts_rows, 0) AS no_ts_rows,
       CASE WHEN l.file_path NOT LIKE '%.csv' THEN 'other' WHEN coalesce(c.rows, 0) = 0 THEN 'empty'
            ELSE 'data' END AS kind
FROM landed_files l LEFT JOIN c ON l.file_path = c.file_path
"""

LATE_ROW_REPORT_SQL = f"""
SELECT batch, ticker, bar_date, count(*) AS rows FROM (
  SELECT {_FOLDER} AS batch, regexp_extract(file_path, '([^/]*)\\.csv$', 1) AS ticker,
         CAST(timezone('UTC', date) AS DATE) AS bar_date,
         {_ANCHORED_DATE.format(n=_FOLDER)} AS folder_day
  FROM bar_rows WHERE file_path LIKE '%.csv' AND date IS NOT NULL
    AND regexp_matches({_FOLDER}, '^stocks_\\d{{4}}_\\d{{2}}_\\d{{2}}$'))
WHERE folder_day IS NOT NULL AND bar_date < folder_day
GROUP BY ALL
"""

BAR_VALIDATION_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT file_path, date, open, high, low, close, volume, CASE
    WHEN date IS NULL THEN 'no_timestamp'
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price'
    WHEN high < low OR NOT (open BETWEEN low AND high) OR NOT (close BETWEEN low AND high) THEN 'bad_range'
    WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END AS reason
  FROM bar_rows WHERE file_path LIKE '%.csv')
WHERE reason IS NOT NULL
"""

DUPLICATE_BAR_AUDIT_SQL = """
SELECT ticker, date_time, count(*) AS copies,
       count(DISTINCT (open, high, low, close, volume)) AS versions
FROM price_bars WHERE date_time IS NOT NULL GROUP BY ticker, date_time HAVING count(*) > 1
"""

LANDING_STORE_DIFF_SQL = """
WITH l AS (
  SELECT file_path, regexp_extract(file_path, '([^/]*)\\.csv$', 1) AS ticker, date AS date_time,
         open, high, low, close, volume
  FROM bar_rows WHERE file_path LIKE '%.csv' AND date IS NOT NULL
), v AS (SELECT DISTINCT ticker, date_time, open, high, low, close, volume FROM price_bars
         WHERE date_time IS NOT NULL),
k AS (SELECT ticker, date_time, count(*) AS stored_versions FROM v GROUP BY ALL)
SELECT l.*, k.stored_versions FROM l JOIN k ON l.ticker = k.ticker AND l.date_time = k.date_time
WHERE NOT EXISTS (
  SELECT 1 FROM v WHERE v.ticker = l.ticker AND v.date_time = l.date_time
    AND v.open IS NOT DISTINCT FROM l.open AND v.high IS NOT DISTINCT FROM l.high
    AND v.low IS NOT DISTINCT FROM l.low AND v.close IS NOT DISTINCT FROM l.close
    AND v.volume IS NOT DISTINCT FROM l.volume)
"""

COVERAGE_GAP_REPORT_SQL = f"""
WITH r AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM price_bars WHERE date IS NOT NULL GROUP BY ticker),
d AS (SELECT ticker, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM r)
SELECT ticker, missing_date FROM d
WHERE isodow(missing_date) <= 5
  AND NOT EXISTS (SELECT 1 FROM price_bars p WHERE p.ticker = d.ticker AND p.date = d.missing_date)
  AND missing_date NOT IN (SELECT d FROM {_SKIP_SET})
"""

DETECT_MARKET_HOLIDAYS_SQL = f"""
WITH t AS (SELECT DISTINCT date FROM price_bars WHERE date_time IS NOT NULL AND date IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS holiday FROM t)
SELECT holiday, dayname(holiday) AS weekday FROM d
WHERE isodow(holiday) <= 5 AND holiday NOT IN (SELECT date FROM t)
  AND holiday NOT IN (SELECT d FROM {_SKIP_SET})
"""

NORMALIZE_BARS_SQL = """
SELECT regexp_extract(file_path, '([^/]*)\\.csv$', 1) AS ticker, date AS date_time,
       CAST(year(timezone('UTC', date)) AS INTEGER) AS year, CAST(month(timezone('UTC', date)) AS INTEGER) AS month,
       CAST(timezone('UTC', date) AS DATE) AS date, strftime(timezone('UTC', date), '%H:%M:%S') AS time,
       open, high, low, close, volume
FROM bar_rows WHERE file_path LIKE '%.csv'
"""

PARTITIONED_SCAN_SQL = """
SELECT ticker, date_time, date, time, open, high, low, close, volume FROM price_bars
WHERE year IN ({years}) AND month IN ({months})
"""

SQL_VIEW_SQL = """
SELECT ticker, count(*) AS rows, CAST(sum(volume) AS BIGINT) AS total_volume FROM price_bars
WHERE year IN ({years}) AND month IN ({months}) GROUP BY ticker
"""


def _t(spark, tables_dir, name):
    prepare_session(spark)
    return read_table(spark, tables_dir, name)


def batch_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed batch folders with their date, historical flag and object count."""
    return batch_ops.batch_manifest(_t(spark, tables_dir, "landed_files"))


def empty_batch_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed folders that would load no rows."""
    return batch_ops.empty_batches(_t(spark, tables_dir, "landed_files"), _t(spark, tables_dir, "bar_rows"))


def unprocessed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated landed folders not yet in the processed ledger."""
    return batch_ops.unprocessed_batches(
        _t(spark, tables_dir, "landed_files"), _t(spark, tables_dir, "processed_batches")
    )


def eligible_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unprocessed folder the business-day rule allows next."""
    return batch_ops.eligible_batches(
        _t(spark, tables_dir, "landed_files"), _t(spark, tables_dir, "processed_batches"),
        _t(spark, tables_dir, "skip_days"),
    )


def next_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next folder to load, or no row."""
    return batch_ops.next_batch(
        _t(spark, tables_dir, "landed_files"), _t(spark, tables_dir, "processed_batches"),
        _t(spark, tables_dir, "skip_days"),
    )


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed object described: folder, ticker, folder date, kind and rows."""
    return quality.landing_file_audit(_t(spark, tables_dir, "landed_files"), _t(spark, tables_dir, "bar_rows"))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars dated before the daily folder they arrived in."""
    return quality.late_rows(_t(spark, tables_dir, "bar_rows"))


def bar_validation_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantined landed rows with the first rule they break.

    All rows are written to ``output_dir`` in one pass: those that pass in partition
    ``passed=true`` for loading, the quarantine in ``passed=false``, which is returned.
    """
    out = output_dir or new_job_dir(spark, "validation")
    checked = quality.validate_rows(_t(spark, tables_dir, "bar_rows")).withColumn("passed", F.col("reason").isNull())
    checked.write.mode("overwrite").partitionBy("passed").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).where(~F.col("passed")).drop("passed")


def duplicate_bar_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys that occur more than once, with copies and differing versions."""
    return rec.duplicate_bars(_t(spark, tables_dir, "price_bars"))


def landing_store_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars restating a stored key with values no stored copy has."""
    return quality.landing_store_diff(_t(spark, tables_dir, "bar_rows"), _t(spark, tables_dir, "price_bars"))


def coverage_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, weekdays inside its stored range without a bar and not skipped."""
    return calendar_gaps.coverage_gaps(_t(spark, tables_dir, "price_bars"), _t(spark, tables_dir, "skip_days"))


def detect_market_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed skip dates: weekdays with no bar of any ticker that the calendar lacks."""
    return calendar_gaps.market_holidays(_t(spark, tables_dir, "price_bars"), _t(spark, tables_dir, "skip_days"))


def normalize_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed ``.csv`` rows in the stored bar layout, calendar parts in UTC."""
    return rec.landed_bars(_t(spark, tables_dir, "bar_rows")).select(*rec.BAR_COLUMNS)


def partitioned_scan(spark: SparkSession, tables_dir: str, tickers=None, years=(2025,), months=(1,)) -> DataFrame:
    """Stored bars of chosen tickers, years and months (empty or None means all)."""
    return store_io.partitioned_scan(_t(spark, tables_dir, "price_bars"), tickers, years, months)


def sql_view(spark: SparkSession, tables_dir: str, view_name: str = "bars_view", tickers=None,
             years=(2024,), months=(12,)) -> DataFrame:
    """Register a slice of stored bars as a SQL view and count rows and volume per ticker over it."""
    store_io.create_bars_view(_t(spark, tables_dir, "price_bars"), view_name, tickers, years, months)
    return spark.sql(
        f"SELECT ticker, count(*) AS rows, sum(volume) AS total_volume FROM `{view_name}` GROUP BY ticker"
    )
