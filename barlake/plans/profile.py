"""Profile jobs over the bar store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.paths import ticker_of
from barlake.operators import profile as ops
from barlake.sources.landing import read_csv_files
from barlake.session import prepare_session
from barlake.sources.tables import read_table

VOLUME_PROFILE_SQL = """
SELECT ticker, count(*) AS record_count, min(date) AS min_date, max(date) AS max_date,
       avg(volume) AS avg_volume, stddev_samp(volume) AS std_volume,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM price_bars GROUP BY ticker
"""

PROFILE_GROUP_COUNT_SQL = """
SELECT count(*) AS groups FROM (
  SELECT ticker, count(*) AS record_count, min(date) AS min_date FROM price_bars GROUP BY ticker
) WHERE year(min_date) = {year} AND record_count >= {min_rows}
"""

APPROX_DISTINCT_TICKERS_EXACT_SQL = """
SELECT date, count(DISTINCT ticker) AS tickers_est FROM price_bars
WHERE date_time IS NOT NULL GROUP BY date
"""


def _bars(spark, tables_dir):
    prepare_session(spark)
    return read_table(spark, tables_dir, "price_bars")


def volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ticker volume profile of the store."""
    return ops.volume_profile(_bars(spark, tables_dir))


def profile_group_count(spark: SparkSession, tables_dir: str, year: int = 2024, min_rows: int = 100) -> DataFrame:
    """Number of volume-profile groups starting in ``year`` with at least ``min_rows`` rows."""
    return ops.profile_group_count(_bars(spark, tables_dir), year, min_rows)


def approx_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of minute volume per ticker."""
    return ops.volume_quantiles(_bars(spark, tables_dir))


def approx_distinct_tickers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct tickers trading on each stored date."""
    return ops.distinct_tickers_by_day(_bars(spark, tables_dir))


FORMAT_COMPARISON_SQL = """
SELECT 'csv' AS source, count(*) AS groups FROM (
  SELECT regexp_extract(file_path, '([^/]*)\\.csv$', 1) AS ticker, count(*) AS n,
         min(CAST(timezone('UTC', date) AS DATE)) AS min_date
  FROM bar_rows WHERE split_part(file_path, '/', 2) = '{batch}' AND file_path LIKE '%.csv'
  GROUP BY 1) WHERE year(min_date) = {year} AND n >= {min_rows}
UNION ALL
SELECT 'parquet', count(*) FROM (
  SELECT ticker, count(*) AS n, min(date) AS min_date FROM price_bars GROUP BY 1)
WHERE year(min_date) = {year} AND n >= {min_rows}
"""


def format_comparison(spark: SparkSession, landing_root: str, batch: str, bars: DataFrame,
                      year: int = 2024, min_rows: int = 100) -> DataFrame:
    """The filtered volume-profile group count on a raw CSV folder and on the Parquet store.

    The CSV side reads the folder's ``.csv`` files with the declared raw
    schema, groups by the ticker in the file name and dates bars in UTC.
    """
    prepare_session(spark)
    raw = read_csv_files(spark, f"{landing_root.rstrip('/')}/{batch}", "*.csv")
    csv_bars = raw.select(
        ticker_of("file_path").alias("ticker"), F.to_date("date").alias("date"), "volume"
    )
    csv_side = ops.profile_group_count(csv_bars, year, min_rows).select(F.lit("csv").alias("source"), "groups")
    parquet_side = ops.profile_group_count(bars, year, min_rows).select(
        F.lit("parquet").alias("source"), "groups"
    )
    return csv_side.unionByName(parquet_side)
