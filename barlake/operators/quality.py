"""Data-quality audits of landed files, landed rows and the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.paths import batch_of, folder_date, is_csv, ticker_of
from barlake.operators.reconcile import KEY

VALUES = ["open", "high", "low", "close", "volume"]
PRICES = ["open", "high", "low", "close"]


def csv_rows(raw: DataFrame) -> DataFrame:
    """Landed rows from files whose name ends in ``.csv``, with folder and ticker."""
    return raw.where(is_csv("file_path")).withColumn("ticker", ticker_of("file_path")).withColumn(
        "batch", batch_of("file_path")
    )


def quarantine_reason():
    """The first validation rule a landed row breaks, or NULL."""
    any_null = F.lit(False)
    nonpos = F.lit(False)
    for p in PRICES:
        any_null = any_null | F.col(p).isNull()
        nonpos = nonpos | (F.col(p) <= 0)
    bad_range = (
        (F.col("high") < F.col("low"))
        | ~F.col("open").between(F.col("low"), F.col("high"))
        | ~F.col("close").between(F.col("low"), F.col("high"))
    )
    return (
        F.when(F.col("date").isNull(), "no_timestamp")
        .when(any_null, "null_price")
        .when(nonpos, "nonpositive_price")
        .when(bad_range, "bad_range")
        .when(F.col("volume").isNull() | (F.col("volume") < 0), "bad_volume")
    )


def validate_rows(raw: DataFrame) -> DataFrame:
    """Landed ``.csv`` rows with the ``reason`` for their quarantine; NULL for rows that pass."""
    return csv_rows(raw).select("file_path", "date", *VALUES, quarantine_reason().alias("reason"))


def landing_file_audit(landed_files: DataFrame, raw: DataFrame) -> DataFrame:
    """Every landed object with its folder, ticker, folder date, kind and row counts."""
    counts = raw.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("no_ts_rows"),
    )
    j = landed_files.select("file_path").join(counts, "file_path", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    ticker = ticker_of("file_path")
    return j.select(
        "file_path",
        batch_of("file_path").alias("batch"),
        ticker.alias("ticker"),
        folder_date(batch_of("file_path"), anchored=True).alias("batch_date"),
        rows.alias("rows"),
        F.coalesce("no_ts_rows", F.lit(0)).cast("long").alias("no_ts_rows"),
        F.when(ticker.isNull(), "other").when(rows == 0, "empty").otherwise("data").alias("kind"),
    )


def late_rows(raw: DataFrame) -> DataFrame:
    """Timed ``.csv`` rows of daily folders dated before their folder's date, counted per day.

    Rows are counted per (folder, ticker, UTC day) first; the folder-name and
    date checks then run once per group instead of once per row.
    """
    counts = (
        csv_rows(raw).where(F.col("date").isNotNull())
        .groupBy("batch", "ticker", F.to_date("date").alias("bar_date"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    daily = counts.where(F.col("batch").rlike(r"^stocks_\d{4}_\d{2}_\d{2}$"))
    return daily.where(F.col("bar_date") < folder_date("batch", anchored=True)).select(
        "batch", "ticker", "bar_date", "rows"
    )


def landing_store_diff(raw: DataFrame, bars: DataFrame) -> DataFrame:
    """Landed rows that restate a stored key with values no stored copy has.

    Values compare NULL-equal-NULL. ``stored_versions`` counts the distinct
    stored value tuples of the key.
    """
    landed = csv_rows(raw).where(F.col("date").isNotNull()).select(
        "file_path", "ticker", F.col("date").alias("date_time"), *VALUES
    )
    versions = bars.where(F.col("date_time").isNotNull()).select(*KEY, *VALUES).distinct()
    per_key = versions.groupBy(*KEY).agg(F.count(F.lit(1)).alias("stored_versions"))
    on_key = landed.join(per_key, KEY)
    v = versions.alias("v")
    cond = [on_key["ticker"] == v["ticker"], on_key["date_time"] == v["date_time"]] + [
        on_key[c].eqNullSafe(v[c]) for c in VALUES
    ]
    return on_key.join(v, cond, "left_anti").select(
        "file_path", "ticker", "date_time", *VALUES, "stored_versions"
    )
