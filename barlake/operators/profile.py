"""Per-ticker volume profiles and approximate statistics of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of the quantile sketch: 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def volume_profile(bars: DataFrame) -> DataFrame:
    """Per ticker: rows, first and last date, and mean, sample std and total of volume.

    All aggregates combine map-side, so a ticker holding a third of the rows
    still shuffles one partial row per input partition.
    """
    return bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.avg("volume").alias("avg_volume"),
        F.stddev_samp("volume").alias("std_volume"),
        F.sum("volume").alias("total_volume"),
    )


def profile_filter(profile: DataFrame, year: int = 2024, min_rows: int = 100) -> DataFrame:
    """Profiles whose first date falls in ``year`` and that have at least ``min_rows`` rows."""
    return profile.where((F.year("min_date") == year) & (F.col("record_count") >= min_rows))


def profile_group_count(bars: DataFrame, year: int = 2024, min_rows: int = 100) -> DataFrame:
    """One row: how many ticker profiles pass :func:`profile_filter`."""
    return profile_filter(volume_profile(bars), year, min_rows).agg(F.count(F.lit(1)).alias("groups"))


def volume_quantiles(bars: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ticker: count of non-NULL volume and approximate median and 99th percentile.

    The quantile sketches merge map-side, so no ticker's values are gathered
    in one place.
    """
    q = F.percentile_approx("volume", [0.5, 0.99], accuracy)
    return (
        bars.groupBy("ticker")
        .agg(F.count("volume").alias("n"), q.alias("_q"))
        .select("ticker", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
    )


def distinct_tickers_by_day(bars: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct tickers with a timed bar on each date (HyperLogLog++)."""
    return (
        bars.where(F.col("date_time").isNotNull())
        .groupBy("date")
        .agg(F.approx_count_distinct("ticker", rsd).alias("tickers_est"))
    )
