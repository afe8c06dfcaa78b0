"""Calendar audits: missing business days per ticker and candidate market holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.batches import skip_set


def coverage_gaps(bars: DataFrame, skip_days: DataFrame) -> DataFrame:
    """Per ticker, weekdays inside its stored date range with no bar and not a skip date.

    The expansion per ticker is its own date range, so it grows with tickers
    and calendar span, never with bars per day.
    """
    dated = bars.where(F.col("date").isNotNull())
    ranges = dated.groupBy("ticker").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = ranges.select("ticker", F.explode(F.sequence("lo", "hi")).alias("missing_date")).where(
        F.weekday("missing_date") < 5
    )
    present = dated.select("ticker", F.col("date").alias("missing_date")).distinct()
    skips = skip_set(skip_days).select(F.col("skip_date").alias("missing_date"))
    return days.join(present, ["ticker", "missing_date"], "left_anti").join(
        F.broadcast(skips), "missing_date", "left_anti"
    ).select("ticker", "missing_date")


def market_holidays(bars: DataFrame, skip_days: DataFrame) -> DataFrame:
    """Weekdays inside the store's date range with no timed bar of any ticker, not yet skip dates."""
    dated = bars.where(F.col("date_time").isNotNull() & F.col("date").isNotNull())
    trading = dated.select(F.col("date").alias("holiday")).distinct()
    span = trading.agg(F.min("holiday").alias("lo"), F.max("holiday").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("holiday")
    ).where(F.weekday("holiday") < 5)
    skips = skip_set(skip_days).select(F.col("skip_date").alias("holiday"))
    return (
        days.join(trading, "holiday", "left_anti")
        .join(F.broadcast(skips), "holiday", "left_anti")
        .select("holiday", F.date_format("holiday", "EEEE").alias("weekday"))
    )
