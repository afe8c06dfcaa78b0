"""Per-ticker summaries of bars: time bounds, boundary prices and daily bars.

The boundary rule used throughout: the first open is the open of the bar at
the earliest timestamp and the last close the close at the latest one; when
several rows share that timestamp, the largest non-NULL value wins.

Both boundary values come from one aggregation, without self-joins. The ordering
key is a struct, which Spark aggregates by sorting. A file may be one row group, which
a single task reads, so the bars are first dealt over tasks by ticker and date: a task
then sorts its share and not a whole file, and a ticker's days still spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.returns import profit_value


def first_last_aggs(ts: str = "date_time", first: str = "open", last: str = "close") -> list[Column]:
    """Aggregates giving ``_first`` and ``_last`` structs; unpack with :func:`unpack_first_last`."""
    first_key = F.struct(
        F.col(ts).alias("ts"),
        F.col(first).isNull().alias("missing"),
        (-F.col(first)).alias("neg_value"),
    )
    last_key = F.struct(
        F.col(ts).alias("ts"),
        F.col(last).isNotNull().alias("present"),
        F.col(last).alias("value"),
    )
    return [F.min(first_key).alias("_first"), F.max(last_key).alias("_last")]


def unpack_first_last(first_dt="first_dt", first_value="first_open", last_dt="last_dt",
                      last_value="last_close") -> list[Column]:
    return [
        F.col("_first.ts").alias(first_dt),
        (-F.col("_first.neg_value")).alias(first_value),
        F.col("_last.ts").alias(last_dt),
        F.col("_last.value").alias(last_value),
    ]


def timed(bars: DataFrame) -> DataFrame:
    """Bars with a timestamp; rows with NULL ``date_time`` take part in no summary."""
    return bars.where(F.col("date_time").isNotNull())


def dealt_by_day(bars: DataFrame) -> DataFrame:
    """The same bars, those of a ticker and date in one task and no file's bars together."""
    return bars.repartition("ticker", "date")


def date_window(bars: DataFrame, start, end) -> DataFrame:
    """Timed bars whose ``date`` lies in ``[start, end]``, both inclusive.

    Adds year and month bounds so that a store partitioned by year and month
    prunes partitions; on a plain file they become row-group filters.
    """
    s = F.lit(start).cast("date")
    e = F.lit(end).cast("date")
    cond = F.col("date").between(s, e)
    if "year" in bars.columns and "month" in bars.columns:
        # A row whose year or month is unknown is kept; the date decides.
        # The year bound alone is simple enough to reach the Parquet reader.
        ym = F.col("year") * 100 + F.col("month")
        cond = (
            cond
            & (F.col("year").isNull() | F.col("year").between(F.year(s), F.year(e)))
            & (
                F.col("year").isNull()
                | F.col("month").isNull()
                | ym.between(F.year(s) * 100 + F.month(s), F.year(e) * 100 + F.month(e))
            )
        )
    return timed(bars).where(cond)


def in_months(months: set[tuple[int, int]]) -> Column:
    """Rows of the given (year, month) pairs, and rows whose year or month is unknown."""
    found = F.col("year").isNull() | F.col("month").isNull()
    for year in sorted({y for y, _ in months}):
        found = found | ((F.col("year") == year) & F.col("month").isin(*sorted(m for y, m in months if y == year)))
    return found


def time_bounds(bars: DataFrame, start, end) -> DataFrame:
    """First and last bar timestamp of each ticker with a timed bar in ``[start, end]``."""
    return (
        date_window(bars, start, end)
        .groupBy("ticker")
        .agg(F.min("date_time").alias("first_dt"), F.max("date_time").alias("last_dt"))
    )


def boundary_summary(window_bars: DataFrame, keys=("ticker",)) -> DataFrame:
    """One row per key: first_dt, last_dt, first_open, last_close over the given bars."""
    return (
        dealt_by_day(timed(window_bars))
        .groupBy(*keys)
        .agg(*first_last_aggs())
        .select(*keys, *unpack_first_last())
    )


def period_summary(bars: DataFrame, start, end) -> DataFrame:
    """Per ticker: boundary bars of ``[start, end]`` and the percent change between them."""
    return boundary_summary(date_window(bars, start, end)).withColumn(
        "profit_value", profit_value("first_open", "last_close")
    )


def daily_bars(bars: DataFrame) -> DataFrame:
    """One daily bar per (ticker, date) of timed bars.

    open/close follow the boundary rule; high is the max high, low the min low
    and volume the sum (NULLs ignored); ``bars`` counts rows, repeats included.
    Also carries the day's first and last timestamps.
    """
    return (
        dealt_by_day(timed(bars))
        .groupBy("ticker", "date")
        .agg(
            *first_last_aggs(),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("bars"),
        )
        .select(
            "ticker", "date", *unpack_first_last("first_dt", "open", "last_dt", "close"),
            "high", "low", "volume", "bars",
        )
    )


def daily_summary(bars: DataFrame, *apart: str) -> DataFrame:
    """One row per ticker and date, and per value of the columns ``apart``: boundary bars, range, volume, rows."""
    rows = bars.where(F.col("date").isNotNull()).withColumn("bars", F.lit(1).cast("long"))
    rows = rows.withColumns({"first_dt": F.col("date_time"), "last_dt": F.col("date_time"), "first_open": F.col("open"), "last_close": F.col("close")})
    return combined_days(dealt_by_day(timed(rows)), "ticker", "date", *apart)


def combined_days(days: DataFrame, *keys: str) -> DataFrame:
    """Summaries of the same ``keys`` as one; the boundary rule holds over all of them."""
    (first, _), (_, last) = first_last_aggs("first_dt", first="first_open", last="last_close"), first_last_aggs("last_dt", first="first_open", last="last_close")
    return (
        days.groupBy(*keys)
        .agg(first, last, F.max("high").alias("high"), F.min("low").alias("low"), F.sum("volume").alias("volume"), F.sum("bars").alias("bars"))
        .select(*keys, *unpack_first_last(), "high", "low", "volume", "bars")
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Every ticker's percent change from first open to last close on each trading date."""
    return boundary_summary(bars, keys=("ticker", "date")).withColumn(
        "profit_value", profit_value("first_open", "last_close")
    )
