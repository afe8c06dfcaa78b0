"""Bookkeeping: batch rows against the store, coverage and the run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import calendar_parts
from barlake.functions.paths import batch_of, folder_date, is_csv, ticker_of
from barlake.operators.bars import in_months
from barlake.schemas import BAR_COLUMNS

KEY = ["ticker", "date_time"]


def landed_bars(raw: DataFrame) -> DataFrame:
    """Landed rows of ``.csv`` files as store rows: ticker from the file name, calendar parts of ``date``.

    Rows are kept as they are, repeats and NULL timestamps included; the
    calendar parts are NULL when the timestamp is.
    """
    parts = calendar_parts("date")
    return raw.select(
        "file_path",
        batch_of("file_path").alias("batch"),
        ticker_of("file_path").alias("ticker"),
        F.col("date").alias("date_time"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["date"].alias("date"),
        parts["time"].alias("time"),
        "open", "high", "low", "close", "volume",
    ).where(is_csv("file_path"))


def batch_rows(raw: DataFrame, batch: str) -> DataFrame:
    """Rows of files named ``<bucket>/<batch>/<name>.csv``, folder compared exactly."""
    depth_ok = F.size(F.split("file_path", "/")) == 3
    return landed_bars(raw.where(depth_ok & (batch_of("file_path") == F.lit(batch))))


def timed_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("date_time").isNotNull())


def batch_bounds(rows: DataFrame) -> DataFrame:
    """Per ticker: rows, first and last timestamp of timed batch rows."""
    return timed_rows(rows).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("date_time").alias("batch_first"),
        F.max("date_time").alias("batch_last"),
    )


def coverage_stats(bars: DataFrame) -> DataFrame:
    """Per ticker: all rows (repeats, NULL timestamps included) and the timed range."""
    return bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("date_time").alias("oldest_date"),
        F.max("date_time").alias("latest_date"),
    )


def classify_tickers(rows: DataFrame, coverage: DataFrame) -> DataFrame:
    """Label each ticker of the batch or the coverage new, missing, update or current.

    update: the batch range extends the recorded range at either end.
    """
    b = batch_bounds(rows)
    c = coverage.select("ticker", "oldest_date", "latest_date", F.lit(True).alias("_covered"))
    j = b.join(c, "ticker", "full_outer")
    status = (
        F.when(F.col("_covered").isNull(), "new")
        .when(F.col("batch_first").isNull(), "missing")
        .when((F.col("batch_last") > F.col("latest_date")) | (F.col("batch_first") < F.col("oldest_date")), "update")
        .otherwise("current")
    )
    return j.select("ticker", status.alias("status"), "batch_first", "batch_last", "n",
                    "oldest_date", "latest_date")


def batch_spans(rows: DataFrame) -> DataFrame:
    """Per ticker and month of a batch: rows ``n``, first and last timestamp; month is NULL for rows without one."""
    return rows.groupBy("ticker", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.min("date_time").alias("first_dt"), F.max("date_time").alias("last_dt")
    )


def store_keys_near(store_bars: DataFrame, rows: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """Store keys in the months a batch touches, so that a store partitioned by month is pruned.

    One old bar in a daily batch adds its own month, not all months since. ``spans`` saves
    a pass over the rows if the caller has their ``batch_spans`` already.
    """
    # One row per calendar month at most.
    months = (
        (spans or batch_spans(rows)).where(F.col("month").isNotNull()).groupBy("year", "month")
        .agg(F.to_date(F.min("first_dt")), F.to_date(F.max("last_dt"))).collect()
    )
    keys = store_bars.where(F.col("date_time").isNotNull())
    if not months:
        return keys.select(*KEY).limit(0)
    lo, hi = min(m[2] for m in months), max(m[3] for m in months)
    cond = F.col("date_time") >= F.lit(lo).cast("timestamp")
    cond = cond & (F.col("date_time") < F.date_add(F.lit(hi), 1).cast("timestamp"))
    if "year" in store_bars.columns and "month" in store_bars.columns:
        cond = cond & in_months({(m["year"], m["month"]) for m in months})
    return keys.where(cond).select(*KEY)


def merge_repeats(rows: DataFrame) -> DataFrame:
    """Landed rows with one row per key, holding the largest of each value; rows without a timestamp stay."""
    values = ["open", "high", "low", "close", "volume"]
    same = [c for c in rows.columns if c not in ("file_path", *values)]
    merged = timed_rows(rows).groupBy(*same).agg(F.max("file_path").alias("file_path"), *[F.max(c).alias(c) for c in values])
    return merged.unionByName(rows.where(F.col("date_time").isNull()))


def first_carried(rows: DataFrame, order: str) -> DataFrame:
    """One row per key, of those with the smallest ``order``; the only shuffle is by key."""
    by_key = Window.partitionBy(*KEY).orderBy(order)
    return rows.withColumn("_nth", F.row_number().over(by_key)).where(F.col("_nth") == 1).drop("_nth")


def admitted_rows(rows: DataFrame, store_bars: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """Distinct timed batch keys the store does not hold; one batch row's values per key."""
    fresh = timed_rows(rows).dropDuplicates(KEY)
    return fresh.join(store_keys_near(store_bars, rows, spans), KEY, "left_anti")


def admitted_stats(admitted: DataFrame) -> DataFrame:
    return admitted.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("date_time").alias("batch_first"),
        F.max("date_time").alias("batch_last"),
    )


def merge_coverage(coverage: DataFrame, stats: DataFrame, clock) -> DataFrame:
    """Upsert coverage with per-ticker batch stats (``n``, ``batch_first``, ``batch_last``).

    Counts add, ranges widen, unseen tickers are inserted; tickers in the
    batch get ``last_update_date = clock``, the others keep their row.
    """
    s = stats.select("ticker", "n", "batch_first", "batch_last", F.lit(True).alias("_in_batch"))
    j = coverage.join(s, "ticker", "full_outer")
    in_batch = F.col("_in_batch").isNotNull()
    return j.select(
        "ticker",
        (F.coalesce("row_count", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("long").alias("row_count"),
        F.least("oldest_date", "batch_first").alias("oldest_date"),
        F.greatest("latest_date", "batch_last").alias("latest_date"),
        F.when(in_batch, F.lit(clock).cast("timestamp")).otherwise(F.col("last_update_date")).alias("last_update_date"),
    )


def next_run_id(runs: DataFrame) -> DataFrame:
    """One row: 1 + run id of the latest logged run (largest id on a tied timestamp); 0 if empty."""
    latest = F.max(F.struct(F.col("run_timestamp"), F.col("run_id")))
    return runs.agg(latest.alias("_l")).select(
        F.coalesce(F.col("_l.run_id") + 1, F.lit(0)).cast("int").alias("run_id")
    )


def run_log_events(runs: DataFrame) -> DataFrame:
    """One row per ticker listed in each run log row, labelled entry, missing, new or update."""
    def tag(col: str, event: str) -> Column:
        return F.transform(
            F.coalesce(F.col(col), F.array().cast("array<string>")),
            lambda t: F.struct(F.lit(event).alias("event"), t.alias("ticker")),
        )

    events = F.concat(
        tag("entry_ticker_list", "entry"), tag("missing_tickers", "missing"),
        tag("new_tickers", "new"), tag("tickers_to_update", "update"),
    )
    return runs.select("run_id", "run_timestamp", F.explode(events).alias("e")).select(
        "run_id", "run_timestamp", "e.event", "e.ticker"
    )


def coverage_drift(coverage: DataFrame, bars: DataFrame) -> DataFrame:
    """Recorded coverage next to a recount of the store, per ticker, with a drift flag."""
    actual = coverage_stats(bars).select(
        "ticker", F.col("row_count").alias("actual_rows"),
        F.col("oldest_date").alias("actual_oldest"), F.col("latest_date").alias("actual_latest"),
    )
    rec = coverage.select(
        "ticker", F.col("row_count").alias("recorded_rows"),
        F.col("oldest_date").alias("recorded_oldest"), F.col("latest_date").alias("recorded_latest"),
    )
    j = rec.join(actual, "ticker", "full_outer").withColumn(
        "actual_rows", F.coalesce("actual_rows", F.lit(0)).cast("long")
    )
    same = (
        (F.col("recorded_rows") == F.col("actual_rows"))
        & (F.col("recorded_oldest") == F.col("actual_oldest"))
        & (F.col("recorded_latest") == F.col("actual_latest"))
    )
    return j.select(
        "ticker", "recorded_rows", "actual_rows", "recorded_oldest", "actual_oldest",
        "recorded_latest", "actual_latest", (~F.coalesce(same, F.lit(False))).alias("drift"),
    )


def batch_scope(bars: DataFrame, batch: str) -> DataFrame:
    """Stored rows a post-load recount covers for folder ``batch``.

    A historical folder scopes all rows up to its date, a daily folder the
    rows on its date (the date ends the folder name).
    """
    d = folder_date(F.lit(batch), anchored=True)
    if "historical" in batch:
        return bars.where(F.col("date") <= d)
    return bars.where(F.col("date") == d)


def duplicate_bars(bars: DataFrame) -> DataFrame:
    """Keys (ticker, date_time) stored more than once, with copies and distinct versions.

    Two aggregation steps, both combining map-side: identical rows collapse
    first, so a hot key of exact repeats shuffles little.
    """
    values = ["open", "high", "low", "close", "volume"]
    per_version = (
        bars.where(F.col("date_time").isNotNull())
        .groupBy(*KEY, *values)
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return (
        per_version.groupBy(*KEY)
        .agg(F.sum("c").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def to_store_layout(rows: DataFrame, *extra: str) -> DataFrame:
    """Rows in the stored column order with calendar parts recomputed from ``date_time``."""
    parts = calendar_parts("date_time")
    return rows.select(
        "ticker", "date_time",
        parts["year"].alias("year"), parts["month"].alias("month"),
        parts["date"].alias("date"), parts["time"].alias("time"),
        "open", "high", "low", "close", "volume", *extra,
    ).select(*BAR_COLUMNS, *extra)
