"""Keep a bar store right over time: merge corrections, undo loads, read past states, keep daily summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.paths import batch_of
from barlake.operators import reconcile as rec
from barlake.operators.bars import combined_days
from barlake.operators.deliveries import VALUES, landed_months, latest_deliveries, restated_bars, without_keys
from barlake.operators.reports import leaderboard_of_days
from barlake.plans import loads
from barlake.schemas import BARS, DAYS
from barlake.session import new_job_dir, prepare_session
from barlake.sources.store import BarStore, Part, days_by_run, month_code
from barlake.sources.tables import read_table

DAILY_FOLDERS = ("stocks_2025_02_03", "stocks_2025_02_04", "stocks_2025_02_05")

LATEST_DELIVERY_MERGE_SQL = r"""
WITH f AS (SELECT file_path, max(modified_at) AS modified_at FROM landed_files GROUP BY file_path),
r AS (SELECT regexp_extract(b.file_path, '([^/]*)\.csv$', 1) AS ticker, b.date AS date_time, b.file_path, b.open, b.high,
        b.low, b.close, b.volume, dense_rank() OVER (ORDER BY f.modified_at NULLS FIRST, b.file_path) AS n
      FROM bar_rows b LEFT JOIN f ON f.file_path = b.file_path WHERE b.file_path LIKE '%.csv' AND b.date IS NOT NULL),
p AS (SELECT * FROM price_bars SEMI JOIN r USING (ticker, date_time)),
s AS (SELECT ticker, date_time, file_path, open, high, low, close, volume, n FROM r
      UNION ALL SELECT ticker, date_time, NULL, open, high, low, close, volume, 0 FROM p),
v AS (SELECT ticker, date_time, arg_max(file_path, n) AS file_path,
        max({'n': n, 'v': open}) FILTER (open IS NOT NULL).v AS open, max({'n': n, 'v': high}) FILTER (high IS NOT NULL).v AS high,
        max({'n': n, 'v': low}) FILTER (low IS NOT NULL).v AS low, max({'n': n, 'v': close}) FILTER (close IS NOT NULL).v AS close,
        max({'n': n, 'v': volume}) FILTER (volume IS NOT NULL).v AS volume
      FROM s GROUP BY ticker, date_time),
d AS (SELECT v.ticker, v.date_time, count(p.ticker) AS copies, bool_or(
        v.open IS DISTINCT FROM p.open OR v.high IS DISTINCT FROM p.high OR v.low IS DISTINCT FROM p.low
        OR v.close IS DISTINCT FROM p.close OR v.volume IS DISTINCT FROM p.volume) AS differs
      FROM v LEFT JOIN p ON p.ticker = v.ticker AND p.date_time = v.date_time GROUP BY v.ticker, v.date_time)
SELECT v.ticker, v.date_time, CASE WHEN copies = 0 THEN 'added' ELSE 'restated' END AS change,
  open, high, low, close, volume, file_path
FROM v JOIN d ON d.ticker = v.ticker AND d.date_time = v.date_time WHERE copies = 0 OR differs
"""


def merge_deliveries(store: BarStore, raw: DataFrame, files: DataFrame, clock=None) -> DataFrame:
    """Give every landed bar its latest delivered values in the store; returns the bars that changed.

    The months with changes are written anew and then put in place together with the run log
    row, so a merge that breaks off changes nothing. Without changes no run is logged.
    """
    stored = store.bars_as_of()
    changes = restated_bars(latest_deliveries(raw, files), stored, landed_months(raw)).checkpoint(eager=True)
    codes = F.array_union(F.array((F.year("date_time") * 100 + F.month("date_time"))), F.coalesce("months", F.array().cast("array<int>")))
    # One row per calendar month at most.
    months = {r[0] for r in changes.select(F.explode(codes)).distinct().collect()}
    if months:
        clock = loads.run_stamp(store, clock)
        committed = store.committed_run_id()
        run_id = 0 if committed is None else committed + 1
        coverage = store.coverage(committed)
        rest = without_keys(stored.where(month_code().isin(*months)), changes.where(F.col("copies") > 0).select(*rec.KEY))
        changed = rec.to_store_layout(changes).withColumn("run_id", F.lit(run_id).cast("int"))
        # Several stored copies of a restated bar become one.
        stats = changes.groupBy("ticker").agg(
            F.sum(1 - F.col("copies")).alias("n"), F.min("date_time").alias("batch_first"), F.max("date_time").alias("batch_last"))
        store.write_coverage(rec.merge_coverage(coverage, stats, clock), run_id)
        store.write_status(loads.status_row(stored.sparkSession, run_id, "latest deliveries", "merge", 0, changes.count(), False))
        tickers = stats.join(coverage.select("ticker", F.lit(True).alias("known")), "ticker", "left").select(
            "ticker", F.when(F.col("known"), "update").otherwise("new").alias("status"))
        store.replace_months(rest.unionByName(changed), months, loads.run_row(tickers, run_id, clock, False), run_id)
    return changes.select(*rec.KEY, "change", *VALUES, "file_path")


def latest_delivery_merge(spark: SparkSession, tables_dir: str, clock=None, store_root: str | None = None) -> DataFrame:
    """Merge everything that landed into the store, unseen bars and corrected ones; returns these bars."""
    prepare_session(spark)
    store = loads.existing_store(spark, tables_dir, store_root)
    return merge_deliveries(store, read_table(spark, tables_dir, "bar_rows"), read_table(spark, tables_dir, "landed_files"), clock)


def load_folders(store: BarStore, raw: DataFrame, folders: Sequence[str], clock=None, merge: bool = False) -> list[tuple[int | None, str]]:
    """Load folders one after another; returns each one's run id, None if it had no rows and got no run.

    The rows of these folders are picked out of all landed ones once, for every load.
    """
    runs: list[tuple[int | None, str]] = []
    asked = raw.where(batch_of("file_path").isin(*folders)).checkpoint(eager=True)
    for folder in folders:
        rows = rec.batch_rows(asked, folder)
        try:
            result = loads.load_batch(store, rec.merge_repeats(rows) if merge else rows, clock, batch=folder)
            runs.append((result.run_id, folder))
        except loads.EmptyBatch:
            runs.append((None, folder))
    return runs


def _per_ticker(store: BarStore, run_id: int | None) -> DataFrame:
    """Stored rows, last bar and coverage of each ticker after a run."""
    bars = store.bars_as_of(run_id).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.max("date_time").alias("last_dt"))
    found = bars.join(store.coverage(run_id).drop("last_update_date"), "ticker", "full_outer")
    return found.withColumn("stored_rows", F.coalesce("stored_rows", F.lit(0)).cast("long"))


def store_rollback(spark: SparkSession, tables_dir: str, folders: Sequence[str] = DAILY_FOLDERS,
                   last_kept: str = "stocks_2025_02_03", clock=None, store_root: str | None = None) -> DataFrame:
    """Load folders, then undo all loads after that of ``last_kept``; returns what each ticker lost and has left.

    A folder without rows gets no run; if it is the last kept, the load before it is.
    """
    prepare_session(spark)
    if last_kept not in folders:
        raise ValueError(f"{last_kept!r} is not among the folders")
    store = loads.existing_store(spark, tables_dir, store_root)
    kept_run = store.committed_run_id()
    runs = load_folders(store, read_table(spark, tables_dir, "bar_rows"), folders, clock)
    last = max(i for i, folder in enumerate(folders) if folder == last_kept)
    kept_run = next((run for run, _ in reversed(runs[: last + 1]) if run is not None), kept_run)
    before = _per_ticker(store, None).select("ticker", F.col("stored_rows").alias("before")).checkpoint(eager=True)
    store.undo_runs_after(kept_run)
    return before.join(_per_ticker(store, None), "ticker", "full_outer").select(
        "ticker",
        (F.coalesce("before", F.lit(0)) - F.coalesce("stored_rows", F.lit(0))).cast("long").alias("rows_removed"),
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
        "row_count", "oldest_date", "latest_date",
    )


def store_time_travel(
    spark: SparkSession, tables_dir: str,
    folders: Sequence[str] = (*DAILY_FOLDERS, "stocks_2025_02_04", "stocks_2025_02_06"),
    states: int = 3, clock=None, store_root: str | None = None,
) -> DataFrame:
    """Load folders and keep the states after the latest ``states`` loads; returns each ticker in each of them."""
    prepare_session(spark)
    if states < 1:
        raise ValueError("at least one state must be kept")
    store = loads.existing_store(spark, tables_dir, store_root)
    runs = [r for r in load_folders(store, read_table(spark, tables_dir, "bar_rows"), folders, clock) if r[0] is not None]
    runs = runs[-states:]
    found = spark.createDataFrame([], "run_id int, batch string, ticker string, stored_rows long, last_dt timestamp, row_count long")
    if runs:
        store.keep_states(len(runs))
    for run_id, folder in runs:
        state = _per_ticker(store, run_id).select(
            F.lit(run_id).cast("int").alias("run_id"), F.lit(folder).alias("batch"), "ticker", "stored_rows", "last_dt", "row_count")
        found = found.unionByName(state)
    return found


def start_days(store: BarStore) -> None:
    """Write the daily summaries of all stored bars; from then on every load keeps them up to date."""
    layout = store.layout()
    if not layout.has_days:
        for part in layout.parts():
            store.write_days(days_by_run(store.part_bars(Part(part.path))), part.path)
        store.switch(layout.with_days())


def days_as_of(store: BarStore, run_id: int | None = None) -> DataFrame:
    """One row per ticker and date of the bars as of a run, by default the latest."""
    return combined_days(store.day_parts(run_id), "ticker", "date").select(*DAYS.fieldNames())


def daily_summary_refresh(spark: SparkSession, tables_dir: str, folders: Sequence[str] = DAILY_FOLDERS,
                          clock=None, store_root: str | None = None) -> DataFrame:
    """Load folders into a store that keeps daily summaries, and return these."""
    prepare_session(spark)
    store = loads.existing_store(spark, tables_dir, store_root)
    start_days(store)
    load_folders(store, read_table(spark, tables_dir, "bar_rows"), folders, clock, merge=True)
    return days_as_of(store)


def leaderboard_from_days(store: BarStore, target_date, n: int | None = None) -> DataFrame:
    """Top tickers of all six time frames, read from the daily summaries and not from the bars."""
    return leaderboard_of_days(days_as_of(store), target_date, n)


def store_by_ticker(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Write all bars to a store split by ticker, year and month, replacing what it held; returns its bars."""
    prepare_session(spark)
    store = BarStore(spark, store_root or new_job_dir(spark, "by-ticker"), by_ticker=True)
    store.replace_bars(read_table(spark, tables_dir, "price_bars"))
    return store.bars().select(*BARS.fieldNames())
