"""Load jobs: move landed batch folders into the bar store and keep bookkeeping current.

A load run N goes through these steps, each safe to repeat:

1. take N from the committed run log (1 + id of the latest run);
2. append the admitted bars with ``run_id = N``; a retry of N first skips
   keys its failed attempt already appended;
3. write coverage version N (a rewrite of the same version replaces it);
4. write the status row of N;
5. append the run log row - the commit; readers then use coverage N.

Admission rules:

* ``admit="rows"`` (default): distinct batch keys (ticker, date_time) that
  the store does not hold. Replays add nothing and arrival order does not
  matter.
* ``admit="range"``: the per-ticker range rule - every timed row of a
  ticker that is new or whose batch range extends its recorded range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.paths import folder_date
from barlake.operators import batches as batch_ops
from barlake.plans.bookkeeping import BATCH_ROWS_SQL
from barlake.operators import reconcile as rec
from barlake.operators import reports as report_ops
from barlake.operators.ranking import resolve_n
from barlake.schemas import LOAD_STATUS, RUN_LOG
from barlake.session import new_job_dir, prepare_session
from barlake.sources.landing import landed_rows
from barlake.sources.store import BarStore, days_by_run
from barlake.sources.tables import read_table, table_path

HISTORICAL_BATCH = "stocks_historical_to_2025_01_31"
SKIPPED = "Data already up-to date. Write skipped"

# DuckDB statements for the deterministic outputs of the load jobs.
INITIAL_LOAD_SQL = """
SELECT ticker, count(DISTINCT date) AS row_count, min(date) AS oldest_date, max(date) AS latest_date
FROM bar_rows_batch WHERE date IS NOT NULL GROUP BY ticker
"""

INCREMENTAL_LOAD_SQL = """
WITH r AS (SELECT * FROM bar_rows_batch WHERE date IS NOT NULL),
a AS (SELECT DISTINCT ticker, date FROM r
      WHERE NOT EXISTS (SELECT 1 FROM price_bars p WHERE p.ticker = r.ticker AND p.date_time = r.date)),
w AS (SELECT ticker, count(*) AS rows_written, min(date) AS first_admitted FROM a GROUP BY ticker),
t AS (SELECT DISTINCT ticker FROM r)
SELECT coalesce(t.ticker, c.ticker) AS ticker,
  CASE WHEN c.ticker IS NULL THEN 'new' WHEN t.ticker IS NULL THEN 'missing'
       WHEN coalesce(w.rows_written, 0) > 0 THEN 'update' ELSE 'current' END AS status,
  coalesce(w.rows_written, 0) AS rows_written {extra}
FROM t FULL OUTER JOIN ticker_coverage c ON t.ticker = c.ticker
LEFT JOIN w ON w.ticker = coalesce(t.ticker, c.ticker)
"""

RANGE_ADMIT_LOAD_SQL = """
WITH r AS (SELECT * FROM bar_rows_batch WHERE date IS NOT NULL),
b AS (SELECT ticker, count(*) AS n, min(date) AS lo, max(date) AS hi FROM r GROUP BY ticker),
s AS (SELECT coalesce(b.ticker, c.ticker) AS ticker,
        CASE WHEN c.ticker IS NULL THEN 'new' WHEN b.ticker IS NULL THEN 'missing'
             WHEN b.hi > c.latest_date OR b.lo < c.oldest_date THEN 'update' ELSE 'current' END AS status,
        b.n
      FROM b FULL OUTER JOIN ticker_coverage c ON b.ticker = c.ticker)
SELECT ticker, status, CASE WHEN status IN ('new', 'update') THEN n ELSE 0 END AS rows_written FROM s
"""

BULK_HISTORY_LOAD_SQL = """
SELECT ticker, count(DISTINCT date) AS row_count, min(date) AS oldest_date, max(date) AS latest_date
FROM (SELECT regexp_extract(file_path, '([^/]*)\\.csv$', 1) AS ticker, date FROM bar_rows
      WHERE file_path LIKE '%.csv' AND date IS NOT NULL
        AND TRY_STRPTIME(regexp_extract(split_part(file_path, '/', 2), '(\\d{4}_\\d{2}_\\d{2})', 1), '%Y_%m_%d')
            IS NOT NULL)
GROUP BY ticker
"""

STORE_COMPACTION_KEYS_SQL = """
SELECT DISTINCT ticker, date_time FROM price_bars WHERE date_time IS NOT NULL
"""


def with_batch_rows(template: str, batch: str) -> str:
    """A load statement with ``bar_rows_batch`` bound to the rows of folder ``batch``."""
    return template.replace("bar_rows_batch", f"({BATCH_ROWS_SQL.format(batch=batch)}) AS bar_rows_batch")


BACKFILL_OLDEST_SQL = (
    ", CASE WHEN c.oldest_date IS NULL THEN w.first_admitted WHEN w.first_admitted IS NULL"
    " THEN c.oldest_date ELSE least(c.oldest_date, w.first_admitted) END AS oldest_date"
)


class EmptyBatch(ValueError):
    """A batch without rows; nothing was loaded or logged."""

    def __init__(self, batch: str):
        super().__init__(f"batch {batch!r} has no rows; nothing was loaded")


@dataclass
class LoadResult:
    """What a load did: per-ticker outcome and a one-row status."""

    tickers: DataFrame
    status: DataFrame
    run_id: int


def status_row(spark: SparkSession, run_id: int, batch: str, mode: str, rejected: int,
                written: int, skip_writing: bool) -> DataFrame:
    row = (run_id, batch, SKIPPED if skip_writing else mode, int(rejected), int(written), bool(skip_writing))
    return spark.createDataFrame([row], LOAD_STATUS)


# A run log row keeps its ticker lists in one record; a list grows with the
# number of tickers in a batch, never with its bars.
def _sorted_list(status: DataFrame, label: str) -> F.Column:
    return F.sort_array(F.collect_list(F.when(F.col("status") == label, F.col("ticker"))))


def run_row(status: DataFrame, run_id: int, clock, skip_writing: bool) -> DataFrame:
    """The run log row of a later run: missing, new and updated tickers, sorted."""
    return status.agg(
        _sorted_list(status, "missing").alias("missing_tickers"),
        _sorted_list(status, "new").alias("new_tickers"),
        _sorted_list(status, "update").alias("tickers_to_update"),
    ).select(
        F.lit(run_id).cast("int").alias("run_id"),
        F.lit(clock).cast("timestamp").alias("run_timestamp"),
        F.lit(None).cast("array<string>").alias("entry_ticker_list"),
        "missing_tickers", "new_tickers", "tickers_to_update",
        F.lit(skip_writing).alias("skip_writing"),
    )


def _first_run_row(keys: DataFrame, clock) -> DataFrame:
    return keys.agg(F.sort_array(F.collect_set("ticker")).alias("entry_ticker_list")).select(
        F.lit(0).cast("int").alias("run_id"),
        F.lit(clock).cast("timestamp").alias("run_timestamp"),
        "entry_ticker_list",
        *[F.lit(None).cast(RUN_LOG[c].dataType).alias(c)
          for c in ("missing_tickers", "new_tickers", "tickers_to_update", "skip_writing")],
    )


def _next_run_id(store: BarStore) -> int:
    return rec.next_run_id(store.runs()).first()["run_id"]


def run_stamp(store: BarStore, clock) -> dt.datetime:
    """When a run is logged: never before the last logged run, since the newest run is found by time."""
    clock = clock or dt.datetime.now(dt.timezone.utc)
    # A time without a zone is the driver's local time, as Spark takes and gives it.
    last = store.runs().agg(F.max("run_timestamp")).first()[0]
    later = None if last is None else last + dt.timedelta(milliseconds=1)
    return clock if later is None or later.astimezone() <= clock.astimezone() else later


def _surveyed(rows: DataFrame, batch: str) -> tuple[DataFrame, int]:
    """The batch's spans by ticker and month, and how many of its rows lack a timestamp.

    One pass over three columns, kept as a small table; the batch itself is not cached.
    """
    spans = rec.batch_spans(rows).checkpoint(eager=True)
    total, rejected = spans.agg(F.sum("n"), F.sum(F.when(F.col("month").isNull(), F.col("n")))).first()
    if not total:
        raise EmptyBatch(batch)
    return spans, rejected or 0


def first_load(store: BarStore, rows: DataFrame, clock=None, batch: str = "") -> LoadResult:
    """Load into an empty store: one row per key, coverage and run 0.

    ``rows`` are landed rows in the ``landed_bars`` layout. Rows without a
    timestamp are rejected and counted. A store that has a logged run or
    attached bars, and a batch without rows, are refused before anything is written.
    """
    spark = rows.sparkSession
    if store.committed_run_id() is not None or store.base_paths:
        raise ValueError(f"the store {store.root} is not empty; load further batches with load_batch")
    _, rejected = _surveyed(rows, batch)
    clock = run_stamp(store, clock)
    keys = rec.timed_rows(rows).dropDuplicates(rec.KEY)
    store.write_bars(rec.to_store_layout(keys), run_id=0, mode="overwrite")
    stored = store.bars()
    coverage = rec.coverage_stats(stored).withColumn("last_update_date", F.lit(clock).cast("timestamp"))
    store.write_coverage(coverage, 0)
    tickers = store.coverage(0).select("ticker", "row_count", "oldest_date", "latest_date")
    written = tickers.agg(F.sum("row_count")).first()[0] or 0
    status = status_row(spark, 0, batch, "overwrite", rejected, written, written == 0)
    store.write_status(status)
    store.append_run(_first_run_row(tickers, clock))
    return LoadResult(tickers, status, 0)


def load_batch(store: BarStore, rows: DataFrame, clock=None, admit: str = "rows", batch: str = "") -> LoadResult:
    """Load landed rows of one batch into a non-empty store (steps in the module docstring).

    Returns per ticker of the batch or the coverage: ``status`` (new,
    missing, update, current), ``rows_written`` and ``oldest_date`` (the
    coverage's oldest date widened by what was written).
    """
    if admit not in ("rows", "range"):
        raise ValueError("admit must be 'rows' or 'range'")
    spark = rows.sparkSession
    spans, rejected = _surveyed(rows, batch)
    clock = run_stamp(store, clock)
    timed = rec.timed_rows(rows)
    # The next id is 1 + the latest committed run's id; the coverage read is
    # pinned to that committed version, which this run never rewrites.
    committed = store.committed_run_id()
    run_id = 0 if committed is None else committed + 1
    coverage = store.coverage(committed)
    stored = store.bars()
    own = F.col("run_id").isNotNull() & (F.col("run_id") == run_id)

    if admit == "rows":
        written = rec.admitted_rows(timed, stored.where(~own), spans).checkpoint(eager=True)
        stats = rec.admitted_stats(written)
        cov = coverage.select("ticker", "oldest_date", F.lit(True).alias("_covered"))
        present = spans.where(F.col("month").isNotNull()).select("ticker").distinct().withColumn("_in_batch", F.lit(True))
        tickers = (
            present.join(cov, "ticker", "full_outer")
            .join(stats.select("ticker", "n"), "ticker", "left")
            .withColumn("rows_written", F.coalesce("n", F.lit(0)).cast("long"))
            .withColumn(
                "status",
                F.when(F.col("_covered").isNull(), "new")
                .when(F.col("_in_batch").isNull(), "missing")
                .when(F.col("rows_written") > 0, "update")
                .otherwise("current"),
            )
        )
    else:
        classified = rec.classify_tickers(timed, coverage)
        chosen = classified.where(F.col("status").isin("new", "update")).select("ticker")
        written = timed.join(chosen, "ticker", "left_semi").checkpoint(eager=True)
        stats = rec.admitted_stats(written)
        tickers = (
            classified.join(stats.select("ticker", F.col("n").alias("w")), "ticker", "left")
            .withColumn("rows_written", F.coalesce("w", F.lit(0)).cast("long"))
            .select("ticker", "status", "rows_written", "oldest_date")
        )

    tickers = (
        tickers.select("ticker", "status", "rows_written", "oldest_date")
        .join(stats.select("ticker", "batch_first"), "ticker", "left")
        .select(
            "ticker", "status", "rows_written",
            F.least("oldest_date", "batch_first").alias("oldest_date"),
        )
    )
    total = written.count()
    skip_writing = total == 0
    mode = "append"
    if not skip_writing:
        if stored.where(~own).isEmpty():
            mode = "overwrite"
        already = stored.where(own).select(*rec.KEY)
        store.write_bars(rec.to_store_layout(written.join(already, rec.KEY, "left_anti")), run_id)
    if store.layout().has_days:
        loaded = rec.to_store_layout(written).withColumn("run_id", F.lit(run_id).cast("int"))
        store.write_days(days_by_run(loaded), store.bars_path)
    store.write_coverage(rec.merge_coverage(coverage, stats, clock), run_id)
    status = status_row(spark, run_id, batch, mode, rejected, total, skip_writing)
    store.write_status(status)
    store.append_run(run_row(tickers, run_id, clock, skip_writing))
    return LoadResult(tickers, status, run_id)


def existing_store(spark: SparkSession, tables_dir: str, store_root: str | None) -> BarStore:
    """The store at ``store_root`` as it is, or a new one over the given bars, coverage and run log.

    The bars are attached, not copied. The run log is imported last: a store without one
    is new, and an import that broke off is done again.
    """
    store = BarStore(spark, store_root or new_job_dir(spark, "store"))
    if store.committed_run_id() is None:
        runs, bars = read_table(spark, tables_dir, "load_runs"), table_path(tables_dir, "price_bars")
        latest = rec.next_run_id(runs).first()["run_id"] - 1
        if bars not in store.base_paths:
            store.attach([bars], latest)
        store.write_coverage(read_table(spark, tables_dir, "ticker_coverage"), latest)
        store.append_run(runs)
    return store


def _batch(spark, tables_dir, batch, landing_root=None):
    """Rows of one folder: of its CSV files under ``landing_root`` if given, else of ``bar_rows``."""
    raw = landed_rows(spark, landing_root, batch) if landing_root else read_table(spark, tables_dir, "bar_rows")
    return rec.batch_rows(raw, batch)


def initial_load(spark: SparkSession, tables_dir: str, batch: str = HISTORICAL_BATCH,
                 clock=None, store_root: str | None = None, landing_root: str | None = None) -> DataFrame:
    """First load of a batch folder into an empty store; returns the coverage written."""
    prepare_session(spark)
    store = BarStore(spark, store_root or new_job_dir(spark, "store"))
    return first_load(store, _batch(spark, tables_dir, batch, landing_root), clock, batch).tickers


def incremental_load(spark: SparkSession, tables_dir: str, batch: str = "stocks_2025_02_03",
                     clock=None, store_root: str | None = None, landing_root: str | None = None) -> DataFrame:
    """Load one dated folder into the existing store, adding only unseen bars."""
    prepare_session(spark)
    store = existing_store(spark, tables_dir, store_root)
    result = load_batch(store, _batch(spark, tables_dir, batch, landing_root), clock, "rows", batch)
    return result.tickers.select("ticker", "status", "rows_written")


def incremental_load_range_admit(spark: SparkSession, tables_dir: str, batch: str = "stocks_2025_02_03",
                                 clock=None, store_root: str | None = None) -> DataFrame:
    """Load one folder with the per-ticker range rule."""
    prepare_session(spark)
    store = existing_store(spark, tables_dir, store_root)
    result = load_batch(store, _batch(spark, tables_dir, batch), clock, "range", batch)
    return result.tickers.select("ticker", "status", "rows_written")


def historical_backfill_load(spark: SparkSession, tables_dir: str, batch: str = HISTORICAL_BATCH,
                             clock=None, store_root: str | None = None) -> DataFrame:
    """Load the multi-day historical folder into the existing store, extending history backwards."""
    prepare_session(spark)
    store = existing_store(spark, tables_dir, store_root)
    result = load_batch(store, _batch(spark, tables_dir, batch), clock, "rows", batch)
    return result.tickers.select("ticker", "status", "rows_written", "oldest_date")


def load_status_report(
    spark: SparkSession, tables_dir: str,
    batches: Sequence[str] = (HISTORICAL_BATCH, "stocks_2025_02_03", "stocks_2025_02_03", "stocks_2025_02_08"),
    clock=None, store_root: str | None = None,
) -> DataFrame:
    """Load folders one after another into an empty store; returns the status row of every run.

    Folders without rows are refused and get no run. A store that has runs is only read.
    """
    prepare_session(spark)
    store = BarStore(spark, store_root or new_job_dir(spark, "store"))
    if store.committed_run_id() is None:
        for batch in batches:
            load = first_load if store.committed_run_id() is None else load_batch
            try:
                load(store, _batch(spark, tables_dir, batch), clock, batch=batch)
            except EmptyBatch:
                continue
    return store.statuses()


def refresh_report(spark: SparkSession, tables_dir: str, landing_root: str, batch: str = "stocks_2025_02_03",
                   n: int | None = None, clock=None, store_root: str | None = None) -> DataFrame:
    """Load a day's landed CSV files, then rank all time frames ending on that day from the store.

    A key that the folder repeats is stored once, with the largest of each value. A folder
    without rows raises :class:`EmptyBatch` and leaves the store as it was.
    """
    prepare_session(spark)
    n = resolve_n(n)
    day = spark.range(1).select(folder_date(F.lit(batch), anchored=True)).first()[0]
    if day is None:
        raise ValueError(f"folder {batch!r} does not end in a date")
    rows = _batch(spark, tables_dir, batch, landing_root)
    if rows.isEmpty():
        raise EmptyBatch(batch)
    store = existing_store(spark, tables_dir, store_root)
    load_batch(store, rec.merge_repeats(rows), clock, batch=batch)
    return report_ops.all_frames_leaderboard(store.bars(), day, n)


def dated_landed_rows(raw: DataFrame) -> DataFrame:
    """Landed ``.csv`` rows of folders whose first ``YYYY_MM_DD`` is a real date."""
    rows = rec.landed_bars(raw)
    return rows.where(folder_date(F.col("batch"), anchored=False).isNotNull())


def bulk_history_load(spark: SparkSession, tables_dir: str, clock=None,
                      store_root: str | None = None) -> DataFrame:
    """Load every dated landed folder at once into an empty store; returns the coverage written.

    All folders are one run; the folders that gave rows are marked processed
    in date order once the run is committed.
    """
    prepare_session(spark)
    store = BarStore(spark, store_root or new_job_dir(spark, "store"))
    rows = dated_landed_rows(read_table(spark, tables_dir, "bar_rows"))
    result = first_load(store, rows, clock, "all dated folders")
    loaded = (
        rec.timed_rows(rows).select("batch").distinct()
        .select("batch", folder_date("batch", anchored=False).alias("d"))
    )
    # The ledger is control data: one row per folder, so a global order is cheap.
    order = Window.orderBy("d", "batch")
    store.write_ledger(loaded.select("batch", F.row_number().over(order).cast("int").alias("run_id")))
    return result.tickers


def store_compaction(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Rewrite the store with one row per (ticker, date_time), sorted, few files per month.

    The rewrite goes to a new folder; the store switches to it only once it
    is complete, so readers never see a partial store. Rows without a
    timestamp are dropped and calendar parts are recomputed in UTC.
    """
    prepare_session(spark)
    store = existing_store(spark, tables_dir, store_root)
    compacted = compact_bars(store.bars())
    new_dir = store.new_folder("bars")
    store.write_bars(compacted, run_id=None, mode="errorifexists", bars_dir=new_dir)
    if store.layout().has_days:
        store.write_days(days_by_run(compacted), new_dir)
    store.switch_bars(new_dir)
    return store.bars().select(*rec.BAR_COLUMNS)


def compact_bars(bars: DataFrame) -> DataFrame:
    """One row per (ticker, date_time) with a timestamp; one stored copy's values survive."""
    values = ["open", "high", "low", "close", "volume"]
    one = (
        bars.where(F.col("date_time").isNotNull())
        .groupBy(*rec.KEY)
        .agg(*[F.first(c).alias(c) for c in values],
             # The load that first brought the bar; none if a copy was there before all loads.
             F.when(F.count("run_id") == F.count(F.lit(1)), F.min("run_id")).alias("run_id"))
    )
    return rec.to_store_layout(one, "run_id")


def load_sequence(store: BarStore, raw: DataFrame, sequence: list[tuple[int, str]], clock=None) -> DataFrame:
    """Load folders in the given order as one set-based job, with the result of loading them one by one.

    Each key (ticker, date_time) is credited to the first folder in the
    sequence that carries it and the store lacks, exactly as successive
    incremental loads would admit it. Every folder gets its own run id and
    run log row; coverage is merged once and the ledger gains the folders in
    order after the bars are written. Returns ``seq, batch, rows_written``.
    """
    spark = raw.sparkSession
    clock = run_stamp(store, clock)
    order = spark.createDataFrame(sequence, "seq int, batch string")
    if not sequence:
        return order.withColumn("rows_written", F.lit(0).cast("long"))
    base = _next_run_id(store)
    coverage = store.coverage(store.committed_run_id()).checkpoint(eager=True)
    rows = rec.landed_bars(raw).where(F.size(F.split("file_path", "/")) == 3)
    timed = rec.timed_rows(rows).join(F.broadcast(order), "batch")
    firsts = rec.first_carried(timed, "seq")
    # Bars of runs that are not logged are from an attempt that broke off; a retry counts them as its own.
    stored = store.bars()
    unlogged = F.coalesce(F.col("run_id") >= base, F.lit(False))
    written = rec.admitted_rows(firsts, stored.where(~unlogged), rec.batch_spans(timed)).checkpoint(eager=True)
    missing = written.join(stored.where(unlogged).select(*rec.KEY), rec.KEY, "left_anti")

    per_seq = written.groupBy("seq").agg(F.count(F.lit(1)).alias("rows_written"))
    result = (
        order.join(per_seq, "seq", "left")
        .select("seq", "batch", F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"))
        .checkpoint(eager=True)
    )

    was_empty = stored.where(~unlogged).isEmpty()
    first_writer = result.where("rows_written > 0").agg(F.min("seq")).first()[0] if was_empty else None
    rejected = (
        rows.where(F.col("date_time").isNull()).groupBy("batch").agg(F.count(F.lit(1)).alias("rejected_rows"))
    )
    statuses = result.join(rejected, "batch", "left").select(
        (F.col("seq") + F.lit(base - 1)).cast("int").alias("run_id"),
        "batch",
        F.when(F.col("rows_written") == 0, SKIPPED)
        .when(F.col("seq") == F.lit(first_writer), "overwrite").otherwise("append").alias("mode"),
        F.coalesce("rejected_rows", F.lit(0)).cast("long").alias("rejected_rows"),
        "rows_written",
        (F.col("rows_written") == 0).alias("skip_writing"),
    )

    # Per folder and ticker: present in the folder, rows written, known before.
    present = timed.select("seq", "ticker").distinct()
    wrote = written.groupBy("seq", "ticker").agg(F.count(F.lit(1)).alias("w"))
    first_written = wrote.groupBy("ticker").agg(F.min("seq").alias("first_seq"))
    covered = coverage.select("ticker", F.lit(0).alias("first_seq"))
    known_from = covered.unionByName(first_written.select("ticker", (F.col("first_seq") + 1).alias("first_seq")))
    known_from = known_from.groupBy("ticker").agg(F.min("first_seq").alias("known_from"))
    last = len(sequence)
    known = known_from.where(F.col("known_from") <= last).select(
        "ticker", F.explode(F.sequence(F.greatest(F.col("known_from"), F.lit(1)), F.lit(last))).alias("seq")
    )
    events = (
        present.withColumn("_p", F.lit(True))
        .join(known.withColumn("_k", F.lit(True)), ["seq", "ticker"], "full_outer")
        .join(wrote, ["seq", "ticker"], "left")
        .withColumn(
            "status",
            F.when(F.col("_k").isNull(), "new")
            .when(F.col("_p").isNull(), "missing")
            .when(F.coalesce("w", F.lit(0)) > 0, "update")
            .otherwise("current"),
        )
    )
    runs = events.groupBy("seq").agg(
        _sorted_list(events, "missing").alias("missing_tickers"),
        _sorted_list(events, "new").alias("new_tickers"),
        _sorted_list(events, "update").alias("tickers_to_update"),
    )
    run_rows = result.join(runs, "seq", "left").select(
        (F.col("seq") + F.lit(base - 1)).cast("int").alias("run_id"),
        (F.lit(clock).cast("timestamp") + F.make_dt_interval(secs=F.col("seq").cast("decimal(18,6)"))).alias(
            "run_timestamp"),
        F.lit(None).cast("array<string>").alias("entry_ticker_list"),
        F.coalesce("missing_tickers", F.array().cast("array<string>")).alias("missing_tickers"),
        F.coalesce("new_tickers", F.array().cast("array<string>")).alias("new_tickers"),
        F.coalesce("tickers_to_update", F.array().cast("array<string>")).alias("tickers_to_update"),
        (F.col("rows_written") == 0).alias("skip_writing"),
    )

    by_run = missing.withColumn("run_id", (F.col("seq") + F.lit(base - 1)).cast("int"))
    store.write_bars(rec.to_store_layout(by_run, "run_id"), None)
    store.write_coverage(rec.merge_coverage(coverage, rec.admitted_stats(written), clock), base + last - 1)
    store.write_status(statuses)
    store.append_run(run_rows)
    ledger = store.ledger()
    top = ledger.agg(F.max("run_id")).first()[0] or 0
    added = order.select("batch", (F.col("seq") + F.lit(top)).cast("int").alias("run_id")).join(
        ledger.select("batch"), "batch", "left_anti")
    store.write_ledger(ledger.unionByName(added))
    return result


def scheduled_load_cycle(spark: SparkSession, tables_dir: str, clock=None,
                         store_root: str | None = None) -> DataFrame:
    """Choose and load the next eligible folder until none is eligible, as the scheduler would.

    Returns one row per load: ``seq``, ``batch`` and the keys it admitted.
    """
    prepare_session(spark)
    store = existing_store(spark, tables_dir, store_root)
    store.import_control(read_table(spark, tables_dir, "processed_batches"), read_table(spark, tables_dir, "skip_days"))
    sequence = batch_ops.choose_sequence(
        read_table(spark, tables_dir, "landed_files"), store.ledger(), store.skip_dates()
    )
    return load_sequence(store, read_table(spark, tables_dir, "bar_rows"), sequence, clock)
