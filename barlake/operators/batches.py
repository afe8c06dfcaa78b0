"""Batch folders, the processed-folder ledger, the skip calendar and batch ordering.

These tables are control data: one row per landed folder or skip date, so
their size follows the calendar, not the volume of bars.
"""

from __future__ import annotations

import datetime as dt
import heapq
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.calendar import business_day, iso_date_or_null
from barlake.functions.paths import batch_of, folder_date


def folders(landed_files: DataFrame) -> DataFrame:
    """Distinct landed folders (second path segment) with their object counts."""
    return (
        landed_files.select(batch_of("file_path").alias("batch"))
        .where(F.col("batch").isNotNull())
        .groupBy("batch")
        .agg(F.count(F.lit(1)).alias("files"))
    )


def batch_manifest(landed_files: DataFrame) -> DataFrame:
    """Landed folders with the date ending their name, a historical flag and object count."""
    return folders(landed_files).select(
        "batch",
        folder_date("batch", anchored=True).alias("batch_date"),
        F.col("batch").contains("historical").alias("is_historical"),
        "files",
    )


def empty_batches(landed_files: DataFrame, raw: DataFrame) -> DataFrame:
    """Per folder: landed rows of any file type, and whether a load of it would be rejected."""
    counts = raw.select(batch_of("file_path").alias("batch")).groupBy("batch").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return (
        folders(landed_files)
        .join(counts, "batch", "left")
        .select("batch", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
        .withColumn("is_empty", F.col("rows") == 0)
    )


def skip_set(skip_days: DataFrame) -> DataFrame:
    """Skip dates that are exact valid ``YYYY-MM-DD`` texts; others are ignored."""
    return (
        skip_days.select(iso_date_or_null("skip_date").alias("skip_date"))
        .where(F.col("skip_date").isNotNull())
        .distinct()
    )


def unprocessed_batches(landed_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Dated folders (first ``YYYY_MM_DD`` in the name) that the ledger does not list."""
    return (
        folders(landed_files)
        .select("batch", folder_date("batch", anchored=False).alias("batch_date"))
        .where(F.col("batch_date").isNotNull())
        .join(ledger.select("batch"), "batch", "left_anti")
    )


def neighbour_graph(dates: DataFrame, skip_days: DataFrame) -> DataFrame:
    """For each date ``d``, the dates it allows next: ``(d, allowed, batch_date)`` rows.

    ``allowed`` is the next or previous business day of ``d``; one that is a skip date
    moves forward to the first weekday that is not, ``batch_date``.
    """
    skips = skip_set(skip_days)
    neighbours = dates.select(
        "d", F.explode(F.array(business_day("d", True), business_day("d", False))).alias("allowed")
    ).distinct()
    # A run of k skipped weekdays spans at most k + 2 * (k // 5 + 1) days.
    k = skips.count()
    horizon = k + 2 * (k // 5 + 1) + 1
    days = neighbours.select(
        "d", "allowed", F.explode(F.sequence("allowed", F.date_add("allowed", horizon))).alias("day")
    ).where(F.weekday("day") < 5)
    open_days = days.join(F.broadcast(skips), days["day"] == skips["skip_date"], "left_anti")
    return open_days.groupBy("d", "allowed").agg(F.min("day").alias("batch_date"))


def processed_dates(ledger: DataFrame) -> DataFrame:
    return ledger.select(folder_date("batch", anchored=False).alias("d")).where(F.col("d").isNotNull())


def allowed_dates(ledger: DataFrame, skip_days: DataFrame) -> DataFrame:
    """Dates the business-day rule allows next, given the processed folders."""
    return neighbour_graph(processed_dates(ledger).distinct(), skip_days).select("batch_date").distinct()


def choose_sequence(landed_files: DataFrame, ledger: DataFrame, skip_days: DataFrame,
                    max_steps: int | None = None) -> list[tuple[int, str]]:
    """The folders the scheduler would pick, tick after tick, as ``[(seq, batch), ...]``.

    Each tick adds the chosen folder to the processed set and picks the
    earliest eligible folder again, until none is eligible. Spark works out
    the waiting folders and, set-based, the business-day neighbours of every
    processed and waiting date. The tick-by-tick choice is a priority search
    over that graph - one entry per folder, control data that grows with the
    calendar, not with bars - and runs where a scheduler runs, on the driver.
    """
    candidates = unprocessed_batches(landed_files, ledger).persist()
    done = processed_dates(ledger).distinct()
    graph = neighbour_graph(
        done.unionByName(candidates.select(F.col("batch_date").alias("d"))).distinct(), skip_days
    )
    waiting = [(r["batch_date"], r["batch"]) for r in candidates.collect()]
    edges: dict[dt.date, set[dt.date]] = {}
    for r in graph.collect():
        edges.setdefault(r["d"], set()).add(r["batch_date"])
    done_dates = [r["d"] for r in done.collect()]
    candidates.unpersist()

    by_date: dict[dt.date, list[str]] = {}
    for d, b in waiting:
        by_date.setdefault(d, []).append(b)
    heap: list[tuple[dt.date, str]] = []
    allowed: set[dt.date] = set()

    def allow(d: dt.date) -> None:
        for nd in edges.get(d, ()):
            if nd not in allowed:
                allowed.add(nd)
                for b in by_date.get(nd, ()):
                    heapq.heappush(heap, (nd, b))

    if done_dates:
        for d in done_dates:
            allow(d)
    else:
        heap = sorted(waiting)
    chosen: list[tuple[int, str]] = []
    picked: set[str] = set()
    while heap and (max_steps is None or len(chosen) < max_steps):
        d, b = heapq.heappop(heap)
        if b in picked:
            continue
        picked.add(b)
        chosen.append((len(chosen) + 1, b))
        if not done_dates and len(chosen) == 1:
            heap = []
        allow(d)
    return chosen


def eligible_batches(landed_files: DataFrame, ledger: DataFrame, skip_days: DataFrame) -> DataFrame:
    """Unprocessed dated folders the rule allows next; all of them on a cold start.

    A cold start is a ledger without a dated folder.
    """
    candidates = unprocessed_batches(landed_files, ledger)
    cold = ledger.where(folder_date("batch", anchored=False).isNotNull()).isEmpty()
    if cold:
        return candidates
    return candidates.join(allowed_dates(ledger, skip_days), "batch_date", "left_semi").select(
        "batch", "batch_date"
    )


def next_batch(landed_files: DataFrame, ledger: DataFrame, skip_days: DataFrame) -> DataFrame:
    """Zero or one row: the earliest eligible folder, ties by name."""
    return eligible_batches(landed_files, ledger, skip_days).orderBy("batch_date", "batch").limit(1)


def mark_processed(ledger: DataFrame, batch: str) -> DataFrame:
    """The ledger with ``batch`` added under the next counter value; unchanged if present."""
    new = (
        ledger.agg(F.max("run_id").alias("m"))
        .select(F.lit(batch).alias("batch"), F.coalesce(F.col("m") + 1, F.lit(1)).cast("int").alias("run_id"))
        .join(ledger.select("batch"), "batch", "left_anti")
    )
    return ledger.select("batch", "run_id").unionByName(new)


def ledger_state(ledger: DataFrame, skip_days: DataFrame) -> DataFrame:
    """One row: sorted processed folders, sorted skip dates as stored, and the ledger size."""
    u = ledger.select(F.col("batch").alias("f"), F.lit(None).cast("string").alias("s")).unionByName(
        skip_days.select(F.lit(None).cast("string").alias("f"), F.col("skip_date").alias("s"))
    )
    return u.agg(
        F.sort_array(F.collect_list("f")).alias("folders"),
        F.sort_array(F.collect_list("s")).alias("skip_dates"),
        F.count("f").alias("run_id"),
    )


_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def check_skip_dates(values: list[str]) -> None:
    """Raise unless every value is an exact, valid ``YYYY-MM-DD``."""
    bad = []
    for v in values:
        ok = isinstance(v, str) and bool(_ISO.match(v))
        if ok:
            try:
                dt.date.fromisoformat(v)
            except ValueError:
                ok = False
        if not ok:
            bad.append(v)
    if bad:
        raise ValueError(f"not YYYY-MM-DD dates: {bad}")


def add_skip_dates(skip_days: DataFrame, values: list[str]) -> DataFrame:
    """The skip calendar with ``values`` added once each; existing rows stay as they are."""
    check_skip_dates(values)
    spark = skip_days.sparkSession
    new = spark.createDataFrame([(v,) for v in values], "skip_date string").distinct()
    return skip_days.select("skip_date").unionByName(new.join(skip_days, "skip_date", "left_anti"))


def remove_skip_dates(skip_days: DataFrame, values: list[str]) -> DataFrame:
    """Every calendar value with ``removed`` true when it equals one of ``values`` exactly."""
    spark = skip_days.sparkSession
    drop = spark.createDataFrame([(v,) for v in values], "skip_date string").distinct()
    flagged = drop.select("skip_date", F.lit(True).alias("hit"))
    return skip_days.join(flagged, "skip_date", "left").select(
        "skip_date", F.coalesce("hit", F.lit(False)).alias("removed")
    )
