"""Top-N return reports over one window or over many windows in one job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import HISTORY_START, TIME_FRAMES
from barlake.functions.returns import profit_label, profit_value
from barlake.operators.bars import boundary_summary, date_window, in_months, timed
from barlake.operators.ranking import rank_within, resolve_n, top_n
from barlake.schemas import REPORT_COLUMNS


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + months, 12)
    m += 1
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return dt.date(y, m, min(d.day, (nxt - dt.timedelta(days=1)).day))


def frame_start(target, time_frame: str, history_start=HISTORY_START) -> dt.date:
    """Start date of a report window ending on ``target`` (same rules as the Column form)."""
    t = _as_date(target)
    if time_frame == "SingleDay":
        return t
    if time_frame == "PastWeek":
        return t - dt.timedelta(days=7)
    if time_frame == "PastMonth":
        return _add_months(t, -1)
    if time_frame == "YearToDate":
        return dt.date(t.year, 1, 1)
    if time_frame == "PastYear":
        return _add_months(t, -12)
    if time_frame == "HistoricalToDate":
        return _as_date(history_start)
    raise ValueError(f"unknown time frame {time_frame!r}; expected one of {', '.join(TIME_FRAMES)}")


def labelled(summary: DataFrame) -> DataFrame:
    """Adds ``profit_value`` and its ``profit_pct`` label to a boundary summary."""
    return summary.withColumn("profit_value", profit_value("first_open", "last_close")).withColumn(
        "profit_pct", profit_label("profit_value")
    )


def top_movers(
    bars: DataFrame,
    target_date,
    time_frame: str = "SingleDay",
    target_time: str | None = None,
    num_of_stocks: int | None = None,
    history_start=HISTORY_START,
    boundary_months: bool = False,
    full_window: bool = False,
    validate: bool = True,
) -> DataFrame:
    """The N tickers with the highest percent change over a time frame ending on ``target_date``.

    Window: bars dated from the frame's start to ``target_date`` inclusive; with
    ``target_time`` (UTC ``HH:MM:SS``) it ends at that time of day, a bar at the
    cutoff included. ``boundary_months`` scans only the boundary years and
    months of the window; ``full_window`` keeps only tickers whose first bar
    falls on the window's first trading date. ``validate`` raises for a target
    before history or an empty window.
    """
    n = resolve_n(num_of_stocks)
    t = _as_date(target_date)
    if t < _as_date(history_start):
        raise ValueError(f"target date {t} is before the start of history {history_start}")
    start = frame_start(t, time_frame, history_start)
    window = date_window(bars, start, t)
    if target_time is not None:
        cutoff = dt.datetime.combine(t, dt.time.fromisoformat(target_time))
        window = window.where(F.col("date_time") <= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp"))
    if boundary_months:
        window = window.where(
            F.col("year").isin(start.year, t.year) & F.col("month").isin(start.month, t.month)
        )
    if validate and window.isEmpty():
        raise ValueError(f"no bars between {start} and {t}")
    summary = boundary_summary(window)
    if full_window:
        first_day = window.agg(F.min("date").alias("window_first_date"))
        summary = summary.join(
            F.broadcast(first_day), F.to_date("first_dt") == F.col("window_first_date"), "left_semi"
        )
    return top_n(labelled(summary), n).select(*REPORT_COLUMNS)


#: Rows of one window and ticker that a task makes at most, unless one ticker alone has more.
ROWS_PER_TASK = 200_000


def window_summaries(bars: DataFrame, windows: DataFrame) -> DataFrame:
    """Boundary summaries of many windows in one job.

    ``windows`` has ``window_id``, ``start_date``, ``end_date`` and optional
    ``cutoff_ts``: a window covers bars dated ``start_date`` to ``end_date``,
    and with a cutoff only bars at or before it on ``end_date``.

    A window's first bar per ticker is the first bar of the ticker's first
    trading day on or after the start, and its last bar the last bar of the
    last trading day on or before the end - two as-of lookups into a daily
    summary (one row per ticker and trading day). Each daily row answers the
    lookups for the dates in the gap to the ticker's previous (or next)
    trading day; expanding those gaps costs at most one row per ticker and
    calendar day, and equi-joins on the window starts and ends then cost one
    row per window and ticker, independent of the window lengths. The cutoff
    day of a window is summarised from the minute bars of those dates only.
    The tickers are dealt over as many tasks as those rows need, since the
    daily summary is far smaller than what it gives.
    Returns ``window_id, ticker, first_dt, last_dt, first_open, last_close``.
    """
    if "cutoff_ts" not in windows.columns:
        windows = windows.withColumn("cutoff_ts", F.lit(None).cast("timestamp"))
    windows = windows.withColumn(
        "full_end", F.when(F.col("cutoff_ts").isNull(), F.col("end_date")).otherwise(F.date_sub("end_date", 1))
    )
    span = windows.agg(
        F.min("start_date").alias("lo"), F.max("end_date").alias("hi"), F.count(F.lit(1)).alias("windows")
    ).first()
    empty = bars.sparkSession.createDataFrame(
        [], "window_id string, ticker string, first_dt timestamp, last_dt timestamp, "
            "first_open double, last_close double")
    if span is None or span["lo"] is None:
        return empty
    lo, hi = span["lo"], span["hi"]
    cut_dates = [r[0] for r in windows.where(F.col("cutoff_ts").isNotNull())
                 .select("end_date").distinct().collect()]

    # The daily summary (one row per ticker and trading day) is the only pass
    # over the bars; it is checkpointed so the lookups below reuse it.
    summary = boundary_summary(date_window(bars, lo, hi), keys=("ticker", "date")).checkpoint(eager=True)
    # No trading day lies outside the stored dates, so a start before them or
    # an end after them looks up the same day as the nearest stored date;
    # clamping bounds the expansion by the data's own span, not the request's.
    data_lo, data_hi, tickers = summary.agg(F.min("date"), F.max("date"), F.count_distinct("ticker")).first()
    if data_lo is None:
        return empty
    lo, hi = max(lo, data_lo), min(hi, data_hi)
    full = (
        windows.withColumn("start_date", F.greatest(F.col("start_date"), F.lit(lo)))
        .withColumn("full_end", F.least(F.col("full_end"), F.lit(hi)))
        .where(F.col("full_end") >= F.col("start_date"))
    )
    tasks = span["windows"] * tickers // ROWS_PER_TASK + 1
    by_day = Window.partitionBy("ticker").orderBy("date")
    daily = summary.repartition(tasks, "ticker").withColumn("prev_day", F.lag("date").over(by_day)).withColumn(
        "next_day", F.lead("date").over(by_day)
    )
    # One expansion serves both lookups: role "f" rows answer "first trading
    # day on or after the probe", role "b" rows "last trading day on or
    # before the probe". Windows that differ only in their cutoff share their
    # whole days, so the probes are bounded by the calendar and broadcast.
    f_lo = F.greatest(F.coalesce(F.date_add("prev_day", 1), F.lit(lo)), F.lit(lo))
    b_hi = F.least(F.coalesce(F.date_sub("next_day", 1), F.lit(hi)), F.lit(hi))
    no_dates = F.array().cast("array<date>")

    def tagged(role: str, first, last):
        days = F.when(first <= last, F.sequence(first, last)).otherwise(no_dates)
        return F.transform(days, lambda p: F.struct(F.lit(role).alias("role"), p.alias("probe")))

    expanded = daily.select(
        "ticker", "date", "first_dt", "first_open", "last_dt", "last_close",
        F.explode(F.concat(tagged("f", f_lo, F.col("date")), tagged("b", F.col("date"), b_hi))).alias("e"),
    ).select("*", "e.role", "e.probe").drop("e")
    days = ["start_date", "full_end"]
    spans = full.select(*days).distinct()
    probes = spans.select(*days, F.lit("f").alias("role"), F.col("start_date").alias("probe")).unionByName(
        spans.select(*days, F.lit("b").alias("role"), F.col("full_end").alias("probe"))
    )
    is_f = F.col("role") == "f"
    is_b = F.col("role") == "b"
    pieces = (
        expanded.join(F.broadcast(probes), ["role", "probe"])
        .groupBy(*days, "ticker")
        .agg(
            F.max(F.when(is_f, F.col("date"))).alias("first_day"),
            F.max(F.when(is_b, F.col("date"))).alias("last_day"),
            F.max(F.when(is_f, F.col("first_dt"))).alias("first_dt"),
            F.max(F.when(is_f, F.col("first_open"))).alias("first_open"),
            F.max(F.when(is_b, F.col("last_dt"))).alias("last_dt"),
            F.max(F.when(is_b, F.col("last_close"))).alias("last_close"),
        )
        .where(F.col("first_day") <= F.col("last_day"))
        .join(F.broadcast(full.select("window_id", *days)), days)
        .select("window_id", "ticker", "first_dt", "last_dt", "first_open", "last_close")
    )
    if cut_dates:
        pieces = pieces.unionByName(cutoff_day_pieces(bars, windows, cut_dates, tasks))
    return pieces.groupBy("window_id", "ticker").agg(
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        F.min_by("first_open", "first_dt").alias("first_open"),
        F.max_by("last_close", "last_dt").alias("last_close"),
    )


def cutoff_day_pieces(bars: DataFrame, windows: DataFrame, cut_dates: list, tasks: int = 1) -> DataFrame:
    """Per cutoff window and ticker: first and last bar of the end date at or before the cutoff.

    The last bar at or before a cutoff is an as-of lookup. Each ticker-day's
    bars and that day's cutoffs are dealt over tasks together, once. There the
    bars become one row per timestamp (the tie rule applied), and the first and
    the latest bar are carried forward to every cutoff. A ticker-day holds at most
    a day of bars plus its cutoffs, so the work is bars + tickers x cutoffs, never
    bars x cutoffs. ``tasks`` share the making of the cutoff rows.
    """
    cut_windows = windows.where(F.col("cutoff_ts").isNotNull()).select(
        "window_id", F.col("end_date").alias("date"), F.col("cutoff_ts").alias("date_time")
    )
    on_days = timed(bars).where(F.col("date").isin(*cut_dates))
    if "year" in bars.columns and "month" in bars.columns:
        on_days = on_days.where(in_months({(d.year, d.month) for d in cut_dates}))
    ticker_days = on_days.select("ticker", "date").distinct().repartition(tasks, "ticker", "date")
    no_price = F.lit(None).cast("double")
    probes = ticker_days.join(F.broadcast(cut_windows.select("date", "date_time").distinct()), "date").select(
        "ticker", "date", "date_time", no_price.alias("open"), no_price.alias("close"), F.lit(1).alias("is_probe"),
    )
    timeline = boundary_summary(
        on_days.select("ticker", "date", "date_time", "open", "close", F.lit(0).alias("is_probe")).unionByName(probes),
        keys=("ticker", "date", "date_time", "is_probe"),
    )
    # Bars sort before a probe at the same instant, so a bar at the cutoff counts.
    upto = (
        Window.partitionBy("ticker", "date").orderBy("date_time", "is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    a_bar = F.when(F.col("is_probe") == 0, F.struct("date_time", "first_open", "last_close"))
    carried = timeline.select(
        "ticker", "date", "date_time", "is_probe",
        F.first(a_bar, ignorenulls=True).over(upto).alias("first"),
        F.last(a_bar, ignorenulls=True).over(upto).alias("last"),
    )
    found = carried.where((F.col("is_probe") == 1) & F.col("last").isNotNull())
    return found.join(F.broadcast(cut_windows), ["date", "date_time"]).select(
        "window_id", "ticker", F.col("first.date_time").alias("first_dt"), F.col("last.date_time").alias("last_dt"),
        "first.first_open", "last.last_close",
    )


def all_frames_leaderboard(bars: DataFrame, target_date, num_of_stocks: int | None = 10,
                           history_start=HISTORY_START) -> DataFrame:
    """Top N of each of the six time frames ending on ``target_date``, in one job.

    The bars are summarised by ticker and day once; each frame then takes a ticker's first
    and last bar from its own days. A frame with an empty window contributes no rows.
    """
    t = _as_date(target_date)
    start = min(frame_start(t, f, history_start) for f in TIME_FRAMES)
    return leaderboard_of_days(
        boundary_summary(date_window(bars, start, t), keys=("ticker", "date")), t, num_of_stocks, history_start)


def leaderboard_of_days(daily: DataFrame, target_date, num_of_stocks: int | None = 10,
                        history_start=HISTORY_START) -> DataFrame:
    """Top N of each of the six time frames from daily summaries, which have each ticker's first and last bar."""
    n = resolve_n(num_of_stocks)
    t = _as_date(target_date)
    starts = {f: frame_start(t, f, history_start) for f in TIME_FRAMES}
    daily = daily.where(F.col("date").between(F.lit(min(starts.values())), F.lit(t)))
    first, last = F.struct("first_dt", "first_open"), F.struct("last_dt", "last_close")
    per_ticker = daily.groupBy("ticker").agg(*[
        F.struct(
            F.lit(f).alias("time_frame"),
            F.min_by(first, F.when(F.col("date") >= start, F.col("first_dt"))).alias("first"),
            F.max_by(last, F.when(F.col("date") >= start, F.col("last_dt"))).alias("last"),
        ).alias(f) for f, start in starts.items()
    ])
    summary = (
        per_ticker.select("ticker", F.explode(F.array(*starts)).alias("w"))
        .select("ticker", "w.time_frame", "w.first.*", "w.last.*")
        .where(F.col("first_dt").isNotNull())
    )
    ranked = rank_within(labelled(summary), ["time_frame"], limit=n)
    return ranked.select("time_frame", F.col("rank").cast("int").alias("rank"), *REPORT_COLUMNS)
