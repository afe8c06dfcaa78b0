"""Report jobs: top-N returns per time frame, summaries, requests and JSON output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import HISTORY_START
from barlake.operators import bars as bar_ops
from barlake.operators import reports as report_ops
from barlake.operators.ranking import rank_within
from barlake.operators.requests import validate_requests, well_formed_requests
from barlake.schemas import REPORT_COLUMNS
from barlake.session import new_job_dir, prepare_session
from barlake.sources.store import BarStore
from barlake.sources.tables import read_table

# DuckDB statement giving the same top-N report as the frame jobs, over views
# named like the tables. Placeholders: start, end (dates), extra (an extra
# AND-condition on window rows) and n.
TOP_REPORT_SQL = """
WITH w AS (
  SELECT * FROM price_bars
  WHERE date_time IS NOT NULL AND date BETWEEN DATE '{start}' AND DATE '{end}' {extra}
), b AS (
  SELECT ticker, min(date_time) AS first_dt, max(date_time) AS last_dt FROM w GROUP BY ticker
), s AS (
  SELECT b.ticker, b.first_dt, b.last_dt,
         (SELECT max(open) FROM w WHERE w.ticker = b.ticker AND w.date_time = b.first_dt) AS first_open,
         (SELECT max(close) FROM w WHERE w.ticker = b.ticker AND w.date_time = b.last_dt) AS last_close
  FROM b
), r AS (
  SELECT *, CASE WHEN first_open <> 0 THEN (last_close - first_open) / first_open * 100 END AS r FROM s
)
SELECT ticker, first_dt, last_dt, first_open, last_close,
       CASE WHEN r IS NOT NULL THEN format('{{:,.2f}}', r) || '%' END AS profit_pct
FROM r ORDER BY r DESC NULLS LAST, ticker LIMIT {n}
"""

# DuckDB statement for period_summary over [start, end].
PERIOD_SUMMARY_SQL = """
WITH w AS (
  SELECT * FROM price_bars
  WHERE date_time IS NOT NULL AND date BETWEEN DATE '{start}' AND DATE '{end}'
), b AS (
  SELECT ticker, min(date_time) AS first_dt, max(date_time) AS last_dt FROM w GROUP BY ticker
), s AS (
  SELECT b.ticker, b.first_dt, b.last_dt,
         (SELECT max(open) FROM w WHERE w.ticker = b.ticker AND w.date_time = b.first_dt) AS first_open,
         (SELECT max(close) FROM w WHERE w.ticker = b.ticker AND w.date_time = b.last_dt) AS last_close
  FROM b
)
SELECT *, CASE WHEN first_open <> 0 THEN (last_close - first_open) / first_open * 100 END AS profit_value
FROM s
"""

TIME_BOUNDS_SQL = """
SELECT ticker, min(date_time) AS first_dt, max(date_time) AS last_dt FROM price_bars
WHERE date_time IS NOT NULL AND date BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY ticker
"""

DAILY_RETURNS_SQL = """
WITH w AS (SELECT * FROM price_bars WHERE date_time IS NOT NULL),
b AS (SELECT ticker, date, min(date_time) AS first_dt, max(date_time) AS last_dt FROM w GROUP BY ticker, date),
s AS (
  SELECT b.ticker, b.date, b.first_dt, b.last_dt,
         (SELECT max(open) FROM w WHERE w.ticker = b.ticker AND w.date_time = b.first_dt) AS first_open,
         (SELECT max(close) FROM w WHERE w.ticker = b.ticker AND w.date_time = b.last_dt) AS last_close
  FROM b
)
SELECT *, CASE WHEN first_open <> 0 THEN (last_close - first_open) / first_open * 100 END AS profit_value
FROM s
"""

DAILY_BAR_ROLLUP_SQL = """
WITH w AS (SELECT * FROM price_bars WHERE date_time IS NOT NULL),
b AS (SELECT ticker, date, min(date_time) AS first_dt, max(date_time) AS last_dt,
             max(high) AS high, min(low) AS low, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
      FROM w GROUP BY ticker, date)
SELECT b.ticker, b.date,
       (SELECT max(open) FROM w WHERE w.ticker = b.ticker AND w.date_time = b.first_dt) AS open,
       b.high, b.low,
       (SELECT max(close) FROM w WHERE w.ticker = b.ticker AND w.date_time = b.last_dt) AS close,
       b.volume, b.bars
FROM b
"""

# Request status; the frame windows follow DuckDB's month arithmetic, which
# clamps to the end of the shorter month like the jobs do.
REQUEST_VALIDATION_SQL = """
WITH p AS (
  SELECT *, CASE WHEN regexp_matches(target_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
                 THEN TRY_CAST(target_date AS DATE) END AS t
  FROM report_requests
), s AS (
  SELECT *, CASE
    WHEN time_frame NOT IN ('SingleDay','PastWeek','PastMonth','YearToDate','PastYear','HistoricalToDate') THEN 'bad_frame'
    WHEN t IS NULL THEN 'bad_date'
    WHEN t < DATE '2015-02-02' THEN 'before_history'
    WHEN target_time IS NOT NULL AND NOT regexp_matches(target_time, '^([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d$') THEN 'bad_time'
    WHEN num_of_stocks < 0 THEN 'bad_n'
    ELSE 'ok' END AS status
  FROM p
)
SELECT request_id, status,
  CASE WHEN status = 'ok' THEN CAST(CASE WHEN coalesce(num_of_stocks, 0) = 0 THEN 10 ELSE num_of_stocks END AS INTEGER) END AS n,
  CASE WHEN status = 'ok' THEN CAST(CASE time_frame
    WHEN 'SingleDay' THEN t
    WHEN 'PastWeek' THEN t - INTERVAL 7 DAY
    WHEN 'PastMonth' THEN t - INTERVAL 1 MONTH
    WHEN 'YearToDate' THEN date_trunc('year', t)
    WHEN 'PastYear' THEN t - INTERVAL 12 MONTH
    WHEN 'HistoricalToDate' THEN DATE '2015-02-02' END AS DATE) END AS start_date
FROM s
"""

TIMEFRAME_START_SQL = """
WITH p AS (
  SELECT *, CASE WHEN regexp_matches(target_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
                 THEN TRY_CAST(target_date AS DATE) END AS t
  FROM report_requests
)
SELECT request_id, CAST(CASE time_frame
    WHEN 'SingleDay' THEN t
    WHEN 'PastWeek' THEN t - INTERVAL 7 DAY
    WHEN 'PastMonth' THEN t - INTERVAL 1 MONTH
    WHEN 'YearToDate' THEN date_trunc('year', t)
    WHEN 'PastYear' THEN t - INTERVAL 12 MONTH
    WHEN 'HistoricalToDate' THEN DATE '2015-02-02' END AS DATE) AS start_date
FROM p
WHERE t IS NOT NULL
  AND time_frame IN ('SingleDay','PastWeek','PastMonth','YearToDate','PastYear','HistoricalToDate')
"""

WINDOW_AVAILABILITY_SQL = """
WITH p AS (
  SELECT request_id, t, CAST(CASE time_frame
    WHEN 'SingleDay' THEN t
    WHEN 'PastWeek' THEN t - INTERVAL 7 DAY
    WHEN 'PastMonth' THEN t - INTERVAL 1 MONTH
    WHEN 'YearToDate' THEN date_trunc('year', t)
    WHEN 'PastYear' THEN t - INTERVAL 12 MONTH
    WHEN 'HistoricalToDate' THEN DATE '2015-02-02' END AS DATE) AS start_date
  FROM (SELECT *, CASE WHEN regexp_matches(target_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
                       THEN TRY_CAST(target_date AS DATE) END AS t FROM report_requests)
  WHERE t IS NOT NULL
    AND time_frame IN ('SingleDay','PastWeek','PastMonth','YearToDate','PastYear','HistoricalToDate')
)
SELECT request_id, start_date, CASE
  WHEN t < DATE '2015-02-02' THEN 'before_history'
  WHEN EXISTS (SELECT 1 FROM price_bars b WHERE b.date BETWEEN p.start_date AND p.t) THEN 'ok'
  WHEN isodow(t) >= 6 THEN 'weekend'
  ELSE 'no_data' END AS status
FROM p
"""


def _bars(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The bars that loads keep at ``store_root`` if given, else the ``price_bars`` table."""
    prepare_session(spark)
    return BarStore(spark, store_root).bars() if store_root else read_table(spark, tables_dir, "price_bars")


def _frame_job(spark, tables_dir, time_frame, t, n, store_root=None, **kw) -> DataFrame:
    return report_ops.top_movers(_bars(spark, tables_dir, store_root), t, time_frame, num_of_stocks=n, **kw)


def top_single_day(spark: SparkSession, tables_dir: str, t="2025-01-17", n=None,
                   store_root: str | None = None) -> DataFrame:
    """Top N tickers by percent change from first open to last close on one date."""
    return _frame_job(spark, tables_dir, "SingleDay", t, n, store_root)


def top_past_week(spark: SparkSession, tables_dir: str, t="2025-01-20", n=None,
                  store_root: str | None = None) -> DataFrame:
    """Top N tickers over the eight calendar dates ending on ``t``."""
    return _frame_job(spark, tables_dir, "PastWeek", t, n, store_root)


def top_past_month(spark: SparkSession, tables_dir: str, t="2024-12-31", n=None,
                   store_root: str | None = None) -> DataFrame:
    """Top N tickers since the same day one calendar month before ``t``."""
    return _frame_job(spark, tables_dir, "PastMonth", t, n, store_root)


def top_year_to_date(spark: SparkSession, tables_dir: str, t="2025-01-31", n=None,
                     store_root: str | None = None) -> DataFrame:
    """Top N tickers since 1 January of ``t``'s year."""
    return _frame_job(spark, tables_dir, "YearToDate", t, n, store_root)


def top_past_year(spark: SparkSession, tables_dir: str, t="2025-01-31", n=None,
                  store_root: str | None = None) -> DataFrame:
    """Top N tickers since the same date one year before ``t``."""
    return _frame_job(spark, tables_dir, "PastYear", t, n, store_root)


def top_historical(spark: SparkSession, tables_dir: str, t="2025-01-31", n=None,
                   store_root: str | None = None) -> DataFrame:
    """Top N tickers from the start of history to ``t``."""
    return _frame_job(spark, tables_dir, "HistoricalToDate", t, n, store_root)


def top_intraday_cutoff(spark: SparkSession, tables_dir: str, t="2025-01-17", cutoff="12:00:00",
                        n=None, frame="SingleDay") -> DataFrame:
    """Top N tickers over a frame that ends at a UTC time of day on ``t``."""
    return _frame_job(spark, tables_dir, frame, t, n, target_time=cutoff)


def top_boundary_months(spark: SparkSession, tables_dir: str, t="2025-01-31", frame="PastYear",
                        n=None) -> DataFrame:
    """Top N report that reads only the boundary years and months of the window."""
    return _frame_job(spark, tables_dir, frame, t, n, boundary_months=True)


def top_full_window(spark: SparkSession, tables_dir: str, t="2024-12-31", frame="PastMonth",
                    n=None) -> DataFrame:
    """Top N report over tickers that trade on the window's first trading date."""
    return _frame_job(spark, tables_dir, frame, t, n, full_window=True)


def all_frames_leaderboard(spark: SparkSession, tables_dir: str, t="2025-01-31", n=10,
                           store_root: str | None = None) -> DataFrame:
    """For one target date, the top N of each of the six time frames, in one job."""
    return report_ops.all_frames_leaderboard(_bars(spark, tables_dir, store_root), t, n)


def period_summary(spark: SparkSession, tables_dir: str, start="2025-01-01", end="2025-01-31") -> DataFrame:
    """Every ticker's first and last bar in a date range and the percent change between them."""
    return bar_ops.period_summary(_bars(spark, tables_dir), start, end).select(
        "ticker", "first_dt", "last_dt", "first_open", "last_close", "profit_value"
    )


def time_bounds(spark: SparkSession, tables_dir: str, start="2025-01-01", end="2025-01-31") -> DataFrame:
    """First and last bar timestamp of each ticker within a date range."""
    return bar_ops.time_bounds(_bars(spark, tables_dir), start, end)


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker's percent change from first open to last close on every stored date."""
    return bar_ops.daily_returns(_bars(spark, tables_dir)).select(
        "ticker", "date", "first_dt", "last_dt", "first_open", "last_close", "profit_value"
    )


def daily_bar_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute bars rolled up to one daily bar per ticker and date."""
    return bar_ops.daily_bars(_bars(spark, tables_dir)).select(
        "ticker", "date", "open", "high", "low", "close", "volume", "bars"
    )


def json_export(spark: SparkSession, tables_dir: str, t="2025-01-20", n=None) -> DataFrame:
    """The past-week report as one JSON object per row, NULL fields left out."""
    report = top_past_week(spark, tables_dir, t=t, n=n)
    return report.select(
        "ticker",
        F.to_json(
            F.struct(*REPORT_COLUMNS),
            {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"},
        ).alias("json"),
    )


def request_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Status of every report request; rejected requests are written to a quarantine table."""
    prepare_session(spark)
    checked = validate_requests(read_table(spark, tables_dir, "report_requests"))
    target = quarantine_dir or new_job_dir(spark, "rejected-requests")
    (checked.where(F.col("status") != "ok")
     .select("request_id", "requested_at", "target_date", "target_time", "time_frame",
             "num_of_stocks", F.col("status").alias("reason"))
     .write.mode("overwrite").parquet(target))
    return checked.select("request_id", "status", "n", "start_date")


def timeframe_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window start date of every well-formed report request."""
    prepare_session(spark)
    return well_formed_requests(read_table(spark, tables_dir, "report_requests")).select(
        "request_id", "start_date"
    )


def window_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each well-formed request's window has data, or why not.

    A window [S, t] has data when the first stored date on or after S is at
    most t. That lookup is a table with one row per calendar day of the
    stored span (bounded by the calendar, so it is broadcast), joined to the
    requests on S - one equi-join however many requests arrive.
    """
    prepare_session(spark)
    reqs = well_formed_requests(read_table(spark, tables_dir, "report_requests"))
    dates = _bars(spark, tables_dir).select("date").where(F.col("date").isNotNull()).distinct()
    # Stored dates are one row per calendar day at most; a global order over them is cheap.
    gaps = dates.withColumn("prev", F.lag("date").over(Window.orderBy("date")))
    first_stored = dates.agg(F.min("date").alias("d")).first()["d"]
    next_stored = gaps.select(
        F.explode(F.sequence(F.coalesce(F.date_add("prev", 1), F.col("date")), F.col("date"))).alias("probe"),
        F.col("date").alias("next_stored"),
    )
    probe = F.col("start_date") if first_stored is None else F.greatest("start_date", F.lit(first_stored))
    looked_up = reqs.withColumn("probe", probe).join(F.broadcast(next_stored), "probe", "left")
    return looked_up.select(
        "request_id",
        "start_date",
        F.when(F.col("target") < F.lit(HISTORY_START), "before_history")
        .when(F.col("next_stored") <= F.col("target"), "ok")
        .when(F.weekday("target") >= 5, "weekend")
        .otherwise("no_data")
        .alias("status"),
    )


def request_windows(checked: DataFrame) -> DataFrame:
    """Accepted requests with the id of their window; requests for the same window share it."""
    return checked.where(F.col("status") == "ok").withColumn(
        "window_id",
        F.concat_ws("|", F.col("start_date").cast("string"), F.col("target").cast("string"),
                    F.coalesce(F.col("cutoff_ts").cast("string"), F.lit(""))),
    )


def _window_summaries(bars: DataFrame, ok: DataFrame) -> DataFrame:
    windows = ok.select("window_id", "start_date", F.col("target").alias("end_date"), "cutoff_ts").distinct()
    return report_ops.window_summaries(bars, windows)


def _ranked_windows(bars: DataFrame, ok: DataFrame) -> DataFrame:
    """The top tickers of each window, as many as the largest request for that window asks for."""
    sizes = ok.groupBy("window_id").agg(F.max("n").alias("largest"))
    most = sizes.agg(F.max("largest")).first()[0] or 0
    ranked = rank_within(report_ops.labelled(_window_summaries(bars, ok)), ["window_id"], limit=most)
    return ranked.join(sizes, "window_id").where(F.col("rank") <= F.col("largest")).drop("largest")


def _answers(ok: DataFrame, ranked: DataFrame) -> DataFrame:
    served = ok.select("request_id", "window_id", "n").join(ranked, "window_id").where(F.col("rank") <= F.col("n"))
    return served.select("request_id", F.col("rank").cast("int").alias("rank"), *REPORT_COLUMNS)


def served_requests(bars: DataFrame, ok: DataFrame) -> DataFrame:
    """Answers to accepted requests, which ``request_windows`` gave their windows."""
    return _answers(ok, _ranked_windows(bars, ok))


def report_request_batch(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Serve every valid report request in one job.

    Requests that share a window (start, target, cutoff) share one ranking;
    each request then takes its own top N. Rejected requests and requests
    whose window has no bars are written to separate tables under
    ``output_dir`` (``rejected`` and ``empty``).
    """
    prepare_session(spark)
    out = output_dir or new_job_dir(spark, "request-batch")
    checked = validate_requests(read_table(spark, tables_dir, "report_requests"))
    ok = request_windows(checked)
    # Computed once, then shared by the result and the table of empty requests: a window without ranks is empty.
    ranked = _ranked_windows(_bars(spark, tables_dir), ok).checkpoint(eager=True)
    (checked.where(F.col("status") != "ok")
     .select("request_id", F.col("status").alias("reason"))
     .write.mode("overwrite").parquet(f"{out}/rejected"))
    (ok.join(ranked.where(F.col("rank") == 1), "window_id", "left_anti")
     .select("request_id", "target_date", "time_frame", "start_date")
     .write.mode("overwrite").parquet(f"{out}/empty"))
    return _answers(ok, ranked)


def report_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every report request ends: served with how many rows, or why its caller gets none.

    ``outcome`` is the reason for rejection, ``served``, ``weekend`` (nothing traded up to a
    target date on a weekend) or ``no_data`` (a holiday, a gap, or a cutoff before the first bar).
    """
    prepare_session(spark)
    checked = validate_requests(read_table(spark, tables_dir, "report_requests"))
    ok = request_windows(checked)
    tickers = _window_summaries(_bars(spark, tables_dir), ok).groupBy("window_id").agg(F.count(F.lit(1)).alias("tickers"))
    ended = ok.join(tickers, "window_id", "left").select(
        "request_id",
        F.when(F.col("tickers").isNotNull(), "served").when(F.weekday("target") >= 5, "weekend")
        .otherwise("no_data").alias("outcome"),
        F.when(F.col("tickers").isNull(), 0).otherwise(F.least(F.col("n").cast("long"), "tickers")).alias("rows"),
    )
    rejected = checked.where(F.col("status") != "ok")
    return ended.unionByName(rejected.select("request_id", F.col("status").alias("outcome"), F.lit(0).cast("long").alias("rows")))


TOP_FULL_WINDOW_SQL = """
WITH w AS (
  SELECT * FROM price_bars
  WHERE date_time IS NOT NULL AND date BETWEEN DATE '{start}' AND DATE '{end}'
), b AS (
  SELECT ticker, min(date_time) AS first_dt, max(date_time) AS last_dt FROM w GROUP BY ticker
  HAVING CAST(timezone('UTC', min(date_time)) AS DATE) = (SELECT min(date) FROM w)
), s AS (
  SELECT b.ticker, b.first_dt, b.last_dt,
         (SELECT max(open) FROM w WHERE w.ticker = b.ticker AND w.date_time = b.first_dt) AS first_open,
         (SELECT max(close) FROM w WHERE w.ticker = b.ticker AND w.date_time = b.last_dt) AS last_close
  FROM b
), r AS (
  SELECT *, CASE WHEN first_open <> 0 THEN (last_close - first_open) / first_open * 100 END AS r FROM s
)
SELECT ticker, first_dt, last_dt, first_open, last_close,
       CASE WHEN r IS NOT NULL THEN format('{{:,.2f}}', r) || '%' END AS profit_pct
FROM r ORDER BY r DESC NULLS LAST, ticker LIMIT {n}
"""

# Windows ``win(wid, s, t, cut)`` -> ranked rows; shared by the leaderboard and
# the request batch statements.
_WINDOWED_TOP_SQL = """
w AS (
  SELECT win.wid, p.* FROM price_bars p JOIN win ON p.date BETWEEN win.s AND win.t
  WHERE p.date_time IS NOT NULL AND (win.cut IS NULL OR p.date_time <= win.cut)
), b AS (SELECT wid, ticker, min(date_time) AS first_dt, max(date_time) AS last_dt FROM w GROUP BY ALL),
fo AS (SELECT b.wid, b.ticker, max(w.open) AS first_open FROM b JOIN w
       ON w.wid = b.wid AND w.ticker = b.ticker AND w.date_time = b.first_dt GROUP BY ALL),
lc AS (SELECT b.wid, b.ticker, max(w.close) AS last_close FROM b JOIN w
       ON w.wid = b.wid AND w.ticker = b.ticker AND w.date_time = b.last_dt GROUP BY ALL),
s AS (SELECT b.*, fo.first_open, lc.last_close,
        CASE WHEN fo.first_open <> 0 THEN (lc.last_close - fo.first_open) / fo.first_open * 100 END AS r
      FROM b JOIN fo USING (wid, ticker) JOIN lc USING (wid, ticker)),
k AS (SELECT *, row_number() OVER (PARTITION BY wid ORDER BY r DESC NULLS LAST, ticker) AS rank FROM s)
"""

ALL_FRAMES_LEADERBOARD_SQL = """
WITH win AS (
  SELECT * FROM (VALUES
    ('SingleDay', DATE '{t}', DATE '{t}', NULL::TIMESTAMPTZ),
    ('PastWeek', CAST(DATE '{t}' - INTERVAL 7 DAY AS DATE), DATE '{t}', NULL),
    ('PastMonth', CAST(DATE '{t}' - INTERVAL 1 MONTH AS DATE), DATE '{t}', NULL),
    ('YearToDate', CAST(date_trunc('year', DATE '{t}') AS DATE), DATE '{t}', NULL),
    ('PastYear', CAST(DATE '{t}' - INTERVAL 12 MONTH AS DATE), DATE '{t}', NULL),
    ('HistoricalToDate', DATE '2015-02-02', DATE '{t}', NULL)) v(wid, s, t, cut)
), """ + _WINDOWED_TOP_SQL + """
SELECT wid AS time_frame, CAST(rank AS INTEGER) AS rank, ticker, first_dt, last_dt, first_open, last_close,
       CASE WHEN r IS NOT NULL THEN format('{{:,.2f}}', r) || '%' END AS profit_pct
FROM k WHERE rank <= {n}
"""

REPORT_REQUEST_BATCH_SQL = """
WITH v AS (""" + REQUEST_VALIDATION_SQL + """),
req AS (SELECT v.request_id, v.n, v.start_date AS s, TRY_CAST(q.target_date AS DATE) AS t,
               CASE WHEN q.target_time IS NOT NULL
                    THEN CAST(TRY_CAST(q.target_date AS DATE) + CAST(q.target_time AS TIME) AS TIMESTAMP)
                         AT TIME ZONE 'UTC' END AS cut
        FROM v JOIN report_requests q USING (request_id) WHERE v.status = 'ok'),
win AS (SELECT DISTINCT s, t, cut, concat_ws('|', s, t, cut) AS wid FROM req),
""" + _WINDOWED_TOP_SQL.strip() + """
SELECT req.request_id, CAST(k.rank AS INTEGER) AS rank, k.ticker, k.first_dt, k.last_dt, k.first_open,
       k.last_close, CASE WHEN k.r IS NOT NULL THEN format('{{:,.2f}}', k.r) || '%' END AS profit_pct
FROM req JOIN k ON k.wid = concat_ws('|', req.s, req.t, req.cut) WHERE k.rank <= req.n
"""

REPORT_REQUEST_OUTCOMES_SQL = """
WITH v AS (""" + REQUEST_VALIDATION_SQL + """),
req AS (SELECT v.*, TRY_CAST(q.target_date AS DATE) AS t,
               CASE WHEN q.target_time IS NOT NULL AND v.status = 'ok'
                    THEN CAST(TRY_CAST(q.target_date AS DATE) + CAST(q.target_time AS TIME) AS TIMESTAMP)
                         AT TIME ZONE 'UTC' END AS cut
        FROM v JOIN report_requests q USING (request_id)),
c AS (SELECT req.request_id, count(DISTINCT p.ticker) AS tickers FROM req JOIN price_bars p
      ON p.date BETWEEN req.start_date AND req.t AND p.date_time IS NOT NULL
      AND (req.cut IS NULL OR p.date_time <= req.cut) WHERE req.status = 'ok' GROUP BY 1)
SELECT request_id, CASE WHEN status <> 'ok' THEN status WHEN tickers > 0 THEN 'served'
                        WHEN isodow(t) >= 6 THEN 'weekend' ELSE 'no_data' END AS outcome,
       CASE WHEN status = 'ok' AND tickers > 0 THEN least(n, tickers) ELSE 0 END AS rows
FROM req LEFT JOIN c USING (request_id)
"""
