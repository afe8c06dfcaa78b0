"""Studies over the daily history of the store: backtests, risk and volume forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import HISTORY_START
from barlake.functions.returns import profit_value
from barlake.operators.bars import boundary_summary, daily_bars, unpack_first_last
from barlake.operators.correlation import closest_series
from barlake.operators.ranking import rank_within, resolve_n
from barlake.session import prepare_session
from barlake.sources.tables import read_table

TOP_GAINERS_BACKTEST_SQL = """
WITH b AS (SELECT * FROM price_bars WHERE date_time IS NOT NULL AND date IS NOT NULL),
days AS (SELECT date, lead(date) OVER (ORDER BY date) AS next_date
         FROM (SELECT DISTINCT date FROM b WHERE date >= DATE '2015-02-02')),
w AS (SELECT d.date AS t, d.next_date, b.* FROM days d JOIN b ON b.date BETWEEN d.date - 7 AND d.date WHERE next_date IS NOT NULL),
e AS (SELECT t, next_date, ticker, min(date_time) AS f, max(date_time) AS l FROM w GROUP BY ALL),
s AS (SELECT e.t, e.next_date, e.ticker, max(w.open) FILTER (w.date_time = f) AS o, max(w.close) FILTER (w.date_time = l) AS c
      FROM e JOIN w ON w.t = e.t AND w.ticker = e.ticker GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY CASE WHEN o <> 0 THEN (c - o) / o * 100 END DESC NULLS LAST, ticker) AS rank FROM s),
n AS (SELECT b.date, b.ticker, max(b.close) AS next_close FROM b
      JOIN (SELECT date, ticker, max(date_time) AS l FROM b GROUP BY ALL) m ON m.date = b.date AND m.ticker = b.ticker AND m.l = b.date_time
      GROUP BY ALL),
h AS (SELECT r.*, CASE WHEN c <> 0 THEN (next_close - c) / c * 100 END AS h
      FROM r LEFT JOIN n ON n.date = r.next_date AND n.ticker = r.ticker)
SELECT t AS date, next_date, count(*) FILTER (rank <= {n}) AS picks, count(h) FILTER (rank <= {n}) AS held,
  avg(h) FILTER (rank <= {n}) AS picks_return, avg(h) AS market_return
FROM h GROUP BY t, next_date
"""

TICKER_RISK_PROFILE_SQL = """
WITH b AS (SELECT * FROM price_bars WHERE date_time IS NOT NULL AND date IS NOT NULL),
l AS (SELECT ticker, date, max(date_time) AS l FROM b GROUP BY ALL),
c AS (SELECT b.ticker, b.date, max(close) AS close FROM b JOIN l ON l.ticker = b.ticker AND l.date = b.date AND l.l = b.date_time
      GROUP BY ALL HAVING max(close) > 0),
r AS (SELECT *, close / lag(close) OVER w - 1 AS r, 1 - close / max(close) OVER w AS fall
      FROM c WINDOW w AS (PARTITION BY ticker ORDER BY date)),
m AS (SELECT date, avg(r) AS m FROM r GROUP BY date)
SELECT ticker, count(*) AS days, stddev_samp(r) AS volatility, max(fall) AS max_drawdown,
  CASE WHEN var_samp(m) FILTER (r IS NOT NULL) > 0 THEN covar_samp(r, m) / var_samp(m) FILTER (r IS NOT NULL) END AS beta
FROM r JOIN m USING (date) GROUP BY ticker
"""

CORRELATED_TICKERS_SQL = """
WITH b AS (SELECT * FROM price_bars WHERE date_time IS NOT NULL AND date IS NOT NULL),
l AS (SELECT ticker, date, max(date_time) AS l FROM b GROUP BY ALL),
c AS (SELECT b.ticker, b.date, max(close) AS close FROM b JOIN l ON l.ticker = b.ticker AND l.date = b.date AND l.l = b.date_time
      GROUP BY ALL HAVING max(close) > 0),
r AS (SELECT ticker, date, lag(date) OVER w AS since, close / lag(close) OVER w - 1 AS r
      FROM c WINDOW w AS (PARTITION BY ticker ORDER BY date)),
p AS (SELECT x.ticker, y.ticker AS other, count(*) AS days, corr(x.r, y.r) AS correlation
      FROM r x JOIN r y ON x.date = y.date AND x.since = y.since AND x.ticker <> y.ticker
      GROUP BY ALL HAVING count(*) >= 20 AND min(x.r) < max(x.r) AND min(y.r) < max(y.r)),
k AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 6) DESC, other) AS rank FROM p)
SELECT ticker, CAST(rank AS INTEGER) AS rank, other, days, correlation FROM k WHERE rank <= {k}
"""

#: Past daily volumes that a forecast is made of.
FORECAST_DAYS = 20


def gainers_backtest(bars: DataFrame, n: int | None = None, frame_days: int = 7) -> DataFrame:
    """For each trading date: the return of its top ``n`` tickers until the next one, and of all tickers.

    The bars are summarised by day once. Each day then counts for all windows that it lies
    in, and as the next trading date of one window, so bars are neither read again nor joined.
    """
    n = resolve_n(n)
    daily = boundary_summary(bars.where(F.col("date").isNotNull()), keys=("ticker", "date")).checkpoint(eager=True)
    # One row per trading date.
    ordered = Window.orderBy("t")
    dates = daily.select(F.col("date").alias("t")).where(F.col("t") >= F.lit(HISTORY_START).cast("date")).distinct()
    dates = dates.withColumn("next_date", F.lead("t").over(ordered)).where(F.col("next_date").isNotNull())
    window = dates.select("t", "next_date", F.explode(F.sequence(F.date_sub("t", frame_days), "t")).alias("date"), F.lit(True).alias("inside"))
    uses = window.unionByName(dates.select("t", "next_date", F.col("next_date").alias("date"), F.lit(False).alias("inside")))

    inside = F.col("inside")
    first = F.struct(F.col("first_dt").alias("ts"), (-F.col("first_open")).alias("neg_value"))
    last = F.struct(F.col("last_dt").alias("ts"), F.col("last_close").alias("value"))
    held = (
        daily.join(F.broadcast(uses), "date")
        .groupBy("t", "next_date", "ticker")
        .agg(F.min(F.when(inside, first)).alias("_first"), F.max(F.when(inside, last)).alias("_last"),
             F.max(F.when(~inside, F.col("last_close"))).alias("next_close"))
        .where(F.col("_first").isNotNull())
        .select("t", "next_date", "ticker", "next_close", *unpack_first_last())
        .withColumn("profit_value", profit_value("first_open", "last_close"))
        .withColumn("held_return", profit_value("last_close", "next_close"))
    )
    pick = F.col("rank") <= n
    return rank_within(held, ["t"]).groupBy(F.col("t").alias("date"), "next_date").agg(
        F.count_if(pick).alias("picks"),
        F.count(F.when(pick, F.col("held_return"))).alias("held"),
        F.avg(F.when(pick, F.col("held_return"))).alias("picks_return"),
        F.avg("held_return").alias("market_return"),
    )


def daily_closes(bars: DataFrame) -> DataFrame:
    """``ticker, date, close, return`` of every day that closes above zero; the first has no return."""
    closes = daily_bars(bars).where(F.col("date").isNotNull() & (F.col("close") > 0)).select("ticker", "date", "close")
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    return closes.withColumn("return", F.col("close") / before - 1)


def risk_profile(bars: DataFrame) -> DataFrame:
    """Per ticker: days, volatility of daily returns, worst fall from a peak, and beta to the market's mean return."""
    closes = daily_closes(bars).checkpoint(eager=True)
    market = closes.groupBy("date").agg(F.avg("return").alias("market"))  # one row per trading date
    peak = F.max("close").over(Window.partitionBy("ticker").orderBy("date"))
    days = closes.withColumn("fall", 1 - F.col("close") / peak).join(F.broadcast(market), "date")
    moves = F.var_samp(F.when(F.col("return").isNotNull(), F.col("market")))
    return days.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.stddev_samp("return").alias("volatility"),
        F.max("fall").alias("max_drawdown"),
        F.when(moves > 0, F.covar_samp("return", "market") / moves).alias("beta"),
    )


def returns_by_period(bars: DataFrame) -> DataFrame:
    """``ticker, period, return``; two returns have the same period if they lead from and to the same dates."""
    since = F.lag("date").over(Window.partitionBy("ticker").orderBy("date"))
    period = F.unix_date("since").cast("long") * (1 << 24) + F.datediff("date", "since")
    returns = daily_closes(bars).withColumn("since", since).where(F.col("since").isNotNull())
    return returns.select("ticker", period.alias("period"), "return")


def forecast_volumes(bars: DataFrame, since: dt.date) -> DataFrame:
    """Each ticker's expected volume on its trading days from ``since`` on, and on the next weekday after all of them.

    A forecast is the geometric mean of the ticker's last ``FORECAST_DAYS`` daily volumes
    before that day, which a single busy day moves little.
    """
    weekday = F.weekday("date") < 5
    days = daily_bars(bars).where(weekday & (F.col("volume") >= 0)).select("ticker", "date", "volume").checkpoint(eager=True)
    last = days.agg(F.max("date")).first()[0] or since
    following = days.select(
        "ticker", F.lit(last + dt.timedelta(days=3 if last.weekday() == 4 else 1)).alias("date"), F.lit(None).cast("long").alias("volume")
    ).distinct()
    past = Window.partitionBy("ticker").orderBy("date").rowsBetween(-FORECAST_DAYS, -1)
    forecast = F.expm1(F.avg(F.log1p("volume")).over(past))
    return days.unionByName(following).withColumn("forecast", forecast).where(
        F.col("forecast").isNotNull() & ((F.col("date") >= F.lit(since)) | F.col("volume").isNull())
    )


def top_gainers_backtest(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Hold each date's weekly top tickers until the next trading date, and compare with the whole market."""
    prepare_session(spark)
    return gainers_backtest(read_table(spark, tables_dir, "price_bars"), n)


def ticker_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility, worst fall and sensitivity to the market of every ticker."""
    prepare_session(spark)
    return risk_profile(read_table(spark, tables_dir, "price_bars"))


def volume_forecast(spark: SparkSession, tables_dir: str, since: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Forecast daily volumes, next to the real ones where the day is past."""
    prepare_session(spark)
    return forecast_volumes(read_table(spark, tables_dir, "price_bars"), since)


def correlated_tickers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each ticker, the ``k`` others whose daily returns move most like its own."""
    prepare_session(spark)
    series = returns_by_period(read_table(spark, tables_dir, "price_bars"))
    found = closest_series(series.toDF("name", "period", "value"), k)
    return found.withColumnsRenamed({"name": "ticker", "shared": "days"})
