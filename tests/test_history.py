"""Backtest, risk profile and volume forecast."""

import datetime as dt

import numpy as np
import pytest

from barlake.operators.bars import daily_bars
from barlake.plans import history
from barlake.sources.tables import read_table
from tests.bars import bar, frame, random_bars
from tests.oracle import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("n", [None, 3])
def test_backtest_matches_duckdb(spark, scale, n):
    tables = data_dir(scale)
    sql = history.TOP_GAINERS_BACKTEST_SQL.format(n=n or 10)
    assert_same(history.top_gainers_backtest(spark, tables, n), duck(tables), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_risk_profile_matches_duckdb(spark, scale):
    tables = data_dir(scale)
    assert_same(history.ticker_risk_profile(spark, tables), duck(tables), history.TICKER_RISK_PROFILE_SQL)


def test_risk_profile_equals_plain_python(spark):
    bars = frame(spark, random_bars(8, 900))
    closes = {}
    for r in sorted(daily_bars(bars).collect(), key=lambda r: str(r.date)):
        if r.close and r.date:
            closes.setdefault(r.ticker, {})[r.date] = r.close
    returns = {t: {d: c[d] / c[p] - 1 for p, d in zip(list(c), list(c)[1:])} for t, c in closes.items()}
    market = {d: np.mean([r[d] for r in returns.values() if d in r]) for r in returns.values() for d in r}
    for row in history.risk_profile(bars).collect():
        mine, prices = returns[row.ticker], list(closes[row.ticker].values())
        assert row.days == len(prices)
        assert np.isclose(row.volatility, np.std(list(mine.values()), ddof=1))
        assert np.isclose(row.max_drawdown, max(1 - p / max(prices[: i + 1]) for i, p in enumerate(prices)))
        both = np.cov(list(mine.values()), [market[d] for d in mine])
        assert np.isclose(row.beta, both[0, 1] / both[1, 1])


def test_studies_of_an_empty_store(spark):
    bars = frame(spark, [])
    assert history.gainers_backtest(bars).collect() == history.risk_profile(bars).collect() == []
    assert history.forecast_volumes(bars, dt.date(2025, 1, 1)).collect() == []


def test_forecast_beats_the_previous_day_and_sees_no_future(spark):
    bars = read_table(spark, data_dir("sf0.01"), "price_bars")
    start = dt.date(2025, 1, 1)
    found = history.forecast_volumes(bars, start).toPandas()
    days = daily_bars(bars).toPandas().sort_values(["ticker", "date"])
    days = days[[d is not None and d.weekday() < 5 for d in days["date"]] & (days["volume"] >= 0)]
    days["previous"] = days.groupby("ticker")["volume"].shift(1)
    both = found[found["volume"].notna()].merge(days[["ticker", "date", "previous"]], on=["ticker", "date"])
    assert len(both) == len(found[found["volume"].notna()]) > 100
    error = lambda c: np.abs(np.log1p(both[c].astype(float)) - np.log1p(both["volume"].astype(float))).mean()
    assert error("forecast") <= 0.85 * error("previous")
    cut = dt.date(2025, 1, 20)
    past = history.forecast_volumes(bars.where(bars["date"] < cut), start).toPandas()
    key = ["ticker", "date"]
    same = past[past["volume"].notna()].merge(found, on=key)
    assert np.allclose(same["forecast_x"], same["forecast_y"]) and len(same) > 50


def test_friday_is_followed_by_monday(spark):
    bars = frame(spark, [bar("A", dt.datetime(2025, 1, 17, 9), 1.0, 1.0, 50)])
    (row,) = history.forecast_volumes(bars, dt.date(2025, 1, 1)).collect()
    assert (row.date, row.volume, round(row.forecast)) == (dt.date(2025, 1, 20), None, 50)
