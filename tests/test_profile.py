"""Sketch-based statistics against exact answers on the regular tables."""

import pytest
from pyspark.sql import functions as F

from barlake.plans import profile
from barlake.sources.tables import read_table
from tests.oracle import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_volume_quantiles_within_rank_error(spark, scale):
    tables = data_dir(scale)
    est = {r["ticker"]: r for r in profile.approx_volume_quantiles(spark, tables).collect()}
    values = {}
    for r in read_table(spark, tables, "price_bars").select("ticker", "volume").collect():
        values.setdefault(r["ticker"], [])
        if r["volume"] is not None:
            values[r["ticker"]].append(r["volume"])
    assert set(est) == set(values)
    for t, vs in values.items():
        n = len(vs)
        assert est[t]["n"] == n
        if n == 0:
            assert est[t]["p50"] is None and est[t]["p99"] is None
            continue
        for q, v in ((0.5, est[t]["p50"]), (0.99, est[t]["p99"])):
            lo = sum(1 for x in vs if x < v) + 1
            hi = sum(1 for x in vs if x <= v)
            target = q * n
            # For small n no integer rank may lie within 0.01 * n of q * n;
            # then the nearest achievable rank distance is the bound.
            nearest = min(abs(r - target) for r in range(1, n + 1))
            slack = max(0.01 * n, nearest)
            assert v in vs
            assert lo - slack <= target <= hi + slack, (t, q, v, lo, hi, n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_tickers_within_five_percent(spark, scale):
    tables = data_dir(scale)
    est = {r["date"]: r["tickers_est"] for r in profile.approx_distinct_tickers_by_day(spark, tables).collect()}
    exact = {
        r["date"]: r["n"]
        for r in read_table(spark, tables, "price_bars").where(F.col("date_time").isNotNull())
        .groupBy("date").agg(F.countDistinct("ticker").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n
