"""The closest partners of made-up series, against NumPy pair by pair."""

import numpy as np
import pytest

from barlake.operators import correlation
from barlake.plans import history
from tests.oracle import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("k", [1, 5])
def test_correlated_tickers_match_duckdb(spark, scale, k):
    tables = data_dir(scale)
    assert_same(history.correlated_tickers(spark, tables, k), duck(tables), history.CORRELATED_TICKERS_SQL.format(k=k))


def made_up_series():
    """Series with gaps, copies, constant stretches and values that don't count."""
    rng = np.random.default_rng(6)
    common = rng.normal(size=60)
    series = {f"s{i:02}": {int(p): float(common[p] * (i % 4) + rng.normal()) for p in rng.choice(60, 45, replace=False)} for i in range(20)}
    series["copy"] = dict(series["s03"])
    series["still"] = dict.fromkeys(range(60), 0.5)
    series["once"] = {p: 1e-3 + (p == 59) for p in range(60)}
    series["short"] = {p: float(p) for p in range(10)}
    return series


@pytest.mark.parametrize("block", [4, 500])
def test_closest_series(spark, block):
    series, k = made_up_series(), 3
    rows = [(name, p, v) for name, s in series.items() for p, v in s.items()]
    rows += [("short", 90 + i, v) for i, v in enumerate([None, float("nan"), float("inf")] * 5)]
    expected = set()
    for name, mine in series.items():
        found = []
        for other, theirs in series.items():
            both = sorted(mine.keys() & theirs.keys())
            x, y = [mine[p] for p in both], [theirs[p] for p in both]
            if name != other and len(both) >= 20 and len(set(x)) > 1 < len(set(y)):
                found.append((-round(np.corrcoef(x, y)[0, 1], 6), other, len(both)))
        expected |= {(name, i, other, n, -c + 0.0) for i, (c, other, n) in enumerate(sorted(found)[:k], 1)}
    table = spark.createDataFrame(rows, "name string, period long, value double")
    found = correlation.closest_series(table, k, block=block).collect()
    assert {(r.name, r.rank, r.other, r.shared, round(r.correlation, 6) + 0.0) for r in found} == expected
    assert correlation.closest_series(table.limit(0), k).count() == 0


def test_long_series_are_multiplied_in_parts(monkeypatch):
    series = [(np.array(sorted(s)), np.array([s[p] for p in sorted(s)])) for s in made_up_series().values()]
    n, whole = correlation.correlations(series[:9], series[5:], 20)
    monkeypatch.setattr(correlation, "PERIODS_AT_ONCE", 7)
    again, parts = correlation.correlations(series[:9], series[5:], 20)
    assert (n == again).all() and np.allclose(whole, parts, equal_nan=True)
