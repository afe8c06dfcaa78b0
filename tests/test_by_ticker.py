"""Stores split by ticker. All tickers and bars are made up."""

import datetime as dt
import glob

import pytest

from barlake.plans import upkeep
from barlake.sources.store import BarStore
from tests.bars import bar, frame, random_bars
from tests.oracle import assert_same, data_dir, duck, normalise

T = dt.datetime
NAMES = ["007", "7", "abc", "ABC", " a b ", "A&B", "a+b", "50%", "x/y", "k=v", "~", "", "_x", ".y", "..", "*", "株式", "é" * 90, "é" * 91]


def plain(df):
    return normalise(df.select("ticker", "date_time", "open", "close", "year").collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_bars_come_back(spark, scale):
    tables = data_dir(scale)
    assert_same(upkeep.store_by_ticker(spark, tables), duck(tables), "SELECT * FROM price_bars")


def test_any_name_is_read_back_and_found_alone(spark, scratch_dir):
    rows = [bar(name, T(2025, m, 3, 9), float(i), None) for i, name in enumerate(NAMES) for m in (1, 1, 2)] + [bar("7", None, 1.0, 2.0)]
    store = BarStore(spark, scratch_dir, by_ticker=True)
    for _ in range(2):
        store.replace_bars(frame(spark, rows))
        assert plain(store.bars()) == plain(frame(spark, rows))
    for name in NAMES:
        found = store.ticker_bars([name])
        assert {r.ticker for r in found.collect()} == {name}
    assert store.ticker_bars(["abc", "7"], [2025], [1]).count() == 4
    store.replace_bars(frame(spark, []))
    assert store.bars().count() == store.ticker_bars(["7"]).count() == 0


def test_other_tickers_are_not_read(spark, scratch_dir):
    store = BarStore(spark, scratch_dir, by_ticker=True)
    rows = random_bars(3)
    store.replace_bars(frame(spark, rows))
    found = store.ticker_bars(["007"])
    plan = found._jdf.queryExecution().executedPlan()
    assert found.count() == sum(r[0] == "007" for r in rows)
    assert "ticker_folder" in plan.toString().split("PartitionFilters")[1].split("]")[0]
    # Few files for each ticker and month.
    months = {(r[0], r[2], r[3]) for r in rows}
    assert len(glob.glob(f"{store.bars_path}/*/*/*/*.parquet")) <= len(months) + 8


def test_both_layouts_side_by_side(spark, scratch_dir):
    old, new = random_bars(4, 60), random_bars(5, 60)
    BarStore(spark, scratch_dir).write_bars(frame(spark, old), 0)
    flat = f"{scratch_dir}/bars"
    store = BarStore(spark, f"{scratch_dir}/new", by_ticker=True).attach([flat])
    store.write_bars(frame(spark, new), 1)
    assert plain(store.bars()) == plain(frame(spark, old + new))
    assert plain(store.ticker_bars(["B B"])) == plain(frame(spark, [r for r in old + new if r[0] == "B B"]))
