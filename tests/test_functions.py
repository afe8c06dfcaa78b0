"""Column functions on small rows built here, including malformed values."""

import datetime as dt

import pytest

from barlake.functions import (
    business_day,
    calendar_parts,
    folder_date,
    iso_date_or_null,
    profit_label,
    profit_value,
    ticker_of,
    timeframe_start,
    valid_time_of_day,
)
from barlake.operators.reports import frame_start

D = dt.date

FRAME_CASES = [
    ("SingleDay", D(2025, 2, 7), D(2025, 2, 7)),
    ("PastWeek", D(2025, 2, 7), D(2025, 1, 31)),
    ("PastMonth", D(2024, 3, 31), D(2024, 2, 29)),
    ("PastMonth", D(2024, 2, 29), D(2024, 1, 29)),
    ("YearToDate", D(2025, 2, 7), D(2025, 1, 1)),
    ("PastYear", D(2024, 2, 29), D(2023, 2, 28)),
    ("HistoricalToDate", D(2025, 2, 7), D(2015, 2, 2)),
]


@pytest.mark.parametrize("frame,target,start", FRAME_CASES)
def test_timeframe_start(spark, frame, target, start):
    row = spark.createDataFrame([(target, frame)], "t date, f string").select(
        timeframe_start("t", "f").alias("s")).first()
    assert row["s"] == start
    assert frame_start(target, frame) == start


def test_unknown_frame(spark):
    row = spark.createDataFrame([(D(2025, 2, 7), "singleday")], "t date, f string").select(
        timeframe_start("t", "f").alias("s")).first()
    assert row["s"] is None
    with pytest.raises(ValueError):
        frame_start(D(2025, 2, 7), "Weekly")


def test_business_day(spark):
    # 2025-02-07 is a Friday.
    days = [D(2025, 2, 7), D(2025, 2, 8), D(2025, 2, 9), D(2025, 2, 10), D(2025, 2, 5)]
    rows = spark.createDataFrame([(d,) for d in days], "d date").select(
        "d", business_day("d", True).alias("n"), business_day("d", False).alias("p")).collect()
    got = {r["d"]: (r["n"], r["p"]) for r in rows}
    assert got[D(2025, 2, 7)] == (D(2025, 2, 10), D(2025, 2, 6))
    assert got[D(2025, 2, 8)] == (D(2025, 2, 10), D(2025, 2, 7))
    assert got[D(2025, 2, 9)] == (D(2025, 2, 10), D(2025, 2, 7))
    assert got[D(2025, 2, 10)] == (D(2025, 2, 11), D(2025, 2, 7))
    assert got[D(2025, 2, 5)] == (D(2025, 2, 6), D(2025, 2, 4))


def test_folder_dates(spark):
    names = ["stocks_2025_02_03", "stocks_2025_02_30", "manual_upload", "stocks_2025_02_03_retry",
             "stocks_historical_to_2025_01_31", "x2025_01_02y2025_01_03"]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(
        "n", folder_date("n", True).alias("a"), folder_date("n", False).alias("f")).collect()
    got = {r["n"]: (r["a"], r["f"]) for r in rows}
    assert got["stocks_2025_02_03"] == (D(2025, 2, 3), D(2025, 2, 3))
    assert got["stocks_2025_02_30"] == (None, None)
    assert got["manual_upload"] == (None, None)
    assert got["stocks_2025_02_03_retry"] == (None, D(2025, 2, 3))
    assert got["stocks_historical_to_2025_01_31"] == (D(2025, 1, 31), D(2025, 1, 31))
    assert got["x2025_01_02y2025_01_03"] == (D(2025, 1, 3), D(2025, 1, 2))


def test_iso_dates_and_times(spark):
    texts = ["2025-04-18", " 2025-04-18", "2025/05/01", "2025-02-30", "2025-1-5", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", iso_date_or_null("t").alias("d")).collect()
    assert {r["t"]: r["d"] for r in rows} == {
        "2025-04-18": D(2025, 4, 18), " 2025-04-18": None, "2025/05/01": None,
        "2025-02-30": None, "2025-1-5": None, None: None}
    times = ["12:00:00", "23:59:59", "24:00:00", "12:00", "9:00:00", "12:60:00"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(
        "t", valid_time_of_day("t").alias("ok")).collect()
    assert [r["ok"] for r in rows] == [True, True, False, False, False, False]


def test_tickers_from_paths(spark):
    paths = ["landing/b/M&M X+Y.csv", "landing/b/007.csv", "landing/b/notes.txt", "landing/b/a.csv.bak",
             "landing/b/abc.CSV"]
    rows = spark.createDataFrame([(p,) for p in paths], "p string").select("p", ticker_of("p").alias("t")).collect()
    assert [r["t"] for r in rows] == ["M&M X+Y", "007", None, None, None]


def test_profit_and_labels(spark):
    rows = spark.createDataFrame(
        [(100.0, 112.5), (0.0, 5.0), (None, 5.0), (10.0, None)], "o double, c double"
    ).select(profit_value("o", "c").alias("v")).collect()
    assert [r["v"] for r in rows] == [12.5, None, None, None]
    labels = spark.createDataFrame([(0.125,), (0.375,), (1234.5,), (-0.001,), (None,)], "x double").select(
        profit_label("x").alias("l")).collect()
    assert [r["l"] for r in labels] == ["0.12%", "0.38%", "1,234.50%", "-0.00%", None]


def test_calendar_parts_in_utc(spark):
    # A bar at 00:15 market time (UTC+01:00) falls on the previous UTC date.
    ts = dt.datetime(2025, 2, 4, 23, 15, 0)
    parts = calendar_parts("ts")
    row = spark.createDataFrame([(ts,)], "ts timestamp").select(*[v.alias(k) for k, v in parts.items()]).first()
    assert (row["year"], row["month"], row["date"], row["time"]) == (2025, 2, D(2025, 2, 4), "23:15:00")
