"""Top-N reports on small stores built here."""

import datetime as dt
import re

import pytest

from barlake.operators import bars as bar_ops
from barlake.operators import reports as report_ops
from barlake.operators.bars import period_summary
from tests.bars import bar, brute_top, frame, random_bars

T = dt.datetime


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_boundary_ties_take_largest_non_null(spark):
    rows = [
        bar("A", T(2025, 1, 17, 8, 15), 10.0, 11.0),
        bar("A", T(2025, 1, 17, 8, 15), 12.0, 11.0),
        bar("A", T(2025, 1, 17, 8, 15), None, 11.0),
        bar("A", T(2025, 1, 17, 14, 0), 10.0, 20.0),
        bar("A", T(2025, 1, 17, 14, 0), 10.0, None),
        bar("A", T(2025, 1, 17, 14, 0), 10.0, 18.0),
    ]
    got = _rows(report_ops.top_movers(frame(spark, rows), "2025-01-17", "SingleDay"))
    assert got == [("A", T(2025, 1, 17, 8, 15), T(2025, 1, 17, 14, 0), 12.0, 20.0, "66.67%")]


def test_null_zero_and_ties_order(spark):
    rows = [
        bar("Z0", T(2025, 1, 17, 8, 15), 0.0, 5.0),      # zero open: NULL return, ranked last
        bar("NB", T(2025, 1, 17, 8, 15), None, 5.0),     # NULL boundary price stays NULL
        bar("B", T(2025, 1, 17, 8, 15), 10.0, 11.0),     # ties with A on return; ticker decides
        bar("A", T(2025, 1, 17, 9, 15), 20.0, 22.0),
        bar("S", T(2025, 1, 17, 10, 0), 50.0, 40.0),     # a single bar
    ]
    got = _rows(report_ops.top_movers(frame(spark, rows), "2025-01-17", "SingleDay", num_of_stocks=0))
    assert [r[0] for r in got] == ["A", "B", "S", "NB", "Z0"]
    assert got[0][5] == "10.00%" and got[2][5] == "-20.00%"
    assert got[3][3] is None and got[3][5] is None
    assert got[4][5] is None
    two = _rows(report_ops.top_movers(frame(spark, rows), "2025-01-17", "SingleDay", num_of_stocks=2))
    assert [r[0] for r in two] == ["A", "B"]
    with pytest.raises(ValueError):
        report_ops.top_movers(frame(spark, rows), "2025-01-17", "SingleDay", num_of_stocks=-1)


def test_cutoff_includes_bar_at_cutoff(spark):
    rows = [
        bar("A", T(2025, 1, 17, 8, 15), 10.0, 10.0),
        bar("A", T(2025, 1, 17, 12, 0), 10.0, 15.0),
        bar("A", T(2025, 1, 17, 12, 0, 0, 1), 10.0, 30.0),
    ]
    got = _rows(report_ops.top_movers(frame(spark, rows), "2025-01-17", "SingleDay", target_time="12:00:00"))
    assert got[0][2] == T(2025, 1, 17, 12, 0) and got[0][4] == 15.0


def test_errors_and_weekend_target(spark):
    rows = [bar("A", T(2025, 1, 17, 8, 15), 10.0, 11.0)]
    df = frame(spark, rows)
    with pytest.raises(ValueError):
        report_ops.top_movers(df, "2015-02-01", "SingleDay")
    with pytest.raises(ValueError):
        report_ops.top_movers(df, "2025-01-18", "SingleDay")  # a Saturday with no bars
    got = _rows(report_ops.top_movers(df, "2025-01-19", "PastWeek"))  # a Sunday, week has data
    assert [r[0] for r in got] == ["A"]


def test_boundary_months_miss_interior_month(spark):
    rows = [
        bar("IN", T(2024, 6, 3, 8, 15), 10.0, 10.0),    # trades only in an interior month
        bar("A", T(2024, 1, 31, 8, 15), 10.0, 10.0),
        bar("A", T(2024, 7, 2, 8, 15), 10.0, 12.0),
        bar("A", T(2025, 1, 31, 8, 15), 10.0, 15.0),
    ]
    df = frame(spark, rows)
    full = _rows(report_ops.top_movers(df, "2025-01-31", "PastYear"))
    edge = _rows(report_ops.top_movers(df, "2025-01-31", "PastYear", boundary_months=True))
    assert {r[0] for r in full} == {"A", "IN"}
    assert [r[0] for r in edge] == ["A"]
    assert edge[0][1] == T(2024, 1, 31, 8, 15)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("time_frame", ["SingleDay", "PastWeek", "PastMonth", "YearToDate"])
def test_matches_brute_force(spark, seed, time_frame):
    rows = random_bars(seed)
    target = dt.date(2025, 1, 20)
    start = report_ops.frame_start(target, time_frame)
    want = brute_top(rows, start, target, 4)
    df = frame(spark, rows)
    if not want:
        return
    got = _rows(report_ops.top_movers(df, target, time_frame, num_of_stocks=4))
    assert [g[:5] for g in got] == [w[:5] for w in want]


@pytest.mark.parametrize("seed", [4, 5])
def test_window_summaries_match_single_windows(spark, seed):
    rows = random_bars(seed)
    df = frame(spark, rows)
    windows = spark.createDataFrame(
        [("a", dt.date(2025, 1, 1), dt.date(2025, 1, 20), None),
         ("b", dt.date(2025, 1, 13), dt.date(2025, 1, 20), T(2025, 1, 20, 8, 17)),
         ("c", dt.date(2025, 1, 20), dt.date(2025, 1, 20), T(2025, 1, 20, 8, 16))],
        "window_id string, start_date date, end_date date, cutoff_ts timestamp",
    )
    got = {(r["window_id"], r["ticker"]): tuple(r)[2:] for r in report_ops.window_summaries(df, windows).collect()}
    for wid, s, e, cut in [("a", dt.date(2025, 1, 1), dt.date(2025, 1, 20), None),
                           ("b", dt.date(2025, 1, 13), dt.date(2025, 1, 20), T(2025, 1, 20, 8, 17)),
                           ("c", dt.date(2025, 1, 20), dt.date(2025, 1, 20), T(2025, 1, 20, 8, 16))]:
        for t, first, last, fo, lc, _ in brute_top(rows, s, e, 100, cut):
            assert got[(wid, t)] == (first, last, fo, lc)
        assert len([k for k in got if k[0] == wid]) == len(brute_top(rows, s, e, 100, cut))


def test_leaderboard_ranks_each_frame(spark):
    rows = random_bars(7)
    lb = report_ops.all_frames_leaderboard(frame(spark, rows), "2025-01-20", 3).collect()
    for f in ("SingleDay", "PastWeek", "PastMonth", "YearToDate", "PastYear", "HistoricalToDate"):
        mine = sorted([r for r in lb if r["time_frame"] == f], key=lambda r: r["rank"])
        want = brute_top(rows, report_ops.frame_start(dt.date(2025, 1, 20), f), dt.date(2025, 1, 20), 3)
        assert [r["ticker"] for r in mine] == [w[0] for w in want]
        assert [r["rank"] for r in mine] == list(range(1, len(want) + 1))


def test_period_summary_keeps_all_tickers(spark):
    rows = random_bars(8)
    got = period_summary(frame(spark, rows), "2025-01-01", "2025-01-31").collect()
    want = brute_top(rows, dt.date(2025, 1, 1), dt.date(2025, 1, 31), 1000)
    assert sorted((r["ticker"], r["first_open"], r["last_close"]) for r in got) == sorted(
        (w[0], w[3], w[4]) for w in want)


def test_a_far_future_window_ends_with_the_stored_dates(spark):
    """The last possible date gives the last stored bars, without a row for every day until then."""
    df = frame(spark, [bar("A", dt.datetime(2025, 1, d, 9, 0), 1.0 * d, 2.0 * d) for d in (2, 3)])
    windows = spark.createDataFrame(
        [("far", dt.date(2025, 1, 3), dt.date(9999, 12, 31)), ("after", dt.date(2025, 1, 4), dt.date(9999, 12, 31))],
        "window_id string, start_date date, end_date date")
    got = report_ops.window_summaries(df, windows).collect()
    assert [(r["window_id"], r["first_open"], r["last_close"]) for r in got] == [("far", 3.0, 6.0)]


def test_many_windows_are_dealt_over_tasks(spark, monkeypatch):
    # Made-up bars: 6 tickers on 4 dates.
    bars = frame(spark, [bar(f"T{i}", dt.datetime(2025, 1, day, 9, i), 10.0, 10.0 + i) for i in range(6) for day in (14, 15, 16, 17)])
    windows = spark.createDataFrame(
        [(f"w{i}", dt.date(2025, 1, 14), dt.date(2025, 1, 17), dt.datetime(2025, 1, 17, 9, i) if i % 2 else None) for i in range(10)],
        "window_id string, start_date date, end_date date, cutoff_ts timestamp")
    whole = sorted(report_ops.window_summaries(bars, windows).collect())
    monkeypatch.setattr(report_ops, "ROWS_PER_TASK", 5)
    dealt = report_ops.window_summaries(bars, windows)
    # 10 windows of 6 tickers make 60 rows: 13 tasks, however small the daily summary is.
    assert "hashpartitioning(ticker, 13)" in re.sub(r"#\d+", "", dealt._jdf.queryExecution().executedPlan().toString())
    assert sorted(dealt.collect()) == whole and len(whole) == 60


def test_bars_of_cutoff_days_are_shuffled_once(spark):
    # Made-up bars: a repeated one, one at the cutoff, one after it and one without an open.
    day = dt.datetime(2025, 1, 17, 9)
    minute = dt.timedelta(minutes=1)
    bars = frame(spark, [
        bar("A", day, 1.0, 1.5), bar("A", day, 2.0, 1.0), bar("A", day + minute, 3.0, None), bar("A", day + minute, 3.0, 4.0),
        bar("A", day + 2 * minute, 5.0, 6.0), bar("B", day + 2 * minute, None, 7.0), bar("C", None, 8.0, 8.0)])
    date = day.date()
    windows = spark.createDataFrame(
        [("a", date, date, day + minute), ("b", dt.date(2025, 1, 10), date, day + minute), ("c", date, date, day + 2 * minute), ("d", date, date, None), ("e", date, date, day - minute)],
        "window_id string, start_date date, end_date date, cutoff_ts timestamp")
    pieces = report_ops.cutoff_day_pieces(bars, windows, [date])
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    window = plan.index("Window [")
    assert "Exchange" not in plan[window:plan.index("Aggregate(", window)]
    assert sorted(tuple(r) for r in pieces.collect()) == [
        ("a", "A", day, day + minute, 2.0, 4.0), ("b", "A", day, day + minute, 2.0, 4.0),
        ("c", "A", day, day + 2 * minute, 2.0, 6.0), ("c", "B", day + 2 * minute, day + 2 * minute, None, 7.0)]


@pytest.mark.parametrize("summary", [
    bar_ops.boundary_summary, bar_ops.daily_bars, bar_ops.daily_summary,
    lambda bars: bar_ops.boundary_summary(bars, keys=("ticker", "date", "date_time")),
])
def test_bars_are_dealt_over_tasks_before_they_are_sorted(spark, summary):
    day = dt.datetime(2025, 1, 6, 9)
    plan = summary(frame(spark, [bar("A", day, 1.0, 2.0)]))._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange hashpartitioning(ticker") > max(plan.rindex("Aggregate("), plan.rindex("Sort ["))
