"""Report answers before and after a merge of corrected bars. Tickers, bars and requests are made up."""

import datetime as dt
import re

import pytest

from barlake.operators import deliveries as delivery_ops
from barlake.operators.deliveries import landed_months, latest_deliveries, restated_bars, without_keys
from barlake.plans import restatements
from barlake.schemas import BAR_ROWS, LANDED_FILES, REPORT_REQUESTS
from tests.bars import bar, frame
from tests.oracle import assert_same, data_dir, duck

T = dt.datetime


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restatements_match_duckdb(spark, scale):
    tables = data_dir(scale)
    assert_same(restatements.report_restatements(spark, tables), duck(tables), restatements.REPORT_RESTATEMENTS_SQL)


def test_a_correction_moves_the_tickers_it_overtakes(spark):
    day = T(2025, 1, 7, 9)
    bars = frame(spark, [bar("A", day, 10.0, 11.0), bar("B", day, 10.0, 12.0), bar("C", day, 10.0, 10.0), bar("A", T(2025, 1, 6, 9), 1.0, 1.0)])
    fields = REPORT_REQUESTS.fieldNames()
    asked = [{"request_id": 1, "target_date": "2025-01-07"}, {"request_id": 2, "target_date": "2025-01-06"}]
    common = {"requested_at": T(2025, 1, 8), "time_frame": "SingleDay"}
    requests = spark.createDataFrame([tuple((common | a).get(f) for f in fields) for a in asked], REPORT_REQUESTS)
    files = spark.createDataFrame([], LANDED_FILES)

    def answers(*rows):
        raw = spark.createDataFrame([(f"landing/d/{t}.csv", day, o, None, None, c, None) for t, o, c in rows], BAR_ROWS)
        return sorted(tuple(r) for r in restatements.restated_answers(requests, bars, restated_bars(latest_deliveries(raw, files), bars)).collect())

    assert answers(("A", 10.0, 13.0)) == [(1, "A", 2, 1, "10.00%", "30.00%"), (1, "B", 1, 2, "20.00%", "20.00%")]
    assert answers(("D", 10.0, 9.0)) == [(1, "D", None, 4, None, "-10.00%")]
    assert answers(("A", 10.0, 11.0)) == answers() == []


def test_rows_are_dealt_over_tasks_before_they_are_sorted(spark):
    day = T(2025, 1, 7, 9)
    raw = spark.createDataFrame([("landing/d/A.csv", day, 1.0, None, None, 2.0, None)], BAR_ROWS)
    deliveries = latest_deliveries(raw, spark.createDataFrame([], LANDED_FILES))
    changes = restated_bars(deliveries.checkpoint(), frame(spark, [bar("A", day, 1.0, 1.0)]))
    for rows in (deliveries, changes):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        *_, last = re.finditer(r"Aggregate\(keys?=\[ticker", plan)
        assert plan.rindex("Exchange hashpartitioning(ticker") > last.start()


def test_bars_stay_where_they_are_if_few_are_replaced(spark, monkeypatch):
    day, later = T(2025, 1, 7, 9), T(2025, 1, 7, 10)
    # A repeated bar, one without a time and one without a ticker.
    bars = frame(spark, [bar("A", day, 1.0, 1.0), bar("A", day, 1.0, 2.0), bar("A", later, 3.0, 3.0), bar("A", None, 4.0, 4.0), bar(None, day, 5.0, 5.0)])
    keys = spark.createDataFrame([("A", day), ("A", day), ("B", later)], "ticker string, date_time timestamp")
    few = without_keys(bars, keys)
    assert "Exchange hashpartitioning" not in few._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(delivery_ops, "FEW_KEYS", 2)
    many = without_keys(bars, keys)
    assert "broadcast" not in many._jdf.queryExecution().analyzed().toString()
    assert sorted(r.open for r in few.collect()) == sorted(r.open for r in many.collect()) == [3.0, 4.0, 5.0]


def test_months_of_landed_bars_are_those_of_their_deliveries(spark):
    rows = [("landing/d/A.csv", T(2025, 1, 31, 9)), ("landing/d/A.csv", None), ("landing/d/B.csv", T(2024, 12, 2, 9)), ("landing/d/C.txt", T(2023, 5, 2, 9)), ("D.csv", T(2024, 12, 3, 9))]
    raw = spark.createDataFrame([(path, time, 1.0, None, None, 2.0, None) for path, time in rows], BAR_ROWS)
    found = {(r.date_time.year, r.date_time.month) for r in latest_deliveries(raw, spark.createDataFrame([], LANDED_FILES)).collect()}
    assert landed_months(raw) == found == {(2025, 1), (2024, 12)}
