"""Streaming jobs on made-up landed files and bar files, across restarts."""

import datetime as dt
import json
import os


from barlake.operators import reports as report_ops
from barlake.plans import reports
from barlake.streaming import movers
from tests.bars import bar, frame
from tests.oracle import data_dir

T = dt.datetime
HEADER = "date,open,high,low,close,volume\n"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_live_movers_revise_a_day_with_late_rows(spark, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    state = os.path.join(scratch_dir, "state")
    ckpt = os.path.join(scratch_dir, "ckpt")
    first = [bar("A", T(2025, 1, 17, 8, 15), 10.0, 10.0), bar("A", T(2025, 1, 17, 9, 0), 10.0, 11.0),
             bar("B", T(2025, 1, 17, 8, 15), 10.0, 12.0)]
    frame(spark, first).write.mode("append").parquet(source)
    movers.start_live_movers(spark, source, state, ckpt).awaitTermination()
    got = [(r["rank"], r["ticker"]) for r in movers.live_movers(spark, state).orderBy("rank").collect()]
    assert got == [(1, "B"), (2, "A")]
    late = [bar("A", T(2025, 1, 17, 14, 0), 10.0, 15.0), bar("A", T(2025, 1, 16, 9, 0), 10.0, 10.5)]
    frame(spark, late).write.mode("append").parquet(source)
    movers.start_live_movers(spark, source, state, ckpt).awaitTermination()  # restart from the checkpoint
    rows = movers.live_movers(spark, state).collect()
    day = sorted((r["rank"], r["ticker"], r["profit_pct"]) for r in rows if r["date"] == dt.date(2025, 1, 17))
    assert day == [(1, "A", "50.00%"), (2, "B", "20.00%")]
    want = report_ops.top_movers(frame(spark, first + late), "2025-01-16", "SingleDay").collect()
    prev = [(r["ticker"], r["profit_pct"]) for r in rows if r["date"] == dt.date(2025, 1, 16)]
    assert prev == [(w["ticker"], w["profit_pct"]) for w in want]


def test_live_movers_keep_one_file_per_date(spark, scratch_dir):
    source, state, ckpt = (os.path.join(scratch_dir, name) for name in ("source", "state", "ckpt"))
    for hour in (9, 15):
        # Made-up bars of 40 tickers on 3 dates, which spread over all partitions of the stream's state.
        rows = [bar(f"T{i}", T(2025, 1, day, hour), 10.0, 10.0 + i) for i in range(40) for day in (15, 16, 17)]
        frame(spark, rows).write.mode("append").parquet(source)
        movers.start_live_movers(spark, source, state, ckpt).awaitTermination()
    for table in ("daily", "movers"):
        files = [f for _, _, names in os.walk(os.path.join(state, table)) for f in names if f.endswith(".parquet")]
        assert len(files) == 3
    assert movers.live_movers(spark, state).where("rank = 1 and ticker = 'T39'").count() == 3


def test_json_export_round_trips(spark):
    tables = data_dir("sf0.01")
    report = reports.top_past_week(spark, tables).collect()
    exported = reports.json_export(spark, tables).collect()
    assert len(exported) == len(report)
    by_ticker = {r["ticker"]: r for r in report}
    for row in exported:
        obj = json.loads(row["json"])
        want = by_ticker[row["ticker"]].asDict()
        assert list(obj) == [k for k, v in want.items() if v is not None]
        for k, v in want.items():
            if v is None:
                continue
            if isinstance(v, dt.datetime):
                assert dt.datetime.fromisoformat(obj[k].replace("Z", "+00:00")).replace(tzinfo=None) == v
            else:
                assert obj[k] == v
