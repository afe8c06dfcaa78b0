"""Streaming volume alerts on made-up bars, with late, repeated and redelivered rows."""

import datetime as dt

import pytest

from barlake.schemas import BAR_ROWS
from barlake.streaming import alerts
from tests.bars import bar, frame
from tests.oracle import assert_same, data_dir, duck, normalise

T = dt.datetime


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("k", [2, 6])
def test_alerts_match_duckdb(spark, scale, k):
    tables = data_dir(scale)
    assert_same(alerts.stream_volume_alerts(spark, tables, k), duck(tables), alerts.STREAM_VOLUME_ALERTS_SQL.format(k=k))


def test_restarts_neither_lose_nor_double_alerts(spark, scratch_dir):
    stored = [bar(t, T(2025, 1, 2, 9, i), 1.0, 1.0, v) for t in ("A", "_B") for i, v in enumerate([90, 100, 110])]
    stored += [bar("still", T(2025, 1, 2, 9, i), 1.0, 1.0, 5) for i in range(3)]
    usual = alerts.usual_volumes(frame(spark, stored))
    usual.write.parquet(f"{scratch_dir}/usual")
    path = lambda t: f"landing/d/{t}.csv"
    waves = [
        [(path("A"), T(2025, 1, 3, 9), 500), (path("A"), T(2025, 1, 3, 9), 700), (path("A"), T(2025, 1, 3, 10), 120)],
        [(path("A"), T(2025, 1, 3, 9), 600), (path("_B"), T(2025, 1, 3, 8), 900), (path("A"), T(2025, 1, 2, 8), 900)],
        [(path("still"), T(2025, 1, 3, 9), 900), (path("new"), T(2025, 1, 3, 9), 900), ("landing/d/A.txt", T(2025, 1, 4), 900), (path("A"), None, 900)],
    ]
    for wave in waves:
        rows = [(p, time, 1.0, 1.0, 1.0, 1.0, volume) for p, time, volume in wave]
        spark.createDataFrame(rows, BAR_ROWS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/rows")
        stream = spark.readStream.schema(BAR_ROWS).parquet(f"{scratch_dir}/rows")
        alerts.start_volume_alerts(stream, spark.read.parquet(f"{scratch_dir}/usual"), f"{scratch_dir}/alerts", f"{scratch_dir}/checkpoint").awaitTermination()
    expected = [("A", T(2025, 1, 3, 9), 700, 60.0), ("_B", T(2025, 1, 3, 8), 900, 80.0)]
    assert normalise(alerts.volume_alerts(spark, f"{scratch_dir}/alerts").collect()) == normalise(expected)


def test_without_stored_bars_nothing_alerts(spark, scratch_dir):
    assert alerts.usual_volumes(frame(spark, [])).count() == 0
