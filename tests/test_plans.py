"""Physical plans: one scan and no join for a report, filters reach the scan, partitions prune."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from barlake.operators import reports as report_ops
from barlake.operators.reconcile import to_store_layout
from barlake.sources.store import BarStore, partitioned_scan
from barlake.sources.tables import read_table
from tests.oracle import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_is_one_scan_without_joins(spark):
    bars = read_table(spark, data_dir("sf0.01"), "price_bars")
    report = report_ops.top_movers(bars, "2025-01-20", "PastWeek", validate=False)
    text = plan(report)
    assert "Join" not in text
    assert text.count("Scan parquet ") == 2  # the tree line and its detail section
    pushed = text[text.index("PushedFilters: ["):].split("\n")[0]
    for f in ("IsNotNull(date_time)", "GreaterThanOrEqual(date,2025-01-13)", "LessThanOrEqual(date,2025-01-20)",
              "Or(IsNull(year)"):
        assert f in pushed, pushed
    assert "TakeOrderedAndProject" in text


def test_store_prunes_month_partitions(spark, scratch_dir):
    store = BarStore(spark, scratch_dir)
    store.write_bars(read_table(spark, data_dir("sf0.01"), "price_bars"), None, mode="overwrite")
    report = report_ops.top_movers(store.bars(), "2025-01-20", "PastWeek", validate=False)
    text = plan(report)
    assert "PartitionFilters: [" in text and "PartitionFilters: []" not in text
    scan = partitioned_scan(store.bars(), years=[2025], months=[1])
    assert "PartitionFilters: []" not in plan(scan)
    assert scan.count() == read_table(spark, data_dir("sf0.01"), "price_bars").where(
        (F.col("year") == 2025) & (F.col("month") == 1)).count()


def test_store_layout_roundtrip(spark, scratch_dir):
    bars = read_table(spark, data_dir("odd"), "price_bars").where(F.col("date_time").isNotNull())
    store = BarStore(spark, scratch_dir)
    store.write_bars(to_store_layout(bars), 3, mode="overwrite")
    back = store.bars()
    assert back.count() == bars.count()
    assert back.where(F.col("run_id") != 3).count() == 0
    row = back.orderBy("ticker", "date_time").first()
    assert row["date"] == row["date_time"].date() and isinstance(row["date"], dt.date)


def test_no_job_plans_a_nested_loop_or_cartesian_join(spark):
    from barlake.cli import jobs
    from barlake.plans import audits, bookkeeping, profile, reports

    read_only = [fn for name, fn in jobs().items()
                 if fn.__module__ in (reports.__name__, profile.__name__, audits.__name__, bookkeeping.__name__)
                 and name not in ("skip_dates_add", "skip_dates_remove", "coverage_merge", "ledger_mark_processed",
                                  "request_validation", "report_request_batch", "bar_validation_quarantine")]
    assert len(read_only) > 30
    for job in read_only:
        text = plan(job(spark, data_dir("sf0.01")))
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text, job.__name__
