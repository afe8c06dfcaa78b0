"""Which answers to report requests change once corrected and late bars are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.deliveries import landed_months, latest_deliveries, restated_bars, without_keys
from barlake.operators.reconcile import KEY, to_store_layout
from barlake.operators.requests import validate_requests
from barlake.plans.reports import REPORT_REQUEST_BATCH_SQL, request_windows, served_requests
from barlake.plans.upkeep import LATEST_DELIVERY_MERGE_SQL
from barlake.schemas import BARS
from barlake.session import prepare_session
from barlake.sources.tables import read_table

REPORT_RESTATEMENTS_SQL = f"""
WITH changes AS ({LATEST_DELIVERY_MERGE_SQL}),
merged AS (
  SELECT ticker, date_time, date, open, close FROM price_bars ANTI JOIN changes USING (ticker, date_time)
  UNION ALL SELECT ticker, date_time, CAST(timezone('UTC', date_time) AS DATE), open, close FROM changes),
old AS ({REPORT_REQUEST_BATCH_SQL.format()}),
new AS ({REPORT_REQUEST_BATCH_SQL.format().replace("price_bars", "merged")})
SELECT request_id, ticker, old.rank AS old_rank, new.rank AS new_rank, old.profit_pct AS old_profit_pct, new.profit_pct AS new_profit_pct
FROM old FULL JOIN new USING (request_id, ticker)
WHERE old.rank IS DISTINCT FROM new.rank OR old.profit_pct IS DISTINCT FROM new.profit_pct
"""


def restated_answers(requests: DataFrame, bars: DataFrame, changes: DataFrame) -> DataFrame:
    """Requests and tickers whose rank or return differs once ``changes`` are merged into ``bars``.

    ``changes`` has the values of added and restated bars. Only windows that hold a date of
    such a bar, before or after the merge, are answered.
    """
    replaced = bars.join(changes.select(*KEY), KEY, "left_semi").select(*KEY, "date").distinct().checkpoint(eager=True)
    # One row per calendar day at most.
    dates = [r[0] for r in replaced.select("date").union(to_store_layout(changes).select("date")).distinct().collect() if r[0]]
    touched = F.exists(F.array(*map(F.lit, sorted(dates))).cast("array<date>"), lambda d: d.between(F.col("start_date"), F.col("target")))
    asked = request_windows(validate_requests(requests)).where(touched)
    merged = without_keys(bars, replaced.select(*KEY)).unionByName(to_store_layout(changes))
    old, new = (
        served_requests(b, asked).select("request_id", "ticker", F.col("rank").alias(f"{side}_rank"), F.col("profit_pct").alias(f"{side}_profit_pct"))
        for side, b in (("old", bars), ("new", merged))
    )
    same = F.col("old_rank").eqNullSafe(F.col("new_rank")) & F.col("old_profit_pct").eqNullSafe(F.col("new_profit_pct"))
    return old.join(new, ["request_id", "ticker"], "full_outer").where(~same).select(
        "request_id", "ticker", "old_rank", "new_rank", "old_profit_pct", "new_profit_pct")


def report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the answers to all requests before and after a merge of what landed; the bars stay as they are."""
    prepare_session(spark)
    bars, raw, files, requests = (
        read_table(spark, tables_dir, t) for t in ("price_bars", "bar_rows", "landed_files", "report_requests"))
    bars = bars.select(*BARS.fieldNames())
    changes = restated_bars(latest_deliveries(raw, files), bars, landed_months(raw)).checkpoint(eager=True)
    return restated_answers(requests, bars, changes)
