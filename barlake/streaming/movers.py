"""Each trading day's top ten movers, kept current while bars stream in.

A streaming aggregation keeps every (date, ticker)'s boundary bars in the
checkpointed state store; rows may arrive in any order and at any lateness
(there is no watermark), and a late row revises its day. Each micro-batch
upserts the changed (date, ticker) summaries into a daily table partitioned
by date and re-ranks only the dates it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.bars import first_last_aggs, unpack_first_last
from barlake.operators.ranking import rank_within
from barlake.operators.reports import labelled
from barlake.schemas import BARS

TOP = 10
SUMMARY_COLUMNS = ["date", "ticker", "first_dt", "first_open", "last_dt", "last_close"]


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


SUMMARY_SCHEMA = ("ticker string, first_dt timestamp, first_open double, last_dt timestamp, "
                  "last_close double, date date")
MOVERS_SCHEMA = ("rank int, ticker string, first_open double, last_close double, profit_pct string, "
                 "date date")


def start_live_movers(spark: SparkSession, source_dir: str, state_root: str, checkpoint: str,
                      available_now: bool = True, processing_time: str = "30 seconds",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start maintaining ``<state_root>/movers`` from bars arriving as Parquet files in ``source_dir``."""
    summary_path = f"{state_root.rstrip('/')}/daily"
    movers_path = f"{state_root.rstrip('/')}/movers"
    reader = spark.readStream.schema(BARS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    daily = (
        reader.parquet(source_dir)
        .where(F.col("date_time").isNotNull() & F.col("date").isNotNull())
        .groupBy("date", "ticker")
        .agg(*first_last_aggs())
    )

    def upsert(changed: DataFrame, batch_id: int) -> None:
        changed = changed.select("date", "ticker", *unpack_first_last()).checkpoint(eager=True)
        dates = changed.select("date").distinct()
        old = _read(spark, summary_path, SUMMARY_SCHEMA)
        kept = old.join(F.broadcast(dates), "date", "left_semi").join(
            changed.select("date", "ticker"), ["date", "ticker"], "left_anti"
        )
        # One row per ticker and date; a date in one partition is one file in each table.
        merged = (
            kept.select(*SUMMARY_COLUMNS).unionByName(changed.select(*SUMMARY_COLUMNS))
            .repartition("date").checkpoint(eager=True)
        )
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(summary_path))
        ranked = rank_within(labelled(merged), ["date"], limit=TOP)
        (ranked.select("date", F.col("rank").cast("int").alias("rank"), "ticker", "first_open",
                       "last_close", "profit_pct")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(movers_path))

    writer = daily.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    # The state has one small row per ticker and date, while every partition of it costs files in each
    # micro-batch. A new checkpoint keeps the number of partitions it was started with.
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def live_movers(spark: SparkSession, state_root: str) -> DataFrame:
    """The current top movers of every date."""
    return _read(spark, f"{state_root.rstrip('/')}/movers", MOVERS_SCHEMA).select(
        "date", "rank", "ticker", "first_open", "last_close", "profit_pct"
    )
