"""Alerts for minutes with unusually high volume, raised while bar files arrive.

Each micro-batch writes its alerts to a folder of its own. A batch that is repeated after a
restart replaces that folder, and readers merge the alerts of a bar that was delivered more
than once, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.functions.paths import is_csv, ticker_of
from barlake.operators.profile import volume_profile
from barlake.schemas import BAR_ROWS
from barlake.session import new_job_dir, prepare_session
from barlake.sources.tables import read_table, table_path

ALERTS = "ticker string, date_time timestamp, volume long, score double"

STREAM_VOLUME_ALERTS_SQL = """
WITH u AS (SELECT ticker, avg(volume) AS m, stddev_samp(volume) AS s FROM price_bars GROUP BY ticker),
n AS (SELECT regexp_extract(file_path, '([^/]*)\\.csv$', 1) AS ticker, date AS date_time, max(volume) AS volume FROM bar_rows
      WHERE file_path LIKE '%.csv' AND volume IS NOT NULL AND date > (SELECT max(date_time) FROM price_bars) GROUP BY ALL)
SELECT ticker, date_time, volume, (volume - m) / s AS score FROM n JOIN u USING (ticker) WHERE s > 0 AND volume > m + {k} * s
"""


def usual_volumes(bars: DataFrame) -> DataFrame:
    """``ticker, avg_volume, std_volume, last_dt``: what is usual for each ticker, and the last bar of all."""
    last = bars.agg(F.max("date_time")).first()[0]
    usual = volume_profile(bars).where(F.col("std_volume") > 0)
    return usual.select("ticker", "avg_volume", "std_volume", F.lit(last).cast("timestamp").alias("last_dt"))


def start_volume_alerts(rows: DataFrame, usual: DataFrame, alerts_dir: str, checkpoint: str, k: float = 6.0,
                        available_now: bool = True, processing_time: str = "30 seconds") -> StreamingQuery:
    """Start writing alerts for ``rows``, a stream of landed bar rows, to ``alerts_dir``.

    A new bar alerts if its volume lies more than ``k`` standard deviations above the mean.
    ``usual`` must stay the same over restarts. Nothing is too late to alert.
    """
    high = (
        rows.where(is_csv("file_path") & F.col("volume").isNotNull())
        .select(ticker_of("file_path").alias("ticker"), F.col("date").alias("date_time"), "volume")
        .join(usual, "ticker")
        .where((F.col("date_time") > F.col("last_dt")) & (F.col("volume") > F.col("avg_volume") + k * F.col("std_volume")))
        .select("ticker", "date_time", "volume", ((F.col("volume") - F.col("avg_volume")) / F.col("std_volume")).alias("score"))
    )

    def write(found: DataFrame, batch_id: int) -> None:
        (
            found.groupBy("ticker", "date_time").agg(F.max("volume").alias("volume"), F.max("score").alias("score"))
            .write.mode("overwrite").parquet(f"{alerts_dir}/batch_id={batch_id}")
        )

    writer = high.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def volume_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """All alerts so far, one for each bar."""
    found = spark.read.schema(ALERTS).option("basePath", alerts_dir).parquet(f"{alerts_dir}/*")
    return found.groupBy("ticker", "date_time").agg(F.max("volume").alias("volume"), F.max("score").alias("score"))


def stream_volume_alerts(spark: SparkSession, tables_dir: str, k: float = 6.0, work_dir: str | None = None) -> DataFrame:
    """Read the landed rows as a stream and alert on minutes far above their ticker's usual volume.

    With ``work_dir``, a later call goes on where the last one stopped.
    """
    prepare_session(spark)
    work = work_dir or new_job_dir(spark, "volume-alerts")
    # Kept as first written, so that all parts of the stream compare with the same volumes.
    usual_volumes(read_table(spark, tables_dir, "price_bars")).write.mode("ignore").parquet(f"{work}/usual")
    # Streams read folders; the braces make the path a pattern, which may also name a single file.
    rows = spark.readStream.schema(BAR_ROWS).parquet(table_path(tables_dir, "{bar_rows}"))
    start_volume_alerts(rows, spark.read.parquet(f"{work}/usual"), f"{work}/alerts", f"{work}/checkpoint", k).awaitTermination()
    return volume_alerts(spark, f"{work}/alerts")
