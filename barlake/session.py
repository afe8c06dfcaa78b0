"""Session conventions shared by every job.

Calendar parts (date, time of day, year, month) are derived in UTC, so jobs
pin the session time zone. Jobs that write intermediate tables put them under
the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

MARKET_CALENDAR_TZ = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Derive calendar parts and parse times in UTC."""
    spark.conf.set("spark.sql.session.timeZone", MARKET_CALENDAR_TZ)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Uses the session's checkpoint directory. Only a local-mode session without
    one gets a private temporary folder; a cluster session must name a shared
    folder, because executors on other hosts cannot see a local one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="barlake-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def prepare_session(spark: SparkSession) -> SparkSession:
    """UTC calendar parts and a checkpoint folder for cutting lineage; every job calls this."""
    use_utc(spark)
    checkpoint_root(spark)
    return spark
