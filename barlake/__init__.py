"""barlake: market price bars (open, high, low, close, volume) on Apache Spark.

The package loads dated batches of per-ticker minute-bar CSV files into a
Parquet bar store partitioned by year and month, keeps per-ticker coverage and
a run log as Spark tables, orders batch folders on a business-day calendar,
and answers top-N return reports, volume profiles and data-quality audits.

Layout:

* ``functions`` - Column expressions (calendar parts, folder dates, returns).
* ``sources``   - readers and writers: project tables, landed CSV, the store.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs that read a tables folder and return a result.
* ``streaming`` - Structured Streaming ingest and live top movers.
* ``cli``       - ``python -m barlake JOB TABLES_DIR`` runs one job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
