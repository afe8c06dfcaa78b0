"""Declared schemas for every table; readers never infer."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE_FIELDS = [
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("volume", LongType()),
]

# One landed CSV file: headed, six positional columns, all nullable.
RAW_CSV = StructType([StructField("date", TimestampType())] + PRICE_FIELDS)

# Landed CSV rows as a permissive reader returns them, with their source path.
BAR_ROWS = StructType(
    [StructField("file_path", StringType()), StructField("date", TimestampType())] + PRICE_FIELDS
)

BAR_COLUMNS = [
    "ticker", "date_time", "year", "month", "date", "time",
    "open", "high", "low", "close", "volume",
]

# The bar store layout (partition columns year and month included).
BARS = StructType(
    [
        StructField("ticker", StringType()),
        StructField("date_time", TimestampType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("date", DateType()),
        StructField("time", StringType()),
    ]
    + PRICE_FIELDS
)

# Columns a store read returns by default: the bars without year and month.
DEFAULT_BAR_COLUMNS = [c for c in BAR_COLUMNS if c not in ("year", "month")]

COVERAGE = StructType(
    [
        StructField("ticker", StringType()),
        StructField("row_count", LongType()),
        StructField("oldest_date", TimestampType()),
        StructField("latest_date", TimestampType()),
        StructField("last_update_date", TimestampType()),
    ]
)

RUN_LOG = StructType(
    [
        StructField("run_id", IntegerType()),
        StructField("run_timestamp", TimestampType()),
        StructField("entry_ticker_list", ArrayType(StringType())),
        StructField("missing_tickers", ArrayType(StringType())),
        StructField("new_tickers", ArrayType(StringType())),
        StructField("tickers_to_update", ArrayType(StringType())),
        StructField("skip_writing", BooleanType()),
    ]
)

# A daily summary of bars.
DAYS = StructType(
    [
        StructField("ticker", StringType()),
        StructField("date", DateType()),
        StructField("first_dt", TimestampType()),
        StructField("last_dt", TimestampType()),
        StructField("first_open", DoubleType()),
        StructField("last_close", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("volume", LongType()),
        StructField("bars", LongType()),
    ]
)

# How one load run went.
LOAD_STATUS = StructType(
    [
        StructField("run_id", IntegerType()),
        StructField("batch", StringType()),
        StructField("mode", StringType()),
        StructField("rejected_rows", LongType()),
        StructField("rows_written", LongType()),
        StructField("skip_writing", BooleanType()),
    ]
)

LANDED_FILES = StructType(
    [
        StructField("file_path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
    ]
)

LEDGER = StructType([StructField("batch", StringType()), StructField("run_id", IntegerType())])

SKIP_DAYS = StructType([StructField("skip_date", StringType())])

REPORT_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("target_date", StringType()),
        StructField("target_time", StringType()),
        StructField("time_frame", StringType()),
        StructField("num_of_stocks", IntegerType()),
    ]
)

TABLES = {
    "bar_rows": BAR_ROWS,
    "landed_files": LANDED_FILES,
    "price_bars": BARS,
    "ticker_coverage": COVERAGE,
    "load_runs": RUN_LOG,
    "processed_batches": LEDGER,
    "skip_days": SKIP_DAYS,
    "report_requests": REPORT_REQUESTS,
}

# Result of a top-N report.
REPORT_COLUMNS = ["ticker", "first_dt", "last_dt", "first_open", "last_close", "profit_pct"]
