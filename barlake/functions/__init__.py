"""Column expressions. Each takes and returns ``pyspark.sql.Column`` values."""

from barlake.functions.calendar import (
    HISTORY_START,
    TIME_FRAMES,
    business_day,
    calendar_parts,
    iso_date_or_null,
    is_weekend,
    timeframe_start,
    valid_time_of_day,
)
from barlake.functions.paths import batch_of, file_name, folder_date, ticker_of
from barlake.functions.returns import profit_label, profit_value

__all__ = [
    "HISTORY_START",
    "TIME_FRAMES",
    "batch_of",
    "business_day",
    "calendar_parts",
    "file_name",
    "folder_date",
    "iso_date_or_null",
    "is_weekend",
    "profit_label",
    "profit_value",
    "ticker_of",
    "timeframe_start",
    "valid_time_of_day",
]
