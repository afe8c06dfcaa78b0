"""Calendar expressions: bar time parts, business days and report windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first day of stored history; a report cannot target an earlier date.
HISTORY_START = dt.date(2015, 2, 2)

# The report time frames, by their exact names.
TIME_FRAMES = ("SingleDay", "PastWeek", "PastMonth", "YearToDate", "PastYear", "HistoricalToDate")

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_TIME_OF_DAY = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_parts(date_time: Column | str = "date_time") -> dict[str, Column]:
    """Year, month, date and ``HH:mm:ss`` time of a bar timestamp in the session time zone."""
    ts = _col(date_time)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "date": F.to_date(ts),
        "time": F.date_format(ts, "HH:mm:ss"),
    }


def iso_date_or_null(text: Column | str) -> Column:
    """The date of an exact, valid ``YYYY-MM-DD`` text; NULL otherwise (no trimming)."""
    t = _col(text)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def valid_time_of_day(text: Column | str) -> Column:
    """True when the text is an exact ``HH:MM:SS`` with hours 00-23."""
    return _col(text).rlike(_TIME_OF_DAY)


def is_weekend(d: Column | str) -> Column:
    return F.weekday(_col(d)) >= 5


def business_day(d: Column | str, forward: bool = True) -> Column:
    """The next (or previous) Monday-to-Friday date after (before) ``d``."""
    day = _col(d)
    wd = F.weekday(day)  # 0 = Monday ... 6 = Sunday
    if forward:
        step = F.when(wd == 4, 3).when(wd == 5, 2).otherwise(1)
        return F.date_add(day, step)
    step = F.when(wd == 0, 3).when(wd == 6, 2).otherwise(1)
    return F.date_sub(day, step)


def timeframe_start(
    target: Column | str,
    frame: Column | str,
    history_start: dt.date | str = HISTORY_START,
) -> Column:
    """First date of a report window that ends on ``target``; NULL for an unknown frame.

    PastWeek spans eight calendar dates. Month steps clamp to the end of the
    shorter month (2024-03-31 minus one month is 2024-02-29).
    """
    t = _col(target)
    f = _col(frame)
    return (
        F.when(f == "SingleDay", t)
        .when(f == "PastWeek", F.date_sub(t, 7))
        .when(f == "PastMonth", F.add_months(t, -1))
        .when(f == "YearToDate", F.trunc(t, "year").cast("date"))
        .when(f == "PastYear", F.add_months(t, -12))
        .when(f == "HistoricalToDate", F.lit(history_start).cast("date"))
    )
