"""Return arithmetic and its display label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def profit_value(first_open: Column | str, last_close: Column | str) -> Column:
    """Percent change from first open to last close; NULL for a zero or NULL input."""
    fo = _col(first_open)
    lc = _col(last_close)
    return F.try_divide(lc - fo, fo) * F.lit(100.0)


def profit_label(value: Column | str) -> Column:
    """Two decimals rounded half-even, comma thousands separators and ``%``."""
    return F.concat(F.format_number(_col(value), 2), F.lit("%"))
