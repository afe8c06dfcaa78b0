"""Bars as last delivered: the newest value of each column over all landed files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.operators.bars import in_months, timed
from barlake.operators.reconcile import KEY, landed_bars, timed_rows
from barlake.sources.store import month_code

VALUES = ["open", "high", "low", "close", "volume"]
#: Keys of replaced bars that are sent to every task at most, about 10 MB.
FEW_KEYS = 200_000


def latest_deliveries(raw: DataFrame, files: DataFrame) -> DataFrame:
    """One row per landed bar: its key, ``file_path`` of the newest file that holds it, and its values.

    A column's value is that of the newest file with one, the largest if the file has
    several. Files are ordered by when they landed and then by path; files that ``files``
    doesn't list come first. Rows are dealt over tasks by key before they are sorted for
    that, since one task may read a whole table.
    """
    landed = files.groupBy("file_path").agg(F.max("modified_at").alias("modified_at"))
    rows = timed_rows(landed_bars(raw)).join(landed, "file_path", "left")
    newest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("modified_at", "file_path", c)))
    return (
        rows.repartition(*KEY).groupBy(*KEY)
        .agg(F.max(F.struct("modified_at", "file_path")).alias("file"), *[newest(c).alias(c) for c in VALUES])
        .select(*KEY, F.col("file.file_path").alias("file_path"), *[F.col(f"{c}.{c}").alias(c) for c in VALUES])
    )


def landed_months(raw: DataFrame) -> set[tuple[int, int]]:
    """Year and month of all landed bars; one row per calendar month at most."""
    return {(m[0], m[1]) for m in timed_rows(landed_bars(raw)).select("year", "month").distinct().collect()}


def restated_bars(deliveries: DataFrame, stored: DataFrame, months: set[tuple[int, int]] | None = None) -> DataFrame:
    """The delivered bars that ``stored`` lacks or holds with other values.

    Adds ``change`` (added or restated), ``copies``, how many rows the store has, and
    ``months``, the stored months of those rows. A column that no file has a value for keeps
    the largest stored one. Only the months that the deliveries touch are read; ``months``
    saves finding them from the deliveries if the caller has them.
    """
    if months is None:
        # One row per calendar month at most.
        months = {(m[0], m[1]) for m in deliveries.select(F.year("date_time"), F.month("date_time")).distinct().collect()}
    summary = [
        agg(c).alias(f"{name}_{c}") for c in VALUES for name, agg in (("n", F.count), ("low", F.min), ("high", F.max))
    ]
    known = timed(stored).where(in_months(months)).repartition(*KEY).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.collect_set(month_code()).alias("months"), *summary
    )
    value = {c: F.coalesce(F.col(c), F.col(f"high_{c}")) for c in VALUES}

    def differs(c: str) -> Column:
        """Whether some stored row has another value. Without any value to store, none has one."""
        other = (F.col(f"n_{c}") < F.col("copies")) | (F.col(f"low_{c}") != value[c]) | (F.col(f"high_{c}") != value[c])
        return value[c].isNotNull() & other

    added = F.col("copies").isNull()
    return (
        deliveries.join(known, KEY, "left")
        .where(added | reduce(Column.__or__, map(differs, VALUES)))
        .select(*KEY, F.when(added, "added").otherwise("restated").alias("change"), *[value[c].alias(c) for c in VALUES],
                "file_path", F.coalesce("copies", F.lit(0)).alias("copies"), "months")
    )


def without_keys(bars: DataFrame, keys: DataFrame) -> DataFrame:
    """The bars whose key is not among ``keys``, which are read twice.

    Corrections are few beside the stored bars. Up to ``FEW_KEYS`` of them go to every task,
    so that the bars stay where they are; if there are more, both sides are shuffled by key.
    """
    return bars.join(F.broadcast(keys) if keys.count() <= FEW_KEYS else keys, KEY, "left_anti")
