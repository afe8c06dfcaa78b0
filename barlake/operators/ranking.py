"""Ranking of report rows by return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TOP_N = 10


def resolve_n(num_of_stocks: int | None) -> int:
    """NULL or 0 means 10; a negative N is an error."""
    if num_of_stocks is None or num_of_stocks == 0:
        return DEFAULT_TOP_N
    if num_of_stocks < 0:
        raise ValueError(f"num_of_stocks must not be negative, got {num_of_stocks}")
    return int(num_of_stocks)


def report_order(value: str = "profit_value") -> list[Column]:
    """Highest return first, NULL returns last, ties by ticker."""
    return [F.col(value).desc_nulls_last(), F.col("ticker").asc()]


def top_n(df: DataFrame, n: int, value: str = "profit_value") -> DataFrame:
    """The first ``n`` rows in report order (planned as a single top-k, no full sort)."""
    return df.orderBy(*report_order(value)).limit(n)


def rank_within(df: DataFrame, group: list[str], value: str = "profit_value",
                limit: int | None = None) -> DataFrame:
    """Adds ``rank`` (1, 2, ...) in report order within each group.

    With ``limit`` the ranks above it are dropped; Spark then keeps only the
    top rows of each group before the shuffle (a partial group limit), so a
    group never sends more than ``limit`` rows per partition.
    """
    w = Window.partitionBy(*group).orderBy(*report_order(value))
    ranked = df.withColumn("rank", F.row_number().over(w))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked
