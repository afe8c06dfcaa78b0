"""The most correlated partners of each of many series, by blocks of series.

Series are dealt to blocks, and each pair of blocks is one task's work: a few matrix
products give the sums that all correlations between the two blocks need. A series is
copied once for each block instead of once for each other series, and of each block pair
only the best partners leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Series in a block, on average.
BLOCK = 256
#: Periods that are multiplied at once; bounds a task's memory for any length of series.
PERIODS_AT_ONCE = 4096
#: If a variance is this small beside the squares it comes from, the pair is computed again value by value.
CANCELLED = 1e-6

_PARTNERS = "name string, other string, shared long, correlation double, rounded double"


def _matrices(series: list[tuple[np.ndarray, np.ndarray]], periods: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Values and presence by series and period, some periods at a time; absent values are 0."""
    rows = np.repeat(np.arange(len(series)), [len(p) for p, _ in series])
    at = np.searchsorted(periods, np.concatenate([p for p, _ in series]))
    values = np.concatenate([v for _, v in series])
    order = np.argsort(at, kind="stable")
    rows, at, values = rows[order], at[order], values[order]
    for start in range(0, len(periods), PERIODS_AT_ONCE):
        a, b = np.searchsorted(at, [start, start + PERIODS_AT_ONCE])
        x = np.zeros((len(series), min(PERIODS_AT_ONCE, len(periods) - start)))
        there = np.zeros_like(x)
        x[rows[a:b], at[a:b] - start], there[rows[a:b], at[a:b] - start] = values[a:b], 1
        yield x, there


def correlations(left: list[tuple[np.ndarray, np.ndarray]], right: list[tuple[np.ndarray, np.ndarray]],
                 min_shared: int) -> tuple[np.ndarray, np.ndarray]:
    """How many periods each two series share, and their Pearson correlation over these.

    A series is its sorted periods and their values. The correlation is NaN for fewer than
    ``min_shared`` periods, or if one of the two has a single value throughout them.
    """
    n = sx = sy = sxx = syy = sxy = np.zeros((len(left), len(right)))
    periods = np.unique(np.concatenate([p for p, _ in left + right]))
    # Centred series lose little to rounding when sums are subtracted.
    centred = [[(p, v - v.mean()) for p, v in side] for side in (left, right)]
    for (x, in_x), (y, in_y) in zip(*(_matrices(side, periods) for side in centred), strict=True):
        n, sxy = n + in_x @ in_y.T, sxy + x @ y.T
        sx, sy = sx + x @ in_y.T, sy + in_x @ y.T
        sxx, syy = sxx + (x * x) @ in_y.T, syy + in_x @ (y * y).T
    vx, vy = n * sxx - sx * sx, n * syy - sy * sy
    with np.errstate(divide="ignore", invalid="ignore"):
        found = np.clip((n * sxy - sx * sy) / np.sqrt(vx * vy), -1, 1)
    found[n < min_shared] = np.nan
    unsure = (n >= min_shared) & ((vx <= CANCELLED * n * sxx) | (vy <= CANCELLED * n * syy))
    for i, j in np.argwhere(unsure):
        _, a, b = np.intersect1d(left[i][0], right[j][0], assume_unique=True, return_indices=True)
        x, y = left[i][1][a], right[j][1][b]
        varies = x.min() < x.max() and y.min() < y.max()
        found[i, j] = np.corrcoef(x, y)[0, 1] if varies else np.nan
    return n.astype(np.int64), found


def closest_series(values: DataFrame, k: int, min_shared: int = 20, block: int = BLOCK) -> DataFrame:
    """``name, rank, other, shared, correlation``: the ``k`` best partners of each series.

    Reads ``name, period, value``, one row for each name and period. Partners go by their
    correlation rounded to six decimals, then by name. Two series are compared over the
    periods that both have, at least ``min_shared``; one with a single value throughout
    these has no correlation. Values that are null, infinite or not a number don't count.
    """
    usable = values.where(F.abs("value") < float("inf"))
    series = usable.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("period", "value"))).alias("points"))
    # A series that never varies or is too short has no partner.
    series = series.where((F.size("points") >= min_shared) & (F.array_min("points.value") < F.array_max("points.value"))).select(
        "name", F.col("points.period").alias("periods"), F.col("points.value").alias("values")).checkpoint(eager=True)
    blocks = max(1, -(-series.count() // block))
    own = F.pmod(F.xxhash64("name"), F.lit(blocks))
    meetings = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: F.struct(F.least("own", b).alias("a"), F.greatest("own", b).alias("b")))

    def best(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("name", ignore_index=True)
        a, b = int(group["a"].iloc[0]), int(group["b"].iloc[0])
        sides = [group[group["own"] == side] for side in (a, b)]
        names = [side["name"].to_numpy() for side in sides]
        if not len(names[0]) or not len(names[1]):
            return pd.DataFrame(columns=["name", "other", "shared", "correlation", "rounded"])
        shared, found = correlations(*[list(zip(side["periods"], side["values"], strict=True)) for side in sides], min_shared)
        if a == b:
            # Both halves take the same numbers, so a pair looks alike from either side.
            found = np.triu(found, 1) + np.triu(found, 1).T
            np.fill_diagonal(found, np.nan)
        parts = []
        for mine, others, n, c in ((names[0], names[1], shared, found), (names[1], names[0], shared.T, found.T))[: 1 + (a != b)]:
            rounded = np.round(c, 6) + 0.0
            order = np.argsort(-rounded, axis=1, kind="stable")[:, :k]  # NaN comes last, ties keep the order of names
            row = np.repeat(np.arange(len(mine)), order.shape[1])
            at = row, order.ravel()
            part = pd.DataFrame({"name": mine[row], "other": others[at[1]], "shared": n[at], "correlation": c[at], "rounded": rounded[at]})
            parts.append(part[part["correlation"].notna()])
        return pd.concat(parts)

    partners = (
        series.withColumn("own", own)
        .withColumn("meeting", F.explode(meetings))
        .select("name", "periods", "values", "own", "meeting.a", "meeting.b")
        .groupBy("a", "b")
        .applyInPandas(best, _PARTNERS)
    )
    by_rank = Window.partitionBy("name").orderBy(F.desc("rounded"), "other")
    ranked = partners.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k)
    return ranked.select("name", "rank", "other", "shared", "correlation")
