"""Whiten vectors: project them on their leading components and give each unit variance.

The sums, the centred covariance and the projection are computed where the vectors are.
Only the covariance, one number for each pair of dimensions, comes to the driver, which
finds its leading eigenvectors and sends them back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import stored
from barlake.llm.symmetric_eigen import leading_eigenpairs

#: An eigenvalue below this share of the largest is rounding error, and its component is left out.
LEAST_SHARE = 1e-12

_LARGEST = 2.0**63


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows whose vector is complete and has the usual number of entries."""
    rows = vectors.select("vec_id", "vector").filter(F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.filter(F.size("vector") == (common["n"] if common else 0))


def summed(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(0, dtype=np.int64)
        for batch in batches:
            values = _matrix(batch["vector"])
            n, total = n + len(values), values.sum(axis=0) + (total if n else 0)
        yield pa.record_batch([pa.array([n] * len(total)), pa.array(range(len(total))), pa.array(total)], names=["n", "at", "total"])

    rows = vectors.select("vector").mapInArrow(add, "n long, at long, total long").groupBy("at").agg(F.sum("n"), F.sum("total"))
    found = sorted(rows.collect())
    return (found[0][1] if found else 0), np.array([r[2] for r in found], dtype=np.int64)


def second_moments(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """The mean product of each pair of dimensions of the ``n`` vectors after ``centred``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            values = centred(_matrix(batch["vector"]))
            total = values.T @ values if total is None else total + values.T @ values
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total))), pa.array(list(total))], names=["at", "products"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": parts["at"].iloc[:1], "products": [np.sum(np.stack(parts["products"]), axis=0)]})

    parts = vectors.select("vector").mapInArrow(multiply, "at long, products array<double>")
    rows = parts.groupBy("at").applyInPandas(add, "at long, products array<double>").collect()
    return np.array([r["products"] for r in sorted(rows)]) / n


def whitened(vectors: DataFrame, components: int = 16) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of ``vec_id, vector``.

    Vectors are lists of whole numbers, such as quantised embeddings. Mean and covariance are
    those of the ``n`` different vectors, so copies don't count twice. For each vector and each
    of the leading ``components``, numbered from 1, ``whitened`` is its distance from the mean
    along the component over the standard deviation there, and ``explained`` the component's
    share of the total variance. ``deviation`` is the exact sum of the squares of ``n`` times
    the vector minus the sum of all, null if that exceeds a long. ``identity_error`` is how far
    the covariance of the whitened vectors is from the identity at most.

    Rows without a vector, with a null in it, or with another number of entries than most
    have are left out. Repeated rows each get their result. Directions without variance have
    no component, so fewer than two different vectors give an empty result, as an empty table
    does. Other columns are not read.
    """
    rows = usable(vectors)
    different = stored(rows.select("vector").distinct(), "different-vectors")
    n, total = summed(different)
    # Whole numbers up to the division, so a large mean costs no digits.
    centred = lambda values: (values * n - total) / n
    covariance = second_moments(different, centred, n) if n > 1 else np.zeros((1, 1))
    values, axes = leading_eigenpairs(covariance, components)
    found = values > LEAST_SHARE * max(values[0], 0)
    values, axes = values[found], axes[:, found]
    k, scaled = len(values), axes / np.sqrt(values)
    error = float(np.abs(second_moments(different, lambda v: centred(v) @ scaled, n) - np.eye(k)).max()) if k else 0.0
    explained = values / np.trace(covariance) if k else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not k or not len(batch):
                continue
            away = _matrix(batch["vector"]) * n - total
            fits = (away.astype(np.float64) ** 2).sum(axis=1) < _LARGEST * (1 - 1e-9)
            columns = {
                "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(len(batch)), k))),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                "n": pa.array(np.full(len(batch) * k, n)),
                "deviation": pa.array(np.repeat((away**2).sum(axis=1), k), mask=np.repeat(~fits, k)),
                "whitened": pa.array((away / n @ scaled).ravel()),
                "explained": pa.array(np.tile(explained, len(batch))),
                "identity_error": pa.array(np.full(len(batch) * k, error)),
            }
            yield pa.record_batch(list(columns.values()), names=list(columns))

    vec_id = vectors.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(
        project,
        f"vec_id {vec_id}, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )
