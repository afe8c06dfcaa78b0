"""Helpers that several training-data operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.session import new_job_dir

#: A word: a run of characters other than the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows of the bit table that tells which keys have a verdict; each holds 64 bits, and all together take some 50 MB.
BIT_ROWS = 1 << 20

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def noted_folders() -> Iterator[list[str]]:
    """Lists the folders that ``stored`` makes in the meantime."""
    folders: list[str] = []
    before = _made.set(folders)
    try:
        yield folders
    finally:
        _made.reset(before)


def remove_folders(spark: SparkSession, folders: list[str]) -> None:
    """Remove folders listed by ``noted_folders`` once nothing reads them any more."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the cluster's shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that did
    it, and the optimizer knows the table's real size when it chooses a join.
    """
    spark: SparkSession = df.sparkSession
    path = new_job_dir(spark, label)
    df.write.parquet(path)
    if (made := _made.get()) is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, max_rows: int = 1 << 20) -> DataFrame:
    """Mark a stored table of a few numbers a row for broadcast if it has at most ``max_rows`` rows.

    That is some 50 MB. A larger table is joined by shuffling both sides.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bucket_of(order: list[str], buckets: int) -> Column:
    """The hash bucket of a row, by the columns that put it in order."""
    return F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int")


def numbered(df: DataFrame, keys: list[str], order: list[str], buckets: int) -> DataFrame:
    """Number the rows of each key within hash buckets, so no key meets in one task.

    Adds ``bucket`` and ``place`` (from 0 within key and bucket). Adding up the
    sizes of a key's earlier buckets turns ``place`` into a number within the key.
    """
    bucketed = df.withColumn("bucket", bucket_of(order, buckets))
    within = Window.partitionBy(*keys, "bucket").orderBy(*order)
    return bucketed.withColumn("place", F.row_number().over(within).cast("long") - 1)


def with_verdicts(rows: DataFrame, keys: dict[str, Column], verdicts: DataFrame) -> DataFrame:
    """``rows`` without those that ``verdicts`` drop.

    ``keys`` are columns of ``rows`` by their names in ``verdicts``, which also has
    ``one_stays``: of a key's rows one stays if it is true, none if it is false. Keys without
    a verdict keep all rows.

    Whole rows are only shuffled if their key may have a verdict. A bit for each hash value
    tells that, in a table whose size does not depend on the number of keys.
    """
    value = F.xxhash64(*keys)
    part = F.pmod(F.shiftright(value, 6), F.lit(BIT_ROWS))
    bit = F.expr(f"shiftleft(1L, cast(xxhash64({', '.join(keys)}) & 63 as int))")
    table = verdicts.groupBy(part.alias("part")).agg(F.bit_or(bit).alias("bits"))
    marked = (
        rows.select(F.struct("*").alias("row"), *[c.alias(name) for name, c in keys.items()])
        .withColumn("part", part)
        .join(F.broadcast(table), "part", "left")
    )
    listed = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    same = reduce(Column.__and__, [F.col(f"r.{k}").eqNullSafe(F.col(f"v.{k}")) for k in keys])
    rest = stored(
        marked.filter(listed).alias("r").join(verdicts.alias("v"), same, "left").filter("one_stays is null or one_stays")
        .select("row", *[f"r.{k}" for k in keys], "one_stays"),
        "rows-with-verdict",
    )
    single = rest.filter("one_stays").groupBy(*keys).agg(F.first("row").alias("row"))
    kept = marked.filter(~listed).select("row").union(rest.filter("one_stays is null").select("row")).union(single.select("row"))
    return kept.select("row.*")
