"""The bar store and its bookkeeping tables on plain Parquet.

Layout under one root folder:

* ``bars/year=Y/month=M/``   - bars, sorted by ticker and time, with ``run_id``; a store
                               made with ``by_ticker`` splits them by ticker first
* ``coverage/run_id=N/``     - the per-ticker coverage as of run N
* ``status/run_id=N/``       - one row on how run N went
* ``runs/``                  - the run log, append-only; a run is committed
                               once its row is here
* ``ledger/version=K/``      - processed folders, one version per change
* ``skip_dates/version=K/``  - the skip calendar, one version per change

Readers of coverage use the version of the latest committed run, so a run
that failed before logging leaves the previous coverage in force.

``layout/version=K/`` names the folders that are in use. A merge of corrected bars writes
the months it touches to a new folder, and a rollback opens new folders for bars and run
log. Both take effect with one new layout version, so a reader sees all of it or nothing.
Folders of earlier versions stay readable, with the months that were replaced and the
runs that were undone left out.
"""

from __future__ import annotations

import uuid
import zlib
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from barlake.operators.bars import daily_summary
from barlake.schemas import BARS, COVERAGE, DAYS, DEFAULT_BAR_COLUMNS, LEDGER, LOAD_STATUS, RUN_LOG, SKIP_DAYS

STORE_BARS = StructType(BARS.fields + [StructField("run_id", IntegerType())])
#: Folder of a ticker's bars; NULL in stores and parts that are not split by ticker.
TICKER_FOLDER = "ticker_folder"
#: Encoded names longer than this are replaced by a digest, since file systems limit a folder's name.
LONGEST_FOLDER = 80
PART = StructType([
    StructField("path", StringType()),
    StructField("last_run", IntegerType()),
    StructField("replaced_months", ArrayType(IntegerType())),
])
LAYOUT = StructType([
    StructField("bars_dir", StringType()),
    StructField("base_paths", ArrayType(StringType())),
    StructField("older", ArrayType(PART)),
    StructField("runs_dir", StringType()),
    StructField("after_run", IntegerType()),
    StructField("first_state", IntegerType()),
    StructField("has_days", BooleanType()),
])
STORE_DAYS = StructType(DAYS.fields + [StructField(c, IntegerType()) for c in ("year", "month", "run_id")])
VERSIONED = "version"


def _read(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def with_version(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(VERSIONED, IntegerType())])


def ticker_folder(ticker: Column) -> Column:
    """The name of a ticker's folder.

    It only serves to find the bars. The ticker itself is stored with them, so that any name
    comes back exactly.
    """
    name = F.url_encode(ticker)
    return F.when(ticker == "", "~").when(F.length(name) > LONGEST_FOLDER, F.concat(F.lit("~"), F.sha2(ticker, 256))).otherwise(name)


def month_code() -> Column:
    """Year and month of a stored row as one number, 0 where one of them is unknown."""
    return F.coalesce(F.col("year") * 100 + F.col("month"), F.lit(0))


@dataclass(frozen=True)
class Part:
    """A folder or file of bars, without the bars of later runs and of months that were replaced."""

    path: str
    last_run: int | None = None
    replaced_months: tuple[int, ...] = ()

    def up_to(self, run_id: int) -> "Part":
        return replace(self, last_run=run_id if self.last_run is None else min(run_id, self.last_run))

    def rows(self, df: DataFrame) -> DataFrame:
        """Those rows of the part's data that still count."""
        if self.last_run is not None:
            df = df.where(F.col("run_id").isNull() | (F.col("run_id") <= self.last_run))
        if self.replaced_months:
            df = df.where(~month_code().isin(*self.replaced_months))
        return df


@dataclass(frozen=True)
class Layout:
    """The folders in use: loads append to ``bars_dir`` and ``runs_dir``. A past state takes no bars."""

    bars_dir: str | None
    runs_dir: str
    base_paths: tuple[str, ...] = ()
    older: tuple[Part, ...] = ()
    #: The run that was the latest when this layout was made, None before the first.
    after_run: int | None = None
    #: The oldest run whose state can still be read, None for the first of all.
    first_state: int | None = None
    #: Whether daily summaries are kept beside the bars.
    has_days: bool = False

    def with_days(self) -> "Layout":
        return replace(self, has_days=True)

    def parts(self) -> list[Part]:
        return [*([Part(self.bars_dir)] if self.bars_dir else []), *map(Part, self.base_paths), *self.older]


class BarStore:
    """A bar store rooted at ``root`` (any Hadoop file system URI).

    With ``by_ticker``, new bars go to one folder for each ticker, year and month. That suits
    reading single tickers; reports over all tickers open fewer files without it. Bars in
    either layout are read alike, also side by side.
    """

    def __init__(self, spark: SparkSession, root: str, by_ticker: bool = False):
        self.spark = spark
        self.by_ticker = by_ticker
        self.root = root.rstrip("/")
        self._layout_cache: Layout | None = None
        self._made: set[str] = set()

    # paths
    @property
    def layout_path(self) -> str:
        return f"{self.root}/layout"

    def _layouts(self) -> list[tuple[int, Layout]]:
        """All layout versions, newest first; a store without any uses its plain folders."""
        plain = Layout(f"{self.root}/bars", f"{self.root}/runs")
        found = []
        for row in _read(self.spark, with_version(LAYOUT), self.layout_path).collect():
            older = tuple(Part(p["path"], p["last_run"], tuple(p["replaced_months"] or ())) for p in row["older"] or ())
            found.append((row[VERSIONED], Layout(
                row["bars_dir"], row["runs_dir"] or plain.runs_dir, tuple(row["base_paths"] or ()), older,
                row["after_run"], row["first_state"], bool(row["has_days"]),
            )))
        return [*sorted(found, key=lambda v: -v[0]), (-1, plain)]

    def layout(self) -> Layout:
        """The layout in use; read once, then kept (one writer per store)."""
        if self._layout_cache is None:
            self._layout_cache = self._layouts()[0][1]
        return self._layout_cache

    def switch(self, layout: Layout) -> None:
        """Make ``layout`` the one in use, by writing one small file."""
        older = [(p.path, p.last_run, list(p.replaced_months)) for p in layout.older]
        row = (layout.bars_dir, list(layout.base_paths), older, layout.runs_dir, layout.after_run, layout.first_state, layout.has_days)
        self._write_version(self.spark.createDataFrame([row], LAYOUT), self.layout_path, LAYOUT)
        self._layout_cache = layout

    @property
    def bars_path(self) -> str:
        """The folder that takes new bars."""
        return self.layout().bars_dir

    @property
    def base_paths(self) -> list[str]:
        """Read-only Parquet bar files attached under the store's own bars."""
        return list(self.layout().base_paths)

    def new_folder(self, label: str) -> str:
        """The path of a folder that no layout names yet."""
        path = f"{self.root}/{label}-{uuid.uuid4().hex[:12]}"
        self._made.add(path)
        return path

    def switch_bars(self, bars_dir: str) -> None:
        """Make ``bars_dir``, which holds all current bars, the only bars folder."""
        self.switch(replace(self.layout(), bars_dir=bars_dir, base_paths=(), older=(), after_run=self.committed_run_id()))

    def attach(self, paths: list[str], after_run: int | None = None) -> "BarStore":
        """Attach existing Parquet bar files (store layout, no run id) without copying them.

        They are read together with the store's own bars; a compaction folds
        them into a new bars folder. States before ``after_run`` can't be read.
        """
        self.switch(replace(self.layout(), base_paths=(*self.layout().base_paths, *paths), first_state=after_run))
        return self

    @property
    def coverage_path(self) -> str:
        return f"{self.root}/coverage"

    @property
    def status_path(self) -> str:
        return f"{self.root}/status"

    @property
    def runs_path(self) -> str:
        return self.layout().runs_dir

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    @property
    def skip_path(self) -> str:
        return f"{self.root}/skip_dates"

    # reads
    def bars(self) -> DataFrame:
        """All stored bars with ``run_id``, partitions pruned by year and month predicates."""
        return self._bars_in(self.layout())

    def _bars_in(self, layout: Layout) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self.part_bars, layout.parts()))

    def part_bars(self, part: Part) -> DataFrame:
        return part.rows(_read(self.spark, STORE_BARS, part.path)).select(*STORE_BARS.fieldNames())

    def state(self, run_id: int | None = None) -> Layout:
        """The layout of the bars as they stood after a run, by default the latest logged one.

        Raises for a run that is not logged or whose state is no longer kept.
        """
        latest = self.committed_run_id()
        run_id = latest if run_id is None else run_id
        if run_id is None:
            return self.layout()
        first = self.layout().first_state
        if run_id != latest and (self.runs().where(F.col("run_id") == run_id).isEmpty() or (first is not None and run_id < first)):
            raise ValueError(f"the state after run {run_id} is not kept in {self.root}")
        layout = next(v for _, v in self._layouts() if v.after_run is None or v.after_run <= run_id)
        return replace(layout, bars_dir=None, older=(Part(layout.bars_dir).up_to(run_id), *(p.up_to(run_id) for p in layout.older)))

    def ticker_bars(self, tickers: list[str], years: list[int] | None = None, months: list[int] | None = None) -> DataFrame:
        """Bars of the given tickers; only their folders are read where bars are split by ticker."""
        schema = StructType(STORE_BARS.fields + [StructField(TICKER_FOLDER, StringType())])
        folders = [ticker_folder(F.lit(t)) for t in tickers]
        wanted = F.col(TICKER_FOLDER).isNull() | F.col(TICKER_FOLDER).isin(*folders)
        found = [p.rows(_read(self.spark, schema, p.path)).where(wanted) for p in self.layout().parts()]
        return partitioned_scan(reduce(DataFrame.unionByName, found), tickers, years, months, BARS.fieldNames())

    def bars_as_of(self, run_id: int | None = None) -> DataFrame:
        """Bars as they stood after a run, without those of runs that broke off."""
        return self._bars_in(self.state(run_id))

    def days_path(self, part: str) -> str:
        """Where the daily summaries of a part are kept; each part has its own, split by run."""
        return f"{self.root}/days/{part.rsplit('/', 1)[-1]}-{zlib.crc32(part.encode()):08x}"

    def day_parts(self, run_id: int | None = None) -> DataFrame:
        """Daily summaries as of a run, one row for each part and run that has bars of the day."""
        found = [p.rows(_read(self.spark, STORE_DAYS, self.days_path(p.path))) for p in self.state(run_id).parts()]
        return reduce(DataFrame.unionByName, found)

    def write_days(self, days: DataFrame, part: str) -> None:
        """Write the daily summaries of runs whose bars went to ``part``; a retried run replaces its own.

        Ordering them takes a sample first. They are kept for that, since a day's row is far
        smaller than its bars, which would be summed up twice.
        """
        self._made.add(self.days_path(part))
        (
            days.select(*STORE_DAYS.fieldNames()).checkpoint(eager=True)
            .repartitionByRange("run_id", "ticker", "date")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id").parquet(self.days_path(part))
        )

    def runs(self) -> DataFrame:
        return _read(self.spark, RUN_LOG, self.runs_path)

    def committed_run_id(self) -> int | None:
        """Run id of the latest logged run (largest id on a tied timestamp), or None."""
        row = self.runs().agg(F.max(F.struct("run_timestamp", "run_id")).alias("l")).first()
        return None if row is None or row["l"] is None else row["l"]["run_id"]

    def coverage(self, run_id: int | None = None) -> DataFrame:
        """Coverage as of ``run_id`` (default: the latest committed run)."""
        rid = self.committed_run_id() if run_id is None else run_id
        cov = _read(self.spark, StructType(COVERAGE.fields + [StructField("run_id", IntegerType())]),
                    self.coverage_path)
        return cov.where(F.col("run_id") == F.lit(rid if rid is not None else -1)).select(*COVERAGE.fieldNames())

    def statuses(self) -> DataFrame:
        """How each logged run went; runs imported from elsewhere have no status."""
        return _read(self.spark, LOAD_STATUS, self.status_path).join(
            self.runs().select("run_id"), "run_id", "left_semi").select(*LOAD_STATUS.fieldNames())

    def _latest_version(self, path: str, schema: StructType) -> tuple[DataFrame, int | None]:
        df = _read(self.spark, with_version(schema), path)
        latest = df.agg(F.max(VERSIONED)).first()[0]
        return df.where(F.col(VERSIONED) == F.lit(latest if latest is not None else -1)).select(
            *schema.fieldNames()
        ), latest

    def ledger(self) -> DataFrame:
        return self._latest_version(self.ledger_path, LEDGER)[0]

    def skip_dates(self) -> DataFrame:
        return self._latest_version(self.skip_path, SKIP_DAYS)[0]

    # writes
    def write_bars(self, bars: DataFrame, run_id: int | None, mode: str = "append",
                   bars_dir: str | None = None) -> None:
        """Write bars in the store layout, a few sorted files per partition.

        Range partitioning on the full sort key (year, month, ticker,
        date_time) gives each task a contiguous slice: a month is written by
        few tasks, every file is sorted by ticker and time, and a ticker that
        holds a large share of the rows is split over several tasks instead
        of landing whole in one. Without ``run_id``, bars that have one keep it.
        """
        keeps_ids = run_id is None and "run_id" in bars.columns
        own_id = F.col("run_id") if keeps_ids else F.lit(run_id).cast("int").alias("run_id")
        out = bars.select(*BARS.fieldNames(), own_id)
        split_by = ["year", "month"]
        if self.by_ticker:
            out, split_by = out.withColumn(TICKER_FOLDER, ticker_folder(F.col("ticker"))), [TICKER_FOLDER, *split_by]
        (
            out.repartitionByRange(*split_by, "ticker", "date_time")
            .sortWithinPartitions(*split_by, "ticker", "date_time")
            .write.mode(mode)
            .partitionBy(*split_by)
            .parquet(bars_dir or self.bars_path)
        )

    def replace_bars(self, bars: DataFrame) -> None:
        """Make ``bars`` all that the store holds. Until the last step, the store is as it was."""
        folder = self.new_folder("bars")
        self.write_bars(bars, None, bars_dir=folder)
        self.switch_bars(folder)

    def write_coverage(self, coverage: DataFrame, run_id: int) -> None:
        """Write the coverage version of ``run_id``; rewriting the same run replaces it."""
        self._made.add(f"{self.coverage_path}/run_id={run_id}")
        (
            coverage.select(*COVERAGE.fieldNames())
            .withColumn("run_id", F.lit(run_id).cast("int"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(self.coverage_path)
        )

    def write_status(self, status: DataFrame) -> None:
        """Write the status rows of runs about to be logged; a retried run replaces its own."""
        (
            status.select(*LOAD_STATUS.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(self.status_path)
        )

    def append_run(self, run_row: DataFrame) -> None:
        """Commit a run by appending its log row."""
        run_row.select(*RUN_LOG.fieldNames()).coalesce(1).write.mode("append").parquet(self.runs_path)

    def undo_runs_after(self, run_id: int) -> None:
        """Return bars, coverage and run log to their state after ``run_id``.

        Nothing is copied but the run log. Until the last step, the store is as it was.
        """
        state = self.state(run_id)
        when = F.struct("run_timestamp", "run_id")
        last = self.runs().where(F.col("run_id") == run_id).agg(F.max(when).alias("last"))
        kept = self.runs().join(F.broadcast(last), when <= F.col("last"), "left_semi")
        runs_dir = self.new_folder("runs")
        kept.select(*RUN_LOG.fieldNames()).coalesce(1).write.parquet(runs_dir)
        self.switch(replace(state, bars_dir=self.new_folder("bars"), runs_dir=runs_dir, after_run=run_id))

    def replace_months(self, bars: DataFrame, months: set[int], run_row: DataFrame, run_id: int) -> None:
        """Put ``bars`` in place of all bars of ``months`` and log the run, in one step.

        ``bars`` keep their run ids. Until the last step, the store is as it was.
        """
        state = self.state()
        new_dir, runs_dir = self.new_folder("bars"), self.new_folder("runs")
        self.write_bars(bars, None, bars_dir=new_dir)
        self.runs().unionByName(run_row.select(*RUN_LOG.fieldNames())).coalesce(1).write.parquet(runs_dir)
        older = tuple(
            replace(p, replaced_months=tuple(sorted({*p.replaced_months, *months})))
            for p in (*map(Part, state.base_paths), *state.older)
        )
        if state.has_days:
            self.write_days(days_by_run(_read(self.spark, STORE_BARS, new_dir)), new_dir)
        self.switch(replace(state, bars_dir=new_dir, base_paths=(), older=older, runs_dir=runs_dir, after_run=run_id))

    def keep_states(self, runs: int) -> None:
        """Give up the states before the latest ``runs`` runs, and remove what only they need.

        Folders that another store object made are left alone. Readers of kept states are
        not disturbed, since the states given up are closed first.
        """
        logged = [r["run_id"] for r in self.runs().orderBy(F.desc("run_timestamp"), F.desc("run_id")).limit(runs).collect()]
        if not logged:
            return
        first = min(logged)
        self.switch(replace(self.layout(), first_state=first))
        layouts = [v for _, v in self._layouts()]
        # A state uses the newest layout made at or before its run.
        used = {next(i for i, v in enumerate(layouts) if v.after_run is None or v.after_run <= r) for r in logged} | {0}
        needed = {path for i in used for path in (layouts[i].runs_dir, *(p.path for p in layouts[i].parts()))}
        needed |= {self.days_path(p) for p in needed} | {f"{self.coverage_path}/run_id={r}" for r in logged}
        for path in sorted(self._made - needed):
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self._made.discard(path)

    def _write_version(self, df: DataFrame, path: str, schema: StructType) -> None:
        _, latest = self._latest_version(path, schema)
        version = 0 if latest is None else latest + 1
        (
            df.select(*schema.fieldNames())
            .withColumn(VERSIONED, F.lit(version))
            .coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(VERSIONED)
            .parquet(path)
        )

    def write_ledger(self, ledger: DataFrame) -> None:
        """Write a new ledger version; readers switch to it once it is complete."""
        self._write_version(ledger, self.ledger_path, LEDGER)

    def write_skip_dates(self, skip_dates: DataFrame) -> None:
        """Write a new skip-calendar version; readers switch to it once it is complete."""
        self._write_version(skip_dates, self.skip_path, SKIP_DAYS)

    def import_control(self, ledger: DataFrame | None = None, skip_dates: DataFrame | None = None) -> "BarStore":
        """Import the ledger and skip calendar into a store that has none; kept ones stay as they are."""
        if ledger is not None and self._latest_version(self.ledger_path, LEDGER)[1] is None:
            self.write_ledger(ledger)
        if skip_dates is not None and self._latest_version(self.skip_path, SKIP_DAYS)[1] is None:
            self.write_skip_dates(skip_dates)
        return self

    def seed(self, bars: DataFrame | None = None, coverage: DataFrame | None = None,
             runs: DataFrame | None = None, ledger: DataFrame | None = None,
             skip_dates: DataFrame | None = None) -> "BarStore":
        """Import existing tables (bars in the store layout, coverage, run log, ledger, skips).

        The coverage is recorded as the version of the latest imported run.
        """
        if runs is not None:
            self.append_run(runs)
        if bars is not None:
            self.write_bars(bars, None, mode="append")
        if coverage is not None:
            rid = self.committed_run_id()
            self.write_coverage(coverage, -1 if rid is None else rid)
        if ledger is not None:
            self.write_ledger(ledger)
        if skip_dates is not None:
            self.write_skip_dates(skip_dates)
        return self


def days_by_run(bars: DataFrame) -> DataFrame:
    """Daily summaries of stored bars, apart for each run and stored month."""
    return daily_summary(bars, "year", "month", "run_id")


def partitioned_scan(bars: DataFrame, tickers=None, years=None, months=None,
                     columns: list[str] | None = None) -> DataFrame:
    """Bars of the given tickers, years and months; None or an empty list means all.

    Predicates on year and month prune partitions of a partitioned store;
    absent partitions give no rows.
    """
    cond = F.lit(True)
    if tickers:
        cond = cond & F.col("ticker").isin(*tickers)
    if years:
        cond = cond & F.col("year").isin(*years)
    if months:
        cond = cond & F.col("month").isin(*months)
    return bars.where(cond).select(*(columns or DEFAULT_BAR_COLUMNS))


def create_bars_view(bars: DataFrame, view_name: str, tickers=None, years=None, months=None) -> DataFrame:
    """Register a slice of bars as a session view named ``view_name`` and return the slice."""
    sliced = partitioned_scan(bars, tickers, years, months)
    sliced.createOrReplaceTempView(view_name)
    return sliced
