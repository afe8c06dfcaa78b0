"""Run one job from the command line.

    python -m barlake JOB TABLES_DIR [--out PATH] [--format parquet|json|csv] [--set NAME=VALUE ...]

Without ``--out`` the first rows are shown. ``--set`` values are read as JSON
when they parse (numbers, lists) and as text otherwise.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from barlake.plans import audits, bookkeeping, loads, profile, reports, steps

MODULES = (reports, profile, bookkeeping, audits, loads, steps)


def jobs() -> dict[str, Callable]:
    """Every public job: functions of ``(spark, tables_dir, ...)`` in the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="barlake", description="Run one barlake job on a tables folder.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a job parameter")
    args = parser.parse_args(argv)
    params = {}
    for item in args.set:
        name, _, text = item.partition("=")
        params[name] = _value(text)
    spark = SparkSession.builder.appName(f"barlake {args.job}").getOrCreate()
    result = jobs()[args.job](spark, args.tables_dir, **params)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        result.show(20, truncate=False)
    return 0
