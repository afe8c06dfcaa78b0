"""Reading landed CSV folders built here, including malformed files and odd ticker names."""

import datetime as dt
import os
from barlake.plans import loads
from barlake.plans.profile import format_comparison
from barlake.sources.store import partitioned_scan

HEADER = "date,open,high,low,close,volume\n"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def make_landing(root):
    # Invented files: odd names, malformed fields and empty objects.
    folder = os.path.join(root, "landing", "stocks_2025_02_05")
    write(os.path.join(folder, "M&M X+Y.csv"), HEADER
          + "2025-02-05T09:15:00.000+01:00,10.0,11.0,9.5,10.5,3000000000\n"
          + "2025-02-05T00:15:00.000+01:00,10.0,10.0,10.0,10.0,5.0\n"
          + "not-a-time,1,1,1,1,1\n")
    write(os.path.join(folder, "007.csv"), HEADER + "2025-02-05T10:00:00.123456+00:00,5.5,6,5,5.75,0\n")
    write(os.path.join(folder, "header_only.csv"), HEADER)
    write(os.path.join(folder, "zero.csv"), "")
    write(os.path.join(folder, "notes.txt"), "loaded by hand\nsee ticket\n")
    write(os.path.join(root, "landing", "stocks_2025_02_06", "007.csv"),
          HEADER + "2025-02-06T10:00:00+00:00,6,6,6,6,1\n")
    return os.path.join(root, "landing")


def test_command_line_runs_a_job(spark, scratch_dir):
    from barlake.cli import jobs, main

    assert {"top_past_week", "incremental_load", "volume_profile", "first_open"} <= set(jobs())
    out = os.path.join(scratch_dir, "out")
    assert main(["top_single_day", data_dir_for_cli(), "--out", out, "--format", "json",
                 "--set", "t=2025-01-17", "--set", "n=3"]) == 0
    assert len(spark.read.json(out).collect()) == 3


def data_dir_for_cli():
    from tests.oracle import data_dir

    return data_dir("sf0.01")
