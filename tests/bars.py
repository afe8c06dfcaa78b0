"""Small bar tables built by the tests (made-up tickers and prices), and a plain-Python top-N."""

from __future__ import annotations

import datetime as dt
import random

from barlake.schemas import BARS


def bar(ticker, ts, o, c, volume=100, high=None, low=None):
    vals = [v for v in (o, c) if v is not None]
    hi = high if high is not None else (max(vals) if vals else None)
    lo = low if low is not None else (min(vals) if vals else None)
    if ts is None:
        return (ticker, None, None, None, None, None, o, hi, lo, c, volume)
    return (ticker, ts, ts.year, ts.month, ts.date(), ts.strftime("%H:%M:%S"), o, hi, lo, c, volume)


def frame(spark, rows):
    return spark.createDataFrame(rows, BARS)


def random_bars(seed: int, n: int = 400):
    """Random minute bars over a few days with repeated keys, NULLs and zero opens."""
    rng = random.Random(seed)
    tickers = ["AAA", "aaa", "B B", "C&D", "E+F", "007"]
    start = dt.datetime(2024, 12, 27, 8, 15)
    rows = []
    for _ in range(n):
        t = rng.choice(tickers)
        ts = start + dt.timedelta(days=rng.randrange(0, 40), minutes=rng.randrange(0, 8))
        o = rng.choice([None, 0.0, 10.0, 10.5, 11.0, 9.5, 12.25])
        c = rng.choice([None, 10.0, 10.5, 11.0, 9.5, 12.25])
        if rng.random() < 0.05:
            ts = None
        rows.append(bar(t, ts, o, c, rng.choice([None, 0, 5, 100])))
        if rng.random() < 0.1:
            rows.append(rows[-1])
    return rows


def brute_top(rows, start: dt.date, end: dt.date, n: int, cutoff: dt.datetime | None = None):
    """Top-N by the report rules, computed row by row."""
    window = [r for r in rows if r[1] is not None and r[4] is not None and start <= r[4] <= end
              and (cutoff is None or r[1] <= cutoff)]
    out = []
    for t in sorted({r[0] for r in window}):
        mine = [r for r in window if r[0] == t]
        first = min(r[1] for r in mine)
        last = max(r[1] for r in mine)
        opens = [r[6] for r in mine if r[1] == first and r[6] is not None]
        closes = [r[9] for r in mine if r[1] == last and r[9] is not None]
        fo = max(opens) if opens else None
        lc = max(closes) if closes else None
        v = None if fo is None or lc is None or fo == 0 else (lc - fo) / fo * 100
        out.append((t, first, last, fo, lc, v))
    with_v = sorted([x for x in out if x[5] is not None], key=lambda x: (-x[5], x[0]))
    without = sorted([x for x in out if x[5] is None], key=lambda x: x[0])
    return (with_v + without)[:n]
