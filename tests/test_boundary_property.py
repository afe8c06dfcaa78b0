"""The boundary rule against a plain-Python computation on random small tables with many ties."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barlake.operators.bars import boundary_summary
from tests.bars import bar, frame

BASE = dt.datetime(2025, 1, 17, 8, 15)
price = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 10.0, 99.5]))
row = st.tuples(st.sampled_from(["A", "B", "a", "C D"]), st.one_of(st.none(), st.integers(0, 4)), price, price)


def expected(rows):
    out = {}
    for t in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == t and r[1] is not None]
        if not mine:
            continue
        first = min(r[1] for r in mine)
        last = max(r[1] for r in mine)
        opens = [r[6] for r in mine if r[1] == first and r[6] is not None]
        closes = [r[9] for r in mine if r[1] == last and r[9] is not None]
        out[t] = (first, last, max(opens) if opens else None, max(closes) if closes else None)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_boundary_summary_matches_python(spark, raw):
    # Made-up bars: few timestamps, so ties at the boundaries are common.
    rows = [bar(t, None if m is None else BASE + dt.timedelta(minutes=m), o, c) for t, m, o, c in raw]
    got = {r["ticker"]: (r["first_dt"], r["last_dt"], r["first_open"], r["last_close"])
           for r in boundary_summary(frame(spark, rows)).collect()}
    assert got == expected(rows)
