"""Property: the clean table equals a brute-force implementation of its rules.

Logs are generated from small value sets so that users, days and rival
records collide often, with nulls in every column. The generated ids and
amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from renewlens.operators import audit, cleaning

DAYS = [20160131, 20160201, 20160229, 20160301]


def _day(v: int) -> dt.date:
    return dt.date(v // 10000, v // 100 % 100, v % 100)


def brute_force_clean(rows):
    groups = {}
    for msno, method, days, price, paid, auto, tday, eday, cancel in set(rows):
        if msno is None or tday is None or eday is None:
            continue
        if price is None or price < 0 or paid is None or paid < 0:
            continue
        if price == 0 and (days is None or days > 60):
            continue
        t, e = _day(tday), _day(eday)
        expected = 30 if price == 0 else days
        dist = None if expected is None else abs((e - t).days - expected)

        def desc(v):
            return (v is None, -(v or 0))

        key = ((dist is None, dist or 0), (-e.toordinal(),), (cancel is None, cancel or 0),
               desc(paid), desc(price), desc(days), desc(auto), desc(method))
        row = (msno, method, days, price, paid, auto, cancel, t, e)
        best = groups.get((msno, t))
        if best is None or key < best[0]:
            groups[(msno, t)] = (key, row)
    out = set()
    for _, (msno, method, days, price, paid, auto, cancel, t, e) in groups.values():
        if e < t and days is not None and days > 0:
            e = t + dt.timedelta(days=days)
        out.add((msno, method, days, price, paid, auto, cancel, t, e))
    return out


def maybe(values):
    return st.one_of(st.none(), st.sampled_from(values))


ROW = st.tuples(
    maybe(["a", "b", "a "]),
    maybe([38, 41]),
    maybe([0, 7, 30, 61]),
    maybe([-1, 0, 99, 149]),
    maybe([-1, 0, 99, 149, 179]),
    maybe([0, 1]),
    maybe(DAYS),
    maybe(DAYS + [20160315, 20160331]),
    maybe([0, 1]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=60), st.lists(ROW, max_size=20))
def test_clean_table_matches_brute_force(raw, first, second):
    merged = audit.merge_logs(raw(first), raw(second))
    got = {tuple(r) for r in cleaning.clean_from_merged(merged).collect()}
    assert got == brute_force_clean(first + second)
