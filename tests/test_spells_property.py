"""Property: churn at membership expiry equals a brute-force walk over each user's rows.

Clean rows are generated per user on distinct days from a short calendar,
with terms that may overlap, leave gaps around the 30-day window or end
before the billing day. The user ids and terms are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from renewlens.operators import activity
from renewlens.schema import CLEAN_COLUMNS

START = dt.date(2016, 1, 1)
SCHEMA = ("msno string, payment_method_id int, payment_plan_days int, plan_list_price int, "
          "actual_amount_paid int, is_auto_renew int, is_cancel int, tran_date date, expire_date date")


def brute_force_expiry_churn(rows, window=30):
    last_day = max(t for _, t, _, _ in rows)
    per_user = {}
    for user, t, e, cancels in rows:
        if not cancels:
            per_user.setdefault(user, []).append((t, e))
    counts = {}
    for days in per_user.values():
        days.sort()
        spells = []
        reach = None
        for t, e in days:
            if reach is None or t > reach:
                spells.append([t, e])
            else:
                spells[-1][1] = max(spells[-1][1], e)
            reach = e if reach is None else max(reach, e)
        for i, (_, end) in enumerate(spells):
            nxt = spells[i + 1][0] if i + 1 < len(spells) else None
            decided = end + dt.timedelta(days=window) <= last_day
            renewed = nxt is not None and (nxt - end).days <= window
            status = ("renewed" if renewed else "churned") if decided else "open"
            month = end.replace(day=1)
            c = counts.setdefault(month, {"renewed": 0, "churned": 0, "open": 0})
            c[status] += 1
    out = []
    for month in sorted(counts):
        c = counts[month]
        decided = c["renewed"] + c["churned"]
        rate = None if decided == 0 else (20000 * c["churned"] + decided) // (2 * decided) / 100
        out.append((month, sum(c.values()), c["renewed"], c["churned"], c["open"], rate))
    return out


USER_ROWS = st.tuples(
    st.sampled_from(["u1", "u2", "u3", "u4"]),
    st.lists(st.tuples(st.integers(0, 150), st.sampled_from([-5, 0, 7, 30, 31, 45, 90]), st.sampled_from([0, 0, 1])), min_size=1, max_size=6),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(USER_ROWS, min_size=1, max_size=6))
def test_expiry_churn_matches_brute_force(spark, users):
    rows = {}
    for user, payments in users:
        for offset, term, cancels in payments:
            t = START + dt.timedelta(days=offset)
            rows[(user, t)] = (user, t, t + dt.timedelta(days=term), cancels)
    known = list(rows.values())
    clean = spark.createDataFrame(
        [(u, 41, 30, 99, 99, 1, cancels, t, e) for u, t, e, cancels in known], SCHEMA
    ).select(*CLEAN_COLUMNS)
    got = [tuple(r) for r in activity.expiry_churn_by_month(clean).collect()]
    assert got == brute_force_expiry_churn(known)
