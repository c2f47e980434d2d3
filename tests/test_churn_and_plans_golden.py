"""Churn after cancellation, cohort retention by first plan and segment moves.

The made-up users below each exercise one rule: a cancellation followed by a
later payment, by a later free row only, two cancellations in one month, a
cancelling row that itself pays, and a first row without a plan length.
Expected values were worked out by hand from the report definitions.
"""

from __future__ import annotations

import datetime as dt

from renewlens.operators import activity, audit, cleaning, corrections, retention
from renewlens.settings import SEGMENT_AT_RISK, SEGMENT_REGULAR


def _row(user, day, paid, cancel=0, plan=30, listed=99):
    d = dt.date.fromisoformat(day)
    expire = d + dt.timedelta(days=plan or 30)
    return (user, 41, plan, listed, paid, 1, d.year * 10000 + d.month * 100 + d.day,
            expire.year * 10000 + expire.month * 100 + expire.day, cancel)


def _clean(raw, rows):
    return cleaning.clean_from_merged(audit.merge_logs(raw(rows)))


CHURN_ROWS = [
    # pays again after cancelling: not churned in January
    _row("u1", "2016-01-05", 99), _row("u1", "2016-01-20", 0, cancel=1), _row("u1", "2016-03-01", 99),
    # cancels and never comes back
    _row("u2", "2016-01-03", 99), _row("u2", "2016-01-25", 0, cancel=1),
    # only a free row after the January cancellation, then cancels again in February
    _row("u3", "2016-01-10", 99, cancel=1), _row("u3", "2016-02-10", 0, listed=0),
    _row("u3", "2016-02-15", 0, cancel=1),
    # two cancellations in January around a payment: the last one decides
    _row("u4", "2016-01-02", 0, cancel=1), _row("u4", "2016-01-15", 99), _row("u4", "2016-01-28", 0, cancel=1),
    # the cancelling row pays, nothing later
    _row("u5", "2016-02-05", 99, cancel=1),
    # never cancels
    _row("u6", "2016-01-08", 99),
]


def test_churn_after_cancellation(raw):
    def churn(last_day):
        rows = [*CHURN_ROWS, _row("u6", last_day, 99)]
        return [tuple(r)[1:] for r in activity.churn_after_cancellation(_clean(raw, rows)).collect()]

    assert churn("2016-07-01") == [(4, 3, 0, 75.0), (2, 2, 0, 100.0)]
    assert churn("2016-04-24") == [(4, 2, 1, 66.67), (2, 0, 2, None)]  # u4 cancelled less than 90 days before


PLAN_ROWS = [
    _row("p1", "2016-01-01", 99), _row("p1", "2016-02-10", 297, plan=90, listed=297),
    _row("p2", "2016-01-15", 297, plan=90, listed=297),
    _row("p3", "2016-01-20", 99), _row("p3", "2016-03-05", 99),
    # a paid first row with no plan length: its own null group
    _row("p4", "2016-02-01", 99, plan=None),
]


def test_cohort_retention_by_plan(raw):
    rows = [tuple(r) for r in retention.cohort_retention_by_plan(_clean(raw, PLAN_ROWS)).collect()]
    jan, feb, mar = dt.date(2016, 1, 1), dt.date(2016, 2, 1), dt.date(2016, 3, 1)
    assert rows == [
        (None, feb, feb, 1, 1, 100.0),
        (30, jan, jan, 2, 2, 100.0),
        (30, jan, feb, 1, 2, 50.0),
        (30, jan, mar, 1, 2, 50.0),
        (90, jan, jan, 1, 1, 100.0),
    ]


def test_segment_transition_matrix(raw):
    base = [_row("s1", f"2016-01-{d:02d}", 99) for d in range(1, 5)]
    base += [_row("s2", "2016-01-01", 99)]
    # made-up late rows: s1 reaches the regular segment, s3 appears only after the merge
    late = [_row("s1", "2016-01-05", 99), _row("s3", "2016-01-09", 99)]
    old = _clean(raw, base)
    new = _clean(raw, base + late)
    rows = [tuple(r) for r in corrections.segment_transition_matrix(old, new).collect()]
    assert rows == [(None, SEGMENT_AT_RISK, 1), (SEGMENT_AT_RISK, SEGMENT_AT_RISK, 1),
                    (SEGMENT_AT_RISK, SEGMENT_REGULAR, 1)]


# Made-up memberships for churn at expiry; the data's last billing day is 2016-06-30.
EXPIRY_ROWS = [
    # renewed 10 days after the January expiry, then churned after the March one
    _row("e1", "2016-01-01", 99), _row("e1", "2016-02-10", 99),
    # back only 57 days after the February expiry: churned twice
    _row("e2", "2016-01-05", 99), _row("e2", "2016-04-01", 99),
    # expires after the last billing day: open
    _row("e3", "2016-06-30", 99),
    # expires 25 days before the last billing day: open
    _row("e4", "2016-05-06", 99),
    # two overlapping payments form one spell ending 2016-03-02, renewed on 2016-03-20
    _row("e5", "2016-01-10", 99), _row("e5", "2016-02-01", 99), _row("e5", "2016-03-20", 99),
    # next payment exactly 30 days after the expiry counts as a renewal
    _row("e6", "2016-01-01", 99), _row("e6", "2016-03-01", 99),
]


def month(m):
    return dt.date(2016, m, 1)


def test_expiry_churn_by_month(raw):
    rows = [tuple(r) for r in activity.expiry_churn_by_month(_clean(raw, EXPIRY_ROWS)).collect()]
    assert rows == [
        (month(1), 2, 2, 0, 0, 0.0),
        (month(2), 1, 0, 1, 0, 100.0),
        (month(3), 3, 1, 2, 0, 66.67),
        (month(4), 1, 0, 1, 0, 100.0),
        (month(5), 1, 0, 1, 0, 100.0),
        (month(6), 1, 0, 0, 1, None),
        (month(7), 1, 0, 0, 1, None),
    ]


# Five overlapping payments make one spell (ending 2016-02-27) of a regular user.
REGULAR_ROWS = [_row("r1", day, 99) for day in
                ("2016-01-01", "2016-01-10", "2016-01-20", "2016-01-25", "2016-01-28")]


def test_expiry_churn_by_segment(raw):
    clean = _clean(raw, EXPIRY_ROWS + REGULAR_ROWS)
    rows = [tuple(r) for r in activity.expiry_churn_by_segment(clean).collect()]
    assert rows == [
        (SEGMENT_AT_RISK, 10, 3, 5, 2, 62.5),
        (SEGMENT_REGULAR, 1, 0, 1, 0, 100.0),
    ]
