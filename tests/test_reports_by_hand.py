"""Per-user and per-segment reports, worked out again in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from renewlens.plans import jobs
from renewlens.plans.delivery import Delivery
from tests.conftest import data_dir
from tests.plain import by_user, clean_rows, month, pct

VIP, REGULAR, AT_RISK = "Loyal / VIP (Top 20%)", "Potential / Regular", "Normal / At-Risk"

pytestmark = pytest.mark.parametrize("name", ["sf0.001", "odd"])


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def span(rows) -> int:
    return (rows[-1].tran_date - rows[0].tran_date).days


def segment(rows) -> str:
    return VIP if len(rows) >= 19 else REGULAR if len(rows) >= 5 else AT_RISK


def spent(rows) -> int:
    return sum(r.actual_amount_paid for r in rows)


def test_a_row_for_each_user(spark, name):
    users = by_user(clean_rows(spark, name))
    last = max(r[-1].tran_date for r in users.values())
    folder = data_dir(name)
    for job, measures in (
        (jobs.rfm_base, lambda r: (r[-1].tran_date, len(r), spent(r))),
        (jobs.rfm_profile, lambda r: ((last - r[-1].tran_date).days, len(r), spent(r))),
        (jobs.user_lifespan, lambda r: (len(r), span(r))),
        (jobs.user_cohorts, lambda r: (month(r[0].tran_date),)),
    ):
        assert rows_of(job(spark, folder)) == sorted(((u, *measures(r)) for u, r in users.items()), key=repr)


def test_segment_summary(spark, name):
    users = by_user(clean_rows(spark, name)).values()
    groups = defaultdict(list)
    for rows in users:
        groups[segment(rows)].append(rows)
    expected = [
        (s, len(g), pct(len(g), len(users)), sum(map(spent, g)), (200 * sum(map(spent, g)) + len(g)) // (2 * len(g)) / 100, pct(sum(span(r) >= 90 for r in g), len(g)))
        for s, g in groups.items()
    ]
    assert rows_of(jobs.segment_summary(spark, data_dir(name))) == sorted(expected, key=repr)


def test_top_spenders_and_retention_by_renewal_flag(spark, name):
    users = by_user(clean_rows(spark, name))
    top = sorted(users, key=lambda u: (-spent(users[u]), u))[:100]
    ranked = [(i + 1, u, spent(users[u]), len(users[u])) for i, u in enumerate(top)]
    assert list(map(tuple, jobs.top_spenders(spark, data_dir(name)).collect())) == ranked
    flags = defaultdict(list)
    for rows in users.values():
        flags[rows[0].is_auto_renew].append(span(rows) >= 90)
    expected = [(f, len(g), sum(g), pct(sum(g), len(g))) for f, g in flags.items()]
    assert rows_of(jobs.retention_by_auto_renew(spark, data_dir(name))) == sorted(expected, key=repr)


def test_monthly_reports(spark, name):
    months, cancelled = defaultdict(list), Counter()
    for r in clean_rows(spark, name):
        months[month(r.tran_date)].append(r)
        cancelled[month(r.tran_date)] += r.is_cancel == 1
    rates = [(m, len(g), cancelled[m], pct(cancelled[m], len(g))) for m, g in sorted(months.items())]
    assert list(map(tuple, jobs.cancellation_rate_by_month(spark, data_dir(name)).collect())) == rates
    revenue = []
    for m, g in sorted(months.items()):
        paid = [r for r in g if r.actual_amount_paid > 0]
        revenue.append((m, len({r.msno for r in g}), len({r.msno for r in paid}), len(g), len(g) - len(paid), spent(g)))
    assert list(map(tuple, jobs.monthly_revenue(spark, data_dir(name)).collect())) == revenue


def test_plan_before_correction(spark, name):
    delivery = Delivery(spark, data_dir(name))
    users = by_user(clean_rows(spark, name))
    expected = []
    for record in {tuple(r)[:9] for r in delivery.late_log().select(*delivery.raw_logs()[0].columns).collect()}:
        user, day = record[0], record[6]
        known = (None,) * 4
        if user is not None and day is not None:
            on = dt.date(day // 10000, day // 100 % 100, day % 100)
            before = [r for r in users.get(user, ()) if r.tran_date <= on]
            if before:
                r = before[-1]
                known = (r.tran_date, r.payment_plan_days, r.actual_amount_paid, r.expire_date)
        expected.append((*record, *known))
    jobs.merge_late_corrections(spark, data_dir(name))  # storing the corrections changes nothing here
    assert rows_of(jobs.plan_before_correction(spark, data_dir(name))) == sorted(expected, key=repr)
