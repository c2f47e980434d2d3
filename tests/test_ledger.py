"""Balances over time against plain versions that follow every record, member and day."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from renewlens.plans import jobs
from renewlens.plans.delivery import Delivery
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def month_ends(rows):
    day, last = min(r.tran_date for r in rows).replace(day=1), max(r.tran_date for r in rows)
    while day <= last:
        following = (day + dt.timedelta(days=32)).replace(day=1)
        yield day, following - dt.timedelta(days=1)
        day = following


def test_reconcile_deliveries(spark, folder):
    main, second = ({tuple(r) for r in log.collect()} for log in Delivery(spark, folder).raw_logs())
    columns = Delivery(spark, folder).raw_logs()[0].columns
    day, user = columns.index("transaction_date"), columns.index("msno")
    expected = {}
    for d in {r[day] for r in main | second}:
        a, b = {r for r in main if r[day] == d}, {r for r in second if r[day] == d}
        users = {r[user] for r in a} & {r[user] for r in b} - {None}
        differ = {r[user] for r in a ^ b}
        expected[d] = (len(a & b), len(a - b), len(b - a), len(users & differ))
    rows = jobs.reconcile_deliveries(spark, folder).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)


def test_member_movements(spark, folder):
    clean = Delivery(spark, folder).clean().collect()
    last = max(r.tran_date for r in clean)
    expected, before, ever = [], set(), set()
    for month, end in month_ends(clean):
        day = min(end, last)
        now = {r.msno for r in clean if r.tran_date <= day <= r.expire_date}
        expected.append((month, len(before), len(now - ever), len(now & ever - before), len(before - now), len(now)))
        before, ever = now, ever | now
    assert sorted(tuple(r) for r in jobs.member_movements(spark, folder).collect()) == expected


def test_recognized_revenue(spark, folder):
    clean = Delivery(spark, folder).clean().collect()
    billed, earned = defaultdict(int), defaultdict(int)
    ends = list(month_ends(clean))
    for r in clean:
        if r.actual_amount_paid is None:
            continue
        billed[r.tran_date.replace(day=1)] += r.actual_amount_paid
        n = r.payment_plan_days if r.payment_plan_days and r.payment_plan_days > 0 else 1
        done = 0
        for month, end in ends:
            k = max(0, min((end - r.tran_date).days + 1, n))
            earned[month] += r.actual_amount_paid * k // n - done
            done = r.actual_amount_paid * k // n
    expected, balance = [], 0
    for month, _ in ends:
        balance += billed[month] - earned[month]
        expected.append((month, billed[month], earned[month], balance))
    assert sorted(tuple(r) for r in jobs.recognized_revenue(spark, folder).collect()) == expected
