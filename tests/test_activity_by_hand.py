"""Membership, price and revenue reports, worked out again in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from renewlens.plans import jobs
from tests.conftest import data_dir
from tests.plain import by_user, clean_rows, month, pct
from tests.test_reports_by_hand import rows_of, segment, spent

pytestmark = pytest.mark.parametrize("name", ["sf0.001", "odd"])


def test_membership_spells(spark, name):
    expected = []
    for user, rows in by_user(clean_rows(spark, name)).items():
        spells: list[list] = []
        for r in rows:
            if not spells or r.tran_date > max(x.expire_date for spell in spells for x in spell):
                spells.append([])
            spells[-1].append(r)
        expected += [(user, i + 1, s[0].tran_date, max(r.expire_date for r in s), len(s), spent(s)) for i, s in enumerate(spells)]
    assert rows_of(jobs.membership_spells(spark, data_dir(name))) == sorted(expected, key=repr)


def test_active_members_daily(spark, name):
    rows = clean_rows(spark, name)
    first, last = min(r.tran_date for r in rows), max(r.tran_date for r in rows)
    covered, paid = defaultdict(set), Counter(r.tran_date for r in rows)
    for r in rows:
        for i in range((min(r.expire_date, last) - r.tran_date).days + 1):
            covered[r.tran_date + dt.timedelta(i)].add(r.msno)
    days = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    assert rows_of(jobs.active_members_daily(spark, data_dir(name))) == sorted(((d, len(covered[d]), paid[d]) for d in days), key=repr)


def test_consecutive_payments(spark, name):
    gaps, prices, users = Counter(), Counter(), defaultdict(set)
    for user, rows in by_user(clean_rows(spark, name)).items():
        for a, b in zip(rows, rows[1:]):
            gaps[(b.tran_date - a.expire_date).days] += 1
            change = (a.actual_amount_paid, b.actual_amount_paid)
            prices[change] += 1
            users[change].add(user)
    assert list(map(tuple, jobs.renewal_gap_histogram(spark, data_dir(name)).collect())) == sorted(gaps.items())
    expected = [(*change, n, len(users[change])) for change, n in prices.items()]
    assert rows_of(jobs.price_transition_matrix(spark, data_dir(name))) == sorted(expected, key=repr)


def test_payment_method_mix(spark, name):
    rows, methods = clean_rows(spark, name), defaultdict(list)
    for r in rows:
        methods[r.payment_method_id].append(r)
    ranked = sorted(methods.items(), key=lambda m: (-len(m[1]), m[0] is None, m[0]))
    expected = [(m, len(g), len({r.msno for r in g}), spent(g), pct(len(g), len(rows))) for m, g in ranked]
    assert list(map(tuple, jobs.payment_method_mix(spark, data_dir(name)).collect())) == expected


def test_free_to_paid_conversion(spark, name):
    cohorts = defaultdict(list)
    for rows in by_user(clean_rows(spark, name)).values():
        free = rows[0].actual_amount_paid == 0
        cohorts[month(rows[0].tran_date)].append((free, free and spent(rows) > 0))
    expected = []
    for cohort, users in cohorts.items():
        free, later = (sum(u[i] for u in users) for i in (0, 1))
        expected.append((cohort, len(users), free, later, pct(later, free) if free else None))
    assert rows_of(jobs.free_to_paid_conversion(spark, data_dir(name))) == sorted(expected, key=repr)


def test_segment_monthly_revenue(spark, name):
    groups, totals = defaultdict(list), Counter()
    for rows in by_user(clean_rows(spark, name)).values():
        for r in rows:
            groups[segment(rows), month(r.tran_date)].append(r)
            totals[month(r.tran_date)] += r.actual_amount_paid
    expected = [(s, m, len({r.msno for r in g}), spent(g), pct(spent(g), totals[m]) if totals[m] else None) for (s, m), g in groups.items()]
    assert rows_of(jobs.segment_monthly_revenue(spark, data_dir(name))) == sorted(expected, key=repr)
