"""Forecasts against their own backtests, intervals and unusual days against simulations, sketches against exact counts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from renewlens.operators import forecasts, retention, uncertainty
from renewlens.plans import jobs
from renewlens.plans.delivery import Delivery
from renewlens.settings import DEFAULTS
from tests.conftest import data_dir
from tests.plain import by_user, clean_rows, month, pct


def months_after(day: dt.date, n: int) -> dt.date:
    total = day.year * 12 + day.month - 1 + n
    return dt.date(total // 12, total % 12 + 1, 1)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_retention_projection(spark, name):
    rows = clean_rows(spark, name)
    active: dict[tuple, set] = {}
    cohort = {u: month(r[0].tran_date) for u, r in by_user(rows).items()}
    for r in rows:
        active.setdefault((cohort[r.msno], month(r.tran_date)), set()).add(r.msno)
    sizes = Counter(cohort.values())
    last = max(r.tran_date for r in rows)
    latest = month(last) if (last + dt.timedelta(1)).day == 1 else months_after(month(last), -1)
    backtest = months_after(latest, -6)
    expected = {
        (as_of, c, months_after(as_of, k)): (n, pct(len(active.get((c, months_after(as_of, k)), ())), n) if as_of == backtest else None)
        for as_of in (backtest, latest) for c, n in sizes.items() if c <= as_of for k in range(1, 7)
    }
    found = jobs.retention_projection(spark, data_dir(name)).collect()
    assert {tuple(r[:3]): tuple(r[3:5]) for r in found} == expected and len(found) == len(expected)
    assert all(0 <= r.projected_rate_pct <= 100 for r in found)
    tested = [r for r in found if r.as_of == backtest > r.first_cohort_month]
    off = sum(r.initial_users * abs(r.projected_rate_pct - r.actual_rate_pct) for r in tested)
    carried = {c: pct(len(active.get((c, backtest), ())), n) for c, n in sizes.items()}
    assert off < 0.5 * sum(r.initial_users * abs(carried[r.first_cohort_month] - r.actual_rate_pct) for r in tested)

    # Nothing after the as-of month may change the backtest's projections.
    clean = Delivery(spark, data_dir(name)).clean()
    ahead = dict(projected_from(clean, latest, 6))
    assert {k: v for k, v in projected_from(clean.where(f"tran_date < '{months_after(backtest, 1)}'"), backtest, 6)} == pytest.approx(
        {k[1:]: v for k, v in ((tuple(r[:3]), r.projected_rate_pct) for r in found) if k[0] == backtest})
    assert ahead == pytest.approx({tuple(r[1:3]): r.projected_rate_pct for r in found if r.as_of == latest})


def projected_from(clean, as_of, months):
    """Forecasts of a table that ends with the last day of ``as_of``."""
    end = months_after(as_of, 1) - dt.timedelta(1)
    closed = clean.where(f"tran_date <= '{end}'")
    if clean.selectExpr("max(tran_date)").first()[0] < end:  # nobody billed on the last day
        closed = closed.unionByName(clean.limit(0))
    return [(tuple(r[1:3]), r.projected_rate_pct) for r in forecasts.retention_projection(closed, months).collect() if r.as_of == as_of]


def test_projection_of_a_single_month():
    assert forecasts.project_rates({(0, 0): 5}, {0: 5}, {0: 0}, 2) == {0: [100.0, 100.0]}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_future_purchase_value(spark, name):
    rows = clean_rows(spark, name)
    last, quarter = max(r.tran_date for r in rows), dt.timedelta(90)
    expected = {}
    for user, history in by_user(rows).items():
        for as_of in (last - quarter, last):
            before = [r.actual_amount_paid for r in history if r.tran_date <= as_of]
            after = sum(r.actual_amount_paid for r in history if as_of < r.tran_date <= as_of + quarter)
            if before:
                expected[as_of, user] = (sum(before), after if as_of < last else None)
    found = jobs.future_purchase_value(spark, data_dir(name)).collect()
    assert {tuple(r[:2]): tuple(r[2:4]) for r in found} == expected and len(found) == len(expected)
    assert all(r.expected_next_90_days >= 0 for r in found)
    spent, guess = np.array([(r[3], r[4]) for r in found if r[3] is not None], float).T
    if len(spent) >= 1000:
        assert ((spent - guess) ** 2).mean() < spent.var()
        assert guess.sum() == pytest.approx(spent.sum(), rel=0.2)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_retention_intervals_equal_redraws_of_users(spark, name):
    clean = Delivery(spark, data_dir(name)).clean()
    found = {r.total_freq: r for r in jobs.retention_intervals(spark, data_dir(name)).collect()}
    assert {f: tuple(r[1:3]) for f, r in found.items()} == {r[0]: tuple(r[1:]) for r in retention.retention_by_frequency(clean).collect()}
    users = np.array([(len(r), (r[-1].tran_date - r[0].tran_date).days >= 90) for r in by_user(clean_rows(spark, name)).values()], int)
    rng, rates, aha, full = np.random.default_rng(8), {f: [] for f in found}, Counter(), Counter()
    for _ in range(3000):  # pick the users one by one
        counts = np.zeros((DEFAULTS.max_report_frequency + 1, 2), int)
        picked = users[rng.integers(len(users), size=len(users))]
        np.add.at(counts, tuple(picked[picked[:, 0] < len(counts)].T), 1)
        curve = [(f, pct(int(k), int(n + k))) for f, (n, k) in enumerate(counts) if n + k]
        for f, rate in curve:
            rates[f].append(rate)
        rises = [(round(b - a, 2), -f) for (_, a), (f, b) in zip(curve, curve[1:]) if b > a]
        aha[-max(rises)[1] if rises else None] += 1
        full[next((f for f, rate in curve if rate >= 99), None)] += 1
    for f, row in found.items():
        drawn = np.array(rates[f])
        assert (drawn < row.low_pct).mean() <= 0.04 and (drawn <= row.low_pct).mean() >= 0.01
        assert (drawn > row.high_pct).mean() <= 0.04 and (drawn >= row.high_pct).mean() >= 0.01
        assert row.aha_share == pytest.approx(aha[f] / 3000, abs=0.05)
        assert row.saturation_share == pytest.approx(full[f] / 3000, abs=0.05)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_day_is_judged(spark, name):
    merged = Delivery(spark, data_dir(name)).merged()
    counts = Counter(r[0] for r in merged.select("transaction_date").collect() if r[0] is not None)
    days = {dt.date(d // 10000, d // 100 % 100, d % 100): n for d, n in counts.items()}
    found = jobs.unusual_billing_days(spark, data_dir(name)).collect()
    assert [r.day for r in found] == [min(days) + dt.timedelta(i) for i in range((max(days) - min(days)).days + 1)]
    assert all(r.records == days.get(r.day, 0) and r.expected_records >= 0 and r.unusual is not None for r in found)
    assert uncertainty.unusual_billing_days(merged.limit(0)).collect() == []


def test_planted_outages_are_found_and_chance_is_not():
    rng = np.random.default_rng(6)
    days = np.arange(760)
    weekday = days % 7
    for level, growth in ((35, 0), (60, 0.5), (900, 1.2)):
        usual = (level + growth * days) * np.where(weekday >= 5, 0.8, 1.1)
        counts = rng.poisson(usual).astype(float)
        _, unusual = uncertainty.expected_counts(counts, weekday)
        assert unusual.mean() <= 0.02
        for outage in rng.choice(np.arange(28, 732), 12, replace=False):
            broken = counts.copy()
            broken[outage] = 0
            expected, unusual = uncertainty.expected_counts(broken, weekday)
            assert unusual[outage] and expected[outage] == pytest.approx(usual[outage], rel=0.25)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_payments_over_any_months(spark, name):
    rows = clean_rows(spark, name)
    payers: dict[dt.date, set] = {}
    for r in rows:
        if r.actual_amount_paid > 0:
            payers.setdefault(month(r.tran_date), set()).add(r.msno)
    first, last = month(min(r.tran_date for r in rows)), month(max(r.tran_date for r in rows))
    months = [first]
    while months[-1] < last:
        months.append(months_after(months[-1], 1))
    found = {tuple(r[:2]): r[2] for r in jobs.payments_over_any_months(spark, data_dir(name)).collect()}
    assert len(found) == len(months) * (len(months) + 1) // 2
    for i, start in enumerate(months):
        everyone: set = set()
        for end in months[i:]:
            everyone |= payers.get(end, set())
            assert found[start, end] == pytest.approx(len(everyone), rel=0.05)
