"""What follows payments and which habits go with churn, against plain walks over every user."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from renewlens.operators import renewals
from renewlens.plans import jobs
from renewlens.schema import CLEAN_COLUMNS
from tests.conftest import data_dir
from tests.plain import GRACE, by_user, clean_rows, pct

CLEAN = "msno string, payment_method_id int, payment_plan_days int, plan_list_price int, actual_amount_paid int, " \
        "is_auto_renew int, is_cancel int, tran_date date, expire_date date"


def decided_payments(rows):
    """(number, row, renewed, next row, rows so far) of every payment whose window has closed."""
    last = max(r.tran_date for r in rows)
    for paid in by_user([r for r in rows if r.is_cancel != 1]).values():
        for i, row in enumerate(paid):
            until = max(row.tran_date, row.expire_date) + GRACE
            if until <= last:
                after = paid[i + 1] if i + 1 < len(paid) else None
                yield i + 1, row, after is not None and after.tran_date <= until, after, paid[: i + 1]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_renewal_by_payment_number(spark, name):
    made, renewed = Counter(), Counter()
    for number, _, again, _, _ in decided_payments(clean_rows(spark, name)):
        made[number] += 1
        renewed[number] += again
    expected = [(n, made[n], renewed[n], pct(renewed[n], made[n])) for n in sorted(made)]
    assert list(map(tuple, jobs.renewal_by_payment_number(spark, data_dir(name)).collect())) == expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_expected_payments_equal_a_simulation(spark, name):
    leads = {"free": Counter(), "paid": Counter()}
    kind = {True: "free", False: "paid"}
    for _, row, again, after, _ in decided_payments(clean_rows(spark, name)):
        leads[kind[row.actual_amount_paid == 0]][kind[after.actual_amount_paid == 0] if again else "churn"] += 1
    found = {r.payment_kind: r for r in jobs.expected_payments_before_churn(spark, data_dir(name)).collect()}
    assert set(found) == {k for k in leads if leads[k]}
    for start, row in found.items():
        assert (row.to_free, row.to_paid, row.to_churn) == tuple(leads[start][k] for k in ("free", "paid", "churn"))
        at, visits = {start: 1.0}, Counter()
        for _ in range(5000):  # follow all users at once, payment by payment
            after = Counter()
            for k, share in at.items():
                for to in ("free", "paid"):
                    after[to] += share * leads[k][to] / sum(leads[k].values())
            at = after
            visits.update(at)
        assert (row.expected_free, row.expected_paid) == pytest.approx((visits["free"], visits["paid"]))


def chain(spark, ways: str):
    """A clean table of users whose payments are spelled by letters: f free, p paid; the last one is followed by churn."""
    day = dt.date(2016, 1, 1)
    rows = [(f"u{u}", 1, 30, 0, int(step == "p"), 0, 0, day + dt.timedelta(30 * i), day + dt.timedelta(30 * (i + 1)))
            for u, way in enumerate(ways.split()) for i, step in enumerate(way)]
    return spark.createDataFrame([*rows, ("z", 1, 30, 0, 1, 0, 1, dt.date(2020, 1, 1), dt.date(2020, 1, 1))], CLEAN)


def test_expected_payments_where_churn_is_not_certain(spark):
    # Users made up for the test.
    def expected(ways):
        return {r.payment_kind: (r.expected_free, r.expected_paid) for r in renewals.expected_payments_before_churn(chain(spark, ways)).collect()}

    assert expected("f ff") == {"free": (0.5, 0.0)}
    assert expected("p fp fp") == {"free": (0.0, 1.0), "paid": (0.0, 0.0)}
    assert expected("fp pf") == {"free": (pytest.approx(1 / 3), pytest.approx(2 / 3)), "paid": (pytest.approx(2 / 3), pytest.approx(1 / 3))}
    open_end = chain(spark, "f").unionByName(spark.createDataFrame([  # the paid payment's window is still open
        ("v", 1, 30, 0, 0, 0, 0, dt.date(2019, 11, 1), dt.date(2019, 12, 1)), ("v", 1, 30, 0, 9, 0, 0, dt.date(2019, 12, 20), dt.date(2020, 1, 20))], CLEAN))
    assert [tuple(r) for r in renewals.expected_payments_before_churn(open_end).collect()] == [("free", 0, 1, 1, None, None)]


def plain_price_effect(rows):
    thirds = [(row, again, paid) for number, row, again, _, paid in decided_payments(rows) if number == 3 and row.actual_amount_paid > 0]
    by_plan = defaultdict(list)
    for row, _, _ in thirds:
        by_plan[row.payment_plan_days].append(row.actual_amount_paid)
    groups = defaultdict(lambda: {True: [], False: []})
    for row, again, paid in thirds:
        prices = by_plan[row.payment_plan_days]
        starts = tuple(p.actual_amount_paid == 0 for p in paid[:2])
        groups[starts, row.payment_plan_days, row.payment_method_id, row.is_auto_renew][row.actual_amount_paid * len(prices) > sum(prices)].append(not again)
    found = {}
    for (starts, *_), sides in groups.items():
        if sides[True] and sides[False]:
            totals = found.setdefault(starts, [0, 0, 0, 0.0])
            totals[0] += len(sides[True])
            totals[1] += len(sides[False])
            totals[2] += sum(sides[True])
            totals[3] += len(sides[True]) * sum(sides[False]) / len(sides[False])
    return {s: (h, n, pytest.approx(100 * left / h), pytest.approx(100 * low / h)) for s, (h, n, left, low) in found.items()}


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_matched_price_effect(spark, name):
    found = {(r[0], r[1]): tuple(r[2:]) for r in jobs.matched_price_effect(spark, data_dir(name)).collect()}
    assert found == plain_price_effect(clean_rows(spark, name))


@pytest.mark.parametrize("effect", [0.0, 0.3])
def test_matched_price_effect_finds_only_what_is_there(spark, effect):
    # Members made up for the test: method 1 charges more and loses more users, which is no effect of the price.
    rng = random.Random(5)
    day, rows = dt.date(2016, 1, 1), []
    for user in range(8000):
        method = rng.randrange(2)
        price = 200 if rng.random() < (0.7 if method else 0.3) else 100
        stays = rng.random() > 0.1 + 0.4 * method + effect * (price == 200)
        for i in range(3 + stays):
            begin = day + dt.timedelta(30 * i)
            rows.append((f"u{user}", method, 30, 0, price, 0, 0, begin, begin + dt.timedelta(30)))
    rows.append(("z", 1, 30, 0, 1, 0, 1, dt.date(2017, 1, 1), dt.date(2017, 1, 1)))
    row = renewals.matched_price_effect(spark.createDataFrame(rows, CLEAN)).first()
    assert row.high_left_pct - row.low_left_pct == pytest.approx(100 * effect, abs=3.5)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_habits_before_churn(spark, name):
    rows = clean_rows(spark, name)
    last = max(r.tran_date for r in rows)
    shown, churned, lost = Counter(), Counter(), 0
    users = by_user(rows)
    for history in users.values():
        steps = ["cancel" if r.is_cancel == 1 else "free" if r.actual_amount_paid == 0 else "auto" if r.is_auto_renew == 1 else "manual" for r in history]
        gone = max(r.expire_date for r in history) < last - GRACE
        lost += gone
        patterns: set[tuple] = {()}
        for step in steps:
            patterns |= {(*p, step) for p in patterns if len(p) < 3}
        for pattern in map(" > ".join, patterns - {()}):
            shown[pattern] += 1
            churned[pattern] += gone
    expected = {(p, n, churned[p], pct(churned[p], n), pct(lost, len(users))) for p, n in shown.items()}
    found = list(map(tuple, jobs.habits_before_churn(spark, data_dir(name)).collect()))
    assert set(found) == expected and len(found) == len(expected)


def test_no_payments_at_all(spark):
    empty = spark.createDataFrame([], CLEAN).select(*CLEAN_COLUMNS)
    for report in (renewals.renewal_by_payment_number, renewals.expected_payments_before_churn, renewals.matched_price_effect):
        assert report(empty).collect() == []
