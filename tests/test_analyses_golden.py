"""Segments, retention and pathways on hand-built user journeys.

Every made-up user starts on 2016-01-01 and pays every 30 days with a
30-day plan; only the amounts differ. Expected values were worked out by
hand from the report definitions.
"""

from __future__ import annotations

import datetime as dt

import pytest

from renewlens.functions.labels import PATHWAYS
from renewlens.operators import audit, cleaning, profiles, retention
from renewlens.settings import SEGMENT_AT_RISK, SEGMENT_REGULAR, SEGMENT_VIP

JOURNEYS = {
    "a1": [0, 0, 0], "a2": [0, 0, 180], "a3": [0, 0],
    "b1": [0, 99, 99], "b2": [0, 99, 0], "b3": [0, 99],
    "c1": [99, 99, 149], "c2": [99, 99, 0], "c3": [99, 99],
    "d1": [99, 0, 99], "d2": [99, 0],
    "x1": [99, 0, 0], "x2": [99],
    "n4": [99, 99, 100, 99],
    "r5": [99] * 5, "r18": [99] * 18, "v19": [99] * 19,
}


def _yyyymmdd(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


@pytest.fixture()
def clean(raw):
    rows = []
    start = dt.date(2016, 1, 1)
    for user, amounts in JOURNEYS.items():
        for i, amount in enumerate(amounts):
            day = start + dt.timedelta(days=30 * i)
            rows.append((user, 41, 30, amount, amount, 1, _yyyymmdd(day),
                         _yyyymmdd(day + dt.timedelta(days=30)), 0))
    return cleaning.clean_from_merged(audit.merge_logs(raw(rows)))


def label(code: str) -> str:
    return next(p[3] for p in PATHWAYS if p[3].startswith(f"Branch {code}:"))


def test_all_rows_survive_cleaning(clean):
    assert clean.count() == 79


def test_customer_features(clean):
    row = [r for r in profiles.customer_features(clean).collect() if r.msno == "n4"][0]
    assert (row.total_transactions, row.total_spent, row.avg_plan_days, row.auto_renew_ratio) == (4, 397, 30.0, 1.0)
    assert (row.last_tran_date, row.first_tran_date) == (dt.date(2016, 3, 31), dt.date(2016, 1, 1))


def test_frequency_distribution(clean):
    rows = {r.total_transactions: (r.customer_count, r.percentage)
            for r in profiles.frequency_distribution(clean).collect()}
    assert rows == {1: (1, 5.88), 2: (4, 23.53), 3: (8, 47.06), 4: (1, 5.88), 5: (1, 5.88),
                    18: (1, 5.88), 19: (1, 5.88)}


def test_frequency_percentiles(clean):
    row = profiles.frequency_percentiles(clean).first()
    assert [round(v, 6) for v in row] == [3.0, 3.8, 10.2, 18.2]


def test_fixed_and_quantile_segments(clean):
    fixed = [r.customer_segment for r in profiles.user_segments(clean).collect()]
    assert (fixed.count(SEGMENT_AT_RISK), fixed.count(SEGMENT_REGULAR), fixed.count(SEGMENT_VIP)) == (14, 2, 1)
    by_quantile = [r.customer_segment for r in profiles.quantile_segments(clean).collect()]
    assert (by_quantile.count(SEGMENT_AT_RISK), by_quantile.count(SEGMENT_REGULAR),
            by_quantile.count(SEGMENT_VIP)) == (5, 8, 4)


def test_cohort_retention(clean):
    rows = retention.cohort_retention(clean).collect()
    assert len(rows) == 17
    by_month = {r.activity_month: (r.retained_users, r.retention_rate_pct) for r in rows}
    assert by_month[dt.date(2016, 1, 1)] == (17, 100.0)
    assert dt.date(2016, 2, 1) not in by_month
    assert by_month[dt.date(2016, 3, 1)] == (12, 70.59)
    assert by_month[dt.date(2016, 4, 1)] == (3, 17.65)
    assert {r.initial_users for r in rows} == {17}


def test_segment_cohort_retention(clean):
    rows = retention.segment_cohort_retention(clean).collect()
    normal = {r.activity_month: (r.active_users, r.retention_rate_pct)
              for r in rows if r.customer_segment == SEGMENT_AT_RISK}
    assert normal[dt.date(2016, 1, 1)] == (14, 100.0)
    assert normal[dt.date(2016, 3, 1)] == (9, 64.29)


def test_retention_by_frequency_and_milestones(clean):
    curve = retention.retention_by_frequency(clean)
    rates = {r.total_freq: r.retention_rate_at_90days for r in curve.collect()}
    assert rates == {1: 0.0, 2: 0.0, 3: 0.0, 4: 100.0, 5: 100.0, 18: 100.0, 19: 100.0}
    milestones = {r.milestone: r.total_freq for r in retention.retention_milestones(curve).collect()}
    assert milestones == {"aha": 4, "saturation": 4}


def test_retention_matrix(clean):
    row = retention.retention_matrix(retention.cohort_retention(clean)).first()
    assert (row.m0, row.m1, row.m2, row.m3) == (100.0, 0.0, 70.59, 17.65)


@pytest.mark.parametrize("rates,expected", [([20.96, 31.29, 30.91, 41.24], 2), ([10.0, 20.0, 99.5], 3)])
def test_first_of_equal_rises_is_the_milestone(spark, rates, expected):
    curve = spark.createDataFrame(list(enumerate(rates, 1)), "total_freq long, retention_rate_at_90days double")
    rows = {r.milestone: r.total_freq for r in retention.retention_milestones(curve).collect()}
    assert rows["aha"] == expected
