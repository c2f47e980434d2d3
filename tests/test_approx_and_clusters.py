"""Approximate reports against exact counts, and clusters on separable users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from renewlens.functions import month_start, segment_label
from renewlens.operators import approx, audit, cleaning, clusters, profiles
from renewlens.plans.delivery import Delivery
from tests.conftest import data_dir


def _clean(spark):
    return Delivery(spark, data_dir("odd")).clean()


def test_monthly_active_users_within_five_percent(spark):
    clean = _clean(spark)
    exact = {r[0]: r[1] for r in clean.groupBy(month_start("tran_date")).agg(F.count_distinct("msno")).collect()}
    est = {r.activity_month: r.approx_users for r in approx.approx_monthly_active_users(clean).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_distinct_payers_within_five_percent(spark):
    clean = _clean(spark)
    paid = clean.where("actual_amount_paid > 0")
    exact = {r[0]: (r[1], r[2]) for r in paid.groupBy("payment_method_id")
             .agg(F.count("*"), F.count_distinct("msno")).collect()}
    for r in approx.approx_distinct_payers_by_method(clean).collect():
        n, users = exact[r.payment_method_id]
        assert r.transactions == n
        assert abs(r.approx_payers - users) <= 0.05 * users


def _rank_ok(values, v, p):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return v in values and below <= (p + 0.01) * n and at_most >= (p - 0.01) * n


def test_frequency_percentiles_rank_error(spark):
    clean = _clean(spark)
    freqs = [r[0] for r in clean.groupBy("msno").count().select("count").collect()]
    row = approx.approx_frequency_percentiles(clean).first()
    for p, v in zip((0.5, 0.8, 0.9, 0.95), row):
        assert _rank_ok(freqs, v, p)


def test_spend_quantiles_rank_error(spark):
    clean = _clean(spark)
    users = profiles.user_totals(clean).withColumn("seg", segment_label("frequency")).collect()
    for r in approx.approx_spend_quantiles(clean).collect():
        spend = [u.monetary for u in users if u.seg == r.customer_segment]
        assert r.total_users == len(spend)
        assert _rank_ok(spend, r.median_spend, 0.5) and _rank_ok(spend, r.p90_spend, 0.9)


def test_clusters_recover_separated_groups(raw):
    # Made-up users in three clearly different behaviours: one-off free
    # users, monthly payers of a small plan, and long-standing big spenders.
    rows, truth = [], {}
    start = dt.date(2015, 1, 1)
    for g, (count, amount, n) in enumerate([(1, 0, 40), (12, 99, 40), (30, 1500, 40)]):
        for u in range(n):
            user = f"g{g}u{u}"
            truth[user] = g
            first = start + dt.timedelta(days=(u * 7) % 200 + (400 if g == 0 else 0))
            for i in range(count):
                d = first + dt.timedelta(days=30 * i)
                e = d + dt.timedelta(days=30)
                rows.append((user, 41, 30, amount, amount, 1, int(d.strftime("%Y%m%d")),
                             int(e.strftime("%Y%m%d")), 0))
    clean = cleaning.clean_from_merged(audit.merge_logs(raw(rows)))
    assigned = {r.msno: r.cluster for r in clusters.rfm_clusters(clean, k=3).collect()}
    # Each true group maps to one cluster, and clusters are numbered by spend.
    for g in range(3):
        found = {assigned[u] for u, t in truth.items() if t == g}
        assert found == {g}
