"""Laws that tie reports together, checked on the odd-case tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from renewlens.operators import audit, cleaning, profiles, retention
from renewlens.plans.delivery import Delivery
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def delivery(spark):
    return Delivery(spark, data_dir("odd"))


def test_audit_counts_agree(delivery):
    merged = delivery.merged()
    inverted = audit.inverted_date_count(merged).first()[0]
    assert audit.inverted_gap_histogram(merged).agg(F.sum("frequency")).first()[0] == inverted
    anomalies = audit.price_anomaly_counts(merged).first()
    assert audit.long_free_plan_histogram(merged).agg(F.sum("count")).first()[0] == anomalies.free_plan_anomaly
    assert audit.overpaid_listed_rows(merged).count() == audit.overpaid_listed_count(merged).first()[0]
    report = audit.audit_report(merged).first()
    assert report.duplicate_keys == audit.duplicate_keys(merged).count()
    assert report.invalid_dates_count == inverted


def test_clean_key_is_unique(delivery):
    clean = delivery.clean()
    assert clean.count() == clean.select("msno", "tran_date").distinct().count()


def test_cohort_sizes_and_segments_sum_to_users(delivery):
    clean = delivery.clean()
    users = clean.select("msno").distinct().count()
    grid = retention.cohort_retention(clean)
    sizes = grid.where("first_cohort_month = activity_month").agg(F.sum("initial_users")).first()[0]
    assert sizes == users
    assert grid.where("first_cohort_month = activity_month").where("retention_rate_pct <> 100.0").count() == 0
    segments = profiles.user_segments(clean).groupBy("customer_segment").count().agg(F.sum("count")).first()[0]
    assert segments == users
    seg_grid = retention.segment_cohort_retention(clean)
    assert seg_grid.where("cohort_month = activity_month").agg(F.sum("initial_users")).first()[0] == users


def test_segment_matrix_has_one_row_per_segment_cohort(delivery):
    grid = retention.segment_cohort_retention(delivery.clean())
    matrix = retention.retention_matrix(grid, keys=("customer_segment",), cohort_col="cohort_month")
    assert matrix.count() == grid.select("customer_segment", "cohort_month").distinct().count()
    assert matrix.where("m0 <> 100.0").count() == 0


def test_losers_and_kept_rows_partition_valid_rows(delivery):
    valid = cleaning.filter_valid(delivery.merged())
    kept = cleaning.dedup_closest_term(valid)
    assert kept.count() + cleaning.dedup_losers(valid).count() == valid.count()
