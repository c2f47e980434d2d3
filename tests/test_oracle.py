"""Every exactly-defined job compared with its DuckDB reference SQL.

Runs on the smallest sample and on the odd-case tables (nulls, repeated
rows and repeated keys), reading the same Parquet files on both sides.
"""

from __future__ import annotations

import pytest

from renewlens.operators import activity, audit, cleaning, corrections, profiles, retention
from renewlens.plans import jobs, nightly
from renewlens.streaming import billing
from tests.conftest import data_dir
from tests.oracle import compare, duck_connection

CASES = [
    (jobs.ingest_payment_logs, audit.MERGED_ROWS_SQL),
    (jobs.audit_payment_logs, audit.AUDIT_REPORT_SQL),
    (jobs.row_count, audit.ROW_COUNT_SQL),
    (jobs.null_audit, audit.NULL_AUDIT_SQL),
    (jobs.duplicate_keys, audit.DUPLICATE_KEYS_SQL),
    (jobs.lookup_user_day, audit.LOOKUP_BUSIEST_DUPLICATE_SQL),
    (jobs.parse_dates, audit.PARSE_DATES_SQL),
    (jobs.inverted_date_count, audit.INVERTED_DATE_COUNT_SQL),
    (jobs.inverted_date_sample, audit.INVERTED_DATE_SAMPLE_SQL),
    (jobs.inverted_gap_histogram, audit.INVERTED_GAP_HISTOGRAM_SQL),
    (jobs.price_anomaly_counts, audit.PRICE_ANOMALY_COUNTS_SQL),
    (jobs.long_free_plan_histogram, audit.LONG_FREE_PLAN_HISTOGRAM_SQL),
    (jobs.overpaid_listed_count, audit.OVERPAID_LISTED_COUNT_SQL),
    (jobs.overpaid_listed_rows, audit.OVERPAID_LISTED_ROWS_SQL),
    (jobs.overpaid_zero_list_count, audit.OVERPAID_ZERO_LIST_COUNT_SQL),
    (jobs.quarantine_invalid_rows, cleaning.QUARANTINE_INVALID_ROWS_SQL),
    (jobs.filter_valid, cleaning.FILTER_VALID_SQL),
    (jobs.dedup_closest_term, cleaning.DEDUP_CLOSEST_TERM_SQL),
    (jobs.dedup_losers, cleaning.DEDUP_LOSERS_SQL),
    (jobs.expiry_repair_report, cleaning.EXPIRY_REPAIR_REPORT_SQL),
    (jobs.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
    (jobs.clean_table_validation, cleaning.CLEAN_TABLE_VALIDATION_SQL),
    (jobs.customer_features, profiles.CUSTOMER_FEATURES_SQL),
    (jobs.user_segments, profiles.USER_SEGMENTS_SQL),
    (jobs.rfm_base, profiles.RFM_BASE_SQL),
    (jobs.rfm_profile, profiles.RFM_PROFILE_SQL),
    (jobs.frequency_distribution, profiles.FREQUENCY_DISTRIBUTION_SQL),
    (jobs.frequency_percentiles, profiles.FREQUENCY_PERCENTILES_SQL),
    (jobs.quantile_segments, profiles.QUANTILE_SEGMENTS_SQL),
    (jobs.top_spenders, profiles.TOP_SPENDERS_SQL),
    (jobs.rfm_scores, profiles.RFM_SCORES_SQL),
    (jobs.segment_summary, profiles.SEGMENT_SUMMARY_SQL),
    (jobs.user_cohorts, retention.USER_COHORTS_SQL),
    (jobs.cohort_retention, retention.COHORT_RETENTION_SQL),
    (jobs.segment_cohort_retention, retention.SEGMENT_COHORT_RETENTION_SQL),
    (jobs.cohort_retention_by_plan, retention.COHORT_RETENTION_BY_PLAN_SQL),
    (jobs.user_lifespan, retention.USER_LIFESPAN_SQL),
    (jobs.retention_by_frequency, retention.RETENTION_BY_FREQUENCY_SQL),
    (jobs.retention_matrix, retention.RETENTION_MATRIX_SQL),
    (jobs.retention_milestones, retention.RETENTION_MILESTONES_SQL),
    (jobs.retention_by_auto_renew, retention.RETENTION_BY_AUTO_RENEW_SQL),
    (jobs.cohort_revenue_curve, retention.COHORT_REVENUE_CURVE_SQL),
    (jobs.free_to_paid_conversion, retention.FREE_TO_PAID_CONVERSION_SQL),
    (jobs.membership_spells, activity.MEMBERSHIP_SPELLS_SQL),
    (jobs.active_members_daily, activity.ACTIVE_MEMBERS_DAILY_SQL),
    (jobs.renewal_gap_histogram, activity.RENEWAL_GAP_HISTOGRAM_SQL),
    (jobs.price_transition_matrix, activity.PRICE_TRANSITION_MATRIX_SQL),
    (jobs.cancellation_rate_by_month, activity.CANCELLATION_RATE_BY_MONTH_SQL),
    (jobs.churn_after_cancellation, activity.CHURN_AFTER_CANCELLATION_SQL),
    (jobs.expiry_churn_by_month, activity.EXPIRY_CHURN_BY_MONTH_SQL),
    (jobs.expiry_churn_by_segment, activity.EXPIRY_CHURN_BY_SEGMENT_SQL),
    (jobs.monthly_revenue, activity.MONTHLY_REVENUE_SQL),
    (jobs.segment_monthly_revenue, activity.SEGMENT_MONTHLY_REVENUE_SQL),
    (jobs.payment_method_mix, activity.PAYMENT_METHOD_MIX_SQL),
    (jobs.merge_late_corrections, corrections.MERGE_LATE_CORRECTIONS_SQL),
    (jobs.refresh_customer_features, corrections.REFRESH_CUSTOMER_FEATURES_SQL),
    (jobs.late_arrival_delay, corrections.LATE_ARRIVAL_DELAY_SQL),
    (jobs.late_arrival_impact, corrections.LATE_ARRIVAL_IMPACT_SQL),
    (jobs.segment_transition_matrix, corrections.SEGMENT_TRANSITION_MATRIX_SQL),
    (nightly.nightly_refresh, nightly.NIGHTLY_SUMMARY_SQL),
    (billing.streaming_clean_transactions, billing.STREAMING_CLEAN_TRANSACTIONS_SQL),
    (billing.streaming_daily_billing, billing.STREAMING_DAILY_BILLING_SQL),
    (billing.expiry_alert_stream, billing.EXPIRY_ALERTS_SQL),
    (billing.streaming_cohort_retention, billing.STREAMING_COHORT_RETENTION_SQL),
]

ORDERED = {"cohort_retention", "segment_cohort_retention", "retention_by_frequency", "inverted_gap_histogram",
           "long_free_plan_histogram", "renewal_gap_histogram", "cancellation_rate_by_month",
           "monthly_revenue", "late_arrival_delay", "top_spenders", 
           "payment_method_mix", "frequency_distribution", "cohort_retention_by_plan",
           "churn_after_cancellation", "segment_transition_matrix", "expiry_churn_by_month",
           "expiry_churn_by_segment"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    con = duck_connection(path)
    problems = compare(job(spark, path), con, sql, ordered=job.__name__ in ORDERED)
    assert not problems, problems
