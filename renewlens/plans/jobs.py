"""Named jobs over one delivery folder, one per report or table.

Each job takes ``(spark, source_dir)`` and optional ``settings``. Jobs that build a table store it
(as a new version of the delivery's table) and return what was stored;
report jobs read the stored merged log or clean table and return a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from renewlens.operators import (
    activity,
    approx,
    audit,
    churn_model,
    cleaning,
    clusters,
    corrections,
    forecasts,
    habits,
    ledger,
    pathways,
    profiles,
    renewals,
    retention,
    survival,
    uncertainty,
)
from renewlens.plans.delivery import FEATURES, PAYER_SKETCHES, QUARANTINE, SEGMENTS, Delivery, made_from
from renewlens.schema import CLEAN_COLUMNS
from renewlens.settings import DEFAULTS, Settings


# -- merged log and audits ------------------------------------------------------

def ingest_payment_logs(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Read both logs under the declared schema and store their distinct union."""
    return Delivery(spark, source_dir, settings).write_merged()


def audit_payment_logs(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """One-row data-quality report of the merged log."""
    d = Delivery(spark, source_dir, settings)
    return audit.audit_report(d.merged(), settings)


def row_count(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return audit.row_count(Delivery(spark, source_dir, settings).merged())


def null_audit(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return audit.null_audit(Delivery(spark, source_dir, settings).merged())


def duplicate_keys(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return audit.duplicate_keys(Delivery(spark, source_dir, settings).merged())


def lookup_user_day(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS,
                    msno: str | None = None, day: int | None = None) -> DataFrame:
    """Rows of the merged log for a user and a ``yyyyMMdd`` day; by default those of its most duplicated key."""
    merged = Delivery(spark, source_dir, settings).merged()
    if msno is None or day is None:
        return audit.lookup_busiest_duplicate(merged)
    return audit.lookup_user_day(merged, msno, day)


def parse_dates(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return audit.parse_dates(Delivery(spark, source_dir, settings).merged())


def inverted_date_count(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return audit.inverted_date_count(Delivery(spark, source_dir, settings).merged())


def inverted_date_sample(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return audit.inverted_date_sample(Delivery(spark, source_dir, settings).merged(), settings)


def inverted_gap_histogram(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return audit.inverted_gap_histogram(Delivery(spark, source_dir, settings).merged())


def price_anomaly_counts(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return audit.price_anomaly_counts(Delivery(spark, source_dir, settings).merged(), settings)


def long_free_plan_histogram(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return audit.long_free_plan_histogram(Delivery(spark, source_dir, settings).merged(), settings)


def overpaid_listed_count(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return audit.overpaid_listed_count(Delivery(spark, source_dir, settings).merged())


def overpaid_listed_rows(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return audit.overpaid_listed_rows(Delivery(spark, source_dir, settings).merged())


def overpaid_zero_list_count(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return audit.overpaid_zero_list_count(Delivery(spark, source_dir, settings).merged())


# -- cleaning -------------------------------------------------------------------

def quarantine_invalid_rows(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Store the rejected rows of the merged log with their first broken rule."""
    d = Delivery(spark, source_dir, settings)
    return d.store.write(cleaning.quarantine_invalid_rows(d.merged(), settings), QUARANTINE)


def filter_valid(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    d = Delivery(spark, source_dir, settings)
    return cleaning.filter_valid(d.merged(), settings)


def dedup_closest_term(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    d = Delivery(spark, source_dir, settings)
    return cleaning.dedup_closest_term(cleaning.filter_valid(d.merged(), settings), settings)


def dedup_losers(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    d = Delivery(spark, source_dir, settings)
    return cleaning.dedup_losers(cleaning.filter_valid(d.merged(), settings), settings)


def expiry_repair_report(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    d = Delivery(spark, source_dir, settings)
    kept = cleaning.dedup_closest_term(cleaning.filter_valid(d.merged(), settings), settings)
    return cleaning.expiry_repair_report(kept)


def clean_transactions(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Build and store the clean table (a new version replaces the previous one)."""
    return Delivery(spark, source_dir, settings).write_clean().select(*CLEAN_COLUMNS)


def clean_table_validation(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Promise violations of the stored clean table; fails when a promise is broken."""
    d = Delivery(spark, source_dir, settings)
    report = cleaning.clean_table_validation(d.clean(), settings)
    failures = cleaning.validation_failures(report.first())
    if failures:
        raise ValueError(f"clean table breaks its promises: {', '.join(failures)}")
    return report


# -- profiles and segments ------------------------------------------------------

def customer_features(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Build and store the customer features table."""
    d = Delivery(spark, source_dir, settings)
    version = d.clean_version()
    return d.store.write(profiles.customer_features(d.clean_at(version)), FEATURES, note=made_from(version))


def user_segments(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Build and store the fixed frequency segments for later jobs of the run."""
    d = Delivery(spark, source_dir, settings)
    version = d.clean_version()
    return d.store.write(profiles.user_segments(d.clean_at(version), settings), SEGMENTS, note=made_from(version))


def rfm_base(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return profiles.rfm_base(Delivery(spark, source_dir, settings).clean())


def rfm_profile(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return profiles.rfm_profile(Delivery(spark, source_dir, settings).clean())


def frequency_distribution(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return profiles.frequency_distribution(Delivery(spark, source_dir, settings).clean())


def frequency_percentiles(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return profiles.frequency_percentiles(Delivery(spark, source_dir, settings).clean(), settings)


def quantile_segments(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return profiles.quantile_segments(Delivery(spark, source_dir, settings).clean(), settings)


def top_spenders(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return profiles.top_spenders(Delivery(spark, source_dir, settings).clean(), settings)


def rfm_scores(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return profiles.rfm_scores(Delivery(spark, source_dir, settings).clean(), settings)


def segment_summary(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return profiles.segment_summary(Delivery(spark, source_dir, settings).clean(), settings)


def rfm_clusters(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return clusters.rfm_clusters(Delivery(spark, source_dir, settings).clean())


# -- cohorts and retention ------------------------------------------------------

def user_cohorts(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return retention.user_cohorts(Delivery(spark, source_dir, settings).clean())


def cohort_retention(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return retention.cohort_retention(Delivery(spark, source_dir, settings).clean())


def segment_cohort_retention(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    d = Delivery(spark, source_dir, settings)
    return retention.segment_cohort_retention(d.clean(), d.segments(), settings)


def cohort_retention_by_plan(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return retention.cohort_retention_by_plan(Delivery(spark, source_dir, settings).clean())


def user_lifespan(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return retention.user_lifespan(Delivery(spark, source_dir, settings).clean())


def retention_by_frequency(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return retention.retention_by_frequency(Delivery(spark, source_dir, settings).clean(), settings)


def retention_matrix(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return retention.retention_matrix(retention.cohort_retention(Delivery(spark, source_dir, settings).clean()), settings)


def segment_retention_matrix(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The cohort heatmap within each frequency segment."""
    d = Delivery(spark, source_dir, settings)
    grid = retention.segment_cohort_retention(d.clean(), d.segments(), settings)
    return retention.retention_matrix(grid, settings, keys=("customer_segment",), cohort_col="cohort_month")


def retention_milestones(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    curve = retention.retention_by_frequency(Delivery(spark, source_dir, settings).clean(), settings)
    return retention.retention_milestones(curve, settings)


def retention_by_auto_renew(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return retention.retention_by_auto_renew(Delivery(spark, source_dir, settings).clean(), settings)


def cohort_revenue_curve(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return retention.cohort_revenue_curve(Delivery(spark, source_dir, settings).clean())


def free_to_paid_conversion(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return retention.free_to_paid_conversion(Delivery(spark, source_dir, settings).clean())


# -- payment pathways -----------------------------------------------------------

def transaction_sequence(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return pathways.transaction_sequence(Delivery(spark, source_dir, settings).clean(), settings)


def journey_pivot(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return pathways.journey_pivot(Delivery(spark, source_dir, settings).clean(), settings)


def classify_pathways(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return pathways.classify_pathways(pathways.journey_pivot(Delivery(spark, source_dir, settings).clean(), settings))


def pathway_distribution(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return pathways.pathway_distribution(pathways.journey_pivot(Delivery(spark, source_dir, settings).clean(), settings))


def third_payment_comparison(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return pathways.third_payment_comparison(pathways.journey_pivot(Delivery(spark, source_dir, settings).clean(), settings))


def pathway_by_cohort(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return pathways.pathway_by_cohort(Delivery(spark, source_dir, settings).clean(), settings)


def retention_by_pathway(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return pathways.retention_by_pathway(Delivery(spark, source_dir, settings).clean(), settings)


def third_payment_by_pathway(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return pathways.third_payment_by_pathway(Delivery(spark, source_dir, settings).clean(), settings)


# -- memberships, activity and revenue -----------------------------------------

def membership_spells(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return activity.membership_spells(Delivery(spark, source_dir, settings).clean())


def active_members_daily(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return activity.active_members_daily(Delivery(spark, source_dir, settings).clean())


def renewal_gap_histogram(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return activity.renewal_gap_histogram(Delivery(spark, source_dir, settings).clean())


def price_transition_matrix(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return activity.price_transition_matrix(Delivery(spark, source_dir, settings).clean())


def cancellation_rate_by_month(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return activity.cancellation_rate_by_month(Delivery(spark, source_dir, settings).clean())


def expiry_churn_by_month(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return activity.expiry_churn_by_month(Delivery(spark, source_dir, settings).clean(), settings)


def expiry_churn_by_segment(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return activity.expiry_churn_by_segment(Delivery(spark, source_dir, settings).clean(), settings)


def churn_after_cancellation(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return activity.churn_after_cancellation(Delivery(spark, source_dir, settings).clean(), settings)


def monthly_revenue(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return activity.monthly_revenue(Delivery(spark, source_dir, settings).clean())


def segment_monthly_revenue(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return activity.segment_monthly_revenue(Delivery(spark, source_dir, settings).clean(), settings)


def payment_method_mix(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return activity.payment_method_mix(Delivery(spark, source_dir, settings).clean())


# -- approximate reports ----------------------------------------------------------

def approx_monthly_active_users(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return approx.approx_monthly_active_users(Delivery(spark, source_dir, settings).clean(), settings)


def approx_frequency_percentiles(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return approx.approx_frequency_percentiles(Delivery(spark, source_dir, settings).clean(), settings)


def approx_spend_quantiles(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return approx.approx_spend_quantiles(Delivery(spark, source_dir, settings).clean(), settings)


def approx_distinct_payers_by_method(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return approx.approx_distinct_payers_by_method(Delivery(spark, source_dir, settings).clean(), settings)


# -- late corrections -------------------------------------------------------------

def merge_late_corrections(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Bring the late log into the stored clean table, as its next version; the same log changes it once."""
    return Delivery(spark, source_dir, settings).corrected_clean()


def refresh_customer_features(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Update stored customer features for the users the late log touches, as the table's next version."""
    d = Delivery(spark, source_dir, settings)
    version = d.corrected_version()
    return d.derived(
        FEATURES,
        version,
        lambda: corrections.refresh_customer_features(d.features(), d.clean_at(version), d.late_log()),
    )


def late_arrival_delay(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return corrections.late_arrival_delay(Delivery(spark, source_dir, settings).late_log())


def late_arrival_impact(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    d = Delivery(spark, source_dir, settings)
    return corrections.late_arrival_impact(d.clean(), d.corrected_clean(), settings)


def segment_transition_matrix(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    d = Delivery(spark, source_dir, settings)
    return corrections.segment_transition_matrix(d.clean(), d.corrected_clean(), settings)


def reconcile_deliveries(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare the two deliveries day by day."""
    return ledger.reconcile_deliveries(*Delivery(spark, source_dir, settings).raw_logs())


def member_movements(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return ledger.member_movements(Delivery(spark, source_dir, settings).clean())


def recognized_revenue(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return ledger.recognized_revenue(Delivery(spark, source_dir, settings).clean())


def membership_survival(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return survival.membership_survival(Delivery(spark, source_dir, settings).clean(), settings)


def churn_prediction(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Score the members whose membership expires next, and those of a known period as a test."""
    return churn_model.churn_prediction(Delivery(spark, source_dir, settings).clean(), settings)


# -- renewals, habits and forecasts -------------------------------------------------

def renewal_by_payment_number(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return renewals.renewal_by_payment_number(Delivery(spark, source_dir, settings).clean(), settings)


def expected_payments_before_churn(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return renewals.expected_payments_before_churn(Delivery(spark, source_dir, settings).clean(), settings)


def matched_price_effect(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return renewals.matched_price_effect(Delivery(spark, source_dir, settings).clean(), settings)


def habits_before_churn(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return habits.habits_before_churn(Delivery(spark, source_dir, settings).clean(), settings)


def retention_projection(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return forecasts.retention_projection(Delivery(spark, source_dir, settings).clean())


def future_purchase_value(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return forecasts.future_purchase_value(Delivery(spark, source_dir, settings).clean())


def retention_intervals(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return uncertainty.retention_intervals(Delivery(spark, source_dir, settings).clean(), settings)


def unusual_billing_days(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return uncertainty.unusual_billing_days(Delivery(spark, source_dir, settings).merged())


def payments_over_any_months(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Answer from the stored monthly sketches, which are made once for a version of the clean table."""
    d = Delivery(spark, source_dir, settings)
    version = d.clean_version()
    return approx.payments_over_any_months(d.derived(PAYER_SKETCHES, version, lambda: approx.monthly_payer_sketches(d.clean_at(version))))


def plan_before_correction(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    d = Delivery(spark, source_dir, settings)
    return corrections.plan_before_correction(d.late_log(), d.clean())
