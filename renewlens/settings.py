"""Tunable constants of the analyses, with the defaults the reports use."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """All literals the cleaning rules and reports depend on.

    The defaults reproduce the standard reports; pass a modified copy
    (``dataclasses.replace(DEFAULTS, ...)``) to explore other thresholds.
    """

    # Audit: a free plan (list price 0) longer than this many days is flagged.
    audit_free_plan_days: int = 31
    # Cleaning: a free plan longer than this many days is rejected.
    max_free_plan_days: int = 60
    # Expected term of a free plan when ranking same-day rival rows.
    free_plan_term_days: int = 30
    # Number of rows shown by the inverted-date sample.
    sample_size: int = 10
    # Frequency percentiles of the percentile report.
    percentiles: tuple[float, ...] = (0.5, 0.8, 0.9, 0.95)
    # Fixed segment cut-offs on lifetime transaction frequency.
    vip_min_frequency: int = 19
    regular_min_frequency: int = 5
    # 90-day retention: a user is retained when first-to-last span >= horizon.
    retention_horizon_days: int = 90
    # Highest exact frequency shown by retention_by_frequency.
    max_report_frequency: int = 20
    # Payment pathways follow this segment over this many first payments.
    pathway_segment: str = "Normal / At-Risk"
    pathway_steps: int = 3
    # Months after the cohort month shown by the retention matrix.
    matrix_months: int = 12
    # Saturation milestone: first frequency whose retention reaches this rate.
    saturation_rate_pct: float = 99.0
    # Number of users in the top-spender report.
    top_spenders: int = 100
    # Number of score groups of the RFM scoring.
    rfm_groups: int = 5
    # Hash buckets of the stored clean table (None: the session's shuffle partitions).
    clean_table_buckets: int | None = None
    # Days after a membership's expiry within which a payment counts as a renewal.
    churn_window_days: int = 30
    # Micro-batches between compactions of the streamed clean table.
    stream_compact_every: int = 8
    # Relative standard deviation of HyperLogLog distinct counts.
    approx_rsd: float = 0.01
    # Accuracy of percentile_approx (rank error about 1 / accuracy).
    approx_accuracy: int = 10000


DEFAULTS = Settings()

# Segment labels, from the most to the least frequent users.
SEGMENT_VIP = "Loyal / VIP (Top 20%)"
SEGMENT_REGULAR = "Potential / Regular"
SEGMENT_AT_RISK = "Normal / At-Risk"
