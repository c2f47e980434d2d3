"""The nightly chain from raw logs to stored reports.

Steps run in dependency order and each stores its output in the delivery's
table store. A step whose output already has a finished version is skipped,
so a run that stopped resumes at the first unfinished step, and a rerun over
the same logs returns the same outputs without recomputing them. Every run
validates the clean table it reads before any analysis, and a broken promise
stops it. Analyses carry the version of the clean table they were made from,
so a replaced table leads to new ones.

Steps that do not depend on each other (the audits; the profiles; the
reports) are submitted from separate driver threads, so their Spark jobs
share the cluster instead of queueing behind each other.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.operators import audit, cleaning, corrections, pathways, profiles, retention
from renewlens.operators.cleaning import CLEAN_TABLE_SQL
from renewlens.plans.delivery import FEATURES, MERGED, QUARANTINE, SEGMENTS, Delivery
from renewlens.settings import DEFAULTS, SEGMENT_AT_RISK, SEGMENT_REGULAR, SEGMENT_VIP, Settings

SEGMENT_RETENTION = "report_segment_cohort_retention"

SUMMARY_COLUMNS = (
    "merged_rows", "quarantined_rows", "clean_rows", "users", "vip_users", "regular_users", "at_risk_users",
)


def _together(steps: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent steps concurrently; any failure propagates."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(fn) for name, fn in steps.items()}
        return {name: f.result() for name, f in futures.items()}


def store_analyses(d: Delivery, version: int) -> dict[str, DataFrame]:
    """Features, segments and reports made from one version of the clean table.

    Those that are stored already are read, the others built and stored.
    """
    s, clean = d.settings, d.clean_at(version)

    def step(name: str, build: Callable[[], DataFrame]) -> tuple[str, Callable[[], DataFrame]]:
        return name, lambda: d.derived(name, version, build)

    tables = _together(dict([
        step(FEATURES, lambda: profiles.customer_features(clean)),
        step(SEGMENTS, lambda: profiles.user_segments(clean, s)),
    ]))
    journey = pathways.journey_pivot(clean, s)
    return tables | _together(dict([
        step("report_cohort_retention", lambda: retention.cohort_retention(clean)),
        step(SEGMENT_RETENTION, lambda: retention.segment_cohort_retention(clean, tables[SEGMENTS], s)),
        step("report_retention_by_frequency", lambda: retention.retention_by_frequency(clean, s)),
        step("report_pathway_distribution", lambda: pathways.pathway_distribution(journey)),
        step("report_third_payment_comparison", lambda: pathways.third_payment_comparison(journey)),
    ]))


def restate_reports(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Rebuild segments and reports on the corrected clean table; compare segment retention before and after."""
    d = Delivery(spark, source_dir, settings)
    published = store_analyses(d, d.clean_version())
    restated = store_analyses(d, d.corrected_version())
    return corrections.restated_retention(published[SEGMENT_RETENTION], restated[SEGMENT_RETENTION])


def nightly_refresh(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Run the whole chain for one delivery and return a one-row run summary."""
    d = Delivery(spark, source_dir, settings)
    s = d.settings
    store = d.store

    def step(name: str, build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
        return lambda: store.read_or_build(name, build)

    merged = step(MERGED, lambda: audit.merge_logs(*d.raw_logs()))()
    first = _together({
        "audit": step("audit_report", lambda: audit.audit_report(merged, s)),
        QUARANTINE: step(QUARANTINE, lambda: cleaning.quarantine_invalid_rows(merged, s)),
    })
    quarantined = first[QUARANTINE]
    version = d.clean_version()
    clean = d.clean_at(version)
    validation = store.write(cleaning.clean_table_validation(clean, s), "clean_validation")
    failures = cleaning.validation_failures(validation.first())
    if failures:
        raise ValueError(f"clean table breaks its promises: {', '.join(failures)}; analyses not run")
    segments = store_analyses(d, version)[SEGMENTS]

    seg = F.col("customer_segment")
    summary = segments.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(seg == SEGMENT_VIP).alias("vip_users"),
        F.count_if(seg == SEGMENT_REGULAR).alias("regular_users"),
        F.count_if(seg == SEGMENT_AT_RISK).alias("at_risk_users"),
    )
    return summary.select(
        merged.select(F.count(F.lit(1))).scalar().alias("merged_rows"),
        quarantined.select(F.count(F.lit(1))).scalar().alias("quarantined_rows"),
        clean.select(F.count(F.lit(1))).scalar().alias("clean_rows"),
        "users", "vip_users", "regular_users", "at_risk_users",
    )


# --- Reference SQL (DuckDB) ---------------------------------------------------

NIGHTLY_SUMMARY_SQL = "WITH " + CLEAN_TABLE_SQL + """,
f AS (SELECT msno, count(*) AS n FROM clean GROUP BY msno)
SELECT (SELECT count(*) FROM merged) AS merged_rows,
       (SELECT count(*) FROM merged) - (SELECT count(*) FROM valid) AS quarantined_rows,
       (SELECT count(*) FROM clean) AS clean_rows,
       count(*) AS users,
       count(*) FILTER (WHERE n >= 19) AS vip_users,
       count(*) FILTER (WHERE n >= 5 AND n < 19) AS regular_users,
       count(*) FILTER (WHERE n < 5) AS at_risk_users
FROM f"""
