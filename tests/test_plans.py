"""Physical plan shapes: pushed filters, map-side limits, no Python in the plan."""

from __future__ import annotations

import pytest

from renewlens.operators import audit, cleaning, profiles, retention
from renewlens.operators.churn_model import member_snapshots
from renewlens.operators.forecasts import spending_snapshots
from renewlens.plans import jobs
from renewlens.plans.delivery import Delivery
from renewlens.sources import LogPaths, read_log
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw_merged(spark):
    lp = LogPaths.in_folder(data_dir("sf0.001"))
    return audit.merge_logs(read_log(spark, lp.main), read_log(spark, lp.second))


def test_validity_filter_reaches_the_parquet_scan(raw_merged):
    plan = _plan(cleaning.filter_valid(raw_merged))
    assert "PushedFilters: [IsNotNull(msno), IsNotNull(transaction_date)" in plan


def test_dedup_limits_rows_per_key_before_the_shuffle(raw_merged):
    lines = _plan(cleaning.clean_from_merged(raw_merged)).splitlines()
    exchange = next(i for i, ln in enumerate(lines) if "Exchange hashpartitioning(msno" in ln)
    partial = next(i for i, ln in enumerate(lines) if "WindowGroupLimit" in ln and "Partial" in ln)
    final = next(i for i, ln in enumerate(lines) if "WindowGroupLimit" in ln and "Final" in ln)
    # Printed top-down: the final limit above the key exchange, the partial one below it.
    assert final < exchange < partial


def test_cohort_retention_shuffles_clean_rows_once(spark):
    lp = LogPaths.in_folder(data_dir("sf0.001"))
    stored = cleaning.clean_from_merged(audit.merge_logs(read_log(spark, lp.main), read_log(spark, lp.second)))
    path = spark.sparkContext.getCheckpointDir() + "/plan-test-clean"
    stored.write.mode("overwrite").parquet(path)
    clean = spark.read.parquet(path)
    plan = _plan(retention.cohort_retention(clean))
    assert plan.count("Exchange hashpartitioning(msno") == 1


@pytest.mark.parametrize("job", [jobs.clean_transactions, jobs.cohort_retention, jobs.segment_cohort_retention,
                                 jobs.pathway_distribution, jobs.rfm_profile, jobs.membership_spells,
                                 jobs.active_members_daily, jobs.audit_payment_logs, jobs.top_spenders],
                         ids=lambda j: j.__name__)
def test_no_python_in_job_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_spenders_is_a_distributed_top_k(spark):
    plan = _plan(profiles.top_spenders(Delivery(spark, data_dir("sf0.001")).clean()))
    assert "TakeOrderedAndProject" in plan


def test_corrections_merge_reads_the_stored_table_in_place(spark):
    import uuid

    from renewlens.sources.store import STORAGE_ROOT_CONF

    base = spark.sparkContext.getCheckpointDir()
    spark.conf.set(STORAGE_ROOT_CONF, f"{base}/plan-merge-{uuid.uuid4().hex[:8]}")
    try:
        d = Delivery(spark, data_dir("sf0.001"))
        merged = cleaning.merge_corrections(d.stored_clean(), d.late_log())
        with cleaning.co_partition_on_user(spark):
            lines = _plan(merged).splitlines()
    finally:
        spark.conf.unset(STORAGE_ROOT_CONF)
    scans = [i for i, ln in enumerate(lines) if "FileScan parquet spark_catalog" in ln]
    assert scans
    for i in scans:
        parent = lines[i - 1]
        assert "Exchange" not in parent, parent


def test_corrections_merge_writes_buckets_without_shuffling_the_stored_table(spark):
    import uuid

    from renewlens.sources.store import STORAGE_ROOT_CONF

    base = spark.sparkContext.getCheckpointDir()
    spark.conf.set(STORAGE_ROOT_CONF, f"{base}/plan-merge-{uuid.uuid4().hex[:8]}")
    try:
        d = Delivery(spark, data_dir("sf0.001"))
        merged = cleaning.merge_corrections(d.stored_clean(), d.late_log())
        buckets = d.clean_layout().buckets
        with cleaning.co_partition_on_user(spark):
            plan = merged.repartition(buckets, "msno")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(STORAGE_ROOT_CONF)
    # The bucketing repartition is satisfied by the union itself: no exchange above it.
    top = [ln.strip() for ln in plan.splitlines()[1:3]]
    assert top[0].startswith("+- Union"), plan


@pytest.mark.parametrize("snapshots", [lambda clean: member_snapshots(clean, [0, 60]), lambda clean: spending_snapshots(clean, [0, 90], 90)],
                         ids=["members", "spending"])
def test_snapshots_of_users_need_no_sort(spark, snapshots):
    # Each row counts for several days, so sorting them would take many times the table's size.
    plan = _plan(snapshots(Delivery(spark, data_dir("sf0.001")).clean()))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
