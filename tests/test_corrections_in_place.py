"""Late corrections go into the stored clean table itself, while earlier reports keep their own version."""

from __future__ import annotations

import os
import uuid

import pytest

from renewlens.operators import cleaning
from renewlens.plans import jobs, nightly
from renewlens.plans.delivery import CLEAN, FEATURES, SEGMENTS, Delivery, made_from
from renewlens.schema import RAW_COLUMNS
from renewlens.sources.store import STORAGE_ROOT_CONF
from tests.conftest import data_dir


@pytest.fixture()
def delivery(spark):
    spark.conf.set(STORAGE_ROOT_CONF, f"{spark.sparkContext.getCheckpointDir()}/corrections-{uuid.uuid4().hex[:8]}")
    yield Delivery(spark, data_dir("sf0.001"))
    spark.conf.unset(STORAGE_ROOT_CONF)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def fresh(delivery, late):
    logs = delivery.merged().unionByName(delivery.late_log().select(*RAW_COLUMNS)) if late else delivery.merged()
    return rows(cleaning.clean_from_merged(logs.distinct()))


def test_each_reader_gets_its_version(spark, delivery):
    two_logs, all_logs = fresh(delivery, late=False), fresh(delivery, late=True)
    assert two_logs != all_logs
    assert rows(delivery.latest_clean()) == two_logs
    merged = jobs.merge_late_corrections(spark, data_dir("sf0.001"))
    assert rows(merged) == rows(delivery.latest_clean()) == rows(delivery.corrected_clean()) == all_logs
    assert rows(delivery.clean()) == two_logs
    versions = delivery.store.finished_versions(CLEAN)
    assert rows(jobs.merge_late_corrections(spark, data_dir("sf0.001"))) == all_logs
    assert delivery.store.finished_versions(CLEAN) == versions


def test_merge_stopped_half_way_is_done_again(delivery):
    version = delivery.corrected_version()
    os.remove(f"{delivery.store.path(CLEAN, version).removeprefix('file:')}/_SUCCESS")
    assert rows(delivery.latest_clean()) == rows(delivery.clean()) == fresh(delivery, late=False)
    assert delivery.corrected_version() == version + 1
    assert rows(delivery.corrected_clean()) == fresh(delivery, late=True)


def test_restated_reports(spark, delivery):
    result = nightly.restate_reports(spark, data_dir("sf0.001")).collect()
    before = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.segment_cohort_retention(spark, data_dir("sf0.001")).collect()}
    columns = jobs.segment_cohort_retention(spark, data_dir("sf0.001")).columns
    assert columns[:3] == ["customer_segment", "cohort_month", "activity_month"]
    assert {tuple(r)[:3]: tuple(r)[3:6] for r in result if r.old_active_users} == {
        k: (v[columns.index("active_users") - 3], v[columns.index("initial_users") - 3], v[columns.index("retention_rate_pct") - 3])
        for k, v in before.items()
    }
    users = delivery.corrected_clean().select("msno").distinct().count()
    assert sum(r.new_active_users or 0 for r in result if r.cohort_month == r.activity_month) == users
    note = made_from(delivery.corrected_version())
    assert delivery.store.read(SEGMENTS, delivery.store.latest_version(SEGMENTS, note)).count() == users
    assert delivery.store.latest_version(FEATURES, note)
