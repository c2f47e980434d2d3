"""The nightly chain: summary laws, resumption, and the validation stop."""

from __future__ import annotations

import uuid

import pytest

from renewlens.operators import cleaning
from renewlens.plans import nightly
from renewlens.plans.delivery import CLEAN, FEATURES, Delivery
from renewlens.sources.store import STORAGE_ROOT_CONF
from tests.conftest import data_dir


@pytest.fixture()
def fresh_root(spark):
    base = spark.sparkContext.getCheckpointDir()
    spark.conf.set(STORAGE_ROOT_CONF, f"{base}/nightly-test-{uuid.uuid4().hex[:8]}")
    yield
    spark.conf.unset(STORAGE_ROOT_CONF)


def test_summary_laws_and_rerun(spark, fresh_root):
    folder = data_dir("sf0.001")
    first = nightly.nightly_refresh(spark, folder).first()
    assert first.vip_users + first.regular_users + first.at_risk_users == first.users
    valid = cleaning.filter_valid(Delivery(spark, folder).merged()).count()
    assert first.quarantined_rows + valid == first.merged_rows
    store = Delivery(spark, folder).store
    version = store.latest_version(CLEAN)
    again = nightly.nightly_refresh(spark, folder).first()
    assert again == first
    assert store.latest_version(CLEAN) == version


def test_broken_clean_table_stops_before_analyses(spark, fresh_root):
    folder = data_dir("sf0.001")
    d = Delivery(spark, folder)
    stored = d.stored_clean()
    d.store.write(stored.unionByName(stored.limit(1)), CLEAN)
    with pytest.raises(ValueError, match="duplicate_keys"):
        nightly.nightly_refresh(spark, folder)
    assert not d.store.has(FEATURES)


def test_every_run_validates_the_table_it_reads(spark, fresh_root):
    folder = data_dir("sf0.001")
    summary = nightly.nightly_refresh(spark, folder).first()
    store = Delivery(spark, folder).store
    good, features = store.read(CLEAN), store.latest_version(FEATURES)
    store.write(good.unionByName(good.limit(1)), CLEAN)
    with pytest.raises(ValueError, match="duplicate_keys"):
        nightly.nightly_refresh(spark, folder)
    store.write(good, CLEAN)
    assert nightly.nightly_refresh(spark, folder).first() == summary
    assert store.latest_version(FEATURES) == features + 1
