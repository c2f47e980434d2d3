"""Streaming jobs: the final tables do not depend on batching, and restarts are safe."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest

from renewlens.operators import audit, cleaning, retention
from renewlens.schema import CLEAN_COLUMNS
from renewlens.settings import Settings
from renewlens.sources import LogPaths, TableStore, read_log
from renewlens.streaming import billing
from tests.conftest import data_dir


def rowset(df):
    """Rows of a DataFrame as a sorted list, nulls allowed."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _batch_clean(spark, paths):
    logs = [read_log(spark, p) for p in paths]
    return cleaning.clean_from_merged(audit.merge_logs(*logs))


def _one_folder(paths):
    """Copies of the logs in one new folder, oldest first in the given order.

    A file stream over one folder with one file per trigger then takes each
    log as its own micro-batch.
    """
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, p in enumerate(paths):
        target = os.path.join(folder, f"log-{i}.parquet")
        shutil.copyfile(p, target)
        os.utime(target, (1_000_000 + i * 100, 1_000_000 + i * 100))
    return folder


def _fresh_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_clean_stream_is_independent_of_order_and_batching(spark):
    lp = LogPaths.in_folder(data_dir("sf0.001"))
    expected = rowset(_batch_clean(spark, [lp.main, lp.second, lp.late]))
    for order in ([lp.late, lp.main, lp.second], [lp.second, lp.late, lp.main]):
        store = _fresh_store(spark)
        stream = billing.billing_stream(spark, [_one_folder(order)], max_files_per_trigger=1)
        q = billing.start_clean_stream(stream, store, store.root + "/_ck")
        q.awaitTermination()
        got = billing.current_clean(store).select(*CLEAN_COLUMNS)
        assert rowset(got) == expected


def test_clean_stream_compacts_without_changing_the_table(spark):
    lp = LogPaths.in_folder(data_dir("sf0.001"))
    paths = [lp.second, lp.late, lp.main]
    expected = rowset(_batch_clean(spark, paths))
    settings = Settings(stream_compact_every=2)
    store = _fresh_store(spark)
    stream = billing.billing_stream(spark, [_one_folder(paths)], max_files_per_trigger=1)
    billing.start_clean_stream(stream, store, store.root + "/_ck", settings).awaitTermination()
    assert store.finished_versions(billing.STREAM_CLEAN_BATCHES) == [1, 2, 3]
    assert store.finished_versions(billing.STREAM_CLEAN) == [2]
    assert rowset(billing.current_clean(store, settings=settings).select(*CLEAN_COLUMNS)) == expected
    assert rowset(billing.current_clean(store, 2, settings).select(*CLEAN_COLUMNS)) == rowset(
        _batch_clean(spark, paths[:2]))
    billing.compact_clean(store, settings=settings)
    assert store.finished_versions(billing.STREAM_CLEAN) == [2, 3]
    assert rowset(store.read(billing.STREAM_CLEAN).select(*CLEAN_COLUMNS)) == expected


def test_clean_stream_restart_changes_nothing(spark):
    lp = LogPaths.in_folder(data_dir("sf0.001"))
    store = _fresh_store(spark)
    paths = [lp.main, lp.second, lp.late]
    billing.start_clean_stream(billing.billing_stream(spark, paths), store, store.root + "/_ck").awaitTermination()
    first = rowset(billing.current_clean(store))
    versions = store.finished_versions(billing.STREAM_CLEAN_BATCHES)
    billing.start_clean_stream(billing.billing_stream(spark, paths), store, store.root + "/_ck").awaitTermination()
    assert store.finished_versions(billing.STREAM_CLEAN_BATCHES) == versions
    assert rowset(billing.current_clean(store)) == first


def test_daily_billing_stream_counts_repeats_once(spark):
    lp = LogPaths.in_folder(data_dir("sf0.001"))
    paths = [lp.late, lp.main, lp.second]
    store = _fresh_store(spark)
    stream = billing.billing_stream(spark, [_one_folder(paths)], max_files_per_trigger=1)
    billing.start_daily_billing_stream(stream, store, store.root + "/_ck").awaitTermination()
    merged = audit.merge_logs(*[read_log(spark, p) for p in paths])
    expected = rowset(billing.daily_totals(merged))
    assert rowset(billing.read_daily_billing(store)) == expected


@pytest.mark.parametrize("compact_every", [8, 2])
def test_cohort_stream_matches_batch_report(spark, compact_every):
    lp = LogPaths.in_folder(data_dir("sf0.001"))
    paths = [lp.late, lp.second, lp.main]
    store = _fresh_store(spark)
    stream = billing.billing_stream(spark, [_one_folder(paths)], max_files_per_trigger=1)
    settings = Settings(stream_compact_every=compact_every)
    billing.start_cohort_stream(stream, store, store.root + "/_ck", settings).awaitTermination()
    assert store.finished_versions(billing.STREAM_COHORT_GRID) == [1, 2, 3]
    expected = rowset(retention.cohort_retention(_batch_clean(spark, paths)))
    assert rowset(store.read(billing.STREAM_COHORTS)) == expected


def test_cohort_stream_on_odd_rows_matches_batch_report(spark):
    lp = LogPaths.in_folder(data_dir("odd"))
    paths = [lp.main, lp.late, lp.second]
    store = _fresh_store(spark)
    stream = billing.billing_stream(spark, [_one_folder(paths)], max_files_per_trigger=1)
    billing.start_cohort_stream(stream, store, store.root + "/_ck", Settings(stream_compact_every=2)).awaitTermination()
    expected = rowset(retention.cohort_retention(_batch_clean(spark, paths)))
    assert rowset(store.read(billing.STREAM_COHORTS)) == expected


def test_cohort_stream_restart_changes_nothing(spark):
    lp = LogPaths.in_folder(data_dir("sf0.001"))
    folder = _one_folder([lp.main, lp.late, lp.second])
    store = _fresh_store(spark)
    settings = Settings(stream_compact_every=2)

    def run():
        stream = billing.billing_stream(spark, [folder], max_files_per_trigger=1)
        billing.start_cohort_stream(stream, store, store.root + "/_ck", settings).awaitTermination()

    run()
    grids = store.finished_versions(billing.STREAM_COHORT_GRID)
    first = rowset(store.read(billing.STREAM_COHORTS))
    run()
    assert store.finished_versions(billing.STREAM_COHORT_GRID) == grids
    assert rowset(store.read(billing.STREAM_COHORTS)) == first


@pytest.mark.parametrize("name,order", [("odd", (0, 1, 2)), ("odd", (2, 1, 0)), ("sf0.001", (1, 2, 0))])
def test_alerts_are_those_of_the_whole_table(spark, name, order):
    lp = LogPaths.in_folder(data_dir(name))
    paths = [(lp.main, lp.second, lp.late)[i] for i in order]
    store = _fresh_store(spark)
    stream = billing.billing_stream(spark, [_one_folder(paths)], max_files_per_trigger=1)
    billing.start_alert_stream(stream, store, store.root + "/_ck", Settings(stream_compact_every=2)).awaitTermination()
    users = {}
    for r in _batch_clean(spark, paths).collect():
        expiry, last, amount = users.get(r.msno, (r.expire_date, r.tran_date, r.actual_amount_paid))
        latest = max((last, amount), (r.tran_date, r.actual_amount_paid), key=lambda day: day[0])
        users[r.msno] = (max(expiry, r.expire_date), *latest)
    known_until = max(last for _, last, _ in users.values()) - dt.timedelta(30)
    expected = sorted((u, *v) for u, v in users.items() if v[0] < known_until)
    assert [tuple(r) for r in sorted(store.read(billing.STREAM_ALERTS).collect())] == expected


@pytest.mark.parametrize("start,table", [
    (billing.start_alert_stream, billing.STREAM_ALERTS),
    (billing.start_cohort_stream, billing.STREAM_COHORTS),
    (billing.start_daily_billing_stream, billing.STREAM_DAY_TOTALS),
])
def test_a_batch_stopped_between_its_writes_resumes(spark, monkeypatch, start, table):
    lp = LogPaths.in_folder(data_dir("sf0.001"))
    folder = _one_folder([lp.second, lp.late, lp.main])

    def run(store):
        stream = billing.billing_stream(spark, [folder], max_files_per_trigger=1)
        start(stream, store, store.root + "/_ck").awaitTermination()

    whole, broken = _fresh_store(spark), _fresh_store(spark)
    run(whole)
    write, stops = TableStore.write, {(table, 2), (table, 3)}

    def fragile(self, df, name, version=None, **options):
        if (name, version) in stops:
            stops.remove((name, version))
            raise OSError("storage went away")
        return write(self, df, name, version, **options)

    monkeypatch.setattr(TableStore, "write", fragile)
    for _ in range(2):
        with pytest.raises(Exception, match="went away"):
            run(broken)
    run(broken)
    assert rowset(broken.read(table)) == rowset(whole.read(table))
    assert broken.finished_versions(table) == whole.finished_versions(table)
