"""The versioned table store and the shared column expressions."""

from __future__ import annotations

import datetime as dt
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from renewlens.functions import parse_yyyymmdd, pct, ratio_2dp, utc_day
from renewlens.operators.cleaning import clean_from_merged
from renewlens.operators.ranking import equal_groups, with_global_rank
from renewlens.plans.delivery import MERGED, Delivery
from renewlens.settings import DEFAULTS
from renewlens.sources import TableStore, storage_root
from tests.conftest import data_dir


def test_store_versions_and_idempotent_writes(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert not store.has("t")
    store.write(spark.range(3), "t")
    store.write(spark.range(5), "t")
    assert store.latest_version("t") == 2 and store.read("t").count() == 5
    # Writing a finished explicit version again is a no-op.
    store.write(spark.range(7), "t", version=2)
    assert store.read("t").count() == 5
    # A version without a commit marker is ignored by readers.
    spark.range(9).write.mode("overwrite").parquet(store.path("t", 3))
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store.path("t", 3) + "/_SUCCESS")
    fs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(fs, False)
    assert store.latest_version("t") == 2
    assert store.read_or_build("t", lambda: spark.range(1)).count() == 5


def test_storage_root_comes_from_the_session(spark):
    assert storage_root(spark)


def test_pct_rounds_halves_up_and_guards_zero(spark):
    rows = spark.createDataFrame([(1, 8), (23, 4000), (1, 3), (0, 0), (5, 5)], "n long, d long")
    got = [r[0] for r in rows.select(pct("n", "d")).collect()]
    assert got == [12.5, 0.58, 33.33, None, 100.0]
    means = spark.createDataFrame([(1, 8), (5, 2)], "t long, c long").select(ratio_2dp("t", "c")).collect()
    assert [r[0] for r in means] == [0.13, 2.5]


def test_parse_dates_strict_and_lenient(spark):
    df = spark.createDataFrame([(20160229,), (None,), (20150229,), (2016011,)], "d int")
    lenient = [r[0] for r in df.select(parse_yyyymmdd("d", strict=False)).collect()]
    assert lenient == [dt.date(2016, 2, 29), None, None, None]
    with pytest.raises(Exception):
        df.select(parse_yyyymmdd("d")).collect()


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.sql("SELECT TIMESTAMP '2017-04-02 23:30:00 UTC' AS ts")
    assert df.select(utc_day("ts")).first()[0] == dt.date(2017, 4, 2)


def test_global_rank_and_equal_groups_match_ntile(spark):
    df = spark.range(0, 1003).select((F.col("id") * 7919 % 1003).alias("v"), F.col("id").cast("string").alias("k"))
    n = 1003
    ranked = with_global_rank(df.repartition(7), [F.col("v").asc(), F.col("k").asc()], "r")
    rows = ranked.withColumn("g", equal_groups(F.col("r"), F.lit(n), 5)).orderBy("r").collect()
    assert [r.r for r in rows] == list(range(n))
    sizes = [sum(1 for r in rows if r.g == g) for g in range(1, 6)]
    assert sizes == [201, 201, 201, 200, 200]
    assert [r.v for r in rows] == sorted(r.v for r in rows)


def test_bucketed_table_is_reregistered_from_its_files(spark):
    from renewlens.sources import store as store_module
    from renewlens.sources.store import Bucketing

    st = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    df = spark.range(200).select(F.concat(F.lit("u"), (F.col("id") % 17).cast("string")).alias("msno"),
                                 F.col("id").alias("n"))
    st.write(df, "b", bucketing=Bucketing(4, ("msno",), ("msno", "n")))
    path = st.path("b", 1)
    table = st._table_name(path)
    # Forget the catalog entry and the cached read, as a new session would.
    spark.sql(f"DROP TABLE {table}")
    store_module._READS.clear()
    again = st.read("b")
    assert spark.catalog.tableExists(table)
    assert again.count() == 200
    plan = again.groupBy("msno").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(msno" not in plan


def test_bucketed_write_stores_one_file_per_bucket(spark):
    import os

    from renewlens.sources.store import Bucketing

    st = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    df = spark.range(0, 1000, 1, 6).select(
        F.concat(F.lit("u"), (F.col("id") % 37).cast("string")).alias("msno"), F.col("id").alias("n")
    )
    st.write(df, "b", bucketing=Bucketing(4, ("msno",), ("msno", "n")))
    files = [f for f in os.listdir(st.path("b", 1)) if f.endswith(".parquet")]
    assert len(files) == 4
    bucket_ids = {f.split("_")[-1].split(".")[0] for f in files}
    assert bucket_ids == {"00000", "00001", "00002", "00003"}
    assert st.read("b").count() == 1000


def test_settings_that_change_a_table_have_their_own_store(spark):
    folder = data_dir("sf0.001")
    strict = replace(DEFAULTS, max_free_plan_days=0)
    free_plans = Delivery(spark, folder).clean().where("plan_list_price = 0 AND payment_plan_days > 0")
    assert free_plans.count() > 0
    assert Delivery(spark, folder, strict).clean().where("plan_list_price = 0 AND payment_plan_days > 0").count() == 0


def test_replaced_input_is_noticed(spark, tmp_path):
    path = str(tmp_path / "log")
    spark.range(3).write.parquet(path)
    first = TableStore.for_inputs(spark, [path]).root
    assert TableStore.for_inputs(spark, [path]).root == first
    spark.range(30).write.mode("overwrite").parquet(path)
    assert TableStore.for_inputs(spark, [path]).root != first
    assert TableStore.for_stream(spark, [path]).root == TableStore.for_stream(spark, [path]).root


def test_clean_table_comes_from_raw_logs(spark, tmp_path):
    delivery = Delivery(spark, data_dir("sf0.001"), root=str(tmp_path))
    assert delivery.clean().count() > 0
    assert not delivery.store.has(MERGED)  # no shuffle and copy of all records on the way
    assert delivery.clean().exceptAll(clean_from_merged(delivery.merged())).isEmpty()
    assert clean_from_merged(delivery.merged()).exceptAll(delivery.clean()).isEmpty()
