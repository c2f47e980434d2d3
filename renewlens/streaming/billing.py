"""Billing logs read as one stream, and tables maintained from it.

Each job is a streaming query whose ``foreachBatch`` sink merges a
micro-batch into a table of the delivery's table store. The sink writes the
table version numbered after the batch id, and a version that is already
finished is not written again, so a batch replayed after a restart (same
id, same rows, from the checkpointed source offsets) changes nothing: no
loss, no double counting. Merges are order-free (a total-order top-1, or
sums of per-day and per-cohort increments), so the final tables do not depend on
arrival order or batch boundaries.

The clean table is merged on read: a batch stores only its own winners
per (user, day), and readers merge them into the latest compacted base
(see :func:`current_clean`), so a batch costs work in proportion to its
own rows, not to the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from renewlens.operators import cleaning, retention
from renewlens.operators.audit import ALL_LOGS, merged_log_sql
from renewlens.operators.cleaning import CLEAN_TABLE_SQL, clean_table_sql
from renewlens.operators.retention import COHORT_RETENTION_SQL
from renewlens.schema import BILLED_EXPIRE, CLEAN_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from renewlens.plans.delivery import clean_layout
from renewlens.settings import DEFAULTS, Settings
from renewlens.sources import LogPaths, TableStore
from renewlens.sources.store import HadoopFiles

STREAM_CLEAN = "stream_clean_transactions"
STREAM_CLEAN_BATCHES = "stream_clean_batches"
STREAM_COHORT_GRID = "stream_cohort_grid"
STREAM_DAY_TOTALS = "stream_day_totals"
STREAM_MEMBERS = "stream_members"
STREAM_ALERTS = "stream_expiry_alerts"
STREAM_COHORTS = "stream_cohort_retention"


def _watch_path(spark: SparkSession, path: str) -> str:
    """Folder or pattern the file source watches for ``path``.

    The file source watches folders and glob patterns; a single file is
    watched through a pattern that matches only itself.
    """
    fs = HadoopFiles(spark)
    jpath = fs._path(path)
    if fs._fs(path).getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def billing_stream(spark: SparkSession, paths: list[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """The given logs as one stream of the nine raw columns (extra columns ignored)."""
    streams = []
    for p in paths:
        reader = spark.readStream.schema(RAW_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(reader.parquet(_watch_path(spark, p)).select(*RAW_COLUMNS))
    return reduce(DataFrame.unionByName, streams)


def _stored_clean_schema() -> str:
    return "msno string, payment_method_id int, payment_plan_days int, plan_list_price int, " \
           "actual_amount_paid int, is_auto_renew int, is_cancel int, tran_date date, " \
           f"expire_date date, {BILLED_EXPIRE} date"


def current_clean(store: TableStore, upto: int | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """The streamed clean table (with billed expiry) after micro-batch version ``upto``.

    The table is the latest compacted base plus the winners of every later
    micro-batch, merged on read: only the batch winners are shuffled, the
    base (bucketed by user) is read in place. With ``upto`` left out, every
    finished batch counts.
    """
    spark = store.spark
    base_v = store.latest_version(STREAM_CLEAN, upto=upto) or 0
    parts = store.finished_versions(STREAM_CLEAN_BATCHES, base_v, upto)
    base = store.read(STREAM_CLEAN, base_v) if base_v else None
    if not parts:
        return base if base is not None else spark.createDataFrame([], _stored_clean_schema())
    fresh = reduce(DataFrame.unionByName, [store.read(STREAM_CLEAN_BATCHES, v) for v in parts])
    if base is None:
        return cleaning.stored_layout(cleaning.dedup_closest_term(fresh, settings))
    return cleaning.merge_valid(base, fresh, settings)


def _record_batch(store: TableStore, batch: DataFrame, version: int, settings: Settings) -> None:
    """Store the batch's winners as version ``version``; compact every few batches.

    A batch costs one shuffle of its own rows; a compaction folds the
    batches since the last base into a new base, so reads merge at most
    ``stream_compact_every`` small batch tables into it.
    """
    store.write(cleaning.batch_winners(batch, settings), STREAM_CLEAN_BATCHES, version)
    if version % settings.stream_compact_every == 0:
        compact_clean(store, version, settings)


def compact_clean(store: TableStore, upto: int | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Write the streamed clean table after batch ``upto`` (default: the latest) as a new base."""
    if upto is None:
        upto = store.latest_version(STREAM_CLEAN_BATCHES) or 0
    if store.is_complete(STREAM_CLEAN, upto):
        return store.read(STREAM_CLEAN, upto)
    merged = current_clean(store, upto, settings)
    with cleaning.co_partition_on_user(store.spark):
        return store.write(merged, STREAM_CLEAN, upto, bucketing=clean_layout(store.spark, settings))


def _start(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run ``stream`` into ``sink``: what has arrived so far, or a micro-batch a minute."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_clean_stream(stream: DataFrame, store: TableStore, checkpoint: str,
                       settings: Settings = DEFAULTS, available_now: bool = True) -> StreamingQuery:
    """Keep the clean table of all streamed records current in ``store``.

    Read it with :func:`current_clean`.
    """
    def sink(batch: DataFrame, epoch: int) -> None:
        _record_batch(store, batch, epoch + 1, settings)

    return _start(stream, sink, checkpoint, available_now)


def _grid_delta(store: TableStore, grid: DataFrame | None, version: int, settings: Settings) -> DataFrame:
    """The cohort grid after batch ``version`` from the ``grid`` before it.

    Only users with a valid row in the batch can change cohort
    or active months, so their counts under the old table are taken away
    and their counts under the new one added; user counts of disjoint user
    sets add up. The touched users are a per-user key set joined (semi) on
    the user, never broadcast, as it grows with the batch.
    """
    touched = store.read(STREAM_CLEAN_BATCHES, version).select("msno").distinct()
    new = retention.cohort_grid(current_clean(store, version, settings).join(touched, "msno", "left_semi"))
    if grid is None:
        return new
    old = retention.cohort_grid(current_clean(store, version - 1, settings).join(touched, "msno", "left_semi"))
    keys = ["cohort_month", "activity_month"]
    changes = grid.unionByName(old.withColumn("active_users", -F.col("active_users"))).unionByName(new)
    summed = changes.groupBy(*keys).agg(F.sum("active_users").alias("active_users"))
    return summed.where(F.col("active_users") != 0).select(*keys, "active_users")


def start_cohort_stream(stream: DataFrame, store: TableStore, checkpoint: str,
                        settings: Settings = DEFAULTS, available_now: bool = True) -> StreamingQuery:
    """Keep the clean table and the cohort retention report current in ``store``.

    A late record can move a user to an earlier cohort, so each batch
    recounts its touched users under the old and the new clean table and
    applies the difference to the stored grid (bounded by months squared);
    untouched users are never regrouped. The report is derived from the grid.
    """
    def sink(batch: DataFrame, epoch: int) -> None:
        version = epoch + 1
        _record_batch(store, batch, version, settings)
        if not store.is_complete(STREAM_COHORT_GRID, version):
            before = store.read(STREAM_COHORT_GRID, version - 1) if version > 1 else None
            store.write(_grid_delta(store, before, version, settings), STREAM_COHORT_GRID, version)
        store.write(retention.retention_from_grid(store.read(STREAM_COHORT_GRID, version)), STREAM_COHORTS, version)

    return _start(stream, sink, checkpoint, available_now)


def daily_totals(records: DataFrame) -> DataFrame:
    """Per non-null billing day: distinct records, distinct users and amount paid (batch form)."""
    return records.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("msno").alias("users"),
        F.sum("actual_amount_paid").alias("amount_paid"),
    )


def start_daily_billing_stream(stream: DataFrame, store: TableStore, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keep per-day billing totals current in ``store``; read them with :func:`read_daily_billing`.

    Every record enters once as itself and once as its day and user alone. One ``dropDuplicates`` over both
    passes on first sightings only, so records, amounts and users of a batch are plain
    increments, which its sink adds to the totals of the batch before. What was seen lies in a RocksDB state
    store, on disk instead of in the executors' memory.
    """
    record = {c: F.col(c) for c in RAW_COLUMNS}
    user = {c: F.col(c) if c in ("msno", "transaction_date") else F.lit(None).cast("int") for c in RAW_COLUMNS}
    sighting = F.explode(F.array(*[
        F.struct(F.lit(is_user).alias("is_user"), *[v.alias(c) for c, v in of.items()]) for is_user, of in ((False, record), (True, user))
    ]))
    first = stream.where("transaction_date IS NOT NULL").select(sighting.alias("s")).select("s.*").dropDuplicates()

    def sink(batch: DataFrame, epoch: int) -> None:
        version = epoch + 1
        if store.is_complete(STREAM_DAY_TOTALS, version):
            return
        totals = batch.groupBy("transaction_date").agg(
            F.count_if(F.expr("NOT is_user")).alias("records"),
            F.count_if(F.expr("is_user AND msno IS NOT NULL")).alias("users"),
            F.sum("actual_amount_paid").alias("amount_paid"),
        )
        if version > 1:
            both = store.read(STREAM_DAY_TOTALS, version - 1).unionByName(totals)
            totals = both.groupBy("transaction_date").agg(*[F.sum(c).alias(c) for c in ("records", "users", "amount_paid")])
        store.write(totals, STREAM_DAY_TOTALS, version)

    with _state_on_disk(store.spark):
        return _start(first, sink, checkpoint, available_now)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; one that resumes keeps the store it began with."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_daily_billing(store: TableStore) -> DataFrame:
    """The per-day totals as of the latest finished batch."""
    return store.read(STREAM_DAY_TOTALS)


def member_expiries(clean: DataFrame) -> DataFrame:
    """Each user's latest expiry, and the day and amount of their latest clean row."""
    return clean.groupBy("msno").agg(
        F.max("expire_date").alias("expiry_date"),
        F.max("tran_date").alias("last_tran_date"),
        F.max_by("actual_amount_paid", "tran_date").alias("last_amount_paid"),
    )


def lapsed_members(members: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Members whose latest expiry lies more than ``churn_window_days`` before the latest billing day of all."""
    known_until = members.select(F.date_sub(F.max("last_tran_date"), settings.churn_window_days)).scalar()
    return members.where(F.col("expiry_date") < known_until)


def start_alert_stream(stream: DataFrame, store: TableStore, checkpoint: str,
                       settings: Settings = DEFAULTS, available_now: bool = True) -> StreamingQuery:
    """Keep the list of lapsed members current in ``store``, one alert each.

    A record can move a member's expiry either way, as it may replace a rival of its day. So each
    batch works out the members it touches anew from the clean table and replaces their rows among all
    members. Alerts are then those who have lapsed by the latest billing day, which
    also rises for members without new records. An alert disappears once its member's
    membership goes on.
    """
    def sink(batch: DataFrame, epoch: int) -> None:
        version = epoch + 1
        _record_batch(store, batch, version, settings)
        if not store.is_complete(STREAM_MEMBERS, version):
            touched = store.read(STREAM_CLEAN_BATCHES, version).select("msno").distinct()
            members = member_expiries(current_clean(store, version, settings).join(touched, "msno", "left_semi"))
            if version > 1:
                members = store.read(STREAM_MEMBERS, version - 1).join(touched, "msno", "left_anti").unionByName(members)
            store.write(members, STREAM_MEMBERS, version)
        store.write(lapsed_members(store.read(STREAM_MEMBERS, version), settings), STREAM_ALERTS, version)

    return _start(stream, sink, checkpoint, available_now)


# -- jobs over one delivery folder ---------------------------------------------

def _stream_store(spark: SparkSession, source_dir: str) -> tuple[TableStore, list[str]]:
    paths = LogPaths.in_folder(source_dir)
    inputs = [paths.main, paths.second, paths.late]
    return TableStore.for_stream(spark, inputs), inputs


def streaming_clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all three logs into the clean table and return it once caught up."""
    store, inputs = _stream_store(spark, source_dir)
    query = start_clean_stream(billing_stream(spark, inputs), store, store.root + "/_checkpoints/clean")
    query.awaitTermination()
    return current_clean(store).select(*CLEAN_COLUMNS)


def streaming_daily_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all three logs into per-day billing totals and return them once caught up."""
    store, inputs = _stream_store(spark, source_dir)
    query = start_daily_billing_stream(billing_stream(spark, inputs), store, store.root + "/_checkpoints/day_totals")
    query.awaitTermination()
    return read_daily_billing(store)


def expiry_alert_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all three logs into the list of lapsed members and return it once caught up."""
    store, inputs = _stream_store(spark, source_dir)
    alert_store = TableStore(spark, store.root + "/alerts")
    query = start_alert_stream(billing_stream(spark, inputs), alert_store, store.root + "/_checkpoints/alerts")
    query.awaitTermination()
    return alert_store.read(STREAM_ALERTS)


def streaming_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all three logs into cohort retention and return it once caught up."""
    store, inputs = _stream_store(spark, source_dir)
    cohort_store = TableStore(spark, store.root + "/cohorts")
    query = start_cohort_stream(billing_stream(spark, inputs), cohort_store, store.root + "/_checkpoints/cohorts")
    query.awaitTermination()
    return cohort_store.read(STREAM_COHORTS).orderBy("first_cohort_month", "activity_month")


# --- Reference SQL (DuckDB) ---------------------------------------------------
# Final tables once every record of the three logs has been streamed.

STREAMING_CLEAN_TRANSACTIONS_SQL = "WITH " + clean_table_sql(ALL_LOGS) + "\nSELECT * FROM clean"

STREAMING_DAILY_BILLING_SQL = "WITH " + merged_log_sql(ALL_LOGS) + """
SELECT transaction_date, count(*) AS records, count(DISTINCT msno) AS users,
       CAST(sum(actual_amount_paid) AS BIGINT) AS amount_paid
FROM merged WHERE transaction_date IS NOT NULL GROUP BY transaction_date"""

STREAMING_COHORT_RETENTION_SQL = COHORT_RETENTION_SQL.replace(CLEAN_TABLE_SQL, clean_table_sql(ALL_LOGS))

EXPIRY_ALERTS_SQL = "WITH " + clean_table_sql(ALL_LOGS) + """
SELECT msno, max(expire_date) AS expiry_date, max(tran_date) AS last_tran_date,
       arg_max(actual_amount_paid, tran_date) AS last_amount_paid
FROM clean GROUP BY msno
HAVING max(expire_date) < (SELECT max(tran_date) FROM clean) - 30"""
