"""From the merged log to the clean transaction table.

Cleaning keeps the rows fit for analysis, reduces rival records of one user
and billing day to the one whose term best matches its plan, and repairs
expiries that precede the billing day when the plan length allows it.

Afterwards ``(msno, tran_date)`` is unique and non-null and the amounts are
non-null and non-negative. Every later analysis relies on that, and in
particular on a user holding at most one clean row per calendar day, which
bounds any per-user window by the number of days in the data's span.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from renewlens.functions import parse_yyyymmdd
from renewlens.operators.audit import MAIN_LOGS, MERGED_LOG_SQL, merged_log_sql
from renewlens.schema import BILLED_EXPIRE, CLEAN_COLUMNS, RAW_COLUMNS
from renewlens.settings import DEFAULTS, Settings

CLEAN_KEY = ("msno", "tran_date")

# Reasons a merged row is rejected, in the order the rules are checked.
REJECT_REASONS = (
    "missing_user",
    "missing_transaction_date",
    "missing_expire_date",
    "bad_list_price",
    "bad_amount",
    "long_free_plan",
)


def _rules(settings: Settings) -> list[str]:
    """SQL conditions of the rejection rules, in :data:`REJECT_REASONS` order."""
    return [
        "msno IS NULL",
        "transaction_date IS NULL",
        "membership_expire_date IS NULL",
        "plan_list_price IS NULL OR plan_list_price < 0",
        "actual_amount_paid IS NULL OR actual_amount_paid < 0",
        f"plan_list_price = 0 AND (payment_plan_days IS NULL OR payment_plan_days > {settings.max_free_plan_days})",
    ]


def reject_reason(settings: Settings = DEFAULTS) -> Column:
    """First validity rule a raw row breaks, or null for a valid row."""
    branches = " ".join(f"WHEN {cond} THEN '{reason}'" for cond, reason in zip(_rules(settings), REJECT_REASONS))
    return F.expr(f"CASE {branches} END")


def valid_row(settings: Settings = DEFAULTS) -> Column:
    """A raw row is valid when it breaks none of the rules of :func:`reject_reason`.

    Written as a conjunction of null checks and comparisons so that the
    Parquet scan receives them as pushed filters (row groups whose
    statistics rule them out are skipped).
    """
    return F.expr(
        "msno IS NOT NULL AND transaction_date IS NOT NULL AND membership_expire_date IS NOT NULL"
        " AND plan_list_price IS NOT NULL AND plan_list_price >= 0"
        " AND actual_amount_paid IS NOT NULL AND actual_amount_paid >= 0"
        " AND (plan_list_price <> 0 OR (payment_plan_days IS NOT NULL"
        f" AND payment_plan_days <= {settings.max_free_plan_days}))"
    )


def quarantine_invalid_rows(merged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Merged rows that cleaning rejects, unchanged, with the first rule broken."""
    return (
        merged.select(*RAW_COLUMNS, reject_reason(settings).alias("reject_reason"))
        .where(F.col("reject_reason").isNotNull())
    )


def filter_valid(merged: DataFrame, settings: Settings = DEFAULTS, strict: bool = True) -> DataFrame:
    """Valid merged rows with parsed dates, in the clean columns; no dedup, no repair.

    The predicate is a plain conjunction on raw columns, so Catalyst pushes
    it through the distinct and the union down to the Parquet scans.
    """
    return merged.where(valid_row(settings)).select(
        *[c for c in CLEAN_COLUMNS if c not in ("tran_date", "expire_date")],
        parse_yyyymmdd("transaction_date", strict).alias("tran_date"),
        parse_yyyymmdd("membership_expire_date", strict).alias("expire_date"),
    )


def term_distance_text(settings: Settings = DEFAULTS) -> str:
    """SQL text of the distance between a row's term and its expected length, in days.

    The expected length is the free-plan term for a zero list price and the
    plan length otherwise; a priced row without plan length has no distance.
    """
    expected = f"CASE WHEN plan_list_price = 0 THEN {settings.free_plan_term_days} ELSE payment_plan_days END"
    return f"abs(datediff(expire_date, tran_date) - ({expected}))"


def ranking(settings: Settings = DEFAULTS) -> list[Column]:
    """Total order of rival rows of one user and day; the first one is kept.

    Closest term first, then the later expiry, a non-cancelling row, and
    the larger amount, list price, plan length, renewal flag and method code.
    Nulls rank last in every key. As the keys cover every column, two
    distinct rows never tie, so the choice does not depend on input order.
    """
    return [
        F.expr(term_distance_text(settings)).asc_nulls_last(),
        F.col("expire_date").desc_nulls_last(),
        F.col("is_cancel").asc_nulls_last(),
        F.col("actual_amount_paid").desc_nulls_last(),
        F.col("plan_list_price").desc_nulls_last(),
        F.col("payment_plan_days").desc_nulls_last(),
        F.col("is_auto_renew").desc_nulls_last(),
        F.col("payment_method_id").desc_nulls_last(),
    ]


def _rank_window(settings: Settings) -> Window:
    return Window.partitionBy(*CLEAN_KEY).orderBy(*ranking(settings))


def dedup_closest_term(valid: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per (user, billing day): the first by :func:`ranking`.

    Planned as a window group limit: every map task first keeps its own best
    row per key, so a user billed thousands of times a day ships one row per
    task and day to the shuffle, not all of them.
    """
    return (
        valid.withColumn("_rank", F.row_number().over(_rank_window(settings)))
        .where(F.col("_rank") == 1)
        .select(*CLEAN_COLUMNS)
    )


def dedup_losers(valid: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Valid rows that deduplication discards, with the kept row's expiry.

    The kept rows (one per key) are joined back on the key; every other
    row of the key is a loser. Valid rows are distinct, so comparing all
    columns null-safely identifies the kept row. The join is a sort-merge
    join whose skewed keys adaptive execution splits.
    """
    kept = dedup_closest_term(valid, settings).select(
        *[F.col(c).alias(f"_k_{c}") for c in CLEAN_COLUMNS]
    )
    cond = [F.col(c) == F.col(f"_k_{c}") for c in CLEAN_KEY]
    same_row = " AND ".join(f"{c} <=> _k_{c}" for c in CLEAN_COLUMNS)
    return (
        valid.join(kept, cond, "inner")
        .where(F.expr(f"NOT ({same_row})"))
        .select(*CLEAN_COLUMNS, F.col("_k_expire_date").alias("kept_expire_date"))
    )


def repaired_expiry() -> Column:
    """Expiry after repair: billing day plus plan length when it was inverted."""
    return F.expr(
        "CASE WHEN expire_date < tran_date AND payment_plan_days > 0"
        " THEN date_add(tran_date, payment_plan_days) ELSE expire_date END"
    )


def repair_expiry(kept: DataFrame) -> DataFrame:
    """Repair inverted expiries whose plan length is positive; others stay."""
    return kept.withColumn("expire_date", repaired_expiry())


def clean_from_merged(merged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The clean table: valid rows, one per user and day, expiries repaired.

    Exact repeats cannot change which row of a day ranks first, so ``merged``
    may also be the plain union of raw logs, saving the distinct's shuffle.
    """
    return repair_expiry(dedup_closest_term(filter_valid(merged, settings), settings))


def stored_clean_from_merged(merged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The clean table plus the expiry as billed, as it is stored.

    Keeping the billed expiry lets later corrections be ranked against the
    stored winner of a day exactly as against the original rows. As in
    :func:`clean_from_merged`, ``merged`` may be the plain union of raw logs.
    """
    return stored_layout(dedup_closest_term(filter_valid(merged, settings), settings))


def stored_layout(kept: DataFrame) -> DataFrame:
    """Kept rows with the expiry repaired, plus the expiry as billed."""
    return kept.select(
        *[c for c in CLEAN_COLUMNS if c != "expire_date"],
        repaired_expiry().alias("expire_date"),
        F.col("expire_date").alias(BILLED_EXPIRE),
    ).select(*CLEAN_COLUMNS, BILLED_EXPIRE)


def batch_winners(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Valid raw rows reduced to the first of each (user, day) by the ranking.

    The expiry stays as billed (unrepaired), so winners of separate batches
    can later be ranked against each other: the ranking is a total order,
    so the first among batch winners is the first among all their rows.
    """
    return dedup_closest_term(filter_valid(raw.select(*RAW_COLUMNS), settings), settings)


def merge_valid(stored: DataFrame, fresh: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Stored clean table (with billed expiry) after bringing in valid rows.

    ``fresh`` holds valid rows in the clean columns with the billed expiry.
    Only the (user, day) keys they touch are re-ranked: the stored row of
    such a day is the winner among the earlier valid rows and the ranking is
    a total order, so the winner among it and the fresh rows is the winner
    over all rows ever received. Every other stored row is kept as it is.
    Merging the same rows again changes nothing.

    Both joins are keyed by (user, day). On a stored table bucketed by user
    (inside :func:`co_partition_on_user`) only the fresh rows are shuffled
    and the stored table is read in place. The re-ranked winners (at most one
    row per touched key) are hash-partitioned by user into the clean table's
    bucket count, so the union keeps the stored table's partitioning and a
    bucketed write of the result needs no further shuffle.
    """
    buckets = settings.clean_table_buckets or int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    touched = fresh.select(*CLEAN_KEY).distinct()
    untouched = stored.join(touched, list(CLEAN_KEY), "left_anti")
    previous = stored.join(touched, list(CLEAN_KEY), "left_semi").select(
        *[c for c in CLEAN_COLUMNS if c != "expire_date"],
        F.col(BILLED_EXPIRE).alias("expire_date"),
    ).select(*CLEAN_COLUMNS)
    winners = stored_layout(dedup_closest_term(previous.unionByName(fresh), settings))
    return untouched.select(*CLEAN_COLUMNS, BILLED_EXPIRE).unionByName(winners.repartition(buckets, "msno"))


def merge_corrections(stored: DataFrame, corrections: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Stored clean table (with billed expiry) after bringing in more raw rows.

    The valid correction rows are merged by :func:`merge_valid`, which
    re-ranks only the (user, day) keys they touch.
    """
    return merge_valid(stored, filter_valid(corrections.select(*RAW_COLUMNS), settings), settings)


@contextmanager
def co_partition_on_user(spark: SparkSession) -> Iterator[None]:
    """Let joins on (user, day) reuse a table's partitioning by user alone.

    Scoped to one write: with ``spark.sql.requireAllClusterKeysForCoPartition``
    off, a side already hash-bucketed by user satisfies a join on (user,
    day), so only the other side moves; with automatic bucketed-scan
    disabling off, a bucketed table keeps its partitioning even when its
    join is a broadcast join, so the bucketed write after it needs no shuffle.
    """
    keys = {
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def expiry_repair_report(kept: DataFrame) -> DataFrame:
    """One row: deduplicated rows with inverted dates, repaired and left inverted."""
    return kept.agg(
        F.expr("count_if(expire_date < tran_date)").alias("inverted_rows"),
        F.expr("count_if(expire_date < tran_date AND payment_plan_days > 0)").alias("repaired_rows"),
        F.expr("count_if(expire_date < tran_date AND coalesce(payment_plan_days <= 0, true))")
        .alias("left_inverted_rows"),
    )


VALIDATION_COLUMNS = (
    "row_count",
    "duplicate_keys",
    "null_keys",
    "null_expiry",
    "negative_values",
    "long_free_plans",
    "still_inverted",
    "repairable_inverted",
)


def clean_table_validation(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row of promise violations of a clean table.

    A correct table has every count at 0 except ``row_count`` and
    ``still_inverted`` (allowed for rows without a positive plan length).
    Per-key counters are summed first so one pass also finds duplicate keys.
    """
    flags = {
        "null_keys": "msno IS NULL OR tran_date IS NULL",
        "null_expiry": "expire_date IS NULL",
        "negative_values": "plan_list_price IS NULL OR plan_list_price < 0 "
                           "OR actual_amount_paid IS NULL OR actual_amount_paid < 0",
        "long_free_plans": "plan_list_price = 0 AND (payment_plan_days IS NULL "
                           f"OR payment_plan_days > {settings.max_free_plan_days})",
        "still_inverted": "expire_date < tran_date",
        "repairable_inverted": "expire_date < tran_date AND payment_plan_days > 0",
    }
    per_key = clean.groupBy(*CLEAN_KEY).agg(
        F.count(F.lit(1)).alias("n"), *[F.expr(f"count_if({c})").alias(k) for k, c in flags.items()]
    )
    totals = {"row_count": "sum(n)", "duplicate_keys": "count_if(n > 1)", **{k: f"sum({k})" for k in flags}}
    return per_key.agg(
        *[F.expr(f"CAST(coalesce({totals[c]}, 0) AS BIGINT)").alias(c) for c in VALIDATION_COLUMNS]
    )


def validation_failures(report_row) -> list[str]:
    """Names of the violated promises in one collected validation row."""
    allowed = {"row_count", "still_inverted"}
    return [c for c in VALIDATION_COLUMNS if c not in allowed and (report_row[c] or 0) > 0]


# --- Reference SQL (DuckDB) ---------------------------------------------------


def clean_table_sql(tables: tuple[str, ...] = MAIN_LOGS, prefix: str = "") -> str:
    """CTE chain ending in ``<prefix>clean``: the clean table over the given log views.

    Intermediate CTEs are ``<prefix>merged``, ``<prefix>valid``,
    ``<prefix>ranked`` and ``<prefix>kept``.
    """
    p = prefix
    return merged_log_sql(tables, f"{p}merged") + f""",
{p}valid AS (
    SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
           is_auto_renew, is_cancel,
           CAST(strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) AS tran_date,
           CAST(strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE) AS expire_date
    FROM {p}merged
    WHERE msno IS NOT NULL AND transaction_date IS NOT NULL AND membership_expire_date IS NOT NULL
      AND plan_list_price >= 0 AND actual_amount_paid >= 0
      AND NOT (plan_list_price = 0 AND (payment_plan_days > 60 OR payment_plan_days IS NULL))
),
{p}ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY msno, tran_date
               ORDER BY abs(date_diff('day', tran_date, expire_date)
                            - CASE WHEN plan_list_price = 0 THEN 30 ELSE payment_plan_days END)
                            ASC NULLS LAST,
                        expire_date DESC NULLS LAST, is_cancel ASC NULLS LAST,
                        actual_amount_paid DESC NULLS LAST, plan_list_price DESC NULLS LAST,
                        payment_plan_days DESC NULLS LAST, is_auto_renew DESC NULLS LAST,
                        payment_method_id DESC NULLS LAST) AS rnk
    FROM {p}valid
),
{p}kept AS (
    SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
           is_auto_renew, is_cancel, tran_date, expire_date
    FROM {p}ranked WHERE rnk = 1
),
{p}clean AS (
    SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
           is_auto_renew, is_cancel, tran_date,
           CASE WHEN expire_date < tran_date AND payment_plan_days > 0
                THEN CAST(tran_date + payment_plan_days AS DATE)
                ELSE expire_date END AS expire_date
    FROM {p}kept
)"""


CLEAN_TABLE_SQL = clean_table_sql()
VALID_ROWS_SQL = CLEAN_TABLE_SQL
RANKED_ROWS_SQL = CLEAN_TABLE_SQL

FILTER_VALID_SQL = "WITH " + VALID_ROWS_SQL + "\nSELECT * FROM valid"

DEDUP_CLOSEST_TERM_SQL = "WITH " + RANKED_ROWS_SQL + "\nSELECT * FROM kept"

CLEAN_TRANSACTIONS_SQL = "WITH " + CLEAN_TABLE_SQL + "\nSELECT * FROM clean"

DEDUP_LOSERS_SQL = "WITH " + RANKED_ROWS_SQL + """
SELECT r.msno, r.payment_method_id, r.payment_plan_days, r.plan_list_price, r.actual_amount_paid,
       r.is_auto_renew, r.is_cancel, r.tran_date, r.expire_date, k.expire_date AS kept_expire_date
FROM ranked r JOIN kept k USING (msno, tran_date)
WHERE r.rnk > 1"""

QUARANTINE_INVALID_ROWS_SQL = "WITH " + MERGED_LOG_SQL + """
SELECT * FROM (
    SELECT *,
           CASE WHEN msno IS NULL THEN 'missing_user'
                WHEN transaction_date IS NULL THEN 'missing_transaction_date'
                WHEN membership_expire_date IS NULL THEN 'missing_expire_date'
                WHEN plan_list_price IS NULL OR plan_list_price < 0 THEN 'bad_list_price'
                WHEN actual_amount_paid IS NULL OR actual_amount_paid < 0 THEN 'bad_amount'
                WHEN plan_list_price = 0 AND (payment_plan_days > 60 OR payment_plan_days IS NULL)
                    THEN 'long_free_plan'
           END AS reject_reason
    FROM merged
) WHERE reject_reason IS NOT NULL"""

EXPIRY_REPAIR_REPORT_SQL = "WITH " + RANKED_ROWS_SQL + """
SELECT count(*) FILTER (WHERE expire_date < tran_date) AS inverted_rows,
       count(*) FILTER (WHERE expire_date < tran_date AND payment_plan_days > 0) AS repaired_rows,
       count(*) FILTER (WHERE expire_date < tran_date
                        AND (payment_plan_days IS NULL OR payment_plan_days <= 0)) AS left_inverted_rows
FROM kept"""

CLEAN_TABLE_VALIDATION_SQL = "WITH " + CLEAN_TABLE_SQL + """
SELECT count(*) AS row_count,
       (SELECT count(*) FROM (SELECT 1 FROM clean GROUP BY msno, tran_date HAVING count(*) > 1))
           AS duplicate_keys,
       count(*) FILTER (WHERE msno IS NULL OR tran_date IS NULL) AS null_keys,
       count(*) FILTER (WHERE expire_date IS NULL) AS null_expiry,
       count(*) FILTER (WHERE plan_list_price IS NULL OR plan_list_price < 0
                        OR actual_amount_paid IS NULL OR actual_amount_paid < 0) AS negative_values,
       count(*) FILTER (WHERE plan_list_price = 0
                        AND (payment_plan_days > 60 OR payment_plan_days IS NULL)) AS long_free_plans,
       count(*) FILTER (WHERE expire_date < tran_date) AS still_inverted,
       count(*) FILTER (WHERE expire_date < tran_date AND payment_plan_days > 0) AS repairable_inverted
FROM clean"""
