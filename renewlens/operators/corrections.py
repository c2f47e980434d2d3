"""Late corrections: their delay, their effect on cohorts and segments, and features.

Corrections arrive after the clean table is built. Merging them into the
stored table is :func:`renewlens.operators.cleaning.merge_corrections`; this
module measures them and keeps per-user features in step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens.functions import month_start, parse_yyyymmdd, segment_label, utc_day
from renewlens.operators.audit import ALL_LOGS, MAIN_LOGS
from renewlens.operators.cleaning import CLEAN_TABLE_SQL, clean_table_sql
from renewlens.operators.profiles import CUSTOMER_FEATURES_SQL, SEGMENT_SQL, customer_features
from renewlens.schema import RAW_COLUMNS
from renewlens.settings import DEFAULTS, Settings


def late_arrival_delay(late: DataFrame) -> DataFrame:
    """Late rows counted by days from their billing day to their UTC arrival day.

    Every stored row counts, repeats included; rows without a billing day
    are left out.
    """
    rows = late.where(F.col("transaction_date").isNotNull())
    delay = F.datediff(utc_day("received_at"), parse_yyyymmdd("transaction_date"))
    return rows.groupBy(delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("rows")).orderBy("delay_days")


def _cohort_and_segment(clean: DataFrame, settings: Settings, prefix: str) -> DataFrame:
    users = clean.groupBy("msno").agg(
        month_start("min(tran_date)").alias(f"{prefix}_cohort_month"),
        F.count(F.lit(1)).alias("_f"),
    )
    return users.select("msno", f"{prefix}_cohort_month",
                        segment_label("_f", settings).alias(f"{prefix}_segment"))


def late_arrival_impact(old_clean: DataFrame, new_clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Users whose cohort month or segment differs between two clean tables.

    A full outer join of two per-user tables (both partitioned by user);
    values compare null-safely, and a user missing on one side has nulls there.
    """
    old = _cohort_and_segment(old_clean, settings, "old")
    new = _cohort_and_segment(new_clean, settings, "new")
    both = old.join(new, "msno", "full_outer")
    same = (F.col("old_cohort_month").eqNullSafe(F.col("new_cohort_month"))
            & F.col("old_segment").eqNullSafe(F.col("new_segment")))
    return both.where(~same).select("msno", "old_cohort_month", "new_cohort_month", "old_segment", "new_segment")


def segment_transition_matrix(old_clean: DataFrame, new_clean: DataFrame,
                              settings: Settings = DEFAULTS) -> DataFrame:
    """Users per (segment before, segment after) merging the late corrections.

    Every user of either table counts once, staying users on the diagonal; a
    user only in the merged table has a null old segment. Per-user segments
    come from partial aggregates of both tables and meet in a full outer join
    on the user, so the result is a handful of rows however many users move.
    """
    old = _cohort_and_segment(old_clean, settings, "old").select("msno", "old_segment")
    new = _cohort_and_segment(new_clean, settings, "new").select("msno", "new_segment")
    pairs = old.join(new, "msno", "full_outer").groupBy("old_segment", "new_segment").agg(
        F.count(F.lit(1)).alias("users")
    )
    return pairs.orderBy(F.col("old_segment").asc_nulls_first(), F.col("new_segment").asc_nulls_first())


def refresh_customer_features(features: DataFrame, new_clean: DataFrame, corrections: DataFrame) -> DataFrame:
    """Customer features after corrections: recomputed for touched users only.

    Users with a correction row get features recomputed from the new clean
    table; every other user keeps the stored row. Touched users form a
    per-user key set joined (semi/anti) on the user, never broadcast, as it
    grows with the corrections.
    """
    touched = corrections.where(F.col("msno").isNotNull()).select("msno").distinct()
    kept = features.join(touched, "msno", "left_anti")
    fresh = customer_features(new_clean.join(touched, "msno", "left_semi"))
    return kept.unionByName(fresh)


def restated_retention(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Segment retention figures before and after corrections, side by side.

    Every (segment, cohort, month) of either report gives a row; the figures of
    the report that lacks it are null.
    """
    keys = ["customer_segment", "cohort_month", "activity_month"]
    figures = ["active_users", "initial_users", "retention_rate_pct"]
    old, new = (
        report.select(*keys, *[F.col(c).alias(f"{side}_{c}") for c in figures])
        for side, report in (("old", published), ("new", restated))
    )
    return old.join(new, keys, "full_outer").orderBy(*keys)


def plan_before_correction(late: DataFrame, clean: DataFrame) -> DataFrame:
    """Every distinct late record beside the user's latest clean row up to its billing day.

    ``clean`` is the table without the corrections. The days asked about take their place among
    each user's clean rows, and carry the last one before them along. Both hold at most one row per user and
    day, so a user with very many corrections makes no large window; the records themselves only join the answers.
    """
    known = {"known_tran_date": "tran_date", "known_plan_days": "payment_plan_days",
             "known_amount_paid": "actual_amount_paid", "known_expire_date": "expire_date"}
    records = late.select(*RAW_COLUMNS).distinct()
    asked = records.where("msno IS NOT NULL AND transaction_date IS NOT NULL").select("msno", "transaction_date").distinct()
    rows = clean.select("msno", F.col("tran_date").alias("day"), F.struct(*[F.col(c).alias(k) for k, c in known.items()]).alias("known"))
    both = rows.unionByName(asked.withColumn("day", parse_yyyymmdd("transaction_date")), allowMissingColumns=True)
    # A row of the day itself counts, so it comes first.
    before = Window.partitionBy("msno").orderBy("day", F.col("transaction_date").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    answers = both.withColumn("known", F.last("known", ignorenulls=True).over(before)).where("transaction_date IS NOT NULL").drop("day")
    return records.join(answers, ["msno", "transaction_date"], "left").select(*RAW_COLUMNS, *[f"known.{k}" for k in known])


# --- Reference SQL (DuckDB) ---------------------------------------------------
# Views payment_log, payment_log_v2 and payment_log_late hold the raw logs.

LATE_ARRIVAL_DELAY_SQL = """
SELECT CAST(date_diff('day', CAST(strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE),
                      CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER) AS delay_days,
       count(*) AS rows
FROM payment_log_late
WHERE transaction_date IS NOT NULL
GROUP BY 1 ORDER BY 1"""

MERGE_LATE_CORRECTIONS_SQL = "WITH " + clean_table_sql(ALL_LOGS) + "\nSELECT * FROM clean"

REFRESH_CUSTOMER_FEATURES_SQL = CUSTOMER_FEATURES_SQL.replace(CLEAN_TABLE_SQL, clean_table_sql(ALL_LOGS))

LATE_ARRIVAL_IMPACT_SQL = "WITH " + clean_table_sql(MAIN_LOGS, "old_") + ",\n" + clean_table_sql(ALL_LOGS, "new_") + """,
o AS (SELECT msno, CAST(date_trunc('month', min(tran_date)) AS DATE) AS c,
             """ + SEGMENT_SQL.format(f="count(*)") + """ AS s FROM old_clean GROUP BY msno),
n AS (SELECT msno, CAST(date_trunc('month', min(tran_date)) AS DATE) AS c,
             """ + SEGMENT_SQL.format(f="count(*)") + """ AS s FROM new_clean GROUP BY msno)
SELECT coalesce(o.msno, n.msno) AS msno, o.c AS old_cohort_month, n.c AS new_cohort_month,
       o.s AS old_segment, n.s AS new_segment
FROM o FULL OUTER JOIN n ON o.msno = n.msno
WHERE o.c IS DISTINCT FROM n.c OR o.s IS DISTINCT FROM n.s"""

SEGMENT_TRANSITION_MATRIX_SQL = "WITH " + clean_table_sql(MAIN_LOGS, "old_") + ",\n" + clean_table_sql(ALL_LOGS, "new_") + """,
o AS (SELECT msno, """ + SEGMENT_SQL.format(f="count(*)") + """ AS s FROM old_clean GROUP BY msno),
n AS (SELECT msno, """ + SEGMENT_SQL.format(f="count(*)") + """ AS s FROM new_clean GROUP BY msno)
SELECT o.s AS old_segment, n.s AS new_segment, count(*) AS users
FROM o FULL OUTER JOIN n ON o.msno = n.msno
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
