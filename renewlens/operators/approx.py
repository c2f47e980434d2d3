"""Approximate counts and quantiles for dashboards.

HyperLogLog++ distinct counts and Greenwald-Khanna quantile sketches are
mergeable aggregate states, so they run as ordinary partial/final
aggregates: the state per group has a fixed size whatever the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens.functions import month_start, segment_label
from renewlens.operators.profiles import user_totals
from renewlens.settings import DEFAULTS, Settings


def approx_monthly_active_users(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimated distinct users per billing month."""
    return clean.groupBy(month_start("tran_date").alias("activity_month")).agg(
        F.approx_count_distinct("msno", settings.approx_rsd).cast("double").alias("approx_users")
    )


def approx_frequency_percentiles(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Approximate 50/80/90/95th percentiles of per-user frequency (observed values)."""
    freq = clean.groupBy("msno").agg(F.count(F.lit(1)).alias("frequency"))
    ps = [0.5, 0.8, 0.9, 0.95]
    est = freq.agg(
        F.percentile_approx("frequency", ps, settings.approx_accuracy).alias("v")
    )
    return est.select(*[F.col("v")[i].cast("long").alias(f"p{round(p * 100)}") for i, p in enumerate(ps)])


def approx_spend_quantiles(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per segment: users, and approximate median and 90th percentile of lifetime spend."""
    users = user_totals(clean).withColumn("customer_segment", segment_label("frequency", settings))
    est = users.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.percentile_approx("monetary", [0.5, 0.9], settings.approx_accuracy).alias("v"),
    )
    return est.select(
        "customer_segment", "total_users",
        F.col("v")[0].cast("long").alias("median_spend"),
        F.col("v")[1].cast("long").alias("p90_spend"),
    )


def approx_distinct_payers_by_method(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per payment method: paying rows (exact) and estimated distinct paying users."""
    paid = clean.where(F.col("actual_amount_paid") > 0)
    return paid.groupBy("payment_method_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("msno", settings.approx_rsd).cast("double").alias("approx_payers"),
    )


def monthly_payer_sketches(clean: DataFrame) -> DataFrame:
    """For every calendar month of the table, a sketch of its paying users, null if nobody paid.

    A sketch takes 16 KB at most and is right within about 1%. Sketches of several months merge into one that counts every user once.
    """
    paid = clean.where("actual_amount_paid > 0").groupBy(month_start("tran_date").alias("activity_month")).agg(
        F.hll_sketch_agg("msno", 14).alias("payers")
    )
    span = clean.agg(F.min(month_start("tran_date")).alias("a"), F.max(month_start("tran_date")).alias("b"))
    return span.select(F.expr("explode(sequence(a, b, INTERVAL 1 MONTH))").alias("activity_month")).join(paid, "activity_month", "left")


def payments_over_any_months(sketches: DataFrame) -> DataFrame:
    """Estimated distinct paying users of every run of months, from the stored monthly sketches alone.

    Runs with the same first month take in one month after the other. There are about half as many runs as months squared.
    """
    first = sketches.select(F.min("activity_month")).scalar()
    runs = sketches.withColumn("first", first).select(
        F.expr("explode(sequence(first, activity_month, INTERVAL 1 MONTH))").alias("from_month"), F.col("activity_month").alias("to_month"), "payers"
    )
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    payers = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("payers").over(so_far)), F.lit(0))
    return runs.select("from_month", "to_month", payers.cast("double").alias("approx_payers"))
