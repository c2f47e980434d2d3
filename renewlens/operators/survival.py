"""How long first memberships last, estimated fairly although recent ones are still running."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens.settings import DEFAULTS, Settings


def first_memberships(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``msno, started_free, day, is_over``: each user's first membership, its length in days and whether it ended.

    A membership starts with the user's first row that is no cancellation and goes
    on while the next such row comes at most ``churn_window_days`` after the latest
    expiry so far. The last ``churn_window_days`` of the table cannot tell yet who
    renews: users who start in them are left out, and memberships that reach into
    them count as running, up to their beginning.
    """
    grace = settings.churn_window_days
    known_until = clean.select(F.date_sub(F.max("tran_date"), grace)).scalar()
    by_day = Window.partitionBy("msno").orderBy("tran_date")
    reach = F.max("expire_date").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    lapsed = F.max(F.coalesce(F.datediff("tran_date", "reach") > grace, F.lit(False)))
    first = (
        clean.where("is_cancel IS DISTINCT FROM 1")
        .select("msno", "tran_date", "expire_date", "actual_amount_paid", reach.alias("reach"))
        .withColumn("lapsed", lapsed.over(by_day))
        .where("NOT lapsed")
        .groupBy("msno")
        .agg(
            F.min("tran_date").alias("start"),
            F.max("expire_date").alias("end"),
            F.min_by(F.col("actual_amount_paid") == 0, "tran_date").alias("started_free"),
        )
        .withColumn("known_until", known_until)
        .where("start <= known_until")
    )
    length = F.greatest(F.datediff(F.least("end", "known_until"), "start"), F.lit(0))
    return first.select("msno", "started_free", length.alias("day"), (F.col("end") <= F.col("known_until")).alias("is_over"))


def membership_survival(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Kaplan-Meier curve of first memberships, for users who started free and users who started paying.

    One row per group and length at which a membership ended: how many lasted at
    least that long, how many ended then, and the share expected to outlast it.
    The windows run over one row per group and day, not over users.
    """
    lengths = first_memberships(clean, settings).groupBy("started_free", "day").agg(
        F.count("*").alias("reached"), F.count_if("is_over").alias("ended")
    )
    longer = Window.partitionBy("started_free").orderBy(F.desc("day"))
    shorter = Window.partitionBy("started_free").orderBy("day")
    return (
        lengths.withColumn("at_risk", F.sum("reached").over(longer))
        .where("ended > 0")
        .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter))
        .select("started_free", "day", "at_risk", "ended", "survival")
        .orderBy("started_free", "day")
    )
