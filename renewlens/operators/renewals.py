"""What follows a payment: renewal or churn, by payment number, kind and price.

A payment is a clean row that is no cancellation. It can be renewed until its
window closes, ``churn_window_days`` after it or after the expiry it brought, whichever
is later. Only payments whose window has closed by the table's last
billing day are counted, so the latest ones don't look like losses.
Windows are partitioned by user, who has at most one clean row a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens.functions import pct
from renewlens.settings import DEFAULTS, Settings


def payments(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean rows that are no cancellations, with ``payment_no``, ``is_decided``, ``renewed`` and ``next_is_free``.

    ``renewed`` says whether the user's next payment falls into the window, which
    means something only where ``is_decided``. ``earlier_free`` lists which of the two payments before were free, latest first.
    """
    user = Window.partitionBy("msno").orderBy("tran_date")
    last_day = clean.select(F.max("tran_date")).scalar()
    free = F.col("actual_amount_paid") == 0
    return (
        clean.where("is_cancel IS DISTINCT FROM 1")
        .withColumns({
            "payment_no": F.row_number().over(user),
            "is_free": free,
            "earlier_free": F.array(F.lag(free, 1).over(user), F.lag(free, 2).over(user)),
            "next_day": F.lead("tran_date").over(user),
            "next_is_free": F.lead(free).over(user),
            "until": F.date_add(F.greatest("tran_date", "expire_date"), settings.churn_window_days),
        })
        .withColumn("is_decided", F.col("until") <= last_day)
        .withColumn("renewed", F.coalesce(F.col("next_day") <= F.col("until"), F.lit(False)))
        .drop("next_day", "until")
    )


def renewal_by_payment_number(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Of the users who make their first, second, third payment and so on, how many make the next in time."""
    per_number = payments(clean, settings).where("is_decided").groupBy("payment_no").agg(
        F.count("*").alias("payments"), F.count_if("renewed").alias("renewed")
    )
    return per_number.withColumn("renewal_rate_pct", pct("renewed", "payments")).orderBy("payment_no")


def expected_payments_before_churn(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """How many further free and paid payments a user makes on average before churning, by the kind of the latest.

    Payments form a Markov chain with the kinds free and paid and the end
    churned. A payment leads to the kind of the next one, or to churn if none comes
    in time, with the shares counted for its kind. The expected numbers are the
    chain's expected visits, written as sums of products of the counts, so that nothing cancels out. They are
    null where churn isn't certain: where some path never ends, or leads to a kind of which no payment is decided yet.
    """
    decided = payments(clean, settings).where("is_decided")
    leads = {"f": "renewed AND next_is_free", "p": "renewed AND NOT next_is_free", "c": "NOT renewed"}
    counts = decided.agg(
        *[F.count_if(F.expr(f"is_free AND {to}")).alias(f"f{k}") for k, to in leads.items()],
        *[F.count_if(F.expr(f"NOT is_free AND {to}")).alias(f"p{k}") for k, to in leads.items()],
    )
    numbers = ["stay", "leave", "end", "other_stay", "other_back", "other_end"]
    kinds = counts.selectExpr(
        "stack(2, 'free', ff, fp, fc, ff, fp, fc, pp, pf, pc, 'paid', pf, pp, pc, pp, pf, pc, ff, fp, fc)"
        f" AS (payment_kind, to_free, to_paid, to_churn, {', '.join(numbers)})"
    ).withColumns({n: F.col(n).cast("double") for n in numbers})
    ends = "nullif(leave * other_end + end * other_back + end * other_end, 0)"
    same = F.expr(f"CASE WHEN leave = 0 THEN stay / nullif(end, 0) ELSE (stay * (other_back + other_end) + leave * other_back) / {ends} END")
    others = F.expr(f"CASE WHEN leave > 0 THEN leave * (other_stay + other_back + other_end) / {ends} WHEN end > 0 THEN 0D END")
    is_free = F.col("payment_kind") == "free"
    return kinds.where("to_free + to_paid + to_churn > 0").select(
        "payment_kind", "to_free", "to_paid", "to_churn",
        F.when(is_free, same).otherwise(others).alias("expected_free"),
        F.when(is_free, others).otherwise(same).alias("expected_paid"),
    )


def matched_price_effect(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Share of users who leave after a high and after a low third payment, among users who are otherwise alike.

    A price is high if it is above the mean third payment for the same plan length.
    Users are alike if the same ones of their first two payments were free and their third has the
    same plan length, payment method and renewal flag. Groups with only high or only low
    prices compare nothing and are left out. The low-price share is weighted by each
    group's high-price users: it tells how many of these would have left at a low price.

    Users are first counted by group and price, so everything after runs on that small table.
    """
    alike = ["first_free", "second_free", "payment_plan_days", "payment_method_id", "is_auto_renew"]
    thirds = payments(clean, settings).where("payment_no = 3 AND is_decided AND NOT is_free").select(
        "*", F.get("earlier_free", F.lit(1)).alias("first_free"), F.get("earlier_free", F.lit(0)).alias("second_free")
    )
    prices = thirds.groupBy(*alike, F.col("actual_amount_paid").cast("long").alias("price")).agg(
        F.count("*").alias("users"), F.count_if(~F.col("renewed")).alias("left")
    )
    plan = Window.partitionBy("payment_plan_days")
    is_high = F.col("price") * F.sum("users").over(plan) > F.sum(F.col("price") * F.col("users")).over(plan)
    groups = prices.withColumn("is_high", is_high).groupBy(*alike).agg(
        *[F.sum(F.expr(f"CASE WHEN {is_it} is_high THEN {n} ELSE 0 END")).alias(f"{side}_{n}")
          for side, is_it in (("high", ""), ("low", "NOT")) for n in ("users", "left")]
    ).where("high_users > 0 AND low_users > 0")
    return groups.groupBy("first_free", "second_free").agg(
        F.sum("high_users").alias("high_users"),
        F.sum("low_users").alias("low_users"),
        F.expr("100D * sum(high_left) / sum(high_users)").alias("high_left_pct"),
        F.expr("100D * sum(high_users * (low_left / low_users)) / sum(high_users)").alias("low_left_pct"),
    )
