"""Forecasts of retention and spending, each with a backtest on a known period."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.operators.retention import cohort_retention
from renewlens.sources.store import checkpoint_dir


def retention_projection(clean: DataFrame, months: int = 6) -> DataFrame:
    """Each monthly cohort's retention in the ``months`` after an as-of month, twice: a backtest and a forecast.

    The forecast starts from the latest month that the table covers whole, the backtest
    ``months`` earlier. A projection is learned from the months up to its as-of month alone: the average curve of
    retention by age, moved to each cohort's own level. Cohort counts are small, a row for
    each pair of months, and each as-of month is one group of them.
    """
    last_day = clean.select(F.max("tran_date")).scalar()
    latest = F.expr("CASE WHEN last_day = last_day(last_day) THEN trunc(last_day, 'MM') ELSE add_months(trunc(last_day, 'MM'), -1) END")
    starts = F.explode(F.array(F.add_months("latest", -months), F.col("latest")))
    grid = cohort_retention(clean).withColumn("last_day", last_day).withColumn("latest", latest).withColumn("as_of", starts)

    def project(rows: pd.DataFrame) -> pd.DataFrame:
        as_of, latest = _month(rows["as_of"].iloc[:1])[0], _month(rows["latest"].iloc[:1])[0]
        cohort, month = _month(rows["first_cohort_month"]), _month(rows["activity_month"])
        sizes = {c: n for c, n in zip(cohort, rows["initial_users"]) if c <= as_of}
        kept = dict(zip(zip(cohort, month), rows["retained_users"]))
        actual = dict(zip(zip(cohort, month), rows["retention_rate_pct"]))
        known = {(c, m - c): kept.get((c, m), 0) for c in sizes for m in range(c, as_of + 1)}
        projected = project_rates(known, sizes, {c: as_of - c for c in sizes}, months)
        found = [
            (as_of, c, as_of + ahead, n, actual.get((c, as_of + ahead), 0.0) if as_of < latest else None, projected[c][ahead - 1])
            for c, n in sizes.items() for ahead in range(1, months + 1)
        ]
        result = pd.DataFrame(found, columns=["as_of", "first_cohort_month", "activity_month", "initial_users", "actual_rate_pct", "projected_rate_pct"])
        for column in ("as_of", "first_cohort_month", "activity_month"):
            result[column] = [pd.Timestamp(m // 12, m % 12 + 1, 1).date() for m in result[column]]
        return result

    schema = "as_of date, first_cohort_month date, activity_month date, initial_users long, actual_rate_pct double, projected_rate_pct double"
    return grid.groupBy("as_of").applyInPandas(project, schema).orderBy("as_of", "first_cohort_month", "activity_month")


def _month(days: pd.Series) -> list[int]:
    """Months counted from year 0."""
    return [d.year * 12 + d.month - 1 for d in days]


def project_rates(
    known: dict[tuple[int, int], int], sizes: dict[int, int], ages: dict[int, int], months: int, own_weight: float = 100.0
) -> dict[int, list[float]]:
    """Percentage of each cohort still active in the next ``months``, from ``known`` users by (cohort, age).

    The curve of an age is the mean over all cohorts that have reached it. Beyond the oldest,
    it goes on falling at the pace of its last six months. A cohort's level compares its last six months with the curve's,
    as if ``own_weight`` more users had matched it, so small cohorts stay near the curve.
    """
    oldest = max(ages.values())
    curve = [sum(known[c, age] for c in sizes if ages[c] >= age) / sum(n for c, n in sizes.items() if ages[c] >= age) for age in range(oldest + 1)]
    tail = curve[max(1, oldest - 5) :]
    half = len(tail) // 2
    early, late = sum(tail[:half]), sum(tail[len(tail) - half :])
    pace = min(1.0, (late / early) ** (1 / (len(tail) - half))) if early and late else 1.0
    end = float(np.mean(tail)) if tail else curve[-1]
    curve += [end * pace ** (ahead + (len(tail) - 1) / 2) for ahead in range(1, months + 1)]
    projected = {}
    for c, n in sizes.items():
        seen = range(max(1, ages[c] - 5), ages[c] + 1)
        usual = n * sum(curve[age] for age in seen)
        level = (sum(known[c, age] for age in seen) + own_weight) / (usual + own_weight)
        projected[c] = [100 * min(1.0, curve[ages[c] + ahead] * level) for ahead in range(1, months + 1)]
    return projected


#: What the spending model sees of a user on a day, each an amount for the days ahead.
SPENDING_SIGNS = {
    "recent": "recent",
    "latest_month": "latest_month",
    "usual": "ahead * spent_so_far / (datediff(as_of, first_day) + ahead)",
    "running": "if(expiry >= as_of, monthly, 0)",
    "renewing": "if(expiry >= as_of AND last_is_auto_renew = 1 AND last_is_cancel IS DISTINCT FROM 1, monthly, 0)",
    "cancelled": "if(last_is_cancel = 1, monthly, 0)",
    "fading": "monthly * exp(-datediff(as_of, last_tran_date) / 30)",
}


def spending_snapshots(clean: DataFrame, days_back: list[int], ahead: int) -> DataFrame:
    """Every user known on a day, what they had spent, :data:`SPENDING_SIGNS`, and ``spent_ahead`` in the ``ahead`` days after.

    ``days_back`` names the days by their distance from the last billing day. All signs come from rows up to the day.
    """
    last_day = clean.select(F.max("tran_date")).scalar()
    days = F.explode(F.array(*[F.struct(F.lit(n).alias("days_back"), F.date_sub("last_day", n).alias("as_of")) for n in days_back]))
    rows = clean.withColumn("last_day", last_day).select("*", days.alias("on")).select("*", "on.*").where(f"tran_date <= date_add(as_of, {ahead})")

    def spent(condition: str):
        return F.sum(F.expr(f"CASE WHEN {condition} THEN bigint(actual_amount_paid) ELSE 0 END"))

    known = F.expr("CASE WHEN tran_date <= as_of THEN tran_date END")
    latest = ["tran_date", "is_cancel", "is_auto_renew", "payment_plan_days", "actual_amount_paid"]
    # A user has one row a day, so all come from the same row. One by one they fit a hash aggregate; a struct needs a sort.
    users = rows.groupBy("days_back", "as_of", "msno").agg(
        spent("tran_date <= as_of").alias("spent_so_far"),
        spent("tran_date > as_of").alias("spent_ahead"),
        spent(f"tran_date <= as_of AND tran_date > date_sub(as_of, {ahead})").alias("recent"),
        spent("tran_date <= as_of AND tran_date > date_sub(as_of, 30)").alias("latest_month"),
        F.min(known).alias("first_day"),
        *[F.max_by(c, known).alias(f"last_{c}") for c in latest],
        F.max(F.expr("CASE WHEN tran_date <= as_of THEN expire_date END")).alias("expiry"),
    ).where("first_day IS NOT NULL")
    monthly = F.expr("30 * last_actual_amount_paid / greatest(coalesce(last_payment_plan_days, 30), 30)")
    users = users.withColumns({"monthly": monthly, "ahead": F.lit(ahead)})
    signs = [F.expr(sign).cast("double").alias(f"sign_{name}") for name, sign in SPENDING_SIGNS.items()]
    return users.select("days_back", "as_of", "msno", "spent_so_far", "spent_ahead", *signs)


def _expected_spending(known: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` with ``expected``, by a linear model of ``known`` that never goes below 0 and keeps its total."""
    total, users = known.agg(F.coalesce(F.sum("spent_ahead"), F.lit(0)), F.count("*")).first()
    if not total:
        return asked.withColumn("expected", F.lit(0.0))
    assembler = VectorAssembler(inputCols=[f"sign_{name}" for name in SPENDING_SIGNS], outputCol="signs")
    model = LinearRegression(featuresCol="signs", labelCol="spent_ahead", predictionCol="raw", regParam=0.01 * total / users, solver="normal")
    fitted = model.fit(assembler.transform(known))
    at_least_0 = F.greatest("raw", F.lit(0.0))
    guessed = fitted.transform(assembler.transform(known)).agg(F.sum(at_least_0)).first()[0]
    return fitted.transform(assembler.transform(asked)).withColumn("expected", at_least_0 * (total / guessed if guessed else 1.0))


def future_purchase_value(clean: DataFrame, ahead: int = 90) -> DataFrame:
    """What every user will pay in the next ``ahead`` days, lapsed users included, as of two days.

    The table's last day gives the forecast, and the day ``ahead`` days earlier a backtest
    whose outcomes are known. Each has a model of its own, learned from three earlier days whose outcomes were all known on that day.
    """
    lessons = {day: [day + ahead, day + ahead + 30, day + ahead + 60] for day in (ahead, 0)}
    checkpoint_dir(clean.sparkSession)
    users = spending_snapshots(clean, sorted({*lessons, *sum(lessons.values(), [])}), ahead).checkpoint()
    judged = [_expected_spending(users.where(F.col("days_back").isin(learned)), users.where(F.col("days_back") == day)) for day, learned in lessons.items()]
    return judged[0].unionByName(judged[1]).select(
        "as_of", "msno", "spent_so_far",
        F.when(F.col("days_back") > 0, F.col("spent_ahead")).alias(f"spent_next_{ahead}_days"),
        F.col("expected").alias(f"expected_next_{ahead}_days"),
    )
