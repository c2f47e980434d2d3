"""Which members will not renew: a model learned from past expiries, tested on a known period."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.settings import DEFAULTS, Settings
from renewlens.sources.store import checkpoint_dir

#: What the model sees of a member on a day.
FEATURES = (
    "log_payments", "log_recent_payments", "log_days_since_payment", "days_to_expiry", "log_days_a_member", "cancelled",
    "ever_cancelled", "renews_itself", "self_renewing_share", "log_plan_days", "log_paid", "pays_nothing",
)


def member_snapshots(clean: DataFrame, days_back: list[int], settings: Settings = DEFAULTS) -> DataFrame:
    """Members whose membership expires soon after a day, as known on that day, and whether they then churned.

    ``days_back`` names the days by their distance from the last billing day. For
    each, ``msno, expiry_date`` and :data:`FEATURES` come from rows up to the day
    alone; ``churned`` is 0 if a row that is no cancellation follows until
    ``churn_window_days`` after the expiry, else 1. All days are made in one
    aggregation of the table.
    """
    window = settings.churn_window_days
    last_day = clean.select(F.max("tran_date")).scalar()
    days = F.explode(F.array(*[F.struct(F.lit(n).alias("days_back"), F.date_sub("last_day", n).alias("as_of")) for n in days_back]))
    rows = clean.withColumn("last_day", last_day).select("*", days.alias("on")).select("*", "on.*").drop("on", "last_day")
    known = rows.where(F.col("tran_date") <= F.date_add("as_of", 2 * window)).withColumn("known", F.expr("tran_date <= as_of"))
    seen = F.expr("CASE WHEN known THEN tran_date END")
    latest = ["tran_date", "is_cancel", "is_auto_renew", "payment_plan_days", "actual_amount_paid"]
    # A user has one row a day, so all come from the same row. One by one they fit a hash aggregate; a struct needs a sort.
    users = known.groupBy("days_back", "as_of", "msno").agg(
        F.max(F.expr("CASE WHEN known THEN expire_date END")).alias("expiry_date"),
        F.min(F.expr("CASE WHEN NOT known AND is_cancel IS DISTINCT FROM 1 THEN tran_date END")).alias("next_payment"),
        F.count_if("known").alias("payments"),
        F.count_if(F.expr("known AND tran_date > date_sub(as_of, 90)")).alias("recent_payments"),
        F.count_if(F.expr("known AND is_cancel = 1")).alias("cancellations"),
        F.count_if(F.expr("known AND is_auto_renew = 1")).alias("self_renewals"),
        F.min(seen).alias("first_day"),
        *[F.max_by(c, seen).alias(f"last_{c}") for c in latest],
    )
    expiring = users.where(f"expiry_date > as_of AND expiry_date <= date_add(as_of, {window})")
    features = {
        "log_payments": "log1p(payments)",
        "log_recent_payments": "log1p(recent_payments)",
        "log_days_since_payment": "log1p(datediff(as_of, last_tran_date))",
        "days_to_expiry": "datediff(expiry_date, as_of)",
        "log_days_a_member": "log1p(datediff(as_of, first_day))",
        "cancelled": "coalesce(last_is_cancel, 0)",
        "ever_cancelled": "int(cancellations > 0)",
        "renews_itself": "coalesce(last_is_auto_renew, 0)",
        "self_renewing_share": "self_renewals / payments",
        "log_plan_days": "log1p(greatest(coalesce(last_payment_plan_days, 0), 0))",
        "log_paid": "log1p(last_actual_amount_paid)",
        "pays_nothing": "int(last_actual_amount_paid = 0)",
    }
    churned = F.expr(f"int(next_payment IS NULL OR next_payment > date_add(expiry_date, {window}))")
    return expiring.select(
        "days_back", "as_of", "msno", "expiry_date", churned.alias("churned"), *[F.expr(features[f]).cast("double").alias(f) for f in FEATURES]
    )


def _scored(known: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` with the ``churn_probability`` that a logistic regression fitted to ``known`` gives.

    Probabilities are drawn a little towards one half, as if two more members, one
    of each outcome, had been seen; so they never are 0 or 1. If all members in
    ``known`` had one outcome there is nothing to fit, and this alone remains.
    """
    seen, churned = known.agg(F.count("*"), F.coalesce(F.sum("churned"), F.lit(0))).first()
    if churned in (0, seen):
        return asked.withColumn("churn_probability", F.lit((churned + 1) / (seen + 2)))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw")
    vectors = assembler.transform(known)
    scaler = StandardScaler(inputCol="raw", outputCol="scaled", withMean=True).fit(vectors)
    model = LogisticRegression(featuresCol="scaled", labelCol="churned", regParam=0.001, maxIter=50).fit(scaler.transform(vectors))
    judged = model.transform(scaler.transform(assembler.transform(asked)))
    return judged.withColumn("churn_probability", (vector_to_array("probability")[1] * seen + 1) / (seen + 2))


def churn_prediction(clean: DataFrame, settings: Settings = DEFAULTS, months_learned: int = 3) -> DataFrame:
    """Chance that each member whose membership expires within ``churn_window_days`` will not renew.

    Two days are judged: the table's last one, whose outcomes nobody knows yet, and
    one two windows earlier, whose outcomes test the model. Each has a model of
    its own, learned from ``months_learned`` earlier days, the latest of them two
    windows back, so that all its outcomes were known on the judged day.
    """
    window = settings.churn_window_days
    forecast, backtest = 0, 2 * window
    lessons = {day: [day + window * (2 + i) for i in range(months_learned)] for day in (forecast, backtest)}
    checkpoint_dir(clean.sparkSession)
    members = member_snapshots(clean, sorted({forecast, backtest, *sum(lessons.values(), [])}), settings).checkpoint()
    judged = [
        _scored(members.where(F.col("days_back").isin(lessons[day])), members.where(F.col("days_back") == day))
        for day in (backtest, forecast)
    ]
    known = F.when(F.col("days_back") != forecast, F.col("churned"))
    return judged[0].unionByName(judged[1]).select("as_of", "msno", "expiry_date", known.alias("churned"), "churn_probability")
