"""Which sequences of billing steps go with churn."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens.functions import pct
from renewlens.settings import DEFAULTS, Settings

#: Kinds of steps and their letters in a user's history.
STEPS = {"a": "auto", "c": "cancel", "f": "free", "m": "manual"}


def habits_before_churn(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Users who show each pattern of one to three billing steps, and how many of them churned.

    A row is a cancellation, a free payment, an automatic or a manual one. A user shows
    a pattern if their rows hold its steps in this order, with any others in between. A user churned whose latest
    expiry lies more than ``churn_window_days`` before the table's last billing day.

    Each user's history becomes a word with a letter a day, and the first place where
    a pattern can end is sought from where its beginning ended, so a history is read a fixed number of times.
    """
    step = F.expr("CASE WHEN is_cancel = 1 THEN 'c' WHEN actual_amount_paid = 0 THEN 'f' WHEN is_auto_renew = 1 THEN 'a' ELSE 'm' END")
    known_until = clean.select(F.date_sub(F.max("tran_date"), settings.churn_window_days)).scalar()
    users = clean.groupBy("msno").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("tran_date", step.alias("step")))), lambda s: s["step"]), "").alias("steps"),
        F.max("expire_date").alias("expiry"),
    ).select("steps", (F.col("expiry") < known_until).alias("churned"))
    ends = {"": F.lit(0)}
    for length in (1, 2, 3):
        new = {"".join(p): F.expr(f"CASE WHEN `_{''.join(p[:-1])}` >= 0 THEN nullif(locate('{p[-1]}', steps, `_{''.join(p[:-1])}` + 1), 0) END")
               for p in product(STEPS, repeat=length)}
        if length == 1:
            users = users.withColumn("_", ends[""])
        users = users.withColumns({f"_{p}": end for p, end in new.items()})
        ends |= new
    names = {p: " > ".join(STEPS[s] for s in p) for p in ends}
    shown = F.array_compact(F.array(*[F.when(F.col(f"_{p}").isNotNull(), name) for p, name in names.items()]))
    counts = users.select("churned", F.explode(shown).alias("pattern")).groupBy("pattern").agg(
        F.count("*").alias("users"), F.count_if("churned").alias("churned_users")
    )
    # The empty pattern, which everyone shows, gives the overall rate.
    overall = F.max(F.when(F.col("pattern") == "", pct("churned_users", "users"))).over(Window.partitionBy())
    return counts.select(
        "pattern", "users", "churned_users", pct("churned_users", "users").alias("churn_rate_pct"), overall.alias("overall_churn_rate_pct")
    ).where("pattern <> ''")
