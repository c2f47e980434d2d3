"""Balances over time: deliveries against each other, members month by month, revenue earned and owed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def reconcile_deliveries(main: DataFrame, second: DataFrame) -> DataFrame:
    """Per billing day: distinct records that both logs hold or only one, and users whose records differ.

    Each record is reduced to one row with a flag for each log, then to one row
    for each user and day, so no user's or day's records ever meet as a list.
    """
    columns = main.columns
    held = main.select("*", F.lit(1).alias("_main"), F.lit(0).alias("_second")).unionByName(
        second.select("*", F.lit(0).alias("_main"), F.lit(1).alias("_second"))
    )
    records = held.groupBy(*columns).agg(F.max("_main").alias("_main"), F.max("_second").alias("_second"))
    per_user = records.groupBy("transaction_date", "msno").agg(
        F.expr("count_if(_main = 1 AND _second = 1)").alias("both"),
        F.expr("count_if(_second = 0)").alias("main_only"),
        F.expr("count_if(_main = 0)").alias("second_only"),
    )
    differs = "msno IS NOT NULL AND both + main_only > 0 AND both + second_only > 0 AND main_only + second_only > 0"
    return per_user.groupBy("transaction_date").agg(
        F.sum("both").alias("in_both"),
        F.sum("main_only").alias("main_only"),
        F.sum("second_only").alias("second_only"),
        F.count_if(F.expr(differs)).alias("disagreeing_users"),
    )


def _month_number(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_of(number: Column) -> Column:
    return F.make_date((number / 12).cast("int"), number % 12 + 1, F.lit(1))


def _calendar(clean: DataFrame) -> DataFrame:
    """Numbers of all months from the first billing day's to the last one's."""
    span = clean.agg(F.min("tran_date").alias("a"), F.max("tran_date").alias("b")).where("a IS NOT NULL")
    return span.select(F.explode(F.sequence(_month_number("a"), _month_number("b"))).alias("n"))


def member_movements(clean: DataFrame) -> DataFrame:
    """Monthly bridge from opening to closing members by new, returning and lost ones.

    Members are counted on each month's last day, in the last month on the last
    billing day. A row covers a run of these days; per user the months are
    distinct and bounded by the data's span.
    """
    last_day = clean.select(F.max("tran_date")).scalar()
    final = _month_number(last_day)
    ending = _month_number("expire_date")
    # The expiry's own month counts only if its counting day is covered.
    reached = F.when(F.col("expire_date") >= last_day, final).when(
        F.col("expire_date") == F.last_day("expire_date"), ending
    ).otherwise(ending - 1)
    months = (
        clean.select("msno", _month_number("tran_date").alias("a"), reached.alias("b"))
        .where("a <= b")
        .select("msno", F.explode(F.sequence("a", "b")).alias("n"))
        .distinct()
    )
    by_user = Window.partitionBy("msno").orderBy("n")
    marked = months.withColumn("before", F.lag("n").over(by_user)).withColumn("after", F.lead("n").over(by_user))
    counts = marked.groupBy("n").agg(
        F.count("*").alias("closing_members"),
        F.count_if(F.col("before").isNull()).alias("new_members"),
        F.count_if(F.col("before") < F.col("n") - 1).alias("returning_members"),
        F.count_if(F.col("after").isNull() | (F.col("after") > F.col("n") + 1)).alias("_leaving"),
    )
    in_order = Window.orderBy("n")  # one row for each month
    names = ["new_members", "returning_members", "closing_members", "_leaving"]
    filled = _calendar(clean).join(counts, "n", "left").na.fill(0, names)
    return filled.select(
        _month_of(F.col("n")).alias("month"),
        F.lag("closing_members", 1, 0).over(in_order).alias("opening_members"),
        "new_members",
        "returning_members",
        F.lag("_leaving", 1, 0).over(in_order).alias("lost_members"),
        "closing_members",
    )


def recognized_revenue(clean: DataFrame) -> DataFrame:
    """Revenue billed and earned per month, and the balance still owed in service at its end.

    A payment is earned evenly over its plan's days, rounded down to whole
    amounts at every month's end; without a plan length at once. Equal payments
    of one day are added up before they are spread over months.
    """
    days = F.when(F.col("payment_plan_days") > 0, F.col("payment_plan_days")).otherwise(1)
    paid = clean.groupBy("tran_date", days.alias("days"), F.col("actual_amount_paid").cast("long").alias("amount")).agg(
        F.count("*").alias("payments")
    ).where("amount IS NOT NULL")
    final = _month_number(clean.select(F.max("tran_date")).scalar())
    through = F.least(_month_number(F.expr("date_add(tran_date, days - 1)")), final)
    spread = paid.withColumn("n", F.explode(F.sequence(_month_number("tran_date"), through)))

    def earned(day: Column) -> Column:
        used = F.greatest(F.least(F.datediff(day, F.col("tran_date")) + 1, F.col("days")), F.lit(0))
        return F.floor(F.col("amount") * used / F.col("days")).cast("long")

    month = _month_of(F.col("n"))
    recognized = spread.groupBy("n").agg(
        F.sum((earned(F.last_day(month)) - earned(F.date_sub(month, 1))) * F.col("payments")).alias("recognized")
    )
    billed = paid.groupBy(_month_number("tran_date").alias("n")).agg(F.sum(F.expr("amount * payments")).alias("billed"))
    so_far = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row for each month
    return (
        _calendar(clean).join(billed, "n", "left").join(recognized, "n", "left").na.fill(0, ["billed", "recognized"])
        .select(
            month.alias("month"), "billed", "recognized", F.sum(F.expr("billed - recognized")).over(so_far).alias("deferred_balance")
        )
    )
