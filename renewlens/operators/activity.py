"""Membership spells, daily active members, renewals and revenue reports.

Sequence reports (spells, renewal gaps, price transitions) use windows
partitioned by user and ordered by billing day. A user has at most one clean
row per calendar day, so a window partition is bounded by the days of the
data's span however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens.functions import month_start, pct, segment_label
from renewlens.operators.cleaning import CLEAN_TABLE_SQL
from renewlens.operators.profiles import SEGMENT_SQL, pct_sql
from renewlens.operators.retention import user_months, with_user_context
from renewlens.settings import DEFAULTS, Settings



def _by_user_day() -> Window:
    return Window.partitionBy("msno").orderBy("tran_date")


def _spell_ids(rows: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Number each user's runs of overlapping [start, end] ranges, in start order.

    A row opens a new run when it is the user's first or starts after the
    latest end among all earlier rows.
    """
    earlier = _by_user_day().rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(end_col).over(earlier)
    opens = F.when(reach.isNull() | (F.col(start_col) > reach), F.lit(1)).otherwise(F.lit(0))
    running = _by_user_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_opens", opens).withColumn("spell_no", F.sum("_opens").over(running).cast("int"))


def membership_spells(clean: DataFrame) -> DataFrame:
    """Each user's continuous membership spells with their rows and spend."""
    spells = _spell_ids(clean.select("msno", "tran_date", "expire_date", "actual_amount_paid"),
                        "tran_date", "expire_date")
    return spells.groupBy("msno", "spell_no").agg(
        F.min("tran_date").alias("spell_start"),
        F.max("expire_date").alias("spell_end"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("actual_amount_paid").alias("amount_paid"),
    )


def active_members_daily(clean: DataFrame) -> DataFrame:
    """Users holding an active membership on each day from the first to the last billing day.

    Rows are not expanded into days. Each user's covering ranges are merged
    into disjoint runs, every run adds +1 on its first day and -1 after its
    last, and a running sum over the calendar (one row per day, bounded by
    the span) counts the users covered on each day.
    """
    covering = clean.where(F.col("expire_date") >= F.col("tran_date")).select("msno", "tran_date", "expire_date")
    runs = _spell_ids(covering, "tran_date", "expire_date").groupBy("msno", "spell_no").agg(
        F.min("tran_date").alias("start"), F.max("expire_date").alias("end")
    )
    deltas = runs.select(F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("delta")),
    )).alias("e")).select("e.*").groupBy("day").agg(F.sum("delta").alias("delta"))
    payments = clean.groupBy(F.col("tran_date").alias("day")).agg(F.count(F.lit(1)).alias("new_payments"))
    bounds = clean.agg(F.min("tran_date").alias("lo"), F.max("tran_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(deltas, "day", "left")
        .join(payments, "day", "left")
        .select(
            "day",
            F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("active_members"),
            F.coalesce("new_payments", F.lit(0)).cast("long").alias("new_payments"),
        )
    )


def renewal_gap_histogram(clean: DataFrame) -> DataFrame:
    """Consecutive row pairs per user counted by days from expiry to the next payment."""
    gap = F.datediff(F.lead("tran_date").over(_by_user_day()), F.col("expire_date"))
    return (
        clean.select(gap.alias("gap_days"))
        .where(F.col("gap_days").isNotNull())
        .groupBy("gap_days")
        .agg(F.count(F.lit(1)).alias("pairs"))
        .orderBy("gap_days")
    )


def price_transition_matrix(clean: DataFrame) -> DataFrame:
    """How often a payment of one amount is followed by one of another, per user pair.

    Pairs are counted per user first, so distinct users per transition is a
    plain count in the second aggregate rather than a distinct aggregate.
    """
    nxt = F.lead("actual_amount_paid").over(_by_user_day())
    has_next = F.lead(F.lit(1)).over(_by_user_day())
    pairs = clean.select(
        "msno",
        F.col("actual_amount_paid").alias("from_amount"),
        nxt.alias("to_amount"),
        has_next.alias("_has_next"),
    ).where(F.col("_has_next").isNotNull())
    per_user = pairs.groupBy("from_amount", "to_amount", "msno").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("from_amount", "to_amount").agg(
        F.sum("n").alias("pairs"), F.count(F.lit(1)).alias("users")
    )


def cancellation_rate_by_month(clean: DataFrame) -> DataFrame:
    """Clean rows, cancellations and cancellation share per billing month."""
    per_month = clean.groupBy(month_start("tran_date").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_cancel") == 1).alias("cancellations"),
    )
    return per_month.withColumn(
        "cancel_rate_pct", pct("cancellations", "transactions")
    ).orderBy("activity_month")


def churn_after_cancellation(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per month of cancellation: cancelling users and the share who never paid again.

    A user counts in a month when one of their clean rows in it cancels. Their case is open
    while ``retention_horizon_days`` after the last cancellation of the month pass the last billing day
    of the data, as most who return haven't had the time yet. In a decided case they churned
    when none of their rows on a later day than that cancellation paid more than zero. Both inputs are partial
    per-user aggregates (last cancel day per user and month, last paid day per
    user), so no group holds more than a user's months, whatever the skew.
    """
    known_until = clean.select(F.date_sub(F.max("tran_date"), settings.retention_horizon_days)).scalar()
    cancels = clean.where(F.col("is_cancel") == 1).groupBy(
        "msno", month_start("tran_date").alias("cancel_month")
    ).agg(F.max("tran_date").alias("_last_cancel"))
    paid = clean.where(F.col("actual_amount_paid") > 0).groupBy("msno").agg(
        F.max("tran_date").alias("_last_paid")
    )
    per_month = cancels.join(paid, "msno", "left").withColumn("_open", F.col("_last_cancel") > known_until).groupBy("cancel_month").agg(
        F.count(F.lit(1)).alias("cancelling_users"),
        F.count_if(F.expr("NOT _open AND (_last_paid IS NULL OR _last_paid <= _last_cancel)")).alias("churned_users"),
        F.count_if("_open").alias("open_users"),
    )
    return per_month.withColumn(
        "churn_rate_pct", pct("churned_users", "cancelling_users - open_users")
    ).orderBy("cancel_month")


def _expiry_status(clean: DataFrame, settings: Settings) -> DataFrame:
    """Each membership spell with its user, expiry month and renewal status.

    Cancellations neither start nor renew a membership, so spells are made of the other rows.

    A membership is open while its window of ``churn_window_days`` after its end
    passes the last billing day of the data, whether or not the user is back
    already; early returns would otherwise count before the losses of the same
    days. A decided one is renewed when the user's next spell starts within the
    window, else churned.
    Spells and their successors come from windows partitioned by user; the
    last billing day is a scalar subquery.
    """
    window = settings.churn_window_days
    last_day = clean.select(F.max("tran_date")).scalar()
    next_start = F.lead("spell_start").over(Window.partitionBy("msno").orderBy("spell_no"))
    status = (
        F.when(F.date_add("spell_end", window) > last_day, F.lit("open"))
        .when(F.datediff(next_start, F.col("spell_end")) <= window, F.lit("renewed"))
        .otherwise(F.lit("churned"))
    )
    return membership_spells(clean.where("is_cancel IS DISTINCT FROM 1")).select(
        "msno", month_start("spell_end").alias("expire_month"), status.alias("_status")
    )


def _status_counts() -> list:
    return [
        F.count(F.lit(1)).alias("memberships"),
        F.count_if(F.col("_status") == "renewed").alias("renewed"),
        F.count_if(F.col("_status") == "churned").alias("churned"),
        F.count_if(F.col("_status") == "open").alias("open"),
    ]


def expiry_churn_by_month(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per month of membership expiry: memberships renewed, churned and not yet known.

    Memberships are continuous spells (:func:`membership_spells`), marked as
    :func:`_expiry_status` describes. The churn rate is over decided
    memberships.
    """
    per_month = _expiry_status(clean, settings).groupBy("expire_month").agg(*_status_counts())
    return per_month.withColumn(
        "churn_rate_pct", pct("churned", "renewed + churned")
    ).orderBy("expire_month")


def expiry_churn_by_segment(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Churn at membership expiry within each lifetime-frequency segment.

    Spells and frequencies are both partitioned by user, so on a table
    bucketed by user their join needs no shuffle.
    """
    frequency = clean.groupBy("msno").agg(F.count(F.lit(1)).alias("frequency"))
    marked = _expiry_status(clean, settings).join(frequency, "msno")
    per_segment = marked.groupBy(segment_label("frequency", settings).alias("customer_segment")).agg(
        *_status_counts()
    )
    return per_segment.withColumn(
        "churn_rate_pct", pct("churned", "renewed + churned")
    ).orderBy("customer_segment")


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Per month: active and paying users, rows, free rows and amount paid.

    Users are counted from a per-(user, month) partial aggregate, so no
    distinct aggregate is needed.
    """
    per_user = clean.groupBy("msno", month_start("tran_date").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("actual_amount_paid") == 0).alias("free"),
        F.max("actual_amount_paid").alias("max_paid"),
        F.sum("actual_amount_paid").alias("revenue"),
    )
    return per_user.groupBy("activity_month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("max_paid") > 0).alias("paying_users"),
        F.sum("n").alias("transactions"),
        F.sum("free").alias("free_transactions"),
        F.sum("revenue").alias("revenue"),
    ).orderBy("activity_month")


def segment_monthly_revenue(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Monthly active users and revenue per frequency segment, with each segment's revenue share."""
    active = with_user_context(user_months(clean)).withColumn(
        "customer_segment", segment_label("frequency", settings)
    )
    grid = active.groupBy("customer_segment", "activity_month").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("revenue").alias("revenue")
    )
    return grid.withColumn("revenue_share_pct", pct("revenue", "sum(revenue) OVER (PARTITION BY activity_month)"))


def payment_method_mix(clean: DataFrame) -> DataFrame:
    """Rows, users, revenue and share of rows per payment method (null its own group)."""
    per_user = clean.groupBy("payment_method_id", "msno").agg(
        F.count(F.lit(1)).alias("n"), F.sum("actual_amount_paid").alias("paid")
    )
    per_method = per_user.groupBy("payment_method_id").agg(
        F.sum("n").alias("transactions"),
        F.count(F.lit(1)).alias("users"),
        F.sum("paid").alias("revenue"),
    )
    share = pct("transactions", "sum(transactions) OVER ()")
    return per_method.withColumn("transaction_share_pct", share).orderBy(
        F.col("transactions").desc(), F.col("payment_method_id").asc_nulls_last()
    )


# --- Reference SQL (DuckDB) ---------------------------------------------------

SPELLS_CTE_SQL = CLEAN_TABLE_SQL + """,
marked AS (
    SELECT *, CASE WHEN max(expire_date) OVER (PARTITION BY msno ORDER BY tran_date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                     OR tran_date > max(expire_date) OVER (PARTITION BY msno ORDER BY tran_date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   THEN 1 ELSE 0 END AS opens
    FROM clean
),
spelled AS (
    SELECT *, CAST(sum(opens) OVER (PARTITION BY msno ORDER BY tran_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell_no
    FROM marked
)"""

MEMBERSHIP_SPELLS_SQL = "WITH " + SPELLS_CTE_SQL + """
SELECT msno, spell_no, min(tran_date) AS spell_start, max(expire_date) AS spell_end,
       count(*) AS transactions, CAST(sum(actual_amount_paid) AS BIGINT) AS amount_paid
FROM spelled GROUP BY msno, spell_no"""

ACTIVE_MEMBERS_DAILY_SQL = "WITH " + CLEAN_TABLE_SQL + """,
days AS (
    SELECT CAST(d AS DATE) AS day
    FROM range((SELECT min(tran_date) FROM clean), (SELECT max(tran_date) FROM clean) + INTERVAL 1 DAY,
               INTERVAL 1 DAY) t(d)
),
act AS (
    SELECT d.day, count(DISTINCT c.msno) AS active_members
    FROM days d JOIN clean c ON c.tran_date <= d.day AND d.day <= c.expire_date
    GROUP BY d.day
),
pay AS (SELECT tran_date AS day, count(*) AS new_payments FROM clean GROUP BY 1)
SELECT d.day, coalesce(a.active_members, 0) AS active_members, coalesce(p.new_payments, 0) AS new_payments
FROM days d LEFT JOIN act a USING (day) LEFT JOIN pay p USING (day)"""

RENEWAL_GAP_HISTOGRAM_SQL = "WITH " + CLEAN_TABLE_SQL + """,
g AS (
    SELECT CAST(date_diff('day', expire_date, lead(tran_date) OVER (PARTITION BY msno ORDER BY tran_date))
                AS INTEGER) AS gap_days
    FROM clean
)
SELECT gap_days, count(*) AS pairs FROM g WHERE gap_days IS NOT NULL GROUP BY 1 ORDER BY 1"""

PRICE_TRANSITION_MATRIX_SQL = "WITH " + CLEAN_TABLE_SQL + """,
p AS (
    SELECT msno, actual_amount_paid AS from_amount,
           lead(actual_amount_paid) OVER w AS to_amount, lead(1) OVER w AS has_next
    FROM clean WINDOW w AS (PARTITION BY msno ORDER BY tran_date)
)
SELECT from_amount, to_amount, count(*) AS pairs, count(DISTINCT msno) AS users
FROM p WHERE has_next IS NOT NULL GROUP BY 1, 2"""

CANCELLATION_RATE_BY_MONTH_SQL = "WITH " + CLEAN_TABLE_SQL + """
SELECT CAST(date_trunc('month', tran_date) AS DATE) AS activity_month, count(*) AS transactions,
       count(*) FILTER (WHERE is_cancel = 1) AS cancellations,
       """ + pct_sql("count(*) FILTER (WHERE is_cancel = 1)", "count(*)") + """ AS cancel_rate_pct
FROM clean GROUP BY 1 ORDER BY 1"""

CHURN_AFTER_CANCELLATION_SQL = "WITH " + CLEAN_TABLE_SQL + """,
c AS (
    SELECT msno, CAST(date_trunc('month', tran_date) AS DATE) AS cancel_month, max(tran_date) AS last_cancel
    FROM clean WHERE is_cancel = 1 GROUP BY 1, 2
),
m AS (
    SELECT c.cancel_month, last_cancel > (SELECT max(tran_date) FROM clean) - 90 AS is_open,
           NOT EXISTS (SELECT 1 FROM clean x WHERE x.msno = c.msno AND x.tran_date > c.last_cancel
                       AND x.actual_amount_paid > 0) AS churned
    FROM c
)
SELECT cancel_month, count(*) AS cancelling_users, count(*) FILTER (WHERE churned AND NOT is_open) AS churned_users,
       count(*) FILTER (WHERE is_open) AS open_users,
       """ + pct_sql("count(*) FILTER (WHERE churned AND NOT is_open)", "count(*) FILTER (WHERE NOT is_open)") + """ AS churn_rate_pct
FROM m GROUP BY 1 ORDER BY 1"""

EXPIRY_STATUS_CTE_SQL = SPELLS_CTE_SQL.replace("    FROM clean\n", "    FROM clean WHERE is_cancel IS DISTINCT FROM 1\n") + """,
s AS (SELECT msno, spell_no, min(tran_date) AS spell_start, max(expire_date) AS spell_end
      FROM spelled GROUP BY msno, spell_no),
n AS (SELECT *, lead(spell_start) OVER (PARTITION BY msno ORDER BY spell_no) AS next_start FROM s),
k AS (
    SELECT msno, CAST(date_trunc('month', spell_end) AS DATE) AS expire_month,
           CASE WHEN CAST(spell_end + INTERVAL 30 DAY AS DATE) > (SELECT max(tran_date) FROM clean) THEN 'open'
                WHEN date_diff('day', spell_end, next_start) <= 30 THEN 'renewed'
                ELSE 'churned' END AS status
    FROM n
)"""

EXPIRY_STATUS_COUNTS_SQL = """count(*) AS memberships,
       count(*) FILTER (WHERE status = 'renewed') AS renewed,
       count(*) FILTER (WHERE status = 'churned') AS churned,
       count(*) FILTER (WHERE status = 'open') AS open,
       """ + pct_sql("count(*) FILTER (WHERE status = 'churned')", "count(*) FILTER (WHERE status <> 'open')") + """ AS churn_rate_pct"""

EXPIRY_CHURN_BY_MONTH_SQL = "WITH " + EXPIRY_STATUS_CTE_SQL + """
SELECT expire_month, """ + EXPIRY_STATUS_COUNTS_SQL + """
FROM k GROUP BY 1 ORDER BY 1"""

EXPIRY_CHURN_BY_SEGMENT_SQL = "WITH " + EXPIRY_STATUS_CTE_SQL + """,
f AS (SELECT msno, count(*) AS frequency FROM clean GROUP BY msno)
SELECT """ + SEGMENT_SQL.format(f="f.frequency") + """ AS customer_segment, """ + EXPIRY_STATUS_COUNTS_SQL + """
FROM k JOIN f USING (msno) GROUP BY 1 ORDER BY 1"""

MONTHLY_REVENUE_SQL = "WITH " + CLEAN_TABLE_SQL + """
SELECT CAST(date_trunc('month', tran_date) AS DATE) AS activity_month,
       count(DISTINCT msno) AS active_users,
       count(DISTINCT msno) FILTER (WHERE actual_amount_paid > 0) AS paying_users,
       count(*) AS transactions,
       count(*) FILTER (WHERE actual_amount_paid = 0) AS free_transactions,
       CAST(sum(actual_amount_paid) AS BIGINT) AS revenue
FROM clean GROUP BY 1 ORDER BY 1"""

SEGMENT_MONTHLY_REVENUE_SQL = "WITH " + CLEAN_TABLE_SQL + """,
f AS (SELECT msno, count(*) AS frequency FROM clean GROUP BY msno),
g AS (
    SELECT """ + SEGMENT_SQL.format(f="f.frequency") + """ AS customer_segment,
           CAST(date_trunc('month', c.tran_date) AS DATE) AS activity_month,
           count(DISTINCT c.msno) AS active_users, CAST(sum(c.actual_amount_paid) AS BIGINT) AS revenue
    FROM clean c JOIN f USING (msno) GROUP BY 1, 2
)
SELECT *, """ + pct_sql("revenue", "sum(revenue) OVER (PARTITION BY activity_month)") + """ AS revenue_share_pct
FROM g"""

PAYMENT_METHOD_MIX_SQL = "WITH " + CLEAN_TABLE_SQL + """
SELECT payment_method_id, count(*) AS transactions, count(DISTINCT msno) AS users,
       CAST(sum(actual_amount_paid) AS BIGINT) AS revenue,
       """ + pct_sql("count(*)", "sum(count(*)) OVER ()") + """ AS transaction_share_pct
FROM clean GROUP BY 1 ORDER BY transactions DESC, payment_method_id NULLS LAST"""
