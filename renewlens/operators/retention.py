"""Monthly cohorts, cohort retention, lifespans and 90-day retention.

A user's cohort is the month of their first clean transaction, and a user
is "retained" in a month when they transact in it (expiry is ignored).
Cohort reports start from user-months -- one row per user and active month,
a partial aggregate of the clean table -- and take the cohort, frequency and
lifetime spend of each user from a window over their own user-months, which
holds at most one row per month of the data's span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens.functions import month_start, pct, ratio_2dp, segment_label
from renewlens.operators.profiles import SEGMENT_SQL, USER_TOTALS_SQL, pct_sql, ratio_sql, user_totals
from renewlens.operators.cleaning import CLEAN_TABLE_SQL
from renewlens.settings import DEFAULTS, Settings


def user_months(clean: DataFrame) -> DataFrame:
    """One row per user and active month, with the month's rows and spend."""
    return clean.groupBy("msno", month_start("tran_date").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("actual_amount_paid").alias("revenue"),
    )


def with_user_context(months: DataFrame) -> DataFrame:
    """Add each user's cohort month and lifetime frequency to their user-months.

    The window is partitioned by user, and a user has at most one row per
    calendar month, so no window partition grows with the data.
    """
    user = Window.partitionBy("msno")
    return months.withColumns(
        {
            "cohort_month": F.min("activity_month").over(user),
            "frequency": F.sum("transactions").over(user),
        }
    )


def user_activity(clean: DataFrame) -> DataFrame:
    """One row per user and active month, with the user's cohort and frequency.

    A single per-user aggregate with a map-side partial step: the set of
    active months per user is bounded by the months of the data's span, so
    one shuffle by user yields cohort, frequency and activity together.
    """
    users = clean.groupBy("msno").agg(
        month_start("min(tran_date)").alias("cohort_month"),
        F.count(F.lit(1)).alias("frequency"),
        F.collect_set(month_start("tran_date")).alias("_months"),
    )
    return users.select("msno", "cohort_month", "frequency", F.explode("_months").alias("activity_month"))


def user_cohorts(clean: DataFrame) -> DataFrame:
    """Each user's cohort: the first day of the month of their first clean row."""
    return clean.groupBy("msno").agg(month_start("min(tran_date)").alias("cohort_month"))


def _grid_counts(active: DataFrame, keys: list[str]) -> DataFrame:
    """Users per (keys, cohort, month): a table bounded by the number of months squared."""
    return active.groupBy(*keys, "cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_users")
    )


def _with_initial(grid: DataFrame, keys: list[str]) -> DataFrame:
    """Add each cohort's size, its users in its first month, to the grid."""
    cohort = Window.partitionBy(*keys, "cohort_month")
    initial = F.max(F.when(F.col("activity_month") == F.col("cohort_month"), F.col("active_users"))).over(cohort)
    return grid.withColumn("initial_users", initial)


def _retention_grid(active: DataFrame, keys: list[str]) -> DataFrame:
    """Users per (keys, cohort, month) and the cohort's size from its first month."""
    return _with_initial(_grid_counts(active, keys), keys)


def cohort_grid(clean: DataFrame) -> DataFrame:
    """Users per (cohort month, activity month) of a clean table.

    Counts of disjoint user sets add up, so the grid of a whole table is the
    sum of the grids of any split of its users (by user).
    """
    return _grid_counts(user_activity(clean), [])


def retention_from_grid(grid: DataFrame) -> DataFrame:
    """The cohort retention report from a grid of :func:`cohort_grid`."""
    return _with_initial(grid, []).select(
        F.col("cohort_month").alias("first_cohort_month"),
        "activity_month",
        F.col("active_users").alias("retained_users"),
        "initial_users",
        pct("active_users", "initial_users").alias("retention_rate_pct"),
    ).orderBy("first_cohort_month", "activity_month")


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Share of each monthly cohort that transacts in each later calendar month."""
    return retention_from_grid(cohort_grid(clean))


def segment_cohort_retention(clean: DataFrame, segments: DataFrame | None = None,
                             settings: Settings = DEFAULTS) -> DataFrame:
    """Cohort retention within each frequency segment.

    ``segments`` (``msno, customer_segment``) defaults to the fixed segments
    of the whole history; it is joined to user-months on the user.
    """
    active = user_activity(clean)
    if segments is None:
        active = active.withColumn("customer_segment", segment_label("frequency", settings))
    else:
        active = active.join(segments.select("msno", "customer_segment"), "msno")
    grid = _retention_grid(active, ["customer_segment"])
    return grid.select(
        "customer_segment",
        "cohort_month",
        "activity_month",
        "active_users",
        "initial_users",
        pct("active_users", "initial_users").alias("retention_rate_pct"),
    ).orderBy("customer_segment", "cohort_month", "activity_month")


def cohort_retention_by_plan(clean: DataFrame) -> DataFrame:
    """Cohort retention split by the plan length of each user's first clean row.

    A user has one clean row per day, so the first row is unique; a null plan
    length is its own group. One per-user aggregate (cohort, first plan and
    the set of active months, bounded by the months of the span) feeds the
    same grid as :func:`cohort_retention`, keyed also by the first plan.
    """
    users = clean.groupBy("msno").agg(
        month_start("min(tran_date)").alias("cohort_month"),
        F.min_by("payment_plan_days", "tran_date").alias("first_plan_days"),
        F.collect_set(month_start("tran_date")).alias("_months"),
    )
    active = users.select("msno", "first_plan_days", "cohort_month", F.explode("_months").alias("activity_month"))
    grid = _retention_grid(active, ["first_plan_days"])
    return grid.select(
        "first_plan_days",
        "cohort_month",
        "activity_month",
        F.col("active_users").alias("retained_users"),
        "initial_users",
        pct("active_users", "initial_users").alias("retention_rate_pct"),
    ).orderBy(F.col("first_plan_days").asc_nulls_first(), "cohort_month", "activity_month")


def user_lifespan(clean: DataFrame) -> DataFrame:
    """Per user: number of clean rows and days from first to last."""
    return user_totals(clean).select(
        "msno", F.col("frequency").alias("total_freq"), "lifespan_days"
    )


def retention_by_frequency(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """For each exact frequency up to the report limit, the share of users spanning 90+ days."""
    users = user_totals(clean).where(F.col("frequency") <= settings.max_report_frequency)
    per_freq = users.groupBy(F.col("frequency").alias("total_freq")).agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("lifespan_days") >= settings.retention_horizon_days).alias("_retained"),
    )
    return per_freq.select(
        "total_freq",
        "total_users",
        pct("_retained", "total_users").alias("retention_rate_at_90days"),
    ).orderBy("total_freq")


def retention_matrix(retention: DataFrame, settings: Settings = DEFAULTS,
                     keys: tuple[str, ...] = (), cohort_col: str = "first_cohort_month") -> DataFrame:
    """Cohort retention as a heatmap table: one row per cohort, ``m0``..``mK``.

    ``mK`` is the rate K months after the cohort month, 0.0 for a month with
    no active user up to the latest activity month E, and null after E. The
    input is :func:`cohort_retention`'s grid, or with ``keys=("customer_segment",)``
    and ``cohort_col="cohort_month"`` that of :func:`segment_cohort_retention`;
    both are small.
    """
    months = list(range(settings.matrix_months + 1))
    offset = F.months_between("activity_month", cohort_col).cast("int")
    # One row per cohort: the rate at each offset, and the cohort's latest
    # activity month; the latest month overall is a window over these rows
    # (one per cohort, bounded by the months of the span).
    wide = retention.withColumn("_offset", offset).groupBy(*keys, cohort_col).agg(
        *[F.first(F.when(F.col("_offset") == k, F.col("retention_rate_pct")), ignorenulls=True).alias(str(k))
          for k in months],
        F.max("activity_month").alias("_latest"),
    )
    latest = F.max("_latest").over(Window.partitionBy())
    cols = []
    for k in months:
        month = F.add_months(F.col(cohort_col), k)
        cols.append(
            F.when(month > latest, F.lit(None).cast("double"))
            .otherwise(F.coalesce(F.col(str(k)), F.lit(0.0)))
            .alias(f"m{k}")
        )
    return wide.select(*keys, cohort_col, *cols)


def retention_milestones(curve: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The 'aha' frequency (largest rise in 90-day retention) and the saturation frequency.

    ``curve`` is :func:`retention_by_frequency`'s output, at most one row
    per reported frequency, so its windows are tiny.
    """
    by_freq = Window.orderBy("total_freq")
    hundredths = F.round(F.col("retention_rate_at_90days") * 100).cast("long")  # whole numbers, so equal rises tie
    rise = hundredths - F.lag(hundredths).over(by_freq)
    rows = curve.select("total_freq", "retention_rate_at_90days", rise.alias("_rise"))
    aha = rows.where(F.col("_rise") > 0).select(
        F.lit("aha").alias("milestone"), "total_freq", "retention_rate_at_90days",
        F.struct((-F.col("_rise")).alias("a"), F.col("total_freq").alias("b")).alias("_key"),
    )
    saturation = rows.where(F.col("retention_rate_at_90days") >= settings.saturation_rate_pct).select(
        F.lit("saturation").alias("milestone"), "total_freq", "retention_rate_at_90days",
        F.struct(F.lit(0).cast("long").alias("a"), F.col("total_freq").alias("b")).alias("_key"),
    )
    first = Window.partitionBy("milestone").orderBy("_key")
    return (
        aha.unionByName(saturation)
        .withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") == 1)
        .select("milestone", "total_freq", "retention_rate_at_90days")
    )


def retention_by_auto_renew(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """90-day retention by the renewal flag of each user's first clean row (null its own group)."""
    users = clean.groupBy("msno").agg(
        F.min_by("is_auto_renew", "tran_date").alias("first_auto_renew"),
        F.datediff(F.max("tran_date"), F.min("tran_date")).alias("_span"),
    )
    per_flag = users.groupBy("first_auto_renew").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("_span") >= settings.retention_horizon_days).alias("retained_users"),
    )
    return per_flag.withColumn(
        "retention_rate_at_90days", pct("retained_users", "total_users")
    )


def cohort_revenue_curve(clean: DataFrame) -> DataFrame:
    """Cumulative revenue per cohort user by months since the cohort month.

    Every offset from 0 to the latest month E appears, active or not: the
    offsets come from a sequence per cohort (bounded by the months of the
    span), left-joined to the cohort's monthly revenue.
    """
    active = with_user_context(user_months(clean))
    latest = clean.select(month_start("max(tran_date)")).scalar()
    cohorts = active.where(F.col("activity_month") == F.col("cohort_month")).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_users")
    )
    revenue = active.groupBy(
        "cohort_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("month_offset"),
    ).agg(F.sum("revenue").alias("revenue"))
    offsets = cohorts.select(
        "cohort_month", "cohort_users",
        F.explode(F.sequence(F.lit(0), F.months_between(latest, F.col("cohort_month")).cast("int")))
        .alias("month_offset"),
    )
    running = Window.partitionBy("cohort_month").orderBy("month_offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    curve = offsets.join(revenue, ["cohort_month", "month_offset"], "left").withColumn(
        "revenue", F.coalesce(F.col("revenue"), F.lit(0)).cast("long")
    )
    return curve.select(
        F.col("cohort_month").alias("first_cohort_month"),
        "month_offset",
        "cohort_users",
        "revenue",
        F.sum("revenue").over(running).alias("cumulative_revenue"),
    ).withColumn("revenue_per_user", ratio_2dp("cumulative_revenue", "cohort_users"))


def free_to_paid_conversion(clean: DataFrame) -> DataFrame:
    """Per cohort: users, users whose first payment was free, and how many of those later paid.

    A free starter converted when any of their rows paid > 0 (their first
    row paid nothing, so such a row is a later one).
    """
    users = clean.groupBy("msno").agg(
        month_start("min(tran_date)").alias("first_cohort_month"),
        F.min_by("actual_amount_paid", "tran_date").alias("_first_paid"),
        F.max("actual_amount_paid").alias("_max_paid"),
    )
    free_start = F.col("_first_paid") == 0
    per_cohort = users.groupBy("first_cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_users"),
        F.count_if(free_start).alias("free_start_users"),
        F.count_if(free_start & (F.col("_max_paid") > 0)).alias("converted_users"),
    )
    return per_cohort.withColumn(
        "conversion_pct", pct("converted_users", "free_start_users")
    )


# --- Reference SQL (DuckDB) ---------------------------------------------------

USER_MONTHS_SQL = CLEAN_TABLE_SQL + """,
um AS (
    SELECT msno, CAST(date_trunc('month', tran_date) AS DATE) AS activity_month,
           count(*) AS transactions, CAST(sum(actual_amount_paid) AS BIGINT) AS revenue
    FROM clean GROUP BY 1, 2
),
uc AS (
    SELECT msno, min(activity_month) AS cohort_month, sum(transactions) AS frequency
    FROM um GROUP BY msno
),
act AS (SELECT um.*, uc.cohort_month, uc.frequency FROM um JOIN uc USING (msno))"""

USER_COHORTS_SQL = "WITH " + CLEAN_TABLE_SQL + """
SELECT msno, CAST(date_trunc('month', min(tran_date)) AS DATE) AS cohort_month
FROM clean GROUP BY msno"""

COHORT_RETENTION_SQL = "WITH " + USER_MONTHS_SQL + """,
grid AS (SELECT cohort_month, activity_month, count(*) AS n FROM act GROUP BY 1, 2),
base AS (SELECT cohort_month, n AS initial_users FROM grid WHERE activity_month = cohort_month)
SELECT g.cohort_month AS first_cohort_month, g.activity_month, g.n AS retained_users,
       b.initial_users, """ + pct_sql("g.n", "b.initial_users") + """ AS retention_rate_pct
FROM grid g JOIN base b USING (cohort_month)
ORDER BY 1, 2"""

SEGMENT_COHORT_RETENTION_SQL = "WITH " + USER_MONTHS_SQL + """,
grid AS (
    SELECT """ + SEGMENT_SQL.format(f="frequency") + """ AS customer_segment,
           cohort_month, activity_month, count(*) AS n
    FROM act GROUP BY 1, 2, 3
),
base AS (SELECT customer_segment, cohort_month, n AS initial_users FROM grid
         WHERE activity_month = cohort_month)
SELECT g.customer_segment, g.cohort_month, g.activity_month, g.n AS active_users, b.initial_users,
       """ + pct_sql("g.n", "b.initial_users") + """ AS retention_rate_pct
FROM grid g JOIN base b USING (customer_segment, cohort_month)
ORDER BY 1, 2, 3"""

COHORT_RETENTION_BY_PLAN_SQL = "WITH " + CLEAN_TABLE_SQL + """,
u AS (
    SELECT msno, CAST(date_trunc('month', min(tran_date)) AS DATE) AS cohort_month,
           arg_min_null(payment_plan_days, tran_date) AS first_plan_days
    FROM clean GROUP BY msno
),
act AS (
    SELECT DISTINCT c.msno, u.first_plan_days, u.cohort_month,
           CAST(date_trunc('month', c.tran_date) AS DATE) AS activity_month
    FROM clean c JOIN u USING (msno)
),
grid AS (SELECT first_plan_days, cohort_month, activity_month, count(*) AS n FROM act GROUP BY 1, 2, 3),
base AS (SELECT first_plan_days, cohort_month, n AS initial_users FROM grid
         WHERE activity_month = cohort_month)
SELECT g.first_plan_days, g.cohort_month, g.activity_month, g.n AS retained_users, b.initial_users,
       """ + pct_sql("g.n", "b.initial_users") + """ AS retention_rate_pct
FROM grid g JOIN base b
  ON g.first_plan_days IS NOT DISTINCT FROM b.first_plan_days AND g.cohort_month = b.cohort_month
ORDER BY 1 NULLS FIRST, 2, 3"""

USER_LIFESPAN_SQL = "WITH " + USER_TOTALS_SQL + """
SELECT msno, frequency AS total_freq, lifespan_days FROM users"""

RETENTION_BY_FREQUENCY_CTE = USER_TOTALS_SQL + """,
curve AS (
    SELECT frequency AS total_freq, count(*) AS total_users,
           """ + pct_sql("count(*) FILTER (WHERE lifespan_days >= 90)", "count(*)") + """
               AS retention_rate_at_90days
    FROM users WHERE frequency <= 20 GROUP BY frequency
)"""

RETENTION_BY_FREQUENCY_SQL = "WITH " + RETENTION_BY_FREQUENCY_CTE + """
SELECT * FROM curve ORDER BY total_freq"""

RETENTION_MATRIX_SQL = "WITH " + USER_MONTHS_SQL + """,
grid AS (SELECT cohort_month, activity_month, count(*) AS n FROM act GROUP BY 1, 2),
rates AS (
    SELECT g.cohort_month, g.activity_month,
           """ + pct_sql("g.n", "b.n") + """ AS rate
    FROM grid g JOIN grid b ON b.cohort_month = g.cohort_month AND b.activity_month = b.cohort_month
),
latest AS (SELECT max(activity_month) AS e FROM grid)
SELECT c.cohort_month AS first_cohort_month,
""" + ",\n".join(
    f"       CASE WHEN c.cohort_month + INTERVAL {k} MONTH > (SELECT e FROM latest) THEN NULL "
    f"ELSE coalesce(max(r.rate) FILTER (WHERE r.activity_month = CAST(c.cohort_month + INTERVAL {k} MONTH AS DATE)), 0.0) END AS m{k}"
    for k in range(13)
) + """
FROM (SELECT DISTINCT cohort_month FROM grid) c JOIN rates r USING (cohort_month)
GROUP BY c.cohort_month"""

RETENTION_MILESTONES_SQL = "WITH " + RETENTION_BY_FREQUENCY_CTE + """,
rises AS (
    SELECT *, CAST(round(retention_rate_at_90days * 100) AS BIGINT)
              - lag(CAST(round(retention_rate_at_90days * 100) AS BIGINT)) OVER (ORDER BY total_freq) AS rise
    FROM curve
),
aha AS (SELECT 'aha' AS milestone, total_freq, retention_rate_at_90days FROM rises
        WHERE rise > 0 ORDER BY rise DESC, total_freq LIMIT 1),
sat AS (SELECT 'saturation' AS milestone, total_freq, retention_rate_at_90days FROM rises
        WHERE retention_rate_at_90days >= 99.0 ORDER BY total_freq LIMIT 1)
SELECT * FROM aha UNION ALL SELECT * FROM sat"""

RETENTION_BY_AUTO_RENEW_SQL = "WITH " + CLEAN_TABLE_SQL + """,
u AS (
    SELECT msno, arg_min_null(is_auto_renew, tran_date) AS first_auto_renew,
           date_diff('day', min(tran_date), max(tran_date)) AS span
    FROM clean GROUP BY msno
)
SELECT first_auto_renew, count(*) AS total_users,
       count(*) FILTER (WHERE span >= 90) AS retained_users,
       """ + pct_sql("count(*) FILTER (WHERE span >= 90)", "count(*)") + """ AS retention_rate_at_90days
FROM u GROUP BY first_auto_renew"""

COHORT_REVENUE_CURVE_SQL = "WITH " + USER_MONTHS_SQL + """,
cohorts AS (SELECT cohort_month, count(*) AS cohort_users FROM uc GROUP BY 1),
latest AS (SELECT CAST(date_trunc('month', max(tran_date)) AS DATE) AS e FROM clean),
offsets AS (
    SELECT cohort_month, cohort_users, CAST(k AS INTEGER) AS month_offset
    FROM cohorts, latest,
         range(0, CAST(date_diff('month', cohort_month, e) AS BIGINT) + 1) t(k)
),
rev AS (
    SELECT cohort_month, CAST(date_diff('month', cohort_month, activity_month) AS INTEGER) AS month_offset,
           sum(revenue) AS revenue
    FROM act GROUP BY 1, 2
),
curve AS (
    SELECT o.cohort_month AS first_cohort_month, o.month_offset, o.cohort_users,
           CAST(coalesce(r.revenue, 0) AS BIGINT) AS revenue
    FROM offsets o LEFT JOIN rev r USING (cohort_month, month_offset)
),
cum AS (
    SELECT *, CAST(sum(revenue) OVER (PARTITION BY first_cohort_month ORDER BY month_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
              AS cumulative_revenue
    FROM curve
)
SELECT *, """ + ratio_sql("cumulative_revenue", "cohort_users") + """ AS revenue_per_user FROM cum"""

FREE_TO_PAID_CONVERSION_SQL = "WITH " + CLEAN_TABLE_SQL + """,
u AS (
    SELECT msno, CAST(date_trunc('month', min(tran_date)) AS DATE) AS first_cohort_month,
           arg_min(actual_amount_paid, tran_date) AS first_paid, max(actual_amount_paid) AS max_paid
    FROM clean GROUP BY msno
),
c AS (
    SELECT first_cohort_month, count(*) AS cohort_users,
           count(*) FILTER (WHERE first_paid = 0) AS free_start_users,
           count(*) FILTER (WHERE first_paid = 0 AND max_paid > 0) AS converted_users
    FROM u GROUP BY 1
)
SELECT *, """ + pct_sql("converted_users", "free_start_users") + """ AS conversion_pct FROM c"""
