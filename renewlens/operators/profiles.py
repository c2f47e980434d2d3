"""Per-user profiles and frequency segments from the clean table.

All per-user measures come from one ``groupBy("msno")`` with a map-side
partial aggregate, so a user with very many rows costs no more shuffle than
any other. A user's frequency is their number of clean rows, which equals
their number of distinct billing days because the clean key is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens.functions import days_between, pct, ratio_2dp, segment_label
from renewlens.operators.cleaning import CLEAN_TABLE_SQL
from renewlens.operators.ranking import equal_groups, with_global_rank
from renewlens.settings import (
    DEFAULTS,
    SEGMENT_AT_RISK,
    SEGMENT_REGULAR,
    SEGMENT_VIP,
    Settings,
)


def user_totals(clean: DataFrame) -> DataFrame:
    """One row per user: frequency, spend, first and last day, lifespan."""
    return clean.groupBy("msno").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("actual_amount_paid").alias("monetary"),
        F.min("tran_date").alias("first_tran_date"),
        F.max("tran_date").alias("last_tran_date"),
    ).withColumn("lifespan_days", days_between("first_tran_date", "last_tran_date"))


def customer_features(clean: DataFrame) -> DataFrame:
    """Per-user profile: transactions, spend, mean plan length, auto-renew share, dates."""
    return clean.groupBy("msno").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("actual_amount_paid").alias("total_spent"),
        F.avg("payment_plan_days").alias("avg_plan_days"),
        F.avg(F.when(F.col("is_auto_renew") == 1, F.lit(1.0)).otherwise(F.lit(0.0))).alias("auto_renew_ratio"),
        F.max("tran_date").alias("last_tran_date"),
        F.min("tran_date").alias("first_tran_date"),
    )


def rfm_base(clean: DataFrame) -> DataFrame:
    """Per-user last billing day, frequency and total spend."""
    return user_totals(clean).select("msno", "last_tran_date", "frequency", "monetary")


def rfm_profile(clean: DataFrame) -> DataFrame:
    """Recency in days back from the table's latest day, frequency and spend.

    The latest day is a scalar subquery, evaluated once and inlined.
    """
    latest = clean.select(F.max("tran_date")).scalar()
    return user_totals(clean).select(
        "msno",
        F.datediff(latest, F.col("last_tran_date")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def user_segments(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Every user labelled by lifetime frequency into the three fixed segments."""
    return user_totals(clean).select(
        "msno", "frequency", "monetary", segment_label("frequency", settings).alias("customer_segment")
    )


def frequency_histogram(clean: DataFrame) -> DataFrame:
    """Users per lifetime frequency: (frequency, users)."""
    return (
        clean.groupBy("msno").agg(F.count(F.lit(1)).alias("frequency"))
        .groupBy("frequency").agg(F.count(F.lit(1)).alias("users"))
    )


def frequency_distribution(clean: DataFrame) -> DataFrame:
    """Users at each frequency and their share of all users, ascending.

    The total is a window over the histogram, whose size is bounded by the
    number of distinct frequencies, not by the number of users.
    """
    hist = frequency_histogram(clean)
    return hist.select(
        F.col("frequency").alias("total_transactions"),
        F.col("users").alias("customer_count"),
        pct("users", "sum(users) OVER ()").alias("percentage"),
    ).orderBy("total_transactions")


def _percentile_columns(settings: Settings) -> dict[float, str]:
    names = {0.5: "p50_median", 0.8: "p80_top_20_percent", 0.9: "p90_top_10_percent",
             0.95: "p95_top_5_percent"}
    return {p: names.get(p, f"p{round(p * 100)}") for p in settings.percentiles}


def frequency_percentiles(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Exact interpolated percentiles of per-user frequency.

    Spark's exact ``percentile`` interpolates at position ``(n - 1) * p``.
    It runs on the frequency histogram with user counts as weights, so its
    state is one entry per distinct frequency rather than one per user.
    """
    cols = _percentile_columns(settings)
    hist = frequency_histogram(clean)
    ps = F.array(*[F.lit(float(p)) for p in cols])
    values = hist.agg(F.percentile(F.col("frequency"), ps, F.col("users")).alias("v"))
    return values.select(*[F.col("v")[i].cast("double").alias(name) for i, name in enumerate(cols.values())])


def quantile_segments(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Frequency segments with cut-offs at the data's own 50th and 80th percentiles.

    Ties at a cut-off go to the upper segment. The two cut-offs are scalar
    subqueries over the frequency histogram.
    """
    hist = frequency_histogram(clean)
    cuts = hist.agg(
        F.percentile(F.col("frequency"), F.array(F.lit(0.5), F.lit(0.8)), F.col("users")).alias("v")
    )
    p50 = cuts.select(F.col("v")[0]).scalar()
    p80 = cuts.select(F.col("v")[1]).scalar()
    f = F.col("frequency")
    label = (
        F.when(f >= p80, F.lit(SEGMENT_VIP))
        .when(f >= p50, F.lit(SEGMENT_REGULAR))
        .otherwise(F.lit(SEGMENT_AT_RISK))
    )
    return user_totals(clean).select("msno", "frequency", "monetary", label.alias("customer_segment"))


def top_spenders(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The users with the highest total spend (ties by id), ranked 1..k.

    A distributed top-k: each partition keeps its k best users before the
    final merge, so the ranking window only ever sees k rows.
    """
    top = (
        user_totals(clean)
        .orderBy(F.col("monetary").desc(), F.col("msno").asc())
        .limit(settings.top_spenders)
    )
    order = Window.orderBy(F.col("monetary").desc(), F.col("msno").asc())
    return top.select(
        F.row_number().over(order).alias("spend_rank"), "msno", "monetary", "frequency"
    )


def rfm_scores(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Recency, frequency and spend scores 1..5 by equal-size groups, and their cell.

    Users are sorted ascending by each measure with ties by id, so 5 is the
    most recent, most frequent and highest-spending fifth. Ranks come from a
    distributed sort (see :mod:`renewlens.operators.ranking`).
    """
    users = user_totals(clean).select("msno", "last_tran_date", "frequency", "monetary")
    n = users.select(F.count(F.lit(1))).scalar()
    scored = users
    for measure, score in (("last_tran_date", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        ranked = with_global_rank(scored, [F.col(measure).asc(), F.col("msno").asc()], "_r")
        scored = ranked.withColumn(score, equal_groups(F.col("_r"), n, settings.rfm_groups)).drop("_r")
    return scored.select(
        "msno", "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm_cell"),
    )


def segment_summary(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Size, share, revenue, revenue per user and 90-day retention per segment."""
    users = user_totals(clean).withColumn("customer_segment", segment_label("frequency", settings))
    per_segment = users.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum("monetary").alias("total_revenue"),
        F.count_if(F.col("lifespan_days") >= settings.retention_horizon_days).alias("_retained"),
    )
    return per_segment.select(
        "customer_segment",
        "total_users",
        pct("total_users", "sum(total_users) OVER ()").alias("user_share_pct"),
        "total_revenue",
        ratio_2dp("total_revenue", "total_users").alias("avg_revenue_per_user"),
        pct("_retained", "total_users").alias("retention_rate_at_90days"),
    )


# --- Reference SQL (DuckDB) ---------------------------------------------------

PCT_SQL = "CAST((20000 * CAST({n} AS BIGINT) + {d}) // (2 * {d}) AS DOUBLE) / 100"


def pct_sql(n: str, d: str) -> str:
    """DuckDB form of :func:`renewlens.functions.pct` (null when d = 0)."""
    return f"CASE WHEN ({d}) <> 0 THEN " + PCT_SQL.format(n=f"({n})", d=f"({d})") + " END"


def ratio_sql(total: str, count: str) -> str:
    """DuckDB form of :func:`renewlens.functions.ratio_2dp`."""
    return (f"CASE WHEN ({count}) <> 0 THEN CAST((200 * CAST(({total}) AS BIGINT) + ({count})) "
            f"// (2 * ({count})) AS DOUBLE) / 100 END")


SEGMENT_SQL = """CASE WHEN {f} >= 19 THEN 'Loyal / VIP (Top 20%)'
            WHEN {f} >= 5 THEN 'Potential / Regular'
            ELSE 'Normal / At-Risk' END"""

USER_TOTALS_SQL = CLEAN_TABLE_SQL + """,
users AS (
    SELECT msno, count(*) AS frequency, CAST(sum(actual_amount_paid) AS BIGINT) AS monetary,
           min(tran_date) AS first_tran_date, max(tran_date) AS last_tran_date,
           CAST(date_diff('day', min(tran_date), max(tran_date)) AS INTEGER) AS lifespan_days
    FROM clean GROUP BY msno
)"""

CUSTOMER_FEATURES_SQL = "WITH " + CLEAN_TABLE_SQL + """
SELECT msno, count(*) AS total_transactions, CAST(sum(actual_amount_paid) AS BIGINT) AS total_spent,
       avg(payment_plan_days) AS avg_plan_days,
       avg(CASE WHEN is_auto_renew = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS auto_renew_ratio,
       max(tran_date) AS last_tran_date, min(tran_date) AS first_tran_date
FROM clean GROUP BY msno"""

RFM_BASE_SQL = "WITH " + USER_TOTALS_SQL + """
SELECT msno, last_tran_date, frequency, monetary FROM users"""

RFM_PROFILE_SQL = "WITH " + USER_TOTALS_SQL + """
SELECT msno,
       CAST(date_diff('day', last_tran_date, (SELECT max(tran_date) FROM clean)) AS INTEGER)
           AS recency_days,
       frequency, monetary
FROM users"""

USER_SEGMENTS_SQL = "WITH " + USER_TOTALS_SQL + """
SELECT msno, frequency, monetary, """ + SEGMENT_SQL.format(f="frequency") + """ AS customer_segment
FROM users"""

FREQUENCY_DISTRIBUTION_SQL = "WITH " + USER_TOTALS_SQL + """,
hist AS (SELECT frequency, count(*) AS users FROM users GROUP BY frequency)
SELECT frequency AS total_transactions, users AS customer_count,
       """ + pct_sql("users", "(SELECT sum(users) FROM hist)") + """ AS percentage
FROM hist ORDER BY total_transactions"""

FREQUENCY_PERCENTILES_SQL = "WITH " + USER_TOTALS_SQL + """
SELECT quantile_cont(frequency, 0.5)::DOUBLE AS p50_median,
       quantile_cont(frequency, 0.8)::DOUBLE AS p80_top_20_percent,
       quantile_cont(frequency, 0.9)::DOUBLE AS p90_top_10_percent,
       quantile_cont(frequency, 0.95)::DOUBLE AS p95_top_5_percent
FROM users"""

QUANTILE_SEGMENTS_SQL = "WITH " + USER_TOTALS_SQL + """,
cuts AS (SELECT quantile_cont(frequency, 0.5) AS p50, quantile_cont(frequency, 0.8) AS p80 FROM users)
SELECT msno, frequency, monetary,
       CASE WHEN frequency >= (SELECT p80 FROM cuts) THEN 'Loyal / VIP (Top 20%)'
            WHEN frequency >= (SELECT p50 FROM cuts) THEN 'Potential / Regular'
            ELSE 'Normal / At-Risk' END AS customer_segment
FROM users"""

TOP_SPENDERS_SQL = "WITH " + USER_TOTALS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY monetary DESC, msno) AS INTEGER) AS spend_rank,
       msno, monetary, frequency
FROM users ORDER BY monetary DESC, msno LIMIT 100"""

RFM_SCORES_SQL = "WITH " + USER_TOTALS_SQL + """,
scored AS (
    SELECT msno,
           CAST(ntile(5) OVER (ORDER BY last_tran_date, msno) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY frequency, msno) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY monetary, msno) AS INTEGER) AS m_score
    FROM users
)
SELECT msno, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell
FROM scored"""

SEGMENT_SUMMARY_SQL = "WITH " + USER_TOTALS_SQL + """,
seg AS (
    SELECT """ + SEGMENT_SQL.format(f="frequency") + """ AS customer_segment,
           count(*) AS total_users, CAST(sum(monetary) AS BIGINT) AS total_revenue,
           count(*) FILTER (WHERE lifespan_days >= 90) AS retained
    FROM users GROUP BY 1
)
SELECT customer_segment, total_users,
       """ + pct_sql("total_users", "(SELECT sum(total_users) FROM seg)") + """ AS user_share_pct,
       total_revenue,
       """ + ratio_sql("total_revenue", "total_users") + """ AS avg_revenue_per_user,
       """ + pct_sql("retained", "total_users") + """ AS retention_rate_at_90days
FROM seg"""
