"""Merging the raw billing logs and auditing the merged log.

The merged log is the distinct union of the raw logs: a record delivered
twice, within one log or across logs, counts once. The audits describe its
defects (missing values, rival records for one user and day, inverted dates,
price anomalies) before any row is cleaned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.functions import days_between, parse_yyyymmdd
from renewlens.functions.columns import parse_yyyymmdd_text
from renewlens.schema import RAW_COLUMNS
from renewlens.settings import DEFAULTS, Settings

DAY_KEY = ("msno", "transaction_date")


def merge_logs(*logs: DataFrame) -> DataFrame:
    """Distinct union of billing logs on the nine raw columns (null equals null).

    Columns are matched by name. The distinct is a hash aggregate on all
    nine columns with a map-side partial step, so repeats inside one input
    partition collapse before the shuffle and a hot user spreads over many
    reducers (its records differ in date, amount or flags).
    """
    parts = [log.select(*RAW_COLUMNS) for log in logs]
    return reduce(DataFrame.unionByName, parts).distinct()


def row_count(merged: DataFrame) -> DataFrame:
    """One row: the number of rows of the merged log."""
    return merged.agg(F.count(F.lit(1)).alias("row_count"))


def null_audit(merged: DataFrame, columns: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """One row with ``missing_<col>``: rows whose column is null, per column."""
    return merged.agg(*[F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in columns])


def duplicate_keys(merged: DataFrame, keys: tuple[str, ...] = DAY_KEY) -> DataFrame:
    """Keys held by more than one row, with their row count, largest first.

    Null is a key value of its own. The partial aggregate keeps a hot key
    from flooding one reducer.
    """
    return (
        merged.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
        .orderBy(F.col("duplicate_count").desc())
    )


def lookup_user_day(merged: DataFrame, msno: str, day: int) -> DataFrame:
    """Every merged row of one user (exact, case-sensitive id) on one billing day."""
    return merged.where((F.col("msno") == F.lit(msno)) & (F.col("transaction_date") == F.lit(day)))


def lookup_busiest_duplicate(merged: DataFrame) -> DataFrame:
    """Rows of the duplicated (user, day) key with the most rows.

    The key is picked from :func:`duplicate_keys` (ties by user id, then
    day) as a one-row table, which is then joined to the merged log; the
    broadcast side is a single row by construction.
    """
    key = (
        duplicate_keys(merged)
        .where(F.col("msno").isNotNull() & F.col("transaction_date").isNotNull())
        .orderBy(F.col("duplicate_count").desc(), "msno", "transaction_date")
        .limit(1)
        .select(*DAY_KEY)
    )
    return merged.join(F.broadcast(key), list(DAY_KEY), "left_semi").select(*RAW_COLUMNS)


def parse_dates(merged: DataFrame, strict: bool = True) -> DataFrame:
    """Rows with both dates present, plus ``tran_date`` and ``expire_date`` as dates.

    A present date that is not a real calendar day fails the job unless
    ``strict`` is off, in which case that row is dropped.
    """
    out = merged.where(
        F.col("transaction_date").isNotNull() & F.col("membership_expire_date").isNotNull()
    ).withColumns(
        {
            "tran_date": parse_yyyymmdd("transaction_date", strict),
            "expire_date": parse_yyyymmdd("membership_expire_date", strict),
        }
    )
    if not strict:
        out = out.where(F.col("tran_date").isNotNull() & F.col("expire_date").isNotNull())
    return out


def _inverted(merged: DataFrame) -> DataFrame:
    return parse_dates(merged).where(F.expr("expire_date < tran_date"))


def inverted_date_count(merged: DataFrame) -> DataFrame:
    """One row: rows whose expiry is strictly before their billing day."""
    parsed = parse_dates(merged)
    return parsed.agg(_count_if("expire_date < tran_date").alias("invalid_dates_count"))


def inverted_date_sample(merged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The first rows with inverted dates, sorted on all shown columns.

    A distributed top-k: each partition keeps its best rows, so only
    ``sample_size`` rows per partition reach the final merge.
    """
    cols = ["msno", "tran_date", "expire_date", "plan_list_price",
            "actual_amount_paid", "payment_plan_days"]
    return (
        _inverted(merged)
        .select(*cols)
        .orderBy(*[F.col(c).asc_nulls_last() for c in cols])
        .limit(settings.sample_size)
    )


def inverted_gap_histogram(merged: DataFrame) -> DataFrame:
    """Rows with inverted dates counted by how many days the expiry precedes the billing day."""
    return (
        _inverted(merged)
        .groupBy(days_between("expire_date", "tran_date").alias("date_gap_days"))
        .agg(F.count(F.lit(1)).alias("frequency"))
        .orderBy("date_gap_days")
    )


NEGATIVE_PRICE = "plan_list_price < 0 OR actual_amount_paid < 0"
OVERPAID = "actual_amount_paid > plan_list_price"
OVERPAID_LISTED = "actual_amount_paid > plan_list_price AND plan_list_price > 0"
OVERPAID_ZERO_LIST = "actual_amount_paid > plan_list_price AND plan_list_price = 0"


def _long_free_plan(days: int) -> str:
    return f"plan_list_price = 0 AND payment_plan_days > {days}"


def _sum_flag(cond: str):
    return F.expr(f"sum(CASE WHEN {cond} THEN 1 ELSE 0 END)")


def _count_if(cond: str):
    return F.expr(f"count_if({cond})")


def price_anomaly_counts(merged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row of three overlapping anomaly counts (null on an empty log).

    ``negative_prices``: a negative list price or amount; ``free_plan_anomaly``:
    a free plan longer than the audit limit; ``paid_greater_than_list``:
    amount above list price. A comparison with a null operand is not met.
    """
    return merged.agg(
        _sum_flag(NEGATIVE_PRICE).alias("negative_prices"),
        _sum_flag(_long_free_plan(settings.audit_free_plan_days)).alias("free_plan_anomaly"),
        _sum_flag(OVERPAID).alias("paid_greater_than_list"),
    )


def long_free_plan_histogram(merged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Free plans longer than the audit limit, counted by plan length."""
    return (
        merged.where(F.expr(_long_free_plan(settings.audit_free_plan_days)))
        .groupBy("payment_plan_days")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("payment_plan_days")
    )


def overpaid_listed_count(merged: DataFrame) -> DataFrame:
    """One row: rows paying more than a positive list price."""
    return merged.agg(_count_if(OVERPAID_LISTED).alias("total_group_a"))


def overpaid_listed_rows(merged: DataFrame) -> DataFrame:
    """The rows :func:`overpaid_listed_count` counts, for inspection (repeats kept)."""
    return merged.where(F.expr(OVERPAID_LISTED)).select(
        "msno", "plan_list_price", "actual_amount_paid", "payment_plan_days", "is_auto_renew"
    )


def overpaid_zero_list_count(merged: DataFrame) -> DataFrame:
    """One row: rows paying something on a zero list price."""
    return merged.agg(_count_if(OVERPAID_ZERO_LIST).alias("total_group_b"))


AUDIT_COLUMNS = (
    "row_count",
    *[f"missing_{c}" for c in RAW_COLUMNS],
    "invalid_dates_count",
    "negative_prices",
    "free_plan_anomaly",
    "paid_greater_than_list",
    "total_group_a",
    "total_group_b",
    "duplicate_keys",
)


def audit_report(merged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One-row data-quality report over the merged log, in a single pass.

    All counters are first summed per (user, billing day) -- a partial
    aggregate that also yields the rows per key -- and then once more
    globally, where a key with more than one row adds one duplicate. One
    scan and one shuffle of per-key counters replace a scan per audit.
    Every count is 0 when nothing qualifies.
    """
    inverted = (
        "transaction_date IS NOT NULL AND membership_expire_date IS NOT NULL AND "
        f"({parse_yyyymmdd_text('membership_expire_date')}) < ({parse_yyyymmdd_text('transaction_date')})"
    )
    row_flags = {
        **{f"missing_{c}": f"{c} IS NULL" for c in RAW_COLUMNS if c not in DAY_KEY},
        "invalid_dates_count": inverted,
        "negative_prices": NEGATIVE_PRICE,
        "free_plan_anomaly": _long_free_plan(settings.audit_free_plan_days),
        "paid_greater_than_list": OVERPAID,
        "total_group_a": OVERPAID_LISTED,
        "total_group_b": OVERPAID_ZERO_LIST,
    }
    per_key = merged.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        *[_count_if(cond).alias(name) for name, cond in row_flags.items()],
    )
    totals = {
        "row_count": "sum(n)",
        "missing_msno": "sum(CASE WHEN msno IS NULL THEN n END)",
        "missing_transaction_date": "sum(CASE WHEN transaction_date IS NULL THEN n END)",
        **{name: f"sum({name})" for name in row_flags},
        "duplicate_keys": "count_if(n > 1)",
    }
    return per_key.agg(
        *[F.expr(f"CAST(coalesce({totals[c]}, 0) AS BIGINT)").alias(c) for c in AUDIT_COLUMNS]
    )


# --- Reference SQL (DuckDB) ---------------------------------------------------
# The views payment_log and payment_log_v2 hold the raw logs.

MAIN_LOGS = ("payment_log", "payment_log_v2")
ALL_LOGS = ("payment_log", "payment_log_v2", "payment_log_late")
_RAW_LIST = ", ".join(RAW_COLUMNS)


def merged_log_sql(tables: tuple[str, ...] = MAIN_LOGS, name: str = "merged") -> str:
    """CTE ``name``: the distinct union of the given log views."""
    union = "\n    UNION\n".join(f"    SELECT {_RAW_LIST} FROM {t}" for t in tables)
    return f"{name} AS (\n{union}\n)"


MERGED_LOG_SQL = merged_log_sql()

PARSED_LOG_SQL = MERGED_LOG_SQL + """,
parsed AS (
    SELECT *,
           CAST(strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) AS tran_date,
           CAST(strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE) AS expire_date
    FROM merged
    WHERE transaction_date IS NOT NULL AND membership_expire_date IS NOT NULL
)"""

MERGED_ROWS_SQL = "WITH " + MERGED_LOG_SQL + "\nSELECT * FROM merged"

ROW_COUNT_SQL = "WITH " + MERGED_LOG_SQL + "\nSELECT count(*) AS row_count FROM merged"

NULL_AUDIT_SQL = "WITH " + MERGED_LOG_SQL + "\nSELECT " + ",\n       ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS missing_{c}" for c in RAW_COLUMNS
) + "\nFROM merged"

DUPLICATE_KEYS_SQL = "WITH " + MERGED_LOG_SQL + """
SELECT msno, transaction_date, count(*) AS duplicate_count
FROM merged
GROUP BY msno, transaction_date
HAVING count(*) > 1
ORDER BY duplicate_count DESC"""

LOOKUP_BUSIEST_DUPLICATE_SQL = "WITH " + MERGED_LOG_SQL + """,
busiest AS (
    SELECT msno, transaction_date
    FROM merged
    WHERE msno IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY msno, transaction_date
    HAVING count(*) > 1
    ORDER BY count(*) DESC, msno, transaction_date
    LIMIT 1
)
SELECT m.* FROM merged m JOIN busiest b USING (msno, transaction_date)"""

PARSE_DATES_SQL = "WITH " + PARSED_LOG_SQL + "\nSELECT * FROM parsed"

INVERTED_DATE_COUNT_SQL = "WITH " + PARSED_LOG_SQL + """
SELECT count(*) FILTER (WHERE expire_date < tran_date) AS invalid_dates_count FROM parsed"""

INVERTED_DATE_SAMPLE_SQL = "WITH " + PARSED_LOG_SQL + """
SELECT msno, tran_date, expire_date, plan_list_price, actual_amount_paid, payment_plan_days
FROM parsed
WHERE expire_date < tran_date
ORDER BY msno NULLS LAST, tran_date NULLS LAST, expire_date NULLS LAST,
         plan_list_price NULLS LAST, actual_amount_paid NULLS LAST, payment_plan_days NULLS LAST
LIMIT 10"""

INVERTED_GAP_HISTOGRAM_SQL = "WITH " + PARSED_LOG_SQL + """
SELECT CAST(date_diff('day', expire_date, tran_date) AS INTEGER) AS date_gap_days,
       count(*) AS frequency
FROM parsed
WHERE expire_date < tran_date
GROUP BY 1
ORDER BY 1"""

PRICE_ANOMALY_COUNTS_SQL = "WITH " + MERGED_LOG_SQL + """
SELECT CAST(sum(CASE WHEN plan_list_price < 0 OR actual_amount_paid < 0 THEN 1 ELSE 0 END) AS BIGINT)
           AS negative_prices,
       CAST(sum(CASE WHEN plan_list_price = 0 AND payment_plan_days > 31 THEN 1 ELSE 0 END) AS BIGINT)
           AS free_plan_anomaly,
       CAST(sum(CASE WHEN actual_amount_paid > plan_list_price THEN 1 ELSE 0 END) AS BIGINT)
           AS paid_greater_than_list
FROM merged"""

LONG_FREE_PLAN_HISTOGRAM_SQL = "WITH " + MERGED_LOG_SQL + """
SELECT payment_plan_days, count(*) AS count
FROM merged
WHERE plan_list_price = 0 AND payment_plan_days > 31
GROUP BY payment_plan_days
ORDER BY payment_plan_days"""

OVERPAID_LISTED_COUNT_SQL = "WITH " + MERGED_LOG_SQL + """
SELECT count(*) FILTER (WHERE actual_amount_paid > plan_list_price AND plan_list_price > 0)
       AS total_group_a
FROM merged"""

OVERPAID_LISTED_ROWS_SQL = "WITH " + MERGED_LOG_SQL + """
SELECT msno, plan_list_price, actual_amount_paid, payment_plan_days, is_auto_renew
FROM merged
WHERE actual_amount_paid > plan_list_price AND plan_list_price > 0"""

OVERPAID_ZERO_LIST_COUNT_SQL = "WITH " + MERGED_LOG_SQL + """
SELECT count(*) FILTER (WHERE actual_amount_paid > plan_list_price AND plan_list_price = 0)
       AS total_group_b
FROM merged"""

AUDIT_REPORT_SQL = "WITH " + MERGED_LOG_SQL + """,
dups AS (
    SELECT count(*) AS duplicate_keys
    FROM (SELECT 1 FROM merged GROUP BY msno, transaction_date HAVING count(*) > 1)
)
SELECT count(*) AS row_count,
""" + "".join(
    f"       count(*) FILTER (WHERE {c} IS NULL) AS missing_{c},\n" for c in RAW_COLUMNS
) + """       count(*) FILTER (WHERE transaction_date IS NOT NULL AND membership_expire_date IS NOT NULL
           AND strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d')
               < strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d')) AS invalid_dates_count,
       count(*) FILTER (WHERE plan_list_price < 0 OR actual_amount_paid < 0) AS negative_prices,
       count(*) FILTER (WHERE plan_list_price = 0 AND payment_plan_days > 31) AS free_plan_anomaly,
       count(*) FILTER (WHERE actual_amount_paid > plan_list_price) AS paid_greater_than_list,
       count(*) FILTER (WHERE actual_amount_paid > plan_list_price AND plan_list_price > 0)
           AS total_group_a,
       count(*) FILTER (WHERE actual_amount_paid > plan_list_price AND plan_list_price = 0)
           AS total_group_b,
       (SELECT duplicate_keys FROM dups) AS duplicate_keys
FROM merged"""
