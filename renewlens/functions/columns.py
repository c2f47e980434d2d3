"""Date parsing and exact rounding expressions.

Helpers take Spark SQL expressions as text (a column name is the simplest
one) and return a ``Column`` parsed in one call, so building a plan costs a
single round trip to the JVM per expression. The expressions use built-in
functions only and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _p(e: str) -> str:
    return f"({e})"


def parse_yyyymmdd_text(e: str, strict: bool = True) -> str:
    """SQL text of :func:`parse_yyyymmdd`."""
    v = _p(e)
    y, m, d = f"({v} div 10000)", f"(({v} div 100) % 100)", f"({v} % 100)"
    bad = (f"raise_error(concat('not a calendar day (yyyyMMdd): ', cast({v} AS STRING)))"
           if strict else "CAST(NULL AS DATE)")
    return (
        f"CASE WHEN {v} IS NULL THEN CAST(NULL AS DATE) "
        f"WHEN NOT ({y} BETWEEN 1000 AND 9999 AND {m} BETWEEN 1 AND 12) THEN {bad} "
        f"WHEN {d} BETWEEN 1 AND day(last_day(make_date({y}, {m}, 1))) THEN make_date({y}, {m}, {d}) "
        f"ELSE {bad} END"
    )


def parse_yyyymmdd(e: str, strict: bool = True) -> Column:
    """Calendar day named by a ``yyyyMMdd`` integer expression.

    The day is built arithmetically from its year, month and day digits
    (about ten times cheaper than formatting and parsing text). In strict
    mode a non-null value that is not a real calendar day fails the job,
    whatever the session's ANSI setting; in lenient mode it becomes null.
    """
    return F.expr(parse_yyyymmdd_text(e, strict))


def days_between(start: str, end: str) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.expr(f"datediff({_p(end)}, {_p(start)})")


def month_start(e: str) -> Column:
    """First day of the month holding the date expression, as a date."""
    return F.expr(f"trunc({_p(e)}, 'MM')")


def pct_text(n: str, d: str) -> str:
    """SQL text of :func:`pct`."""
    n, d = f"CAST({_p(n)} AS BIGINT)", f"CAST({_p(d)} AS BIGINT)"
    return f"CASE WHEN {d} <> 0 THEN CAST((20000 * {n} + {d}) div (2 * {d}) AS DOUBLE) / 100.0D END"


def pct(n: str, d: str) -> Column:
    """``100 * n / d`` rounded to two decimals, exact halves upward.

    Computed with integer division so that halves round the same way on
    every engine: ``((20000 * n + d) div (2 * d)) / 100``. Null when ``d``
    is 0 or null. Meant for non-negative integer counts and sums.
    """
    return F.expr(pct_text(n, d))


def ratio_2dp_text(total: str, count: str) -> str:
    """SQL text of :func:`ratio_2dp`."""
    t, c = f"CAST({_p(total)} AS BIGINT)", f"CAST({_p(count)} AS BIGINT)"
    return f"CASE WHEN {c} <> 0 THEN CAST((200 * {t} + {c}) div (2 * {c}) AS DOUBLE) / 100.0D END"


def ratio_2dp(total: str, count: str) -> Column:
    """``total / count`` rounded to two decimals, exact halves upward.

    ``total`` is a non-negative integer sum; null when ``count`` is 0.
    """
    return F.expr(ratio_2dp_text(total, count))


def mean_2dp(e: str) -> Column:
    """Aggregate: mean of a non-negative integer expression, two decimals, halves up."""
    return F.expr(ratio_2dp_text(f"sum({_p(e)})", f"count({_p(e)})"))


def utc_day(e: str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.expr(f"date_from_unix_date(CAST(floor(unix_seconds({_p(e)}) / 86400) AS INT))")
