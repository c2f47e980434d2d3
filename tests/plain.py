"""The clean table and merged log as plain Python rows, for tests that work results out again without Spark."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from functools import cache

from pyspark.sql import Row, SparkSession

from renewlens.plans.delivery import Delivery
from tests.conftest import data_dir

GRACE = dt.timedelta(days=30)


@cache
def clean_rows(spark: SparkSession, name: str) -> list[Row]:
    return sorted(Delivery(spark, data_dir(name)).clean().collect(), key=lambda r: (r.msno, r.tran_date))


def by_user(rows: list[Row]) -> dict[str, list[Row]]:
    """Rows of each user in billing order."""
    users = defaultdict(list)
    for row in sorted(rows, key=lambda r: r.tran_date):
        users[row.msno].append(row)
    return users


def pct(n: int, d: int) -> float:
    """100 * n / d with two decimals, halves upward."""
    return (20000 * n + d) // (2 * d) / 100


def month(day: dt.date) -> dt.date:
    return day.replace(day=1)
