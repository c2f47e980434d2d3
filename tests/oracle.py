"""Comparison of Spark results with DuckDB reference SQL over the same log files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

LOG_TABLES = ("payment_log", "payment_log_v2", "payment_log_late")

_SPARK_TO_DUCK = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "date": "DATE",
    "boolean": "BOOLEAN",
}


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LOG_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> list[str]:
    """Differences between a Spark result and the SQL's result (empty when equal)."""
    problems = []
    rel = con.sql(sql)
    duck_cols = list(rel.columns)
    duck_types = [str(t) for t in rel.types]
    duck_rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    spark_cols = df.columns
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    spark_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    if spark_cols != duck_cols:
        problems.append(f"columns differ: spark={spark_cols} sql={duck_cols}")
    for c, st, dtp in zip(spark_cols, spark_types, duck_types):
        if _SPARK_TO_DUCK.get(st, st) != dtp:
            problems.append(f"type of {c}: spark={st} sql={dtp}")
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count: spark={len(spark_rows)} sql={len(duck_rows)}")
    a = spark_rows if ordered else sorted(spark_rows, key=_key)
    b = duck_rows if ordered else sorted(duck_rows, key=_key)
    if a != b:
        diff = [(x, y) for x, y in zip(a, b) if x != y][:3]
        problems.append(f"rows differ, first differences (spark, sql): {diff}")
    return problems
