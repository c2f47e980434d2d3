"""Schemas of the raw billing logs and of the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns every billing log carries, in their declared order.
RAW_COLUMNS = (
    "msno",
    "payment_method_id",
    "payment_plan_days",
    "plan_list_price",
    "actual_amount_paid",
    "is_auto_renew",
    "transaction_date",
    "membership_expire_date",
    "is_cancel",
)

RAW_SCHEMA = T.StructType(
    [T.StructField("msno", T.StringType(), True)]
    + [T.StructField(name, T.IntegerType(), True) for name in RAW_COLUMNS[1:]]
)

# The late-corrections log adds the arrival time of each record.
LATE_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields) + [T.StructField("received_at", T.TimestampType(), True)]
)

# Columns of the clean transaction table, in order.
CLEAN_COLUMNS = (
    "msno",
    "payment_method_id",
    "payment_plan_days",
    "plan_list_price",
    "actual_amount_paid",
    "is_auto_renew",
    "is_cancel",
    "tran_date",
    "expire_date",
)

# The stored clean table keeps the expiry as billed next to the repaired one,
# so that later corrections can be ranked against the stored winner exactly.
BILLED_EXPIRE = "billed_expire_date"
