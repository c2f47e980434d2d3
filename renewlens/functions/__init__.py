"""Shared column expressions, all built from Spark's own functions."""

from renewlens.functions.columns import (
    days_between,
    mean_2dp,
    month_start,
    parse_yyyymmdd,
    pct,
    ratio_2dp,
    utc_day,
)
from renewlens.functions.labels import pathway_label, segment_label

__all__ = [
    "days_between",
    "mean_2dp",
    "month_start",
    "parse_yyyymmdd",
    "pct",
    "ratio_2dp",
    "utc_day",
    "pathway_label",
    "segment_label",
]
