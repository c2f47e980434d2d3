"""Segment and payment-pathway labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from renewlens.settings import (
    DEFAULTS,
    SEGMENT_AT_RISK,
    SEGMENT_REGULAR,
    SEGMENT_VIP,
    Settings,
)

OTHER_PATHWAY = "Other Pathways / Dropouts"

# Payment pathways over the first three amounts: (first, second, third, label).
# "0" is a free payment, ">0" a paid one and None no third payment. Any
# combination not listed (one payment only, or paid-free-free) is OTHER_PATHWAY.
PATHWAYS = (
    ("0", "0", "0", "Branch A1: 1st(0) -> 2nd(0) -> 3rd(0)"),
    ("0", "0", ">0", "Branch A2: 1st(0) -> 2nd(0) -> 3rd(>0)"),
    ("0", "0", None, "Branch A3: 1st(0) -> 2nd(0) -> Churn (No 3rd)"),
    ("0", ">0", ">0", "Branch B1: 1st(0) -> 2nd(>0) -> 3rd(>0)"),
    ("0", ">0", "0", "Branch B2: 1st(0) -> 2nd(>0) -> 3rd(0)"),
    ("0", ">0", None, "Branch B3: 1st(0) -> 2nd(>0) -> Churn (No 3rd)"),
    (">0", ">0", ">0", "Branch C1: 1st(>0) -> 2nd(>0) -> 3rd(>0)"),
    (">0", ">0", "0", "Branch C2: 1st(>0) -> 2nd(>0) -> 3rd(0)"),
    (">0", ">0", None, "Branch C3: 1st(>0) -> 2nd(>0) -> Churn (No 3rd)"),
    (">0", "0", ">0", "Branch D1: 1st(>0) -> 2nd(0) -> 3rd(>0)"),
    (">0", "0", None, "Branch D2: 1st(>0) -> 2nd(0) -> Churn (No 3rd)"),
)

# Group labels of the third-payment comparison.
THIRD_PAYMENT_GROUPS = (
    "Branch A2: Started Free (0), Converted to Paid at Txn 3",
    "Branch C1: Paid from Txn 1, 2, and 3",
)


def segment_label_text(frequency: str, settings: Settings = DEFAULTS) -> str:
    """SQL text of :func:`segment_label`."""
    f = f"({frequency})"
    return (f"CASE WHEN {f} >= {settings.vip_min_frequency} THEN '{SEGMENT_VIP}' "
            f"WHEN {f} >= {settings.regular_min_frequency} THEN '{SEGMENT_REGULAR}' "
            f"ELSE '{SEGMENT_AT_RISK}' END")


def segment_label(frequency: str, settings: Settings = DEFAULTS) -> Column:
    """Fixed frequency segment of a user's lifetime transaction count."""
    return F.expr(segment_label_text(frequency, settings))


def _matches(c: str, kind: str | None) -> str:
    if kind is None:
        return f"{c} IS NULL"
    return f"{c} = 0" if kind == "0" else f"{c} > 0"


def pathway_label(t1: str, t2: str, t3: str) -> Column:
    """Pathway label of a user's first three amounts (null = no such payment)."""
    cols = [f"({c})" for c in (t1, t2, t3)]
    branches = " ".join(
        f"WHEN {_matches(cols[0], a)} AND {_matches(cols[1], b)} AND {_matches(cols[2], c)} THEN '{label}'"
        for a, b, c, label in PATHWAYS
    )
    return F.expr(f"CASE {branches} ELSE '{OTHER_PATHWAY}' END")
