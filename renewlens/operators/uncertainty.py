"""How far chance moves retention figures, and which billing days it doesn't explain.

Both work on summaries that stay small however many users and records there
are: a row for each reported frequency, and one for each calendar day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.functions import parse_yyyymmdd
from renewlens.operators.profiles import user_totals
from renewlens.settings import DEFAULTS, Settings


def retention_intervals(clean: DataFrame, settings: Settings = DEFAULTS, redraws: int = 20_000, seed: int = 1) -> DataFrame:
    """90-day retention by frequency with the range that chance explains, and how sure the two milestones are.

    A redraw picks as many users as there are, with replacement, and works out the curve and
    its milestones anew. All that matters of a user is their frequency and whether they were retained, so a redraw
    is one multinomial draw of the numbers of such users, with the same result as picking users one by one.
    95% of redraws lie from ``low_pct`` to ``high_pct``. The shares are those of redraws in which the frequency is the milestone.
    """
    users = user_totals(clean).select(
        F.when(F.col("frequency") <= settings.max_report_frequency, F.col("frequency")).alias("total_freq"),
        (F.col("lifespan_days") >= settings.retention_horizon_days).alias("retained"),
    )
    counts = users.groupBy("total_freq").agg(F.count("*").alias("users"), F.count_if("retained").alias("retained")).toPandas()
    schema = "total_freq long, total_users long, retention_rate_at_90days double, low_pct double, high_pct double, aha_share double, saturation_share double"
    curve = counts.dropna().sort_values("total_freq")
    if curve.empty:
        return clean.sparkSession.createDataFrame([], schema)
    rest = int(counts["users"].sum() - curve["users"].sum())
    held = np.array([*curve["retained"], *(curve["users"] - curve["retained"]), rest], np.int64)
    drawn = np.random.default_rng(seed).multinomial(held.sum(), held / held.sum(), redraws)
    stayed, left = drawn[:, : len(curve)], drawn[:, len(curve) : -1]
    rates = _hundredths(stayed, stayed + left)
    aha, saturation = _milestones(rates, settings)
    rows = []
    for i, (freq, users_, retained) in enumerate(curve[["total_freq", "users", "retained"]].astype(int).itertuples(index=False)):
        low, high = np.nanquantile(rates[:, i], [0.025, 0.975], method="inverted_cdf") / 100
        rate = float(_hundredths(np.array(retained), np.array(users_))) / 100
        rows.append((freq, users_, rate, float(low), float(high), float((aha == i).mean()), float((saturation == i).mean())))
    return clean.sparkSession.createDataFrame(rows, schema)


def _hundredths(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """The percentage in hundredths, halves upward; NaN where the whole is 0."""
    return np.where(whole > 0, (20_000 * part + whole) // np.maximum(2 * whole, 1), np.nan)


def _milestones(rates: np.ndarray, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """For each row of rates, the column of the largest rise and the first saturated one; -1 if there is none."""
    rises, before = np.full(rates.shape, -np.inf), rates[:, 0]
    for i in range(1, rates.shape[1]):
        rises[:, i] = np.nan_to_num(rates[:, i] - before, nan=-np.inf)
        before = np.where(np.isnan(rates[:, i]), before, rates[:, i])
    full = rates >= 100 * settings.saturation_rate_pct
    return np.where(rises.max(1) > 0, rises.argmax(1), -1), np.where(full.any(1), full.argmax(1), -1)


def unusual_billing_days(merged: DataFrame, reach: int = 35, limit: float = 3.0) -> DataFrame:
    """Records of every calendar day beside the number to expect from the days around it.

    Expected is a smooth curve through the other days within ``reach`` days, which follows growth and season, times the
    weekday's usual share. A day is unusual if it lies more than ``limit`` standard deviations of a
    count of independent events away, allowing for the curve's own uncertainty. Unusual days don't shape the curve.
    """
    day = parse_yyyymmdd("transaction_date")
    counts = merged.where("transaction_date IS NOT NULL").groupBy(day.alias("day")).agg(F.count("*").alias("records"))
    span = counts.agg(F.min("day").alias("a"), F.max("day").alias("b")).select(F.expr("explode(sequence(a, b))").alias("day"))
    daily = span.join(counts, "day", "left").select("day", F.coalesce("records", F.lit(0).cast("long")).alias("records"))

    def judge(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        weekday = pd.to_datetime(days["day"]).dt.weekday.to_numpy()
        days["expected_records"], days["unusual"] = expected_counts(days["records"].to_numpy(float), weekday, reach, limit)
        return days

    schema = "day date, records long, expected_records double, unusual boolean"
    return daily.groupBy(F.lit("calendar")).applyInPandas(judge, schema).orderBy("day")


def expected_counts(counts: np.ndarray, weekday: np.ndarray, reach: int = 35, limit: float = 3.0) -> tuple[np.ndarray, np.ndarray]:
    """The number to expect on each day from the others, and whether the day's own is further off than chance explains."""
    n = len(counts)
    usual, share = np.ones(n, bool), np.ones(7)
    expected, spread = np.zeros(n), np.ones(n)
    for _ in range(6):
        level = counts / share[weekday]
        for i in range(n):
            near = np.arange(max(0, i - reach), min(n, i + reach + 1))
            near = near[usual[near] & (near != i)]
            if not len(near):
                near = np.delete(np.arange(n), i)
            expected[i], spread[i] = _local_value(near - i, level[near], reach) if len(near) else (counts[i], 1.0)
        for d in range(7):
            here = usual & (weekday == d)
            if expected[here].sum() > 0:
                share[d] = max(counts[here].sum() / expected[here].sum(), 1e-3)
        fitted = expected * share[weekday]
        # Twice the square root of a count has a standard deviation of about one, however large it is.
        apart = 2 * np.abs(np.sqrt(counts + 0.375) - np.sqrt(fitted + 0.375)) / np.sqrt(1 + spread)
        if (usual == (apart <= limit)).all():
            break
        usual = apart <= limit
    return fitted, ~usual


def _local_value(place: np.ndarray, level: np.ndarray, reach: int) -> tuple[float, float]:
    """Value at 0 of the parabola (a line or the mean for few days) nearest to ``level``, and its variance for a variance of one."""
    weight = np.maximum(1 - (np.abs(place) / (max(reach, np.abs(place).max()) + 1.0)) ** 3, 0) ** 3
    powers = np.vander(place / reach, 3 if len(place) > 6 else 1, increasing=True)
    pull = np.linalg.pinv(powers * np.sqrt(weight)[:, None])[0] * np.sqrt(weight)
    return max(float(pull @ level), 0.0), float(pull @ pull)
