"""Audits and cleaning on a hand-built dirty log with hand-derived outcomes.

The rows are made up for the test; each one exercises one rule (see the
comment on the row).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from renewlens.operators import audit, cleaning

D = dt.date

# msno, method, days, list, paid, auto, date, expiry, cancel
MAIN = [
    ("a", 41, 30, 149, 149, 1, 20160101, 20160131, 0),   # kept: ordinary row
    ("a", 41, 30, 149, 149, 1, 20160101, 20160131, 0),   # repeat within one log
    ("b", 41, 30, 149, 149, 1, 20160229, 20160330, 0),   # kept: distance 0 on a leap day
    ("b", 41, 30, 149, 149, 1, 20160229, 20160429, 0),   # outranked: distance 30
    ("c", 38, 7, 0, 0, 0, 20160301, 20160308, 0),        # outranked: free plan measured against 30
    ("c", 38, 7, 0, 0, 0, 20160301, 20160331, 0),        # kept: distance 0
    ("d", 41, 30, 149, 149, 1, 20160301, 20160329, 0),   # outranked: distance 2, earlier expiry
    ("d", 41, 30, 149, 149, 1, 20160301, 20160402, 0),   # kept: distance 2, later expiry
    ("e", 41, 30, 149, 149, 1, 20160310, 20160309, 1),   # kept, expiry repaired to 2016-04-09
    ("f", 41, 0, 0, 149, 1, 20160310, 20160305, 0),      # kept, stays inverted (no plan length)
    ("g", 38, 60, 0, 0, 0, 20160101, 20160301, 0),       # kept: flagged by the audit, not over 60
    ("h", 38, 61, 0, 0, 0, 20160101, 20160302, 0),       # invalid: free for over 60 days
    ("i", 41, 30, -1, 0, 0, 20160101, 20160131, 0),      # invalid: negative price
    (None, 41, 30, 149, 149, 1, 20160101, 20160131, 0),  # invalid: no user
    ("j", 41, 30, 149, 149, 1, None, 20160131, 0),       # invalid: no billing day
    ("k", 38, None, 0, 0, 0, 20160101, 20160131, 0),     # invalid: free with no plan length
]
SECOND = [
    ("a", 41, 30, 149, 149, 1, 20160101, 20160131, 0),   # repeat across logs
    ("l", 41, None, 149, 149, 1, 20160101, 20160301, 0),  # outranked: no distance ranks last
    ("l", 41, 30, 149, 149, 1, 20160101, 20160205, 0),   # kept: distance 5
    ("m", 41, 30, 99, 149, 1, 20160101, 20160131, 0),    # kept: overpaid a positive list price
    ("n", 41, 30, 149, 149, 1, 20160101, 20160131, 0),   # kept: wins the tie on is_cancel
    ("n", 41, 30, 149, 149, 1, 20160101, 20160131, 1),   # outranked on the tie-break
    ("o", 41, 30, 149, 149, 1, 20160101, None, 0),       # invalid: no expiry
    ("p", 38, 31, 0, 0, 0, 20160101, 20160201, 0),       # kept: 31 days is not flagged
]


def rowset(df):
    """Rows of a DataFrame as a sorted list, nulls allowed."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def merged(raw):
    return audit.merge_logs(raw(MAIN), raw(SECOND))


def test_merge_is_a_distinct_union(merged):
    assert merged.count() == 22
    assert audit.row_count(merged).first()["row_count"] == 22


def test_null_audit(merged):
    row = audit.null_audit(merged).first().asDict()
    assert row == {
        "missing_msno": 1, "missing_payment_method_id": 0, "missing_payment_plan_days": 2,
        "missing_plan_list_price": 0, "missing_actual_amount_paid": 0, "missing_is_auto_renew": 0,
        "missing_transaction_date": 1, "missing_membership_expire_date": 1, "missing_is_cancel": 0,
    }


def test_duplicate_keys_and_lookup(merged):
    dups = {(r.msno, r.duplicate_count) for r in audit.duplicate_keys(merged).collect()}
    assert dups == {("b", 2), ("c", 2), ("d", 2), ("l", 2), ("n", 2)}
    rows = audit.lookup_user_day(merged, "b", 20160229).collect()
    assert sorted(r.membership_expire_date for r in rows) == [20160330, 20160429]
    assert audit.lookup_user_day(merged, "b ", 20160229).count() == 0


def test_inverted_dates(merged):
    assert audit.parse_dates(merged).count() == 20
    assert audit.inverted_date_count(merged).first()[0] == 2
    sample = audit.inverted_date_sample(merged).collect()
    assert [r.msno for r in sample] == ["e", "f"]
    gaps = {(r.date_gap_days, r.frequency) for r in audit.inverted_gap_histogram(merged).collect()}
    assert gaps == {(1, 1), (5, 1)}


def test_price_audits(merged):
    assert tuple(audit.price_anomaly_counts(merged).first()) == (1, 2, 3)
    hist = {(r.payment_plan_days, r["count"]) for r in audit.long_free_plan_histogram(merged).collect()}
    assert hist == {(60, 1), (61, 1)}
    assert audit.overpaid_listed_count(merged).first()[0] == 1
    assert [r.msno for r in audit.overpaid_listed_rows(merged).collect()] == ["m"]
    assert audit.overpaid_zero_list_count(merged).first()[0] == 1


def test_price_anomaly_counts_are_null_on_empty_input(raw):
    empty = audit.merge_logs(raw([]))
    assert tuple(audit.price_anomaly_counts(empty).first()) == (None, None, None)
    assert audit.audit_report(empty).first()["row_count"] == 0


def test_audit_report_agrees_with_single_audits(merged):
    report = audit.audit_report(merged).first().asDict()
    assert report["row_count"] == 22
    assert report["missing_msno"] == 1 and report["missing_payment_plan_days"] == 2
    assert report["invalid_dates_count"] == 2
    assert (report["negative_prices"], report["free_plan_anomaly"], report["paid_greater_than_list"]) == (1, 2, 3)
    assert (report["total_group_a"], report["total_group_b"]) == (1, 1)
    assert report["duplicate_keys"] == 5


def test_filter_and_quarantine_partition_the_log(merged):
    valid = cleaning.filter_valid(merged)
    quarantined = cleaning.quarantine_invalid_rows(merged)
    assert valid.count() == 16
    assert valid.count() + quarantined.count() == merged.count()
    reasons = {r.msno: r.reject_reason for r in quarantined.collect()}
    assert reasons == {"h": "long_free_plan", "i": "bad_list_price", None: "missing_user",
                       "j": "missing_transaction_date", "k": "long_free_plan", "o": "missing_expire_date"}


def test_clean_table_keeps_the_expected_rows(merged):
    clean = {r.msno: r for r in cleaning.clean_from_merged(merged).collect()}
    assert sorted(clean) == ["a", "b", "c", "d", "e", "f", "g", "l", "m", "n", "p"]
    assert clean["b"].expire_date == D(2016, 3, 30)
    assert clean["c"].expire_date == D(2016, 3, 31)
    assert clean["d"].expire_date == D(2016, 4, 2)
    assert clean["e"].expire_date == D(2016, 4, 9) and clean["e"].is_cancel == 1
    assert clean["f"].expire_date == D(2016, 3, 5)
    assert clean["l"].expire_date == D(2016, 2, 5)
    assert clean["n"].is_cancel == 0


def test_losers_complete_the_valid_rows(merged):
    valid = cleaning.filter_valid(merged)
    kept = cleaning.dedup_closest_term(valid)
    losers = cleaning.dedup_losers(valid)
    assert kept.count() + losers.count() == valid.count()
    by_user = {r.msno: (r.expire_date, r.kept_expire_date) for r in losers.collect()}
    assert by_user["b"] == (D(2016, 4, 29), D(2016, 3, 30))
    assert by_user["l"] == (D(2016, 3, 1), D(2016, 2, 5))


def test_repair_report_and_validation(merged):
    kept = cleaning.dedup_closest_term(cleaning.filter_valid(merged))
    assert tuple(cleaning.expiry_repair_report(kept).first()) == (2, 1, 1)
    report = cleaning.clean_table_validation(cleaning.clean_from_merged(merged)).first()
    assert report["row_count"] == 11 and report["still_inverted"] == 1
    assert cleaning.validation_failures(report) == []


def test_validation_flags_a_broken_table(merged):
    clean = cleaning.clean_from_merged(merged)
    broken = clean.unionByName(clean.where(F.col("msno") == "a"))
    failures = cleaning.validation_failures(cleaning.clean_table_validation(broken).first())
    assert failures == ["duplicate_keys"]


def test_dedup_does_not_depend_on_input_order(merged):
    expected = rowset(cleaning.clean_from_merged(merged))
    shuffled = merged.repartition(5).orderBy(F.rand(3))
    assert rowset(cleaning.clean_from_merged(shuffled)) == expected


def test_invalid_calendar_day_fails_strict_parse(raw):
    bad = audit.merge_logs(raw([("z", 41, 30, 149, 149, 1, 20150229, 20150331, 0)]))
    with pytest.raises(Exception):
        audit.parse_dates(bad).collect()
    assert audit.parse_dates(bad, strict=False).count() == 0


def test_corrections_merge_equals_a_full_rebuild(raw):
    main = raw(MAIN)
    late = raw([
        ("b", 41, 30, 149, 149, 1, 20160229, 20160329, 0),   # distance 1: loses to the stored row
        ("c", 38, 7, 0, 0, 0, 20160301, 20160331, 1),        # ties the stored row, cancels: loses
        ("d", 41, 30, 149, 149, 1, 20160301, 20160331, 0),   # distance 0: replaces the stored row
        ("q", 41, 30, 149, 149, 1, 20160401, 20160501, 0),   # a new user and day
        ("h", 38, 61, 0, 0, 0, 20160101, 20160302, 0),       # invalid: ignored
    ])
    stored = cleaning.stored_clean_from_merged(audit.merge_logs(main, raw(SECOND)))
    once = cleaning.merge_corrections(stored, late)
    twice = cleaning.merge_corrections(once, late)
    rebuilt = cleaning.stored_clean_from_merged(audit.merge_logs(main, raw(SECOND), late))
    assert rowset(once) == rowset(rebuilt)
    assert rowset(twice) == rowset(once)
