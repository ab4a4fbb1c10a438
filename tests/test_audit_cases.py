"""The capacity audit on small hand-made tables covering its edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from claimscope.operators import audit, profiling
from claimscope.plans import audit_jobs
from claimscope.sources import RAW_COLUMNS

LOADED = dt.datetime(2025, 1, 1)


def raw(spark, table, rows):
    cols = list(RAW_COLUMNS[table]) + ["_loaded_at", "_source_file"]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS[table]) + \
        ", _loaded_at timestamp_ntz, _source_file string"
    full = [tuple(r) + (None,) * (len(RAW_COLUMNS[table]) - len(r)) + (LOADED, "test.csv")
            for r in rows]
    return spark.createDataFrame(full, schema).select(*cols)


@pytest.fixture()
def tables(spark):
    operators = raw(spark, "operators", [
        ("OP1", " Equal ", "Private", " riverside", None, "Active", "10"),
        ("OP2", "Zero", "Private", "Capital", None, "Active", "0"),
        ("OP3", "Missing", "Private", "Capital", None, "Active", None),
        ("OP4", "Split", "Municipal", "Prarie", None, "Active", "10"),
        ("OP5", "Two months", "Private", "Highland", None, "Active", "5"),
        ("OP6", "Three months", "Private", "Highland", None, "Active", "5"),
        ("OP7", "Unreadable", "Private", "Highland", None, "Active", "TBD"),
    ])
    facilities = raw(spark, "facilities", [
        ("F1", "OP1"), ("F2", "OP2"), ("F3", "OP3"), ("F4a", "OP4"), ("F4b", "OP4"),
        ("F5", "OP5"), ("F6", "OP6"), ("F7", "OP7"), ("F9", "OP99"), ("F10", "OP1"),
    ])
    claims = raw(spark, "subsidy_claims", [
        ("C1", "F1", "2025-01", "10", "$1,000.00"),     # equal to the limit: no breach
        ("C2", "F2", "2025-01", "3", "300"),            # zero limit: breach, ratio NULL
        ("C3", "F3", "2025-01", "99", "9900"),          # missing limit: not judged
        ("C4", "F4a", "2025-01", "6", "600"),           # two sites under, together over
        ("C5", "F4b", "2025-01", "6", "600"),
        ("C6", "F5", "2025-01", "6", "600"), ("C7", "F5", "2025-02", "7.5", "700"),
        ("C8", "F6", "2025-01", "6", "600"), ("C9", "F6", "2025-02", "6", "600"),
        ("C10", "F6", "2025-03", "9", "see attached"), ("C11", "F6", "2025-03", "twelve", "100"),
        ("C12", "F7", "2025-01", "50", "1"),             # unreadable limit
        ("C13", "F9", "2025-01", "50", "1"),             # orphan facility: dropped
        ("C14", "F6", None, "6", "600"),                 # NULL month is its own month
    ])
    return claims, facilities, operators


def test_breach_months(spark, tables):
    usage = audit.claim_usage(*tables)
    rows = {(r["operator_id"], r["claim_month"]): r
            for r in audit.breach_month_rows(audit.breach_months(usage)).collect()}
    assert ("OP1", "2025-01") not in rows
    assert rows[("OP2", "2025-01")]["capacity_ratio"] is None
    assert not any(k[0] in ("OP3", "OP7") for k in rows)
    assert rows[("OP4", "2025-01")]["children_claimed"] == 12
    assert rows[("OP4", "2025-01")]["capacity_ratio"] == 1.2
    assert rows[("OP5", "2025-02")]["children_claimed"] == 8
    assert rows[("OP6", "2025-03")]["children_claimed"] == 9
    assert ("OP6", None) in rows


def test_persistence_threshold_and_value(spark, tables):
    breaches = audit.breach_months(audit.claim_usage(*tables))
    persistent = audit.persistent_breaches(breaches).collect()
    assert [(r["operator_id"], r["months_in_breach"]) for r in persistent] == [("OP6", 4)]
    value = audit.excess_value(breaches).collect()[0]
    # 600*1/6 + 600*1/6 + 100*4/9 (the unreadable amount adds nothing) + 600*1/6
    expected = (Decimal(100) + Decimal(100) + Decimal(400) / Decimal(9) + Decimal(100))
    assert value["est_excess_claim_value"] == expected.quantize(Decimal("0.01"))
    assert value["total_excess_children"] == 1 + 1 + 4 + 1


def test_summary_histogram_and_gap(spark, tables):
    breaches = audit.breach_months(audit.claim_usage(*tables))
    summary = audit.breach_summary(breaches).collect()
    assert [r["operator_id"] for r in summary] == ["OP6", "OP5", "OP2", "OP4"]
    assert summary[0]["breach_months"] == "2025-01, 2025-02, 2025-03"
    assert summary[0]["region"] == "HIGHLAND"
    hist = audit.breach_histogram(breaches).collect()
    assert [(r["months_in_breach"], r["num_operators"], r["histogram"]) for r in hist] == [
        (1, 2, "██"), (2, 1, "█"), (4, 1, "█")]
    gap = audit.threshold_gap(audit.breach_histogram(breaches)).collect()[0]
    assert (gap["has_gap"], gap["gap_from"], gap["gap_to"], gap["operators_below"],
            gap["operators_above"]) == (True, 3, 3, 3, 1)


def test_no_gap(spark):
    hist = spark.createDataFrame([(1, 3), (2, 1), (3, 1)], "months_in_breach long, num_operators long")
    gap = audit.threshold_gap(hist).collect()[0]
    assert gap["has_gap"] is False and gap["below_max"] is None and gap["operators_below"] is None


def test_widest_gap_wins_and_the_lower_one_on_a_tie(spark):
    hist = spark.createDataFrame([(1, 3), (4, 1), (7, 2), (9, 1)],
                                 "months_in_breach long, num_operators long")
    gap = audit.threshold_gap(hist).collect()[0]
    assert (gap["below_max"], gap["above_min"], gap["operators_below"], gap["operators_above"]) == (
        1, 4, 3, 4)


def test_not_in_with_a_null_claim_facility_is_empty(spark, tables):
    claims, facilities, operators = tables
    enrollment = raw(spark, "enrollment", [("E1", "F10", "2025-01", "Infant", "5", " 2.5 "),
                                           ("E2", "F10", "2025-02", "Infant", "5", "x")])
    under = audit.under_claiming(facilities, enrollment, claims, operators).collect()
    assert [(r["facility_id"], r["months_with_enrollment"], r["total_subsidized_children"],
             r["operator_name"]) for r in under] == [("F10", 2, 3, " Equal ")]
    assert audit.unclaimed_not_in(facilities, enrollment, claims, operators).count() == 1
    with_null = claims.unionByName(raw(spark, "subsidy_claims", [("C99", None, "2025-01")]))
    assert audit.unclaimed_not_in(facilities, enrollment, with_null, operators).count() == 0
    assert audit.under_claiming(facilities, enrollment, with_null, operators).count() == 1


def test_unassessable_and_duplicates(spark, tables):
    claims, facilities, operators = tables
    rows = profiling.unassessable(operators).collect()
    assert [(r["operator_id"], r["reason"]) for r in rows] == [("OP3", "MISSING"),
                                                               ("OP7", "UNREADABLE")]
    doubled = claims.unionByName(claims.where("claim_id = 'C1'"))
    groups = profiling.duplicate_groups(doubled, ["facility_id", "claim_month"], "claim_id").collect()
    assert {(r["facility_id"], r["claim_month"], r["claim_count"], r["claim_ids"]) for r in groups} == {
        ("F1", "2025-01", 2, "C1, C1"), ("F6", "2025-03", 2, "C10, C11")}


def test_corroboration_grades(spark, tables):
    claims, facilities, operators = tables
    suspects = audit.persistent_breaches(audit.breach_months(audit.claim_usage(*tables)), 1)
    inspections = raw(spark, "inspections", [
        ("I1", "OP6", "2025-01-02", "X", "Fail", "Capacity exceeded"),
        ("I2", "OP6", "2025-02-02", "X", "Fail", " capacity EXCEEDED "),
        ("I3", "OP5", "2025-02-02", "X", "Fail", "capacity exceeded"),
        ("I4", "OP4", "2025-02-02", "X", "Pass", None),
    ])
    grades = {r["operator_id"]: (r["inspections"], r["capacity_findings"], r["grade"])
              for r in audit.corroboration_grades(suspects, inspections).collect()}
    assert grades == {"OP6": (2, 2, "strong"), "OP5": (1, 1, "good"), "OP4": (1, 0, "none"),
                      "OP2": (0, 0, "none")}


def test_threshold_gap_reads_the_claims_once(spark, sf_small):
    plan = audit_jobs.breach_threshold_gap(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [claim_id") == 1


def test_no_breaches_have_no_gap(spark):
    empty = spark.createDataFrame([], "months_in_breach long, num_operators long")
    assert [tuple(r) for r in audit.threshold_gap(empty).collect()] == [(False,) + (None,) * 6]


def test_period_coverage_sorts_no_rows(spark):
    rows = [("2025-02", "F1"), ("2025-01", "F1"), ("2025-02", None), (None, "F2"), ("2025-02", "F1")]
    covered = profiling.period_coverage(spark.createDataFrame(rows, "month string, site string"), "t", "month", "site")
    assert [tuple(r) for r in covered.collect()] == [("t", "2025-01", "2025-02", 2, 2)]
    assert "Sort " not in covered._jdf.queryExecution().executedPlan().toString()
    nothing = spark.createDataFrame([], "month string, site string")
    assert [tuple(r) for r in profiling.period_coverage(nothing, "t", "month", "site").collect()] == \
        [("t", None, None, 0, 0)]
