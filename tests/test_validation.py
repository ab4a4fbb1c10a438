"""Type rules for raw claims and enrollment, and the split into typed and quarantined rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from claimscope.operators import audit, validation
from claimscope.plans import operations_jobs
from claimscope.sources import RAW_COLUMNS, Tables

LOADED = dt.datetime(2025, 3, 1)


def claims(spark, rows):
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS["subsidy_claims"]) + \
        ", _loaded_at timestamp_ntz, _source_file string"
    return spark.createDataFrame([r + (LOADED, "f.csv") for r in rows], schema)


def test_claim_rules_on_hand_made_rows(spark):
    df = claims(spark, [
        ("C1", "F1", "2025-01", "12.0", "$1,200.50", "01/31/2025", "Approved"),   # passes
        ("C2", "F1", "2025-01", "12.5", "1200", "2025-01-31", "Approved"),        # bad children
        ("C3", "F1", "2025-13", "-1", "see attached", "31-01-2025", None),         # month, amount
        ("C4", "F1", "2025-01", None, None, "2025-02-30", "Pending"),             # date, missing
        ("C5", None, None, " 7 ", " 10.5 ", None, None),                           # NULLs pass
        ("C6", None, None, "12345678901234567890", "12345678901.00", None, None),   # too large to store
    ])
    failing = {r["claim_id"]: r["reasons"] for r in validation.failing_claims(df).collect()}
    assert failing == {"C2": ["BAD_CHILDREN"], "C3": ["BAD_AMOUNT", "BAD_MONTH"],
                       "C4": ["BAD_DATE", "MISSING_CHILDREN"]}
    checked = validation.check_claims(df)
    typed = {r["claim_id"]: r for r in validation.typed_rows(checked).collect()}
    assert set(typed) == {"C1", "C5"}
    assert typed["C1"]["claimed_children"] == 12
    assert typed["C1"]["claim_amount"] == Decimal("1200.50")
    assert typed["C1"]["submitted_date"] == dt.date(2025, 1, 31)
    assert typed["C5"]["claimed_children"] == 7 and typed["C5"]["claim_amount"] == Decimal("10.50")
    failed = {r["claim_id"]: r for r in validation.failed_rows(checked).collect()}
    assert {k: r["reasons"] for k, r in failed.items()} == {
        "C2": ["BAD_CHILDREN"], "C3": ["BAD_AMOUNT", "BAD_MONTH"], "C4": ["BAD_DATE"],
        "C6": ["CHILDREN_TOO_LARGE", "AMOUNT_TOO_LARGE"]}
    assert failed["C3"]["claim_amount"] == "see attached" and failed["C3"]["_loaded_at"] == LOADED


def test_one_pass_stores_typed_and_failing_rows(spark, sf_medium, scratch):
    t = Tables(spark, sf_medium)
    for name, raw, check in (("claims", t.subsidy_claims, validation.check_claims),
                             ("enrollment", t.enrollment, validation.check_enrollment)):
        stored = operations_jobs.store_by_outcome(check(raw), f"{scratch}/{name}")
        ok, failed = validation.typed_rows(stored), validation.failed_rows(stored)
        assert ok.count() + failed.count() == raw.count() and failed.count() > 0
        key = raw.columns[0]
        assert failed.select(raw.columns).join(raw, [key, "_source_file"], "left_anti").count() == 0


def test_an_enormous_count_or_amount_does_not_stop_the_audit(spark):
    """Slips in made-up claims: too many digits in the number of children or in the amount."""
    rows = [(f"C{m}{i}", f"F{i}", f"2025-0{m}", children, amount, None, "Approved")
            for m in (1, 2, 3) for i, (children, amount) in enumerate(
                [("12345678901", "500.00"), ("30", "123456789012345678.00"), ("9223372036854775807", "$10"), ("30", "3.015")])]
    rows += [("C9", "F2", "2025-01", "9223372036854775807", "10", None, "Approved")]
    facilities = spark.createDataFrame([(f"F{i}", f"OP{i}") for i in range(4)], "facility_id string, operator_id string")
    operators = spark.createDataFrame([(f"OP{i}", "x", "Private", "Capital", "Active", "20") for i in range(4)],
                                      "operator_id string, operator_name string, operator_type string, region string, "
                                      "license_status string, licensed_capacity string")
    usage = audit.claim_usage(claims(spark, rows), facilities, operators)
    got = {r["operator_id"]: (r["months_in_breach"], r["est_excess_claim_value"])
           for r in audit.excess_value(audit.breach_months(usage), 1).collect()}
    assert got == {"OP0": (3, Decimal("1500.00")), "OP1": (3, Decimal("123456789012345678.00")),
                   "OP2": (2, Decimal("20.00")), "OP3": (3, Decimal("3.02"))}
    audit.breach_month_rows(audit.breach_months(usage)).collect()


def test_rows_are_stored_by_outcome_without_a_sort(spark, scratch):
    df = claims(spark, [(f"C{i}", "F1", "2025-01", "twelve" if i % 3 else "12", "10.00", "2025-01-31", "Approved")
                        for i in range(9)]).coalesce(1)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    stored = operations_jobs.store_by_outcome(validation.check_claims(df), f"{scratch}/checked")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "WriteFiles" in write and "Sort" not in write
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    assert {r["claim_id"] for r in validation.typed_rows(stored).collect()} == {"C0", "C3", "C6"}
    assert validation.failed_rows(stored).count() == 6
