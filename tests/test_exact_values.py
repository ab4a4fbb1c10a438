"""Values at the edge of what patterns, decimals and fields can hold."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimscope.functions import is_month_key, read_whole_number
from claimscope.functions.csv import csv_fields
from claimscope.operators.audit import excess_value
from claimscope.operators.usage import usage_cost
from claimscope.operators.validation import check_claims, failed_rows, typed_rows


def test_long_quoted_field_is_parsed(spark):
    long = "x" * 100_000
    row = spark.createDataFrame([(f'a,"{long}","say ""hi"""',)], "line string").select(csv_fields("line")).first()
    assert row[0] == ["a", long, 'say "hi"']


def test_final_line_break_is_not_part_of_a_number_or_month(spark):
    row = spark.createDataFrame([("12\n", "2025-01\n")], "n string, m string").select(
        read_whole_number("n"), is_month_key("m")).first()
    assert tuple(row) == (None, False)


def test_exact_half_cent_rounds_up(spark):
    # Each month is worth 0.335 above capacity: 1.005 in all.
    rows = [("OP1", "A", 2, 3, 1, Decimal("1.005"), f"2025-0{m}") for m in (1, 2, 3)]
    breaches = spark.createDataFrame(rows, "operator_id string, operator_name string, licensed_capacity int, "
                                           "children_claimed int, excess_children int, amount decimal(12,3), claim_month string")
    assert excess_value(breaches).first()["est_excess_claim_value"] == Decimal("1.01")


def test_amount_too_large_for_its_type_is_held_back(spark):
    columns = ("claim_id", "facility_id", "claim_month", "claimed_children", "claim_amount", "submitted_date",
               "claim_status", "_source_file")
    claims = spark.createDataFrame([("C1", "F1", "2025-01", "3", "99999999999.00", "2025-02-01", "Approved", "f.csv")],
                                   list(columns)).withColumn("_loaded_at", F.current_timestamp())
    checked = check_claims(claims)
    ok, failed = typed_rows(checked), failed_rows(checked)
    assert ok.count() == 0 and failed.first()["reasons"] == ["AMOUNT_TOO_LARGE"]


def test_credits_that_end_in_a_half_are_rounded_up(spark):
    """Made-up credits that add up to 0.30005."""
    rows = [("W", dt.datetime(2025, 12, 31, h), c) for h, c in enumerate((0.1, 0.2, 0.00005))]
    log = spark.createDataFrame(rows, "warehouse_name string, start_time timestamp_ntz, credits_used double")
    assert tuple(usage_cost(log, dt.datetime(2026, 1, 1), rate=5.0).first()) == ("W", 0.3001, 1.5)
