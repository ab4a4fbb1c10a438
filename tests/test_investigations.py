"""Causes of breaches, case files and correction requests against plain-Python computations."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimscope.operators import corrections, investigations, loading, usage
from claimscope.plans import audit_jobs, investigation_jobs, model_jobs, profiling_jobs
from claimscope.sources import Tables
from test_reports_brute_force import month_start, whole


@pytest.fixture(scope="module", params=["sf_medium", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_causes_split_the_excess_of_every_month_over_its_limit(spark, tables_dir):
    sites = {r["facility_id"]: r["operator_id"] for r in pq.read_table(f"{tables_dir}/facilities.parquet").to_pylist()}
    enrolled = {}
    for r in pq.read_table(f"{tables_dir}/enrollment.parquet").to_pylist():
        n = whole(r["enrolled_count"])
        if n is not None and n >= 0 and r["facility_id"] in sites:
            key = sites[r["facility_id"]], r["enrollment_month"]
            enrolled[key] = enrolled.get(key, 0) + n
    want = []
    for month, operator, limit, claimed in model_jobs.limit_in_force(spark, tables_dir).collect():
        if limit is None or claimed is None or claimed <= limit:
            continue
        n = enrolled.get((operator, month))
        inside = None if n is None else max(min(claimed, n) - limit, 0)
        outside = None if n is None else claimed - limit - inside
        cause = "UNKNOWN" if n is None else "OVERCROWDING" if not outside else "OVERCLAIMING" if not inside else "BOTH"
        want.append((operator, month, limit, claimed, n, inside, outside, cause))
    assert want and [tuple(r) for r in investigation_jobs.breach_causes(spark, tables_dir).collect()] == want


def test_case_files_hold_every_event_of_confirmed_operators_only(spark, tables_dir):
    confirmed = {r["operator_id"] for r in audit_jobs.operator_verdicts(spark, tables_dir).where("severity = 'CONFIRMED'").collect()}
    sites = {r["facility_id"]: r["operator_id"] for r in pq.read_table(f"{tables_dir}/facilities.parquet").to_pylist()}
    want = [(r["operator_id"], month_start(r["claim_month"]), "BREACH", r["claim_month"], r["excess_children"], None)
            for r in audit_jobs.breach_months(spark, tables_dir).collect()]
    for r in pq.read_table(f"{tables_dir}/inspections.parquet").to_pylist():
        try:
            day = dt.date.fromisoformat(r["inspection_date"]) if re.fullmatch(r"\d{4}-\d\d-\d\d", r["inspection_date"] or "") else None
        except ValueError:
            day = None
        want.append((r["operator_id"], day, "INSPECTION", r["inspection_id"], None, r["finding_summary"]))
    versions = {}
    for r in model_jobs.apply_operator_changes(spark, tables_dir).orderBy("valid_from").collect():
        versions.setdefault(r["operator_id"], []).append(r)
    want += [(op, r["valid_from"], "LICENCE_CHANGE", None, r["licensed_capacity"], r["license_status"])
             for op, rows in versions.items() for r in rows[1:]]
    want += [(sites.get(r["facility_id"]), month_start(r["claim_month"]), "DOUBLE_CLAIM", r["facility_id"], r["claim_count"], None)
             for r in profiling_jobs.duplicate_claim_groups(spark, tables_dir).collect()]
    got = [tuple(r) for r in investigation_jobs.investigation_files(spark, tables_dir).collect()]
    assert confirmed and Counter(got) == Counter(r for r in want if r[0] in confirmed)
    assert [r[:3] for r in got] == sorted((r[:3] for r in got), key=lambda r: (r[0], r[1] or dt.date.max, r[2]))


def test_one_case_file_is_read_without_the_others(spark, scratch):
    rows = spark.createDataFrame([("a/1", 1), ("b 2", None), ("007", 3)], "operator_id string, n int")
    stored = investigation_jobs.store_by(rows, "operator_id", scratch)
    assert sorted(stored.drop("recipient_folder").collect()) == sorted(rows.collect())
    folders = {p.name for p in Path(scratch).iterdir() if p.is_dir()}
    assert len(folders) == 3
    one = stored.where("recipient_folder = '007'")
    assert one.select("operator_id").collect() == [("007",)]
    assert len({r[0].rsplit("/", 2)[1] for r in one.select(F.input_file_name()).collect()}) == 1


def test_storing_no_rows_gives_an_empty_list(spark, scratch):
    assert investigation_jobs.store_by(spark.createDataFrame([], "file_path string, n int"), "file_path", scratch).collect() == []


def requests(spark, lines, claims=()):
    """Correction requests of made-up lines ``(file, number, text)``, with whole rows for ``claims``."""
    files = spark.createDataFrame([(f, "subsidy_claims") for f in {x[0] for x in lines}], "file_path string, target_table string")
    parsed = loading.parse_lines(files, spark.createDataFrame(lines, "file_path string, line_number long, line_text string"))
    raw = spark.createDataFrame([(c, "F1", "2025-01", "3", "9.00", "2025-01-05", "Approved") for c in claims],
                                "claim_id string, facility_id string, claim_month string, claimed_children string, "
                                "claim_amount string, submitted_date string, claim_status string")
    return [tuple(r) for r in corrections.correction_requests(parsed, raw).orderBy("file_path", "line_number").collect()]


def test_a_whole_line_or_row_settles_broken_ones(spark):
    short, bad, whole_line = "C1,F1,2025-01,3", "C2,F1,2025-13,x,9.00,2025-01-05,Approved", "C2,F1,2025-01,3,9.00,2025-01-05,Approved"
    nameless = ",F1,2025-01,3,9.00,never,Approved"
    first = [("a", 1, "header"), ("a", 2, short), ("a", 3, bad), ("a", 4, nameless)]
    found = [("a", 2, "C1", 1, ["WRONG_FIELD_COUNT"], short), ("a", 3, "C2", 1, ["BAD_CHILDREN", "BAD_MONTH"], bad),
             ("a", 4, None, 1, ["BAD_DATE"], nameless)]
    assert requests(spark, first) == found
    resent = first + [("b", n, text) for _, n, text in first]
    assert requests(spark, resent) == [(*r[:3], 2, *r[4:]) for r in found]
    assert requests(spark, first + [("b", 2, whole_line)]) == [found[0], found[2]]
    assert requests(spark, first, claims=["C1", "C2"]) == [found[2]]


def test_requests_cover_the_landed_lines_that_stay_broken(spark, tables_dir):
    listed = {r["file_path"] for r in pq.read_table(f"{tables_dir}/landing_files.parquet").to_pylist() if r["target_table"] == "subsidy_claims"}
    short = Counter(r["line_text"] for r in pq.read_table(f"{tables_dir}/landing_lines.parquet").to_pylist()
                    if r["file_path"] in listed and r["line_number"] != 1 and r["line_text"]
                    and len(next(csv.reader([r["line_text"]]))) != 7)
    whole_ids = {r["claim_id"] for r in pq.read_table(f"{tables_dir}/subsidy_claims.parquet").to_pylist()}
    got = {r["line_text"]: r["copies"] for r in investigation_jobs.correction_requests(spark, tables_dir).collect()
           if r["reasons"] == ["WRONG_FIELD_COUNT"]}
    assert got.items() <= short.items()
    assert {t for t in short if t.split(",")[0] not in whole_ids} >= got.keys() > set()


def test_credits_are_split_by_running_time_and_add_up(spark, tables_dir):
    t = Tables(spark, tables_dir)
    charged = usage.statement_costs(t.metering_log, t.query_log).groupBy("warehouse_name").agg(F.sum("credits")).collect()
    metered = dict(t.metering_log.groupBy("warehouse_name").agg(F.sum("credits_used")).collect())
    assert dict(charged) == pytest.approx(metered)


def test_a_long_statement_takes_part_in_several_spans(spark):
    at = lambda h, m=0: dt.datetime(2025, 1, 1, h, m)
    metering = spark.createDataFrame([("W", at(1), at(2), 6.0), ("W", at(2), at(4), 3.0), ("W", at(5), at(6), 1.0)],
                                     "warehouse_name string, start_time timestamp_ntz, end_time timestamp_ntz, credits_used double")
    log = spark.createDataFrame([("W", "long", "SELECT 1", at(1, 30), 120 * 60_000), ("W", "short", "SELECT 2", at(1), 15 * 60_000),
                                 ("W", "none", "SELECT 3", at(1), 0), ("V", "elsewhere", "SELECT 4", at(1), 60_000)],
                                "warehouse_name string, query_id string, query_text string, start_time timestamp_ntz, total_elapsed_time long")
    got = {r["query_id"]: (r["running_seconds"], r["credits"], r["cost"]) for r in usage.statement_costs(metering, log).collect()}
    assert got == {"long": (7200.0, pytest.approx(7.0), pytest.approx(28.0)), "short": (900.0, pytest.approx(2.0), pytest.approx(8.0)),
                   None: (0.0, 1.0, 4.0)}


def test_later_claims_and_deletions_leave_the_first_catch_alone(spark):
    schema = ("claim_id string, facility_id string, claim_month string, claimed_children string, claim_amount string, "
              "_loaded_at timestamp_ntz")
    at = lambda month, day=5: dt.datetime(2025, month, day)
    claims = [(f"C{m}", "F1", f"2025-0{m}", "20", "100.00", at(m)) for m in (1, 2, 3, 4)]
    sites = spark.createDataFrame([("F1", "O1")], "facility_id string, operator_id string")
    operators = spark.createDataFrame([("O1", "10")], "operator_id string, licensed_capacity string")
    runs = [dt.datetime(2025, m, 1) for m in range(2, 8)]

    def found(rows, deleted):
        gone = spark.createDataFrame(deleted, "claim_id string, deleted_at timestamp_ntz")
        return [tuple(r)[1:4] + (float(r[4]),) for r in investigations.audit_backtest(
            spark.createDataFrame(rows, schema), gone, sites, operators, runs).collect()]

    assert found(claims, []) == [(dt.date(2025, 4, 1), 3, 4, 50.0)]
    assert found(claims, [("C1", at(4)), ("C4", at(5))]) == [(dt.date(2025, 4, 1), 3, 2, 0.0)]
    assert found(claims + [("C9", "F1", "2025-05", "20", "10.00", at(5))], []) == [(dt.date(2025, 4, 1), 3, 5, 55.0)]
    assert found(claims, [("C2", at(1))]) == [(dt.date(2025, 5, 1), 3, 3, 0.0)]
