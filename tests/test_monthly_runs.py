"""Laws of the monthly jobs: a rerun adds nothing, and a refresh equals a full rebuild."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from claimscope.operators import audit, dimensional, licence_reports, loading
from claimscope.plans import model_jobs
from claimscope.sources import TableStore, Tables

T = dt.datetime(2026, 2, 10, 9, 0)


def test_findings_of_the_audit_run_use_its_stored_breaches(spark, sf_medium, scratch):
    findings = model_jobs.full_audit_run(spark, sf_medium, scratch, T)
    store, t = TableStore(spark, scratch), Tables(spark, sf_medium)
    anew = audit.findings_summary(store.read("subsidy_claims"), t.facilities, t.operators, store.read("enrollment"))
    assert findings.collect() == anew.collect()
    summed = "claimed_children"  # only the sums by month read this column
    assert summed in anew._jdf.queryExecution().optimizedPlan().toString()
    assert summed not in findings._jdf.queryExecution().executedPlan().toString()


def test_monthly_refresh_equals_a_rebuild_and_repeats(spark, sf_medium, scratch):
    refreshed = model_jobs.monthly_audit_refresh(spark, sf_medium, scratch, T).collect()
    again = model_jobs.monthly_audit_refresh(spark, sf_medium, scratch, T).collect()
    assert refreshed == again
    t = Tables(spark, sf_medium)
    files, lines = t.landing_files, t.landing_lines
    todo = loading.new_files(files.where(F.col("target_table") == "subsidy_claims"),
                             t.load_history)
    new_rows = loading.to_raw_rows(loading.valid_lines(loading.parse_lines(todo, lines)),
                                   "subsidy_claims", T)
    claims = t.subsidy_claims.unionByName(new_rows)
    rebuilt = model_jobs.build_model(spark, claims, t.operators, t.facilities,
                                     t.operator_changes, store_fact=False)
    usage = licence_reports.versioned_fact(rebuilt.fact, rebuilt.dim_operator, rebuilt.dim_date)
    want = licence_reports.capacity_audit(usage).collect()
    assert refreshed == want
    months = {r["claim_month"] for r in rebuilt.dim_date.collect()}
    assert "2026-01" in months
    stored = model_jobs.read_fact(spark, scratch).select(*rebuilt.fact.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, rebuilt.fact.collect()))


def test_only_months_with_new_claims_are_rewritten(spark, sf_medium, scratch):
    def files():
        return {m.name: {f.name for f in m.glob("*.parquet")}
                for m in Path(scratch, "fact_subsidy_claims").glob("date_key=*")}

    t, store = Tables(spark, sf_medium), TableStore(spark, scratch)
    late = F.coalesce(F.col("claim_month") == "2025-03", F.lit(False)) & (F.hash("claim_id") % 2 == 0)
    model_jobs.build_model(spark, t.subsidy_claims.where(~late), t.operators, t.facilities,
                           t.operator_changes, store)
    before = files()
    grown = model_jobs.extend_model(store, t.subsidy_claims)
    after = files()
    assert {m for m in after if after[m] != before.get(m)} == {"date_key=202503"}
    whole = dimensional.build_fact(t.subsidy_claims, grown.dim_facility, grown.dim_operator)
    assert sorted(map(str, grown.fact.select(*whole.columns).collect())) == sorted(map(str, whole.collect()))
