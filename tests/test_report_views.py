"""Published views give what the report operators give, and count claims that arrive later."""

from __future__ import annotations

import pytest

from claimscope.operators import dimensional, licence_reports
from claimscope.plans import model_jobs, report_views
from claimscope.sources import Tables, table_path


@pytest.mark.parametrize("which", ["sf_medium", "odd"])
def test_views_equal_the_report_operators(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    t = Tables(spark, tables_dir)
    usage = licence_reports.versioned_claims(t.subsidy_claims, t.facilities,
                                             dimensional.operator_versions(t.operators, t.operator_changes))
    for job, report in ((model_jobs.capacity_audit, licence_reports.capacity_audit),
                        (model_jobs.funding_by_region, licence_reports.funding_by_region)):
        found, want = job(spark, tables_dir), report(usage)
        assert found.collect() == want.collect() and found.dtypes == want.dtypes
        assert spark.table(job.__name__).collect() == want.collect()


def test_claims_added_after_the_view_are_counted(spark, sf_small, scratch):
    t = Tables(spark, sf_small)
    late = "claim_month >= '2025-01'"
    t.subsidy_claims.where(f"NOT {late}").write.parquet(scratch)
    paths = {name: table_path(sf_small, name) for name in ("facilities", "operators", "operator_changes")}
    report_views.publish(spark, "funding_by_region", {
        name: f"parquet.`{path}`" for name, path in {**paths, "subsidy_claims": scratch}.items()})
    before = spark.table("funding_by_region").agg({"total_children_claimed": "sum"}).first()[0]
    t.subsidy_claims.where(late).write.mode("append").parquet(scratch)
    after = spark.table("funding_by_region").agg({"total_children_claimed": "sum"}).first()[0]
    assert after > before
    whole = model_jobs.funding_by_region(spark, sf_small).agg({"total_children_claimed": "sum"}).first()[0]
    assert whole > before and after <= whole
