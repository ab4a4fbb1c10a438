"""Each job with a DuckDB reference statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from claimscope.plans.sql import reference_sql_names

NAMES = reference_sql_names()


def test_approximate_distinct_counts_are_within_five_percent(spark, sf_medium, odd):
    from claimscope.plans import profiling_jobs
    from reference import duckdb_rows

    for tables_dir in (sf_medium, odd):
        got = {(r["table_name"], r["column_name"]): r
               for r in profiling_jobs.approx_column_profile(spark, tables_dir).collect()}
        assert len(got) == 38
        for (table, column), row in got.items():
            _, exact = duckdb_rows(tables_dir, f"SELECT count(*), count(DISTINCT {column}) "
                                               f"FROM {table}")
            total, distinct = exact[0]
            assert row["total_rows"] == total
            assert abs(row["approx_distinct"] - distinct) <= 0.05 * distinct, (table, column)
