"""Profiling jobs over a tables folder: what landed, what is missing, what is broken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import profiling
from claimscope.sources import RAW_COLUMNS, Tables

RAW_TABLES = ("operators", "facilities", "enrollment", "subsidy_claims", "inspections")


def _raw(spark: SparkSession, tables_dir: str, with_lineage: bool = False) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    out = {}
    for name in RAW_TABLES:
        df = getattr(t, name)
        out[name] = df if with_lineage else df.select(*RAW_COLUMNS[name])
    return out


def raw_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled row count per raw table."""
    return profiling.row_counts(_raw(spark, tables_dir, with_lineage=True))


def claim_period_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last month, distinct months and facilities of claims and enrollment."""
    t = Tables(spark, tables_dir)
    return profiling.period_coverage(t.subsidy_claims, "subsidy_claims", "claim_month",
                                     "facility_id").unionByName(
        profiling.period_coverage(t.enrollment, "enrollment", "enrollment_month", "facility_id"))


def region_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators per raw region spelling."""
    return profiling.region_spellings(Tables(spark, tables_dir).operators)


def region_normalized_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators per trimmed, upper-cased region."""
    return profiling.region_normalized_counts(Tables(spark, tables_dir).operators)


def standardize_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and cleaned region per operator."""
    return profiling.standardize_regions(Tables(spark, tables_dir).operators)


def column_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present and missing values per source column of the raw tables."""
    return profiling.column_completeness(_raw(spark, tables_dir))


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct values per source column of the raw tables."""
    return profiling.approx_column_profile(_raw(spark, tables_dir))


def approx_claim_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of claim amounts per month."""
    return profiling.amount_quantiles(Tables(spark, tables_dir).subsidy_claims)


def unassessable_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators whose capacity is missing or unreadable."""
    return profiling.unassessable(Tables(spark, tables_dir).operators)


def rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each validity rule."""
    t = Tables(spark, tables_dir)
    return profiling.rule_violations(t.enrollment, t.subsidy_claims)


def unparseable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL values that fail to parse, per typed raw column."""
    return profiling.unparseable_values(_raw(spark, tables_dir))


def orphan_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities naming an operator that does not exist."""
    t = Tables(spark, tables_dir)
    return profiling.orphan_facilities(t.facilities, t.operators)


def orphan_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment rows naming a facility that does not exist."""
    t = Tables(spark, tables_dir)
    return profiling.orphan_enrollment(t.enrollment, t.facilities)


def duplicate_claim_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility-months claimed more than once, with the claim ids."""
    return profiling.duplicate_groups(Tables(spark, tables_dir).subsidy_claims,
                                      ["facility_id", "claim_month"], "claim_id")


def duplicate_claim_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full claim rows behind each double-billed facility-month."""
    return profiling.duplicate_rows(Tables(spark, tables_dir).subsidy_claims,
                                    ["facility_id", "claim_month"],
                                    ["facility_id", "claim_month", "claim_id"])


def late_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims loaded after they were due, per claim month."""
    return profiling.late_claims(Tables(spark, tables_dir).subsidy_claims)


def claim_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims by status per operator, most rejections first."""
    t = Tables(spark, tables_dir)
    return profiling.claim_status_mix(t.subsidy_claims, t.facilities)
