"""Audit jobs over a tables folder: each takes ``(spark, tables_dir)`` and returns a DataFrame.

These answer the audit's central questions: which operators claim above their
licensed capacity, for how many months, what the excess is worth, and whether
inspections corroborate it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import audit, rates
from claimscope.sources import Tables

PERSISTENCE_MONTHS = 3


def _usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.claim_usage(t.subsidy_claims, t.facilities, t.operators)


def _breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.breach_months(_usage(spark, tables_dir))


def _suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.persistent_breaches(_breaches(spark, tables_dir), PERSISTENCE_MONTHS)


def operator_month_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims rolled up to operator and month beside the licensed capacity."""
    return audit.operator_month_usage(_usage(spark, tables_dir))


def breach_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator-months over capacity, with the excess and the capacity ratio."""
    return audit.breach_month_rows(_breaches(spark, tables_dir))


def breach_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per operator over capacity: months, peaks, mean ratio and breach months (not stored)."""
    return audit.breach_summary(_breaches(spark, tables_dir))


def breach_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators per number of breach months, to choose the persistence threshold."""
    return audit.breach_histogram(_breaches(spark, tables_dir))


def breach_threshold_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The empty range of breach-month counts between one-off and persistent breaches."""
    return audit.threshold_gap(audit.breach_histogram(_breaches(spark, tables_dir)))


def persistent_breach_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators over capacity in at least three months."""
    return (_suspects(spark, tables_dir)
            .orderBy(audit.F.desc("months_in_breach"), "operator_id"))


def corroborate_inspections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inspection of the persistent breachers."""
    return audit.corroborate(_suspects(spark, tables_dir), Tables(spark, tables_dir).inspections)


def corroboration_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade persistent breachers by inspections that found capacity exceeded."""
    return audit.corroboration_grades(_suspects(spark, tables_dir),
                                      Tables(spark, tables_dir).inspections)


def excess_claim_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breach months, total excess and pro-rata value per persistent breacher."""
    return audit.excess_value(_breaches(spark, tables_dir), PERSISTENCE_MONTHS)


def under_claiming_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities with enrollment that never claimed."""
    t = Tables(spark, tables_dir)
    return audit.under_claiming(t.facilities, t.enrollment, t.subsidy_claims, t.operators)


def unclaimed_facilities_not_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities with enrollment and no claim, with null-aware NOT IN semantics."""
    t = Tables(spark, tables_dir)
    return audit.unclaimed_not_in(t.facilities, t.enrollment, t.subsidy_claims, t.operators)


def regional_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims by region and operator type."""
    t = Tables(spark, tables_dir)
    return audit.regional_rollup(t.subsidy_claims, t.facilities, t.operators)


def breach_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive breach months per operator."""
    return audit.breach_streaks(_breaches(spark, tables_dir))


def enrollment_vs_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility-months claiming more children than their subsidised enrollment."""
    t = Tables(spark, tables_dir)
    return audit.enrollment_vs_claims(t.subsidy_claims, t.enrollment)


def inspection_follow_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inspections needing a follow-up that no later inspection of the operator has done."""
    return audit.open_follow_ups(Tables(spark, tables_dir).inspections)


def operator_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per operator: confirmed, question, blocked or none, with its evidence."""
    t = Tables(spark, tables_dir)
    return audit.operator_verdicts(t.subsidy_claims, t.facilities, t.operators, t.inspections,
                                   PERSISTENCE_MONTHS)


def audit_run_comparison(spark: SparkSession, tables_dir: str,
                         before: dt.datetime = dt.datetime(2025, 12, 1),
                         after: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Breach months and excess value per operator at two monthly runs, and the claims between them."""
    t = Tables(spark, tables_dir)
    return audit.compare_runs(t.subsidy_claims, t.claim_deletions, t.facilities, t.operators,
                              before, after)


def claims_per_child_rate(spark: SparkSession, tables_dir: str, max_ratio: float = 1.25) -> DataFrame:
    """Claimed amount per child against the regional median, per operator and month."""
    t = Tables(spark, tables_dir)
    return rates.rate_per_child(t.subsidy_claims, t.facilities, t.operators, max_ratio)


def expected_subsidy_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimed money less the worth of subsidised enrollment, per operator and month."""
    t = Tables(spark, tables_dir)
    return rates.subsidy_gap(t.subsidy_claims, t.enrollment, t.facilities, t.operators)
