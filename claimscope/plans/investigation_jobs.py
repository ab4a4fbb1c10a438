"""Jobs that follow up on the audit: its coverage, the causes of breaches, money to recover, case files.

Each takes ``(spark, tables_dir)`` and returns a DataFrame. The lists that leave the audit are stored by
recipient, so that one can be read or sent without the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import audit, corrections, dimensional, investigations, licence_reports, loading
from claimscope.plans.loading import landing
from claimscope.sources import Tables, new_run_dir

# Midnight on the first of each month from February 2024 to March 2026.
MONTHLY_RUNS = tuple(dt.datetime(2024 + m // 12, m % 12 + 1, 1) for m in range(1, 27))


def store_by(rows: DataFrame, recipient: str, path: str) -> DataFrame:
    """Write JSON lines with a folder for each value of ``recipient``, and read them back.

    A filter on ``recipient_folder`` reads that folder alone.
    """
    foldered = rows.withColumn("recipient_folder", F.col(recipient))
    foldered.hint("rebalance", "recipient_folder").write.partitionBy("recipient_folder").json(path)
    return rows.sparkSession.read.schema(foldered.schema).json(path)


def audit_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims and money that the capacity audit can judge, and why it can't judge the rest."""
    t = Tables(spark, tables_dir)
    return investigations.audit_coverage(t.subsidy_claims, t.facilities, t.operators)


def breach_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the children over each month's limit were enrolled or only claimed."""
    t = Tables(spark, tables_dir)
    usage = licence_reports.versioned_claims(t.subsidy_claims, t.facilities,
                                             dimensional.operator_versions(t.operators, t.operator_changes))
    return investigations.breach_causes(licence_reports.limit_in_force(usage), t.enrollment, t.facilities)


def audit_backtest(spark: SparkSession, tables_dir: str, runs: tuple[dt.datetime, ...] = MONTHLY_RUNS) -> DataFrame:
    """When each persistent breacher could first have been caught, and what waiting cost."""
    t = Tables(spark, tables_dir)
    return investigations.audit_backtest(t.subsidy_claims, t.claim_deletions, t.facilities, t.operators, runs)


def double_billing_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility-months paid more than once, and the money to recover."""
    t = Tables(spark, tables_dir)
    return investigations.double_billing(t.subsidy_claims, t.facilities)


def investigation_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated events of each operator to escalate, stored with a folder for each operator."""
    t = Tables(spark, tables_dir)
    breaches = audit.breach_months(audit.claim_usage(t.subsidy_claims, t.facilities, t.operators))
    events = investigations.case_events(breaches, t.subsidy_claims, t.facilities, t.inspections,
                                        dimensional.operator_versions(t.operators, t.operator_changes))
    return (store_by(events, "operator_id", new_run_dir(spark, "investigation-files")).drop("recipient_folder")
            .orderBy("operator_id", F.asc_nulls_last("event_date"), "event_type", "item"))


def correction_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken claims lines whose claim never arrived whole, stored as one list for each landing file."""
    files, lines = landing(spark, tables_dir)
    parsed = loading.parse_lines(files.where("target_table = 'subsidy_claims'"), lines)
    requests = corrections.correction_requests(parsed, Tables(spark, tables_dir).subsidy_claims)
    return (store_by(requests, "file_path", new_run_dir(spark, "correction-requests")).drop("recipient_folder")
            .orderBy("file_path", "line_number"))
