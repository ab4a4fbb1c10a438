"""Names, columns and readers of the audit's source tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Raw tables keep every source field as text plus two lineage columns:
``_loaded_at`` (load time) and ``_source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINEAGE_COLUMNS = ("_loaded_at", "_source_file")

# Source columns of each raw table, in file order (lineage columns excluded).
RAW_COLUMNS = {
    "operators": ("operator_id", "operator_name", "operator_type", "region", "license_number",
                  "license_status", "licensed_capacity", "license_start_date", "contact_email"),
    "facilities": ("facility_id", "operator_id", "facility_name", "street_address", "city",
                   "postal_code", "room_count", "opened_date"),
    "enrollment": ("enrollment_id", "facility_id", "enrollment_month", "age_band",
                   "enrolled_count", "subsidized_count", "record_created"),
    "subsidy_claims": ("claim_id", "facility_id", "claim_month", "claimed_children",
                       "claim_amount", "submitted_date", "claim_status"),
    "inspections": ("inspection_id", "operator_id", "inspection_date", "inspector_id", "result",
                    "finding_summary", "follow_up_required"),
}

# Raw tables that landing files can load into.
LOAD_TARGETS = ("subsidy_claims", "enrollment", "facilities")

# Tables listed by the storage report.
AUDIT_TABLES = ("operators", "facilities", "subsidy_claims", "enrollment", "inspections",
                "operator_changes", "landing_files", "landing_lines", "load_history",
                "metering_log", "query_log", "claim_deletions")


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).subsidy_claims``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)

    def path(self, name: str) -> str:
        return table_path(self.dir, name)
