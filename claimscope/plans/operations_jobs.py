"""Operational jobs: typed layers with quarantine, table history and usage reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import history, usage, validation
from claimscope.plans.loading import open_store
from claimscope.sources import AUDIT_TABLES, TableStore, Tables, new_run_dir, table_path

# Moments used by the history jobs: midway through the bad delete, and just before it.
AS_OF_MIDWAY = dt.datetime(2025, 12, 1, 0, 30)
RESTORE_POINT = dt.datetime(2025, 12, 1, 0, 0)
# Clock of the usage reports.
USAGE_NOW = dt.datetime(2026, 1, 1, 0, 0)


# -- typed layers --------------------------------------------------------------------------------
def validate_claim_types(spark: SparkSession, tables_dir: str, required: bool = True) -> DataFrame:
    """Raw claim rows that break a type rule, with every broken rule."""
    return validation.failing_claims(Tables(spark, tables_dir).subsidy_claims, required)


def store_by_outcome(checked: DataFrame, path: str) -> DataFrame:
    """Write typed and failing rows in one pass over the raw table, each outcome in its own folder.

    ``outcome=typed`` is the typed table and ``outcome=failed`` its quarantine; a reader of one doesn't
    touch the other. A task keeps a file open for each of the two, so rows are written as they come and
    needn't be sorted by outcome.
    """
    spark, writers = checked.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    spark.conf.set(writers, 3)  # a task that reaches this number starts to sort
    try:
        checked.write.partitionBy("outcome").parquet(path)
    finally:
        spark.conf.set(writers, before)
    return spark.read.schema(checked.schema).parquet(path)


def typed_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed claims; failing rows are quarantined beside them with their reasons."""
    checked = validation.check_claims(Tables(spark, tables_dir).subsidy_claims)
    return validation.typed_rows(store_by_outcome(checked, new_run_dir(spark, "typed-claims")))


def typed_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed enrollment; failing rows are quarantined beside it with their reasons."""
    checked = validation.check_enrollment(Tables(spark, tables_dir).enrollment)
    return validation.typed_rows(store_by_outcome(checked, new_run_dir(spark, "typed-enrollment")))


# -- table history -------------------------------------------------------------------------------
def delete_claims_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete rejected claims up to 2024-06; the table before the delete stays readable."""
    store = open_store(spark, tables_dir, "delete-claims", seed=("subsidy_claims",))
    claims = store.read("subsidy_claims")
    condition = (F.col("claim_status") == "Rejected") & (F.col("claim_month") <= "2024-06")
    store.replace("subsidy_claims", history.delete_where(claims, condition))
    return store.read("subsidy_claims")


def claims_as_of(spark: SparkSession, tables_dir: str,
                 t: dt.datetime | str = AS_OF_MIDWAY) -> DataFrame:
    """Raw claims as they stood at ``t``: loaded by then and not yet deleted."""
    tb = Tables(spark, tables_dir)
    return history.rows_as_of(tb.subsidy_claims, tb.claim_deletions, t)


def restore_claims_as_of(spark: SparkSession, tables_dir: str,
                         t: dt.datetime | str = RESTORE_POINT) -> DataFrame:
    """Make the claims table's state at ``t`` current again; the replaced state stays readable."""
    tb = Tables(spark, tables_dir)
    store = open_store(spark, tables_dir, "restore-claims", seed=("subsidy_claims",))
    restored = history.rows_as_of(store.read("subsidy_claims"), tb.claim_deletions, t)
    store.replace("subsidy_claims", restored)
    return store.read("subsidy_claims")


SNAPSHOT_TABLES = {"operators": "operator_id", "facilities": "facility_id",
                   "subsidy_claims": "claim_id"}


def snapshot_copy_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy raw tables to a new location, delete from the copy, and show the source unchanged."""
    tb = Tables(spark, tables_dir)
    copy = TableStore(spark, new_run_dir(spark, "snapshot"))
    counts = {}
    for name, key in SNAPSHOT_TABLES.items():
        source = getattr(tb, name)
        # Stored before the copy changes, so that the source is really counted twice.
        copy.replace(f"{name}_before", source.agg(F.count("*").alias("source_rows")))
        copy.replace(name, source)
        counts[name] = {"copy_rows": copy.read(name)}
        copy.replace(name, history.delete_where(copy.read(name), F.col(key).endswith("7")))
        counts[name].update(copy_rows_after=copy.read(name), source_rows_after=getattr(tb, name))
    out = None
    for name, frames in counts.items():
        row = copy.read(f"{name}_before").select(
            F.lit(name).alias("table_name"), "source_rows",
            *[df.agg(F.count("*")).scalar().alias(label) for label, df in frames.items()])
        out = row if out is None else out.unionByName(row)
    return out


def table_row_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and stored size of each audit table, largest first."""
    return history.table_stats(spark, {n: table_path(tables_dir, n) for n in AUDIT_TABLES})


# -- usage reports -------------------------------------------------------------------------------
def warehouse_usage_cost(spark: SparkSession, tables_dir: str, now: dt.datetime = USAGE_NOW,
                         days: int = 7, rate: float = 4.0) -> DataFrame:
    """Credits per warehouse over the last ``days`` and their cost."""
    return usage.usage_cost(Tables(spark, tables_dir).metering_log, now, days, rate)


def quota_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First crossing of each quota trigger per warehouse and for the account."""
    return usage.quota_crossings(Tables(spark, tables_dir).metering_log)


def recent_query_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest 30 statements of the two hours before the last one started."""
    return usage.recent_activity(Tables(spark, tables_dir).query_log)


def statement_costs(spark: SparkSession, tables_dir: str, rate: float = 4.0) -> DataFrame:
    """Metered credits charged to the statements that ran meanwhile, and what burned idle."""
    t = Tables(spark, tables_dir)
    return usage.statement_costs(t.metering_log, t.query_log, rate)
