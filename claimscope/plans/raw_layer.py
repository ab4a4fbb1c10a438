"""Set up the audit database: raw tables with a default load time, filled from a tables folder.

Tables are registered in the session catalog over a folder of their own run.
Setting up again drops the earlier tables from the catalog and leaves their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators.history import timestamp_literal
from claimscope.sources import RAW_COLUMNS, new_run_dir, read_table

RAW_DATABASE = "claimscope_raw"
ANALYTICS_DATABASE = "claimscope_analytics"
LOADED_AT = "_loaded_at"
# Claims of the coming year land here; it starts empty, with the source fields only.
NEXT_CLAIMS = "raw_subsidy_claims_2026"


def _create(spark: SparkSession, name: str, columns: list[str], folder: str) -> str:
    """Create an empty table of text columns, dropping an earlier one from the catalog."""
    table = f"{RAW_DATABASE}.{name}"
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} owns its files, which a drop would delete; rename it first")
        spark.sql(f"DROP TABLE {table}")
    declared = ", ".join(f"`{c}` TIMESTAMP_NTZ DEFAULT localtimestamp()" if c == LOADED_AT else f"`{c}` STRING"
                         for c in columns)
    spark.sql(f"CREATE TABLE {table} ({declared}) USING parquet LOCATION '{folder}/{name}'")
    return table


def create_raw_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create and fill the raw tables; return their columns, rows and rows loaded in this run."""
    folder = new_run_dir(spark, "raw-layer")
    for database in (RAW_DATABASE, ANALYTICS_DATABASE):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    started = spark.range(1).select(F.localtimestamp()).first()[0]
    created = {NEXT_CLAIMS: _create(spark, NEXT_CLAIMS, list(RAW_COLUMNS["subsidy_claims"]), folder)}
    for source in RAW_COLUMNS:
        rows = read_table(spark, tables_dir, source)
        table = created[f"raw_{source}"] = _create(spark, f"raw_{source}", rows.columns, folder)
        named = ", ".join(f"`{c}`" for c in rows.columns if c != LOADED_AT)
        spark.sql(f"INSERT INTO {table} ({named}) SELECT {named} FROM {{rows}}", rows=rows)
    out = None
    for name, table in created.items():
        rows = spark.table(table)
        in_run = F.col(LOADED_AT) >= timestamp_literal(started) if LOADED_AT in rows.columns else F.lit(False)
        row = rows.agg(F.count("*").alias("row_count"), F.count_if(in_run).alias("defaulted_rows")).select(
            F.lit(name).alias("table_name"), F.lit(len(rows.columns)).cast("bigint").alias("column_count"),
            "row_count", "defaulted_rows")
        out = row if out is None else out.unionByName(row)
    return out.orderBy("table_name")
