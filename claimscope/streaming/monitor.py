"""Running breach monitor: keep each operator-month's usage against capacity current.

Claims arrive as a stream; facilities and operators are static tables joined to
each micro-batch. A streaming aggregation keeps the running children total per
operator and month in Spark's checkpointed state store, so late claims for an
earlier month update that month and no row is dropped for lateness (there is
no watermark: every operator-month stays open). Updated totals are appended to
a table store with their batch id; the current total of a month is the one from
its latest batch, which keeps the sink append-only and restart-safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimscope.functions import read_whole_number
from claimscope.operators import audit
from claimscope.sources import TableStore


def usage_updates(claims: DataFrame, facilities: DataFrame, operators: DataFrame) -> DataFrame:
    """Streaming running totals of children claimed per operator and month."""
    sites = facilities.select("facility_id", "operator_id").join(
        operators.select("operator_id"), "operator_id")
    keyed = claims.select("facility_id", "claim_month",
                          read_whole_number("claimed_children").alias("children")).join(
        sites, "facility_id")
    return keyed.groupBy("operator_id", "claim_month").agg(
        F.sum("children").alias("children_claimed"))


def run_monitor(spark: SparkSession, claims_dir: str, claims_schema: StructType,
                facilities: DataFrame, operators: DataFrame, store: TableStore, checkpoint: str,
                max_files_per_trigger: int | None = 1):
    """Process the claim files that have arrived (``availableNow``) and return the query."""
    reader = spark.readStream.schema(claims_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = usage_updates(reader.parquet(claims_dir), facilities, operators)

    def record(batch: DataFrame, epoch_id: int) -> None:
        store.append("operator_month_totals", batch.withColumn("batch_id", F.lit(epoch_id)),
                     load_id=f"batch-{epoch_id:09d}")

    query = (updates.writeStream.outputMode("update").foreachBatch(record)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def current_totals(store: TableStore) -> DataFrame:
    """Latest running total per operator and month."""
    latest = F.max_by(F.col("children_claimed"), F.col("batch_id"))
    return (store.read("operator_month_totals")
            .groupBy("operator_id", "claim_month").agg(latest.alias("children_claimed")))


def current_breaches(store: TableStore, operators: DataFrame) -> DataFrame:
    """Operator-months whose current total exceeds the licensed capacity."""
    attrs = audit.operator_attributes(operators).select(
        "operator_id", "licensed_capacity_raw", "licensed_capacity")
    usage = current_totals(store).join(attrs, "operator_id")
    return audit.breach_month_rows(audit.breach_months(usage))
