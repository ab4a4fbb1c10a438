"""Reports that judge each month by the licence then in force.

All start from claim sums per facility, month, status and operator version.
``versioned_claims`` takes them from raw claims, ``versioned_fact`` from the stored
fact. Both sum the claims before any join, so a busy facility or operator
reaches the joins as a few rows a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.functions import month_start, read_money, read_whole_number, strip_spaces
from claimscope.operators.audit import pro_rata_excess, to_cents
from claimscope.operators.joins import point_in_time_join

VERSION_COLUMNS = ("operator_name", "operator_type", "region", "license_status",
                   "licensed_capacity")


def versioned_claims(claims: DataFrame, facilities: DataFrame, versions: DataFrame) -> DataFrame:
    """Claim sums per facility, month and status, with the operator version in force.

    The version is the one valid on the first day of the claim month. Claims
    without a facility, a readable month or a version then in force drop out.
    """
    sums = (claims.groupBy("facility_id", "claim_month", "claim_status")
            .agg(F.count("*").alias("claims"),
                 F.try_sum(read_whole_number("claimed_children")).alias("children"),
                 F.try_sum(read_money("claim_amount", 2, 12)).alias("amount")))
    owned = (sums.join(facilities.select("facility_id", "operator_id"), "facility_id")
             .withColumn("_first_day", month_start("claim_month")))
    versions = versions.select("operator_id", *VERSION_COLUMNS, "valid_from", "valid_to")
    return (point_in_time_join(owned, versions, "operator_id", "_first_day", how="inner")
            .drop("_first_day", "valid_from", "valid_to"))


def versioned_fact(fact: DataFrame, dim_operator: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The sums of ``versioned_claims`` from the stored fact and its dimensions."""
    sums = (fact.groupBy("operator_key", F.col("facility_key").alias("facility_id"), "date_key",
                         "claim_status")
            .agg(F.count("*").alias("claims"), F.try_sum("claimed_children").alias("children"),
                 F.try_sum("claim_amount").alias("amount")))
    return (sums.join(dim_operator.select("operator_key", "operator_id", *VERSION_COLUMNS),
                      "operator_key")
            .join(dim_date.select("date_key", "claim_month"), "date_key")
            .drop("operator_key", "date_key"))


def _operator_months(usage: DataFrame) -> DataFrame:
    """Children and amount per operator and month; one version is in force in each."""
    return (usage.groupBy("operator_id", *VERSION_COLUMNS, "claim_month")
            .agg(F.try_sum("children").alias("children"), F.try_sum("amount").alias("amount")))


def limit_in_force(usage: DataFrame) -> DataFrame:
    """Per operator and month: the capacity of the version in force and children claimed."""
    return (_operator_months(usage)
            .select("claim_month", "operator_id", F.col("licensed_capacity").alias("capacity_in_force"),
                    F.col("children").alias("children_claimed"))
            .orderBy("operator_id", "claim_month"))


def capacity_audit(usage: DataFrame, min_periods: int = 3) -> DataFrame:
    """Persistent breaches against the limit in force, per operator and capacity value.

    The threshold applies per capacity value, so an operator can appear twice,
    and breaches split by a change may not reach it on either side.
    """
    capacity = F.col("licensed_capacity")
    breaches = (_operator_months(usage).where(F.col("children") > capacity)
                .withColumn("value", pro_rata_excess(F.col("amount"), F.col("children"), capacity)))
    return (breaches.groupBy("operator_id", "operator_name", "region",
                             capacity.alias("capacity_in_force"))
            .agg(F.count("*").alias("months_in_breach"),
                 F.max("children").alias("peak_claimed"),
                 F.try_sum(F.col("children") - capacity).alias("total_excess_children"),
                 to_cents(F.try_sum("value")).alias("est_excess_value"))
            .where(F.col("months_in_breach") >= min_periods)
            .orderBy(F.desc_nulls_last("est_excess_value"), "operator_id", "capacity_in_force"))


def funding_by_region(usage: DataFrame) -> DataFrame:
    """Approved claims by cleaned region: operators, facilities, children, funding per child."""
    total, children = F.try_sum("amount"), F.try_sum("children")
    return (usage.where(F.col("claim_status") == "Approved").groupBy("region")
            .agg(F.count_distinct("operator_id").alias("operators"),
                 F.count_distinct("facility_id").alias("facilities"),
                 children.alias("total_children_claimed"),
                 total.cast("decimal(38,2)").alias("total_funding"),
                 F.round(F.try_divide(total, children.cast("decimal(20,0)")), 2)
                  .cast("decimal(38,2)").alias("funding_per_child"))
            .orderBy(F.desc_nulls_last("total_funding"), F.asc_nulls_last("region")))


def _or_zero(total: Column, kind: str = "bigint") -> Column:
    return F.coalesce(total, F.lit(0)).cast(kind)


def expired_licence_claims(usage: DataFrame) -> DataFrame:
    """Claims for months that began with the operator's licence expired, most approved money first."""
    approved = F.when(F.col("claim_status") == "Approved", F.col("amount"))
    return (usage.where(F.upper(strip_spaces("license_status")) == "EXPIRED")
            .groupBy("operator_id", "claim_month")
            .agg(F.try_sum("claims").alias("claims"),
                 _or_zero(F.try_sum("children")).alias("children_claimed"),
                 _or_zero(F.try_sum("amount"), "decimal(38,2)").alias("claimed_amount"),
                 _or_zero(F.try_sum(approved), "decimal(38,2)").alias("approved_amount"))
            .orderBy(F.desc("approved_amount"), "operator_id", "claim_month"))


def breach_dashboard(usage: DataFrame) -> DataFrame:
    """Monthly breach trend: overall, by region, by operator type and by both.

    An operator-month is assessed when its capacity and its children are known.
    ``region`` and ``operator_type`` are NULL at levels that don't use them.
    """
    capacity, children = F.col("licensed_capacity"), F.col("children")
    breach = children > capacity
    months = _operator_months(usage).select(
        "claim_month", "region", "operator_type", "children",
        (capacity.isNotNull() & children.isNotNull()).alias("assessed"),
        F.coalesce(breach, F.lit(False)).alias("in_breach"),
        F.when(breach, children - capacity).alias("excess"),
        F.when(breach, pro_rata_excess(F.col("amount"), children, capacity)).alias("value"))
    month, region, kind = F.col("claim_month"), F.col("region"), F.col("operator_type")
    levels = [[month], [month, region], [month, kind], [month, region, kind]]
    unused = F.grouping("region") * 2 + F.grouping("operator_type")
    return (months.groupingSets(levels, month, region, kind)
            .agg(F.element_at(F.array(*map(F.lit, ("region_and_type", "region", "operator_type", "all"))),
                              unused.cast("int") + 1).alias("level"),
                 F.count("*").alias("operators"),
                 F.count_if("assessed").alias("assessed"),
                 F.count_if("in_breach").alias("in_breach"),
                 _or_zero(F.try_sum("children")).alias("children_claimed"),
                 _or_zero(F.try_sum("excess")).alias("excess_children"),
                 _or_zero(to_cents(F.try_sum("value")), "decimal(38,2)").alias("excess_value"))
            .select("claim_month", "level", "region", "operator_type", "operators", "assessed",
                    "in_breach", "children_claimed", "excess_children", "excess_value"))
