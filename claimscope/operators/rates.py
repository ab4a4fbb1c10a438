"""What operators bill per child, and what their enrollment is worth at the official rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.functions import clean_region, read_money, read_whole_number
from claimscope.operators.dimensional import AGE_BANDS, by_age_band


def _owners(facilities: DataFrame, operators: DataFrame) -> DataFrame:
    """Facilities with a known operator, and that operator's cleaned region."""
    return facilities.select("facility_id", "operator_id").join(
        operators.select("operator_id", clean_region("region").alias("region")), "operator_id")


def rate_per_child(claims: DataFrame, facilities: DataFrame, operators: DataFrame,
                   max_ratio: float = 1.25) -> DataFrame:
    """Claimed amount per child of each operator-month against the median of its region.

    Claims whose children or amount can't be read are left out. A rate above
    ``max_ratio`` times the median is implausible.
    """
    readable = (claims.select("facility_id", "claim_month",
                              read_whole_number("claimed_children").alias("children"),
                              read_money("claim_amount").alias("amount"))
                .where("children is not null and amount is not null"))
    per_site = readable.groupBy("facility_id", "claim_month").agg(
        F.sum("children").alias("children"), F.sum("amount").alias("amount"))
    # Narrow decimals leave the quotient 15 places, enough to round to cents exactly.
    rate = F.when(F.col("children_claimed") > 0, F.round(
        F.try_divide(F.col("claimed_amount").try_cast("decimal(20,2)"),
                     F.col("children_claimed").try_cast("decimal(12,0)")), 2).cast("decimal(38,2)"))
    rates = (per_site.join(_owners(facilities, operators), "facility_id")
             .groupBy("operator_id", "region", "claim_month")
             .agg(F.sum("children").alias("children_claimed"),
                  F.sum("amount").cast("decimal(38,2)").alias("claimed_amount"))
             .withColumn("rate_per_child", rate))
    # The median is taken over whole cents, so the mean of the middle two is exact.
    cents = F.median((F.col("rate_per_child") * 100).cast("bigint"))
    medians = rates.groupBy(F.col("region").alias("_region"), F.col("claim_month").alias("_month")).agg(
        (F.round(cents).cast("decimal(20,0)") / 100).cast("decimal(38,2)").alias("regional_median"))
    same_group = F.col("region").eqNullSafe(F.col("_region")) & F.col("claim_month").eqNullSafe(F.col("_month"))
    limit = F.col("regional_median") * F.lit(str(max_ratio)).cast("decimal(6,3)")
    return rates.join(medians, same_group).select(
        "operator_id", "claim_month", "region", "children_claimed", "claimed_amount",
        "rate_per_child", "regional_median", (F.col("rate_per_child") > limit).alias("is_implausible"))


def subsidy_gap(claims: DataFrame, enrollment: DataFrame, facilities: DataFrame,
                operators: DataFrame) -> DataFrame:
    """Money claimed per operator and month less what subsidised enrollment is worth.

    Children in unknown age bands and unreadable values add nothing; a month that
    only one of the tables has still gets a row.
    """
    money = "decimal(38,2)"
    claimed = claims.groupBy("facility_id", F.col("claim_month").alias("month")).agg(
        F.sum(read_money("claim_amount")).cast(money).alias("claimed"), F.lit(None).cast(money).alias("expected"))
    worth = read_whole_number("subsidized_count") * by_age_band("age_band", [rate for _, rate in AGE_BANDS])
    expected = enrollment.groupBy("facility_id", F.col("enrollment_month").alias("month")).agg(
        F.lit(None).cast(money).alias("claimed"), F.sum(worth).cast(money).alias("expected"))
    total = {name: F.coalesce(F.sum(name), F.lit(0)).cast(money) for name in ("claimed", "expected")}
    return (claimed.unionByName(expected).join(_owners(facilities, operators), "facility_id")
            .groupBy("operator_id", "month")
            .agg(total["claimed"].alias("claimed_amount"), total["expected"].alias("expected_amount"))
            .withColumn("gap", (F.col("claimed_amount") - F.col("expected_amount")).cast(money))
            .orderBy(F.desc("gap"), "operator_id", "month"))
