"""What an audit result means: how much it covers, why limits are broken, what to recover, whom to visit.

As in the capacity audit, claims are summed per facility and month before any
join, so a busy facility reaches the joins as a few rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimscope.functions import (
    is_decimal_text,
    month_start,
    read_money,
    read_number,
    read_whole_number,
)
from claimscope.operators.audit import facility_month_claims, persistent_breaches, pro_rata_excess, to_cents
from claimscope.operators.dimensional import HISTORY_START
from claimscope.operators.history import timestamp_literal

# What can become of a claim in the capacity audit, in the order in which it is tested.
OUTCOMES = ("NO_FACILITY", "NO_OPERATOR", "NO_CAPACITY", "NO_COUNT", "ASSESSED")


def _share(part: Column, total: Column, places: int = 4) -> Column:
    """``part / total`` rounded half up, in whole numbers, as decimal division keeps too few digits."""
    cents = [F.abs(c * 100).cast("decimal(33,0)") for c in (part, total)]
    doubled = (cents[0] * (2 * 10 ** places)).cast("decimal(38,0)") + cents[1]
    units = F.call_function("div", doubled.cast("decimal(38,0)"), F.nullif(cents[1] * 2, F.lit(0)))
    return (units * F.signum(part) * F.signum(total) / 10 ** places).cast(f"decimal(38,{places})")


def audit_coverage(claims: DataFrame, facilities: DataFrame, operators: DataFrame) -> DataFrame:
    """Claims and money that the capacity audit can judge, and why it can't judge the rest.

    Each claim row has the first outcome that applies, so the outcomes add up to all rows. Every outcome
    has a row, also without claims.
    """
    counted = F.coalesce(is_decimal_text("claimed_children"), F.lit(False))
    amount = read_money("claim_amount")
    per_site = claims.groupBy("facility_id", counted.alias("counted")).agg(
        F.count("*").alias("claims"), F.try_sum(amount).alias("amount"), F.count_if(amount.isNull()).alias("unreadable"))
    sites = facilities.select("facility_id", F.lit(True).alias("has_site"), "operator_id")
    judged = operators.select("operator_id", read_number("licensed_capacity").isNotNull().alias("has_capacity"))
    outcome = (F.when(F.col("has_site").isNull(), OUTCOMES[0]).when(F.col("has_capacity").isNull(), OUTCOMES[1])
               .when(~F.col("has_capacity"), OUTCOMES[2]).when(~F.col("counted"), OUTCOMES[3]).otherwise(OUTCOMES[4]))
    found = (per_site.join(sites, "facility_id", "left").join(judged, "operator_id", "left")
             .groupBy(outcome.alias("outcome"))
             .agg(F.sum("claims").alias("claims"),
                  F.count_distinct(F.when(F.col("has_capacity").isNotNull(), F.col("operator_id"))).alias("operators"),
                  F.try_sum("amount").cast("decimal(38,2)").alias("claimed_amount"),
                  F.sum("unreadable").alias("unreadable_amounts")))
    every = claims.sparkSession.createDataFrame(list(enumerate(OUTCOMES)), "place int, outcome string")
    filled = every.join(found, "outcome", "left").fillna(0, ["claims", "operators", "claimed_amount", "unreadable_amounts"])
    total = F.try_sum("claimed_amount").over(Window.partitionBy())  # of five rows
    return (filled.withColumn("amount_share", _share(F.col("claimed_amount"), total)).orderBy("place")
            .select("outcome", "claims", "operators", F.col("claimed_amount").cast("decimal(38,2)").alias("claimed_amount"),
                    "unreadable_amounts", "amount_share"))


def breach_causes(limits: DataFrame, enrollment: DataFrame, facilities: DataFrame) -> DataFrame:
    """Whether the children over each month's limit were enrolled (overcrowding) or only claimed (overclaiming).

    ``limits`` has the capacity in force and the children claimed per operator and month. Missing and
    negative enrolment counts are skipped; a month without any other has an unknown cause.
    """
    count = read_whole_number("enrolled_count")
    enrolled = (enrollment.groupBy("facility_id", F.col("enrollment_month").alias("claim_month"))
                .agg(F.try_sum(F.when(count >= 0, count)).alias("enrolled"))
                .join(facilities.select("facility_id", "operator_id"), "facility_id")
                .groupBy("operator_id", "claim_month").agg(F.try_sum("enrolled").alias("enrolled_children")))
    claimed, limit, children = F.col("children_claimed"), F.col("capacity_in_force"), F.col("enrolled_children")
    present = F.when(children.isNotNull(), F.greatest(F.least(claimed, children) - limit, F.lit(0)))
    return (limits.where(claimed > limit).join(enrolled, ["operator_id", "claim_month"], "left")
            .withColumn("excess_enrolled", present)
            .withColumn("excess_not_enrolled", claimed - limit - F.col("excess_enrolled"))
            .withColumn("cause", F.when(children.isNull(), "UNKNOWN")
                        .when(F.col("excess_not_enrolled") == 0, "OVERCROWDING")
                        .when(F.col("excess_enrolled") == 0, "OVERCLAIMING").otherwise("BOTH"))
            .select("operator_id", "claim_month", "capacity_in_force", "children_claimed", "enrolled_children",
                    "excess_enrolled", "excess_not_enrolled", "cause")
            .orderBy("operator_id", "claim_month"))


def audit_backtest(claims: DataFrame, deletions: DataFrame, facilities: DataFrame, operators: DataFrame,
                   runs: Sequence[dt.datetime], min_periods: int = 3) -> DataFrame:
    """When each persistent breacher could first have been caught, and what it was overpaid from then on.

    A run sees the claims loaded and not yet deleted at its time. The claims are read once, not once for
    each run: a claim adds to its month at the first run that sees it, and is taken off at the first that
    no longer does. Running sums over these changes give every run's months. ``runs`` must ascend.
    """
    times = F.array(*map(timestamp_literal, runs))

    def first_run_from(moment: str) -> Column:
        return F.when(F.col(moment).isNull(), len(runs)).otherwise(F.size(F.filter(times, lambda t: t < F.col(moment))))

    gone = deletions.groupBy("claim_id").agg(F.min("deleted_at").alias("_gone_at"))
    children, amount = read_whole_number("claimed_children"), read_money("claim_amount")
    seen = (claims.join(gone, "claim_id", "left")
            .groupBy("facility_id", "claim_month", first_run_from("_loaded_at").alias("start"), first_run_from("_gone_at").alias("end"))
            .agg(F.try_sum(children.cast("decimal(20,0)")).alias("children"), F.count(children).alias("counts"),
                 F.try_sum(amount).alias("amount"))
            .where("start < end").fillna(0, ["children", "amount"]))
    signs = F.explode(F.array(F.struct(F.col("start").alias("run"), F.lit(1).alias("sign")),
                              F.struct(F.col("end").alias("run"), F.lit(-1).alias("sign"))))
    sums = ("children", "counts", "amount")
    changes = (seen.withColumn("change", signs).where(F.col("change.run") < len(runs))
               .join(facilities.select("facility_id", "operator_id"), "facility_id")
               .groupBy("operator_id", "claim_month", F.col("change.run").alias("run"))
               .agg(*(F.try_sum(F.col(c) * F.col("change.sign")).alias(c) for c in sums))
               .join(operators.select("operator_id", read_whole_number("licensed_capacity").alias("capacity")), "operator_id"))

    # An operator's months change at most once a run, so these windows stay small.
    month = Window.partitionBy("operator_id", "claim_month").orderBy("run")
    states = changes.select("operator_id", "claim_month", "run", "capacity", F.lead("run").over(month).isNull().alias("last"),
                            *(F.try_sum(c).over(month).alias(c) for c in sums))
    claimed = F.when(F.col("counts") > 0, F.col("children")).try_cast("bigint")
    breach = F.coalesce(claimed > F.col("capacity"), F.lit(False))
    states = (states.withColumn("breach", breach.cast("int"))
              .withColumn("value", F.when(F.col("last") & breach, pro_rata_excess(F.col("amount"), claimed, F.col("capacity"))))
              .withColumn("step", F.col("breach") - F.coalesce(F.lag("breach").over(month), F.lit(0))))
    operator = Window.partitionBy("operator_id")
    by_run = operator.orderBy("run").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    caught = (states.withColumn("months", F.sum("step").over(by_run))
              .withColumn("first", F.min(F.when(F.col("months") >= min_periods, F.col("run"))).over(operator))
              .where("first is not null")
              .withColumn("first_run", F.to_date(F.get(times, F.col("first")))))
    later = F.col("claim_month") >= F.date_format("first_run", "yyyy-MM")
    return (caught.groupBy("operator_id", "first_run")
            .agg(F.sum(F.when(F.col("run") <= F.col("first"), F.col("step"))).alias("months_then"),
                 F.sum("step").alias("months_now"),
                 F.coalesce(to_cents(F.try_sum(F.when(later, F.col("value")))), F.lit(0)).cast("decimal(38,2)").alias("avoidable_value"))
            .orderBy(F.desc("avoidable_value"), "operator_id"))


def double_billing(claims: DataFrame, facilities: DataFrame) -> DataFrame:
    """Facility-months paid more than once, with the least that was overpaid.

    Only approved claims were paid. Rows that share a claim id are one claim, loaded repeatedly; its
    largest readable amount counts. The largest claim of the month is taken as the rightful one.
    """
    paid = (claims.where("claim_status = 'Approved' and facility_id is not null and claim_month is not null")
            .groupBy("facility_id", "claim_month", "claim_id")
            .agg(F.coalesce(F.max(read_money("claim_amount")), F.lit(0)).cast("decimal(38,2)").alias("amount")))
    months = (paid.groupBy("facility_id", "claim_month")
              .agg(F.count("*").alias("paid_claims"), F.try_sum("amount").cast("decimal(38,2)").alias("paid_amount"),
                   F.max("amount").alias("_rightful"), F.sort_array(F.collect_list("claim_id")).alias("claim_ids"))
              .where("paid_claims > 1"))
    return (months.join(facilities.select("facility_id", "operator_id"), "facility_id", "left")
            .select("facility_id", "claim_month", "operator_id", "paid_claims", "paid_amount",
                    (F.col("paid_amount") - F.col("_rightful")).cast("decimal(38,2)").alias("recoverable_amount"), "claim_ids")
            .orderBy(F.desc("recoverable_amount"), "facility_id", "claim_month"))


def case_events(breaches: DataFrame, claims: DataFrame, facilities: DataFrame, inspections: DataFrame,
                versions: DataFrame, min_periods: int = 3) -> DataFrame:
    """Dated events of every operator to escalate: breaches, inspections, licence changes, double claims.

    An event whose month or day isn't a real one keeps its row, with a NULL date.
    """
    def events(rows: DataFrame, kind: str, date: Column, item: Column | None = None,
               quantity: Column | None = None, detail: Column | None = None) -> DataFrame:
        rest = {"item": (item, "string"), "quantity": (quantity, "bigint"), "detail": (detail, "string")}
        return rows.select("operator_id", date.alias("event_date"), F.lit(kind).alias("event_type"),
                           *((F.lit(None) if c is None else c).cast(t).alias(name) for name, (c, t) in rest.items()))

    day = F.col("inspection_date")
    day = F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(day, "yyyy-MM-dd"))
    doubled = facility_month_claims(claims).where("claim_rows > 1").join(facilities.select("facility_id", "operator_id"), "facility_id")
    every = [events(breaches, "BREACH", month_start("claim_month"), F.col("claim_month"), F.col("excess_children")),
             events(inspections, "INSPECTION", day, F.col("inspection_id"), detail=F.col("finding_summary")),
             events(versions.where(F.col("valid_from") > HISTORY_START), "LICENCE_CHANGE", F.col("valid_from"),
                    quantity=F.col("licensed_capacity"), detail=F.col("license_status")),
             events(doubled, "DOUBLE_CLAIM", month_start("claim_month"), F.col("facility_id"), F.col("claim_rows"))]
    confirmed = persistent_breaches(breaches, min_periods).select("operator_id")
    rows = every[0]
    for more in every[1:]:
        rows = rows.unionByName(more)
    return rows.join(confirmed, "operator_id", "left_semi")
