"""Capacity audit: who claims more children than their licence allows, and for how much.

All operators are DataFrame -> DataFrame functions over the raw, text-typed
tables. The chain is::

    claim_usage  ->  breach_months  ->  breach_summary / breach_histogram /
                                        threshold_gap / persistent_breaches /
                                        excess_value / corroborate

``claim_usage`` joins every claim (repeats, double claims and every status
count) to its facility and operator by exact id, then sums children and amounts
per operator and month. The facility -> operator join happens first, between the
two dimensions, so the large claims table is joined only once; Spark chooses a
broadcast or a sort-merge join from the measured sizes, and adaptive execution
splits a skewed facility (one agency can hold a large share of all claims).
Aggregations are partial on the map side, so a hot operator never reaches one
reducer as raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimscope.functions import (
    month_number,
    normalize_region,
    parse_mixed_date,
    read_money,
    read_whole_number,
    strip_spaces,
)
from claimscope.operators.history import timestamp_literal

# One full-block character per operator in the breach histogram bar.
HISTOGRAM_BAR = "█"


def _ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Exact decimal ratio rounded half up; NULL when the denominator is 0 or NULL."""
    q = F.try_divide(numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)"))
    return F.round(q, places)


def operator_attributes(operators: DataFrame) -> DataFrame:
    """Operator columns the audit reports, lightly cleaned, with the capacity as a number."""
    return operators.select(
        "operator_id",
        strip_spaces("operator_name").alias("operator_name"),
        "operator_type",
        normalize_region("region").alias("region"),
        "license_status",
        F.col("licensed_capacity").alias("licensed_capacity_raw"),
        read_whole_number("licensed_capacity").alias("licensed_capacity"),
    )


def facility_month_claims(claims: DataFrame) -> DataFrame:
    """Children and amounts per facility and month, aggregated before any join.

    Map-side partial aggregation collapses a hot facility's claims to one row
    per task and key, so the joins that follow move facility-months, not claims.
    """
    return claims.groupBy("facility_id", "claim_month").agg(
        F.try_sum(read_whole_number("claimed_children")).alias("children"),
        F.try_sum(read_money("claim_amount")).alias("amount"),
        F.count("*").alias("claim_rows"))


def claim_usage(claims: DataFrame, facilities: DataFrame, operators: DataFrame) -> DataFrame:
    """Children and amounts claimed per operator and month, beside operator attributes.

    Claims whose facility or operator does not exist drop out. A NULL month is a
    month of its own. ``amount`` is the sum of readable claim amounts. A sum beyond its type is NULL.
    """
    sites = facilities.select("facility_id", "operator_id").join(
        operator_attributes(operators), "operator_id")
    keyed = facility_month_claims(claims).join(sites, "facility_id")
    attrs = ["operator_id", "operator_name", "operator_type", "region", "license_status",
             "licensed_capacity_raw", "licensed_capacity"]
    return keyed.groupBy(*attrs, "claim_month").agg(
        F.try_sum("children").alias("children_claimed"),
        F.try_sum("amount").alias("amount"),
    )


def operator_month_usage(usage: DataFrame) -> DataFrame:
    """Operator-month usage in report form."""
    return usage.select("operator_id", "operator_name", "operator_type", "region",
                        "license_status", "claim_month", "licensed_capacity", "children_claimed")


def breach_months(usage: DataFrame) -> DataFrame:
    """Operator-months where children claimed exceed the licensed capacity.

    Operators with no stored capacity are left out; an unreadable capacity or
    NULL usage cannot breach. Adds the excess and the ratio (2 places, NULL when
    the capacity is 0).
    """
    return (usage
            .where(F.col("licensed_capacity_raw").isNotNull()
                   & (F.col("children_claimed") > F.col("licensed_capacity")))
            .withColumns({
                "excess_children": F.col("children_claimed") - F.col("licensed_capacity"),
                "capacity_ratio": _ratio(F.col("children_claimed"), F.col("licensed_capacity")),
            }))


def breach_month_rows(breaches: DataFrame) -> DataFrame:
    """Breach months in report form."""
    return breaches.select(
        "operator_id", "claim_month", "licensed_capacity", "children_claimed",
        "excess_children", F.col("capacity_ratio").cast("double").alias("capacity_ratio"))


def breach_counts(breaches: DataFrame) -> DataFrame:
    """Number of breach months per operator."""
    return breaches.groupBy("operator_id").agg(F.count("*").alias("months_in_breach"))


def breach_summary(breaches: DataFrame) -> DataFrame:
    """One row per operator with a breach: months, peaks, mean ratio and the month list."""
    attrs = ["operator_id", "operator_name", "operator_type", "region", "license_status",
             "licensed_capacity"]
    return (breaches.groupBy(*attrs)
            .agg(F.count("*").alias("months_in_breach"),
                 F.max("children_claimed").alias("peak_claimed"),
                 F.max("excess_children").alias("peak_excess"),
                 F.round(F.avg("capacity_ratio"), 2).cast("double").alias("avg_capacity_ratio"),
                 F.collect_list("claim_month").alias("_months"))
            .withColumn("breach_months", F.when(F.size("_months") > 0, F.array_join(
                F.sort_array("_months"), ", ")))
            .drop("_months")
            .orderBy(F.desc("months_in_breach"), F.desc("peak_excess"), "operator_id"))


def breach_histogram(breaches: DataFrame) -> DataFrame:
    """Operators per number of breach months, with a text bar."""
    return (breach_counts(breaches)
            .groupBy("months_in_breach").agg(F.count("*").alias("num_operators"))
            .withColumn("histogram", F.repeat(F.lit(HISTOGRAM_BAR), F.col("num_operators")))
            .orderBy("months_in_breach"))


def threshold_gap(histogram: DataFrame) -> DataFrame:
    """The widest empty range of breach-month counts, smallest lower end on a tie.

    The histogram has one row per distinct count, so it is bounded by the number of months and fits one
    array; each of its neighbours is looked at there, and the claims are read once. ``has_gap`` is false
    and the rest NULL when no two neighbouring counts are two or more apart.
    """
    counts = histogram.agg(F.array_sort(F.collect_list(F.struct("months_in_breach", "num_operators"))).alias("h"))
    gaps = F.transform(F.sequence(F.lit(1), F.size("h") - 1), lambda i: F.struct(
        (F.element_at("h", i + 1)["months_in_breach"] - F.element_at("h", i)["months_in_breach"]).alias("width"),
        (-F.element_at("h", i)["months_in_breach"]).alias("low")))
    widest = F.when(F.size("h") > 1, F.array_max(F.filter(gaps, lambda g: g["width"] >= 2)))

    def operators(side) -> Column:
        return F.aggregate(F.filter("h", side), F.lit(0).cast("bigint"), lambda n, x: n + x["num_operators"])

    a, b = -F.col("g.low"), F.col("g.width") - F.col("g.low")
    return counts.withColumn("g", widest).select(
        F.col("g").isNotNull().alias("has_gap"),
        a.cast("bigint").alias("below_max"),
        (a + 1).cast("bigint").alias("gap_from"),
        (b - 1).cast("bigint").alias("gap_to"),
        b.cast("bigint").alias("above_min"),
        F.when(F.col("g").isNotNull(), operators(lambda x: x["months_in_breach"] <= a)).alias("operators_below"),
        F.when(F.col("g").isNotNull(), operators(lambda x: x["months_in_breach"] >= b)).alias("operators_above"))


def persistent_breaches(breaches: DataFrame, min_periods: int = 3) -> DataFrame:
    """Operators in breach for at least ``min_periods`` months, consecutive or not."""
    return (breaches.groupBy("operator_id", "operator_name")
            .agg(F.count("*").alias("months_in_breach"))
            .where(F.col("months_in_breach") >= min_periods))


def corroborate(suspects: DataFrame, inspections: DataFrame) -> DataFrame:
    """Every inspection of the suspect operators, by operator, date text and id."""
    return (inspections.join(suspects.select("operator_id", "operator_name"), "operator_id")
            .select("operator_name", "operator_id", "inspection_id", "inspection_date", "result",
                    "finding_summary", "follow_up_required")
            .orderBy("operator_id", "inspection_date", "inspection_id"))


def is_capacity_finding(finding: Column) -> Column:
    """A finding that says capacity was exceeded, ignoring case and outer spaces."""
    return F.lower(strip_spaces(finding)) == "capacity exceeded"


def with_grades(suspects: DataFrame, inspections: DataFrame) -> DataFrame:
    """Add inspections, capacity findings and grade: 2+ findings strong, 1 good, else none."""
    per_operator = inspections.groupBy("operator_id").agg(
        F.count("*").alias("inspections"),
        F.count_if(F.coalesce(is_capacity_finding(F.col("finding_summary")), F.lit(False)))
         .alias("capacity_findings"))
    return (suspects.join(per_operator, "operator_id", "left")
            .fillna(0, ["inspections", "capacity_findings"])
            .withColumn("grade", F.when(F.col("capacity_findings") >= 2, "strong")
                        .when(F.col("capacity_findings") == 1, "good").otherwise("none")))


def corroboration_grades(suspects: DataFrame, inspections: DataFrame) -> DataFrame:
    """Grade suspects by the inspections that found capacity exceeded."""
    return with_grades(suspects.select("operator_id", "months_in_breach"), inspections)


def pro_rata_excess(amount: Column, children: Column, capacity: Column) -> Column:
    """Share of a month's amount that pays for children above capacity.

    ``amount * (children - capacity) / children`` in decimals, kept to 14 places; ``to_cents`` rounds
    sums of it. Where that product has over 19 digits before the point, as after a slip in the number of
    children, the share is worked out first, to 14 places. Amounts over 22 digits are left out (NULL).
    """
    excess = children - capacity
    exact = F.try_divide(F.try_multiply(amount, excess.cast("decimal(20,0)")).try_cast("decimal(27,8)"),
                         children.try_cast("decimal(10,0)"))
    share = F.try_divide(excess.cast("decimal(20,0)"), children.cast("decimal(20,0)")).cast("decimal(15,14)")
    rough = F.try_multiply(amount.try_cast("decimal(24,2)"), share)
    return F.coalesce(exact.cast("decimal(38,14)"), rough.try_cast("decimal(38,14)"))


def to_cents(total: Column) -> Column:
    """Round a sum of quotients half up to cents.

    Rounding to 12 places first restores sums that are exact, such as three
    thirds of 3.015, from the digits lost in each division.
    """
    return F.round(F.round(total, 12), 2).cast("decimal(38,2)")


def excess_value(breaches: DataFrame, min_periods: int = 3) -> DataFrame:
    """Per persistent breacher: months, total excess and the pro-rata value of the excess."""
    valued = breaches.withColumn(
        "value", pro_rata_excess(F.col("amount"), F.col("children_claimed"),
                                 F.col("licensed_capacity")))
    return (valued.groupBy("operator_id", "operator_name",
                           F.col("licensed_capacity").alias("capacity"))
            .agg(F.count("*").alias("months_in_breach"),
                 F.try_sum("excess_children").alias("total_excess_children"),
                 to_cents(F.sum("value")).alias("est_excess_claim_value"))
            .where(F.col("months_in_breach") >= min_periods)
            .orderBy(F.desc_nulls_last("est_excess_claim_value"), "operator_id"))


def _enrollment_by_facility(enrollment: DataFrame) -> DataFrame:
    return enrollment.groupBy("facility_id").agg(
        F.count_distinct("enrollment_month").alias("months_with_enrollment"),
        F.sum(read_whole_number("subsidized_count")).alias("total_subsidized_children"))


def _facility_report(facilities: DataFrame, unclaimed: DataFrame,
                     operators: DataFrame) -> DataFrame:
    names = operators.select("operator_id", F.col("operator_name").alias("owner_name"))
    return (facilities.select("facility_id", "facility_name", "operator_id")
            .join(unclaimed, "facility_id")
            .join(names, "operator_id", "left")
            .select("facility_id", "facility_name", F.col("owner_name").alias("operator_name"),
                    F.col("months_with_enrollment").cast("bigint").alias("months_with_enrollment"),
                    F.col("total_subsidized_children").cast("bigint")
                     .alias("total_subsidized_children")))


def under_claiming(facilities: DataFrame, enrollment: DataFrame, claims: DataFrame,
                   operators: DataFrame) -> DataFrame:
    """Facilities with enrollment and no claim at all (claims with NULL facility are ignored).

    Facilities are held against the distinct facility ids of the claims first;
    enrollment is read for those left over only.
    """
    claimed = claims.select("facility_id").where(F.col("facility_id").isNotNull()).distinct()
    left = facilities.select("facility_id").distinct().join(claimed, "facility_id", "left_anti")
    unclaimed = _enrollment_by_facility(enrollment.join(left, "facility_id", "left_semi"))
    return _facility_report(facilities, unclaimed, operators)


def unclaimed_not_in(facilities: DataFrame, enrollment: DataFrame, claims: DataFrame,
                     operators: DataFrame) -> DataFrame:
    """As ``under_claiming`` but with SQL ``NOT IN`` semantics.

    One claim with a NULL facility makes ``x NOT IN (...)`` unknown for every
    facility, so the answer is empty. The NULL check is an ``EXISTS`` subquery
    that stops at the first NULL, and the rest is an ordinary anti join, which
    scales where Spark's null-aware anti join would have to broadcast all claims.
    """
    has_null = claims.where(F.col("facility_id").isNull()).exists()
    return under_claiming(facilities, enrollment, claims, operators).where(~has_null)


def regional_rollup(claims: DataFrame, facilities: DataFrame, operators: DataFrame) -> DataFrame:
    """Claims by normalised region and operator type: operators, facilities, children, capacity.

    The mean capacity is taken over claim rows, so busy operators weigh more:
    claims are first counted per facility (partially, map-side), and each
    facility's capacity is weighted by its claim rows.
    """
    per_site = claims.groupBy("facility_id").agg(
        F.sum(read_whole_number("claimed_children")).alias("children"),
        F.count("*").alias("claim_rows"))
    sites = facilities.select("facility_id", "operator_id").join(
        operators.select("operator_id", normalize_region("region").alias("region"),
                         "operator_type",
                         read_whole_number("licensed_capacity").alias("capacity")),
        "operator_id")
    joined = per_site.join(sites, "facility_id")
    weighted = F.col("capacity").cast("decimal(20,0)") * F.col("claim_rows")
    weight = F.when(F.col("capacity").isNotNull(), F.col("claim_rows"))
    return (joined.groupBy("region", "operator_type")
            .agg(F.count_distinct("operator_id").alias("operators"),
                 F.count_distinct("facility_id").alias("facilities"),
                 F.sum("children").alias("total_children_claimed"),
                 F.round(F.try_divide(F.sum(weighted), F.sum(weight).cast("decimal(20,0)")), 1)
                  .cast("double").alias("avg_licensed_capacity"))
            .orderBy(F.desc_nulls_last("total_children_claimed"), F.asc_nulls_last("region"),
                     F.asc_nulls_last("operator_type")))


# Severity, topic, finding and recommendation of each line of the findings summary.
FINDINGS = (
    ("CONFIRMED", "persistent_breach",
     "Operators over licensed capacity in at least three months",
     "Recover the excess payments and schedule inspections"),
    ("QUESTION", "short_breach",
     "Operators over licensed capacity in one or two months",
     "Ask the operators to explain before acting"),
    ("BLOCKED", "no_capacity",
     "Operators with no readable licensed capacity, so they cannot be audited",
     "Obtain the licensed capacity from the licensing office"),
    ("INTEGRITY", "orphan_facility",
     "Facilities that point at an operator that does not exist",
     "Correct the operator reference of these facilities"),
    ("INTEGRITY", "duplicate_claim",
     "Facility-months claimed more than once",
     "Check for double billing before paying"),
    ("INTEGRITY", "orphan_enrollment",
     "Facility ids in enrollment that match no facility",
     "Correct the facility reference in enrollment submissions"),
    ("UNDER-CLAIMING", "under_claiming",
     "Facilities with enrolled children that never submitted a claim",
     "Contact the facilities about unclaimed subsidies"),
)


def findings_summary(claims: DataFrame, facilities: DataFrame, operators: DataFrame,
                     enrollment: DataFrame, min_periods: int = 3,
                     breaches: DataFrame | None = None) -> DataFrame:
    """The seven-line audit summary, every count computed from the data.

    Each line is a one-row aggregate; Spark runs all seven in one job and reuses
    the shared scans and the breach computation. ``breaches`` is the ``breach_summary`` of the
    same claims, where it is already stored: then the claims aren't summed by month again.
    """
    from claimscope.operators import profiling

    if breaches is None:
        counts = breach_counts(breach_months(claim_usage(claims, facilities, operators)))
    else:
        counts = breaches.groupBy("operator_id").agg(F.sum("months_in_breach").alias("months_in_breach"))
    lost_sites = profiling.orphan_keys(enrollment, facilities, "facility_id")
    measures = {
        "persistent_breach": counts.where(F.col("months_in_breach") >= min_periods)
                                   .agg(F.count("*")),
        "short_breach": counts.where(F.col("months_in_breach") < min_periods).agg(F.count("*")),
        "no_capacity": profiling.unassessable(operators).agg(F.count("*")),
        "orphan_facility": profiling.orphan_facilities(facilities, operators).agg(F.count("*")),
        "duplicate_claim": claims.groupBy("facility_id", "claim_month").count()
                                 .where(F.col("count") > 1).agg(F.count("*")),
        "orphan_enrollment": lost_sites.agg(F.count("facility_id")),
        "under_claiming": under_claiming(facilities, enrollment, claims, operators)
                          .agg(F.count("*")),
    }
    rows = None
    for severity, topic, finding, advice in FINDINGS:
        row = measures[topic].select(
            F.lit(severity).alias("severity"), F.lit(topic).alias("topic"),
            F.lit(finding).alias("finding"),
            F.col(measures[topic].columns[0]).cast("bigint").alias("num_operators"),
            F.lit(advice).alias("recommendation"))
        rows = row if rows is None else rows.unionByName(row)
    return rows.orderBy("severity", "topic")


def breach_streaks(breaches: DataFrame) -> DataFrame:
    """Longest run of consecutive breach months per operator, and how many runs it has.

    Gaps and islands: within an operator, consecutive months keep
    ``month index - rank`` constant, so each run is one group. Windows are
    partitioned by operator and hold at most one row per month.
    """
    dated = (breaches.select("operator_id", "operator_name", "claim_month")
             .withColumn("_idx", month_number(F.col("claim_month")))
             .where(F.col("_idx").isNotNull()))
    rank = F.row_number().over(Window.partitionBy("operator_id").orderBy("_idx"))
    runs = (dated.withColumn("_run", F.col("_idx") - rank)
            .groupBy("operator_id", "operator_name", "_run")
            .agg(F.count("*").alias("length"), F.min("claim_month").alias("run_start"),
                 F.max("claim_month").alias("run_end"), F.min("_idx").alias("_start_idx")))
    # Longest run first; on a tie, the earliest run (largest negated start index).
    longest = F.max_by(F.struct("run_start", "run_end"),
                       F.struct(F.col("length"), -F.col("_start_idx")))
    return (runs.groupBy("operator_id", "operator_name")
            .agg(F.sum("length").alias("months_in_breach"),
                 F.count("*").alias("breach_runs"),
                 F.max("length").alias("longest_run"),
                 longest.alias("_longest"))
            .select("operator_id", "operator_name",
                    F.col("months_in_breach").cast("bigint").alias("months_in_breach"),
                    "breach_runs", "longest_run",
                    F.col("_longest.run_start").alias("longest_run_start"),
                    F.col("_longest.run_end").alias("longest_run_end"))
            .orderBy(F.desc("longest_run"), F.desc("months_in_breach"), "operator_id"))


def enrollment_vs_claims(claims: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Facility-months claiming more children than their subsidised enrollment.

    Both sides are reduced to one row per facility and month before the join,
    so a facility with many rows reaches the join as one row per month.
    """
    claimed = (claims.groupBy("facility_id", "claim_month")
               .agg(F.sum(read_whole_number("claimed_children")).alias("children_claimed"))
               .withColumnRenamed("claim_month", "month"))
    enrolled = (enrollment.groupBy("facility_id", "enrollment_month")
                .agg(F.sum(read_whole_number("subsidized_count")).alias("subsidized_enrolled"))
                .withColumnRenamed("enrollment_month", "month"))
    return (claimed.join(enrolled, ["facility_id", "month"])
            .where(F.col("children_claimed") > F.col("subsidized_enrolled"))
            .select("facility_id", F.col("month").alias("claim_month"), "children_claimed",
                    "subsidized_enrolled",
                    (F.col("children_claimed") - F.col("subsidized_enrolled"))
                    .alias("excess_children")))


def open_follow_ups(inspections: DataFrame) -> DataFrame:
    """Inspections that required a follow-up with no later inspection of the same operator.

    The follow-up flag is ``Y`` in any case with outer spaces ignored. Dates are
    read in any known layout; inspections with an unreadable date are left out.
    The latest date per operator comes from an aggregation joined back, so an
    operator with many inspections is never held in one window.
    """
    dated = inspections.withColumn("_date", parse_mixed_date("inspection_date")).where(
        F.col("_date").isNotNull())
    latest = dated.groupBy("operator_id").agg(F.max("_date").alias("_latest"))
    flagged = dated.where(F.upper(strip_spaces("follow_up_required")) == "Y")
    return (flagged.join(latest, "operator_id")
            .where(F.col("_date") == F.col("_latest"))
            .select("operator_id", "inspection_id", "inspection_date", "result",
                    "finding_summary")
            .orderBy("inspection_date", "inspection_id"))


# Recommendation for each verdict, in report order; only confirmed breaches are escalated.
VERDICTS = {
    "CONFIRMED": "Escalate: recover the excess payments and inspect",
    "QUESTION": "Ask the operator to explain; do not accuse",
    "BLOCKED": "Obtain the licensed capacity before judging",
    "NONE": "No action",
}


def operator_verdicts(claims: DataFrame, facilities: DataFrame, operators: DataFrame,
                      inspections: DataFrame, min_periods: int = 3) -> DataFrame:
    """One verdict per operator with its evidence; operators without claims stay.

    An operator without a readable capacity is blocked, one in breach for at
    least ``min_periods`` months is confirmed, and one with fewer is questioned.
    """
    excess = excess_value(breach_months(claim_usage(claims, facilities, operators)), 1).select(
        "operator_id", "months_in_breach", "est_excess_claim_value")
    months = F.col("months_in_breach")
    judged = (operators.select("operator_id", strip_spaces("operator_name").alias("operator_name"),
                               read_whole_number("licensed_capacity").isNull().alias("_blocked"))
              .join(excess, "operator_id", "left")
              .withColumns({"months_in_breach": F.coalesce(months, F.lit(0)).cast("bigint"),
                            "est_excess_claim_value": F.coalesce("est_excess_claim_value", F.lit(0))
                                                       .cast("decimal(38,2)")})
              .withColumn("severity", F.when(F.col("_blocked"), "BLOCKED")
                          .when(months >= min_periods, "CONFIRMED")
                          .when(months > 0, "QUESTION").otherwise("NONE")))
    advice = F.create_map(*[F.lit(x) for pair in VERDICTS.items() for x in pair])
    rank = F.array_position(F.array(*map(F.lit, VERDICTS)), F.col("severity"))
    return (with_grades(judged, inspections)
            .withColumn("recommendation", advice[F.col("severity")])
            .orderBy(rank, F.desc("est_excess_claim_value"), "operator_id")
            .select("operator_id", "operator_name", "severity", "months_in_breach",
                    "est_excess_claim_value", "capacity_findings", "grade", "recommendation"))


def compare_runs(claims: DataFrame, deletions: DataFrame, facilities: DataFrame,
                 operators: DataFrame, before: dt.datetime, after: dt.datetime) -> DataFrame:
    """How each operator's breach months and excess value moved between two moments.

    Each claim is marked with the moments at which it was loaded and not yet
    deleted, so both states are summed in one pass over the claims.
    """
    gone = deletions.groupBy("claim_id").agg(F.min("deleted_at").alias("_gone_at"))
    moments = {"before": timestamp_literal(before), "after": timestamp_literal(after)}
    present = {name: (F.col("_loaded_at") <= at) & (F.col("_gone_at").isNull() | (F.col("_gone_at") > at))
               for name, at in moments.items()}
    marked = claims.join(gone, "claim_id", "left").select(
        "facility_id", "claim_month", read_whole_number("claimed_children").alias("children"),
        read_money("claim_amount").alias("amount"), *[c.alias(name) for name, c in present.items()])
    sums = [F.try_sum(F.when(F.col(name), F.col(what))).alias(f"{what}_{name}")
            for name in moments for what in ("children", "amount")]
    per_site = marked.groupBy("facility_id", "claim_month").agg(
        *sums, F.count_if(F.col("after") & ~F.col("before")).alias("added"),
        F.count_if(F.col("before") & ~F.col("after")).alias("removed"))
    totals = [c for c in per_site.columns if c not in ("facility_id", "claim_month")]
    capacity = F.col("licensed_capacity")
    monthly = (per_site.join(facilities.select("facility_id", "operator_id"), "facility_id")
               .groupBy("operator_id", "claim_month").agg(*[F.try_sum(c).alias(c) for c in totals])
               .join(operators.select("operator_id", read_whole_number("licensed_capacity")
                                      .alias("licensed_capacity")), "operator_id"))
    results = []
    for name in moments:
        children, amount = F.col(f"children_{name}"), F.col(f"amount_{name}")
        value = F.when(children > capacity, pro_rata_excess(amount, children, capacity))
        results += [F.count_if(children > capacity).alias(f"months_{name}"),
                    F.coalesce(to_cents(F.sum(value)), F.lit(0)).cast("decimal(38,2)").alias(f"value_{name}")]
    change = (F.col("value_after") - F.col("value_before")).cast("decimal(38,2)")
    return (monthly.groupBy("operator_id")
            .agg(*results, F.sum("added").alias("claims_added"), F.sum("removed").alias("claims_removed"))
            .where((F.col("months_before") > 0) | (F.col("months_after") > 0))
            .select("operator_id", "months_before", "months_after", "value_before", "value_after",
                    change.alias("value_change"), "claims_added", "claims_removed")
            .orderBy(F.desc(F.abs("value_change")), "operator_id"))
