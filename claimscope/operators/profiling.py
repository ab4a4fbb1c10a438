"""Profiling and data-quality checks over raw tables.

Each check is one pass per table: per-column counts are computed in a single
aggregate and then unpivoted, so a table is scanned once however many columns
it has. Only the columns a check needs are selected, and Parquet prunes the rest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.functions import (
    clean_region,
    is_decimal_text,
    month_number,
    normalize_region,
    parse_mixed_date,
    read_number,
    strip_spaces,
)

# Accuracy of the approximate distinct counts (relative standard deviation).
APPROX_DISTINCT_RSD = 0.01
# Accuracy of the approximate percentiles: rank error is at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, by label."""
    return _union_all([df.agg(F.count("*").alias("row_count"))
                       .select(F.lit(name).alias("tbl"), "row_count")
                       for name, df in tables.items()]).orderBy("tbl")


def period_coverage(df: DataFrame, label: str, month: str, entity: str) -> DataFrame:
    """First and last month (text order), distinct months and distinct entities.

    Each column is reduced to its distinct values first, which takes a hash table of those values. The
    least and greatest text beside distinct counts would have every row sorted.
    """
    months = df.select(month).distinct().agg(
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        F.count(month).alias("distinct_months"))
    entities = df.select(entity).distinct().agg(F.count(entity).alias("facilities"))
    return months.crossJoin(entities).select(F.lit(label).alias("tbl"), "*")


def value_frequencies(df: DataFrame, col: str, key: Column | None = None,
                      count_name: str = "operators") -> DataFrame:
    """Rows per value (or per ``key`` expression), most frequent first, NULL last on ties."""
    key = F.col(col) if key is None else key
    return (df.groupBy(key.alias(col)).agg(F.count("*").alias(count_name))
            .orderBy(F.desc(count_name), F.asc_nulls_last(col)))


def region_spellings(operators: DataFrame) -> DataFrame:
    """Operators per raw region spelling."""
    return value_frequencies(operators, "region")


def region_normalized_counts(operators: DataFrame) -> DataFrame:
    """Operators per region after trimming spaces and upper-casing."""
    return value_frequencies(operators, "region", normalize_region("region"))


def standardize_regions(operators: DataFrame) -> DataFrame:
    """Each operator's raw and cleaned region."""
    return operators.select("operator_id", F.col("region").alias("region_raw"),
                            clean_region("region").alias("region_clean"))


def _unpivot_counts(df: DataFrame, table: str, columns: Sequence[str],
                    measures: Mapping[str, callable]) -> DataFrame:
    """One aggregate over ``df`` giving each measure per column, then one row per column."""
    aggs = [F.count("*").alias("__total")]
    for c in columns:
        for m, fn in measures.items():
            aggs.append(fn(F.col(c)).alias(f"{m}__{c}"))
    wide = df.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 *[F.col(f"{m}__{c}").cast("bigint").alias(m) for m in measures])
        for c in columns]))
    return wide.select(F.lit(table).alias("table_name"),
                       F.col("__total").alias("total_rows"), rows)


def column_completeness(tables: Mapping[str, DataFrame],
                        skip: Sequence[str] = ("_loaded_at", "_source_file")) -> DataFrame:
    """Total, present and missing values per source column of each table."""
    frames = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c not in skip]
        part = _unpivot_counts(df, name, cols, {"present": F.count})
        frames.append(part.withColumn("missing", F.col("total_rows") - F.col("present")))
    return _union_all(frames).select("table_name", "column_name", "total_rows", "present",
                                     "missing")


def approx_column_profile(tables: Mapping[str, DataFrame],
                          skip: Sequence[str] = ("_loaded_at", "_source_file"),
                          rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Exact row counts and HyperLogLog++ distinct counts per source column.

    Rows are unpivoted to (column, value) and each column gets one sketch; the
    sketches are merged map-side, so the shuffle carries one sketch per column
    and task. (One aggregate with a precise sketch per column would exceed the
    size of generated code and fall back to slow interpreted execution.)
    """
    frames = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c not in skip]
        cells = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols])))
        frames.append(cells.groupBy("column_name").agg(
            F.count("*").alias("total_rows"),
            F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"))
            .select(F.lit(name).alias("table_name"), "column_name", "total_rows",
                    "approx_distinct"))
    return _union_all(frames)


def unassessable(operators: DataFrame) -> DataFrame:
    """Operators whose capacity is missing or unreadable, with the reason."""
    return (operators.where(read_number("licensed_capacity").isNull())
            .select("operator_id", strip_spaces("operator_name").alias("operator_name"),
                    "licensed_capacity",
                    F.when(F.col("licensed_capacity").isNull(), "MISSING")
                     .otherwise("UNREADABLE").alias("reason"))
            .orderBy("operator_id"))


def rule_violations(enrollment: DataFrame, claims: DataFrame) -> DataFrame:
    """Rows breaking each validity rule, four labelled counts."""
    enrolled = read_number("enrolled_count")
    subsidized = read_number("subsidized_count")
    e = enrollment.agg(
        F.count_if(enrolled < 0).alias("negative"),
        F.count_if(enrolled == 0).alias("zero"),
        F.count_if(subsidized > enrolled).alias("over"),
    )
    c = claims.agg(F.count_if(F.col("claim_amount").isNotNull()
                              & ~F.coalesce(is_decimal_text("claim_amount"), F.lit(False)))
                   .alias("amount"))
    return _union_all([
        e.select(F.lit("negative enrolled_count").alias("issue"), F.col("negative").alias("row_count")),
        e.select(F.lit("zero enrolled_count").alias("issue"), F.col("zero").alias("row_count")),
        e.select(F.lit("subsidized > enrolled").alias("issue"), F.col("over").alias("row_count")),
        c.select(F.lit("claim_amount not numeric").alias("issue"), F.col("amount").alias("row_count")),
    ])


# Validity rule per typed column: numbers, money (after removing '$' and ','), dates.
def _is_number(c: Column) -> Column:
    return is_decimal_text(c)


def _is_money(c: Column) -> Column:
    return is_decimal_text(F.translate(c, "$,", ""))


def _is_date(c: Column) -> Column:
    return parse_mixed_date(c).isNotNull()


TYPED_COLUMNS = {
    "operators": {"licensed_capacity": _is_number, "license_start_date": _is_date},
    "facilities": {"room_count": _is_number, "opened_date": _is_date},
    "subsidy_claims": {"claimed_children": _is_number, "claim_amount": _is_money,
                       "submitted_date": _is_date},
    "enrollment": {"enrolled_count": _is_number, "subsidized_count": _is_number,
                   "record_created": _is_date},
}


def unparseable_values(tables: Mapping[str, DataFrame],
                       rules: Mapping[str, Mapping[str, callable]] = TYPED_COLUMNS) -> DataFrame:
    """Per typed column: non-NULL values, and those that fail their parser."""
    frames = []
    for name, parsers in rules.items():
        df = tables[name]
        aggs = []
        for col, is_valid in parsers.items():
            c = F.col(col)
            aggs += [F.count(c).alias(f"nn__{col}"),
                     F.count_if(c.isNotNull() & ~F.coalesce(is_valid(c), F.lit(False)))
                      .alias(f"bad__{col}")]
        wide = df.agg(*aggs)
        frames.append(wide.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.col(f"nn__{col}").alias("non_null"),
                     F.col(f"bad__{col}").cast("bigint").alias("unparseable"))
            for col in parsers]))))
    return _union_all(frames)


def orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Distinct key values of the child table that match no parent row, NULL included."""
    return child.select(key).distinct().join(parent.select(key), key, "left_anti")


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key matches no parent row; a NULL key is an orphan too.

    The orphan keys are found among the distinct keys, and only their rows are read back.
    """
    lost = orphan_keys(child, parent, key).select(F.col(key).alias("_lost"))
    return child.join(lost, F.col(key).eqNullSafe(F.col("_lost")), "left_semi")


def orphan_facilities(facilities: DataFrame, operators: DataFrame) -> DataFrame:
    """Facilities that point at an operator that does not exist."""
    return (orphans(facilities, operators, "operator_id")
            .select("facility_id", "operator_id", "facility_name").orderBy("facility_id"))


def orphan_enrollment(enrollment: DataFrame, facilities: DataFrame) -> DataFrame:
    """Enrollment rows whose facility does not exist."""
    return orphans(enrollment, facilities, "facility_id").select(
        "enrollment_id", "facility_id", "enrollment_month")


def duplicate_groups(df: DataFrame, grain: Sequence[str], id_col: str) -> DataFrame:
    """Grain values held by more than one row, with the count and the sorted id list.

    Counts are aggregated first (partially, on the map side), and ids are
    gathered only for the groups that repeat.
    """
    grain = list(grain)
    counts = (df.groupBy(*grain).agg(F.count("*").alias("claim_count"))
              .where(F.col("claim_count") > 1))
    ids = (df.join(counts.select(*grain), [df[g].eqNullSafe(counts[g]) for g in grain], "left_semi")
           .groupBy(*grain).agg(F.array_join(F.sort_array(F.collect_list(id_col)), ", ")
                                .alias("claim_ids")))
    on = [counts[g].eqNullSafe(ids[g]) for g in grain]
    return counts.join(ids, on).select(*[counts[g] for g in grain], "claim_count", "claim_ids")


def duplicate_rows(df: DataFrame, grain: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Every row whose non-NULL grain value is held by more than one row."""
    grain = list(grain)
    keyed = df
    for g in grain:
        keyed = keyed.where(F.col(g).isNotNull())
    repeated = (keyed.groupBy(*grain).agg(F.count("*").alias("n")).where(F.col("n") > 1)
                .select(*grain))
    return (keyed.join(repeated, grain, "left_semi")
            .select(*df.columns).orderBy(*order))


def amount_quantiles(claims: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                     accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of readable claim amounts per month (Greenwald-Khanna sketch)."""
    amount = read_number(F.translate(F.col("claim_amount"), "$,", ""))
    q = (claims.select("claim_month", amount.alias("amount"))
         .where(F.col("claim_month").isNotNull() & F.col("amount").isNotNull())
         .groupBy("claim_month")
         .agg(F.count("*").alias("n"),
              F.percentile_approx("amount", list(quantiles), accuracy).alias("q")))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return q.select("claim_month", "n",
                    *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)])



def late_claims(claims: DataFrame) -> DataFrame:
    """Per claim month: claims, claims loaded late, the largest delay and the late share.

    A claim is due in the month after its claim month; it is late by the number
    of whole calendar months its load month falls after that. Claims with a
    malformed month are left out.
    """
    due = month_number(F.col("claim_month")) + 1
    loaded = F.year("_loaded_at") * 12 + F.month("_loaded_at") - 1
    late_by = F.greatest(loaded - due, F.lit(0))
    # greatest() skips NULLs, so malformed months are filtered out explicitly.
    rows = (claims.where(due.isNotNull() & loaded.isNotNull())
            .select("claim_month", late_by.alias("months_late")))
    return (rows.groupBy("claim_month")
            .agg(F.count("*").alias("claims"),
                 F.count_if(F.col("months_late") > 0).alias("late_claims"),
                 F.max("months_late").cast("bigint").alias("max_months_late"))
            .withColumn("late_share", F.round(F.col("late_claims") / F.col("claims"), 4))
            .orderBy("claim_month"))


CLAIM_STATUSES = ("Approved", "Pending", "Rejected")


def claim_status_mix(claims: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per operator: claims by status (exact text; anything else counts as other)."""
    per_site = claims.groupBy("facility_id").agg(
        F.count("*").alias("claims"),
        *[F.count_if(F.col("claim_status") == s).alias(s.lower()) for s in CLAIM_STATUSES])
    mix = (per_site.join(facilities.select("facility_id", "operator_id"), "facility_id")
           .groupBy("operator_id")
           .agg(F.sum("claims").alias("claims"),
                *[F.sum(s.lower()).alias(s.lower()) for s in CLAIM_STATUSES]))
    known = sum((F.col(s.lower()) for s in CLAIM_STATUSES), F.lit(0))
    return (mix.withColumn("other", F.col("claims") - known)
            .withColumn("rejected_share", F.round(F.col("rejected") / F.col("claims"), 4))
            .select("operator_id", *[F.col(c).cast("bigint").alias(c) for c in
                                     ("claims", "approved", "pending", "rejected", "other")],
                    "rejected_share")
            .orderBy(F.desc("rejected_share"), "operator_id"))
