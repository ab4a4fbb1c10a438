"""Star schema: month, operator (Type 2 history) and facility dimensions and the claims fact.

The model lets each month be judged by the licence limit then in force: the
fact stores the operator *version* valid on the first day of the claim's month,
so a mid-month change applies from the next month.

Surrogate keys are positions in a key order. They are assigned without a global
single-partition window: rows are range-partitioned and sorted, numbered within
their partition, and offset by the row counts of earlier partitions (a table
with one row per partition, broadcast). Keys continue from the current maximum,
so existing keys never change.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimscope.functions import (
    clean_region,
    is_month_key,
    month_start,
    read_money,
    read_whole_number,
    strip_spaces,
    title_words,
)
from claimscope.operators.joins import point_in_time_join
from claimscope.sources.tables import RAW_COLUMNS
from claimscope.sources.workspace import ensure_checkpoint_dir

# First day of the first version of every operator, and the open-ended end date.
HISTORY_START = dt.date(2024, 1, 1)
OPEN_END = dt.date(9999, 12, 31)

DIM_OPERATOR_COLUMNS = ("operator_key", "operator_id", "operator_name", "operator_type", "region",
                        "license_number", "license_status", "licensed_capacity", "valid_from",
                        "valid_to", "is_current")
DIM_FACILITY_COLUMNS = ("facility_key", "facility_id", "operator_id", "facility_name", "city",
                        "room_count")

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def assign_keys(df: DataFrame, order: Sequence[str], key: str, start: Column | int = 0) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (which must be unique) and add ``start``.

    Distributed: a range shuffle sorts the rows, each partition numbers its own
    rows, and a per-partition count (one row per partition) gives the offsets.
    The numbered rows are checkpointed to the session's reliable checkpoint
    folder, which also cuts the lineage.
    """
    start = F.lit(start) if isinstance(start, int) else start
    ensure_checkpoint_dir(df.sparkSession)
    # Materialise the numbered rows once: the counts and the rows below must see the
    # same partitions, and two separate range shuffles could sample different bounds.
    ranked = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", _PARTITION_BITS))
              .checkpoint(eager=True))
    sizes = ranked.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    # The id is (partition index << 33) + position in the partition.
    position = F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_BITS)
    numbered = (ranked.join(F.broadcast(offsets), "_part")
                .withColumn(key, (start + F.coalesce("_before", F.lit(0)) + position + 1)
                            .cast("bigint")))
    return numbered.drop("_mid", "_part", "_before")


# -- month dimension ---------------------------------------------------------------------------
def build_dim_date(claims: DataFrame, month: str = "claim_month") -> DataFrame:
    """One row per distinct well-formed month observed: YYYYMM key, year, month, name, quarter."""
    months = claims.select(F.col(month).alias("claim_month")).where(is_month_key("claim_month"))
    d = month_start("claim_month")
    return (months.distinct().select(
        F.replace("claim_month", F.lit("-"), F.lit("")).try_cast("int").alias("date_key"),
        "claim_month",
        F.year(d).alias("year"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMM").alias("month_name"),
        F.concat(F.lit("Q"), F.ceil(F.month(d) / 3).cast("int")).alias("quarter")))


# -- operator dimension (Type 2) ----------------------------------------------------------------
def first_versions(operators: DataFrame, valid_from: dt.date = HISTORY_START) -> DataFrame:
    """Every operator cleaned, as its current version, without a surrogate key."""
    return operators.select(
        "operator_id",
        strip_spaces("operator_name").alias("operator_name"),
        "operator_type",
        clean_region("region").alias("region"),
        "license_number",
        "license_status",
        read_whole_number("licensed_capacity").alias("licensed_capacity"),
        F.lit(valid_from).alias("valid_from"),
        F.lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def build_dim_operator(operators: DataFrame, valid_from: dt.date = HISTORY_START) -> DataFrame:
    """First load: every operator cleaned and current, keys by operator id from 1."""
    return assign_keys(first_versions(operators, valid_from), ["operator_id"],
                       "operator_key").select(*DIM_OPERATOR_COLUMNS)


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _changed_versions(dim: DataFrame, changes: DataFrame,
                      earliest: dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Known versions with their new ends, new versions without keys, and rejected changes.

    Changes for unknown operators, or dated on or before ``earliest`` or the
    start of the operator's current version, are rejected. Repeated rows count
    once; for one operator and date the latest ``recorded_at`` wins, then the
    greatest ``change_id``. Walking an operator's changes by date, a change equal
    to the version in force (NULL equals NULL) is ignored. Because an ignored
    change leaves the values in force unchanged, "the version in force" before a
    change is simply the previous change's values (or the current version's),
    which a ``lag`` gives without a sequential loop.
    """
    current = dim.where("is_current")
    cur = current.select("operator_id", F.col("license_status").alias("cur_status"),
                         F.col("licensed_capacity").alias("cur_capacity"),
                         F.col("valid_from").alias("cur_from"))
    batch = changes.select("change_id", "operator_id", "effective_date", "license_status",
                           "licensed_capacity", "recorded_at").distinct()
    checked = batch.join(cur, "operator_id", "left").withColumn(
        "reason", F.when(F.col("cur_from").isNull(), "UNKNOWN_OPERATOR")
                   .when(F.col("effective_date") <= F.lit(earliest), "TOO_EARLY")
                   .when(F.col("effective_date") <= F.col("cur_from"), "BEFORE_CURRENT_VERSION"))
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "change_id", "operator_id", "effective_date", "license_status", "licensed_capacity",
        "recorded_at", "reason")

    per_date = Window.partitionBy("operator_id", "effective_date").orderBy(
        F.desc("recorded_at"), F.desc("change_id"))
    winners = (checked.where(F.col("reason").isNull())
               .withColumn("_rank", F.row_number().over(per_date)).where("_rank = 1"))
    by_date = Window.partitionBy("operator_id").orderBy("effective_date")
    prev = F.lag(F.struct("license_status", "licensed_capacity")).over(by_date)
    walked = winners.withColumn("_prev", prev).withColumn(
        "_ignored",
        F.when(F.col("_prev").isNull(),
               _same(F.col("license_status"), F.col("cur_status"))
               & _same(F.col("licensed_capacity"), F.col("cur_capacity")))
         .otherwise(_same(F.col("license_status"), F.col("_prev.license_status"))
                    & _same(F.col("licensed_capacity"), F.col("_prev.licensed_capacity"))))
    kept = walked.where(~F.col("_ignored")).select(
        "operator_id", "effective_date", "license_status", "licensed_capacity")

    nxt = F.lead("effective_date").over(Window.partitionBy("operator_id").orderBy("effective_date"))
    attrs = current.select("operator_id", "operator_name", "operator_type", "region",
                           "license_number")
    new_versions = (kept.withColumn("_next", nxt)
                    .join(attrs, "operator_id")
                    .select("operator_id", "operator_name", "operator_type", "region",
                            "license_number", "license_status", "licensed_capacity",
                            F.col("effective_date").alias("valid_from"),
                            F.coalesce(F.date_sub("_next", 1), F.lit(OPEN_END)).alias("valid_to"),
                            F.col("_next").isNull().alias("is_current")))
    first_change = kept.groupBy("operator_id").agg(F.min("effective_date").alias("_first"))
    closed = (dim.join(first_change, "operator_id", "left")
              .withColumn("_closes", F.col("is_current") & F.col("_first").isNotNull())
              .withColumn("valid_to", F.when(F.col("_closes"), F.date_sub("_first", 1))
                          .otherwise(F.col("valid_to")))
              .withColumn("is_current", F.col("is_current") & ~F.col("_closes")))
    return closed.select(*dim.columns), new_versions, rejected


def apply_operator_changes(dim: DataFrame, changes: DataFrame, earliest: dt.date = HISTORY_START,
                           max_key: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of licence changes as Type 2 history; returns (dimension, rejected).

    New versions get keys after the greatest one, by operator and start date. ``max_key`` gives
    that key where ``dim`` is only a part of the dimension.
    """
    closed, new_versions, rejected = _changed_versions(dim, changes, earliest)
    if max_key is None:
        max_key = dim.agg(F.max("operator_key")).scalar()
    keyed = assign_keys(new_versions, ["operator_id", "valid_from"], "operator_key",
                        F.coalesce(max_key, F.lit(0)))
    return closed.unionByName(keyed.select(*DIM_OPERATOR_COLUMNS)), rejected


def operator_versions(operators: DataFrame, changes: DataFrame) -> DataFrame:
    """The operator dimension after all changes, without surrogate keys.

    Nothing is written, so reports built on it follow the source tables.
    """
    closed, new_versions, _ = _changed_versions(first_versions(operators), changes, HISTORY_START)
    return closed.unionByName(new_versions)


def keyed_operator_versions(operators: DataFrame, changes: DataFrame | None,
                            previous: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """The operator dimension after all changes, and the rejected changes.

    Versions that ``previous``, an earlier dimension, holds keep their keys. The others get keys
    after its greatest: first versions by operator, then later ones by operator and start date.
    """
    versions, rejected = first_versions(operators), None
    if changes is not None:
        closed, new_versions, rejected = _changed_versions(versions, changes, HISTORY_START)
        versions = closed.unionByName(new_versions)
    grain = ["operator_id", "valid_from"]
    versions, start, kept = versions.withColumn("_later", F.col("valid_from") > HISTORY_START), F.lit(0), None
    if previous is not None:
        known = previous.select(*grain, "operator_key")
        kept = versions.join(known, grain).select(*DIM_OPERATOR_COLUMNS)
        versions = versions.join(known, grain, "left_anti")
        start = F.coalesce(previous.agg(F.max("operator_key")).scalar(), F.lit(0))
    fresh = assign_keys(versions, ["_later", *grain], "operator_key", start).select(*DIM_OPERATOR_COLUMNS)
    return (fresh if kept is None else kept.unionByName(fresh)), rejected


def overlapping_versions(dim: DataFrame) -> DataFrame:
    """Pairs of versions of one operator whose validity overlaps (should be empty)."""
    w = Window.partitionBy("operator_id").orderBy("valid_from")
    return (dim.withColumn("_next_from", F.lead("valid_from").over(w))
            .where(F.col("_next_from") <= F.col("valid_to")))


def operator_history(dim: DataFrame, operator_id: str | None = None) -> DataFrame:
    """All versions of one operator by date; by default the one with most versions."""
    if operator_id is None:
        chosen = (dim.groupBy("operator_id").agg(F.count("*").alias("n"))
                  .agg(F.min_by("operator_id", F.struct(-F.col("n"), F.col("operator_id"))))
                  .scalar())
    else:
        chosen = F.lit(operator_id)
    return dim.where(F.col("operator_id") == chosen).orderBy("valid_from")


# -- facility dimension (Type 1) ----------------------------------------------------------------
def _clean_facility(df: DataFrame) -> DataFrame:
    return df.select(
        "facility_id", "operator_id",
        strip_spaces("facility_name").alias("facility_name"),
        title_words("city").alias("city"),
        read_whole_number("room_count").alias("room_count"))


def build_dim_facility(facilities: DataFrame) -> DataFrame:
    """Facilities cleaned, keyed by facility id from 1; orphans stay."""
    return assign_keys(_clean_facility(facilities), ["facility_id"], "facility_key").select(
        *DIM_FACILITY_COLUMNS)


def facility_updates(valid_lines: DataFrame) -> DataFrame:
    """Latest facility row per id from valid landing lines (greatest file, then line)."""
    cols = RAW_COLUMNS["facilities"]
    rows = valid_lines.where(F.col("target_table") == "facilities").select(
        "file_path", "line_number",
        *[F.try_element_at("fields", F.lit(i + 1)).alias(c) for i, c in enumerate(cols)])
    w = Window.partitionBy("facility_id").orderBy(F.desc("file_path"), F.desc("line_number"))
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def upsert_dim_facility(dim: DataFrame, updates: DataFrame) -> DataFrame:
    """Type 1 upsert: overwrite attributes of known facilities, add new ones after the max key."""
    upd = _clean_facility(updates)
    u = upd.select("facility_id", *[F.col(c).alias(f"u_{c}") for c in
                                    ("operator_id", "facility_name", "city", "room_count")])
    matched_ids = u.join(dim.select("facility_id"), "facility_id", "left_semi").select(
        "facility_id")
    updated = (dim.join(u, "facility_id", "inner")
               .select("facility_key", "facility_id",
                       *[F.col(f"u_{c}").alias(c) for c in
                         ("operator_id", "facility_name", "city", "room_count")]))
    untouched = dim.join(matched_ids, "facility_id", "left_anti").select(*DIM_FACILITY_COLUMNS)
    max_key = dim.agg(F.max("facility_key")).scalar()
    new = assign_keys(upd.join(dim.select("facility_id"), "facility_id", "left_anti"),
                      ["facility_id"], "facility_key", F.coalesce(max_key, F.lit(0)))
    return (untouched.unionByName(updated.select(*DIM_FACILITY_COLUMNS))
            .unionByName(new.select(*DIM_FACILITY_COLUMNS)))


# -- fact ---------------------------------------------------------------------------------------
FACT_COLUMNS = ("claim_id", "operator_key", "facility_key", "date_key", "claimed_children", "claim_amount",
                "claim_status", "is_duplicate_grain")


def _with_grain_keys(rows: DataFrame, month: str, dim_facility: DataFrame, dim_operator: DataFrame,
                     *more: str) -> DataFrame:
    """``rows`` with facility and operator key, ``date_key`` and ``is_duplicate_grain``.

    All four are worked out once for each facility and month (and ``more``), from a partial aggregation, and
    joined back null-safely. So the large table is joined once, and only with rows of its own
    facility-months; adaptive execution splits a facility-month that holds a large share of them.
    The operator version is the one valid on the first day of the month.
    """
    grain, first_day = ["facility_id", month, *more], month_start(month)
    sites = dim_facility.select("facility_id", "facility_key", "operator_id")
    versions = dim_operator.select("operator_id", "operator_key", "valid_from", "valid_to")
    keys = (rows.groupBy(*grain).agg((F.count("*") > 1).alias("is_duplicate_grain")).join(sites, "facility_id", "left")
            .withColumns({"_first_day": first_day, "date_key": F.year(first_day) * 100 + F.month(first_day)}))
    keys = point_in_time_join(keys, versions, "operator_id", "_first_day").select(
        *(F.col(c).alias(f"_{i}") for i, c in enumerate(grain)), "facility_key", "operator_key", "date_key",
        "is_duplicate_grain")
    same = [rows[c].eqNullSafe(keys[f"_{i}"]) for i, c in enumerate(grain)]
    return rows.join(keys, same).drop(*(f"_{i}" for i in range(len(grain))))


def build_fact(claims: DataFrame, dim_facility: DataFrame, dim_operator: DataFrame) -> DataFrame:
    """One fact row per claim row: typed measures, duplicate flag and three dimension keys.

    Every claim survives; keys that can't be resolved are NULL. The flag is true where more than one
    claim shares facility and month (NULLs group together).
    """
    typed = claims.select(
        "claim_id", "facility_id", "claim_month", "claim_status",
        read_whole_number("claimed_children").alias("claimed_children"),
        read_money("claim_amount", 2, 12).alias("claim_amount"))
    return _with_grain_keys(typed, "claim_month", dim_facility, dim_operator).select(*FACT_COLUMNS)


def fact_key_coverage(fact: DataFrame) -> DataFrame:
    """Fact rows, and rows with each dimension key resolved."""
    return fact.agg(F.count("*").alias("total"),
                    F.count("operator_key").alias("has_operator"),
                    F.count("facility_key").alias("has_facility"),
                    F.count("date_key").alias("has_date"))


def flagged_fact_rows(fact: DataFrame) -> DataFrame:
    """Fact rows sharing their facility-month with another claim, by month then claim."""
    return (fact.where("is_duplicate_grain")
            .select("claim_id", "facility_key", "date_key", "claimed_children",
                    "is_duplicate_grain")
            .orderBy(F.asc_nulls_last("date_key"), "claim_id"))


# -- enrollment fact ------------------------------------------------------------------------------
# Age bands in key order, with the official monthly rate per subsidised child.
AGE_BANDS = (("Infant", 1100), ("Toddler", 900), ("Preschool", 700), ("Kindergarten", 500),
             ("School-Age", 300))


def by_age_band(band: Column | str, values: Sequence[int]) -> Column:
    """The value that belongs to an age band; outer spaces and case don't matter, others are NULL."""
    name = F.lower(strip_spaces(band))
    out = F.lit(None).cast("int")
    for (known, _), value in zip(AGE_BANDS, values):
        out = F.when(name == known.lower(), F.lit(value)).otherwise(out)
    return out


def build_dim_age_band(spark: SparkSession) -> DataFrame:
    """Age bands: key, name and monthly rate per child."""
    return spark.createDataFrame([(i + 1, name, rate) for i, (name, rate) in enumerate(AGE_BANDS)],
                                 "age_band_key int, age_band string, monthly_rate int")


def build_enrollment_fact(enrollment: DataFrame, dim_facility: DataFrame,
                          dim_operator: DataFrame) -> DataFrame:
    """One fact row per enrollment row, with the dimension keys of the claims fact.

    Unresolved keys are NULL.
    """
    typed = enrollment.select(
        "enrollment_id", "facility_id", "enrollment_month", "age_band",
        read_whole_number("enrolled_count").alias("enrolled_count"),
        read_whole_number("subsidized_count").alias("subsidized_count"))
    return _with_grain_keys(typed, "enrollment_month", dim_facility, dim_operator, "age_band").select(
        "enrollment_id", "operator_key", "facility_key", "date_key",
        by_age_band("age_band", range(1, len(AGE_BANDS) + 1)).alias("age_band_key"),
        "enrolled_count", "subsidized_count", "is_duplicate_grain")
