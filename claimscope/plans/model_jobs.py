"""Model jobs: build the star schema, keep licence history, and publish the reports.

``build_model`` writes the dimensions into a table store and reads them back,
so every reader sees the same keys (and lineage is cut after each table). A later
run on the same store keeps the keys that it finds there. The stored fact has one
folder for each ``date_key``, so a filter on it skips the other months, and a
monthly run rewrites only the months that gained claims. Single reports need no keys and write nothing: they
sum the raw claims and join the operator versions directly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.functions import is_month_key
from claimscope.operators import audit, dimensional, licence_reports, loading
from claimscope.plans import report_views
from claimscope.plans.loading import landing, load_files, open_store
from claimscope.sources import TableStore, Tables, new_run_dir, table_path


@dataclass
class Model:
    """Stored dimensions and fact of one build."""

    store: TableStore
    dim_date: DataFrame
    dim_operator: DataFrame
    dim_facility: DataFrame
    fact: DataFrame


FACT = "fact_subsidy_claims"


def _date_key(month: str) -> Column:
    return F.when(is_month_key(month), F.replace(F.col(month), F.lit("-"), F.lit("")).cast("int"))


def read_fact(spark: SparkSession, store_root: str) -> DataFrame:
    """The claims fact stored under a model's root folder."""
    return (spark.read.schema("claim_id string, operator_key long, facility_key long, claimed_children long, "
                              "claim_amount decimal(12,2), claim_status string, is_duplicate_grain boolean, date_key int")
            .parquet(f"{store_root}/{FACT}").select(*dimensional.FACT_COLUMNS))


def _write_fact(fact: DataFrame, store: TableStore) -> None:
    """Replace the months that ``fact`` holds; the swap happens when all of them are written."""
    (fact.hint("rebalance", "date_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date_key").parquet(f"{store.root}/{FACT}"))


def build_model(spark: SparkSession, claims: DataFrame, operators: DataFrame,
                facilities: DataFrame, changes: DataFrame | None,
                store: TableStore | None = None,
                facility_updates: DataFrame | None = None, store_fact: bool = True) -> Model:
    """Write the dimensions (and, by default, the fact) and read them back.

    Dimensions are always stored, because their surrogate keys must stay fixed for every reader.
    On the store of an earlier run, known facilities and operator versions keep their keys, and
    readers see the earlier fact until the new one is complete. With ``store_fact=False`` the fact is
    left as a plan over the stored dimensions, for jobs that read it once.
    """
    store = store or TableStore(spark, new_run_dir(spark, "model"))
    earlier = {name: store.read(name) if store.exists(name) else None for name in ("dim_operator", "dim_facility")}
    dim_operator, rejected = dimensional.keyed_operator_versions(operators, changes, earlier["dim_operator"])
    if rejected is not None:
        store.replace("rejected_changes", rejected)
    store.replace("dim_operator", dim_operator)
    if earlier["dim_facility"] is None:
        store.replace("dim_facility", dimensional.build_dim_facility(facilities))
    else:
        store.replace("dim_facility", dimensional.upsert_dim_facility(earlier["dim_facility"], facilities))
    if facility_updates is not None:
        store.replace("dim_facility", dimensional.upsert_dim_facility(
            store.read("dim_facility"), facility_updates))
    fact = dimensional.build_fact(claims, store.read("dim_facility"), store.read("dim_operator"))
    if not store_fact:
        return Model(store, dimensional.build_dim_date(claims), store.read("dim_operator"),
                     store.read("dim_facility"), fact)
    store.replace("dim_date", dimensional.build_dim_date(claims))
    _write_fact(fact, store)
    return stored_model(store)


def stored_model(store: TableStore) -> Model:
    """The model as stored."""
    return Model(store, store.read("dim_date"), store.read("dim_operator"), store.read("dim_facility"),
                 read_fact(store.spark, store.root))


def extend_model(store: TableStore, claims: DataFrame) -> Model:
    """Bring the stored fact and month dimension up to date with grown claims.

    Months whose claims outnumber their fact rows are built anew, duplicate flags
    included, and replace their folders; other months are neither read whole nor
    written. A run that stopped halfway is completed by the next one.
    """
    store.replace("dim_date", dimensional.build_dim_date(claims))
    known = read_fact(store.spark, store.root).groupBy("date_key").agg(F.count("*").alias("_rows"))
    months = claims.groupBy(_date_key("claim_month").alias("_month")).agg(F.count("*").alias("_claims"))
    months = months.join(known, F.col("_month").eqNullSafe(F.col("date_key")), "left")
    # One value per calendar month, so the list is small on the driver.
    stale = [r[0] for r in months.where(~F.col("_claims").eqNullSafe(F.col("_rows"))).select("_month").collect()]
    if stale:
        month = _date_key("claim_month")
        grown = month.isin([m for m in stale if m is not None]) | (month.isNull() & F.lit(None in stale))
        _write_fact(dimensional.build_fact(claims.where(F.coalesce(grown, F.lit(False))), store.read("dim_facility"),
                                           store.read("dim_operator")), store)
    return stored_model(store)


def _model(spark: SparkSession, tables_dir: str, store_fact: bool = True) -> Model:
    t = Tables(spark, tables_dir)
    return build_model(spark, t.subsidy_claims, t.operators, t.facilities, t.operator_changes,
                       store_fact=store_fact)


def _usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim sums with the operator version in force, straight from the raw tables."""
    t = Tables(spark, tables_dir)
    return licence_reports.versioned_claims(
        t.subsidy_claims, t.facilities, dimensional.operator_versions(t.operators, t.operator_changes))


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month dimension of the observed claim months, stored with fixed keys."""
    store = TableStore(spark, new_run_dir(spark, "dim-date"))
    store.replace("dim_date", dimensional.build_dim_date(Tables(spark, tables_dir).subsidy_claims))
    return store.read("dim_date")


def build_dim_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator dimension, first load: every operator current, keys from 1."""
    store = TableStore(spark, new_run_dir(spark, "dim-operator"))
    store.replace("dim_operator", dimensional.build_dim_operator(Tables(spark, tables_dir).operators))
    return store.read("dim_operator")


def _applied(spark: SparkSession, tables_dir: str) -> tuple[TableStore, DataFrame]:
    t = Tables(spark, tables_dir)
    store = TableStore(spark, new_run_dir(spark, "operator-changes"))
    dim, rejected = dimensional.keyed_operator_versions(t.operators, t.operator_changes)
    store.replace("rejected_changes", rejected)
    store.replace("dim_operator", dim)
    return store, store.read("dim_operator")


def apply_operator_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator dimension after one batch of licence changes, written to a new location."""
    return _applied(spark, tables_dir)[1]


def operator_history(spark: SparkSession, tables_dir: str, operator_id: str | None = None) -> DataFrame:
    """All versions of one operator (default: the one with most versions), by date."""
    return dimensional.operator_history(_applied(spark, tables_dir)[1], operator_id)


def replay_change_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply licence changes one recorded month at a time, each on the previous dimension.

    A batch reads and writes only the operators that it names: it appends their new histories, and
    an operator's latest history counts. Rejected changes are appended under their month. The driver
    only sees the list of months, one value per calendar month, and the greatest key.
    """
    t = Tables(spark, tables_dir)
    store = TableStore(spark, new_run_dir(spark, "replay-changes"))
    first = dimensional.build_dim_operator(t.operators).withColumn("batch", F.lit(""))
    store.append("operator_histories", first, load_id="first")
    changes = t.operator_changes.withColumn("_batch", F.date_format("recorded_at", "yyyy-MM"))
    months = [r[0] for r in changes.select("_batch").distinct().orderBy("_batch").collect()]

    def latest(histories: DataFrame) -> DataFrame:
        last = histories.groupBy("operator_id").agg(F.max("batch").alias("batch"))
        return histories.join(last, ["operator_id", "batch"]).select(*dimensional.DIM_OPERATOR_COLUMNS)

    for month in months:
        batch = changes.where(F.col("_batch").eqNullSafe(month)).drop("_batch")
        histories = store.read("operator_histories")
        named = histories.join(batch.select("operator_id").distinct(), "operator_id", "left_semi")
        dim, rejected = dimensional.apply_operator_changes(
            latest(named), batch, max_key=histories.agg(F.max("operator_key")).scalar())
        store.append("operator_histories", dim.withColumn("batch", F.lit(str(month))), load_id=str(month))
        store.append("rejected_changes", rejected, load_id=str(month))
    return latest(store.read("operator_histories"))


def build_dim_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility dimension (Type 1), stored with fixed keys."""
    store = TableStore(spark, new_run_dir(spark, "dim-facility"))
    store.replace("dim_facility", dimensional.build_dim_facility(Tables(spark, tables_dir).facilities))
    return store.read("dim_facility")


def landed_facility_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid facility line per facility id across the landing files."""
    files, lines = landing(spark, tables_dir)
    fac_files = files.where(F.col("target_table") == "facilities")
    return dimensional.facility_updates(loading.valid_lines(loading.parse_lines(fac_files, lines)))


def upsert_dim_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility dimension after applying the landed facility updates (keys kept)."""
    store = TableStore(spark, new_run_dir(spark, "upsert-facility"))
    store.replace("dim_facility", dimensional.build_dim_facility(Tables(spark, tables_dir).facilities))
    merged = dimensional.upsert_dim_facility(store.read("dim_facility"),
                                             landed_facility_updates(spark, tables_dir))
    store.replace("dim_facility", merged)
    return store.read("dim_facility")


def build_claims_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims fact with duplicate flag and keys to facility, month and operator version."""
    return _model(spark, tables_dir).fact


def fact_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with each dimension key resolved."""
    return dimensional.fact_key_coverage(_model(spark, tables_dir, store_fact=False).fact)


def flagged_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows sharing their facility-month with another claim."""
    return dimensional.flagged_fact_rows(_model(spark, tables_dir, store_fact=False).fact)


def limit_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per operator and month: the capacity in force and the children claimed."""
    return licence_reports.limit_in_force(_usage(spark, tables_dir))


def _published(spark: SparkSession, tables_dir: str, report: str) -> DataFrame:
    return report_views.publish(spark, report, {
        name: f"parquet.`{table_path(tables_dir, name)}`"
        for name in ("subsidy_claims", "facilities", "operators", "operator_changes")})


def capacity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persistent breaches against the limit in force; the view ``capacity_audit`` stays current."""
    return _published(spark, tables_dir, "capacity_audit")


def funding_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved funding by cleaned region; the view ``funding_by_region`` stays current."""
    return _published(spark, tables_dir, "funding_by_region")


def expired_licence_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subsidies claimed for months that began with the operator's licence expired."""
    return licence_reports.expired_licence_claims(_usage(spark, tables_dir))


def breach_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly breach trend by region and operator type, stored as a table for many readers."""
    store = TableStore(spark, new_run_dir(spark, "breach-dashboard"))
    store.replace("breach_dashboard", licence_reports.breach_dashboard(_usage(spark, tables_dir)))
    return store.read("breach_dashboard")


def build_enrollment_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment fact on the dimensions of the claims fact, stored by month.

    Months that only enrollment has enter the month dimension, and the age bands
    get a dimension with their official rates.
    """
    t = Tables(spark, tables_dir)
    store = _applied(spark, tables_dir)[0]
    store.replace("dim_facility", dimensional.build_dim_facility(t.facilities))
    store.replace("dim_age_band", dimensional.build_dim_age_band(spark))
    store.replace("dim_date", dimensional.build_dim_date(t.subsidy_claims.select("claim_month").union(
        t.enrollment.select("enrollment_month"))))
    store.replace("fact_enrollment", dimensional.build_enrollment_fact(
        t.enrollment, store.read("dim_facility"), store.read("dim_operator")), partition_by=("date_key",))
    return store.read("fact_enrollment")


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three dimensions and the fact; return each table's row count.

    After the build, key coverage and version overlaps are checked; overlapping
    versions would multiply fact rows, so they fail the build.
    """
    m = _model(spark, tables_dir)
    if m.dim_operator.transform(dimensional.overlapping_versions).limit(1).count():
        raise ValueError("operator versions overlap; the fact would double count")
    m.store.replace("key_coverage", dimensional.fact_key_coverage(m.fact))
    frames = {"dim_date": m.dim_date, "dim_operator": m.dim_operator,
              "dim_facility": m.dim_facility, "fact_subsidy_claims": m.fact}
    out = None
    for name, df in frames.items():
        row = df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def refresh_reports(spark: SparkSession, model: Model, claims: DataFrame, operators: DataFrame,
                    facilities: DataFrame, store: TableStore) -> DataFrame:
    """Replace the stored report tables with current results; return their row counts."""
    usage = licence_reports.versioned_fact(model.fact, model.dim_operator, model.dim_date)
    reports = {
        "breach_summary": audit.breach_summary(
            audit.breach_months(audit.claim_usage(claims, facilities, operators))),
        "capacity_audit": licence_reports.capacity_audit(usage),
        "funding_by_region": licence_reports.funding_by_region(usage),
    }
    out = None
    for name, df in reports.items():
        store.replace(name, df)
        row = store.read(name).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("report_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def materialize_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the breach summary, capacity audit and funding report; return their row counts."""
    t = Tables(spark, tables_dir)
    m = _model(spark, tables_dir)
    return refresh_reports(spark, m, t.subsidy_claims, t.operators, t.facilities, m.store)


def breach_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breach summary per operator, stored as a report table refreshed on each run."""
    t = Tables(spark, tables_dir)
    store = TableStore(spark, new_run_dir(spark, "breach-summary"))
    store.replace("breach_summary", audit.breach_summary(audit.breach_months(
        audit.claim_usage(t.subsidy_claims, t.facilities, t.operators))))
    return store.read("breach_summary").orderBy(
        F.desc("months_in_breach"), F.desc("peak_excess"), "operator_id")


def audit_findings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-line audit summary with computed counts."""
    t = Tables(spark, tables_dir)
    return audit.findings_summary(t.subsidy_claims, t.facilities, t.operators, t.enrollment)


def full_audit_run(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                   load_time: dt.datetime | None = None) -> DataFrame:
    """Monthly audit run: load new files, rebuild the model, refresh reports, summarise.

    New claims and enrollment lines are appended to the raw tables; facility
    lines only update the facility dimension. Every step writes to the store,
    and the ledger is written after the data, so rerunning on the same store
    loads nothing twice.
    """
    t = Tables(spark, tables_dir)
    store = open_store(spark, tables_dir, "audit-run",
                       seed=("load_history", "subsidy_claims", "enrollment"), root=store_root)
    files, lines = landing(spark, tables_dir)
    todo = loading.new_files(files, store.read("load_history"))
    load_files(store, todo, lines, load_time, targets=("subsidy_claims", "enrollment"))
    # Of all landed files: the dimension is rebuilt, so updates of earlier runs apply again.
    updates = landed_facility_updates(spark, tables_dir)
    claims, enrollment = store.read("subsidy_claims"), store.read("enrollment")
    model = build_model(spark, claims, t.operators, t.facilities, t.operator_changes, store,
                        facility_updates=updates)
    refresh_reports(spark, model, claims, t.operators, t.facilities, store).collect()
    return audit.findings_summary(claims, t.facilities, t.operators, enrollment,
                                  breaches=store.read("breach_summary"))


def monthly_audit_refresh(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                          load_time: dt.datetime | None = None) -> DataFrame:
    """Load new claims files, extend the model and return the refreshed capacity audit.

    The first run on a store builds the model. Later runs keep its operators and
    facilities, and rebuild only the months that gained claims.
    """
    t = Tables(spark, tables_dir)
    store = open_store(spark, tables_dir, "monthly-refresh",
                       seed=("load_history", "subsidy_claims"), root=store_root)
    files, lines = landing(spark, tables_dir)
    todo = loading.new_files(files.where(F.col("target_table") == "subsidy_claims"),
                             store.read("load_history"))
    load_files(store, todo, lines, load_time, targets=("subsidy_claims",))
    claims = store.read("subsidy_claims")
    if store.exists("capacity_audit"):  # written last by a first run
        model = extend_model(store, claims)
    else:
        model = build_model(spark, claims, t.operators, t.facilities, t.operator_changes, store)
    refresh_reports(spark, model, claims, t.operators, t.facilities, store).collect()
    return store.read("capacity_audit").orderBy(
        F.desc_nulls_last("est_excess_value"), "operator_id", "capacity_in_force")
