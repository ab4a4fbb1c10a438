"""Loading landing files into raw tables without losing a row.

Every landing line is either loaded or quarantined, never both and never
silently dropped. Lines are parsed as text (``claimscope.functions.csv``), so a
ragged row is always seen whatever columns a later query selects.

The steps are separate operators so that load policies compose:

* ``parse_lines``      - one row per data line: fields, field count, validity, error;
* ``valid_lines`` / ``rejected_lines`` - the two sides of a load;
* ``file_stats``       - per-file counts and first error, for the ledger and policies;
* ``skip_failed_files``, ``first_rejected_line`` - the skip-file and abort policies;
* ``ledger_rows``      - load-history rows, written after the data;
* ``new_files``        - files the ledger has not recorded as loaded;
* ``to_raw_rows`` / ``quarantine_rows`` - rows in the raw and quarantine schemas.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.functions import csv_fields
from claimscope.sources.tables import LOAD_TARGETS, RAW_COLUMNS

LOADED_STATUSES = ("LOADED", "PARTIALLY_LOADED")


def load_time_literal(load_time: dt.datetime | str | None) -> Column:
    """A load timestamp without time zone; the current local time when not given."""
    if load_time is None:
        return F.localtimestamp()
    return F.lit(str(load_time)).cast("timestamp_ntz")


def expected_field_count(target: Column) -> Column:
    """Number of columns of each load target (NULL for an unknown target)."""
    expr = None
    for name in LOAD_TARGETS:
        n = F.lit(len(RAW_COLUMNS[name]))
        expr = F.when(target == name, n) if expr is None else expr.when(target == name, n)
    return expr


def parse_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per data line of the listed files, split and checked against its target.

    Line 1 is the header and empty lines carry no data. A line is valid when its
    field count equals the target's column count.
    """
    listed = files.select("file_path", "target_table")
    data = (lines.where((F.col("line_number") != 1) & (F.col("line_text") != ""))
            .join(listed, "file_path"))
    fields = csv_fields(F.col("line_text"))
    expected = expected_field_count(F.col("target_table"))
    return (data.select("file_path", "target_table", "line_number", "line_text",
                        fields.alias("fields"))
            .withColumn("field_count", F.size("fields"))
            .withColumn("is_valid", F.coalesce(F.col("field_count") == expected, F.lit(False)))
            .withColumn("error", F.when(
                ~F.col("is_valid"),
                F.when(expected.isNull(), F.concat(F.lit("Unknown target table "),
                                                   F.col("target_table")))
                 .otherwise(F.format_string("Expected %d fields but found %d",
                                            expected, F.col("field_count"))))))


def parsed_report(parsed: DataFrame) -> DataFrame:
    """Parsed lines in report form, without the raw text."""
    return parsed.select("file_path", "target_table", "line_number", "field_count", "fields",
                         "is_valid", "error")


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Lines that load: target, file, line number and fields."""
    return parsed.where("is_valid").select("target_table", "file_path", "line_number", "fields")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines a load rejects, with the cause and the line exactly as stored."""
    return (parsed.where(~F.col("is_valid"))
            .select(F.col("error").alias("error_message"), "file_path", "line_number",
                    F.col("line_text").alias("rejected_record")))


def first_rejected_line(parsed: DataFrame) -> tuple[str, int, str] | None:
    """File, line number and error of the first rejected line (by file, then line), if any."""
    row = (rejected_lines(parsed).orderBy("file_path", "line_number").limit(1).collect())
    if not row:
        return None
    r = row[0]
    return r["file_path"], r["line_number"], r["error_message"]


def file_stats(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per listed file: data lines, valid and rejected lines, and the first error.

    Files with no data line (a header only) are kept with zero counts.
    """
    per_file = parsed.groupBy("file_path").agg(
        F.count("*").alias("row_parsed"),
        F.count_if("is_valid").alias("row_count"),
        F.count_if(~F.col("is_valid")).alias("error_count"),
        F.min_by(F.when(~F.col("is_valid"), F.col("error")),
                 F.when(~F.col("is_valid"), F.col("line_number"))).alias("first_error_message"),
    )
    return (files.select("file_path", "target_table", "byte_size", "modified_at")
            .join(per_file, "file_path", "left")
            .fillna(0, ["row_parsed", "row_count", "error_count"]))


def skip_failed_files(stats: DataFrame, max_errors: int = 3, max_error_pct: float = 5) -> DataFrame:
    """Mark files to drop whole: at least ``max_errors`` rejects or more than ``max_error_pct``%."""
    errors = F.col("error_count")
    skipped = (errors >= max_errors) | (errors * 100 > F.col("row_parsed") * max_error_pct)
    return stats.withColumn("skipped", skipped & (F.col("row_parsed") > 0))


def ledger_rows(stats: DataFrame, load_time: dt.datetime | str | None = None) -> DataFrame:
    """Load-history rows: one per processed file, newest first then by name.

    A file dropped by a policy (``skipped``) is recorded as LOAD_FAILED with no
    rows loaded.
    """
    skipped = F.col("skipped") if "skipped" in stats.columns else F.lit(False)
    loaded = F.when(skipped, F.lit(0)).otherwise(F.col("row_count")).cast("bigint")
    status = (F.when(skipped, "LOAD_FAILED")
              .when(F.col("error_count") == 0, "LOADED")
              .when(F.col("row_count") == 0, "LOAD_FAILED")
              .otherwise("PARTIALLY_LOADED"))
    return (stats.select(
        F.col("file_path").alias("file_name"),
        F.concat(F.lit("RAW_"), F.upper("target_table")).alias("table_name"),
        status.alias("status"),
        loaded.alias("row_count"),
        F.col("row_parsed").cast("bigint").alias("row_parsed"),
        F.col("error_count").cast("bigint").alias("error_count"),
        F.col("first_error_message"),
        load_time_literal(load_time).alias("last_load_time"),
    ).orderBy(F.desc("last_load_time"), "file_name"))


def new_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files with no ledger row marking them loaded (exact, case-sensitive path)."""
    done = (ledger.where(F.col("status").isin(*LOADED_STATUSES))
            .select(F.col("file_name").alias("file_path")))
    return files.join(done, "file_path", "left_anti").select(
        "file_path", "target_table", "byte_size", "modified_at")


def file_load_key(salt: Column | None = None) -> Column:
    """A key per file version (path, size, modification time) naming its load partition.

    Reloading the same file version writes the same partition, so a retried load
    replaces its rows. A forced reload adds a ``salt`` and so appends.
    """
    parts = [F.col("file_path"), F.col("byte_size").cast("string"),
             F.col("modified_at").cast("string")]
    if salt is not None:
        parts.append(salt)
    return F.sha2(F.concat_ws("|", *parts), 256)


def to_raw_rows(valid: DataFrame, target: str,
                load_time: dt.datetime | str | None = None) -> DataFrame:
    """Valid lines of one target as raw rows: fields by position plus lineage columns."""
    cols = RAW_COLUMNS[target]
    return (valid.where(F.col("target_table") == target)
            .select(*[F.try_element_at("fields", F.lit(i + 1)).alias(c)
                      for i, c in enumerate(cols)],
                    load_time_literal(load_time).alias("_loaded_at"),
                    F.col("file_path").alias("_source_file")))


def positional_rows(valid: DataFrame, target: str) -> DataFrame:
    """Valid lines of one target with field n in column n, without lineage."""
    cols = RAW_COLUMNS[target]
    return (valid.where(F.col("target_table") == target)
            .select(*[F.try_element_at("fields", F.lit(i + 1)).alias(c)
                      for i, c in enumerate(cols)]))


def quarantine_rows(parsed: DataFrame, load_time: dt.datetime | str | None = None) -> DataFrame:
    """Rejected lines in the quarantine schema."""
    return (parsed.where(~F.col("is_valid"))
            .select(F.col("error").alias("error_message"),
                    F.col("file_path").alias("source_file"),
                    "line_number",
                    F.col("line_text").alias("rejected_record"),
                    load_time_literal(load_time).alias("quarantined_at")))


def reconcile(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per target with files: data lines against loaded plus quarantined rows."""
    per_target = parsed.groupBy("target_table").agg(
        F.count("*").alias("data_lines"),
        F.count_if("is_valid").alias("loaded_rows"),
        F.count_if(~F.col("is_valid")).alias("quarantined_rows"))
    targets = files.select("target_table").distinct()
    return (targets.join(per_target, "target_table", "left")
            .fillna(0, ["data_lines", "loaded_rows", "quarantined_rows"])
            .withColumn("balanced", (F.col("loaded_rows") + F.col("quarantined_rows"))
                        == F.col("data_lines")))
