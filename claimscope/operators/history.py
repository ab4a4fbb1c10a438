"""Table changes and history: deletes, reads as of a past moment, copies, storage sizes.

Raw rows carry their load time (``_loaded_at``) and deletions are logged with
their time, so the state of a table at any moment is a filter plus an anti
join, and a restore is that state written as the table's new version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def timestamp_literal(t: dt.datetime | str) -> Column:
    """A timestamp without time zone."""
    return F.lit(str(t)).cast("timestamp_ntz")


def update_where(df: DataFrame, condition: Column, sets: Mapping[str, Column]) -> DataFrame:
    """Set columns to new values on rows where ``condition`` is true; other rows keep theirs.

    One projection over the table (no join); rows where the condition is unknown
    are left unchanged, as an SQL ``UPDATE ... WHERE`` leaves them.
    """
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({name: F.when(hit, value).otherwise(F.col(name))
                           for name, value in sets.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows that remain after deleting those where ``condition`` is true (unknown stays)."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def rows_as_of(rows: DataFrame, deletions: DataFrame, t: dt.datetime | str,
               key: str = "claim_id", loaded_at: str = "_loaded_at",
               deleted_at: str = "deleted_at") -> DataFrame:
    """Rows present at ``t``: loaded by then and not deleted by then (by exact key).

    A deletion removes every row with its key; deletions of unknown keys change
    nothing. The deletion log is reduced to its keys before the anti join.
    """
    at = timestamp_literal(t)
    gone = deletions.where(F.col(deleted_at) <= at).select(key).distinct()
    return rows.where(F.col(loaded_at) <= at).join(gone, key, "left_anti").select(*rows.columns)


def row_count_rows(frames: Mapping[str, DataFrame], label: str, count_name: str) -> DataFrame:
    """One row per frame: its label and row count."""
    out = None
    for name, df in frames.items():
        row = df.agg(F.count("*").alias(count_name)).select(F.lit(name).alias(label), count_name)
        out = row if out is None else out.unionByName(row)
    return out


def stored_bytes(spark: SparkSession, path: str) -> DataFrame:
    """Total size of a table's data files, each counted once, from the file listing.

    Uses the ``binaryFile`` source without its content column, so no file is read.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    return files.agg(F.sum("length").alias("bytes"))


def table_stats(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Rows, bytes and KB (1 place, half up) of each table, largest row count first."""
    out = None
    for name, path in paths.items():
        stats = spark.read.parquet(path).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            stored_bytes(spark, path).scalar().cast("bigint").alias("bytes"))
        out = stats if out is None else out.unionByName(stats)
    kb = F.round(F.col("bytes").cast("decimal(38,0)") / F.lit(1024), 1).cast("double")
    return out.withColumn("kb", kb).orderBy(F.desc("row_count"), "table_name")
