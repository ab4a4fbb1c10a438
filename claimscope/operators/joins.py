"""Joins to the version of a record that was in force at a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def point_in_time_join(rows: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str = "valid_from",
                       valid_to: str = "valid_to", how: str = "left") -> DataFrame:
    """Join each row to the version of its key valid at ``at`` (inclusive interval).

    An equi-join on the key with the interval as a further condition: Spark hashes on the key and checks
    the few versions of each, so no range join is needed. Versions must not overlap, so a row
    matches one at most. Where many rows share a key and a day, join one row for each pair and
    join its result back: then a key with a large share of the rows stays small here.
    """
    versions = versions.withColumnRenamed(key, "_versioned")
    in_force = (F.col(key) == F.col("_versioned")) & F.col(at).between(F.col(valid_from), F.col(valid_to))
    return rows.join(versions, in_force, how).drop("_versioned")
