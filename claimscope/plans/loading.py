"""Loading runs: landing files -> raw tables, quarantine and load ledger, in a table store.

``load_files`` is the one loading routine behind every policy. Its order of
writes makes it restart-safe:

1. the parse of the batch is staged once as a table, so later steps never
   re-read the landing area and lineage is cut;
2. valid rows go to their raw tables and rejects to ``quarantine``, each file in
   its own load partition keyed by path, size and modification time - a rerun
   after a stop rewrites those partitions instead of adding rows;
3. the ledger rows go last, so a file counts as loaded only once its data is in.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import loading
from claimscope.sources import LOAD_TARGETS, TableStore, new_run_dir, read_table, table_path


class LoadAborted(RuntimeError):
    """A load under the abort policy met a malformed line; nothing was written."""


def open_store(spark: SparkSession, tables_dir: str, label: str,
               seed: tuple[str, ...] = ("load_history",), root: str | None = None) -> TableStore:
    """A table store for one run whose tables start from the given folder, read in place."""
    store = TableStore(spark, root or new_run_dir(spark, label))
    for name in seed:
        if not store.exists(name):
            store.create_external(name, table_path(tables_dir, name),
                                  read_table(spark, tables_dir, name).schema)
    return store


def load_files(store: TableStore, files: DataFrame, lines: DataFrame,
               load_time: dt.datetime | None = None, policy: str = "continue",
               forced: bool = False, max_errors: int = 3, max_error_pct: float = 5,
               targets: tuple[str, ...] = LOAD_TARGETS, batch_id: str | None = None) -> DataFrame:
    """Load the listed files into the store and return the loaded lines.

    ``policy`` is ``continue`` (skip bad lines), ``abort`` (load nothing if any
    line is bad and raise naming the first) or ``skip_file`` (drop a file whose
    rejects reach ``max_errors`` or exceed ``max_error_pct`` percent). A
    ``forced`` load appends even files loaded before. ``batch_id`` names the
    ledger partition; retrying a batch with the same id rewrites its ledger rows.
    """
    load_time = load_time or dt.datetime.now().replace(microsecond=0)
    store.replace("staged_lines", loading.parse_lines(files, lines))
    staged = store.read("staged_lines")

    if policy == "abort":
        first = loading.first_rejected_line(staged)
        if first is not None:
            path, line, error = first
            raise LoadAborted(f"load aborted: {path} line {line}: {error}")

    stats = loading.file_stats(files, staged)
    if policy == "skip_file":
        stats = loading.skip_failed_files(stats, max_errors, max_error_pct)
        kept = stats.where(~F.col("skipped")).select("file_path")
        loadable = staged.join(kept, "file_path", "left_semi")
    else:
        loadable = staged

    batch = batch_id or uuid.uuid4().hex  # each run has ledger rows of its own
    salt = F.lit(batch) if forced else None
    keys = files.select("file_path", loading.file_load_key(salt).alias("load_key"))
    valid = loading.valid_lines(loadable)
    for target in targets:
        raw = loading.to_raw_rows(valid, target, load_time)
        rows = raw.join(keys.withColumnRenamed("file_path", "_source_file"), "_source_file") \
            .select(*raw.columns, "load_key")
        store.append(target, rows, load_id_col="load_key")
    quarantined = loading.quarantine_rows(staged, load_time)
    rejects = quarantined.join(keys.withColumnRenamed("file_path", "source_file"), "source_file") \
        .select(*quarantined.columns, "load_key")
    store.append("quarantine", rejects, load_id_col="load_key")

    store.append("load_history", loading.ledger_rows(stats, load_time), load_id=batch)
    return loading.valid_lines(loadable)


def landing(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The landing listing and the landing lines."""
    return (read_table(spark, tables_dir, "landing_files"),
            read_table(spark, tables_dir, "landing_lines"))
