"""Streaming ingest of a landing folder: each arriving file is loaded once, surviving restarts.

The folder is read with the ``text`` file source. Each micro-batch holds complete
files, which Spark reads in splits, and the lines are numbered across the splits
(the header is line 1). Every micro-batch goes through the batch loader
(``load_files``): valid lines to the raw tables, rejects to quarantine, ledger rows
last, each file in its own load partition. The stream's checkpoint records which
paths were read, so a restart resumes with the next file and a file is never
ingested twice; a retried micro-batch rewrites the same partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.plans.loading import load_files
from claimscope.sources.landing import number_lines
from claimscope.sources import LOAD_TARGETS, TableStore


def landing_text_stream(spark: SparkSession, landing_dir: str, file_name: Column | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Text of files arriving in ``landing_dir``, as ``number_lines`` takes it.

    ``file_name`` gives each file's logical name; by default its base name
    (from ``_metadata.file_path``, URL-decoded).
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_name is None:
        file_name = F.url_decode(F.regexp_extract(F.col("_metadata.file_path"), r"[^/]+$", 0))
    return reader.load(landing_dir).select(
        file_name.alias("file_path"), F.col("_metadata.file_block_start").alias("split_start"), "value")


def ingest_stream(spark: SparkSession, landing_dir: str, listing: DataFrame, store: TableStore,
                  checkpoint: str, file_name: Column | None = None,
                  max_files_per_trigger: int | None = None,
                  targets: tuple[str, ...] = LOAD_TARGETS,
                  load_time: dt.datetime | None = None):
    """Start the ingest stream and process what has arrived (``availableNow``).

    ``listing`` gives each file's ``target_table`` (and size and time, which key
    its load partition). A file that it lacks stops the stream before the batch
    counts as read, so the next start takes the file again. Valid lines are also kept in ``ingested_lines``.
    All files that have arrived are loaded in one batch, as each batch has fixed costs of several seconds;
    ``max_files_per_trigger`` makes batches smaller. Returns the finished ``StreamingQuery``.
    """
    text = landing_text_stream(spark, landing_dir, file_name, max_files_per_trigger)

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        # Kept, as every write below asks for the batch's files: else each would read all text again.
        arrived = batch.select("file_path").distinct().persist()
        try:
            if unlisted := arrived.join(listing, "file_path", "left_anti").head():
                raise ValueError(f"{unlisted.file_path} has arrived but isn't listed; list it and start again")
            files = listing.join(arrived, "file_path", "left_semi")
            loaded = load_files(store, files, number_lines(batch), load_time, targets=targets,
                                batch_id=f"stream-{epoch_id}")
            keyed = loaded.withColumn("load_key", F.sha2("file_path", 256))
            store.append("ingested_lines", keyed, load_id_col="load_key")
        finally:
            arrived.unpersist()

    query = (text.writeStream.foreachBatch(load_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def ingested_lines(store: TableStore) -> DataFrame:
    """Every valid line ingested so far."""
    return store.read("ingested_lines")
