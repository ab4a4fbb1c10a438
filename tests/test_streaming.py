"""Streaming ingest and the breach monitor on made-up files written by the test."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from claimscope.operators import audit
from claimscope.sources import RAW_COLUMNS, TableStore
from claimscope.streaming import ingest, monitor


def write_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_each_file_is_ingested_once_across_restarts(spark, scratch):
    landing = local(f"{scratch}/landing")
    header = ",".join(RAW_COLUMNS["subsidy_claims"])
    # Made-up claim files: one good line and one short line in the first, a quoted amount next.
    write_file(landing, "claims_a.csv", [header, "C1,F1,2026-01,3,10.00,2026-02-01,Approved",
                                         "C2,F1,2026-01,3"])
    listing_rows = [("claims_a.csv", "subsidy_claims", 10, dt.datetime(2026, 2, 1)),
                    ("claims_b.csv", "subsidy_claims", 10, dt.datetime(2026, 2, 2))]
    listing = spark.createDataFrame(listing_rows, "file_path string, target_table string, "
                                                  "byte_size bigint, modified_at timestamp_ntz")
    store = TableStore(spark, f"{scratch}/store")
    checkpoint = f"{scratch}/checkpoint"
    ingest.ingest_stream(spark, landing, listing, store, checkpoint)
    assert store.read("subsidy_claims").count() == 1
    assert store.read("quarantine").count() == 1
    write_file(landing, "claims_b.csv", [header, 'C3,F2,2026-01,4,"1,000.00",2026-02-03,Pending', ""])
    ingest.ingest_stream(spark, landing, listing, store, checkpoint)
    ingest.ingest_stream(spark, landing, listing, store, checkpoint)
    claims = store.read("subsidy_claims")
    assert sorted(r["claim_id"] for r in claims.collect()) == ["C1", "C3"]
    assert claims.where(F.col("claim_id") == "C3").first()["claim_amount"] == "1,000.00"
    assert store.read("load_history").count() == 2


def test_files_that_have_arrived_share_one_batch(spark, scratch):
    landing = local(f"{scratch}/landing")
    header = ",".join(RAW_COLUMNS["subsidy_claims"])
    names = [f"claims_{i}.csv" for i in range(5)]
    for i, name in enumerate(names):  # made-up claims, one in each file
        write_file(landing, name, [header, f"C{i},F1,2026-01,3,10.00,2026-02-01,Approved"])
    listing = spark.createDataFrame([(n, "subsidy_claims", 10, dt.datetime(2026, 2, 1)) for n in names],
                                    "file_path string, target_table string, byte_size bigint, "
                                    "modified_at timestamp_ntz")
    store = TableStore(spark, f"{scratch}/store")
    ingest.ingest_stream(spark, landing, listing, store, f"{scratch}/checkpoint")
    assert store.load_ids("load_history") == ["stream-0"]
    assert sorted(r["claim_id"] for r in store.read("subsidy_claims").collect()) == [f"C{i}" for i in range(5)]
    assert {r["file_path"] for r in ingest.ingested_lines(store).collect()} == set(names)


def test_monitor_equals_batch_breach_months(spark, scratch, sf_small):
    claims = spark.read.parquet(f"{sf_small}/subsidy_claims.parquet")
    facilities = spark.read.parquet(f"{sf_small}/facilities.parquet")
    operators = spark.read.parquet(f"{sf_small}/operators.parquet")
    folder = f"{scratch}/claims"
    claims.withColumn("load_month", F.date_format("_loaded_at", "yyyy-MM")) \
        .write.partitionBy("load_month").parquet(folder)
    store = TableStore(spark, f"{scratch}/store")
    monitor.run_monitor(spark, folder, claims.schema, facilities, operators, store,
                        f"{scratch}/checkpoint", max_files_per_trigger=5)
    got = {tuple(r) for r in monitor.current_breaches(store, operators).collect()}
    want = {tuple(r) for r in audit.breach_month_rows(audit.breach_months(
        audit.claim_usage(claims, facilities, operators))).collect()}
    assert got == want and got
