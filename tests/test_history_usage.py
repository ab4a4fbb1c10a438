"""Table history (deletes, reads as of a time, restores, copies) and usage reports."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from claimscope.operators import history, usage
from claimscope.plans import operations_jobs
from claimscope.sources import TableStore


def test_delete_keeps_rows_where_the_condition_is_unknown(spark):
    df = spark.createDataFrame([("a", "Rejected"), ("b", None), ("c", "Approved")],
                               "id string, status string")
    kept = history.delete_where(df, F.col("status") == "Rejected")
    assert sorted(r["id"] for r in kept.collect()) == ["b", "c"]


def test_rows_as_of_against_brute_force(spark, sf_medium):
    t = dt.datetime(2025, 12, 1, 0, 30)
    claims = pq.read_table(f"{sf_medium}/subsidy_claims.parquet").to_pylist()
    deletions = pq.read_table(f"{sf_medium}/claim_deletions.parquet").to_pylist()
    gone = {d["claim_id"] for d in deletions if d["deleted_at"] <= t}
    want = sorted(c["claim_id"] for c in claims
                  if c["_loaded_at"] <= t and c["claim_id"] not in gone)
    got = sorted(r["claim_id"] for r in operations_jobs.claims_as_of(spark, sf_medium).collect())
    assert got == want


def test_restore_replaces_the_table_and_keeps_the_old_state(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame(
        [("A", dt.datetime(2025, 1, 1)), ("B", dt.datetime(2025, 6, 1)),
         ("C", dt.datetime(2025, 12, 2))], "claim_id string, _loaded_at timestamp_ntz")
    store.replace("claims", rows)
    deletions = spark.createDataFrame([("A", dt.datetime(2025, 12, 1, 0, 10)),
                                       ("Z", dt.datetime(2025, 11, 1))],
                                      "claim_id string, deleted_at timestamp_ntz")
    store.replace("claims", history.delete_where(store.read("claims"), F.col("claim_id") == "A"))
    assert sorted(r[0] for r in store.read("claims").collect()) == ["B", "C"]
    restored = history.rows_as_of(store.read("claims", version=1), deletions,
                                  dt.datetime(2025, 12, 1))
    store.replace("claims", restored)
    assert sorted(r[0] for r in store.read("claims").collect()) == ["A", "B"]
    assert store.versions("claims") == [1, 2, 3]
    assert store.read("claims", version=2).count() == 2


def test_snapshot_copy_is_independent(spark, sf_small):
    rows = operations_jobs.snapshot_copy_tables(spark, sf_small).collect()
    assert {r["table_name"] for r in rows} == {"operators", "facilities", "subsidy_claims"}
    for r in rows:
        assert r["copy_rows"] == r["source_rows"] == r["source_rows_after"]
        assert r["copy_rows_after"] < r["copy_rows"]


def test_table_stats_count_rows_and_file_bytes(spark, sf_small):
    import os

    rows = operations_jobs.table_row_stats(spark, sf_small).collect()
    for r in rows:
        path = f"{sf_small}/{r['table_name']}.parquet"
        assert r["row_count"] == pq.read_metadata(path).num_rows
        assert r["bytes"] == os.path.getsize(path)
        assert r["kb"] == round(r["bytes"] / 1024 + 1e-9, 1)
    counts = [r["row_count"] for r in rows]
    assert counts == sorted(counts, reverse=True)


def brute_force_crossings(log, quota=400.0):
    """Quota crossings computed with plain Python loops."""
    out = set()
    warehouses = {r["warehouse_name"] for r in log}
    groups = {}
    for r in log:
        key = (r["warehouse_name"], r["start_time"].strftime("%Y-%m"))
        groups.setdefault(key, {}).setdefault(r["start_time"], []).append(r)
    triggers = ((50, "NOTIFY"), (75, "NOTIFY"), (90, "SUSPEND_IMMEDIATE"))
    for (wh, month), hours in groups.items():
        total, done = 0.0, set()
        for start in sorted(hours):
            total += sum(r["credits_used"] for r in hours[start])
            for pct, action in triggers:
                if pct not in done and total >= quota * pct / 100:
                    done.add(pct)
                    end = max(r["end_time"] for r in hours[start])
                    out.add(("warehouse", wh, month, pct, action, end))
    acct = {}
    for r in log:
        acct.setdefault(r["start_time"].strftime("%Y-%m"), {}).setdefault(r["start_time"], []).append(r)
    a_triggers = ((60, "NOTIFY"), (85, "NOTIFY"), (100, "SUSPEND"), (105, "SUSPEND_IMMEDIATE"))
    for month, hours in acct.items():
        total, done = 0.0, set()
        for start in sorted(hours):
            total += sum(r["credits_used"] for r in hours[start])
            for pct, action in a_triggers:
                if pct not in done and total >= quota * len(warehouses) * pct / 100:
                    done.add(pct)
                    end = max(r["end_time"] for r in hours[start])
                    out.add(("account", "ACCOUNT", month, pct, action, end))
    return out


def test_quota_crossings_against_brute_force(spark):
    base = dt.datetime(2025, 11, 1)
    # Made-up metering rows: two warehouses burning credits hour by hour over two months.
    rows = []
    for h in range(0, 24 * 50, 5):
        start = base + dt.timedelta(hours=h)
        rows.append(("WH_A", start, start + dt.timedelta(hours=1), 9.0 + (h % 7)))
        if h % 3 == 0:
            rows.append(("WH_B", start, start + dt.timedelta(hours=1), 20.0))
    log = spark.createDataFrame(rows, "warehouse_name string, start_time timestamp_ntz, "
                                      "end_time timestamp_ntz, credits_used double")
    got = {tuple(r) for r in usage.quota_crossings(log).collect()}
    want = brute_force_crossings([r.asDict() for r in log.collect()])
    assert got == want and len(got) > 5


def test_recent_activity_window_and_preview(spark):
    now = dt.datetime(2025, 12, 31, 12)
    # Made-up statement log rows.
    rows = [(f"q{i:02d}", "SELECT é" + "x" * 80, "X-Small", "SUCCESS",
             now - dt.timedelta(minutes=5 * i), 1500 + i, 10, 1) for i in range(40)]
    log = spark.createDataFrame(rows, "query_id string, query_text string, warehouse_size string, "
                                      "execution_status string, start_time timestamp_ntz, "
                                      "total_elapsed_time bigint, bytes_scanned bigint, "
                                      "rows_produced bigint")
    got = usage.recent_activity(log).collect()
    assert [r["query_id"] for r in got] == [f"q{i:02d}" for i in range(24)]
    assert len(got[0]["query_preview"]) == 60 and got[0]["seconds"] == 1.5


def test_update_where_changes_only_matching_rows(spark):
    df = spark.createDataFrame([("OP1", "Active", 50), ("OP2", None, 40), ("OP3", "Active", 30)],
                               "operator_id string, status string, capacity int")
    out = history.update_where(df, F.col("status") == "Active",
                               {"capacity": F.col("capacity") - 10, "status": F.lit("Closed")})
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("OP1", "Closed", 40), ("OP2", None, 40), ("OP3", "Closed", 20)], key=str)
