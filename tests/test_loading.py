"""Landing-file loads against a brute-force parse, and the laws of repeated loads."""

from __future__ import annotations

import csv
import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimscope.operators import loading
from claimscope.plans.loading import LoadAborted, landing, load_files, open_store
from claimscope.sources import read_table

EXPECTED = {"subsidy_claims": 7, "enrollment": 7, "facilities": 8}
NULLS = {"", "NULL", "null", "N/A", "\\N"}
T = dt.datetime(2026, 2, 10, 9, 0)


def brute_force(tables_dir):
    """Parse the landing lines with Python's csv module, one line at a time."""
    files = {r["file_path"]: r["target_table"]
             for r in pq.read_table(f"{tables_dir}/landing_files.parquet").to_pylist()}
    out = {}
    for r in pq.read_table(f"{tables_dir}/landing_lines.parquet").to_pylist():
        path, n, text = r["file_path"], r["line_number"], r["line_text"]
        if path not in files or n == 1 or text == "":
            continue
        fields = next(csv.reader([text]))
        fields = [None if f in NULLS else f for f in fields]
        out[(path, n)] = (files[path], fields, len(fields) == EXPECTED[files[path]])
    return out


def test_a_second_ingest_adds_nothing(spark, sf_medium, scratch):
    store = open_store(spark, sf_medium, "ingest", root=scratch)
    files, lines = landing(spark, sf_medium)
    first = load_files(store, loading.new_files(files, store.read("load_history")), lines, T)
    n_first = first.count()
    claims_after_first = store.read("subsidy_claims").count()
    second = load_files(store, loading.new_files(files, store.read("load_history")), lines, T)
    assert n_first > 0
    assert second.count() == 0
    assert store.read("subsidy_claims").count() == claims_after_first


def test_a_load_retried_before_its_ledger_does_not_duplicate(spark, sf_medium, scratch):
    store = open_store(spark, sf_medium, "retry", root=scratch)
    files, lines = landing(spark, sf_medium)
    todo = loading.new_files(files, store.read("load_history"))
    load_files(store, todo, lines, T)
    once = store.read("subsidy_claims").count()
    # Same batch again, as after a stop between the data and the ledger write.
    load_files(store, todo, lines, T)
    assert store.read("subsidy_claims").count() == once


def test_forced_reload_appends_again(spark, sf_medium, scratch):
    store = open_store(spark, sf_medium, "force", root=scratch)
    files, lines = landing(spark, sf_medium)
    load_files(store, files, lines, T, forced=True)
    once = store.read("subsidy_claims").count()
    load_files(store, files, lines, T + dt.timedelta(hours=1), forced=True)
    assert store.read("subsidy_claims").count() == 2 * once


def test_abort_policy_names_the_first_bad_line_and_writes_nothing(spark, sf_medium, scratch):
    store = open_store(spark, sf_medium, "abort", root=scratch)
    files, lines = landing(spark, sf_medium)
    claims = files.where(F.col("target_table") == "subsidy_claims")
    first_bad = min(k for k, v in brute_force(sf_medium).items()
                    if not v[2] and v[0] == "subsidy_claims")
    with pytest.raises(LoadAborted, match=f"{first_bad[0]} line {first_bad[1]}"):
        load_files(store, claims, lines, T, policy="abort")
    assert not store.exists("subsidy_claims")
    assert store.read("load_history").count() == read_table(spark, sf_medium, "load_history").count()


def test_skip_file_policy_drops_files_at_the_limits(spark, sf_medium, scratch):
    parsed = brute_force(sf_medium)
    per_file = {}
    for (path, _), (_, _, ok) in parsed.items():
        total, bad = per_file.get(path, (0, 0))
        per_file[path] = (total + 1, bad + (not ok))
    skipped = {p for p, (total, bad) in per_file.items() if bad >= 3 or bad * 100 > total * 5}
    want = sorted(k for k, v in parsed.items() if v[2] and k[0] not in skipped)
    store = open_store(spark, sf_medium, "skip", root=scratch)
    files, lines = landing(spark, sf_medium)
    got = load_files(store, files, lines, T, policy="skip_file")
    assert sorted((r["file_path"], r["line_number"]) for r in got.collect()) == want
    ledger = store.read("load_history").where(F.col("last_load_time") == F.lit(T))
    failed = {r["file_name"] for r in ledger.where("status = 'LOAD_FAILED'").collect()}
    assert skipped <= failed
