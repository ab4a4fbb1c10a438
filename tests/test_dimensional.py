"""Star schema: surrogate keys, Type 2 history laws, the fact and the reports built on it."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimscope.operators import dimensional
from claimscope.plans import model_jobs
from claimscope.sources import TableStore, Tables

OPEN = dt.date(9999, 12, 31)
START = dt.date(2024, 1, 1)


def test_keys_are_positions_in_key_order(spark):
    df = spark.range(0, 5000).select(F.format_string("K%05d", (F.col("id") * 7919) % 5000)
                                     .alias("k")).repartition(13)
    keyed = dimensional.assign_keys(df, ["k"], "key", 100).collect()
    got = sorted((r["k"], r["key"]) for r in keyed)
    assert got == [(k, 101 + i) for i, (k, _) in enumerate(got)]


def brute_force_history(operators_path, changes_path):
    """Type 2 history computed with plain Python loops, as the rules state it."""
    ops = sorted(pq.read_table(operators_path).to_pylist(), key=lambda r: r["operator_id"])

    def whole(text):
        import re
        from decimal import ROUND_HALF_UP, Decimal
        if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", text.strip(" ")):
            return None
        return int(Decimal(text.strip(" ")).quantize(Decimal("1"), rounding=ROUND_HALF_UP))

    current = {r["operator_id"]: (r["license_status"], whole(r["licensed_capacity"]))
               for r in ops}
    changes = {tuple(sorted(c.items())) for c in pq.read_table(changes_path).to_pylist()}
    changes = [dict(c) for c in changes]
    best = {}
    for c in changes:
        if c["operator_id"] not in current or c["effective_date"] <= START:
            continue
        k = (c["operator_id"], c["effective_date"])
        if k not in best or (c["recorded_at"], c["change_id"]) > (best[k]["recorded_at"],
                                                                  best[k]["change_id"]):
            best[k] = c
    versions = {op: [(START, values)] for op, values in current.items()}
    for (op, day), c in sorted(best.items()):
        values = (c["license_status"], c["licensed_capacity"])
        if values != versions[op][-1][1]:
            versions[op].append((day, values))
    out = set()
    for op, vs in versions.items():
        for i, (start, values) in enumerate(vs):
            end = vs[i + 1][0] - dt.timedelta(days=1) if i + 1 < len(vs) else OPEN
            out.add((op, start, end, values[0], values[1], i + 1 == len(vs)))
    return out


@pytest.mark.parametrize("which", ["sf_medium", "odd"])
def test_history_matches_brute_force_and_keeps_its_laws(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    dim = model_jobs.apply_operator_changes(spark, tables_dir).collect()
    got = {(r["operator_id"], r["valid_from"], r["valid_to"], r["license_status"],
            r["licensed_capacity"], r["is_current"]) for r in dim}
    want = brute_force_history(f"{tables_dir}/operators.parquet",
                               f"{tables_dir}/operator_changes.parquet")
    assert got == want
    keys = [r["operator_key"] for r in dim]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    n_ops = pq.read_table(f"{tables_dir}/operators.parquet").num_rows
    initial = sorted((r["operator_id"], r["operator_key"]) for r in dim if r["valid_from"] == START)
    assert [k for _, k in initial] == list(range(1, n_ops + 1))
    new = sorted((r["operator_id"], r["valid_from"], r["operator_key"]) for r in dim
                 if r["valid_from"] != START)
    assert [k for *_, k in new] == list(range(n_ops + 1, n_ops + 1 + len(new)))
    by_op = {}
    for r in dim:
        by_op.setdefault(r["operator_id"], []).append(r)
    for versions in by_op.values():
        versions.sort(key=lambda r: r["valid_from"])
        assert versions[0]["valid_from"] == START and versions[-1]["valid_to"] == OPEN
        assert sum(r["is_current"] for r in versions) == 1 and versions[-1]["is_current"]
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] + dt.timedelta(days=1) == b["valid_from"]


def test_rerunning_a_batch_changes_nothing(spark, sf_medium):
    t = Tables(spark, sf_medium)
    dim0 = dimensional.build_dim_operator(t.operators).checkpoint()
    once, _ = dimensional.apply_operator_changes(dim0, t.operator_changes)
    once = once.checkpoint()
    twice, _ = dimensional.apply_operator_changes(once, t.operator_changes)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_replayed_batches_never_overlap(spark, sf_medium):
    dim = model_jobs.replay_change_batches(spark, sf_medium)
    assert dim.transform(dimensional.overlapping_versions).count() == 0
    current = dim.where("is_current").groupBy("operator_id").count()
    assert current.where("count <> 1").count() == 0


def _changes(spark, rows):
    return spark.createDataFrame(rows, "change_id string, operator_id string, effective_date date, "
                                       "license_status string, licensed_capacity bigint, "
                                       "recorded_at timestamp")


def test_change_rules_on_hand_made_rows(spark):
    ops = spark.createDataFrame(
        [("OP1", " One ", "Private", "Riversde", "AB-1", "Active", "50", None, None),
         ("OP2", "Two", "Private", "Capital", "AB-2", "Active", None, None, None)],
        "operator_id string, operator_name string, operator_type string, region string, "
        "license_number string, license_status string, licensed_capacity string, "
        "license_start_date string, contact_email string")
    ts = dt.datetime(2025, 1, 1)
    changes = _changes(spark, [
        ("C1", "OP1", dt.date(2024, 6, 15), "Active", 40, ts),          # mid-month change
        ("C1", "OP1", dt.date(2024, 6, 15), "Active", 40, ts),          # repeated row
        ("C2", "OP1", dt.date(2024, 9, 1), "Active", 40, ts),           # equal values: ignored
        ("C3", "OP1", dt.date(2024, 10, 1), "Probation", 40, ts),
        ("C4", "OP1", dt.date(2024, 10, 1), "Active", 45, ts - dt.timedelta(days=1)),  # older
        ("C5", "OP2", dt.date(2024, 3, 1), "Active", None, ts),         # NULL equals NULL
        ("C6", "OP9", dt.date(2024, 3, 1), "Active", 10, ts),           # unknown operator
        ("C7", "OP2", dt.date(2024, 1, 1), "Expired", 10, ts),          # too early
    ])
    dim, rejected = dimensional.apply_operator_changes(dimensional.build_dim_operator(ops), changes)
    got = sorted((r["operator_id"], r["valid_from"], r["valid_to"], r["license_status"],
                  r["licensed_capacity"], r["operator_key"], r["region"], r["operator_name"])
                 for r in dim.collect())
    assert got == [
        ("OP1", START, dt.date(2024, 6, 14), "Active", 50, 1, "RIVERSIDE", "One"),
        ("OP1", dt.date(2024, 6, 15), dt.date(2024, 9, 30), "Active", 40, 3, "RIVERSIDE", "One"),
        ("OP1", dt.date(2024, 10, 1), OPEN, "Probation", 40, 4, "RIVERSIDE", "One"),
        ("OP2", START, OPEN, "Active", None, 2, "CAPITAL", "Two"),
    ]
    assert sorted((r["change_id"], r["reason"]) for r in rejected.collect()) == [
        ("C6", "UNKNOWN_OPERATOR"), ("C7", "TOO_EARLY")]


def test_fact_keeps_every_claim_and_resolves_the_version_of_the_month(spark, sf_medium):
    t = Tables(spark, sf_medium)
    m = model_jobs.build_model(spark, t.subsidy_claims, t.operators, t.facilities,
                               t.operator_changes)
    assert m.fact.count() == t.subsidy_claims.count()
    joined = (m.fact.join(m.dim_date, "date_key").join(m.dim_operator, "operator_key")
              .where(~F.to_date(F.concat("claim_month", F.lit("-01")))
                     .between(F.col("valid_from"), F.col("valid_to"))))
    assert joined.count() == 0
    dup = (t.subsidy_claims.groupBy("facility_id", "claim_month").count()
           .where("count > 1").agg(F.sum("count")).collect()[0][0])
    assert m.fact.where("is_duplicate_grain").count() == dup


def test_rebuilding_keeps_the_keys(spark, sf_medium):
    a = model_jobs.build_dim_facility(spark, sf_medium).collect()
    b = model_jobs.build_dim_facility(spark, sf_medium).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_upsert_keeps_keys_and_appends_new_facilities(spark, sf_medium):
    before = {r["facility_id"]: r for r in model_jobs.build_dim_facility(spark, sf_medium).collect()}
    after = {r["facility_id"]: r for r in model_jobs.upsert_dim_facility(spark, sf_medium).collect()}
    updates = {r["facility_id"]: r
               for r in model_jobs.landed_facility_updates(spark, sf_medium).collect()}
    assert set(before) <= set(after)
    for fid, row in after.items():
        if fid in before:
            assert row["facility_key"] == before[fid]["facility_key"]
        if fid in updates:
            assert row["operator_id"] == updates[fid]["operator_id"]
        elif fid in before:
            assert row == before[fid]
    new_keys = sorted((fid, r["facility_key"]) for fid, r in after.items() if fid not in before)
    top = max(r["facility_key"] for r in before.values())
    assert [k for _, k in new_keys] == list(range(top + 1, top + 1 + len(new_keys)))


def test_capacity_audit_applies_the_threshold_per_capacity_value(spark, sf_medium):
    rows = model_jobs.capacity_audit(spark, sf_medium).collect()
    assert rows and all(r["months_in_breach"] >= 3 for r in rows)
    assert len({(r["operator_id"], r["capacity_in_force"]) for r in rows}) == len(rows)
    assert spark.table("capacity_audit").count() == len(rows)


def test_keys_stay_positions_when_sampling_decides_the_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = (spark.range(0, 200_000, numPartitions=24)
              .select(F.format_string("K%07d", (F.col("id") * 7919) % 200_000).alias("k"),
                      F.sha2(F.col("id").cast("string"), 256).alias("payload")))
        keyed = dimensional.assign_keys(df, ["k"], "key")
        wrong = keyed.where(F.col("key") != F.col("k").substr(2, 7).cast("long") + 1)
        assert keyed.count() == 200_000
        assert wrong.count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def brute_force_replay(operators_path, changes_path):
    """Monthly batches applied one after another with plain Python, keys included."""
    import re
    from decimal import ROUND_HALF_UP, Decimal

    def whole(text):
        if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", text.strip(" ")):
            return None
        return int(Decimal(text.strip(" ")).quantize(Decimal("1"), rounding=ROUND_HALF_UP))

    ops = sorted(pq.read_table(operators_path).to_pylist(), key=lambda r: r["operator_id"])
    versions = {r["operator_id"]: [[i + 1, START, OPEN, r["license_status"],
                                    whole(r["licensed_capacity"])]] for i, r in enumerate(ops)}
    next_key = len(ops) + 1
    rows = [dict(c) for c in {tuple(sorted(c.items()))
                              for c in pq.read_table(changes_path).to_pylist()}]
    for month in sorted({c["recorded_at"].strftime("%Y-%m") for c in rows}):
        best = {}
        for c in rows:
            if c["recorded_at"].strftime("%Y-%m") != month or c["operator_id"] not in versions:
                continue
            current = versions[c["operator_id"]][-1]
            if c["effective_date"] <= START or c["effective_date"] <= current[1]:
                continue
            k = (c["operator_id"], c["effective_date"])
            if k not in best or (c["recorded_at"], c["change_id"]) > (best[k]["recorded_at"],
                                                                      best[k]["change_id"]):
                best[k] = c
        added = []
        for (op, day), c in sorted(best.items()):
            values = (c["license_status"], c["licensed_capacity"])
            in_force = (versions[op][-1][3], versions[op][-1][4])
            if values == in_force:
                continue
            versions[op][-1][2] = day - dt.timedelta(days=1)
            versions[op].append([None, day, OPEN, values[0], values[1]])
            added.append((op, day))
        for op, day in sorted(added):
            for v in versions[op]:
                if v[1] == day and v[0] is None:
                    v[0] = next_key
                    next_key += 1
    return {(v[0], op, v[1], v[2], v[3], v[4], v[2] == OPEN)
            for op, vs in versions.items() for v in vs}


@pytest.mark.parametrize("which", ["sf_medium", "odd"])
def test_replay_matches_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {(r["operator_key"], r["operator_id"], r["valid_from"], r["valid_to"],
            r["license_status"], r["licensed_capacity"], r["is_current"])
           for r in model_jobs.replay_change_batches(spark, tables_dir).collect()}
    assert got == brute_force_replay(f"{tables_dir}/operators.parquet",
                                     f"{tables_dir}/operator_changes.parquet")


def test_fact_joins_the_claims_once(spark, sf_medium):
    """Keys and duplicate flag come from one join back to the claims, whoever holds most of them."""
    t = Tables(spark, sf_medium)
    m = model_jobs.build_model(spark, t.subsidy_claims, t.operators, t.facilities, t.operator_changes, store_fact=False)
    facilities = {r["facility_id"]: r for r in m.dim_facility.collect()}
    versions = {}
    for r in m.dim_operator.collect():
        versions.setdefault(r["operator_id"], []).append(r)
    claims = t.subsidy_claims.select("claim_id", "facility_id", "claim_month").collect()
    grain = Counter((r["facility_id"], r["claim_month"]) for r in claims)
    want = Counter()
    for r in claims:
        site, month = facilities.get(r["facility_id"]), r["claim_month"]
        day = dt.date(int(month[:4]), int(month[5:]), 1) if month else None
        key = next((v["operator_key"] for v in versions.get(site and site["operator_id"], [])
                    if day and v["valid_from"] <= day <= v["valid_to"]), None)
        want[(r["claim_id"], key, site and site["facility_key"], day and day.year * 100 + day.month,
              grain[r["facility_id"], month] > 1)] += 1
    got = m.fact.select("claim_id", "operator_key", "facility_key", "date_key", "is_duplicate_grain")
    assert Counter(map(tuple, got.collect())) == want


def test_later_runs_keep_facility_and_operator_keys(spark, sf_small, scratch):
    """A new facility and a new operator whose ids sort in the middle take keys after the others."""
    t, store = Tables(spark, sf_small), TableStore(spark, scratch)
    build = lambda operators, facilities: model_jobs.build_model(
        spark, t.subsidy_claims, operators, facilities, t.operator_changes, store)
    middle = t.operators.orderBy("operator_id").collect()[5]["operator_id"], t.facilities.orderBy("facility_id").collect()[5]["facility_id"]
    first = build(t.operators.where(F.col("operator_id") != middle[0]), t.facilities.where(F.col("facility_id") != middle[1]))
    sites = {r["facility_id"]: r["facility_key"] for r in first.dim_facility.collect()}
    versions = {(r["operator_id"], r["valid_from"]): r["operator_key"] for r in first.dim_operator.collect()}
    second = build(t.operators, t.facilities)
    new_sites = {r["facility_id"]: r["facility_key"] for r in second.dim_facility.collect()}
    new_versions = {(r["operator_id"], r["valid_from"]): r["operator_key"] for r in second.dim_operator.collect()}
    assert new_sites == sites | {middle[1]: max(sites.values()) + 1}
    assert {k: v for k, v in new_versions.items() if k[0] != middle[0]} == versions
    assert min(v for k, v in new_versions.items() if k[0] == middle[0]) == max(versions.values()) + 1
    assert len(set(new_versions.values())) == len(new_versions)


def test_a_filter_on_the_month_skips_the_other_folders(spark, sf_small):
    fact = model_jobs.build_claims_fact(spark, sf_small).where("date_key = 202503")
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert fact.count() > 0 and "PartitionFilters: [isnotnull(date_key" in plan
