"""The model's reports against plain-Python computations over the raw rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from claimscope.plans import model_jobs, raw_layer
from claimscope.sources import RAW_COLUMNS
from test_dimensional import brute_force_history

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?")
FIXES = {"RIVERSDE": "RIVERSIDE", "LAKESHOR": "LAKESHORE", "PRARIE": "PRAIRIE",
         "HIGLAND": "HIGHLAND", "CAPTIAL": "CAPITAL"}


def whole(text):
    if text is None or not NUMBER.fullmatch(text.strip(" ")):
        return None
    return int(Decimal(text.strip(" ")).quantize(Decimal("1"), rounding=ROUND_HALF_UP))


def money(text):
    if text is None:
        return None
    t = text.replace("$", "").replace(",", "").strip(" ")
    if not NUMBER.fullmatch(t):
        return None
    return Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def month_start(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", text):
        return None
    return dt.date(int(text[:4]), int(text[5:]), 1)


def cents(value: Fraction) -> Decimal:
    """An exact fraction rounded half up to cents."""
    hundredths = value * 100
    whole_part, rest = divmod(hundredths.numerator, hundredths.denominator)
    if 2 * rest >= hundredths.denominator:
        whole_part += 1
    return Decimal(whole_part) / 100


def resolved_claims(tables_dir):
    """Each claim with the operator version in force on the first day of its month."""
    ops = {r["operator_id"]: r for r in pq.read_table(f"{tables_dir}/operators.parquet").to_pylist()}
    sites = {r["facility_id"]: r for r in pq.read_table(f"{tables_dir}/facilities.parquet").to_pylist()}
    versions = {}
    for op, start, end, status, cap, current in brute_force_history(
            f"{tables_dir}/operators.parquet", f"{tables_dir}/operator_changes.parquet"):
        versions.setdefault(op, []).append((start, end, cap, status))
    out = []
    for c in pq.read_table(f"{tables_dir}/subsidy_claims.parquet").to_pylist():
        site = sites.get(c["facility_id"])
        start = month_start(c["claim_month"])
        if site is None or start is None or site["operator_id"] not in versions:
            continue
        op = ops[site["operator_id"]]
        version = [v for v in versions[op["operator_id"]] if v[0] <= start <= v[1]]
        if not version:
            continue
        region = (op["region"].strip(" ").upper() if op["region"] is not None else None)
        out.append({"operator_id": op["operator_id"],
                    "operator_name": op["operator_name"].strip(" ") if op["operator_name"] else None,
                    "region": FIXES.get(region, region), "capacity": version[0][2],
                    "version": (op["operator_id"], version[0][0]),
                    "facility_id": c["facility_id"], "claim_month": c["claim_month"],
                    "children": whole(c["claimed_children"]), "amount": money(c["claim_amount"]),
                    "status": c["claim_status"], "type": op["operator_type"],
                    "licence": version[0][3]})
    return out


@pytest.fixture(scope="module", params=["sf_medium", "odd"])
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, resolved_claims(tables_dir)


def test_capacity_audit_matches_brute_force(spark, case):
    tables_dir, claims = case
    monthly = {}
    for c in claims:
        if c["capacity"] is None:
            continue
        key = (c["operator_id"], c["operator_name"], c["region"], c["claim_month"], c["capacity"])
        children, amount = monthly.get(key, (None, None))
        if c["children"] is not None:
            children = (children or 0) + c["children"]
        if c["amount"] is not None:
            amount = (amount or Decimal(0)) + c["amount"]
        monthly[key] = (children, amount)
    groups = {}
    for (op, name, region, _, cap), (children, amount) in monthly.items():
        if children is None or children <= cap:
            continue
        g = groups.setdefault((op, name, region, cap), [0, 0, 0, None])
        g[0] += 1
        g[1] = max(g[1], children)
        g[2] += children - cap
        if amount is not None:
            share = Fraction(amount) * (children - cap) / children
            g[3] = share if g[3] is None else g[3] + share
    want = sorted((op, name, region, cap, n, peak, excess, cents(v) if v is not None else None)
                  for (op, name, region, cap), (n, peak, excess, v) in groups.items() if n >= 3)
    got = sorted(tuple(r) for r in model_jobs.capacity_audit(spark, tables_dir).collect())
    assert got == want


def test_funding_by_region_matches_brute_force(spark, case):
    tables_dir, claims = case
    regions = {}
    for c in claims:
        if c["status"] != "Approved":
            continue
        r = regions.setdefault(c["region"], [set(), set(), None, None])
        r[0].add(c["operator_id"])
        r[1].add(c["facility_id"])
        if c["children"] is not None:
            r[2] = (r[2] or 0) + c["children"]
        if c["amount"] is not None:
            r[3] = (r[3] or Decimal(0)) + c["amount"]
    want = []
    for region, (ops, sites, children, amount) in regions.items():
        per_child = (cents(Fraction(amount) / children)
                     if amount is not None and children else None)
        total = amount.quantize(Decimal("0.01")) if amount is not None else None
        want.append((region, len(ops), len(sites), children, total, per_child))
    got = [tuple(r) for r in model_jobs.funding_by_region(spark, tables_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert [r[4] for r in got] == sorted([r[4] for r in got], reverse=True)


def test_limit_in_force_matches_brute_force(spark, case):
    tables_dir, claims = case
    per_month = {}
    for c in claims:
        key = (c["claim_month"], c["operator_id"])
        cap, children = per_month.get(key, (c["capacity"], None))
        if c["children"] is not None:
            children = (children or 0) + c["children"]
        per_month[key] = (cap, children)
    want = sorted((m, op, cap, children) for (m, op), (cap, children) in per_month.items())
    got = model_jobs.limit_in_force(spark, tables_dir).collect()
    assert sorted(tuple(r) for r in got) == want
    assert [(r["operator_id"], r["claim_month"]) for r in got] == sorted(
        (r["operator_id"], r["claim_month"]) for r in got)


def test_expired_licence_claims_match_brute_force(spark, case):
    tables_dir, claims = case
    groups = {}
    for c in claims:
        if (c["licence"] or "").strip(" ").upper() == "EXPIRED":
            g = groups.setdefault((c["operator_id"], c["claim_month"]), [0, 0, Decimal(0), Decimal(0)])
            g[0] += 1
            g[1] += c["children"] or 0
            g[2] += c["amount"] or 0
            g[3] += (c["amount"] or 0) if c["status"] == "Approved" else 0
    want = sorted(((*k, *g) for k, g in groups.items()), key=lambda r: (-r[5], r[0], r[1]))
    assert want and [tuple(r) for r in model_jobs.expired_licence_claims(spark, tables_dir).collect()] == want


def test_breach_dashboard_matches_brute_force(spark, case):
    tables_dir, claims = case
    months = {}
    for c in claims:
        m = months.setdefault((c["claim_month"], c["operator_id"]), [c["region"], c["type"], c["capacity"], None, Decimal(0)])
        if c["children"] is not None:
            m[3] = (m[3] or 0) + c["children"]
        m[4] += c["amount"] or 0
    want = {}
    for (month, _), (region, kind, capacity, children, amount) in months.items():
        assessed = capacity is not None and children is not None
        excess = max(children - capacity, 0) if assessed else 0
        value = Fraction(amount) * excess / children if excess and children else 0
        for level, r, k in (("all", None, None), ("region", region, None), ("operator_type", None, kind),
                            ("region_and_type", region, kind)):
            g = want.setdefault((month, level, r, k), [0, 0, 0, 0, 0, Fraction(0)])
            for i, x in enumerate((1, assessed, excess > 0, children or 0, excess, value)):
                g[i] += x
    got = {tuple(r)[:4]: list(r)[4:] for r in model_jobs.breach_dashboard(spark, tables_dir).collect()}
    assert got == {k: [*g[:5], cents(g[5])] for k, g in want.items()}


def test_enrollment_fact_matches_brute_force(spark, case):
    tables_dir, _ = case
    sites = {r["facility_id"]: r["operator_id"] for r in pq.read_table(f"{tables_dir}/facilities.parquet").to_pylist()}
    site_keys = {r["facility_id"]: r["facility_key"] for r in model_jobs.build_dim_facility(spark, tables_dir).collect()}
    versions = model_jobs.apply_operator_changes(spark, tables_dir).collect()
    owned = {}
    for v in versions:
        owned.setdefault(v["operator_id"], []).append(v)
    rows = pq.read_table(f"{tables_dir}/enrollment.parquet").to_pylist()
    grain = Counter((r["facility_id"], r["enrollment_month"], r["age_band"]) for r in rows)
    bands = ["infant", "toddler", "preschool", "kindergarten", "school-age"]
    want = []
    for r in rows:
        start, band = month_start(r["enrollment_month"]), (r["age_band"] or "").strip(" ").lower()
        version = [v["operator_key"] for v in owned.get(sites.get(r["facility_id"]), [])
                   if start and v["valid_from"] <= start <= v["valid_to"]]
        want.append((r["enrollment_id"], version[0] if version else None, site_keys.get(r["facility_id"]),
                     start.year * 100 + start.month if start else None,
                     bands.index(band) + 1 if band in bands else None, whole(r["enrolled_count"]),
                     whole(r["subsidized_count"]), grain[r["facility_id"], r["enrollment_month"], r["age_band"]] > 1))
    got = [tuple(r) for r in model_jobs.build_enrollment_fact(spark, tables_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_raw_layer_is_set_up_anew_each_time(spark, case):
    tables_dir, _ = case
    first = raw_layer.create_raw_layer(spark, tables_dir).collect()
    assert first == raw_layer.create_raw_layer(spark, tables_dir).collect()
    sizes = {f"raw_{n}": pq.read_metadata(f"{tables_dir}/{n}.parquet").num_rows for n in RAW_COLUMNS}
    assert {r["table_name"]: r["row_count"] for r in first} == sizes | {raw_layer.NEXT_CLAIMS: 0}
    assert all(r["defaulted_rows"] == r["row_count"] for r in first)


@pytest.mark.parametrize("which", ["sf_medium", "odd"])
def test_amount_quantiles_within_their_rank_error(spark, request, which):
    from claimscope.plans import profiling_jobs

    tables_dir = request.getfixturevalue(which)
    amounts = {}
    for c in pq.read_table(f"{tables_dir}/subsidy_claims.parquet").to_pylist():
        t = c["claim_amount"]
        if c["claim_month"] is None or t is None:
            continue
        t = t.replace("$", "").replace(",", "").strip(" ")
        if NUMBER.fullmatch(t):
            amounts.setdefault(c["claim_month"], []).append(Decimal(t))
    rows = profiling_jobs.approx_claim_amount_quantiles(spark, tables_dir).collect()
    assert {r["claim_month"] for r in rows} == set(amounts)
    for r in rows:
        values = sorted(amounts[r["claim_month"]])
        assert r["n"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            match = [a for a in values if float(a) == v]
            assert match, (r["claim_month"], q, v)
            share = sum(1 for a in values if a <= match[0]) / len(values)
            assert q - 0.01 <= share <= q + 0.01 or share >= q >= (share - 1 / len(values))
