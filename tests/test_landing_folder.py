"""Reading a real landing folder: listing, numbered lines, gzip files, and a full load."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from claimscope.operators import loading
from claimscope.plans.loading import load_files
from claimscope.sources import RAW_COLUMNS, TableStore
from claimscope.sources.landing import list_landing_folder, read_landing_lines, with_targets


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_folder_listing_lines_and_load(spark, scratch):
    folder = local(f"{scratch}/landing")
    os.makedirs(f"{folder}/2026-02")
    header = ",".join(RAW_COLUMNS["subsidy_claims"])
    # Made-up claim files: plain, gzip, header only, and a copy under a new name.
    plain = [header, "C1,F1,2026-01,3,10.00,2026-02-01,Approved", "", "C2,F1,2026-01"]
    body = ("\n".join(plain) + "\n").encode()
    with open(f"{folder}/2026-02/claims_1.csv", "wb") as f:
        f.write(body)
    with open(f"{folder}/2026-02/claims_1_copy.csv", "wb") as f:
        f.write(body)
    packed = gzip.compress((header + '\nC3,F2,2026-01,4,"1,000.00",2026-02-03,Pending\n').encode())
    with open(f"{folder}/2026-02/claims_2.csv.gz", "wb") as f:
        f.write(packed)
    with open(f"{folder}/2026-02/claims_empty.csv", "w") as f:
        f.write(header + "\n")

    listing = {r["file_path"]: r for r in list_landing_folder(spark, folder).collect()}
    assert set(listing) == {"2026-02/claims_1.csv", "2026-02/claims_1_copy.csv",
                            "2026-02/claims_2.csv.gz", "2026-02/claims_empty.csv"}
    assert listing["2026-02/claims_2.csv.gz"]["byte_size"] == len(packed)
    assert isinstance(listing["2026-02/claims_1.csv"]["modified_at"], dt.datetime)

    lines = read_landing_lines(spark, folder)
    got = sorted((r["file_path"], r["line_number"], r["line_text"]) for r in lines.collect())
    assert ("2026-02/claims_1.csv", 3, "") in got
    assert ("2026-02/claims_2.csv.gz", 2, 'C3,F2,2026-01,4,"1,000.00",2026-02-03,Pending') in got
    assert len([g for g in got if g[0] == "2026-02/claims_1.csv"]) == 4

    files = with_targets(list_landing_folder(spark, folder), {"claims_": "subsidy_claims"})
    store = TableStore(spark, f"{scratch}/store")
    valid = load_files(store, files, lines, dt.datetime(2026, 2, 10))
    assert sorted(r["fields"][0] for r in valid.collect()) == ["C1", "C1", "C3"]
    stats = {r["file_path"]: r for r in loading.file_stats(files, loading.parse_lines(files, lines))
             .collect()}
    assert stats["2026-02/claims_empty.csv"]["row_parsed"] == 0
    assert store.read("quarantine").count() == 2


def test_lines_are_numbered_across_splits(spark, scratch):
    """Made-up files that Spark reads in many splits, with both kinds of line ends."""
    folder = local(f"{scratch}/split")
    os.makedirs(folder)
    lines = {name: [f"{name}{i}" + "é" * (i % 7) if i % 5 else "" for i in range(n)]
             for name, n in (("a", 3000), ("b", 1), ("c", 700))}
    for name, texts in lines.items():
        end = "\r\n" if name == "c" else "\n"
        with open(f"{folder}/{name}.csv", "w", newline="") as f:
            f.write(end.join(texts) + (end if name != "a" else ""))
    with gzip.open(f"{folder}/d.csv.gz", "wt") as f:
        f.write("\n".join(lines["c"]) + "\n")
    settings = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "10"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        read = read_landing_lines(spark, folder)
        assert read.rdd.getNumPartitions() > 10
        got = sorted(map(tuple, read.collect()))
    finally:
        for key in settings:
            spark.conf.unset(key)
    lines["a"] = lines["a"] if lines["a"][-1] else lines["a"][:-1]
    files = {"a.csv": lines["a"], "b.csv": lines["b"], "c.csv": lines["c"], "d.csv.gz": lines["c"]}
    assert got == sorted((name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts))
