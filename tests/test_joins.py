"""The join to the version in force."""

from __future__ import annotations

import datetime as dt

from claimscope.operators.joins import point_in_time_join


def test_point_in_time_join_takes_the_version_in_force(spark):
    day = lambda n: dt.date(2024, 1, n)
    versions = spark.createDataFrame([("A", day(1), day(9), "old"), ("A", day(10), day(31), "new"), ("B", day(5), day(31), "b")],
                                     "k string, valid_from date, valid_to date, v string")
    rows = spark.createDataFrame([(1, "A", day(9)), (2, "A", day(10)), (3, "B", day(4)), (4, "C", day(9)),
                                  (5, None, day(9)), (6, "A", None)], "id int, k string, at date")
    got = {r["id"]: r["v"] for r in point_in_time_join(rows, versions, "k", "at").collect()}
    assert got == {1: "old", 2: "new", 3: None, 4: None, 5: None, 6: None}
    inner = point_in_time_join(rows, versions, "k", "at", how="inner")
    assert sorted(r["id"] for r in inner.collect()) == [1, 2] and inner.columns == [
        "id", "k", "at", "valid_from", "valid_to", "v"]
