"""Undoing a run, on a small log worked out by hand (made up for the test), and the default
of a code lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from timeweave.operators.harmonize import recode

RUNS = [dt.datetime(2026, month, 1) for month in (1, 2, 3)]


def test_codes_without_an_entry_take_the_default(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("x", 3), (None, 4)], "code string, n int")
    lookup = spark.createDataFrame([("a", "A"), ("b", None)], "code string, value string")
    found = recode(rows, "code", lookup, "code", "value", "out", "default", F.concat(F.lit("unit "), "n"))
    assert {r.n: r.out for r in found.collect()} == {1: "A", 2: None, 3: "unit 3", 4: "unit 4"}
