"""Column builders: donor decision table, source ranks, recency."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from timeweave.functions.columns import donor_modality, last_touched, max_open_ended, source_rank

DONOR_CASES = [
    ("Live", "0", "1", 77),
    ("Live", "3", "2", 21),
    ("Live", "8", None, 21),
    ("Live", "2", "1", 74),
    ("Live", "2", "2", 75),
    ("Live", "2", "9", None),
    ("Live", "9", "1", 23),
    ("Live", "19", "2", 24),
    ("DCD", "0", "1", 20),
    ("DBD", None, None, 20),
    ("LIVE", "0", "1", None),
    ("Unknown", "88", "1", 99),
    (None, "99", None, 99),
    ("Live", "1", "1", None),
    (None, None, None, None),
]


@pytest.mark.parametrize("kind,relationship,sex,expected", DONOR_CASES)
def test_donor_decision_table(spark, kind, relationship, sex, expected):
    df = spark.createDataFrame([(kind, relationship, sex)], "t string, r string, s string")
    assert df.select(donor_modality("t", "r", "s").alias("m")).first()["m"] == expected


def test_source_rank_is_exact(spark):
    labels = ["WAITLIST", "BATCH", "FEED", "TARGET", "NATIONAL", "target", " TARGET", None, "LEGACY"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = [r["rank"] for r in df.select(source_rank("label").alias("rank")).collect()]
    assert got == [0, 1, 2, 3, 4, None, None, None, None]


def test_last_touched_skips_one_null(spark):
    a, b = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    df = spark.createDataFrame([(a, b), (a, None), (None, None)], "c timestamp_ntz, m timestamp_ntz")
    assert [r["t"] for r in df.select(last_touched("c", "m").alias("t")).collect()] == [b, a, None]


def test_max_open_ended(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 1, 1)), (1, None), (2, dt.date(2020, 1, 2))], "k int, d date")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(max_open_ended("d").alias("m")).collect()}
    assert got == {1: None, 2: dt.date(2020, 1, 2)}
