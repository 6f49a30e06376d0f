"""Approximate summaries against exact answers computed from the same tables.

Distinct counts must be within 5% of the exact count, relative. Quantiles must be
lengths whose rank among the group's lengths is within 1% of the group's size of the
exact rank.
"""

from __future__ import annotations

import bisect
import math
import os

import pytest
from pyspark.sql import functions as F

from timeweave import jobs

SCALES = ["odd", "sf0.01", "sf0.1"]


@pytest.mark.parametrize("scale", SCALES)
def test_patients_per_unit_within_error(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    got = {(r["unit_code"], r["year"]): r["patients"] for r in jobs.approx_patients_per_unit(spark, base).collect()}
    feed = spark.read.parquet(os.path.join(base, "feed_treatments.parquet")).where(F.col("fromtime").isNotNull())
    exact = {
        (r["u"], r["y"]): r["n"]
        for r in feed.groupBy(F.col("healthcarefacilitycode").alias("u"), F.year("fromtime").alias("y"))
        .agg(F.countDistinct("pid").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("scale", SCALES)
def test_episode_length_quantiles_within_rank_error(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    got = {r["modality"]: r for r in jobs.approx_episode_length_quantiles(spark, base).collect()}
    episodes = spark.read.parquet(os.path.join(base, "target_episodes.parquet"))
    closed = episodes.where(F.col("from_date").isNotNull() & F.col("to_date").isNotNull())
    lengths: dict = {}
    for r in closed.select("modality", F.datediff("to_date", "from_date").alias("n")).collect():
        lengths.setdefault(r["modality"], []).append(r["n"])
    assert set(got) == set(lengths)
    for modality, values in lengths.items():
        values.sort()
        n = len(values)
        row = got[modality]
        assert row["episodes"] == n
        for q, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            low = bisect.bisect_left(values, value)
            high = bisect.bisect_right(values, value)
            target = q * n
            # the value occupies ranks low..high; some rank there must be near the target
            distance = 0 if low <= target <= high else min(abs(low - target), abs(high - target))
            assert distance <= math.ceil(0.01 * n), (modality, q)
