"""Bringing the stored timeline up to date: equal to computing both timelines anew, and
without touching other patients' files."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from timeweave.plans.episodes import EpisodeJob
from timeweave.plans.updates import bring_up_to_date, timeline_difference
from timeweave.schemas import EPISODE_SCHEMA
from timeweave.sinks.keyed import KeyedTable
from timeweave.sources.tables import Tables


def counted(df):
    return collections.Counter(tuple(r) for r in df.collect())


def before(tables, since):
    feed = tables.feed_treatments
    return tables.with_table("feed_treatments", feed.where(F.col("creation_date").isNull() | (F.col("creation_date") < F.lit(since))))


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_changes_lead_from_one_timeline_to_the_next(spark, data_dir, tmp_path, name):
    tables, days = Tables(spark, os.path.join(data_dir, name)), [dt.datetime(2024, 1, 1), dt.datetime(2025, 6, 1)]
    stages = [before(tables, day) for day in days] + [tables]
    timelines = [counted(EpisodeJob(stage).survivors) for stage in stages]
    for i, day in enumerate(days):
        changes = bring_up_to_date(spark, stages[i + 1], str(tmp_path), day)
        removed, added = (counted(changes.where(F.col("change") == kind).drop("change")) for kind in ("removed", "added"))
        assert removed == timelines[i] - timelines[i + 1] and added == timelines[i + 1] - timelines[i]
        assert added and timelines[i] - removed + added == timelines[i + 1]
        stored = KeyedTable(spark, f"{tmp_path}/timeline", EPISODE_SCHEMA, ["patient_id"])
        assert counted(stored.read()) == timelines[i + 1]
    # the second run started from the timeline that the first one had stored
    assert len(glob.glob(f"{tmp_path}/timeline/index/version-*")) == 3
    again = bring_up_to_date(spark, tables, str(tmp_path), days[1])
    assert counted(again) == counted(changes)


def test_surplus_occurrences_count(spark):
    def rows(*ids):
        return spark.createDataFrame([(i, None, None, None, None, None, None, None, None) for i in ids], EPISODE_SCHEMA)

    found = timeline_difference(rows("a", "a", "b", None), rows("a", "c", "c", None, None))
    assert sorted((r.change, str(r.id)) for r in found.collect()) == [("added", "None"), ("added", "c"), ("added", "c"), ("removed", "a"), ("removed", "b")]


def test_only_changed_parts_are_written(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "keyed"), "k string, v int", ["k"], parts=8)

    def rows(*values):
        return spark.createDataFrame(values, "k string, v int")

    first = table.write(rows(*[(str(i), i) for i in range(40)], (None, -1)), "a")
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{tmp_path}/keyed/rows/**/*.parquet", recursive=True)}
    parts = table.parts_of(rows(("3", 0)))
    assert len(parts) == 1
    table.write(table.read(parts=parts).where("k != '3'").unionByName(rows(("3", 300))), "b", parts)
    new = set(glob.glob(f"{tmp_path}/keyed/rows/**/*.parquet", recursive=True)) - set(files)
    assert {f.split("_part=")[1].split("/")[0] for f in new} == {str(parts[0])}
    assert all(os.stat(f).st_mtime_ns == changed for f, changed in files.items())
    want = {(str(i), 300 if i == 3 else i) for i in range(40)} | {(None, -1)}
    assert {tuple(r) for r in table.read().collect()} == want
    assert table.read(first).where("v = 3").count() == 1
    table.write(rows(("3", 300)), "b", parts)
    assert {tuple(r) for r in table.read().collect()} == want
    table.write(rows(), "c", range(8))
    assert table.read().count() == 0
