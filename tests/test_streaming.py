"""Streaming jobs end equal to the batch jobs, whatever the batching, and resume from
their checkpoint after a stop."""

from __future__ import annotations

import glob
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from timeweave.plans.episodes import EpisodeJob
from timeweave.plans.transplants import TransplantJob
from timeweave.sinks.keyed import KeyedTable
from timeweave.sources.tables import Tables
from timeweave.streaming.incremental import refresh_keys
from timeweave.streaming.jobs import (
    dedup_transplant_stream,
    merge_feed_stream,
    read_stream,
    streaming_transplant_dedup,
    validate_feed_stream,
)


def _split(df, folder, name, parts, seed):
    """Write ``df`` as ``parts`` files in a shuffled order, oldest rows not first."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for i in range(parts):
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
        for f in os.listdir(f"{folder}/part{i}"):
            if f.endswith(".parquet"):
                os.rename(f"{folder}/part{i}/{f}", f"{folder}/{name}-{i:03d}.parquet")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feed_merge_stream_equals_batch_and_resumes(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    tables = Tables(spark, base)
    folder = tempfile.mkdtemp(prefix="stream-in-", dir="/tmp")
    _split(tables.feed_treatments, folder, "feed_treatments", 4, 11)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    # the first call sees two of the files, as if the stream stopped there
    partial = tempfile.mkdtemp(prefix="stream-part-", dir="/tmp")
    for i in range(2):
        os.link(f"{folder}/feed_treatments-{i:03d}.parquet", f"{partial}/feed_treatments-{i:03d}.parquet")
    merge_feed_stream(spark, tables, read_stream(spark, partial, "feed_treatments", 1), root)
    for i in range(2, 4):
        os.link(f"{folder}/feed_treatments-{i:03d}.parquet", f"{partial}/feed_treatments-{i:03d}.parquet")
    resumed = merge_feed_stream(spark, tables, read_stream(spark, partial, "feed_treatments", 1), root)
    assert _same(resumed, EpisodeJob(tables).feed_merged)


def test_a_batch_leaves_other_parts_alone_and_a_replay_changes_nothing(spark, tmp_path):
    schema = "patient string, day int"
    rows, latest = (KeyedTable(spark, str(tmp_path / name), schema, ["patient"], parts=16) for name in ("rows", "latest"))

    def apply(batch_id, *values):
        batch = spark.createDataFrame(values, schema)
        refresh_keys(batch, batch_id, rows, latest, lambda touched: touched.groupBy("patient").agg(F.max("day").alias("day")))
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{tmp_path}/*/rows/**/*.parquet", recursive=True)}

    apply(0, *[(str(i), i) for i in range(50)], (None, 1))
    first = latest.read().collect()
    files = apply(1, ("7", 90), (None, 3), ("8", 0))
    assert apply(1, ("7", 90), (None, 3), ("8", 0)) == files
    assert {f: t for f, t in files.items() if f in apply(2, ("7", 91))} == files
    want = {(r.patient, r.day) for r in first} - {("7", 7), (None, 1)} | {("7", 91), (None, 3)}
    assert {tuple(r) for r in latest.read().collect()} == want and latest.read().count() == 51
    newest = [f for f in glob.glob(f"{tmp_path}/latest/rows/**/*.parquet", recursive=True) if f not in files]
    assert len({f.split("_part=")[1].split("/")[0] for f in newest}) == 1


def test_registered_stream_resumes(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "odd")
    first = streaming_transplant_dedup(spark, base, str(tmp_path)).collect()
    again = streaming_transplant_dedup(spark, base, str(tmp_path))
    assert sorted(map(str, again.collect())) == sorted(map(str, first)) != []
    assert len(glob.glob(f"{tmp_path}/checkpoint/commits/[0-9]*")) == 1


def test_transplant_dedup_stream_equals_batch(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    tables = Tables(spark, base)
    folder = tempfile.mkdtemp(prefix="stream-in-", dir="/tmp")
    _split(tables.national_transplants, folder, "national_transplants", 3, 5)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    result = dedup_transplant_stream(spark, tables, read_stream(spark, folder, "national_transplants", 1), root)
    assert _same(result, TransplantJob(tables).national_merged)


def test_validation_counts_match_a_batch_count(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    feed = Tables(spark, base).feed_treatments
    folder = tempfile.mkdtemp(prefix="stream-in-", dir="/tmp")
    _split(feed, folder, "feed_treatments", 3, 2)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    got = {r["rule"]: (r["violations"], r["rows_seen"]) for r in validate_feed_stream(spark, read_stream(spark, folder, "feed_treatments", 1), root).collect()}
    total = feed.count()
    expected = {
        "start_null": feed.where("fromtime IS NULL").count(),
        "end_before_start": feed.where("to_date(totime) < to_date(fromtime)").count(),
        "modality_null": feed.where("admitreasoncode IS NULL").count(),
        "unit_null": feed.where("healthcarefacilitycode IS NULL").count(),
    }
    assert got == {rule: (n, total) for rule, n in expected.items()}
    quarantined = spark.read.parquet(f"{root}/quarantine/*").count()
    assert quarantined == sum(expected.values())


def test_stream_reads_files_and_folders(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    rows = spark.read.parquet(f"{source}/feed_treatments.parquet")
    rows.repartition(3).write.parquet(str(tmp_path / "feed_treatments.parquet"))
    for folder in (source, str(tmp_path)):
        name = f"seen_{uuid.uuid4().hex}"
        query = read_stream(spark, folder, "feed_treatments").writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(name).count() == rows.count()
    with pytest.raises(FileNotFoundError):
        read_stream(spark, str(tmp_path), "national_transplants")
