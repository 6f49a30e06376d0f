"""Versioned upserts, restarts after a stopped write, quarantine and snapshots."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from timeweave import jobs
from timeweave.operators.quality import split_rejects
from timeweave.plans.episodes import EpisodeJob
from timeweave.plans.transplants import TransplantJob
from timeweave.sinks.versioned import BatchStore, commit_version, content_fingerprint, read_latest
from timeweave.sources.tables import Tables


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_fingerprint_tells_which_column_is_null(spark):
    one, other = (spark.createDataFrame([row], "a int, b int") for row in ((1, None), (None, 1)))
    assert content_fingerprint(one) != content_fingerprint(other)


def test_unparsable_codes_are_quarantined(spark):
    df = spark.createDataFrame([("1", "x"), (None, "y"), ("RX1", "z")], "code string, other string")
    bad = F.col("code").isNotNull() & F.col("code").try_cast("bigint").isNull()
    kept, rejects = split_rejects(df, [("unparsable_code", bad)], "t")
    assert sorted(r["other"] for r in kept.collect()) == ["x", "y"]
    row = rejects.first()
    assert (row["reason"], row["record"]["code"], row["record"]["other"]) == ("unparsable_code", "RX1", "z")


def test_batch_store_reads_each_batch_once(spark):
    root = _fresh("store-")
    store = BatchStore(spark, root, "x int")
    store.write(spark.createDataFrame([(1,)], "x int"), 0)
    store.write(spark.createDataFrame([(1,)], "x int"), 0)
    # a stopped attempt of batch 1 leaves files without a commit marker
    spark.createDataFrame([(9,)], "x int").write.parquet(f"{root}/batch-000000000001")
    os.remove(f"{root}/batch-000000000001/_SUCCESS")
    store.write(spark.createDataFrame([(2,)], "x int"), 1)
    assert sorted(r["x"] for r in store.read().collect()) == [1, 2]


def test_readers_see_a_table_written_again_after_another(spark):
    a, b = (spark.createDataFrame([(v,)], "x int") for v in (1, 2))
    root = _fresh("table-")
    paths = [commit_version(spark, root, df, content_fingerprint(df)).path for df in (a, b, b, a)]
    assert read_latest(spark, root).first()["x"] == 1 and len(set(paths)) == 3


@pytest.mark.parametrize(("job", "table"), [("reconcile_episodes", "target_episodes"), ("reconcile_transplants", "target_transplants")])
def test_a_single_job_keeps_rejects_and_metrics_when_it_commits(spark, data_dir, job, table):
    base = os.path.join(data_dir, "odd")
    run = getattr(jobs, job)
    changes = run(spark, base, commit=True)
    assert changes.exceptAll(run(spark, base)).count() == run(spark, base).exceptAll(changes).count() == 0
    root = jobs.dataset_root(spark, base)
    latest = max(glob.glob(f"{root.removeprefix('file:')}/runs/run-*"), key=os.path.getmtime)
    metrics = {(r["stage"], r["label"]): r["rows"] for r in spark.read.parquet(f"{latest}/_metrics").collect()}
    kept = spark.read.parquet(f"{latest}/*/rejected/*")
    assert metrics["changes", "all"] == changes.count() > 0
    assert metrics["issues", "quarantine_not_empty"] == kept.where("reason is not null and record is not null").count() > 0
    assert read_latest(spark, f"{root}/tables/{table}").count() > spark.read.parquet(f"{base}/{table}.parquet").count()


@pytest.mark.parametrize("name", ["target_episodes", "national_episodes", "target_transplants"])
def test_extracts_keep_what_they_reject(spark, data_dir, name):
    base = os.path.join(data_dir, "odd")
    source = {"national_episodes": "national_treatments"}.get(name, name)
    rows = getattr(jobs, f"extract_{name}")(spark, base)
    folder = f"{jobs.dataset_root(spark, base).removeprefix('file:')}/quarantine"
    kept = spark.read.parquet(max(glob.glob(f"{folder}/run-*/{source}"), key=os.path.getmtime))
    want = Tables(spark, base)
    job = TransplantJob(want) if name == "target_transplants" else EpisodeJob(want)
    rejects = job.rejects.where(F.col("source_table") == source)
    assert kept.count() == rejects.count() > 0 and rows.count() > 0
    assert {r.reason for r in kept.collect()} <= {"start_null", "label_unknown", "patient_null"}
