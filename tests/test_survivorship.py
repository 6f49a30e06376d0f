"""Merging within a source, survivorship across sources, and change sets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from timeline_days import day
from timeweave.operators.changes import episode_changes, fill_audit_times, transplant_changes
from timeweave.plans.episodes import combine_sources, episode_survivors, merge_episodes
from timeweave.plans.transplants import earliest_in_chain, chain_national_transplants, transplant_survivors
from timeweave.schemas import EPISODE_SCHEMA


def _ts(d: dt.date | None):
    return None if d is None else dt.datetime.combine(d, dt.time())


def _episode(id_, patient, modality, start, end, label, created=None, modified=None, unit="1"):
    return (id_, str(patient), str(modality), start, end, unit, label, _ts(created), _ts(modified))


def _frame(spark, rows):
    return spark.createDataFrame(rows, EPISODE_SCHEMA)


def test_envelope_spans_a_cluster_and_takes_its_newest_row(spark):
    rows = [
        _episode(None, 8, 3, day(40), day(52), "FEED", day(60), None, unit="late"),
        _episode(None, 8, 3, day(50), day(75), "FEED", day(55), day(90), unit="revised"),
        _episode(None, 8, 3, day(78), day(81), "FEED", day(82), day(83), unit="tail"),
        _episode(None, 8, 3, day(120), day(121), "FEED", day(130), None, unit="apart"),
        _episode(None, 8, 4, day(41), day(42), "FEED", day(43), None, unit="other modality"),
    ]
    merged = merge_episodes(_frame(spark, rows)).collect()
    assert sorted((r["from_date"], r["to_date"], r["source_group_id"]) for r in merged) == [
        (day(40), day(81), "revised"), (day(41), day(42), "other modality"), (day(120), day(121), "apart"),
    ]


def test_row_without_stamps_counts_as_most_recent(spark):
    rows = [
        _episode(None, 1, 1, day(0), day(5), "FEED", day(50), day(60), unit="dated"),
        _episode(None, 1, 1, day(2), None, "FEED", None, None, unit="undated"),
    ]
    merged = merge_episodes(_frame(spark, rows)).collect()
    assert [(r["source_group_id"], r["to_date"]) for r in merged] == [("undated", None)]


def _survivors(spark, target, feed, national):
    combined = combine_sources(_frame(spark, target), _frame(spark, feed), _frame(spark, national))
    return combined, episode_survivors(combined)


# Who wins a cluster of these sources: (source, day of its last change), the winner last named.
CONTESTS = {
    "national over target": ([("TARGET", 80), ("NATIONAL", 10)], "NATIONAL"),
    "target over feed": ([("FEED", 99), ("TARGET", 1)], "TARGET"),
    "feed over batch and waiting list": ([("BATCH", 50), ("FEED", 20), ("WAITLIST", 70)], "FEED"),
    "a source alone": ([("WAITLIST", 5)], "WAITLIST"),
}


def test_most_trusted_source_survives_under_the_stored_id(spark):
    target, feed, national = [], [], []
    for patient, (sources, _) in enumerate(CONTESTS.values()):
        for shift, (label, changed) in enumerate(sources):
            part = {"FEED": feed, "NATIONAL": national}.get(label, target)
            stored = f"{patient}-{label}" if part is target else None
            part.append(_episode(stored, patient, 7, day(200 + shift), day(230 - shift), label, day(changed)))
    combined, survivors = _survivors(spark, target, feed, national)
    assert combined.count() == len(target + feed + national)
    got = {int(r["patient_id"]): (r["source_type"], r["id"]) for r in survivors.collect()}
    assert {p: label for p, (label, _) in got.items()} == {p: winner for p, (_, winner) in enumerate(CONTESTS.values())}
    assert all(id_ is not None and id_.startswith(f"{p}-") for p, (_, id_) in got.items())


def test_only_near_rows_of_one_key_compete(spark):
    target = [_episode("old", 5, 2, day(0), day(20), "TARGET")]
    national = [_episode(None, 5, 2, day(90), day(95), "NATIONAL"), _episode(None, 5, 6, day(1), day(19), "NATIONAL")]
    _, survivors = _survivors(spark, target, [], national)
    got = {(r["modality"], r["from_date"]): r["id"] for r in survivors.collect()}
    assert got == {("2", day(0)): "old", ("2", day(90)): None, ("6", day(1)): None}


def test_unchanged_survivor_gives_no_change(spark):
    stored = _frame(spark, [_episode("a", 1, 1, day(0), day(10), "TARGET", day(0), day(0))])
    assert episode_changes(stored, stored).count() == 0


def test_changes_hold_new_and_altered_rows_only(spark):
    stored = [_episode(f"e{i}", 60 + i, 5, day(i), day(i + 30), "TARGET", day(i), day(i + 1)) for i in range(6)]
    moved = [_episode(f"e{i}", 60 + i, 5, day(i), day(i + 31), "FEED", day(300), None) for i in (1, 4)]
    new = [_episode(None, 70, 5, day(3), None, "FEED")]
    changes = episode_changes(_frame(spark, [stored[0], *moved, stored[5], *new]), _frame(spark, stored)).collect()
    assert sorted((r["action"], r["id"] or "", r["created_date"]) for r in changes if r["id"]) == [
        ("update", "e1", _ts(day(1))), ("update", "e4", _ts(day(4))),
    ]
    assert [r["patient_id"] for r in changes if r["action"] == "insert"] == ["70"]


def test_closing_an_episode_counts_only_when_null_safe(spark):
    stored = _frame(spark, [_episode("a", 1, 1, day(0), None, "TARGET")])
    survivors = _frame(spark, [_episode("a", 1, 1, day(0), day(9), "TARGET")])
    assert episode_changes(survivors, stored).count() == 0
    assert episode_changes(survivors, stored, null_safe=True).count() == 1


def test_fill_audit_times_keeps_present_stamps(spark):
    run = dt.datetime(2026, 7, 1)
    changes = spark.createDataFrame(
        [("insert", *_episode(None, 1, 1, day(0), None, "FEED", day(3), None))],
        "action string, " + EPISODE_SCHEMA,
    )
    row = fill_audit_times(changes, run).first()
    assert (row["created_date"], row["modified_date"]) == (_ts(day(3)), run)


TRANSPLANT_DDL = (
    "id string, patient_id bigint, modality bigint, date date, date_of_failure date, "
    "source_group_id bigint, transplant_group_id bigint, source_type string"
)


def test_a_chain_of_records_keeps_its_first(spark):
    rows = [(None, 31, 21, day(d), day(d + 900), 200, None, "NATIONAL") for d in (412, 404, 408, 430, 433)]
    got = earliest_in_chain(chain_national_transplants(spark.createDataFrame(rows, TRANSPLANT_DDL))).collect()
    assert sorted((r["date"], r["date_of_failure"]) for r in got) == [(day(404), day(1304)), (day(430), day(1330))]


def test_national_transplants_update_or_add(spark):
    order = "id, patient_id, modality, date, date_of_failure, source_group_id, source_type".split(", ")
    stored = [("kept", 12, 74, day(700), None, 31, None, "TARGET"), ("corrected", 13, 20, day(705), None, 31, None, "TARGET")]
    found = [(None, 13, 20, day(701), day(999), 200, 44, "NATIONAL"), (None, 13, 20, day(1500), None, 200, 44, "NATIONAL")]
    target = spark.createDataFrame(stored, TRANSPLANT_DDL).select(order)
    national = spark.createDataFrame(found, TRANSPLANT_DDL).select(*order, "transplant_group_id")
    survivors = transplant_survivors(target, national)
    got = {(r["id"], r["date"], r["source_type"]) for r in survivors.collect()}
    assert got == {("kept", day(700), "TARGET"), ("corrected", day(701), "NATIONAL"), (None, day(1500), "NATIONAL")}
    assert {r["date"]: r["action"] for r in transplant_changes(survivors).collect()} == {day(701): "update", day(1500): "insert"}
