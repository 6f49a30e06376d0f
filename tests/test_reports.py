"""The review report: blanking of repeated survivor values and its row accounting."""

from __future__ import annotations

import collections
import datetime as dt
import functools
import os
import random

from pyspark.sql import functions as F

from timeline_days import day
from timeweave import jobs
from timeweave.plans.reports import COMPARISON_NEW_COLUMNS, blank_repeated_new_values

REPORT_DDL = (
    "k string, old_from_date date, old_to_date date, old_source_type string, "
    "new_from_date date, new_to_date date, new_source_type string"
)
COLUMNS = ["k", "old_from_date", "old_to_date", "old_source_type", "new_from_date", "new_to_date", "new_source_type"]


def _nulls_first(v):
    return (v is not None, v)


def _blank_by_sorting(rows):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    out = []
    order = [1, 2, 4, 3, 5, 6]
    for members in groups.values():
        members.sort(key=lambda r: tuple(_nulls_first(r[i]) for i in order))
        out.append(members[0])
        out += [(*r[:4], None, None, None) for r in members[1:]]
    return collections.Counter(out)


def test_blanking_matches_sorting(spark):
    rng = random.Random(3)
    pick = rng.choice
    rows = []
    for _ in range(300):
        rows.append((
            pick(["a", "b", "c", None]),
            day(pick([None, 0, 1, 2])), day(pick([None, 5, 6])), pick(["X", "Y", None]),
            day(pick([None, 0, 3])), day(pick([None, 9])), pick(["X", "Y"]),
        ))
    rows += [rows[0]] * 5
    df = spark.createDataFrame(rows, REPORT_DDL)
    got = collections.Counter(tuple(r[c] for c in COLUMNS) for r in blank_repeated_new_values(df, ["k"]).collect())
    assert got == _blank_by_sorting(rows)


def test_each_survivor_shows_once_per_role(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    report = jobs.episode_comparison_report(spark, base)
    survivors = jobs.episode_survivors(spark, base).count()
    shown = report.where(F.col("new_source_type").isNotNull()).groupBy("role").count().collect()
    assert {r["role"]: r["count"] for r in shown} == {"target": survivors, "feed": survivors, "national": survivors}
    blank = report.where(F.col("new_source_type").isNull())
    any_new = functools.reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in COMPARISON_NEW_COLUMNS])
    assert blank.where(any_new).count() == 0


def _transitions_by_hand(rows):
    by_patient = collections.defaultdict(list)
    for patient, modality, start, end in rows:
        if patient is not None and modality is not None and start is not None:
            by_patient[patient].append((start, end is None, end, modality))
    counts = collections.Counter()
    people = collections.defaultdict(set)
    for patient, episodes in by_patient.items():
        episodes.sort()
        for a, b in zip(episodes, episodes[1:]):
            if a[3] != b[3]:
                counts[(a[3], b[3])] += 1
                people[(a[3], b[3])].add(patient)
    return {k: (n, len(people[k])) for k, n in counts.items()}


def test_modality_transitions_match_hand_count(spark):
    from timeweave.plans.reports import modality_transitions

    rows = [
        ("1", "HD", day(0), day(30)), ("1", "PD", day(31), day(90)), ("1", "HD", day(91), None),
        ("2", "HD", day(0), day(10)), ("2", "HD", day(20), day(40)), ("2", "TX", day(40), None),
        ("3", "PD", day(5), day(9)), ("3", "HD", day(5), None), ("3", None, day(6), day(7)),
        ("4", "TX", day(0), None),
        (None, "HD", day(0), day(1)), (None, "PD", day(2), day(3)),
        ("5", "PD", None, day(3)), ("5", "HD", day(4), day(8)),
    ]
    survivors = spark.createDataFrame(rows, "patient_id string, modality string, from_date date, to_date date")
    got = {
        (r["from_modality"], r["to_modality"]): (r["transitions"], r["patients"])
        for r in modality_transitions(survivors).collect()
    }
    assert got == _transitions_by_hand(rows)
    assert got[("HD", "PD")] == (1, 1) and got[("PD", "HD")] == (2, 2)


def _gaps_by_day(ranges, min_days):
    """Every day between the first and the last start that no range covers, in runs."""
    starts = [a for a, _ in ranges]
    free = [d for d in range(min(starts) + 1, max(starts)) if not any(a <= d <= (10**6 if b is None else b) for a, b in ranges)]
    runs = []
    for d in free:
        if runs and runs[-1][1] == d - 1:
            runs[-1][1] = d
        else:
            runs.append([d, d])
    return {(day(a), day(b), b - a + 1) for a, b in runs if b - a + 1 >= min_days}


def test_timeline_gaps_match_a_count_of_days(spark):
    from timeweave.plans.reports import timeline_gaps

    rng = random.Random(8)
    people = {f"P{i}": [(s := rng.randint(0, 200), rng.choice([None, s - 3, s, s + 5, s + 30])) for _ in range(rng.randint(1, 5))] for i in range(60)}
    people["reversed at both ends"] = [(0, -5), (50, 60), (100, 90)]
    rows = [(p, day(a), day(b)) for p, ranges in people.items() for a, b in ranges]
    found = collections.defaultdict(set)
    for r in timeline_gaps(spark.createDataFrame(rows, "patient_id string, from_date date, to_date date"), 10).collect():
        found[r["patient_id"]].add((r["gap_start"], r["gap_end"], r["days"]))
    assert {p: found[p] for p in people} == {p: _gaps_by_day(ranges, 10) for p, ranges in people.items()}


def test_modality_census_counts_a_patient_once_a_month(spark):
    from timeweave.plans.reports import modality_census

    rng = random.Random(5)
    rows = [("nobody", "9", day(0), day(90))]  # made up; a row without a patient counts for nobody
    for _ in range(300):
        start = rng.randrange(700)
        end = rng.choice([None, start + rng.randrange(200)])
        rows.append((f"p{rng.randrange(25)}", str(rng.randrange(3)), day(start), None if end is None else day(end)))
    survivors = spark.createDataFrame(rows, "patient_id string, modality string, from_date date, to_date date")
    survivors = survivors.withColumn("patient_id", F.when(F.col("patient_id") != "nobody", F.col("patient_id")))
    expected = collections.defaultdict(set)
    months = [dt.date(year, month, 1) for year in range(2000, 2027) for month in range(1, 13) if (year, month) <= (2026, 6)]
    for patient, modality, start, end in rows[1:]:
        for month in months:
            if start <= month and (end is None or end >= month):
                expected[month, modality].add(patient)
    got = {(r["month"], r["modality"]): r["patients"] for r in modality_census(survivors).collect()}
    assert got == {key: len(patients) for key, patients in expected.items()}
