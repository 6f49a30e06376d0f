"""Code suggestions: votes equal a brute-force count over all pairs of episodes, and a code
mapping removed from the code table is recovered from the episodes.

All patients, codes and episodes here are made up for the test.
"""

from __future__ import annotations

import collections
import random

from timeline_days import day

from timeweave.operators.code_suggestions import code_votes, suggest_code_mappings

TARGET_SCHEMA = "patient_id string, modality string, from_date date, to_date date"
CODED_SCHEMA = "patient_id string, source string, registry_code string, from_date date, to_date date"
MAPS_SCHEMA = "map_name string, source_code string, target_code string"


def _brute_votes(target, coded, days=5):
    """Every distinct source episode against every stored one of the patient."""

    def near(a, b):
        return a is b is None or (a is not None and b is not None and abs((a - b).days) <= days)

    agree = {
        (p, code, start, end, modality)
        for p, _, code, start, end in coded
        for q, modality, start2, end2 in target
        if p == q and code and modality and start and start2 and near(start, start2) and near(end, end2)
    }
    return collections.Counter((code, modality) for _, code, _, _, modality in agree)


def test_votes_match_brute_force(spark):
    rng = random.Random(5)
    target, coded = [], []
    for p in range(30):
        pid = f"P{p}"
        for _ in range(rng.randint(0, 5)):
            f = rng.randint(0, 60)
            t = None if rng.random() < 0.1 else f + rng.randint(0, 12)
            target.append((pid, rng.choice(["1", "2", "3", None]), day(f), day(t)))
        for _ in range(rng.randint(0, 6)):
            f = rng.randint(0, 60)
            t = None if rng.random() < 0.1 else f + rng.randint(0, 12)
            coded.append((pid, rng.choice(["feed", "national"]), rng.choice(["A", "B", "C", None]), day(f), day(t)))
    target += target[:3]  # repeated rows
    votes, _ = code_votes(spark.createDataFrame(target, TARGET_SCHEMA), spark.createDataFrame(coded, CODED_SCHEMA))
    got = {(r.registry_code, r.target_modality): r.episodes for r in votes.collect()}
    assert got == dict(_brute_votes(target, coded))


def test_held_out_mapping_is_recovered(spark):
    rng = random.Random(9)
    meaning = {"A": "1", "B": "2", "C": "3"}
    target, coded = [], []
    for p in range(60):
        pid = f"P{p}"
        start = 0
        for _ in range(4):
            code = rng.choice(sorted(meaning))
            length = rng.randint(20, 200)
            target.append((pid, meaning[code], day(start), day(start + length)))
            f_shift = rng.randint(-3, 3)
            coded.append((pid, rng.choice(["feed", "national"]), code, day(start + f_shift), day(start + length + f_shift)))
            start += length + rng.randint(30, 90)
        if p % 10 == 0:  # a stray disagreeing record
            coded.append((pid, "feed", "A", day(start - 10), day(start - 8)))
    coded.append(("P-none", "feed", "Z", day(0), day(9)))  # a patient with no stored episodes
    coded.append(("P1", "national", None, day(0), day(9)))
    maps = [("modality", "A", "1"), ("modality", "C", "3"), ("modality", "D", None), ("satellite", "B", "X")]
    coded.append(("P2", "feed", "D", day(0), day(3)))

    result = suggest_code_mappings(
        spark.createDataFrame(target, TARGET_SCHEMA),
        spark.createDataFrame(coded, CODED_SCHEMA),
        spark.createDataFrame(maps, MAPS_SCHEMA),
    )
    rows = {r.registry_code: r for r in result.collect()}
    assert rows["B"].status == "missing"
    assert rows["B"].suggested_modality == "2"
    assert rows["B"].confidence > 0.8
    assert rows["A"].status == "mapped" and rows["A"].agrees_with_table
    assert rows["C"].status == "mapped" and rows["C"].agrees_with_table
    assert rows["D"].status == "no_equivalent"
    assert rows["Z"].suggested_modality is None and rows["Z"].episodes == 0
    assert None not in rows
    assert rows["A"].feed_rows + rows["A"].national_rows == sum(1 for c in coded if c[2] == "A")


def test_successive_treatments_do_not_vote_for_each_other(spark):
    # Back-to-back treatments: each ends on the day before the next one starts.
    spells = [("1", "A", 0, 40), ("2", "B", 41, 90), ("3", "C", 91, None)]
    target = [("P1", m, day(f), day(t)) for m, _, f, t in spells]
    coded = [("P1", "feed", c, day(f + 2), day(t)) for _, c, f, t in spells]
    votes, _ = code_votes(spark.createDataFrame(target, TARGET_SCHEMA), spark.createDataFrame(coded, CODED_SCHEMA))
    assert {(r.registry_code, r.target_modality) for r in votes.collect()} == {("A", "1"), ("B", "2"), ("C", "3")}
