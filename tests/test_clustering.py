"""Range and event clustering on hand-written rows with known cluster numbers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from timeline_days import day
from timeweave.functions.columns import ranges_near
from timeweave.operators.clustering import cluster_events, cluster_ranges, cluster_ranges_textbook, range_neighbours

RANGE_DDL = "id string, k string, from_date date, to_date date"


def _clusters(spark, rows, days=5, keys=("k",), method=cluster_ranges):
    df = spark.createDataFrame(rows, RANGE_DDL)
    out = method(df, list(keys), days=days)
    return {r["id"]: r["group_id"] for r in out.collect()}


# One case per way for a range to be near its neighbour (days from the base date), each with
# its closest miss: (from, to, neighbour's from, neighbour's to, near).
NEIGHBOURS = {
    "starts inside": (20, 90, 11, 40, True),
    "ends inside": (-60, 30, 12, 70, True),
    "ends before the neighbour starts, at the limit": (-30, 45, 50, 200, True),
    "ends before the neighbour starts, past it": (-30, 44, 50, 200, False),
    "starts after the neighbour ends, at the limit": (105, 160, 2, 100, True),
    "starts after the neighbour ends, past it": (106, 160, 2, 100, False),
    "holds the neighbour with wide margins": (0, 300, 100, 200, False),
    "open end, start inside": (33, None, 30, 60, True),
    "open neighbour, starts agree": (33, 80, 30, None, True),
    "open neighbour, starts apart": (50, 80, 30, None, False),
    "nothing known": (None, None, None, None, False),
}


@pytest.mark.parametrize("case", NEIGHBOURS)
def test_range_predicate(spark, case):
    *days, expected = NEIGHBOURS[case]
    df = spark.createDataFrame([tuple(map(day, days))], "f date, t date, pf date, pt date")
    assert (df.select(ranges_near("f", "t", "pf", "pt", 5).alias("near")).first()["near"] is True) == expected


def _date(s):
    return None if s is None else dt.date.fromisoformat(s)


# Spells with gaps of 2, 4 and 21 days; the second patient's history is shifted.
SPELLS = [("s1", 0, 11), ("s2", 13, 24), ("s3", 28, 39), ("s4", 60, 71)]


@pytest.mark.parametrize(("days", "expected"), [(1, [0, 1, 2, 3]), (2, [0, 0, 1, 2]), (4, [0, 0, 0, 1]), (21, [0, 0, 0, 0])])
def test_tolerance_decides_which_gaps_close(spark, days, expected):
    rows = [(f"{k}{name}", k, day(f + shift), day(t + shift)) for k, shift in (("p", 0), ("q", 7)) for name, f, t in SPELLS]
    got = _clusters(spark, rows, days)
    assert [got[f"{k}{name}"] for k in "pq" for name, *_ in SPELLS] == expected * 2


def test_no_rows(spark):
    assert _clusters(spark, []) == {}


# Nested and open ranges: the clustering rule and the textbook merge disagree here.
NESTED_CASES = [
    ([("2023-01-01", "2023-12-31"), ("2023-03-01", "2023-03-10"), ("2023-06-01", "2023-06-10")], [0, 0, 1], [0, 0, 0]),
    ([("2023-01-01", "2023-01-10"), ("2023-03-01", None), ("2023-06-01", "2023-06-10")], [0, 0, 1], [0, 1, 1]),
    ([("2023-01-01", None), ("2023-03-01", "2023-03-10")], [0, 1], [0, 0]),
    ([("2023-01-01", None), ("2023-03-01", "2023-03-10"), ("2023-06-01", "2023-06-10")], [0, 0, 1], [0, 0, 0]),
    ([("2023-01-01", "2023-01-10"), ("2023-06-01", "2023-06-10"), ("2023-06-01", "2023-06-10")], [0, 1, 1], [0, 1, 1]),
]


@pytest.mark.parametrize("ranges,expected,textbook", NESTED_CASES)
def test_nested_and_open_ranges(spark, ranges, expected, textbook):
    rows = [(f"r{i}", "A", _date(f), _date(t)) for i, (f, t) in enumerate(ranges)]
    got = _clusters(spark, rows, 5)
    assert [got[f"r{i}"] for i in range(len(ranges))] == expected
    got = _clusters(spark, rows, 5, method=cluster_ranges_textbook)
    assert [got[f"r{i}"] for i in range(len(ranges))] == textbook


def _brute_force(rows, days):
    """Row-at-a-time version of the clustering rule, for comparison."""

    def near(f, t, pf, pt):
        def le(a, b):
            return None if a is None or b is None else a <= b

        def close(a, b):
            return None if a is None or b is None else abs((a - b).days) <= days

        clauses = [
            None if le(pf, f) is None or le(f, pt) is None else (le(pf, f) and le(f, pt)),
            None if le(pf, t) is None or le(t, pt) is None else (le(pf, t) and le(t, pt)),
            close(t, pf), close(f, pt), close(f, pf), close(t, pt),
        ]
        return any(c is True for c in clauses)

    out = {}
    for key in {r[1] for r in rows}:
        group = [r for r in rows if r[1] == key]
        order1 = sorted(group, key=lambda r: (
            (0, 0) if r[2] is None else (1, r[2].toordinal()),
            (0, 0) if r[3] is None else (1, -r[3].toordinal()),
            r[0]))
        pos = {r[0]: i for i, r in enumerate(order1)}
        order2 = sorted(group, key=lambda r: ((1, 0) if r[3] is None else (0, r[3].toordinal()), pos[r[0]]))
        pt = {}
        for j, r in enumerate(order2):
            earlier = [x[3] for x in order2[:j] if x[3] is not None]
            if earlier:
                pt[r[0]] = earlier[-1]
            else:
                pt[r[0]] = order2[j + 1][3] if j + 1 < len(order2) else None
        gid = 0
        for i, r in enumerate(order1):
            if i > 0 and not near(r[2], r[3], order1[i - 1][2], pt[r[0]]):
                gid += 1
            out[r[0]] = gid
    return out


def test_matches_row_at_a_time_rule_on_random_rows(spark):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(400):
        f = None if rng.random() < 0.08 else day(rng.randrange(0, 300))
        t = None if rng.random() < 0.15 else (day(rng.randrange(0, 330)) if f is None else f + dt.timedelta(days=rng.randrange(-3, 40)))
        rows.append((f"r{i:03d}", rng.choice("ABC"), f, t))
    # repeated ranges under new ids, as a source re-sending a row would give
    rows += [(f"c{i:03d}", r[1], r[2], r[3]) for i, r in enumerate(rows[:60])]
    assert _clusters(spark, rows, 5) == _brute_force(rows, 5)


def test_neighbour_values_match_rule(spark):
    rows = [("a", "A", day(0), day(10)), ("b", "A", day(0), day(10)), ("c", "A", day(30), None), ("d", "A", None, None)]
    df = spark.createDataFrame(rows, RANGE_DDL)
    got = {r["id"]: (r["prev_from"], r["prev_to"], r["near"]) for r in range_neighbours(df, ["k"], days=5).collect()}
    # order: d (no dates), a, b (copy of a), c
    assert got["d"] == (None, day(10), None)
    assert got["a"] == (None, day(10), True)
    assert got["b"] == (day(0), day(10), True)
    # no clause holds and those with the open end are null
    assert got["c"] == (day(0), day(10), None)


def test_events_chain_over_small_gaps_only(spark):
    gaps = [0, 5, 1, 6, 5, 5, 5, 40, 3]
    places, number, at, expected = [], 0, 0, []
    for gap in gaps:
        at, number = at + gap, number + (gap > 5)
        places.append(at)
        expected.append(number)
    events = spark.createDataFrame([(k, day(p), str(i)) for k in (4, 9) for i, p in enumerate(places)], "k bigint, date date, payload string")
    got = {(r["k"], int(r["payload"])): r["group_id"] for r in cluster_events(events, ["k"], "date", 5).collect()}
    assert got == {(k, i): n for k in (4, 9) for i, n in enumerate(expected)}


def test_undated_events_stand_alone_after_dated(spark):
    ddl = "k bigint, date date, payload string"
    df = spark.createDataFrame([(1, day(0), "a"), (1, day(3), "b"), (1, None, "c"), (1, None, "d"), (2, None, "e")], ddl)
    got = {r["payload"]: r["group_id"] for r in cluster_events(df, ["k"], "date", 5).collect()}
    assert got == {"a": 0, "b": 0, "c": 1, "d": 2, "e": 0}


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(f"{k}{i}", k, day(9 * i % 50), day(9 * i % 50 + i)) for k in "ab" for i in range(20)]
    df = spark.createDataFrame(rows, RANGE_DDL)
    base = {r["id"]: r["group_id"] for r in cluster_ranges(df, ["k"]).collect()}
    shuffled = df.repartition(7, F.rand(3))
    assert {r["id"]: r["group_id"] for r in cluster_ranges(shuffled, ["k"]).collect()} == base


def test_pile_of_undated_copies_gets_consecutive_clusters(spark):
    dated = [("d1", "a", day(0), day(3)), ("d2", "a", day(40), day(50))]
    copies = [("x", "a", None, None)] * 60 + [("y", "a", None, None)] * 3 + [("x", "b", None, None)] * 4
    df = spark.createDataFrame(dated + copies, RANGE_DDL)
    got = sorted((r["k"], r["id"], r["group_id"]) for r in cluster_ranges(df, ["k"]).collect())
    numbers_a = [g for k, i, g in got if k == "a" and i in ("x", "y")]
    assert sorted(numbers_a) == list(range(numbers_a[0], numbers_a[0] + 63))
    assert [g for k, i, g in got if k == "a" and i == "y"] == sorted(numbers_a)[-3:]
    assert sorted(g for k, i, g in got if k == "b") == [0, 1, 2, 3]


def test_pile_of_undated_events_numbered_after_dated(spark):
    ddl = "k bigint, date date, payload string"
    rows = [(1, day(0), "a"), (1, day(30), "b")] + [(1, None, "c")] * 40 + [(1, None, None)] * 2
    got = [(r["payload"], r["group_id"]) for r in cluster_events(spark.createDataFrame(rows, ddl), ["k"], "date", 5).collect()]
    assert sorted(g for p, g in got if p == "c") == list(range(2, 42))
    assert sorted(g for p, g in got if p is None) == [42, 43]


def test_many_distinct_undated_rows_of_one_key_are_numbered_in_order(spark):
    undated = [(f"u{i:04d}", "a", None, None) for i in range(400)] + [(f"v{i:02d}", "b", None, None) for i in range(30)]
    copies = [("u0007", "a", None, None)] * 3
    dated = [("d1", "a", day(0), day(3)), ("d2", "b", day(100), None)]
    df = spark.createDataFrame(undated + copies + dated, RANGE_DDL).repartition(5)
    got = [(r["k"], r["id"], r["group_id"]) for r in cluster_ranges(df, ["k"]).collect()]
    for key in ("a", "b"):
        numbered = sorted((g, i) for k, i, g in got if k == key and not i.startswith("d"))
        first = numbered[0][0]
        assert [g for g, _ in numbered] == list(range(first, first + len(numbered)))
        assert [i for _, i in numbered] == sorted(i for _, i in numbered)
