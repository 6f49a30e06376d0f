"""Conversation repair and the prefix trie against brute force over made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from timeweave.llm.prefix_trie import prefix_trie
from timeweave.llm.turn_repair import COSTS, DELETE, Repair, repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string"


def all_repairs(turns):
    """Every repair with up to two insertions in a row: cost, letters and resulting turns."""
    gaps = [ins for n in range(3) for ins in product("ua", repeat=n)]
    found = [(3 * len(ins), "I" * len(ins), [(r, "") for r in ins]) for ins in gaps]
    for role, text, unusable, unfinished in turns:
        extra = 3 * unfinished
        steps = [(4, "D", [])]
        if not unusable:
            steps += [(extra, "K", [(role[:1] or "?", text)]), *((3 + extra, "R", [(r, text)]) for r in "ua")]
        found = [
            (cost + price + 3 * len(ins), letters + kind + "I" * len(ins), out + new + [(r, "") for r in ins])
            for cost, letters, out in found for price, kind, new in steps for ins in gaps
        ]
    return (f for f in found if re.fullmatch("(s?(ua)+)?", "".join(r for r, _ in f[2])))


def repair(turns):
    search, edits = Repair(), []
    for turn in turns:
        edits += search.add(*turn)
    cost, rest = search.close()
    edits += rest
    return cost, "".join(e.kind for e in edits), [(e.role[:1], e.text) for e in edits if e.kind != DELETE]


def test_repairs_are_the_cheapest_and_first_by_letters():
    rng = random.Random(11)
    for _ in range(250):
        turns = [
            (rng.choice(["user", "assistant", "system", "tool", ""]), str(i), rng.random() < 0.2, rng.random() < 0.3)
            for i in range(rng.randint(0, 3))
        ]
        assert repair(turns) == min(all_repairs(turns), key=lambda f: f[:2])


def test_decided_edits_leave_memory():
    search, kept = Repair(), 0
    for i in range(3000):
        kept += 1 - len(list(search.add(("user", "assistant")[i % 2], "x.", i % 40 == 7, i % 9 == 0)))
        assert kept <= 3


def test_faults_and_their_repair(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi"), (1, 3, "user", "Hello there."), (1, 4, "user", " \n"),
        (2, 5, "assistant", "Well?"), (2, None, "system", "Be kind."),
        (3, None, None, None), (3, None, None, None),
        (None, 1, "user", "Who am I?"), (None, 2, "assistant", "Nobody."),
    ]
    turns = spark.createDataFrame(rows, TURNS).withColumn("is_turn", F.lit("other")).repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found[1] == (1, 1, 1, 1, 1, 11, "KKDD", sha("user:Hello there.\nassistant:Hi"))
    assert found[2] == (0, 0, 0, 0, 1, 3, "KIK", sha("system:Be kind.\nuser:\nassistant:Well?"))
    assert found[3] == (0, 2, 0, 0, 1, 8, "DD", sha(""))
    assert found[None] == (0, 0, 0, 0, 0, 0, "KK", sha("user:Who am I?\nassistant:Nobody."))
    kept = repaired_turns(turns).where("conv_id = 2").orderBy("turn").collect()
    assert [tuple(r)[1:] for r in kept] == [(0, "system", "Be kind.", "K"), (1, "user", "", "I"), (2, "assistant", "Well?", "K")]
    assert repair_report(turns.where("false")).count() == repaired_turns(turns.where("false")).count() == 0
    assert COSTS[DELETE] == 4


def trie_by_hand(conversations):
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        children[node[:-1]] += bool(node)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], sum(not children[n] for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows)


@pytest.mark.parametrize("height", [2, 16])
def test_trie_totals(spark, height):
    rng = random.Random(height)
    conversations = {c: tuple((rng.choice(["user", ""]), rng.choice(["é", "no"])) for _ in range(rng.choice([0, 1, 3, 9]))) for c in range(60)}
    conversations |= {60 + c: (("user", "same"),) * 12 for c in range(8)} | {99: ()}
    rows = [(c, None if i == 0 else i * 7, r or None, t) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], TURNS).withColumn("depth", F.lit("other")).repartition(5)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(tuple(r) for r in prefix_trie(turns, everyone, height).collect()) == trie_by_hand(conversations)


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
