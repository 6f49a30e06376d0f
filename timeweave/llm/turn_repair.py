"""Repairing the structure of conversations with as few edits as possible.

A conversation is repaired by a Viterbi search over its turns in order. The best edits so
far for each state are the leaves of one tree of back pointers. A branch that no state uses
any more is dropped, and once all states share an ancestor, the edits up to it are final and
leave the tree. Only undecided turns stay in memory, so conversations may be of any length.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, CHANGE_ROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, CHANGE_ROLE: 3, DELETE: 4, INSERT: 3}
UNFINISHED_COST = 3
_SPACE = " \t\n\v\f\r"

#: States of a repaired conversation: empty, or after a system, user or assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: What may follow a state: the first letter of the role and the state after it.
NEXT = {EMPTY: (("s", SYSTEM), ("u", USER)), SYSTEM: (("u", USER),), USER: (("a", ASSISTANT),), ASSISTANT: (("u", USER),)}
ROLES = {"u": "user", "a": "assistant"}
#: ``EXCESS[a][b]``: whatever edits follow state b, state a can do as well at this extra cost.
EXCESS = ((0, 0, 3, 0), (6, 0, 3, 6), (7, 3, 0, 3), (4, 0, 3, 0))

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
REPAIRED = "conv_id long, turn long, role string, text string, edit string"


class Edit:
    """One edit in the tree, with the edit before it and those after it that are in use."""

    __slots__ = ("after", "before", "kind", "leaf", "role", "text")

    def __init__(self, before: Edit | None, kind: str = "", role: str = "", text: str = "") -> None:
        self.before, self.kind, self.role, self.text = before, kind, role, text
        self.after: set[Edit] = set()
        self.leaf = False
        if before:
            before.after.add(self)

    def prune(self) -> None:
        """Takes this edit, and those that only led to it, out of the tree if unused."""
        edit = self
        while edit.before and not edit.after and not edit.leaf:
            edit.before.after.discard(edit)
            edit = edit.before


class Repair:
    """The cheapest repair of one conversation; edits are given back once they are final.

    A repaired conversation is empty, or an optional system turn and then pairs of a user's
    and an assistant's turn. Of equally cheap repairs, the one whose letters come first in
    order wins. For that, every state holds the place of its letters among those of all
    states: ``order`` as of the last turn, and ``tail``, the letter of an insertion since.
    """

    def __init__(self) -> None:
        self._top = Edit(None)
        self._best = {EMPTY: (0, 0, "", self._top)}
        self._settle([self._top])

    def add(self, role: str, text: str, unusable: bool, unfinished: bool) -> Iterator[Edit]:
        """Takes the next turn; an ``unusable`` one must be deleted."""
        options: dict[int, list[tuple]] = {}
        for state, (cost, order, tail, edit) in self._best.items():
            options.setdefault(state, []).append((cost + COSTS[DELETE], order, tail + DELETE, edit, role))
            for letter, after in () if unusable else NEXT[state]:
                kind = KEEP if role[:1] == letter else CHANGE_ROLE
                if kind == KEEP or letter in ROLES:
                    new_role = role if kind == KEEP else ROLES[letter]
                    price = cost + COSTS[kind] + UNFINISHED_COST * unfinished
                    options.setdefault(after, []).append((price, order, tail + kind, edit, new_role))
        chosen = {state: min(found, key=itemgetter(0, 1, 2)) for state, found in options.items()}
        places = {place: i for i, place in enumerate(sorted(option[1:3] for option in chosen.values()))}
        old = [best[3] for best in self._best.values()]
        self._best = {
            state: (cost, places[order, letters], "", Edit(edit, letters[-1], new_role, text))
            for state, (cost, order, letters, edit, new_role) in chosen.items()
        }
        return self._settle(old + [best[3] for best in self._best.values()])

    def _settle(self, edits: list[Edit]) -> Iterator[Edit]:
        """Tries insertions, drops what cannot win and gives back what all states share."""
        best = dict(self._best)
        for state, (cost, order, _, edit) in self._best.items():
            letter, after = NEXT[state][-1]
            option = cost + COSTS[INSERT], order, INSERT
            if after not in best or option < best[after][:3]:
                edits.append(Edit(edit, INSERT, ROLES[letter]))
                best[after] = *option, edits[-1]
        self._best = {s: found for s, found in best.items() if all(other[0] + EXCESS[o][s] >= found[0] for o, other in best.items())}
        for edit in edits:
            edit.leaf = False
        for found in self._best.values():
            found[3].leaf = True
        for edit in edits:
            edit.prune()
        final = []
        while len(self._top.after) == 1 and not self._top.leaf:
            self._top = self._top.after.pop()
            self._top.before = None
            final.append(self._top)
        return iter(final)

    def close(self) -> tuple[int, list[Edit]]:
        """The whole cost, and the edits that were still undecided."""
        cost, _, _, edit = min((self._best[s] for s in (EMPTY, ASSISTANT) if s in self._best), key=itemgetter(0, 1, 2))
        left = []
        while edit is not self._top:
            left.append(edit)
            edit = edit.before
        return cost, left[::-1]


def _fault(text: str, repeated: bool) -> str | None:
    words = text.rstrip(_SPACE)
    if not words:
        return "blank"
    if repeated:
        return "duplicate"
    return None if words[-1] in ".!?" else "truncated"


def _turns(rows: Iterable[tuple]) -> Iterator[tuple[int | None, str, str, str | None]]:
    """Turn number, role, text and first fault of every turn of a conversation."""
    first = False
    for _, turn, role, text, is_turn in rows:
        if is_turn:
            yield turn, role, text, _fault(text, not first)
        first = not is_turn


def _report(conv: int | None, rows: Iterable[tuple]) -> Iterator[tuple]:
    """One row of ``REPORT`` for a conversation."""
    repair, faults, letters, digest = Repair(), Counter(), bytearray(), hashlib.sha256()
    first = last = before = None
    numbers, join = 0, ""

    def write(edits: Iterable[Edit]) -> None:
        nonlocal join
        for edit in edits:
            letters.extend(edit.kind.encode())
            if edit.kind != DELETE:
                digest.update(f"{join}{edit.role}:{edit.text}".encode())
                join = "\n"

    for turn, role, text, fault in _turns(rows):
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
        faults[fault] += 1
        faults["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        write(repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    cost, edits = repair.close()
    write(edits)
    gaps = last - first + 1 - numbers if numbers else 0
    yield conv, gaps, faults["blank"], faults["duplicate"], faults["truncated"], faults["illegal"], cost, letters.decode(), digest.hexdigest()


def _repaired(conv: int | None, rows: Iterable[tuple]) -> Iterator[tuple]:
    """The rows of ``REPAIRED`` of a conversation."""
    repair, number = Repair(), 0

    def edits() -> Iterator[Edit]:
        for _, role, text, fault in _turns(rows):
            yield from repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")
        yield from repair.close()[1]

    for edit in edits():
        if edit.kind != DELETE:
            yield conv, number, edit.role, edit.text, edit.kind
            number += 1


def _by_conversation(turns: DataFrame, work: Callable[[int | None, Iterable[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """``work`` done on the turns of each conversation in order, as they stream by.

    The first of equal turns of a conversation is found by an aggregate and marked by a row
    in front of it, so that no task has to remember all turns it has seen.
    """
    types = [pa.string() if field.endswith("string") else pa.int64() for field in schema.split(", ")]
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        out, size = [], 0
        rows = (row for part in batches for row in zip(*(c.to_pylist() for c in part.columns), strict=True))
        for conv, turns_of in groupby(rows, itemgetter(0)):
            for row in work(conv, turns_of):
                out.append(row)
                size += len(row[-2] or "")
                if len(out) >= 4096 or size >= 8 << 20:
                    yield batch(out)
                    out, size = [], 0
        if out:
            yield batch(out)

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text)
    first = F.when(F.count("turn") == F.count("*"), F.min("turn")).alias("turn")
    marks = rows.groupBy("conv_id", "role", "text").agg(first).select("conv_id", "turn", "role", "text", F.lit(False).alias("is_turn"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "is_turn"]
    both = rows.withColumn("is_turn", F.lit(True)).unionByName(marks)
    return both.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken by number,
    nulls first, then by role and text. A turn without any words is ``blank``, one whose role
    and text came before is a ``duplicate``, one that does not end a sentence is
    ``truncated``; only the first of these counts. ``gaps`` are missing turn numbers,
    ``illegal`` neighbours whose roles cannot follow each other. ``audit`` has a letter for
    each edit: keep, change the role, delete or insert an empty turn.

    A null role or text counts as empty. Turns without a conversation id make up one
    conversation. Repeated rows are duplicates. No turns give no rows.
    """
    return _by_conversation(turns, _report, REPORT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after the cheapest repair, numbered from 0, with the
    letter of the edit. For what counts as a fault see ``repair_report``."""
    return _by_conversation(turns, _repaired, REPAIRED)
