"""Connected components against a union-find over the same small graphs."""

from __future__ import annotations

import random

import pytest

from timeweave.operators.components import connected_components, identity_components
from timeweave.operators.identity import KIND_COLUMNS


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(root(n), []).append(n)
    smallest = {n: min(members) for members in groups.values() for n in members}
    return {n: smallest[n] for n in nodes}


def _components(spark, nodes, edges, **kwargs):
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    both = [(a, b) for a, b in edges] + [(b, a) for a, b in edges]
    edge_df = spark.createDataFrame(both, "src string, dst string")
    out = connected_components(node_df, edge_df, **kwargs)
    return {r["node"]: r["component"] for r in out.collect()}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges.append(("n005", "n005"))
    assert _components(spark, nodes, edges) == _union_find(nodes, edges)


def test_long_chain_converges_in_few_rounds(spark):
    # the smallest label sits at the far end of a 64-link chain
    nodes = [f"c{i:03d}" for i in range(65)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(64)]
    got = _components(spark, nodes, edges, max_rounds=12)
    assert set(got.values()) == {"c000"}
    assert got == _union_find(nodes, edges)


def test_edges_shrink_from_round_to_round(spark):
    # 400 people with four identifiers each in a row, made up for the test; most are done early
    nodes = [f"p{i:03d}-{j}" for i in range(400) for j in range(4)]
    edges = [(f"p{i:03d}-{j}", f"p{i:03d}-{j + 1}") for i in range(400) for j in range(3)]
    sizes, kept = [], type(spark.range(0)).checkpoint

    def counted(df, *args, **kwargs):
        out = kept(df, *args, **kwargs)
        sizes.append(out.count())
        return out

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.range(0)), "checkpoint", counted)
        got = _components(spark, nodes, edges)
    assert got == {n: n[:5] + "0" for n in nodes}
    assert sum(sizes) < 3 * len(nodes)


def test_a_star_is_merged_in_two_rounds(spark):
    links = [(f"n{i:04}", "hub") for i in range(2000)]
    found = connected_components(
        spark.createDataFrame([(a,) for a, _ in links], "node string"),
        spark.createDataFrame(links + [(b, a) for a, b in links], "src string, dst string"),
        max_rounds=3,  # the last finds no edge left
    )
    assert found.where("component = 'hub'").count() == 2000


def test_hub_and_isolated_nodes(spark):
    spokes = [f"s{i:03d}" for i in range(200)]
    nodes = ["lonely", *spokes]
    edges = [("~hub", s) for s in spokes]
    got = _components(spark, nodes, edges)
    assert got["lonely"] == "lonely"
    assert {got[s] for s in spokes} == {"s000"}
    assert "~hub" not in got


def test_identity_components_follow_shared_numbers(spark):
    crosswalk = spark.createDataFrame(
        [("1", "f1", 10), ("2", None, 11), ("3", "f3", None), ("1", "f9", None)],
        "target_id string, feed_id string, national_id bigint",
    )
    kinds = ", ".join(f"{k} string" for k in KIND_COLUMNS)
    first, second = KIND_COLUMNS[0], KIND_COLUMNS[1]
    national = spark.createDataFrame(
        [
            {"rr_no": 10, first: "A"},
            {"rr_no": 12, first: "A"},
            {"rr_no": 12, second: "B"},
            {"rr_no": 11, second: "B"},
            {"rr_no": 13},
        ],
        f"rr_no bigint, {kinds}",
    )
    got = {r["node"]: r["component"] for r in identity_components(crosswalk, national).collect()}
    everyone = ["T:1", "F:f1", "F:f9", "N:10", "N:12", "N:11", "T:2"]
    assert {got[n] for n in everyone} == {"F:f1"}
    assert got["T:3"] == got["F:f3"] == "F:f3"
    assert got["N:13"] == "N:13"


def test_components_of_the_odd_tables_match_union_find(spark, data_dir):
    import os

    from timeweave import jobs
    from timeweave.operators.identity import identity_crosswalk
    from timeweave.sources.tables import Tables

    base = os.path.join(data_dir, "odd")
    t = Tables(spark, base)
    crosswalk = identity_crosswalk(t.target_numbers, t.target_people, t.feed_numbers, t.national_patients).collect()
    national = t.national_patients.select("rr_no", *KIND_COLUMNS).collect()
    nodes, edges = set(), []
    for r in crosswalk:
        ids = [f"T:{r['target_id']}" if r["target_id"] is not None else None,
               f"F:{r['feed_id']}" if r["feed_id"] is not None else None,
               f"N:{r['national_id']}" if r["national_id"] is not None else None]
        present = [i for i in ids if i is not None]
        nodes.update(present)
        edges += [(a, b) for i, a in enumerate(present) for b in present[i + 1:]]
    for r in national:
        node = f"N:{r['rr_no']}"
        nodes.add(node)
        edges += [(node, f"~{kind}:{r[kind]}") for kind in KIND_COLUMNS if r[kind] is not None]
    expected = _union_find(sorted(nodes), edges)
    got = {r["node"]: r["component"] for r in jobs.identity_components(spark, base).collect()}
    assert got == expected
