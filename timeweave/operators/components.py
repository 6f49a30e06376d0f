"""Grouping identifiers into people by following links transitively.

Connected components by contracting an edge table. Two national registrations that share
a number are linked through a hub node for that number (a star), never by emitting every
pair of registrations that share it. In each round every node joins its neighbour that
comes first in a random order, and the edges that remain lie between those neighbours. The
table shrinks by a constant factor a round, chains included, so all rounds together shuffle
little more than the first. Picking a neighbour is a partial aggregate, so a hub with a huge
degree is combined per task before the shuffle. Lineage is cut every round with a reliable
checkpoint (to the session's checkpoint folder), so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.operators.identity import KIND_COLUMNS
from timeweave.session import computed_once

# Hub labels sort after every real node label ("F:", "N:", "T:"), so the minimum label
# of a component is always a real node.
_HUB_PREFIX = "~"


def _edges(crosswalk: DataFrame, national_patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    t = F.concat(F.lit("T:"), F.col("target_id"))
    f = F.concat(F.lit("F:"), F.col("feed_id"))
    n = F.concat(F.lit("N:"), F.col("national_id").cast("string"))
    pairs = [(t, f), (t, n), (F.when(t.isNull(), f), n)]  # a target id already links the other two
    links = None
    for a, b in pairs:
        part = crosswalk.select(a.alias("src"), b.alias("dst")).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        links = part if links is None else links.unionByName(part)
    for kind in KIND_COLUMNS:
        hub = national_patients.where(F.col(kind).isNotNull()).select(
            F.concat(F.lit("N:"), F.col("rr_no").cast("string")).alias("src"),
            F.concat(F.lit(f"{_HUB_PREFIX}{kind}:"), F.col(kind)).alias("dst"),
        )
        links = links.unionByName(hub)
    links = computed_once(links.distinct())
    both_ways = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))

    nodes = (
        crosswalk.select(t.alias("node"))
        .unionByName(crosswalk.select(f.alias("node")))
        .unionByName(crosswalk.select(n.alias("node")))
        .unionByName(national_patients.select(F.concat(F.lit("N:"), F.col("rr_no").cast("string")).alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    return nodes, both_ways


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node, component``: the smallest node reachable from each node.

    ``edges`` (``src, dst``) must hold both directions. Nodes that appear only in edges
    connect others too. Stops when no edge is left.
    """
    edges = edges.where(F.col("src") != F.col("dst"))
    levels = []
    for turn in range(max_rounds):
        # Another random order every second round, so that no chain is long in all of them. Two
        # rounds in the same order merge a star: its hub joins the first node, then all others do.
        near = F.struct(F.xxhash64(F.lit(turn // 2), F.col("dst")).alias("order"), F.col("dst").alias("node"))
        own = F.struct(F.xxhash64(F.lit(turn // 2), F.col("src")).alias("order"), F.col("src").alias("node"))
        leaders = edges.groupBy("src").agg(F.min(near).alias("_near")).select("src", F.least(own, "_near")["node"].alias("leader"))
        leaders = leaders.checkpoint()
        if leaders.isEmpty():
            break
        levels.append(leaders)
        ends = edges.join(leaders, "src").select("dst", F.col("leader").alias("_a"))
        ends = ends.join(leaders.select(F.col("src").alias("dst"), F.col("leader").alias("_b")), "dst")
        edges = ends.where(F.col("_a") != F.col("_b")).select(F.col("_a").alias("src"), F.col("_b").alias("dst")).distinct().checkpoint()
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    if not levels:
        return nodes.where(F.col("node").isNotNull()).select("node", F.col("node").alias("component"))
    found = levels.pop()
    while levels:
        last = found.select(F.col("src").alias("leader"), F.col("leader").alias("_last"))
        found = levels.pop().join(last, "leader", "left").select("src", F.coalesce("_last", "leader").alias("leader"))
    # The last leader is any member of its component; the component is named by its smallest.
    smallest = found.groupBy("leader").agg(F.min("src").alias("_smallest"))
    named = found.join(smallest, "leader").select(F.col("src").alias("node"), "_smallest")
    labelled = nodes.where(F.col("node").isNotNull()).join(named, "node", "left")
    return labelled.select("node", F.coalesce("_smallest", "node").alias("component"))


def identity_components(crosswalk: DataFrame, national_patients: DataFrame) -> DataFrame:
    """Every target, feed and national id (``T:``, ``F:``, ``N:`` prefixes) with the
    smallest id reachable from it through crosswalk rows and shared national numbers."""
    nodes, edges = _edges(computed_once(crosswalk), national_patients)
    return connected_components(nodes, edges)
