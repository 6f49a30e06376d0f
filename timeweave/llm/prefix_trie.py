"""The trie of all conversations' beginnings, with totals over every subtree.

Conversations that start with the same turns share nodes. Totals are rolled up in bands of
depth: a node adds its values only to its ancestors within its band, so it is copied at most
as often as a band is high. The tops of the bands form a trie of their own, lower by that
factor, which is rolled up in the same way; its finished totals then count for the band
above each top. A trie of depth n needs about log n such rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeweave.llm.storage import stored
from timeweave.operators.clustering import number_in_order

#: What tells a node from all others: its depth and two hashes of the turns leading to it.
NODE = ["depth", "hash_a", "hash_b"]
_ENDS = "depth long, hash_a long, hash_b long"
#: Turns of a conversation whose hashes one task adds up in a row.
_STRETCH = 4096
_TEXT_BYTES = 1 << 16


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's node at every depth, with the hashes of the node above.

    A prefix is hashed as the sum of its turns' hashes, each taken with its place. Sums are
    formed within stretches of a conversation and then over the stretches, so a very long
    conversation is shared among tasks.
    """
    dated = F.col("turn").isNotNull().alias("dated")
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    keys = [F.xxhash64(F.lit(k), *text).alias(f"key_{k}") for k in "ab"]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), dated, F.col("turn").cast("long"), text[0].alias("role"), *keys, F.octet_length(text[1]).cast("long").alias("bytes")
    )
    rows = number_in_order(rows, ["conv_id"], ["dated", "turn", "role", "key_a", "key_b"], F.lit(1), "depth")
    own = [F.xxhash64("depth", f"key_{k}").cast("decimal(20,0)").alias(f"own_{k}") for k in "ab"]
    stretch = F.floor(F.col("depth") / _STRETCH).alias("stretch")
    rows = rows.select("conv_id", "depth", stretch, *own, "bytes")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "stretch").agg(*[F.sum(f"own_{k}").alias(f"all_{k}") for k in "ab"])
    sums = sums.select("conv_id", "stretch", *[F.coalesce(F.sum(f"all_{k}").over(earlier), F.lit(0)).alias(f"base_{k}") for k in "ab"])
    running = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    upto = {k: F.sum(f"own_{k}").over(running) for k in "ab"}
    rows = rows.select("*", *[total.alias(f"upto_{k}") for k, total in upto.items()]).join(sums, ["conv_id", "stretch"])

    def hashed(total: Column) -> Column:
        return F.pmod(total, F.lit((1 << 63) - 1)).cast("long")

    found = [hashed(F.col(f"base_{k}") + F.col(f"upto_{k}")).alias(f"hash_{k}") for k in "ab"]
    above = [hashed(F.col(f"base_{k}") + F.col(f"upto_{k}") - F.col(f"own_{k}")).alias(f"above_{k}") for k in "ab"]
    zeros = [F.lit(0).cast("long").alias(c) for c in (*NODE, "above_a", "above_b", "bytes")]
    roots = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().select("conv_id", *zeros)
    return rows.select("conv_id", "depth", *found, *above, "bytes").unionByName(roots)


def _added(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes"))


def subtree_totals(nodes: DataFrame, paths: DataFrame, height: int, deepest: int, unit: int = 1) -> DataFrame:
    """``n_leaves`` and ``saved_bytes`` of ``nodes`` summed over every node's subtree.

    ``nodes`` names a conversation through each node, and ``paths`` the nodes of all
    conversations; both hold only depths that are multiples of ``unit``.
    """
    band = F.floor(F.col("depth") / (unit * height))
    above = paths.select(F.col("conv_id"), band.alias("band"), *[F.col(c).alias(f"_{c}") for c in NODE])
    values = nodes.select("conv_id", "depth", band.alias("band"), "n_leaves", "saved_bytes")

    def raised(rows: DataFrame) -> DataFrame:
        pairs = rows.join(above, ["conv_id", "band"]).where("_depth <= depth")
        return _added(pairs.select("conv_id", *[F.col(f"_{c}").alias(c) for c in NODE], "n_leaves", "saved_bytes"))

    inside = raised(values)
    if deepest < unit * height:
        return inside
    inside = stored(inside, "band-totals")
    is_top = F.col("depth") % (unit * height) == 0
    tops = subtree_totals(inside.where(is_top), paths.where(is_top), height, deepest, unit * height)
    tops = tops.where("depth > 0").select("conv_id", "depth", (band - 1).alias("band"), "n_leaves", "saved_bytes")
    return _added(inside.unionByName(raised(tops)))


def _ending(paths: DataFrame) -> DataFrame:
    """For every node where conversations end, the SHA-256 of their ids in order.

    Ids are first joined to pieces of text by many tasks; then each node's pieces are
    hashed one after another as they stream by.
    """
    names = [*NODE, "first", "ids"]

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in batches for row in zip(*(c.to_pylist() for c in part.columns), strict=True))
        out: list[tuple] = []
        for node, members in groupby(rows, lambda row: row[:3]):
            ids: list[str] = []
            size = 0
            for *_, conv in members:
                if not ids:
                    first = conv
                ids.append(str(conv))
                size += len(ids[-1]) + 1
                if size >= _TEXT_BYTES:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, first, ",".join(ids)), strict=True))])
                    ids, size = [], 0
            if ids:
                out.append((*node, first, ",".join(ids)))
            if len(out) >= 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in batches for row in zip(*(c.to_pylist() for c in part.columns), strict=True))
        out = []
        for node, pieces in groupby(rows, lambda row: row[:3]):
            found = hashlib.sha256()
            for i, (*_, ids) in enumerate(pieces):
                found.update(f"{',' * (i > 0)}{ids}".encode())
            out.append((*node, found.hexdigest()))
            if len(out) >= 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], [*NODE, "ends_sha256"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], [*NODE, "ends_sha256"])

    last = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last")).select("last.*", "conv_id")
    slices = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = last.repartitionByRange(slices, *NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInArrow(join, f"{_ENDS}, first long, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, f"{_ENDS}, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = 16) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by number,
    nulls first, then by role and in a fixed order; null roles and texts count as empty.
    ``conversations`` names further ones (``conv_id``) that have no turns. Rows without a
    conversation id are left out, and without any conversation there is no trie.

    A node is named by ``conv_id``, the smallest conversation that starts with its turns,
    and ``depth``, their number; the root has depth 0 and no parent. ``n_convs`` start with
    these turns, ``n_children`` nodes follow directly and ``n_leaves`` of its subtree have
    none. ``saved_bytes`` is what storing shared turns once saves in the subtree.
    ``ends_sha256`` hashes the ids of the conversations that end here.
    """
    everyone = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    paths = stored(_paths(turns, everyone), "conversation-paths")
    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("above_a").alias("above_a"), F.min("above_b").alias("above_b"),
        ((F.count("*") - 1) * F.min("bytes")).alias("saved_bytes"),
    )
    nodes = stored(nodes, "trie-nodes")
    above = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("above_a").alias("hash_a"), F.col("above_b").alias("hash_b"))
    children = above.groupBy(*NODE).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    nodes = stored(nodes, "trie-nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    values = nodes.select(*NODE, "conv_id", (F.col("n_children") == 0).cast("long").alias("n_leaves"), "saved_bytes")
    totals = subtree_totals(values, paths.select("conv_id", *NODE), height, deepest).drop("conv_id")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("hash_a").alias("above_a"), F.col("hash_b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.drop("saved_bytes").join(parents, ["depth", "above_a", "above_b"], "left").join(totals, NODE).join(_ending(paths), NODE, "left")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", ends)
