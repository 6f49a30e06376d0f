"""Reducing each cluster to one record.

Every pick is an ordinary aggregate: ``min_by`` over a payload struct with an ordering
struct (see ``order_key``). Aggregates combine partially on the map side, so a cluster
holding millions of rows is reduced in every task before the shuffle, and the winner's
columns always come from one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.functions.columns import last_touched, max_open_ended, order_key, source_rank


def first_in_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[tuple[str, str, str]],
    payload: Sequence[str],
    tie_rest: bool = True,
) -> DataFrame:
    """One row per ``group``: the payload of the first row in ``order``.

    With ``tie_rest`` the order is completed by all payload columns in schema order,
    smallest first with nulls last, so that the pick is deterministic.
    """
    spec = list(order)
    if tie_rest:
        named = {c for c, _, _ in spec}
        spec += [(c, "asc", "last") for c in payload if c not in named]
    key = order_key(df, spec)
    picked = df.groupBy(*group).agg(F.min_by(F.struct(*[F.col(c) for c in payload]), key).alias("_w"))
    return picked.select(*group, *[F.col(f"_w.{c}").alias(c) for c in payload if c not in group])


def with_touched(df: DataFrame, created: str = "created_date", modified: str = "modified_date") -> DataFrame:
    """Add ``touched``: the later of the two audit stamps, null when both are null."""
    return df.withColumn("touched", last_touched(created, modified))


def pick_survivor(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[tuple[str, str, str]],
    group: str = "group_id",
    id_col: str = "id",
    keep_group: bool = False,
) -> DataFrame:
    """One row per cluster: the first row in ``order`` (then the other columns, smallest
    first, nulls last) with all its columns, nulls included; ``id_col`` is the first
    non-null id in the same order, so that a winner from another source inherits the id
    of a stored row of its cluster. ``keep_group`` also returns the cluster number.
    """
    keys = list(keys)
    spec = list(order) + [(c, "asc", "last") for c in columns if c not in {o[0] for o in order}]
    key = order_key(df, spec)
    payload = [c for c in columns if c not in keys]
    picked = df.groupBy(*keys, group).agg(
        F.min_by(F.struct(*[F.col(c) for c in payload]), key).alias("_w"),
        F.min_by(F.col(id_col), F.when(F.col(id_col).isNotNull(), key)).alias("_id"),
    )
    out = [F.col(c) if c in keys else (F.col("_id") if c == id_col else F.col(f"_w.{c}")).alias(c) for c in columns]
    return picked.select(*out, *([F.col(group)] if keep_group else []))


def with_rank(df: DataFrame, label: str = "source_type") -> DataFrame:
    """Add ``rank``: the trust rank of the row's source label."""
    return df.withColumn("rank", source_rank(label))


def _pick_aggs(df: DataFrame, payload: Sequence[str], spec, id_col: str | None = None):
    """Aggregates keeping, per group, the first row in ``spec`` order and its key (and
    the first non-null id with its key), so that groups can be combined further."""
    key = order_key(df, spec)
    aggs = [
        F.min_by(F.struct(*[F.col(c) for c in payload]), key).alias("_w"),
        F.min(key).alias("_wk"),
    ]
    if id_col:
        has_id = F.col(id_col).isNotNull()
        aggs += [F.min_by(F.col(id_col), F.when(has_id, key)).alias("_id"), F.min(F.when(has_id, key)).alias("_idk")]
    return aggs


def envelope_by_runs(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    days: int = 5,
    start: str = "from_date",
    end: str = "to_date",
) -> DataFrame:
    """Each range cluster of ``df`` as one row: its envelope with the columns of its most
    recently touched row.

    Each distinct range (run) is reduced first: count, start, end and its most recently
    touched row. The clustering numbers the runs, and each cluster combines its runs'
    partial results (earliest start, open-ended latest end, first winner). Every start
    must be present. The input is read once and every step is a partial aggregate or a
    window over distinct ranges, so hot keys and piles of copies stay cheap.
    """
    from timeweave.operators.clustering import range_runs

    keys = list(keys)
    rows = with_touched(df)
    payload = [c for c in columns if c not in (*keys, start, end)]
    spec = [("touched", "desc", "first"), *[(c, "asc", "last") for c in columns]]
    runs = range_runs(rows, keys, start, end, days, aggs=_pick_aggs(rows, payload, spec))
    merged = runs.groupBy(*keys, "_gid").agg(
        F.min(start).alias(start),
        max_open_ended(end).alias(end),
        F.min_by("_w", "_wk").alias("_w"),
    )
    return merged.select(
        *[F.col(c) if c in (*keys, start, end) else F.col(f"_w.{c}").alias(c) for c in columns]
    )


def survivors_by_runs(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[tuple[str, str, str]],
    days: int = 5,
    start: str = "from_date",
    end: str = "to_date",
    id_col: str = "id",
    keep_group: bool = False,
) -> DataFrame:
    """``pick_survivor`` over the range clusters of ``df``, without a row-level join:
    each distinct range keeps its first row and first non-null id, then each cluster
    keeps the first of its ranges' picks. Every start must be present."""
    from timeweave.operators.clustering import range_runs

    keys = list(keys)
    spec = list(order) + [(c, "asc", "last") for c in columns if c not in {o[0] for o in order}]
    payload = [c for c in columns if c not in keys]
    runs = range_runs(df, keys, start, end, days, aggs=_pick_aggs(df, payload, spec, id_col))
    picked = runs.groupBy(*keys, "_gid").agg(F.min_by("_w", "_wk").alias("_w"), F.min_by("_id", "_idk").alias("_id"))
    out = [F.col(c) if c in keys else (F.col("_id") if c == id_col else F.col(f"_w.{c}")).alias(c) for c in columns]
    return picked.select(*out, *([F.col("_gid").alias("group_id")] if keep_group else []))


def events_by_runs(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[tuple[str, str, str]],
    date: str = "date",
    days: int = 5,
    id_col: str | None = None,
) -> DataFrame:
    """One row per chain of events: the first row in ``order`` (then the other columns,
    smallest first, nulls last), with ``id_col`` the first non-null id in that order.

    Dated events are reduced per distinct date first and chains combine those partial
    picks; an undated event is a chain of its own and is returned as it is.
    """
    from timeweave.operators.clustering import event_runs

    keys = list(keys)
    spec = list(order) + [(c, "asc", "last") for c in columns if c not in {o[0] for o in order}]
    payload = [c for c in columns if c not in keys]
    runs = event_runs(df, keys, date, days, aggs=_pick_aggs(df, payload, spec, id_col))
    aggs = [F.min_by("_w", "_wk").alias("_w")]
    if id_col:
        aggs.append(F.min_by("_id", "_idk").alias("_id"))
    picked = runs.groupBy(*keys, "_gid").agg(*aggs)
    out = [
        F.col(c) if c in keys else (F.col("_id") if c == id_col else F.col(f"_w.{c}")).alias(c) for c in columns
    ]
    undated = df.where(F.col(date).isNull()).select(*columns)
    return picked.select(*out).unionByName(undated)
