"""Clustering of date ranges and point events that describe the same fact.

All three clusterings number clusters densely from 0 within each key. They share one
plan shape, chosen for skewed data: rows are first collapsed to their distinct
``(key, start, end)`` values with a partial (map-side) aggregate, the per-key windows
run over those distinct values, and the cluster numbers are joined back to the rows.
Identical ranges always fall into the same cluster, so the collapse is exact, and the
per-key window work is bounded by the number of distinct ranges of a key (at most the
calendar, whatever the row count) instead of by its rows. A key or a group of copies
that holds a large share of all rows is therefore never sorted as a whole in one task;
the join back is an ordinary equi-join whose skewed partitions adaptive execution
splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeweave.functions.columns import ranges_near
from timeweave.session import computed_once

_UNBOUNDED_END = "9999-12-31"


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where null equals null (keys such as a null modality).

    Spark plans ``<=>`` keys as ordinary hash or sort-merge join keys.
    """
    renamed = right.select(
        *[F.col(c).alias(f"__r_{c}") for c in on], *[c for c in right.columns if c not in on]
    )
    cond = [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in on]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{c}" for c in on])


def number_in_order(df: DataFrame, keys: Sequence[str], tie: Sequence[str], base: Column, out: str) -> DataFrame:
    """Number the rows of each key ``base``, ``base + 1``, ... in ``tie`` order (nulls
    last; rows equal on ``tie`` in the order of their other columns).

    Identical rows are first collapsed to one row with a copy count by a partial
    aggregate; a pile of copies is numbered by expanding its count into consecutive
    numbers. With a shared work folder the distinct rows are range-partitioned on
    (key, order), so one key's rows may span several slices, and the slice of each row
    is pinned by a checkpoint. A row's number is then its position within its slice
    plus the rows of its key in earlier slices, so no task ever orders a whole key.
    """
    keys = list(keys)
    columns = df.columns
    rest = [c for c in columns if c not in (*keys, *tie)]
    sort = [F.col(c).asc_nulls_last() for c in (*tie, *rest)]
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    earlier = Window.unboundedPreceding, -1
    spark = df.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counted.repartitionByRange(slices, *[F.col(k).asc_nulls_first() for k in keys], *sort)
    ranged = computed_once(ranged.withColumn("_slice", F.spark_partition_id()))
    totals = ranged.groupBy(*keys, "_slice").agg(F.sum("_copies").alias("_n"))
    across = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*earlier)
    totals = totals.select(*keys, "_slice", F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_slice").orderBy(*sort).rowsBetween(*earlier)
    ranged = ranged.withColumn("_inside", F.coalesce(F.sum("_copies").over(within), F.lit(0)))
    counted = null_safe_join(ranged, totals, [*keys, "_slice"])
    counted = counted.withColumn("_before", F.col("_offset") + F.col("_inside"))
    counted = counted.drop("_slice", "_offset", "_inside")
    rows = counted.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    rows = rows.withColumn(out, (base + F.col("_before") + F.col("_copy")).cast("bigint"))
    return rows.drop("_copies", "_before", "_copy")


def range_runs(
    df: DataFrame,
    keys: Sequence[str],
    start: str = "from_date",
    end: str = "to_date",
    days: int = 5,
    head: Sequence[str] | None = None,
    aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per distinct ``(keys, start, end)`` with the clustering state of the
    first such row in the clustering order, plus the aggregates ``aggs`` over the run.

    Orders within a key: the first by start ascending then end descending, nulls first
    in both; the second by end ascending nulls last, ties by the first. ``_pf`` is the
    previous start in the first order, ``_pt`` the last non-null end before the row in
    the second order, or the next row's end there when none exists. ``_near`` is the
    range test against them and ``_gid`` the cluster number of the run's first row.
    Copies of a range with both bounds null each start their own cluster; ``_gid`` is
    the number of the first copy and the others follow it.

    ``head`` names tie columns; when given, ``_head`` holds the smallest tie value of
    the run, which identifies its first row.
    """
    keys = list(keys)
    run_aggs = [F.count(F.lit(1)).alias("_n"), *aggs]
    if head:
        run_aggs.append(F.min(F.struct(*[F.col(c) for c in head])).alias("_head"))
    runs = df.groupBy(*keys, start, end).agg(*run_aggs)

    by_start = Window.partitionBy(*keys).orderBy(F.col(start).asc_nulls_first(), F.col(end).desc_nulls_first())
    by_end = Window.partitionBy(*keys).orderBy(F.col(end).asc_nulls_last(), F.col(start).asc_nulls_first())
    before = by_end.rowsBetween(Window.unboundedPreceding, -1)
    running = by_start.rowsBetween(Window.unboundedPreceding, 0)

    both_null = F.col(start).isNull() & F.col(end).isNull()
    runs = (
        runs.withColumn("_pf", F.lag(start).over(by_start))
        .withColumn("_first", F.row_number().over(by_start) == 1)
        .withColumn("_prev_end", F.last(end, ignorenulls=True).over(before))
        .withColumn("_next_end", F.lead(end).over(by_end))
    )
    # with copies, the row after the first copy in the second order is another copy
    fallback = F.when(F.col("_n") > 1, F.col(end)).otherwise(F.col("_next_end"))
    runs = runs.withColumn("_pt", F.coalesce(F.col("_prev_end"), fallback))
    runs = runs.withColumn("_near", ranges_near(start, end, "_pf", "_pt", days))
    flag = F.when(F.col("_first") | F.coalesce(F.col("_near"), F.lit(False)), 0).otherwise(1)
    extra = F.when(both_null, F.col("_n") - 1).otherwise(0)
    runs = runs.withColumn("_extra", extra).withColumn("_flag", flag)
    runs = runs.withColumn("_cum", F.sum(F.col("_flag") + F.col("_extra")).over(running))
    runs = runs.withColumn("_gid", (F.col("_cum") - F.col("_extra")).cast("bigint"))
    return runs.drop("_first", "_next_end", "_extra", "_flag", "_cum")


def cluster_ranges(
    df: DataFrame,
    keys: Sequence[str],
    start: str = "from_date",
    end: str = "to_date",
    days: int = 5,
    tie: Sequence[str] | None = None,
    out: str = "group_id",
    undated: bool = True,
) -> DataFrame:
    """Add a cluster number ``out`` grouping overlapping or nearby ranges per key.

    A row continues the previous row's cluster (start ascending, end descending, nulls
    first) when ``ranges_near`` holds against the previous start and the last earlier
    end in end order; see ``range_runs``. This is not the textbook interval merge: a
    range nested in a long one can start a new cluster, and a null end is not open here.
    Every input row is kept. Copies whose bounds are both null each form their own
    cluster, numbered in ``tie`` order; pass ``undated=False`` when the input cannot
    hold such rows (every start present), which saves that branch of the plan.
    """
    keys = list(keys)
    tie = list(tie or [c for c in df.columns if c not in (*keys, start, end)])
    runs = range_runs(df, keys, start, end, days).select(*keys, start, end, "_gid")
    if not undated:
        rows = null_safe_join(df, runs, [*keys, start, end])
        return rows.withColumnRenamed("_gid", out)
    both_null = F.col(start).isNull() & F.col(end).isNull()

    dated = null_safe_join(df.where(~both_null), runs, [*keys, start, end])
    dated = dated.withColumnRenamed("_gid", out)

    blank = null_safe_join(df.where(both_null), runs.where(both_null), [*keys, start, end])
    blank = number_in_order(blank, keys, tie, F.col("_gid"), out).drop("_gid")
    return dated.unionByName(blank)


def range_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    start: str = "from_date",
    end: str = "to_date",
    days: int = 5,
    tie: Sequence[str] = ("id",),
) -> DataFrame:
    """Per row, the neighbour values the range clustering compares it with.

    Adds ``prev_from`` and ``prev_to`` (the previous start and the last earlier end, as
    in ``range_runs``) and ``near``, the three-valued range test. ``tie`` must identify
    rows among copies of one range (a unique id).
    """
    keys = list(keys)
    tie = list(tie)
    runs = range_runs(df, keys, start, end, days, head=tie)
    runs = runs.select(*keys, start, end, "_pf", "_pt", "_near", "_prev_end", "_head")
    rows = null_safe_join(df, runs, [*keys, start, end])
    is_head = F.struct(*[F.col(c) for c in tie]) == F.col("_head")
    # a later copy follows an identical range in both orders
    copy_prev_to = F.when(F.col(end).isNotNull(), F.col(end)).otherwise(F.col("_prev_end"))
    rows = rows.withColumn("prev_from", F.when(is_head, F.col("_pf")).otherwise(F.col(start)))
    rows = rows.withColumn("prev_to", F.when(is_head, F.col("_pt")).otherwise(copy_prev_to))
    rows = rows.withColumn(
        "near", F.when(is_head, F.col("_near")).otherwise(ranges_near(start, end, "prev_from", "prev_to", days))
    )
    return rows.drop("_pf", "_pt", "_near", "_prev_end", "_head")


def cluster_ranges_textbook(
    df: DataFrame,
    keys: Sequence[str],
    start: str = "from_date",
    end: str = "to_date",
    days: int = 5,
    out: str = "group_id",
) -> DataFrame:
    """Classic interval merge: maximal chains of ranges within ``days`` of each other.

    A null end is unbounded; rows without a start are left out. Two ranges link when
    the later start is at most ``days`` after the earlier end; clusters are the
    connected chains, numbered by their earliest start. Nested ranges share a cluster.
    """
    keys = list(keys)
    rows = df.where(F.col(start).isNotNull())
    runs = rows.groupBy(*keys, start, end).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*keys).orderBy(F.col(start).asc(), F.col(end).desc_nulls_first())
    reach = F.coalesce(F.col(end), F.lit(_UNBOUNDED_END).cast("date"))
    prev_reach = F.max(reach).over(order.rowsBetween(Window.unboundedPreceding, -1))
    flag = F.when(prev_reach.isNull(), 0).when(F.datediff(F.col(start), prev_reach) > days, 1).otherwise(0)
    runs = runs.withColumn("_flag", flag)
    runs = runs.withColumn(
        out, F.sum("_flag").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint")
    )
    return null_safe_join(rows, runs.select(*keys, start, end, out), [*keys, start, end])


def event_runs(
    df: DataFrame,
    keys: Sequence[str],
    date: str = "date",
    days: int = 5,
    aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per distinct dated ``(keys, date)`` with its chain number ``_gid`` and the
    aggregates ``aggs`` over its rows. Rows without a date are not included."""
    keys = list(keys)
    runs = df.where(F.col(date).isNotNull()).groupBy(*keys, date).agg(F.count(F.lit(1)).alias("_n"), *aggs)
    order = Window.partitionBy(*keys).orderBy(F.col(date).asc())
    prev = F.lag(date).over(order)
    flag = F.when(prev.isNull(), 0).when(F.datediff(F.col(date), prev) > days, 1).otherwise(0)
    runs = runs.withColumn("_flag", flag)
    runs = runs.withColumn("_gid", F.sum("_flag").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"))
    return runs.drop("_flag")


def cluster_events(
    df: DataFrame,
    keys: Sequence[str],
    date: str = "date",
    days: int = 5,
    tie: Sequence[str] | None = None,
    out: str = "group_id",
) -> DataFrame:
    """Chain point events per key: an event joins its predecessor's cluster (date
    ascending, nulls last) when both dates are present and at most ``days`` apart.

    Chains have no length limit. An event without a date stands alone; such events are
    numbered after the dated ones, in ``tie`` order (default: the other columns).
    """
    keys = list(keys)
    tie = list(tie or [c for c in df.columns if c not in (*keys, date)])
    dated_rows = df.where(F.col(date).isNotNull())
    runs = event_runs(df, keys, date, days)
    dated = null_safe_join(dated_rows, runs.select(*keys, date, "_gid"), [*keys, date])
    dated = dated.withColumnRenamed("_gid", out)

    next_free = runs.groupBy(*keys).agg((F.max("_gid") + 1).alias("_base"))
    undated = null_safe_join(df.where(F.col(date).isNull()), next_free, keys, "left")
    undated = number_in_order(undated, keys, tie, F.coalesce(F.col("_base"), F.lit(0)), out)
    return dated.unionByName(undated.drop("_base"))
