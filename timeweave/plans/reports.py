"""Reports built on the sources and on the reconciled timeline.

Each report is one DataFrame plan. Where a report needs per-key ordering, rows are
first reduced to distinct values (ranges, dates), so that the ordered work per key is
bounded by the calendar rather than by the row count of a hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeweave.functions.columns import max_open_ended, order_key
from timeweave.operators.clustering import null_safe_join
from timeweave.plans.episodes import EPISODE_KEY, SURVIVOR_ORDER
from timeweave.schemas import EPISODE_COLUMNS, FEED_LABEL, NATIONAL_LABEL
from timeweave.operators.survivorship import pick_survivor
from timeweave.sources.lookups import modality_code_lookup

_FAR_FUTURE = "9999-12-31"


def patient_last_treatment_end(target_episodes: DataFrame) -> DataFrame:
    """Per stored (patient, modality): first start, last end (null while any episode is
    open), whether one is open, and the number of episodes."""
    return target_episodes.groupBy("patient_id", "modality").agg(
        F.min("from_date").alias("first_start"),
        max_open_ended("to_date").alias("last_end"),
        F.bool_or(F.col("to_date").isNull()).alias("open"),
        F.count(F.lit(1)).alias("episodes"),
    )


def episode_length_quantiles(target_episodes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of closed episode length per modality.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy of the group's size), merged across tasks like any partial aggregate.
    """
    closed = target_episodes.where(F.col("from_date").isNotNull() & F.col("to_date").isNotNull())
    closed = closed.withColumn("_len", F.datediff("to_date", "from_date"))
    stats = closed.groupBy("modality").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.percentile_approx("_len", [0.5, 0.9], accuracy).alias("_q"),
    )
    return stats.select(
        "modality",
        "episodes",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def patients_per_unit(feed_treatments: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct patients per feed unit and calendar year.

    Each (unit, year) keeps a DataSketches HLL sketch of ``2**lg_config_k`` buckets,
    merged partially across tasks like any aggregate. Small groups are held as exact
    lists of hashed ids, so they count exactly. Large groups have a relative standard
    error of about ``1.04 / sqrt(2**lg_config_k)`` (0.8% at the default). Spark's
    HyperLogLog++ is not used here: in small groups, ids that share a register are
    lost, an error of several percent.
    """
    rows = feed_treatments.where(F.col("fromtime").isNotNull())
    sketches = rows.groupBy(
        F.col("healthcarefacilitycode").alias("unit_code"), F.year("fromtime").alias("year")
    ).agg(F.hll_sketch_agg("pid", lg_config_k).alias("_sketch"))
    return sketches.select("unit_code", "year", F.hll_sketch_estimate("_sketch").cast("double").alias("patients"))


def late_feed_arrivals(feed_treatments: DataFrame, lag_days: int = 365) -> DataFrame:
    """Feed treatments recorded more than ``lag_days`` days after their start."""
    rows = feed_treatments.where(F.col("fromtime").isNotNull()).select(
        "id",
        "pid",
        F.to_date("fromtime").alias("from_date"),
        F.to_date("creation_date").alias("created"),
    )
    rows = rows.withColumn("lag", F.datediff("created", "from_date"))
    return rows.where(F.col("lag") > lag_days)


def source_agreement(combined: DataFrame) -> DataFrame:
    """Cross-source clusters counted by which sources contributed to them.

    Stored rows are the ones with an id; merged feed and national rows have none and
    carry their source label.
    """
    flags = combined.groupBy(*EPISODE_KEY, "group_id").agg(
        F.bool_or(F.col("id").isNotNull()).alias("has_target"),
        F.bool_or(F.col("id").isNull() & (F.col("source_type") == FEED_LABEL)).alias("has_feed"),
        F.bool_or(F.col("id").isNull() & (F.col("source_type") == NATIONAL_LABEL)).alias("has_national"),
    )
    return flags.groupBy("has_target", "has_feed", "has_national").agg(F.count(F.lit(1)).alias("clusters"))


def duplicate_stored_episodes(combined: DataFrame) -> DataFrame:
    """Stored episodes sharing a cross-source cluster with another stored row, with
    ``kept`` marking the id that survivorship keeps."""
    key = order_key(combined, [*SURVIVOR_ORDER, *[(c, "asc", "last") for c in EPISODE_COLUMNS]])
    clusters = combined.groupBy(*EPISODE_KEY, "group_id").agg(
        F.count("id").alias("_ids"),
        F.min_by(F.col("id"), F.when(F.col("id").isNotNull(), key)).alias("_kept_id"),
    )
    clusters = clusters.where(F.col("_ids") >= 2)
    stored = combined.where(F.col("id").isNotNull()).select("id", *EPISODE_KEY, "group_id")
    rows = null_safe_join(stored, clusters, [*EPISODE_KEY, "group_id"])
    return rows.select("id", *EPISODE_KEY, "group_id", (F.col("id") == F.col("_kept_id")).alias("kept"))


def unmapped_codes(tables) -> DataFrame:
    """Source codes the lookups cannot translate, with the number of rows carrying each.

    Kinds: ``modality`` (no registry code entry), ``unit`` (no unit id through the
    satellite chain) and ``site`` (no transplant site of that name). A null code is one
    row with a null code.
    """
    from timeweave.operators.harmonize import recode_unit_chain
    from timeweave.sources.lookups import satellite_lookup, unit_id_lookup

    t = tables
    modality = t.feed_treatments.select(F.col("admitreasoncode").alias("code")).unionByName(
        t.national_treatments.select(F.col("treatment_modality").alias("code"))
    )
    known = modality_code_lookup(t.code_maps).select(F.col("registry_code").alias("_known"))
    modality = modality.join(known, F.col("code") == F.col("_known"), "left_anti").withColumn("kind", F.lit("modality"))

    units = t.feed_treatments.select(F.col("healthcarefacilitycode").alias("code")).unionByName(
        t.national_treatments.select(F.col("treatment_centre").alias("code"))
    )
    chain = recode_unit_chain(
        t.feed_treatments, t.national_treatments, satellite_lookup(t.code_maps), unit_id_lookup(t.unit_groups)
    )
    resolved = chain.where("resolved").select(F.col("code").alias("_known"))
    units = units.join(resolved, F.col("code") == F.col("_known"), "left_anti").withColumn("kind", F.lit("unit"))

    sites = t.national_transplants.select(F.col("transplant_unit").alias("code"))
    names = t.transplant_sites.select(F.col("site_name").alias("_known"))
    sites = sites.join(names, F.col("code") == F.col("_known"), "left_anti").withColumn("kind", F.lit("site"))

    rows = modality.unionByName(units).unionByName(sites)
    return rows.groupBy("kind", "code").agg(F.count(F.lit(1)).alias("rows"))


def unlinked_national_people(tables, crosswalk: DataFrame) -> DataFrame:
    """National registrations with treatments or transplants that match no target
    patient, with their row counts in each table."""
    t = tables
    treatments = t.national_treatments.groupBy("rr_no").agg(F.count(F.lit(1)).alias("treatments"))
    transplants = t.national_transplants.groupBy("rr_no").agg(F.count(F.lit(1)).alias("transplants"))
    both = treatments.join(transplants, "rr_no", "full")
    linked = crosswalk.where(F.col("national_id").isNotNull()).select(F.col("national_id").alias("_linked")).distinct()
    both = both.join(linked, F.col("rr_no") == F.col("_linked"), "left_anti")
    return both.select(
        F.col("rr_no").alias("national_id"),
        F.coalesce("treatments", F.lit(0)).cast("bigint").alias("treatments"),
        F.coalesce("transplants", F.lit(0)).cast("bigint").alias("transplants"),
    )


def timeline_gaps(survivors: DataFrame, min_days: int = 30) -> DataFrame:
    """Uncovered stretches of at least ``min_days`` days between a patient's first and
    last start, across all modalities. Time after the last start is not a gap.

    A range that ends before it starts covers nothing, but where it is the first or last
    one of a patient its start still bounds the history.
    """
    end = F.coalesce("to_date", F.lit(_FAR_FUTURE).cast("date"))
    ranges = survivors.where(F.col("from_date").isNotNull()).select("patient_id", "from_date", end.alias("_end")).distinct()
    whole = Window.partitionBy("patient_id")
    bound = F.col("from_date").isin(F.min("from_date").over(whole), F.max("from_date").over(whole))
    ranges = ranges.withColumn("_bound", bound).where(F.col("_bound") | (F.col("from_date") <= F.col("_end")))
    ranges = ranges.withColumn("_end", F.greatest("from_date", "_end"))
    order = whole.orderBy("from_date", F.col("_end").desc())
    reach = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gaps = ranges.withColumn("_reach", reach).where(F.datediff("from_date", "_reach") > 1)
    gaps = gaps.select(
        "patient_id",
        F.date_add("_reach", 1).alias("gap_start"),
        F.date_sub("from_date", 1).alias("gap_end"),
    ).withColumn("days", F.datediff("gap_end", "gap_start") + 1)
    return gaps.where(F.col("days") >= min_days)


def time_on_modality(survivors: DataFrame, as_of: str = "2026-06-30") -> DataFrame:
    """Distinct calendar days each patient spent on each modality up to ``as_of``;
    days covered by two survivors count once, and keys with no day give 0."""
    keys = ["patient_id", "modality"]
    last = F.lit(as_of).cast("date")
    end = F.least(F.coalesce("to_date", last), last)
    # A range without days ends on the day before it starts, so it adds none.
    ranges = survivors.select(*keys, "from_date", F.greatest(end, F.date_sub("from_date", 1)).alias("_end")).distinct()
    order = Window.partitionBy(*keys).orderBy("from_date", F.col("_end").desc())
    reach = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    added = F.greatest(F.lit(0), F.datediff("_end", F.greatest(F.date_sub("from_date", 1), reach)))
    counted = ranges.withColumn("_days", F.when(F.col("from_date").isNotNull(), added).otherwise(0))
    return counted.groupBy(*keys).agg(F.sum("_days").cast("bigint").alias("days"))


def modality_transitions(survivors: DataFrame) -> DataFrame:
    """How often patients move from one modality to the next in the reconciled timeline.

    Each patient's episodes with a known modality are ordered by start, then end (open
    last), then modality. Every consecutive pair with different modalities is one
    transition. The result counts transitions and distinct patients per
    (from_modality, to_modality). The window is per patient over survivors, which are
    already reduced to one row per cluster, so a patient's ordered work is bounded by
    their reconciled episodes, not by the source rows behind them.
    """
    rows = survivors.where(
        F.col("patient_id").isNotNull() & F.col("modality").isNotNull() & F.col("from_date").isNotNull()
    ).select("patient_id", "modality", "from_date", "to_date")
    order = Window.partitionBy("patient_id").orderBy(
        F.col("from_date").asc(), F.col("to_date").asc_nulls_last(), F.col("modality").asc()
    )
    moves = rows.withColumn("to_modality", F.lead("modality").over(order))
    moves = moves.where(F.col("to_modality").isNotNull() & (F.col("to_modality") != F.col("modality")))
    # A patient's first such move counts the patient, so no task remembers who was counted.
    alike = Window.partitionBy("patient_id", "modality", "to_modality").orderBy("from_date")
    moves = moves.withColumn("_first", F.row_number().over(alike) == 1)
    return moves.groupBy(F.col("modality").alias("from_modality"), "to_modality").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_if("_first").alias("patients")
    )


def modality_census(
    survivors: DataFrame, first: dt.date = dt.date(2000, 1, 1), last: dt.date = dt.date(2026, 6, 1)
) -> DataFrame:
    """Distinct patients on each modality on the first day of each month.

    Each survivor is expanded into the month starts it covers (bounded by the report
    period) that no earlier one of the same patient and modality covers. A plain count per
    month then counts everybody once, and no task has to remember who was counted.
    """
    lo, hi = F.lit(first), F.lit(last)
    start = F.col("from_date")
    month_start = F.when(F.dayofmonth(start) == 1, start).otherwise(F.add_months(F.trunc(start, "month"), 1))
    begin = F.greatest(month_start, lo)
    finish = F.least(F.coalesce(F.col("to_date"), hi), hi)
    rows = survivors.where(F.col("patient_id").isNotNull() & F.col("modality").isNotNull() & start.isNotNull())
    rows = rows.select("patient_id", "modality", begin.alias("_b"), finish.alias("_e")).where(F.col("_b") <= F.col("_e"))
    earlier = Window.partitionBy("patient_id", "modality").orderBy("_b", "_e").rowsBetween(Window.unboundedPreceding, -1)
    uncounted = F.add_months(F.trunc(F.max("_e").over(earlier), "month"), 1)
    rows = rows.withColumn("_b", F.greatest("_b", uncounted)).where(F.col("_b") <= F.col("_e"))
    months = rows.select("modality", F.explode(F.sequence("_b", "_e", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.groupBy("month", "modality").agg(F.count("*").alias("patients"))


def survivors_with_group(combined: DataFrame) -> DataFrame:
    """Survivors as ``episode_survivors`` picks them, keeping the cluster number."""
    return pick_survivor(combined, EPISODE_KEY, EPISODE_COLUMNS, SURVIVOR_ORDER, keep_group=True)


def role_condition(role: str):
    """Which combined rows came from a role: stored rows have ids, merged rows carry the
    feed or national label."""
    if role == "target":
        return F.col("id").isNotNull()
    label = FEED_LABEL if role == "feed" else NATIONAL_LABEL
    return F.col("id").isNull() & (F.col("source_type") == label)


COMPARISON_NEW_COLUMNS = ["new_from_date", "new_to_date", "new_source_type"]


def blank_repeated_new_values(report: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the ``new_*`` values on the first row of each ``keys`` group only.

    Rows are ordered by ``old_from_date``, then ``old_to_date`` (nulls first), then
    ``new_from_date`` and the remaining columns. A window per group would put a whole
    group into one task, so identical rows are first collapsed to one row with a copy
    count, each group's first row is found with a partial aggregate, and the copies
    are expanded again: one copy of the first row keeps its values and every other row
    shows nulls.
    """
    columns = report.columns
    counted = report.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    first = ["old_from_date", "old_to_date", "new_from_date"]
    rest = [c for c in columns if c not in (*keys, *first)]
    order = order_key(counted, [(c, "asc", "first") for c in [*first, *rest]])
    counted = counted.withColumn("_order", order)
    heads = counted.groupBy(*keys).agg(F.min("_order").alias("_head"))
    rows = null_safe_join(counted, heads, keys)
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    shown = (F.col("_order") == F.col("_head")) & (F.col("_copy") == 1)
    rows = rows.select(
        *[F.when(shown, F.col(c)).alias(c) if c in COMPARISON_NEW_COLUMNS else F.col(c) for c in columns]
    )
    return rows


def episode_comparison(
    combined: DataFrame, roles=("target", "feed", "national"), blank_repeats: bool = True
) -> DataFrame:
    """Audit table: each source's reduced rows next to the survivor of their cluster.

    For each role, its reduced rows (as they entered the cross-source clustering) are
    shown with the survivor of the cluster they fell into; survivors of clusters the
    role did not contribute to appear once with empty ``old_*`` columns. Rows are
    aligned by cluster, so the table grows with the rows compared, never with their
    pairs within a (patient, modality) key. With ``blank_repeats`` each survivor's
    ``new_*`` values show once per role, on the first row of its cluster, as in a
    printed review sheet.
    """
    survivor_rows = survivors_with_group(combined).select(
        *EPISODE_KEY,
        "group_id",
        F.col("from_date").alias("new_from_date"),
        F.col("to_date").alias("new_to_date"),
        F.col("source_type").alias("new_source_type"),
    )
    parts = []
    for role in roles:
        tagged = combined.where(role_condition(role)).select(
            *EPISODE_KEY,
            "group_id",
            F.col("from_date").alias("old_from_date"),
            F.col("to_date").alias("old_to_date"),
            F.col("source_type").alias("old_source_type"),
        )
        keys = [*EPISODE_KEY, "group_id"]
        right = survivor_rows.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "new_from_date", "new_to_date", "new_source_type")
        cond = [tagged[k].eqNullSafe(right[f"_s_{k}"]) for k in keys]
        joined = tagged.join(right, cond, "full").select(
            *[F.when(F.col("old_source_type").isNotNull() | F.col(f"_s_{k}").isNull(), F.col(k)).otherwise(F.col(f"_s_{k}")).alias(k) for k in keys],
            "old_from_date", "old_to_date", "old_source_type", "new_from_date", "new_to_date", "new_source_type",
        )
        parts.append(joined.withColumn("role", F.lit(role)))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    if blank_repeats:
        result = blank_repeated_new_values(result, ["role", *EPISODE_KEY, "group_id"])
    return result.select(
        "role", *EPISODE_KEY, "old_from_date", "old_to_date", "old_source_type", *COMPARISON_NEW_COLUMNS,
    )


def feed_completeness(feed_treatments: DataFrame, as_of: dt.date = dt.date(2026, 6, 30), horizon: int = 120) -> DataFrame:
    """Per start month, the feed treatments that arrived and how many to expect in the end.

    The delay of a treatment is counted in calendar months from its start to its message. How
    much earlier months grew from each delay to the next (chain ladder) tells how much a
    month of a given age still grows. Treatments without both times, later than ``as_of`` or
    delayed by more than ``horizon`` months are left out. Only the first step reads rows; all
    others work on counts per month and delay.
    """
    def month_number(c):
        return F.year(c) * 12 + F.month(c)

    start, arrival = F.to_date("fromtime"), F.to_date("creation_date")
    counted = feed_treatments.where((start <= F.lit(as_of)) & (arrival <= F.lit(as_of)))
    delay = F.greatest(month_number(arrival) - month_number(start), F.lit(0))
    counts = counted.groupBy(F.trunc(start, "month").alias("month"), delay.alias("delay")).agg(F.count("*").alias("n"))
    age = F.least(F.lit(as_of.year * 12 + as_of.month) - month_number("month"), F.lit(horizon))
    counts = counts.where(F.col("delay") <= horizon).withColumn("age", age)

    # a count belongs to the totals of all delays from one before its own to the last its month has seen
    seen = counts.withColumn("first", F.greatest(F.col("delay") - 1, F.lit(0))).where("first < age")
    seen = seen.withColumn("step", F.explode(F.sequence("first", F.col("age") - 1)))
    growth = seen.groupBy("step").agg((F.sum("n") / F.sum(F.when(F.col("delay") <= F.col("step"), F.col("n")))).alias("growth"))

    months = counts.groupBy("month", "age").agg(F.sum("n").alias("arrived"))
    steps = months.withColumn("step", F.explode_outer(F.when(F.col("age") < horizon, F.sequence("age", F.lit(horizon - 1)))))
    factor = F.product(F.coalesce("growth", F.lit(1.0)))
    expected = steps.join(growth, "step", "left").groupBy("month", "arrived").agg((F.col("arrived") * factor).alias("expected"))
    return expected.select("month", "arrived", "expected", (F.col("arrived") / F.col("expected")).alias("completeness"))
