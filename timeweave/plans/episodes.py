"""The treatment-episode reconciliation job.

Stages, each a lazy DataFrame so that Catalyst plans the whole job at once:

1. extract the three sources (rejects split off with a reason);
2. harmonise feed and national rows into target codes;
3. merge each of those sources' clusters into envelopes;
4. stack target, merged feed and merged national rows and cluster them together;
5. keep one survivor per cross-source cluster;
6. split survivors into inserts and updates against the stored rows.

Every grouping is by (patient, modality), so the heavy stages shuffle on that key.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.operators.changes import episode_changes
from timeweave.operators.clustering import cluster_ranges
from timeweave.operators.harmonize import harmonize_feed_episodes, harmonize_national_episodes
from timeweave.operators.identity import identity_crosswalk
from timeweave.operators.survivorship import envelope_by_runs, pick_survivor, survivors_by_runs, with_rank, with_touched
from timeweave.schemas import DEFAULT_TOLERANCE_DAYS, EPISODE_COLUMNS
from timeweave.session import computed_once
from timeweave.sources import extracts
from timeweave.sources.lookups import modality_code_lookup, satellite_lookup, unit_id_lookup
from timeweave.sources.tables import Tables

EPISODE_KEY = ["patient_id", "modality"]
COMBINED_COLUMNS = [*EPISODE_COLUMNS, "touched", "rank", "group_id"]

# Survivor order within a cross-source cluster: most trusted source, then most recently
# touched (a row without stamps first), then latest start; then the other columns.
SURVIVOR_ORDER = [
    ("rank", "desc", "last"),
    ("touched", "desc", "first"),
    ("from_date", "desc", "last"),
]


def merge_episodes(harmonized: DataFrame, keys=EPISODE_KEY, days: int = DEFAULT_TOLERANCE_DAYS) -> DataFrame:
    """Collapse each cluster of one source's episodes into its envelope row.

    Every start must be present (the extracts reject rows without one).
    """
    merged = envelope_by_runs(harmonized, keys, EPISODE_COLUMNS, days)
    return merged.withColumn("id", F.lit(None).cast("string")).select(*EPISODE_COLUMNS)


def stack_sources(target: DataFrame, feed: DataFrame, national: DataFrame) -> DataFrame:
    """The three sources' rows in one frame with ``touched`` and ``rank``."""
    stacked = target.select(*EPISODE_COLUMNS).unionByName(feed.select(*EPISODE_COLUMNS)).unionByName(
        national.select(*EPISODE_COLUMNS)
    )
    return with_rank(with_touched(stacked))


def combine_sources(target: DataFrame, feed: DataFrame, national: DataFrame, days: int = DEFAULT_TOLERANCE_DAYS) -> DataFrame:
    """Stack the three sources and cluster them together per (patient, modality).

    Every row is kept, with ``touched``, ``rank`` and the cross-source ``group_id``.
    """
    ranked = stack_sources(target, feed, national)
    clustered = cluster_ranges(ranked, EPISODE_KEY, days=days, tie=["rank", *EPISODE_COLUMNS], undated=False)
    return clustered.select(*COMBINED_COLUMNS)


def episode_survivors(combined: DataFrame) -> DataFrame:
    """One episode per cross-source cluster, inheriting the first stored id."""
    return pick_survivor(combined, EPISODE_KEY, EPISODE_COLUMNS, SURVIVOR_ORDER)


def survivors_of_sources(
    target: DataFrame, feed: DataFrame, national: DataFrame, days: int = DEFAULT_TOLERANCE_DAYS, keep_group: bool = False
) -> DataFrame:
    """``episode_survivors`` of ``combine_sources`` computed from the stacked rows
    directly: picks are combined per distinct range, then per cluster."""
    ranked = stack_sources(target, feed, national)
    return survivors_by_runs(ranked, EPISODE_KEY, EPISODE_COLUMNS, SURVIVOR_ORDER, days, keep_group=keep_group)


@dataclass
class EpisodeJob:
    """All stages of one episode reconciliation run over ``tables``.

    ``crosswalk`` may be passed in so that several jobs share one persisted crosswalk.
    """

    tables: Tables
    crosswalk_df: DataFrame | None = None
    days: int = DEFAULT_TOLERANCE_DAYS
    null_safe: bool = False
    _cache: dict = field(default_factory=dict, repr=False)

    @cached_property
    def crosswalk(self) -> DataFrame:
        if self.crosswalk_df is not None:
            return self.crosswalk_df
        t = self.tables
        return computed_once(identity_crosswalk(t.target_numbers, t.target_people, t.feed_numbers, t.national_patients))

    @cached_property
    def modality_codes(self) -> DataFrame:
        return modality_code_lookup(self.tables.code_maps)

    @cached_property
    def satellites(self) -> DataFrame:
        return satellite_lookup(self.tables.code_maps)

    @cached_property
    def units(self) -> DataFrame:
        return unit_id_lookup(self.tables.unit_groups)

    @cached_property
    def _target(self):
        return extracts.extract_target_episodes(self.tables.target_episodes)

    @cached_property
    def _feed(self):
        return extracts.extract_feed_episodes(self.tables.feed_treatments, self.tables.feed_numbers, self.crosswalk)

    @cached_property
    def _national(self):
        return extracts.extract_national_episodes(self.tables.national_treatments, self.crosswalk)

    @property
    def target_extract(self) -> DataFrame:
        return self._target[0]

    @property
    def feed_extract(self) -> DataFrame:
        return self._feed[0]

    @property
    def national_extract(self) -> DataFrame:
        return self._national[0]

    @property
    def rejects(self) -> DataFrame:
        return self._target[1].unionByName(self._feed[1]).unionByName(self._national[1])

    @cached_property
    def feed_harmonized(self) -> DataFrame:
        return harmonize_feed_episodes(self.feed_extract, self.crosswalk, self.modality_codes, self.satellites, self.units)

    @cached_property
    def national_harmonized(self) -> DataFrame:
        return harmonize_national_episodes(
            self.national_extract, self.crosswalk, self.modality_codes, self.satellites, self.units
        )

    @cached_property
    def feed_merged(self) -> DataFrame:
        return merge_episodes(self.feed_harmonized, days=self.days)

    @cached_property
    def national_merged(self) -> DataFrame:
        return merge_episodes(self.national_harmonized, days=self.days)

    @cached_property
    def combined(self) -> DataFrame:
        return combine_sources(self.target_extract, self.feed_merged, self.national_merged, self.days)

    @cached_property
    def survivors(self) -> DataFrame:
        return survivors_of_sources(self.target_extract, self.feed_merged, self.national_merged, self.days)

    @cached_property
    def changes(self) -> DataFrame:
        return episode_changes(self.survivors, self.target_extract, self.null_safe)


def reconcile_episodes(tables: Tables, crosswalk: DataFrame | None = None, days: int = DEFAULT_TOLERANCE_DAYS) -> DataFrame:
    """The episode change set: one row per insert or update of the stored episodes."""
    return EpisodeJob(tables, crosswalk, days).changes
