"""The transplant reconciliation job.

National records are extracted for linked people at known sites, translated into
target transplant records, and chains of repeats (within 5 days of each other) reduced
to their earliest record. They are stacked with the stored transplants, chained again
per (patient, modality), and the most trusted record of each chain survives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from timeweave.operators.changes import transplant_changes
from timeweave.operators.clustering import cluster_events
from timeweave.operators.harmonize import harmonize_national_transplants
from timeweave.operators.identity import identity_crosswalk
from timeweave.operators.survivorship import events_by_runs, first_in_group, with_rank
from timeweave.schemas import DEFAULT_TOLERANCE_DAYS, TRANSPLANT_COLUMNS
from timeweave.session import computed_once
from timeweave.sources import extracts
from timeweave.sources.lookups import unit_id_lookup
from timeweave.sources.tables import Tables

TRANSPLANT_KEY = ["patient_id", "modality"]
HARMONIZED_COLUMNS = [
    "id",
    "patient_id",
    "modality",
    "date",
    "date_of_failure",
    "source_group_id",
    "transplant_group_id",
    "source_type",
]
EARLIEST_COLUMNS = [*TRANSPLANT_COLUMNS, "transplant_group_id"]
CLUSTERED_COLUMNS = ["patient_id", "modality", "date", "date_of_failure", "transplant_group_id", "group_id"]


def chain_national_transplants(harmonized: DataFrame, days: int = DEFAULT_TOLERANCE_DAYS) -> DataFrame:
    """Chain national records of one (patient, modality) within ``days`` of each other."""
    rows = harmonized.select(*HARMONIZED_COLUMNS)
    tie = [c for c in EARLIEST_COLUMNS if c not in (*TRANSPLANT_KEY, "date")]
    return cluster_events(rows, TRANSPLANT_KEY, "date", days, tie=tie)


def earliest_in_chain(clustered: DataFrame) -> DataFrame:
    """Each chain's earliest record (ties by the other columns, smallest first)."""
    return first_in_group(
        clustered, [*TRANSPLANT_KEY, "group_id"], [("date", "asc", "last")], EARLIEST_COLUMNS
    ).select(*EARLIEST_COLUMNS)


def earliest_national_records(harmonized: DataFrame, days: int = DEFAULT_TOLERANCE_DAYS) -> DataFrame:
    """``earliest_in_chain`` of ``chain_national_transplants`` without the row-level
    chain numbers: picks are combined per distinct date, then per chain."""
    rows = harmonized.select(*EARLIEST_COLUMNS)
    return events_by_runs(rows, TRANSPLANT_KEY, EARLIEST_COLUMNS, [("date", "asc", "last")], "date", days)


def transplant_survivors(target: DataFrame, national: DataFrame, days: int = DEFAULT_TOLERANCE_DAYS) -> DataFrame:
    """One transplant per cross-source chain: the most trusted record, inheriting the
    first stored id. Ties by earlier date, then the other columns; no recency term."""
    stacked = target.select(*TRANSPLANT_COLUMNS).unionByName(national.select(*EARLIEST_COLUMNS), allowMissingColumns=True)
    order = [("rank", "desc", "last"), ("date", "asc", "last")]
    columns = [*EARLIEST_COLUMNS, "rank"]
    picked = events_by_runs(with_rank(stacked), TRANSPLANT_KEY, columns, order, "date", days, id_col="id")
    return picked.select(*TRANSPLANT_COLUMNS)


@dataclass
class TransplantJob:
    """All stages of one transplant reconciliation run over ``tables``."""

    tables: Tables
    crosswalk_df: DataFrame | None = None
    days: int = DEFAULT_TOLERANCE_DAYS

    @cached_property
    def crosswalk(self) -> DataFrame:
        if self.crosswalk_df is not None:
            return self.crosswalk_df
        t = self.tables
        return computed_once(identity_crosswalk(t.target_numbers, t.target_people, t.feed_numbers, t.national_patients))

    @cached_property
    def _target(self):
        return extracts.extract_target_transplants(self.tables.target_transplants)

    @property
    def target_extract(self) -> DataFrame:
        return self._target[0]

    @property
    def rejects(self) -> DataFrame:
        return self._target[1]

    @cached_property
    def national_extract(self) -> DataFrame:
        t = self.tables
        return extracts.extract_national_transplants(t.national_transplants, t.transplant_sites, self.crosswalk)

    @cached_property
    def national_harmonized(self) -> DataFrame:
        hospitals = unit_id_lookup(self.tables.unit_groups, hospitals_only=True)
        return harmonize_national_transplants(self.national_extract, self.crosswalk, hospitals).select(
            *HARMONIZED_COLUMNS
        )

    @cached_property
    def national_clustered(self) -> DataFrame:
        return chain_national_transplants(self.national_harmonized, self.days)

    @cached_property
    def national_merged(self) -> DataFrame:
        return earliest_national_records(self.national_harmonized, self.days)

    @cached_property
    def survivors(self) -> DataFrame:
        return transplant_survivors(self.target_extract, self.national_merged, self.days)

    @cached_property
    def changes(self) -> DataFrame:
        return transplant_changes(self.survivors)


def reconcile_transplants(tables: Tables, crosswalk: DataFrame | None = None) -> DataFrame:
    """The transplant change set: one row per insert or update."""
    return TransplantJob(tables, crosswalk).changes

