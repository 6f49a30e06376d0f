"""Ready-to-run jobs: one function per query, each taking a session and the folder that
holds the source tables, and returning a DataFrame.

These are the library's entry points for scheduled runs and ad-hoc use. Jobs that
write (upserts, snapshots, the quarantine, the persisted crosswalk) write below the
session's shared work folder (``spark.checkpoint.dir``), in a sub-folder named after the
source folder, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeweave.functions.columns import source_rank as rank_of
from timeweave.operators import clustering, identity
from timeweave.operators.changes import fill_audit_times as stamp_changes
from timeweave.operators.changes import updates_diff
from timeweave.operators.components import identity_components as link_components
from timeweave.operators.harmonize import recode_unit_chain as unit_chain_report
from timeweave.operators.quality import label_unknown, violation_counts
from timeweave.plans import histories, reports
from timeweave.plans.episodes import EpisodeJob, merge_episodes
from timeweave.plans.lineage import episode_lineage as trace_rows
from timeweave.plans.run import RunResult, change_report
from timeweave.plans.run import reconcile_all as run_all
from timeweave.plans.transplants import CLUSTERED_COLUMNS, TransplantJob
from timeweave.plans.updates import bring_up_to_date
from timeweave.session import computed_once, work_dir
from timeweave.sinks import changes as change_sinks
from timeweave.sinks.audit import new_run_dir, write_quarantine
from timeweave.sinks.versioned import commit_version, content_fingerprint
from timeweave.sources import extracts, lookups
from timeweave.sources.tables import Tables

TARGET_KEY = ["patient_id", "modality"]


def dataset_root(spark: SparkSession, base: str) -> str:
    """Folder under the shared work folder for tables derived from ``base``."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/timeweave/{tag}"


# Clustering of stored episodes -------------------------------------------------------

def cluster_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Cluster numbers of stored episodes per (patient, modality), 5-day tolerance."""
    rows = Tables(spark, base).target_episodes.select("id", "patient_id", "modality", "from_date", "to_date")
    return clustering.cluster_ranges(rows, TARGET_KEY, days=5, tie=["id"])


def cluster_ranges_textbook(spark: SparkSession, base: str) -> DataFrame:
    """Stored episodes merged into maximal chains, open ends unbounded."""
    rows = Tables(spark, base).target_episodes.select("id", "patient_id", "modality", "from_date", "to_date")
    out = clustering.cluster_ranges_textbook(rows, TARGET_KEY, days=5)
    return out.select("id", "patient_id", "modality", "group_id")


def episode_neighbour_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per stored episode, the neighbour values of the clustering and the range test."""
    rows = Tables(spark, base).target_episodes.select("id", "patient_id", "modality", "from_date", "to_date")
    out = clustering.range_neighbours(rows, TARGET_KEY, days=5, tie=["id"])
    return out.select("id", "prev_from", "prev_to", "near")


def patient_last_treatment_end(spark: SparkSession, base: str) -> DataFrame:
    """Per stored (patient, modality): first start, last end, open flag, episode count."""
    return reports.patient_last_treatment_end(Tables(spark, base).target_episodes)


def approx_episode_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of closed episode length per modality."""
    return reports.episode_length_quantiles(Tables(spark, base).target_episodes)


# Identity ---------------------------------------------------------------------------

def _crosswalk(t: Tables) -> DataFrame:
    return identity.identity_crosswalk(t.target_numbers, t.target_people, t.feed_numbers, t.national_patients)


def identity_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    """The identity crosswalk, persisted as a table for later runs and read back."""
    crosswalk = _crosswalk(Tables(spark, base))
    path = f"{dataset_root(spark, base)}/crosswalk/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    crosswalk.write.mode("errorifexists").parquet(path)
    return spark.read.schema(crosswalk.schema).parquet(path)


def spread_identifiers(spark: SparkSession, base: str) -> DataFrame:
    """Target patients' national numbers, one column per identifier kind."""
    t = Tables(spark, base)
    return identity.spread_identifiers(t.target_numbers, t.target_people)


def link_feed_by_target_id(spark: SparkSession, base: str) -> DataFrame:
    """Feed person ids that store each target patient's id."""
    t = Tables(spark, base)
    return identity.link_feed_by_target_id(t.target_people, t.feed_numbers)


def national_identifier_lookup(spark: SparkSession, base: str, kind: str = "nhs_no") -> DataFrame:
    """National ids holding cohort identifiers of one kind (NHS numbers by default)."""
    t = Tables(spark, base)
    cohort = identity.spread_identifiers(t.target_numbers, t.target_people)
    return identity.national_identifier_lookup(t.national_patients, cohort, kind)


def waterfall_national_match(spark: SparkSession, base: str) -> DataFrame:
    """Identity rows matched to national ids by NHS, then CHI, then HSC number."""
    t = Tables(spark, base)
    spread = identity.spread_identifiers(t.target_numbers, t.target_people).withColumn(
        "target_id", F.col("patient_id").cast("string")
    )
    linked = spread.join(identity.feed_links(t.feed_numbers), spread["target_id"] == F.col("patientid"), "left")
    linked = linked.select("target_id", "date_of_birth", *identity.KIND_COLUMNS, "feed_id")
    return identity.waterfall_national_match(linked, t.national_patients).select(*identity.CROSSWALK_COLUMNS)


def identity_components(spark: SparkSession, base: str) -> DataFrame:
    """People as connected components over all identifier links of the three systems."""
    t = Tables(spark, base)
    return link_components(_crosswalk(t), t.national_patients)


def identifier_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Identity links that are not one-to-one."""
    return identity.identifier_conflicts(_crosswalk(Tables(spark, base)))


def unlinked_national_people(spark: SparkSession, base: str) -> DataFrame:
    """National registrations with events that match no target patient."""
    t = Tables(spark, base)
    return reports.unlinked_national_people(t, _crosswalk(t))


# Scans and lookups -----------------------------------------------------------------

def cohort_scan(spark: SparkSession, base: str) -> DataFrame:
    """National treatments of people in the linked cohort, columns unchanged."""
    t = Tables(spark, base)
    return extracts.cohort_scan(t.national_treatments, _crosswalk(t))


def multi_key_scan(spark: SparkSession, base: str) -> DataFrame:
    """National patients matching the cohort on each identifier kind, appended."""
    t = Tables(spark, base)
    return extracts.multi_key_scan(t.national_patients, _crosswalk(t))


def modality_code_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Registry modality code to target modality code."""
    return lookups.modality_code_lookup(Tables(spark, base).code_maps)


def satellite_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Satellite unit code to main unit code."""
    return lookups.satellite_lookup(Tables(spark, base).code_maps)


def unit_id_lookup(spark: SparkSession, base: str, hospitals_only: bool = False) -> DataFrame:
    """Unit code to target unit id, for all units or hospitals only."""
    return lookups.unit_id_lookup(Tables(spark, base).unit_groups, hospitals_only)


def recode_unit_chain(spark: SparkSession, base: str) -> DataFrame:
    """Every feed and national unit code resolved to a target unit id."""
    t = Tables(spark, base)
    return unit_chain_report(
        t.feed_treatments, t.national_treatments, lookups.satellite_lookup(t.code_maps), lookups.unit_id_lookup(t.unit_groups)
    )


def unmapped_codes(spark: SparkSession, base: str) -> DataFrame:
    """Source codes that the lookups cannot translate, with row counts."""
    return reports.unmapped_codes(Tables(spark, base))


def source_rank(spark: SparkSession, base: str) -> DataFrame:
    """Trust rank of each stored episode's and transplant's source label."""
    t = Tables(spark, base)
    parts = [
        t[name].select(F.lit(name).alias("table_name"), "id", "source_type", rank_of("source_type").alias("rank"))
        for name in ("target_episodes", "target_transplants")
    ]
    return parts[0].unionByName(parts[1])


# Extracts and checks ---------------------------------------------------------------

def _accepted(spark: SparkSession, base: str, name: str, extract: tuple[DataFrame, DataFrame]) -> DataFrame:
    """The accepted rows of an extract, once its rejects are in the quarantine."""
    rows, rejects = extract
    write_quarantine(rejects, f"{new_run_dir(f'{dataset_root(spark, base)}/quarantine')}/{name}")
    return rows


def extract_target_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Stored target episodes in the common layout, rejects quarantined."""
    return _accepted(spark, base, "target_episodes", extracts.extract_target_episodes(Tables(spark, base).target_episodes))


def extract_feed_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Feed treatments of linked people, bounds as dates, rejects quarantined."""
    t = Tables(spark, base)
    return _accepted(spark, base, "feed_treatments", extracts.extract_feed_episodes(t.feed_treatments, t.feed_numbers, computed_once(_crosswalk(t))))


def extract_national_episodes(spark: SparkSession, base: str) -> DataFrame:
    """National treatments of linked people, bounds as dates, rejects quarantined."""
    t = Tables(spark, base)
    return _accepted(spark, base, "national_treatments", extracts.extract_national_episodes(t.national_treatments, computed_once(_crosswalk(t))))


def extract_target_transplants(spark: SparkSession, base: str) -> DataFrame:
    """Stored target transplants, rejects quarantined."""
    return _accepted(spark, base, "target_transplants", extracts.extract_target_transplants(Tables(spark, base).target_transplants))


def extract_national_transplants(spark: SparkSession, base: str) -> DataFrame:
    """National transplants of linked people at known sites."""
    t = Tables(spark, base)
    return extracts.extract_national_transplants(t.national_transplants, t.transplant_sites, _crosswalk(t))


def validate_sources(spark: SparkSession, base: str) -> DataFrame:
    """Violation counts per source table and rule."""
    return source_violations(Tables(spark, base))


def source_violations(t: Tables) -> DataFrame:
    """The rules reconciliation relies on, counted per source table in one pass each."""

    def end_before(start, end):
        return F.to_date(end) < F.to_date(start)

    c = F.col
    checks = [
        ("target_episodes", [
            ("start_not_null", c("from_date").isNull()),
            ("modality_not_null", c("modality").isNull()),
            ("patient_not_null", c("patient_id").isNull()),
            ("label_allowed", label_unknown("source_type")),
            ("end_not_before_start", end_before("from_date", "to_date")),
        ]),
        ("feed_treatments", [
            ("start_not_null", c("fromtime").isNull()),
            ("patient_not_null", c("pid").isNull()),
            ("end_not_before_start", end_before("fromtime", "totime")),
        ]),
        ("national_treatments", [
            ("start_not_null", c("date_start").isNull()),
            ("patient_not_null", c("rr_no").isNull()),
            ("end_not_before_start", end_before("date_start", "date_end")),
        ]),
        ("target_transplants", [
            ("modality_not_null", c("modality").isNull()),
            ("patient_not_null", c("patient_id").isNull()),
            ("label_allowed", label_unknown("source_type")),
        ]),
        ("national_transplants", [
            ("patient_not_null", c("rr_no").isNull()),
        ]),
    ]
    parts = [violation_counts(t[name], name, rules) for name, rules in checks]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def quarantine_rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every source row the extracts reject, with the reason, written as a table."""
    t = Tables(spark, base)
    episodes = EpisodeJob(t)
    transplants = TransplantJob(t, episodes.crosswalk)
    rejects = episodes.rejects.unionByName(transplants.rejects)
    path = f"{dataset_root(spark, base)}/quarantine/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    return write_quarantine(rejects, path)


def late_feed_arrivals(spark: SparkSession, base: str, lag_days: int = 365) -> DataFrame:
    """Feed treatments recorded more than ``lag_days`` after the spell started."""
    return reports.late_feed_arrivals(Tables(spark, base).feed_treatments, lag_days)


def feed_completeness(spark: SparkSession, base: str, as_of: dt.date = histories.AS_OF, horizon: int = 120) -> DataFrame:
    """Feed treatments per start month, with those still to be expected."""
    return reports.feed_completeness(Tables(spark, base).feed_treatments, as_of, horizon)


def approx_patients_per_unit(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct feed patients per unit and year."""
    return reports.patients_per_unit(Tables(spark, base).feed_treatments)


# Episode reconciliation ------------------------------------------------------------

def harmonize_feed_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Feed episodes in target ids and codes."""
    return EpisodeJob(Tables(spark, base)).feed_harmonized


def harmonize_national_episodes(spark: SparkSession, base: str) -> DataFrame:
    """National episodes in target ids and codes."""
    return EpisodeJob(Tables(spark, base)).national_harmonized


def merge_feed_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Each cluster of a patient's feed episodes of one modality as one envelope."""
    return EpisodeJob(Tables(spark, base)).feed_merged


def merge_national_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Each cluster of a patient's national episodes of one modality as one envelope."""
    return EpisodeJob(Tables(spark, base)).national_merged


def merge_across_modalities(spark: SparkSession, base: str) -> DataFrame:
    """Stored episodes regrouped per patient regardless of modality at 15 days."""
    target = extracts.extract_target_episodes(Tables(spark, base).target_episodes)[0]
    return merge_episodes(target, keys=["patient_id"], days=15)


def combine_episode_sources(spark: SparkSession, base: str) -> DataFrame:
    """Target, merged feed and merged national episodes clustered together."""
    return EpisodeJob(Tables(spark, base)).combined


def episode_survivors(spark: SparkSession, base: str) -> DataFrame:
    """One episode per cross-source cluster."""
    return EpisodeJob(Tables(spark, base)).survivors


def episode_changes(spark: SparkSession, base: str) -> DataFrame:
    """Inserts and updates of the stored episodes."""
    return EpisodeJob(Tables(spark, base)).changes


def reconcile_episodes(spark: SparkSession, base: str, commit: bool = False) -> DataFrame:
    """The whole episode job: the change set against the stored episodes.

    Without ``commit`` nothing is written. With it the stages, rejected rows and metrics of
    the run are saved and the inserts become a new version of the table, unless a blocking
    check fails.
    """
    if commit:
        return _run(spark, base, commit, ["episodes"]).episode_changes
    return EpisodeJob(Tables(spark, base)).changes


def _target_roots(spark: SparkSession, base: str) -> dict[str, str]:
    """Where the versions of the two target tables lie, whichever job writes them."""
    return {name: f"{dataset_root(spark, base)}/tables/{name}" for name in ("target_episodes", "target_transplants")}


def fill_audit_times(spark: SparkSession, base: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The episode change set with missing audit stamps set to one run time."""
    run_time = run_time or dt.datetime(2026, 7, 1)
    return stamp_changes(EpisodeJob(Tables(spark, base)).changes, run_time)


def stored_episode_updates_diff(spark: SparkSession, base: str) -> DataFrame:
    """Each changed column of every update, with stored and new value."""
    job = EpisodeJob(Tables(spark, base))
    return updates_diff(job.changes, job.target_extract)


def source_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Cross-source clusters counted by contributing sources."""
    return reports.source_agreement(EpisodeJob(Tables(spark, base)).combined)


def duplicate_stored_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Stored episodes sharing a cluster with another stored row."""
    return reports.duplicate_stored_episodes(EpisodeJob(Tables(spark, base)).combined)


def episode_comparison_report(spark: SparkSession, base: str) -> DataFrame:
    """Each source's reduced rows next to the survivor of their cluster."""
    return reports.episode_comparison(EpisodeJob(Tables(spark, base)).combined)


def episode_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Every source row with the reconciled episode it ended in, or why it was left out."""
    return trace_rows(EpisodeJob(Tables(spark, base)))


def timeline_gaps(spark: SparkSession, base: str, min_days: int = 30) -> DataFrame:
    """Uncovered stretches in each patient's reconciled history."""
    return reports.timeline_gaps(EpisodeJob(Tables(spark, base)).survivors, min_days)


def modality_census(spark: SparkSession, base: str) -> DataFrame:
    """Patients on each modality on the first day of each month."""
    return reports.modality_census(EpisodeJob(Tables(spark, base)).survivors)


def modality_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Moves between consecutive modalities in patients' reconciled timelines."""
    return reports.modality_transitions(EpisodeJob(Tables(spark, base)).survivors)


def time_on_modality(spark: SparkSession, base: str, as_of: str = "2026-06-30") -> DataFrame:
    """Days each patient spent on each modality up to ``as_of``."""
    return reports.time_on_modality(EpisodeJob(Tables(spark, base)).survivors, as_of)


def apply_episode_changes(spark: SparkSession, base: str, apply=("insert",)) -> DataFrame:
    """The episode change set upserted into a new version of the stored episodes."""
    t = Tables(spark, base)
    changes = EpisodeJob(t).changes
    root = _target_roots(spark, base)["target_episodes"]
    return change_sinks.apply_episode_changes(spark, root, t.target_episodes, changes, apply).table


def resume_episode_write(spark: SparkSession, base: str) -> DataFrame:
    """The episode upsert, restartable: a stopped attempt's output is ignored and a
    completed write is found again instead of repeated."""
    return apply_episode_changes(spark, base)


# Transplant reconciliation ---------------------------------------------------------

def donor_modality(spark: SparkSession, base: str) -> DataFrame:
    """Donor decision table applied to every national transplant."""
    from timeweave.functions.columns import donor_modality as classify

    rows = Tables(spark, base).national_transplants
    return rows.select(
        "rr_no", "transplant_date", classify("transplant_type", "transplant_relationship", "transplant_sex").alias("modality")
    )


def harmonize_national_transplants(spark: SparkSession, base: str) -> DataFrame:
    """National transplants as target transplant records."""
    return TransplantJob(Tables(spark, base)).national_harmonized


def cluster_transplant_events(spark: SparkSession, base: str) -> DataFrame:
    """Chains of repeated national transplant records."""
    return TransplantJob(Tables(spark, base)).national_clustered.select(*CLUSTERED_COLUMNS)


def earliest_national_transplant(spark: SparkSession, base: str) -> DataFrame:
    """The earliest record of each chain of repeated national transplants."""
    return TransplantJob(Tables(spark, base)).national_merged


def transplant_survivors(spark: SparkSession, base: str) -> DataFrame:
    """One transplant per cross-source chain."""
    return TransplantJob(Tables(spark, base)).survivors


def transplant_changes(spark: SparkSession, base: str) -> DataFrame:
    """Inserts and updates of the stored transplants."""
    return TransplantJob(Tables(spark, base)).changes


def reconcile_transplants(spark: SparkSession, base: str, commit: bool = False) -> DataFrame:
    """The whole transplant job: the change set against the stored transplants.

    ``commit`` saves and writes as in ``reconcile_episodes``, updates included.
    """
    if commit:
        return _run(spark, base, commit, ["transplants"]).transplant_changes
    return TransplantJob(Tables(spark, base)).changes


def apply_transplant_changes(spark: SparkSession, base: str, apply=("insert", "update")) -> DataFrame:
    """The transplant change set upserted into a new version of the stored transplants."""
    t = Tables(spark, base)
    changes = TransplantJob(t).changes
    root = _target_roots(spark, base)["target_transplants"]
    return change_sinks.apply_transplant_changes(spark, root, t.target_transplants, changes, apply).table


# Histories -------------------------------------------------------------------------

def episode_history_as_of(spark: SparkSession, base: str, as_of: dt.date = dt.date(2020, 6, 30)) -> DataFrame:
    """The stored episodes as they stood at the end of a given day."""
    return histories.episode_history_as_of(Tables(spark, base).target_episode_log, as_of)


def undo_episode_run(spark: SparkSession, base: str, run_at: dt.datetime | None = None) -> DataFrame:
    """The stored episodes without one run's changes (the latest run by default).

    They become the next version of the table. What led to it is saved beside it: the
    changes made, in the layout of the log, and the ids that stay because a later run changed them as well.
    """
    log = Tables(spark, base).target_episode_log
    run_at = run_at or log.agg(F.max("run_at")).first()[0]
    states = computed_once(histories.without_run(log, run_at))
    rows = histories.remaining_episodes(states)
    changes = histories.undoing_changes(states, dt.datetime.now(), log.agg(F.max("change_id")).first()[0])
    root = _target_roots(spark, base)["target_episodes"]
    fingerprint = content_fingerprint(rows)
    commit_version(spark, f"{root}-undo-conflicts", states.where("conflict").select("present.*"), fingerprint)
    commit_version(spark, f"{root}-undo-changes", changes, fingerprint)
    commit_version(spark, root, rows.drop("undone"), fingerprint)
    return rows


def _both_survivors(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, base)
    episodes = EpisodeJob(t)
    return episodes.survivors, TransplantJob(t, episodes.crosswalk).survivors


def timeline_changes_since(spark: SparkSession, base: str, since: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """What feed messages created at or after ``since`` changed in the reconciled timeline,
    which is brought up to date and stored for the next run."""
    return bring_up_to_date(spark, Tables(spark, base), dataset_root(spark, base), since)


def patient_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Reconciled treatments and transplants of every patient, numbered in order."""
    return histories.patient_timeline(*_both_survivors(spark, base))


def main_treatment_history(spark: SparkSession, base: str, as_of: dt.date = histories.AS_OF) -> DataFrame:
    """One treatment for every day on which a patient was treated."""
    return histories.main_treatment_history(EpisodeJob(Tables(spark, base)).survivors, as_of)


def research_extract(spark: SparkSession, base: str, secret: str | None = None, min_group: int = 10) -> DataFrame:
    """All patients' histories under pseudonyms, dates moved per patient.

    Without a ``secret`` one is drawn for this call and kept nowhere, so that no later
    extract can be linked to this one.
    """
    people = Tables(spark, base).target_people
    return histories.research_extract(patient_timeline(spark, base), people, secret or secrets.token_hex(32), min_group)


def graft_survival(spark: SparkSession, base: str, as_of: dt.date = histories.AS_OF) -> DataFrame:
    """How long reconciled transplants keep working, per donor kind."""
    return histories.graft_survival(TransplantJob(Tables(spark, base)).survivors, as_of)


def treatment_during_graft(spark: SparkSession, base: str, min_days: int = 30, as_of: dt.date = histories.AS_OF) -> DataFrame:
    """Treatments that run on while the patient has a working graft."""
    return histories.treatment_during_graft(*_both_survivors(spark, base), min_days, as_of)


# Whole runs ------------------------------------------------------------------------

def _run(spark: SparkSession, base: str, commit: bool = False, jobs=("episodes", "transplants")) -> RunResult:
    return run_all(spark, Tables(spark, base), f"{dataset_root(spark, base)}/runs", commit, _target_roots(spark, base), jobs)


def run_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Row counts at every stage of both reconciliations, from a dry run."""
    return _run(spark, base).metrics.where("job != 'identity' and label != 'changes_rejected'")


def reconcile_all(spark: SparkSession, base: str, commit: bool = False) -> DataFrame:
    """Both reconciliations on one persisted crosswalk; returns the run metrics."""
    return _run(spark, base, commit).metrics


def commit_reconciliation(spark: SparkSession, base: str, commit: bool = False) -> DataFrame:
    """Both reconciliations, with what becomes of every change: written, only reported or
    rejected with a reason. Nothing is written to the target tables without ``commit``."""
    return change_report(_run(spark, base, commit))


def stage_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Run both reconciliations, saving every stage; returns the snapshot manifest."""
    return _run(spark, base).manifest


def probabilistic_identity_match(spark: SparkSession, base: str) -> DataFrame:
    """National registrations linked to target patients by a learned match score over
    their numbers and birth dates, allowing missing values and one-keystroke typos."""
    from timeweave.operators.matching import probabilistic_identity_match as match

    t = Tables(spark, base)
    return match(t.target_numbers, t.feed_numbers, t.national_patients, t.target_people, t.national_details)


def suggest_code_mappings(spark: SparkSession, base: str) -> DataFrame:
    """Target modality suggested for each registry code used by feed and national
    episodes, learned from stored episodes with the same start and end."""
    from timeweave.operators.code_suggestions import suggest_code_mappings as suggest
    from timeweave.operators.identity import person_lookup

    t = Tables(spark, base)
    job = EpisodeJob(t)
    parts = []
    for source, extract, by in (("feed", job.feed_extract, "feed_id"), ("national", job.national_extract, "national_id")):
        people = person_lookup(job.crosswalk, by).withColumnRenamed(by, "_person")
        rows = extract.join(people, extract[by] == people["_person"], "inner")
        parts.append(rows.select(
            F.col("target_patient_id").alias("patient_id"), F.lit(source).alias("source"),
            F.col("modality_code").alias("registry_code"), "from_date", "to_date",
        ))
    coded = parts[0].unionByName(parts[1])
    target = job.target_extract.select("patient_id", "modality", "from_date", "to_date")
    return suggest(target, coded, t.code_maps)
