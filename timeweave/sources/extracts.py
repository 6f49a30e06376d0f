"""Extracts: each source read into a common layout, restricted to the linked cohort,
with the rows that cannot be reconciled split off with a reason.

Every extract returns ``(rows, rejects)``; rejects use the quarantine layout of
``operators.quality``. Cohort restriction is a left semi join against the crosswalk:
the cohort never travels to the driver and may be any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.operators.identity import KIND_COLUMNS
from timeweave.operators.quality import label_unknown, split_rejects
from timeweave.schemas import EPISODE_COLUMNS


# Why a source row can be rejected.
REJECT_REASONS = ("start_null", "patient_null", "label_unknown")


def cohort_ids(crosswalk: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of one crosswalk column, as ``_cohort_id``."""
    return crosswalk.where(F.col(column).isNotNull()).select(F.col(column).alias("_cohort_id")).distinct()


def cohort_scan(df: DataFrame, crosswalk: DataFrame, key: str = "rr_no", cohort_column: str = "national_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the cohort, each once, columns unchanged."""
    cohort = cohort_ids(crosswalk, cohort_column)
    return df.join(cohort, df[key] == cohort["_cohort_id"], "left_semi")


def multi_key_scan(national_patients: DataFrame, crosswalk: DataFrame, kinds=KIND_COLUMNS) -> DataFrame:
    """National registrations matching the cohort on each identifier kind, one scan per
    kind, appended and tagged ``matched_on``; a row matching two kinds appears twice."""
    parts = []
    for kind in kinds:
        cohort = cohort_ids(crosswalk, kind)
        part = national_patients.join(cohort, national_patients[kind] == cohort["_cohort_id"], "left_semi")
        parts.append(part.withColumn("matched_on", F.lit(kind)))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def extract_target_episodes(target_episodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored target episodes in the common layout (ids and codes as text).

    Rejects: a null start (``start_null``), then a label that is not one of the ranked
    labels (``label_unknown``).
    """
    rows, rejects = split_rejects(
        target_episodes,
        [("start_null", F.col("from_date").isNull()), ("label_unknown", label_unknown("source_type"))],
        "target_episodes",
    )
    text = {"id", "patient_id", "modality", "source_group_id"}
    out = rows.select(*[F.col(c).cast("string").alias(c) if c in text else F.col(c) for c in EPISODE_COLUMNS])
    return out, rejects


def feed_person(feed_numbers: DataFrame) -> DataFrame:
    """Feed record (``pid``) to its feed person id: the smallest non-null ``ukrdcid``
    among the record's numbers, so each feed treatment belongs to at most one person."""
    return (
        feed_numbers.where(F.col("ukrdcid").isNotNull())
        .groupBy("pid")
        .agg(F.min("ukrdcid").alias("feed_id"))
    )


def extract_feed_episodes(
    feed_treatments: DataFrame, feed_numbers: DataFrame, crosswalk: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Feed treatments of linked people, bounds cut to calendar dates.

    A treatment belongs to the feed person of its record; only people in the
    crosswalk's feed ids are read. Rows with a null start are rejected
    (``start_null``); then rows without a modality code are dropped.
    """
    people = feed_person(feed_numbers)
    rows = feed_treatments.join(people, "pid", "inner")
    rows = rows.join(cohort_ids(crosswalk, "feed_id"), F.col("feed_id") == F.col("_cohort_id"), "left_semi")
    accepted, rejects = split_rejects(
        rows.select(*feed_treatments.columns, "feed_id"),
        [("start_null", F.col("fromtime").isNull())],
        "feed_treatments",
    )
    accepted = accepted.where(F.col("admitreasoncode").isNotNull())
    out = accepted.select(
        F.col("id"),
        F.col("feed_id"),
        F.col("healthcarefacilitycode").alias("unit_code"),
        F.col("admitreasoncode").alias("modality_code"),
        F.to_date("fromtime").alias("from_date"),
        F.to_date("totime").alias("to_date"),
        F.col("creation_date").alias("created_date"),
        F.col("update_date").alias("modified_date"),
    )
    return out, rejects


def extract_national_episodes(national_treatments: DataFrame, crosswalk: DataFrame) -> tuple[DataFrame, DataFrame]:
    """National treatments of linked people, bounds cut to dates, audit fields empty.

    Rows with a null start are rejected (``start_null``); then rows without a modality
    code are dropped. Repeated rows stay.
    """
    rows = cohort_scan(national_treatments, crosswalk)
    accepted, rejects = split_rejects(rows, [("start_null", F.col("date_start").isNull())], "national_treatments")
    accepted = accepted.where(F.col("treatment_modality").isNotNull())
    out = accepted.select(
        F.lit(None).cast("string").alias("id"),
        F.col("rr_no").alias("national_id"),
        F.col("treatment_centre").alias("unit_code"),
        F.col("treatment_modality").alias("modality_code"),
        F.to_date("date_start").alias("from_date"),
        F.to_date("date_end").alias("to_date"),
        F.lit(None).cast("timestamp_ntz").alias("created_date"),
        F.lit(None).cast("timestamp_ntz").alias("modified_date"),
    )
    return out, rejects


def extract_target_transplants(target_transplants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored target transplants, unchanged. Rejects: a null patient (``patient_null``),
    then an unknown label (``label_unknown``)."""
    return split_rejects(
        target_transplants,
        [("patient_null", F.col("patient_id").isNull()), ("label_unknown", label_unknown("source_type"))],
        "target_transplants",
    )


def extract_national_transplants(
    national_transplants: DataFrame, transplant_sites: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """National transplants of linked people at a known site, with the site's unit code.

    The site join is exact on the name: a name listed twice gives two rows, an unknown
    site none.
    """
    sites = transplant_sites.select(F.col("site_name"), F.col("rr_code").alias("unit_code"))
    rows = national_transplants.join(sites, national_transplants["transplant_unit"] == sites["site_name"], "inner")
    rows = cohort_scan(rows, crosswalk)
    return rows.select(
        F.col("rr_no").alias("national_id"),
        F.col("transplant_type").alias("donor_type"),
        F.to_date("transplant_date").alias("date"),
        F.to_date("ukt_fail_date").alias("date_of_failure"),
        F.col("transplant_relationship").alias("relationship"),
        F.col("transplant_sex").alias("sex"),
        F.col("unit_code"),
    )
