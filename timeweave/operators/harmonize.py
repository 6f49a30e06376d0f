"""Translating feed and national records into the target's ids and codes.

Code lookups are small, single-valued tables joined with a size-checked broadcast; the
person lookup is built from the crosswalk, grows with the data and joins by shuffle.
No lookup changes a row count: each is reduced to one row per key first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeweave.functions.columns import donor_modality
from timeweave.operators.identity import person_lookup
from timeweave.schemas import EPISODE_COLUMNS, FEED_LABEL, NATIONAL_LABEL, NATIONAL_TRANSPLANT_GROUP


def recode(
    df: DataFrame,
    column: str,
    lookup: DataFrame,
    key: str,
    value: str,
    out: str,
    unmatched: str = "null",
    default: Column | None = None,
) -> DataFrame:
    """Replace ``column`` through a single-valued lookup into ``out``.

    ``unmatched`` says what a value without an entry becomes: ``"null"``, ``"keep"``
    (its own value, as text) or ``"default"`` (the ``default`` column).
    """
    entries = lookup.select(F.col(key).alias("_lk"), F.col(value).alias("_lv"), F.lit(True).alias("_lm"))
    joined = df.join(entries, df[column] == F.col("_lk"), "left")
    if unmatched == "null":
        new = F.col("_lv")
    elif unmatched == "keep":
        new = F.when(F.col("_lm"), F.col("_lv").cast("string")).otherwise(F.col(column).cast("string"))
    elif unmatched == "default":
        new = F.when(F.col("_lm"), F.col("_lv")).otherwise(default)
    else:
        raise ValueError(f"unmatched must be null, keep or default, not {unmatched!r}")
    return joined.withColumn(out, new).drop("_lk", "_lv", "_lm")


def unit_chain(df: DataFrame, column: str, satellites: DataFrame, units: DataFrame, out: str) -> DataFrame:
    """Unit code to unit id as text: a satellite is replaced by its main unit, then a
    known code by its unit id; a code that finds no id keeps its text."""
    step = recode(df, column, satellites, "satellite_code", "main_unit_code", "_main", unmatched="keep")
    step = recode(step, "_main", units, "code", "id", out, unmatched="keep")
    return step.drop("_main")


def _patient(df: DataFrame, crosswalk: DataFrame, by: str, as_number: bool = False) -> DataFrame:
    people = person_lookup(crosswalk, by, as_number).withColumnRenamed(by, "_person")
    return df.join(people, df[by] == people["_person"], "left").drop("_person")


def harmonize_episodes(
    extract: DataFrame,
    crosswalk: DataFrame,
    by: str,
    label: str,
    modality_codes: DataFrame,
    satellites: DataFrame,
    units: DataFrame,
) -> DataFrame:
    """Feed or national episodes in the common episode layout with target codes.

    id becomes null; patient is the smallest linked target id; modality translates
    through the modality lookup (null when unknown); the unit goes through the satellite
    and unit chain; the source label is ``label``. Dates and stamps are unchanged.
    """
    rows = _patient(extract, crosswalk, by)
    rows = recode(rows, "modality_code", modality_codes, "registry_code", "equiv_modality", "_modality")
    rows = unit_chain(rows, "unit_code", satellites, units, "_unit")
    return rows.select(
        F.lit(None).cast("string").alias("id"),
        F.col("target_patient_id").alias("patient_id"),
        F.col("_modality").alias("modality"),
        "from_date",
        "to_date",
        F.col("_unit").alias("source_group_id"),
        F.lit(label).alias("source_type"),
        "created_date",
        "modified_date",
    ).select(*EPISODE_COLUMNS)


def harmonize_feed_episodes(extract, crosswalk, modality_codes, satellites, units) -> DataFrame:
    """Feed episodes with target patient ids, modality codes and unit ids."""
    return harmonize_episodes(extract, crosswalk, "feed_id", FEED_LABEL, modality_codes, satellites, units)


def harmonize_national_episodes(extract, crosswalk, modality_codes, satellites, units) -> DataFrame:
    """National episodes with target patient ids, modality codes and unit ids."""
    return harmonize_episodes(extract, crosswalk, "national_id", NATIONAL_LABEL, modality_codes, satellites, units)


def harmonize_national_transplants(extract: DataFrame, crosswalk: DataFrame, hospital_units: DataFrame) -> DataFrame:
    """National transplants as target transplant records.

    Patient: the smallest linked target id (as a number). Modality from the donor
    decision table. Every row is filed under the registry's system unit; the hospital
    that did the transplant is kept as ``transplant_group_id``.
    """
    rows = _patient(extract, crosswalk, "national_id", as_number=True)
    rows = recode(rows, "unit_code", hospital_units, "code", "id", "transplant_group_id")
    return rows.select(
        F.lit(None).cast("string").alias("id"),
        F.col("target_patient_id").alias("patient_id"),
        donor_modality("donor_type", "relationship", "sex").alias("modality"),
        "date",
        "date_of_failure",
        F.lit(NATIONAL_TRANSPLANT_GROUP).cast("bigint").alias("source_group_id"),
        F.col("transplant_group_id").cast("bigint"),
        F.lit(NATIONAL_LABEL).alias("source_type"),
    )


def recode_unit_chain(feed_treatments: DataFrame, national_treatments: DataFrame, satellites: DataFrame, units: DataFrame) -> DataFrame:
    """Every distinct unit code used by feed and national treatments, resolved through
    the satellite map to a target unit id."""
    codes = (
        feed_treatments.select(F.col("healthcarefacilitycode").alias("code"))
        .unionByName(national_treatments.select(F.col("treatment_centre").alias("code")))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    step = recode(codes, "code", satellites, "satellite_code", "main_unit_code", "main_code", unmatched="keep")
    step = recode(step, "main_code", units, "code", "id", "unit_id")
    return step.select("code", "main_code", F.col("unit_id").cast("bigint"), F.col("unit_id").isNotNull().alias("resolved"))
