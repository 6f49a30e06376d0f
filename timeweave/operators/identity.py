"""Linking one person's identifiers across the target, the feed and the national registry.

The crosswalk grows with the data, so it is joined by shuffle, never collected or
forced into a broadcast. All matching is exact text equality: case and blanks matter,
and null never matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.schemas import IDENTIFIER_KINDS, TARGET_LABEL, TARGET_ORGANIZATION

KIND_COLUMNS = [kind for _, kind in IDENTIFIER_KINDS]
CROSSWALK_COLUMNS = ["target_id", "date_of_birth", *KIND_COLUMNS, "feed_id", "national_id"]


def spread_identifiers(target_numbers: DataFrame, target_people: DataFrame) -> DataFrame:
    """One row per (national number, demographic row) of a target patient, the number
    placed in the column of its kind and the other kind columns null.

    Only rows the target wrote itself count, on both sides. Rows are not collapsed.
    """
    groups = [g for g, _ in IDENTIFIER_KINDS]
    numbers = target_numbers.where(
        (F.col("source_type") == TARGET_LABEL) & F.col("number_group_id").isin(groups)
    ).select("patient_id", "number_group_id", "number")
    people = target_people.where(F.col("source_type") == TARGET_LABEL).select("patient_id", "date_of_birth")
    joined = numbers.join(people, "patient_id", "inner")
    return joined.select(
        "patient_id",
        "date_of_birth",
        *[F.when(F.col("number_group_id") == g, F.col("number")).alias(kind) for g, kind in IDENTIFIER_KINDS],
    )


def feed_links(feed_numbers: DataFrame) -> DataFrame:
    """Feed numbers that hold a target patient id: (patientid, feed person id)."""
    return feed_numbers.where(F.col("organization") == TARGET_ORGANIZATION).select(
        "patientid", F.col("ukrdcid").alias("feed_id")
    )


def link_feed_by_target_id(target_people: DataFrame, feed_numbers: DataFrame) -> DataFrame:
    """Each distinct target patient with the feed person ids that store its id.

    A patient without a link keeps one row with a null feed id.
    """
    patients = target_people.select("patient_id").distinct()
    joined = patients.join(
        feed_links(feed_numbers), F.col("patient_id").cast("string") == F.col("patientid"), "left"
    )
    return joined.select("patient_id", "feed_id").distinct()


def national_identifier_lookup(national_patients: DataFrame, cohort: DataFrame, kind: str) -> DataFrame:
    """National registrations whose ``kind`` number is among the cohort's numbers of
    that kind: (national_id, identifier), each registration once."""
    if kind not in KIND_COLUMNS:
        raise ValueError(f"kind must be one of {KIND_COLUMNS}, not {kind!r}")
    values = cohort.where(F.col(kind).isNotNull()).select(F.col(kind).alias("_value")).distinct()
    matched = national_patients.join(values, national_patients[kind] == values["_value"], "left_semi")
    return matched.select(F.col("rr_no").alias("national_id"), F.col(kind).alias("identifier"))


def waterfall_national_match(rows: DataFrame, national_patients: DataFrame, kinds: Sequence[str] = KIND_COLUMNS) -> DataFrame:
    """Attach ``national_id`` by trying each identifier kind in order.

    A row matched on an earlier kind is not tried on later ones; a kind with several
    matching registrations gives one row per match; unmatched rows keep a null id.
    The kinds are tried by a chain of left joins, so the plan stays linear in the number of
    kinds. Most rows have no number to try on a given kind. They are dealt by a hash of the
    row, since a join would send all its null keys to one task.
    """
    spread = F.xxhash64(*rows.columns)
    result = rows.withColumn("national_id", F.lit(None).cast("bigint"))
    for kind in kinds:
        candidates = national_patients.where(F.col(kind).isNotNull()).select(
            F.struct(F.col(kind).alias("value"), F.lit(0).cast("bigint").alias("spread")).alias("_candidate"), F.col("rr_no").alias("_match_id")
        )
        value = F.when(F.col("national_id").isNull(), F.col(kind))
        tried = F.struct(value.alias("value"), F.when(value.isNull(), spread).otherwise(0).alias("spread"))
        result = result.withColumn("_tried", tried).join(candidates, F.col("_tried") == F.col("_candidate"), "left")
        result = result.withColumn("national_id", F.coalesce(F.col("national_id"), F.col("_match_id")))
        result = result.drop("_tried", "_candidate", "_match_id")
    return result


def identity_crosswalk(
    target_numbers: DataFrame,
    target_people: DataFrame,
    feed_numbers: DataFrame,
    national_patients: DataFrame,
) -> DataFrame:
    """The identity crosswalk: target patients' national numbers with the feed person
    ids and national registry ids that share them.

    Built from ``spread_identifiers``, a left join to the feed links on the target id
    and the national waterfall; exact repeats are removed. Date of birth is carried,
    never compared.
    """
    spread = spread_identifiers(target_numbers, target_people).withColumn(
        "target_id", F.col("patient_id").cast("string")
    )
    linked = spread.join(feed_links(feed_numbers), spread["target_id"] == F.col("patientid"), "left")
    linked = linked.select("target_id", "date_of_birth", *KIND_COLUMNS, "feed_id")
    matched = waterfall_national_match(linked, national_patients)
    return matched.select(*CROSSWALK_COLUMNS).distinct()


def person_lookup(crosswalk: DataFrame, by: str, as_number: bool = False) -> DataFrame:
    """Source person id (``feed_id`` or ``national_id``) to one target patient id.

    The smallest target id wins, compared as text, or as a number with ``as_number``.
    """
    rows = crosswalk.where(F.col(by).isNotNull())
    target = F.col("target_id").cast("bigint") if as_number else F.col("target_id")
    return rows.groupBy(by).agg(F.min(target).alias("target_patient_id"))


def identifier_conflicts(crosswalk: DataFrame) -> DataFrame:
    """Links that are not one-to-one.

    side ``target``: a target id tied to two or more distinct national or feed ids
    (``linked`` counts both); side ``national`` / ``feed``: an id tied to two or more
    target ids.
    """
    target_side = (
        crosswalk.groupBy("target_id")
        .agg((F.countDistinct("national_id") + F.countDistinct("feed_id")).alias("linked"),
             F.countDistinct("national_id").alias("_n"), F.countDistinct("feed_id").alias("_f"))
        .where((F.col("_n") >= 2) | (F.col("_f") >= 2))
        .select(F.lit("target").alias("side"), F.col("target_id").alias("value"), "linked")
    )
    parts = [target_side]
    for side, column in (("national", "national_id"), ("feed", "feed_id")):
        part = (
            crosswalk.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.countDistinct("target_id").alias("linked"))
            .where(F.col("linked") >= 2)
            .select(F.lit(side).alias("side"), F.col(column).cast("string").alias("value"), "linked")
        )
        parts.append(part)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.withColumn("linked", F.col("linked").cast("bigint"))
