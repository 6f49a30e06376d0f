"""Keeping the reconciled timeline up to date as feed messages arrive.

Only the patients that new messages are about are reconciled again. The timeline is stored
as a keyed table, so everyone else's rows are neither computed nor written anew.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeweave.operators.identity import CROSSWALK_COLUMNS, person_lookup
from timeweave.plans.episodes import EpisodeJob
from timeweave.schemas import EPISODE_COLUMNS, EPISODE_SCHEMA, SOURCE_SCHEMAS
from timeweave.session import computed_once
from timeweave.sinks.keyed import KeyedTable
from timeweave.sinks.versioned import content_fingerprint
from timeweave.sources.extracts import feed_person
from timeweave.sources.tables import Tables

#: Everything that the treatment timeline is made from.
INPUTS = [
    "target_episodes", "feed_treatments", "national_treatments", "code_maps", "unit_groups",
    "target_numbers", "target_people", "feed_numbers", "national_patients",
]


def inputs_fingerprint(tables: Tables) -> str:
    """A fingerprint of all rows that the timeline is made from, by one pass over them."""

    def hashed(name: str) -> DataFrame:
        rows = tables[name].select(*[c.split()[0] for c in SOURCE_SCHEMAS[name].split(", ")])
        nulls = F.concat(*[F.col(c).isNull().cast("string") for c in rows.columns])
        return rows.select(F.lit(name).alias("name"), F.xxhash64(*rows.columns).alias("values"), nulls.alias("nulls"))

    return content_fingerprint(reduce(DataFrame.unionByName, map(hashed, INPUTS)))


def patients_in_messages(messages: DataFrame, feed_numbers: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The target patients (``patient_id``) that feed treatments are about, each once."""
    people = messages.select("pid").distinct().join(feed_person(feed_numbers), "pid")
    owners = person_lookup(crosswalk, "feed_id")
    return people.join(owners, "feed_id").select(F.col("target_patient_id").alias("patient_id")).distinct()


def job_for_patients(tables: Tables, crosswalk: DataFrame, patients: DataFrame) -> EpisodeJob:
    """The treatment job over the rows of ``patients`` only, with the same result for them.

    Source ids that several patients share stay with the patient they belong to in the whole
    job. The narrowed lookups are computed once and small for few patients, so the large
    tables are filtered by a broadcast where their size allows it.
    """

    def owned(by: str) -> DataFrame:
        rows = person_lookup(crosswalk, by).join(patients, F.col("target_patient_id") == F.col("patient_id"), "left_semi")
        known = {by: F.col(by), "target_id": F.col("target_patient_id")}
        return rows.select(*[known.get(c, F.lit(None)).cast(crosswalk.schema[c].dataType).alias(c) for c in CROSSWALK_COLUMNS])

    links = computed_once(owned("feed_id").unionByName(owned("national_id")))
    records = feed_person(tables.feed_numbers).join(links.where("feed_id is not null").select("feed_id"), "feed_id", "left_semi")
    missing = [F.lit(None).cast("string").alias(c) for c in ("patientid", "organization")]
    records = computed_once(records.select("pid", F.col("feed_id").alias("ukrdcid"), *missing))
    wanted = patients.select(F.col("patient_id").alias("_patient"))
    target = tables.target_episodes.join(wanted, F.col("patient_id").cast("string") == F.col("_patient"), "left_semi")
    return EpisodeJob(tables.with_table("target_episodes", target).with_table("feed_numbers", records), links)


def timeline_difference(earlier: DataFrame, present: DataFrame) -> DataFrame:
    """What turns one timeline into the other: a row per surplus occurrence on either side,
    ``removed`` or ``added``. Nulls equal nulls; common rows are counted, not compared."""
    sides = earlier.select(*EPISODE_COLUMNS, F.lit(-1).alias("_n")).unionByName(present.select(*EPISODE_COLUMNS, F.lit(1).alias("_n")))
    surplus = sides.groupBy(*EPISODE_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n != 0")
    change = F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change")
    return surplus.select(change, *EPISODE_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_n")))).drop("col")


def bring_up_to_date(spark: SparkSession, tables: Tables, root: str, since: dt.datetime) -> DataFrame:
    """Brings the timeline stored at ``root`` up to date and returns what changed in it.

    Feed messages created at or after ``since`` are new; one without a creation time is not.
    The earlier timeline is the stored one if it was made from exactly the other rows, as
    after the last run; otherwise it is computed. Both timelines stay stored.
    """
    feed = tables.feed_treatments
    is_new = F.coalesce(F.col("creation_date") >= F.lit(since).cast("timestamp_ntz"), F.lit(False))
    before = tables.with_table("feed_treatments", feed.where(~is_new))
    crosswalk = EpisodeJob(tables).crosswalk
    table = KeyedTable(spark, f"{root}/timeline", EPISODE_SCHEMA, ["patient_id"])
    made_from = inputs_fingerprint(before)
    earlier = table.version(made_from)
    if earlier is None:
        earlier = table.write(EpisodeJob(before, crosswalk).survivors, made_from, range(table.parts))

    patients = computed_once(patients_in_messages(feed.where(is_new), tables.feed_numbers, crosswalk))
    parts = table.parts_of(patients)
    made_from = inputs_fingerprint(tables)
    present = table.version(made_from)
    if present is None:
        fresh = job_for_patients(tables, crosswalk, patients).survivors
        others = table.read(earlier, parts).join(patients.withColumnRenamed("patient_id", "_patient"), F.col("patient_id") == F.col("_patient"), "left_anti")
        present = table.write(others.unionByName(fresh), made_from, parts, earlier)
    return timeline_difference(table.read(earlier, parts), table.read(present, parts))
