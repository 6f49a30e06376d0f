"""Turning survivors into change sets against the stored target rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.functions.columns import any_changed, fill_time, value_changed
from timeweave.schemas import EPISODE_COLUMNS, NATIONAL_LABEL, TRANSPLANT_COLUMNS

# Columns compared between a surviving episode and its stored row.
EPISODE_COMPARED = [
    "patient_id",
    "modality",
    "from_date",
    "to_date",
    "source_group_id",
    "source_type",
    "created_date",
    "modified_date",
]

CHANGE_COLUMNS = ["action", *EPISODE_COLUMNS]


def _with_stored(survivors: DataFrame, stored: DataFrame, columns) -> DataFrame:
    old = stored.select(F.col("id").alias("_old_id"), *[F.col(c).alias(f"{c}_old") for c in columns])
    return survivors.join(old, survivors["id"] == old["_old_id"], "left").drop("_old_id")


def with_action(survivors: DataFrame, stored: DataFrame, null_safe: bool = False) -> DataFrame:
    """Survivors with their stored values (``_old`` columns) and the ``action`` they call
    for: insert, update, or null for one that is stored as it is."""
    rows = _with_stored(survivors, stored, EPISODE_COMPARED)
    changed = any_changed([(c, f"{c}_old") for c in EPISODE_COMPARED], null_safe)
    return rows.withColumn("action", F.when(F.col("id").isNull(), "insert").when(changed, "update"))


def episode_changes(survivors: DataFrame, stored: DataFrame, null_safe: bool = False) -> DataFrame:
    """Inserts and updates of the stored episodes.

    A survivor without an id is an insert. One with an id is compared with its stored
    row; if any compared column changed (both values present and different, or with
    ``null_safe`` also to or from null) it is an update that keeps the stored
    ``created_date``. Unchanged survivors give no row. ``stored`` is the extracted
    target table in the common layout.
    """
    rows = with_action(survivors, stored, null_safe).where(F.col("action").isNotNull())
    created = F.when(F.col("id").isNull(), F.col("created_date")).otherwise(F.col("created_date_old"))
    return rows.withColumn("created_date", created).select(*CHANGE_COLUMNS)


def transplant_changes(survivors: DataFrame) -> DataFrame:
    """Inserts (no id) and updates (an id, and the national registry's row won).

    Values are not compared with the stored row; other survivors give no row.
    """
    action = (
        F.when(F.col("id").isNull(), F.lit("insert"))
        .when(F.col("source_type") == NATIONAL_LABEL, F.lit("update"))
    )
    rows = survivors.withColumn("action", action).where(F.col("action").isNotNull())
    return rows.select("action", *TRANSPLANT_COLUMNS)


def fill_audit_times(changes: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Stamp null audit times with one shared ``run_time``; present stamps stay."""
    return changes.withColumn("created_date", fill_time("created_date", run_time)).withColumn(
        "modified_date", fill_time("modified_date", run_time)
    )


# Columns reported per update by ``updates_diff``.
DIFF_COLUMNS = ["patient_id", "modality", "from_date", "to_date", "source_group_id", "source_type", "modified_date"]


def updates_diff(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per (update, changed column) with the stored and new value as text.

    ``stored`` is the extracted target table; a column counts as changed under the
    default rule (both values present and different).
    """
    updates = _with_stored(changes.where(F.col("action") == "update"), stored, DIFF_COLUMNS)
    entries = [
        F.when(
            value_changed(c, f"{c}_old"),
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}_old").cast("string").alias("old_value"),
                F.col(c).cast("string").alias("new_value"),
            ),
        )
        for c in DIFF_COLUMNS
    ]
    exploded = updates.select("id", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("d"))
    return exploded.select("id", "d.column_name", "d.old_value", "d.new_value")
