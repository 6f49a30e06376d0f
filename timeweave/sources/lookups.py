"""Code dimensions: single-valued lookups built from the code and unit tables.

Each lookup is reduced to one row per key (the smallest value, so the choice is
deterministic) before it is joined, so that a lookup join never changes a row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def modality_code_lookup(code_maps: DataFrame) -> DataFrame:
    """Registry modality code to the target's modality code (text), without nulls."""
    rows = code_maps.where(
        (F.col("map_name") == "modality") & F.col("source_code").isNotNull() & F.col("target_code").isNotNull()
    )
    return rows.groupBy(F.col("source_code").alias("registry_code")).agg(
        F.min("target_code").alias("equiv_modality")
    )


def satellite_lookup(code_maps: DataFrame) -> DataFrame:
    """Satellite unit code to its main unit code; one main unit per satellite."""
    rows = code_maps.where(
        (F.col("map_name") == "satellite") & F.col("source_code").isNotNull() & F.col("target_code").isNotNull()
    )
    return rows.groupBy(F.col("source_code").alias("satellite_code")).agg(
        F.min("target_code").alias("main_unit_code")
    )


def unit_id_lookup(unit_groups: DataFrame, hospitals_only: bool = False) -> DataFrame:
    """Unit code to the target's unit id (the smallest id carrying that code)."""
    rows = unit_groups.where(F.col("code").isNotNull())
    if hospitals_only:
        rows = rows.where(F.col("type") == "HOSPITAL")
    return rows.groupBy("code").agg(F.min("id").alias("id"))
