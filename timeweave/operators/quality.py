"""Data-quality rules: rejecting rows with a reason, and counting violations.

Checks are explicit aggregates, run before anything is written: a check expressed as a
column that is later projected away would never run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeweave.functions.columns import label_allowed

QUARANTINE_SCHEMA = "source_table string, reason string, record map<string,string>"


def record_map(df: DataFrame) -> Column:
    """The whole row as a map from column name to its value as text (nulls kept)."""
    pairs = []
    for name in df.columns:
        pairs += [F.lit(name), F.col(name).cast("string")]
    return F.create_map(*pairs)


def split_rejects(
    df: DataFrame, rules: Sequence[tuple[str, Column]], source_table: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted ones and rejects.

    ``rules`` lists ``(reason, failing)`` in order; a row failing several rules is
    rejected once, with the first reason. Rejects come back in the quarantine layout:
    source table, reason and the original row as a text map.
    """
    if not rules:
        empty = df.sparkSession.createDataFrame([], QUARANTINE_SCHEMA)
        return df, empty
    reason = None
    for name, failing in rules:
        failing = F.coalesce(failing, F.lit(False))
        reason = F.when(failing, F.lit(name)) if reason is None else reason.when(failing, F.lit(name))
    tagged = df.withColumn("_reason", reason)
    accepted = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejected = tagged.where(F.col("_reason").isNotNull()).select(
        F.lit(source_table).alias("source_table"),
        F.col("_reason").alias("reason"),
        record_map(df).alias("record"),
    )
    return accepted, rejected


def label_unknown(label: str = "source_type") -> Column:
    """Failing condition: the label is null or not one of the ranked labels."""
    return ~label_allowed(label)


def violation_counts(df: DataFrame, table_name: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Count rows breaking each rule, in one pass over ``df``.

    Returns one row per rule (zero violations included): table_name, rule, violations,
    passed.
    """
    counts = df.agg(*[F.count_if(F.coalesce(bad, F.lit(False))).alias(f"r{i}") for i, (_, bad) in enumerate(rules)])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("violations")) for i, (name, _) in enumerate(rules)])
        ).alias("r")
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("r.rule").alias("rule"),
        F.col("r.violations").cast("bigint").alias("violations"),
        (F.col("r.violations") == 0).alias("passed"),
    )


class ValidationError(ValueError):
    """Raised when a blocking rule has violations and no quarantine is configured."""


def require_no_violations(counts: DataFrame, blocking: Sequence[str] | None = None) -> None:
    """Fail before any write when a blocking rule has violations.

    Reads only the small violations table (one row per rule).
    """
    bad = counts.where(~F.col("passed"))
    if blocking is not None:
        bad = bad.where(F.col("rule").isin(list(blocking)))
    failures = bad.collect()
    if failures:
        text = ", ".join(f"{r['table_name']}.{r['rule']}={r['violations']}" for r in failures)
        raise ValidationError(f"blocking data-quality rules failed: {text}")
