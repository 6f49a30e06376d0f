"""Reading source tables from databases over JDBC, in parallel and only as far as needed.

A table is read in ranges of a numeric column, one query per task. For a cohort, its keys
become the queries' conditions, so rows of other people do not leave the database.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeweave.schemas import SOURCE_SCHEMAS


@dataclass(frozen=True)
class Split:
    """Reads a table in ``partitions`` ranges of ``column``. The bounds only place the cuts:
    rows outside them, and nulls, are read too."""

    column: str
    lowest: int
    highest: int
    partitions: int


@dataclass(frozen=True)
class Database:
    """Where a system's tables lie: ``names`` maps a source table to its name there, if it
    has another; ``properties`` holds the driver class and credentials."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    names: dict[str, str] = field(default_factory=dict)
    fetch_size: int = 10_000

    def options(self, table: str, split: Split | None = None) -> dict[str, str]:
        """The options of Spark's JDBC reader for one source table."""
        options = {**self.properties, "url": self.url, "dbtable": self.names.get(table, table), "fetchsize": str(self.fetch_size)}
        if split:
            if split.partitions < 1 or split.lowest >= split.highest:
                raise ValueError(f"no way to split {table}: {split}")
            options |= {
                "partitionColumn": split.column, "lowerBound": str(split.lowest),
                "upperBound": str(split.highest), "numPartitions": str(split.partitions),
            }
        return options


def _declared(df: DataFrame, table: str) -> DataFrame:
    """The columns of a source table with their declared types, whatever the database's."""
    fields = (field.split() for field in SOURCE_SCHEMAS[table].split(", "))
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in fields])


def read_table(spark: SparkSession, database: Database, table: str, split: Split | None = None) -> DataFrame:
    """A source table read from ``database``, by one task or as ``split`` says. Filters and
    the choice of columns are passed on to the database."""
    return _declared(spark.read.format("jdbc").options(**database.options(table, split)).load(), table)


def cohort_conditions(keys: DataFrame, column: str, partitions: int, most_listed: int = 1000) -> list[str]:
    """SQL conditions on ``column`` that together hold for every key of the cohort, and for
    each key only one of them.

    ``keys`` has one column; nulls and repeats do not count. The sorted keys are cut into at
    most ``partitions`` slices. A slice of up to ``most_listed`` keys is listed, a larger
    one becomes a range, so what reaches the driver is bounded whatever the cohort's size.

    Databases order text in their own ways, so text keys never become ranges: if a slice is
    too large to list, the whole column is read at once. Text must be compared exactly there,
    not without regard to case.
    """
    key = keys.columns[0]
    is_text = keys.schema[0].dataType.typeName() == "string"

    def literal(value: object) -> str:
        return "'" + str(value).replace("'", "''") + "'" if is_text else str(int(value))

    def conditions(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed, count, first, last = [], 0, None, None
        for batch in batches:
            values = batch[key]
            if len(values):
                first, last = values.iloc[0] if first is None else first, values.iloc[-1]
                count += len(values)
                listed += values.tolist()[: max(0, most_listed + 1 - len(listed))]
        if 0 < count <= most_listed:
            yield pd.DataFrame({"condition": [f"{column} IN ({', '.join(map(literal, listed))})"]})
        elif count:
            yield pd.DataFrame({"condition": [f"{column} BETWEEN {literal(first)} AND {literal(last)}"]})

    ordered = keys.where(F.col(key).isNotNull()).distinct().repartitionByRange(partitions, key).sortWithinPartitions(key)
    found = [r[0] for r in ordered.mapInPandas(conditions, "condition string").collect()]
    return [f"{column} IS NOT NULL"] if is_text and any(" BETWEEN " in c[: len(column) + 9] for c in found) else found


def read_cohort(spark: SparkSession, database: Database, table: str, column: str, keys: DataFrame, partitions: int = 64) -> DataFrame:
    """The rows of a source table whose ``column`` is among ``keys``, one query per slice of
    the cohort. Spark drops what a range let through. An empty cohort has no rows."""
    conditions = cohort_conditions(keys, column, partitions) or ["1 = 0"]
    options = database.options(table)
    url, name = options.pop("url"), options.pop("dbtable")
    rows = _declared(spark.read.jdbc(url, name, predicates=conditions, properties=options), table)
    wanted = keys.select(F.col(keys.columns[0]).alias("_key"))
    return rows.join(wanted, F.col(column) == F.col("_key"), "left_semi")
