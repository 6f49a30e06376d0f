"""Reading source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timeweave.schemas import SOURCE_SCHEMAS


class Tables:
    """Lazy access to the source tables stored as Parquet under one folder.

    ``tables.target_episodes`` (or ``tables["target_episodes"]``) reads
    ``<base>/target_episodes.parquet`` with its declared schema. Frames are created on
    first use and reused, so one job plans each scan once.
    """

    def __init__(self, spark: SparkSession, base: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def with_table(self, name: str, frame: DataFrame) -> "Tables":
        """A copy whose ``name`` table is ``frame`` (for tests and streaming batches)."""
        copy = Tables(self.spark, self.base, self._frames)
        copy._frames[name] = frame
        return copy


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{base.rstrip('/')}/{name}.parquet")
