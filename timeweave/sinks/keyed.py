"""Result tables of which only the parts that changed are written again.

Rows are dealt to a fixed number of parts by a hash of their key. A write adds files for
the parts it changes, in a folder of its own, and then commits a small index that names the
folders making up each part. Files are never changed or removed, so other parts keep theirs,
readers see a write as a whole or not at all, and earlier versions stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeweave.sinks.versioned import Version, commit_version, find_version, latest_version

_INDEX = "part int, folder string"


class KeyedTable:
    """A table at ``root`` whose rows with equal ``keys`` lie in the same of ``parts`` parts.

    Choose ``parts`` so that one holds a few hundred megabytes; it is fixed once the table
    has been written.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str], parts: int = 64) -> None:
        self.spark, self.root, self.schema, self.keys, self.parts = spark, root.rstrip("/"), schema, list(keys), parts

    def version(self, fingerprint: str | None = None) -> Version | None:
        """The latest version, or the latest one written with ``fingerprint``."""
        index = f"{self.root}/index"
        return find_version(self.spark, index, fingerprint) if fingerprint else latest_version(self.spark, index)

    def parts_of(self, keys: DataFrame) -> list[int]:
        """The parts that hold the given keys; at most as many as the table has."""
        return [r[0] for r in keys.select(self._part()).distinct().collect()]

    def _part(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int").alias("_part")

    def _index(self, version: Version | None) -> list[tuple[int, str]]:
        if version is None:
            return []
        return [tuple(r) for r in self.spark.read.schema(_INDEX).parquet(version.path).collect()]

    def read(self, version: Version | None = None, parts: Sequence[int] | None = None, added_by: str | None = None) -> DataFrame:
        """The rows of a version (the latest one by default), of some parts only, or only
        those that the write with the fingerprint ``added_by`` added."""
        index = self._index(version or self.version())
        live = [(p, f) for p, f in index if (parts is None or p in set(parts)) and (added_by is None or f.startswith(f"{added_by}-"))]
        if not live:
            return self.spark.createDataFrame([], self.schema)
        rows = f"{self.root}/rows"
        found = self.spark.read.schema(f"{self.schema}, _folder string, _part int").option("basePath", rows)
        found = found.parquet(*sorted({f"{rows}/_folder={folder}" for _, folder in live}))
        return found.where(F.concat_ws("/", "_folder", "_part").isin([f"{f}/{p}" for p, f in live])).drop("_folder", "_part")

    def write(self, rows: DataFrame, fingerprint: str, replaced: Sequence[int] = (), base: Version | None = None) -> Version:
        """Adds ``rows`` to the version ``base`` (the latest one by default), in place of all
        rows of the parts ``replaced``. If the latest version was written with the same
        ``fingerprint``, nothing happens, so a repeated write changes nothing."""
        latest = self.version()
        if latest and latest.fingerprint == fingerprint:
            return latest
        folder = f"{fingerprint}-{uuid.uuid4().hex}"
        path = f"{self.root}/rows/_folder={folder}"
        columns = [c.split()[0] for c in self.schema.split(", ")]
        rows.select(*columns, self._part()).hint("rebalance", "_part").write.partitionBy("_part").parquet(path)
        written = self.spark.read.schema("_part int").parquet(path).distinct().collect()
        index = [(p, f) for p, f in self._index(base or latest) if p not in set(replaced)]
        index += [(r[0], folder) for r in written]
        return commit_version(self.spark, f"{self.root}/index", self.spark.createDataFrame(index, _INDEX).coalesce(1), fingerprint)
