"""Versioned Parquet tables with atomic upserts.

Plain Parquet has no MERGE, so an upsert writes a complete new version of the table
into a fresh folder under the table root and never touches a folder that is being
read. Spark's job commit writes ``_SUCCESS`` only after every task's output is in
place; a version without it is the partial output of a stopped attempt and is ignored
by readers and writers alike (it is never reused, so nothing has to be deleted).

Version folders are named ``version-<number>-<fingerprint>``, where the fingerprint is
computed from the base table and the change set. Writing the same change set onto the
same base again finds that the latest version has that fingerprint and returns it, so a
completed job can be rerun without changing anything. An older version with the same
fingerprint is not reused, since readers take the latest one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^version-(\d{8})-([0-9a-f]+)(?:-attempt-(\d+))?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


@dataclass(frozen=True)
class Version:
    number: int
    fingerprint: str
    path: str
    committed: bool


def list_versions(spark: SparkSession, root: str) -> list[Version]:
    """All version folders under ``root``, committed or not, oldest first."""
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        if not status.isDirectory():
            continue
        name = status.getPath().getName()
        match = _VERSION.match(name)
        if not match:
            continue
        path = status.getPath().toString()
        committed = fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))
        found.append(Version(int(match.group(1)), match.group(2), path, committed))
    return sorted(found, key=lambda v: (v.number, v.path))


def latest_version(spark: SparkSession, root: str) -> Version | None:
    """The newest committed version, or None when the table has none yet."""
    committed = [v for v in list_versions(spark, root) if v.committed]
    return committed[-1] if committed else None


def find_version(spark: SparkSession, root: str, fingerprint: str) -> Version | None:
    """The newest committed version with ``fingerprint``, or None."""
    found = [v for v in list_versions(spark, root) if v.committed and v.fingerprint == fingerprint]
    return found[-1] if found else None


def read_latest(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """Read the newest committed version of a versioned table."""
    version = latest_version(spark, root)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version.path)


def content_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> str:
    """An order-independent fingerprint of a frame's rows: the sum of 64-bit row hashes
    and the row count, computed by one aggregate."""
    cols = list(columns or df.columns)
    # The hash skips nulls, so which columns are null is hashed as well.
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in cols])
    row_hash = F.xxhash64(*[F.col(c) for c in cols], nulls).cast("decimal(38,0)")
    row = df.agg(F.coalesce(F.sum(row_hash), F.lit(0)).alias("h"), F.count(F.lit(1)).alias("n")).collect()[0]
    return f"{int(row['h']) % (1 << 64):016x}{int(row['n']):x}"


def commit_version(spark: SparkSession, root: str, frame: DataFrame, fingerprint: str) -> Version:
    """Write ``frame`` as the next version of the table at ``root``.

    Returns the latest version when it has the same fingerprint. A folder left by a
    stopped attempt is skipped and a fresh attempt folder is used.
    """
    versions = list_versions(spark, root)
    committed = [v for v in versions if v.committed]
    if committed and committed[-1].fingerprint == fingerprint:
        return committed[-1]
    number = (committed[-1].number + 1) if committed else 1
    taken = {v.path.rstrip("/").rsplit("/", 1)[-1] for v in versions}
    name = f"version-{number:08d}-{fingerprint}"
    attempt = 1
    while name in taken:
        attempt += 1
        name = f"version-{number:08d}-{fingerprint}-attempt-{attempt}"
    path = f"{root.rstrip('/')}/{name}"
    frame.write.mode("errorifexists").parquet(path)
    return next(v for v in list_versions(spark, root) if v.path.rstrip("/").endswith("/" + name))


def deterministic_id(*columns: Column) -> Column:
    """A UUID-shaped id derived from a record's content (SHA-256), so that a rerun on
    the same input gives the same id."""
    digest = F.sha2(F.concat_ws("␟", *[F.coalesce(c.cast("string"), F.lit("␀")) for c in columns]), 256)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(F.lit("8"), F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )


def upsert(base: DataFrame, rows: DataFrame, key: str = "id") -> DataFrame:
    """``base`` with every row whose key appears in ``rows`` replaced, plus the new rows.

    Nothing is deleted; the result keeps ``base``'s column order.
    """
    kept = base.join(rows.select(key), key, "left_anti")
    return kept.unionByName(rows.select(*base.columns))


class BatchStore:
    """Rows appended once per micro-batch, each batch in its own folder.

    A batch folder counts only when its write committed (``_SUCCESS``); a replayed batch
    whose folder is committed is skipped, and one whose earlier attempt stopped part-way
    is written to a fresh attempt folder. Readers take the first committed folder of
    each batch, so every batch's rows are read exactly once.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _folders(self) -> dict[int, list[tuple[str, bool]]]:
        fs, hroot, jvm = _fs(self.spark, self.root)
        found: dict[int, list[tuple[str, bool]]] = {}
        if not fs.exists(hroot):
            return found
        for status in fs.listStatus(hroot):
            name = status.getPath().getName()
            match = re.match(r"^batch-(\d{12})(?:-attempt-(\d+))?$", name)
            if not match or not status.isDirectory():
                continue
            path = status.getPath().toString()
            ok = fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))
            found.setdefault(int(match.group(1)), []).append((path, ok))
        return found

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append one batch's rows unless that batch is already stored."""
        attempts = self._folders().get(batch_id, [])
        if any(ok for _, ok in attempts):
            return
        name = f"batch-{batch_id:012d}"
        if attempts:
            name += f"-attempt-{len(attempts) + 1}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}")

    def read(self) -> DataFrame:
        """All stored rows, each batch once."""
        paths = []
        for _, attempts in sorted(self._folders().items()):
            committed = sorted(p for p, ok in attempts if ok)
            if committed:
                paths.append(committed[0])
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
