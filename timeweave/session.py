"""Session construction and the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "timeweave",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the reconciliation jobs.

    Adaptive execution is on so that shuffle partitions coalesce at run time, skewed
    join partitions are split and small lookups become broadcasts once their real size
    is known. The session time zone is UTC; all source times are naive anyway.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables this library writes: the session's checkpoint folder.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which every
    executor can reach. It is never invented here; a job that must write and finds no
    folder configured fails early with a clear message.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir on the session "
            "(a folder every executor can reach) before running jobs that write."
        )
    return value.rstrip("/")


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared work folder.

    A stage that several later stages read (the identity crosswalk feeds both extracts
    and both translations) would otherwise be recomputed, scans and joins included,
    once per reader. A reliable checkpoint writes it once to the folder named by
    ``spark.checkpoint.dir`` and cuts its lineage, so a lost executor costs a re-read,
    not a recomputation. A session that names no such folder is refused.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint(eager=True)
