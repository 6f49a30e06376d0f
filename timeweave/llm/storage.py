"""Reading the text tables and cutting long lineages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from timeweave.session import work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of ``folder``, stored as a Parquet file or a folder of them."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the session's shared work folder that no other run uses."""
    return f"{work_dir(spark)}/text/{name}-{uuid.uuid4().hex}"


#: Spark's setting that removes a query's shuffle files once it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage, so a lost executor costs a re-read. Spark also learns the true size
    of the table, and so broadcasts it in later joins only when it is small. The shuffle
    files behind the table are removed at once instead of lying on the executors' disks.
    """
    spark = df.sparkSession
    path = new_path(spark, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
