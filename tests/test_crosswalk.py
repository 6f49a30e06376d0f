"""The identity crosswalk on people who mostly lack the numbers it tries. All are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from timeweave.operators.identity import KIND_COLUMNS, waterfall_national_match


def test_rows_without_a_number_are_spread_over_all_tasks(spark):
    kinds = ", ".join(f"{kind} string" for kind in KIND_COLUMNS)
    people = [(f"t{i}", f"n{i}" if i % 10 == 0 else None, None, f"h{i}" if i % 10 == 1 else None) for i in range(4000)]
    rows = spark.createDataFrame(people, f"target_id string, {kinds}")
    national = spark.createDataFrame([(i, f"n{i}", None, f"h{i}") for i in range(4000)], f"rr_no bigint, {kinds}")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        found = waterfall_national_match(rows, national).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r.target_id: r.national_id for r in found} == {f"t{i}": i if i % 10 < 2 else None for i in range(4000)}
    tasks = [r.task for r in found]
    assert max(map(tasks.count, set(tasks))) < 1000
