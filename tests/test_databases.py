"""Options and conditions of database reads, tested without a database: the conditions are
applied to a DataFrame instead."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameReader

from timeweave.sources.databases import Database, Split, cohort_conditions, read_cohort

REGISTRY = Database("jdbc:example://registry", {"user": "reader"}, {"national_treatments": "rr.treatment"}, 500)


def test_reader_options():
    assert REGISTRY.options("national_patients") == {
        "user": "reader", "url": "jdbc:example://registry", "dbtable": "national_patients", "fetchsize": "500",
    }
    split = REGISTRY.options("national_treatments", Split("rr_no", 1, 900, 8))
    assert split["dbtable"] == "rr.treatment"
    assert [split[k] for k in ("partitionColumn", "lowerBound", "upperBound", "numPartitions")] == ["rr_no", "1", "900", "8"]
    with pytest.raises(ValueError, match="no way to split"):
        REGISTRY.options("national_treatments", Split("rr_no", 5, 5, 8))


@pytest.mark.parametrize("most_listed", [3, 1000])
@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_conditions_cover_every_key_once(spark, kind, most_listed):
    values = [i * i - 50 for i in range(60)]
    if kind == "string":
        values = [f"o'neil {v}" for v in values] + ["", " x"]
    keys = spark.createDataFrame([(v,) for v in [*values, *values[:9], None]], f"rr_no {kind}").repartition(3)
    found = cohort_conditions(keys, "rr_no", 5, most_listed)
    if kind == "string" and most_listed == 3:
        assert found == ["rr_no IS NOT NULL"]
    else:
        assert 1 < len(found) <= 5 and all(("IN" in c) == (most_listed > 3) for c in found)
    table = spark.createDataFrame([(v,) for v in values], f"rr_no {kind}")
    held = [r[0] for c in found for r in table.where(c).collect()]
    assert sorted(held) == sorted(values)


def test_only_the_cohort_is_read(spark, monkeypatch):
    rows = [(i, "U", "1", None, None) for i in range(100)] * 2
    stored = spark.createDataFrame(rows, "rr_no int, treatment_centre string, treatment_modality string, date_start timestamp, date_end timestamp")
    asked = []

    def jdbc(self, url, table, predicates, properties):
        asked.append((url, table, properties))
        parts = [stored.where(p) for p in predicates]
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    monkeypatch.setattr(DataFrameReader, "jdbc", jdbc)
    keys = spark.createDataFrame([(v,) for v in (3, 3, 70, 500, None)], "national_id bigint")
    found = read_cohort(spark, REGISTRY, "national_treatments", "rr_no", keys, partitions=2)
    assert sorted(r.rr_no for r in found.collect()) == [3, 3, 70, 70]
    assert dict(found.dtypes)["rr_no"] == "bigint" and dict(found.dtypes)["date_start"] == "timestamp_ntz"
    assert asked == [("jdbc:example://registry", "rr.treatment", {"user": "reader", "fetchsize": "500"})]
    assert read_cohort(spark, REGISTRY, "national_treatments", "rr_no", keys.where("false")).count() == 0
