"""Streaming jobs: feed treatments and national transplants read as streams.

Each job reads its source folder as a file stream (any number of files, any order,
any batching), processes what is available in micro-batches and stops; progress lives
in a checkpoint below the session's shared work folder, so the next call resumes where
the last one stopped. The static inputs (crosswalk, lookups) are prepared once per
call and persisted, so micro-batches do not recompute them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeweave.jobs import dataset_root
from timeweave.operators.harmonize import harmonize_feed_episodes, harmonize_national_transplants
from timeweave.operators.identity import identity_crosswalk
from timeweave.operators.quality import QUARANTINE_SCHEMA, record_map
from timeweave.plans.episodes import EPISODE_KEY, merge_episodes
from timeweave.plans.transplants import HARMONIZED_COLUMNS, TRANSPLANT_KEY, chain_national_transplants, earliest_in_chain
from timeweave.schemas import EPISODE_SCHEMA, SOURCE_SCHEMAS
from timeweave.sinks.keyed import KeyedTable
from timeweave.sinks.versioned import BatchStore, commit_version, read_latest
from timeweave.sources import extracts
from timeweave.sources.lookups import modality_code_lookup, satellite_lookup, unit_id_lookup
from timeweave.sources.tables import Tables
from timeweave.streaming.incremental import refresh_keys, run_available

HARMONIZED_TRANSPLANT_SCHEMA = (
    "id string, patient_id bigint, modality bigint, date date, date_of_failure date, "
    "source_group_id bigint, transplant_group_id bigint, source_type string"
)
EARLIEST_SCHEMA = (
    "id string, patient_id bigint, modality bigint, date date, date_of_failure date, "
    "source_group_id bigint, source_type string, transplant_group_id bigint"
)
VALIDATION_SCHEMA = "rule string, violations bigint, rows_seen bigint"

# Rules checked on every arriving feed treatment, in report order.
FEED_RULES = ["start_null", "end_before_start", "modality_null", "unit_null"]


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A source table of ``folder`` read as a file stream.

    The table is a folder ``<table>.parquet`` of part files, or files named
    ``<table>*.parquet``. A folder that holds neither is refused.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    source, names = (str(path), "*.parquet") if fs.isDirectory(path) else (folder, f"{table}*.parquet")
    if not fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source}/{names}")):
        raise FileNotFoundError(f"no files of {table} in {folder}")
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).option("pathGlobFilter", names)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _persisted_crosswalk(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    crosswalk = identity_crosswalk(tables.target_numbers, tables.target_people, tables.feed_numbers, tables.national_patients)
    path = f"{root}/crosswalk-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    crosswalk.write.mode("errorifexists").parquet(path)
    return spark.read.schema(crosswalk.schema).parquet(path)


def merge_feed_stream(
    spark: SparkSession, tables: Tables, stream: DataFrame, root: str, days: int = 5
) -> DataFrame:
    """Keep the merged feed episodes current while feed treatments stream in.

    Rows with a null start go to the quarantine store; the others are harmonised and
    stored, and the (patient, modality) keys they touch are re-merged from all stored
    rows of those keys. Returns the current merged table.
    """
    crosswalk = _persisted_crosswalk(spark, tables, f"{root}/static")
    codes = modality_code_lookup(tables.code_maps)
    satellites = satellite_lookup(tables.code_maps)
    units = unit_id_lookup(tables.unit_groups)
    people = tables.feed_numbers
    harmonized_rows = KeyedTable(spark, f"{root}/harmonized", EPISODE_SCHEMA, EPISODE_KEY)
    merged = KeyedTable(spark, f"{root}/merged", EPISODE_SCHEMA, EPISODE_KEY)
    quarantine = BatchStore(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, rejects = extracts.extract_feed_episodes(batch, people, crosswalk)
        quarantine.write(rejects, batch_id)
        harmonized = harmonize_feed_episodes(rows, crosswalk, codes, satellites, units)
        refresh_keys(harmonized, batch_id, harmonized_rows, merged, lambda touched: merge_episodes(touched, days=days))

    run_available(stream, f"{root}/checkpoint", handle)
    return merged.read()


def dedup_transplant_stream(spark: SparkSession, tables: Tables, stream: DataFrame, root: str, days: int = 5) -> DataFrame:
    """Keep the earliest record of each chain of repeated national transplants current
    while national transplants stream in. Returns the current table."""
    crosswalk = _persisted_crosswalk(spark, tables, f"{root}/static")
    hospitals = unit_id_lookup(tables.unit_groups, hospitals_only=True)
    sites = tables.transplant_sites
    records = KeyedTable(spark, f"{root}/harmonized", HARMONIZED_TRANSPLANT_SCHEMA, TRANSPLANT_KEY)
    earliest = KeyedTable(spark, f"{root}/earliest", EARLIEST_SCHEMA, TRANSPLANT_KEY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = extracts.extract_national_transplants(batch, sites, crosswalk)
        harmonized = harmonize_national_transplants(rows, crosswalk, hospitals).select(*HARMONIZED_COLUMNS)
        refresh_keys(harmonized, batch_id, records, earliest, lambda touched: earliest_in_chain(chain_national_transplants(touched, days)))

    run_available(stream, f"{root}/checkpoint", handle)
    return earliest.read()


def feed_rule_flags(rows: DataFrame) -> DataFrame:
    """One row per (feed treatment, rule) with whether the row breaks the rule."""
    c = F.col
    checks = {
        "start_null": c("fromtime").isNull(),
        "end_before_start": F.coalesce(F.to_date("totime") < F.to_date("fromtime"), F.lit(False)),
        "modality_null": c("admitreasoncode").isNull(),
        "unit_null": c("healthcarefacilitycode").isNull(),
    }
    entries = F.array(*[F.struct(F.lit(rule).alias("rule"), checks[rule].alias("broken")) for rule in FEED_RULES])
    return rows.select(record_map(rows).alias("record"), F.explode(entries).alias("check")).select(
        "record", "check.rule", "check.broken"
    )


def validate_feed_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Running violation counts per rule over a stream of feed treatments.

    Failing rows are quarantined per batch with the rule as reason; the counts table is
    the previous counts plus the batch's, committed per batch id.
    """
    quarantine = BatchStore(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
    counts_root = f"{root}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        flags = feed_rule_flags(batch)
        failing = flags.where("broken").select(
            F.lit("feed_treatments").alias("source_table"), F.col("rule").alias("reason"), "record"
        )
        quarantine.write(failing, batch_id)
        batch_counts = flags.groupBy("rule").agg(
            F.count_if("broken").alias("violations"), F.count(F.lit(1)).alias("rows_seen")
        )
        previous = read_latest(spark, counts_root, VALIDATION_SCHEMA)
        if previous is not None:
            batch_counts = batch_counts.unionByName(previous).groupBy("rule").agg(
                F.sum("violations").alias("violations"), F.sum("rows_seen").alias("rows_seen")
            )
        commit_version(spark, counts_root, batch_counts.select(
            "rule", F.col("violations").cast("bigint"), F.col("rows_seen").cast("bigint")
        ), f"{batch_id:012x}")

    run_available(stream, f"{root}/checkpoint", handle)
    counts = read_latest(spark, counts_root, VALIDATION_SCHEMA)
    rules = spark.createDataFrame([(r,) for r in FEED_RULES], "rule string")
    if counts is None:
        return rules.select("rule", F.lit(0).cast("bigint").alias("violations"), F.lit(0).cast("bigint").alias("rows_seen"))
    total = counts.agg(F.max("rows_seen").alias("_total"))
    return rules.join(counts, "rule", "left").crossJoin(total).select(
        "rule",
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
        F.coalesce("rows_seen", "_total", F.lit(0)).cast("bigint").alias("rows_seen"),
    )


def _stream_root(spark: SparkSession, base: str, name: str) -> str:
    """Where a stream over ``base`` keeps its progress and results, so that the next call
    continues where the last one stopped."""
    return f"{dataset_root(spark, base)}/streams/{name}"


def streaming_feed_merge(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merged feed episodes maintained from the feed treatments read as a stream.

    Each call takes in what has arrived since the last one with the same ``root``.
    """
    stream = read_stream(spark, base, "feed_treatments")
    return merge_feed_stream(spark, Tables(spark, base), stream, root or _stream_root(spark, base, "feed_merge"))


def streaming_transplant_dedup(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Earliest national transplant per chain, maintained from a stream of records; see
    ``streaming_feed_merge`` for ``root``."""
    stream = read_stream(spark, base, "national_transplants")
    return dedup_transplant_stream(spark, Tables(spark, base), stream, root or _stream_root(spark, base, "transplant_dedup"))


def streaming_feed_validation(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Running violation counts per rule over feed treatments read as a stream; see
    ``streaming_feed_merge`` for ``root``."""
    stream = read_stream(spark, base, "feed_treatments")
    return validate_feed_stream(spark, stream, root or _stream_root(spark, base, "feed_validation"))
