"""Suggesting target modality codes for registry codes the code table cannot translate.

Where a feed or national episode and a stored target episode of the same patient start
and end at about the same time, the registry code of one and the target modality of the
other are evidence that they mean the same thing. Each distinct source episode votes once
for every modality it agrees with; episodes that only touch or overlap do not vote, as
successive treatments of a patient do that too. A code's suggestion is the modality with
the most votes, if it has a clear share of them.

The same vote is computed for codes the table does translate, so the share of known
codes whose suggestion agrees with the table measures how far the suggestions can be
trusted. Copies are removed before the join, so a patient's votes are bounded by the
distinct ranges that start within a few days of each other, not by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.schemas import DEFAULT_TOLERANCE_DAYS


def code_votes(target: DataFrame, coded: DataFrame, days: int = DEFAULT_TOLERANCE_DAYS) -> tuple[DataFrame, DataFrame]:
    """Votes of source episodes that agree with a stored one.

    ``target``: ``patient_id, modality, from_date, to_date`` (stored episodes);
    ``coded``: ``patient_id, registry_code, from_date, to_date`` (source episodes in
    target patient ids, of the same type). Two episodes agree when their starts and their
    ends are at most ``days`` apart; an open end agrees with an open end only. Returns
    ``(votes, reach)``: ``votes`` holds ``registry_code, target_modality, episodes``
    (distinct source episodes that agree with the modality), ``reach`` holds
    ``registry_code, episodes`` (those that agree with any stored episode).
    """
    dated = F.col("patient_id").isNotNull() & F.col("from_date").isNotNull() & F.col("_code").isNotNull()
    # Starts at most `days` apart lie in the same span of `days + 1` days or in neighbours.
    span = F.floor(F.unix_date("from_date") / (days + 1))
    stored = target.select("patient_id", F.col("modality").cast("string").alias("_code"), "from_date", "to_date").where(dated).distinct()
    stored = stored.select("patient_id", F.col("_code").alias("target_modality"), F.col("from_date").alias("_from"), F.col("to_date").alias("_to"), span.alias("_span"))
    codes = coded.select("patient_id", F.col("registry_code").alias("_code"), "from_date", "to_date").where(dated).distinct()
    codes = codes.withColumn("_span", F.explode(F.array(span - 1, span, span + 1)))
    ends_agree = F.abs(F.datediff("to_date", "_to")) <= days
    agree = (F.abs(F.datediff("from_date", "_from")) <= days) & F.coalesce(ends_agree, F.col("to_date").isNull() & F.col("_to").isNull())
    episode = ["patient_id", F.col("_code").alias("registry_code"), "from_date", "to_date"]
    found = codes.join(stored, ["patient_id", "_span"]).where(agree).select(*episode, "target_modality").distinct()
    count = F.count(F.lit(1)).alias("episodes")
    votes = found.groupBy("registry_code", "target_modality").agg(count)
    return votes, found.drop("target_modality").distinct().groupBy("registry_code").agg(count)


def suggest_code_mappings(
    target: DataFrame,
    coded: DataFrame,
    code_maps: DataFrame,
    days: int = DEFAULT_TOLERANCE_DAYS,
    least_confidence: float = 0.5,
) -> DataFrame:
    """One row per registry code used by the source episodes.

    ``coded`` also carries ``source`` (``feed`` or ``national``). Columns:
    ``registry_code``; ``status``: ``missing`` (not in the table), ``no_equivalent``
    (listed with no target code) or ``mapped``; ``table_modality`` (smallest listed
    target code); ``feed_rows`` and ``national_rows`` (episodes carrying the code);
    ``episodes`` (distinct ones with the code that agree with some stored episode);
    ``likeliest_modality`` with its ``support`` (episodes) and ``confidence`` (support /
    episodes); ``runner_up_modality`` and ``runner_up_support``; ``suggested_modality``,
    the likeliest one where its confidence reaches ``least_confidence``, else null;
    ``agrees_with_table`` (mapped codes with a suggestion only). Ties go to the smaller
    modality.
    """
    votes, reach = code_votes(target, coded, days)
    order = F.struct((-F.col("episodes")).alias("_n"), F.col("target_modality").alias("_m"))
    pick = F.struct("target_modality", "episodes")
    best = votes.groupBy("registry_code").agg(F.min_by(pick, order).alias("_best"))
    second = (
        votes.join(best, "registry_code")
        .where(F.col("target_modality") != F.col("_best.target_modality"))
        .groupBy("registry_code")
        .agg(F.min_by(pick, order).alias("_second"))
    )
    used = coded.where(F.col("registry_code").isNotNull()).groupBy("registry_code").agg(
        F.sum(F.when(F.col("source") == "feed", 1).otherwise(0)).cast("bigint").alias("feed_rows"),
        F.sum(F.when(F.col("source") == "national", 1).otherwise(0)).cast("bigint").alias("national_rows"),
    )
    table = (
        code_maps.where((F.col("map_name") == "modality") & F.col("source_code").isNotNull())
        .groupBy(F.col("source_code").alias("registry_code"))
        .agg(F.min("target_code").alias("table_modality"), F.lit(True).alias("_listed"))
    )
    rows = (
        used.join(table, "registry_code", "left")
        .join(best, "registry_code", "left")
        .join(second, "registry_code", "left")
        .join(reach.withColumnRenamed("episodes", "_reach"), "registry_code", "left")
    )
    status = (
        F.when(F.col("table_modality").isNotNull(), "mapped")
        .when(F.col("_listed"), "no_equivalent")
        .otherwise("missing")
    )
    episodes = F.coalesce(F.col("_reach"), F.lit(0)).cast("bigint")
    likeliest, support = F.col("_best.target_modality"), F.col("_best.episodes")
    confidence = support / F.when(episodes > 0, episodes)
    suggested = F.when(confidence >= least_confidence, likeliest)
    return rows.select(
        "registry_code",
        status.alias("status"),
        "table_modality",
        "feed_rows",
        "national_rows",
        episodes.alias("episodes"),
        suggested.alias("suggested_modality"),
        likeliest.alias("likeliest_modality"),
        support.alias("support"),
        confidence.alias("confidence"),
        F.col("_second.target_modality").alias("runner_up_modality"),
        F.col("_second.episodes").alias("runner_up_support"),
        F.when(F.col("table_modality").isNotNull(), suggested == F.col("table_modality")).alias("agrees_with_table"),
    )
