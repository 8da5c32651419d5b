"""Typo detection for city names and VINs. Both searches are exact and avoid a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt import settings
from forecourt.functions.text import is_non_empty
from forecourt.operators.frames import union_all
from forecourt.operators.signatures import (
    explode_edit_patterns,
    explode_masks,
    explode_segments,
)
from forecourt.operators.skew import lookup, with_group_totals
from forecourt.session import materialize

MAX_DISTANCE = 2
# A segment shared by more spellings than this is a hot key and is not used to generate pairs.
CROWD = 8
# Text of this length or shorter is not split into segments.
SHORT_TEXT_LENGTH = 8
ROW_OVERHEAD_BYTES = 32


def suggest_city_corrections(addresses: DataFrame, ratio: int = 5) -> DataFrame:
    """For each city, suggest a spelling within two edits that is at least ``ratio`` times as common.

    Candidates are ranked by lowest edit distance, then highest frequency, then code point order.
    """
    counts = addresses.filter(is_non_empty(F.col("city"))).groupBy("city").count()
    cities = materialize(counts.toDF("city", "city_rows"), "cities")
    suggestions = cities.filter(F.col("city_rows") >= ratio).toDF(
        "suggestion", "suggestion_rows"
    )
    max_rows = cities.agg(F.max("city_rows")).first()[0] or 0
    rare_cities = cities.filter(ratio * F.col("city_rows") <= max_rows)
    distance = F.levenshtein("city", "suggestion", MAX_DISTANCE).alias("distance")
    sort_key = F.struct(
        distance, -F.col("suggestion_rows"), "suggestion", "suggestion_rows"
    )
    return (
        _build_candidate_pairs(rare_cities, suggestions)
        .filter(
            (F.col("suggestion_rows") >= ratio * F.col("city_rows")) & (distance > 0)
        )
        .groupBy("city", "city_rows")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "city",
            "best.suggestion",
            "best.distance",
            "city_rows",
            "best.suggestion_rows",
        )
    )


def _build_candidate_pairs(cities: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Build candidate pairs that are guaranteed to include every city's best suggestion.

    Names are joined on a shared segment unless it is a hot key. Names with a hot segment are split
    again on their remaining text, and those too short to split fall back to edit patterns.
    """
    probes = cities.withColumns({"rest": F.col("city"), "pattern": F.lit(0)})
    targets = suggestions.withColumns(
        {"rest": F.col("suggestion"), "pattern": F.lit(0)}
    )
    length = F.length("rest")
    pairs, short_probes, short_targets = [], [], []
    while True:
        short_probes.append(probes.filter(length <= SHORT_TEXT_LENGTH + MAX_DISTANCE))
        short_targets.append(targets.filter(length <= SHORT_TEXT_LENGTH))
        probes = explode_segments(
            probes.filter(length > SHORT_TEXT_LENGTH - MAX_DISTANCE), MAX_DISTANCE, True
        )
        targets = explode_segments(
            targets.filter(length > SHORT_TEXT_LENGTH), MAX_DISTANCE
        )
        targets = with_group_totals(targets, ["pattern"], {"sharers": F.count("*")})
        targets = materialize(targets, "segments")
        is_hot = F.col("sharers") > CROWD
        matches = lookup(probes, targets.filter(~is_hot).drop("rest"), ["pattern"])
        pairs.append(matches.select(*cities.columns, *suggestions.columns))
        targets = targets.filter(is_hot).drop("sharers")
        if targets.isEmpty():
            break
        probes = lookup(
            probes, targets.select("pattern").distinct(), ["pattern"], "left_semi"
        )
        probes = materialize(probes.distinct(), "crowded-cities")
    fallback_cities = union_all(short_probes).select(*cities.columns).distinct()
    fallback_suggestions = (
        union_all(short_targets).select(*suggestions.columns).distinct()
    )
    return union_all(
        [*pairs, _best_candidates_by_pattern(fallback_cities, fallback_suggestions)]
    )


def _best_candidates_by_pattern(cities: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Pair each city with the most common spelling for each of its edit patterns.

    All spellings that share a pattern are close enough, so only the most common can rank first.
    Keeping one row per pattern avoids a quadratic join within a cluster of misspellings.
    """

    def build_patterns(df: DataFrame, column: str) -> DataFrame:
        # A few names explode into many patterns, so repartition first to spread the work.
        repartitioned = df.repartition(
            cities.sparkSession.sparkContext.defaultParallelism, column
        )
        return union_all(
            explode_edit_patterns(repartitioned, column, edits).withColumn(
                "edits", F.lit(edits)
            )
            for edits in range(1, MAX_DISTANCE + 1)
        )

    most_common = F.min(
        F.struct(-F.col("suggestion_rows"), *suggestions.columns)
    ).alias("best")
    best = (
        build_patterns(suggestions, "suggestion")
        .groupBy("edits", "pattern")
        .agg(most_common)
    )
    return (
        build_patterns(cities, "city")
        .join(best.hint("merge"), ["edits", "pattern"])
        .select(*cities.columns, "best.suggestion", "best.suggestion_rows")
        .distinct()
    )


def find_vin_typo_matches(sales: DataFrame, visits: DataFrame) -> DataFrame:
    """Match serviced VINs that have no sale to sold VINs that differ by one character.

    ``same_customer`` is true if a buyer of the sold VIN also has a visit for the serviced VIN.
    """
    buyers = sales.dropna(subset="vin").select(
        F.upper("vin").alias("sold_vin"), "customer_id"
    )
    sold_vins = buyers.select("sold_vin").distinct()
    unmatched_visits = materialize(
        visits.dropna(subset="vin")
        .groupBy(F.upper("vin").alias("visit_vin"), "customer_id")
        .count()
        .transform(lookup, sold_vins.toDF("visit_vin"), ["visit_vin"], "left_anti"),
        "unsold-vehicles",
    )
    unsold_vins = unmatched_visits.groupBy("visit_vin").agg(
        F.sum("count").alias("visit_rows")
    )
    matches = (
        _build_unsold_vin_masks(unsold_vins)
        .join(explode_masks(sold_vins, "sold_vin"), "mask")
        .filter(F.length("visit_vin") == F.length("sold_vin"))
        .filter(F.levenshtein("visit_vin", "sold_vin", 1) == 1)
    )
    pairs = materialize(
        matches.select("visit_vin", "sold_vin", "visit_rows").distinct(), "vin-pairs"
    )

    join_keys = ["visit_vin", "sold_vin"]
    same_customer_pairs = (
        lookup(unmatched_visits.drop("count"), pairs.select(*join_keys), ["visit_vin"])
        .join(buyers.distinct(), ["sold_vin", "customer_id"], "left_semi")
        .select(*join_keys, F.lit(True).alias("same_customer"))
        .distinct()
    )
    return pairs.join(same_customer_pairs, join_keys, "left").fillna(False)


def _build_unsold_vin_masks(unsold_vins: DataFrame) -> DataFrame:
    """Explode unsold VINs into masks and hint the cheapest join strategy for their size.

    Without the hint, Spark would use each side's size before VINs explode to one row per character.
    """
    spark = unsold_vins.sparkSession
    length = F.octet_length("visit_vin").cast("bigint")
    size_bytes = (
        unsold_vins.agg(F.sum(length * (length + ROW_OVERHEAD_BYTES))).first()[0] or 0
    )
    if size_bytes <= settings.broadcast_threshold_bytes(spark):
        strategy = "broadcast"
    elif size_bytes / settings.shuffle_partitions(
        spark
    ) <= settings.max_partition_bytes(spark):
        strategy = "shuffle_hash"
    else:
        strategy = "merge"
    return explode_masks(unsold_vins, "visit_vin").hint(strategy)
