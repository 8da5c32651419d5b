"""Region dictionary coverage checks for incoming addresses."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.keywords import (
    extract_all_keywords,
    extract_first_keyword,
    has_keyword,
)
from forecourt.functions.text import clean_text, is_non_empty
from forecourt.operators.frames import union_all
from forecourt.plans.addresses import clean_addresses
from forecourt.session import create_small_df
from forecourt.sources.dictionary import (
    ABBREVIATIONS_KEY,
    REGION_COLUMNS,
    RegionDictionary,
)


def find_keyword_matches(
    address_drops: DataFrame, dictionary: RegionDictionary
) -> DataFrame:
    """Extract each row's region keywords. Multiple distinct matches in one list are ``ambiguous``."""
    matches = {}
    for column in REGION_COLUMNS:
        matches[f"{column}_bases"] = extract_all_keywords(
            F.col(column), dictionary.bases(column)
        )
        matches[f"{column}_directions"] = extract_all_keywords(
            F.col(column), dictionary.directions(column)
        )
    multi_match_flags = [F.array_size(F.array_distinct(name)) > 1 for name in matches]
    is_ambiguous = (
        reduce(operator.or_, multi_match_flags).eqNullSafe(True).alias("ambiguous")
    )
    matched_df = clean_addresses(address_drops).withColumns(matches)
    return matched_df.select("id", "file_date", *matches, is_ambiguous)


def find_unmapped_values(
    address_drops: DataFrame, dictionary: RegionDictionary
) -> DataFrame:
    """Return cleaned cities and provinces that are not standardised, with the missing keyword type."""

    def build_match_status(column: str) -> Column:
        value = F.col(column)
        has_direction = has_keyword(value, dictionary.directions(column))
        missing_keyword_type = F.when(
            has_keyword(value, dictionary.bases(column)),
            F.when(~has_direction, "direction"),
        ).otherwise(F.when(has_direction, "base").otherwise("both"))
        fields = F.lit(column).alias("column_name"), value.alias("cleaned_value")
        return F.struct(*fields, missing_keyword_type.alias("lacks"))

    return (
        clean_addresses(address_drops)
        .select(
            "customer_id",
            "file_date",
            F.inline(F.array(*map(build_match_status, REGION_COLUMNS))),
        )
        .filter(is_non_empty(F.col("cleaned_value")) & F.isnotnull("lacks"))
        .groupBy("column_name", "cleaned_value", "lacks")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customers"),
            F.min("file_date").alias("first_seen"),
        )
    )


def count_dictionary_entry_usage(
    address_drops: DataFrame, dictionary: RegionDictionary
) -> DataFrame:
    """Count the rows that contain each dictionary entry and the rows where it is the chosen match.

    An entry that matches but is never chosen is shadowed by an earlier one. Keywords are
    searched once per distinct value, not once per row.
    """
    usage_counts = (
        union_all(
            _keyword_hits(address_drops, dictionary, column)
            for column in REGION_COLUMNS
        )
        .groupBy("list_name", "keyword")
        .agg(
            F.sum("rows").alias("rows_containing"),
            F.sum(F.when(F.col("chosen"), F.col("rows"))).alias("rows_chosen"),
        )
    )
    schema = "list_name string, list_pos int, keyword string"
    entries = create_small_df(address_drops.sparkSession, dictionary.entries(), schema)
    first_position = F.min("list_pos").over(Window.partitionBy("list_name", "keyword"))
    rows_chosen = F.when(F.col("list_pos") == first_position, F.col("rows_chosen"))
    return (
        entries.join(usage_counts, ["list_name", "keyword"], "left")
        .select(*entries.columns, "rows_containing", rows_chosen.alias("rows_chosen"))
        .fillna(0)
    )


def _keyword_hits(
    address_drops: DataFrame, dictionary: RegionDictionary, column: str
) -> DataFrame:
    """Return one row per distinct raw value of ``column`` and matching dictionary entry."""
    value = F.col("value")

    def build_matches(
        list_name: str, matched_keywords: Column, chosen_keyword: Column
    ) -> Column:
        def build_match(keyword: Column) -> Column:
            fields = F.lit(list_name).alias("list_name"), keyword.alias("keyword")
            return F.struct(*fields, (keyword == chosen_keyword).alias("chosen"))

        return F.transform(matched_keywords, build_match)

    def to_keyword_array(keywords: list[str]) -> Column:
        return F.array_distinct(F.lit(keywords).cast("array<string>"))

    match_arrays = []
    for name in dictionary.list_names(column):
        keywords = dictionary.keywords(name)
        matched_keywords = F.filter(
            to_keyword_array(keywords), lambda keyword: value.contains(keyword)
        )
        match_arrays.append(
            build_matches(
                name, matched_keywords, extract_first_keyword(value, keywords)
            )
        )
    if column == "city":
        exact_matches = F.array_intersect(
            to_keyword_array(list(dictionary.abbreviations)), F.array(value)
        )
        match_arrays.append(build_matches(ABBREVIATIONS_KEY, exact_matches, value))
    value_counts = address_drops.groupBy(column).agg(F.count("*").alias("rows"))
    cleaned_df = value_counts.withColumn("value", clean_text(F.col(column)))
    return cleaned_df.select("rows", F.inline(F.concat(*match_arrays)))
