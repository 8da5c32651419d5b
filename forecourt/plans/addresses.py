"""Clean address rows, standardize their regions and select each customer's current address."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.keywords import full_name, standardize_region
from forecourt.functions.labels import UNKNOWN
from forecourt.functions.text import clean_text, is_non_empty, strip_affix
from forecourt.operators.frames import map_columns
from forecourt.operators.keyed import max_row_per_key
from forecourt.sources.dictionary import REGION_COLUMNS, RegionDictionary

TEXT_COLUMNS = ("address", *REGION_COLUMNS)

# The administrative (prefix, suffix) of city and province names.
ADMIN_AFFIXES = {"city": ("KOTA ", ", KOTA"), "province": ("PROV. ", ", PROV.")}


def clean_addresses(rows: DataFrame) -> DataFrame:
    """Normalize address, city and province, if present, to trimmed, upper-case, single-line text."""
    return map_columns(
        rows, clean_text, *[name for name in TEXT_COLUMNS if name in rows.columns]
    )


def standardize_regions(cleaned: DataFrame, dictionary: RegionDictionary) -> DataFrame:
    """Rewrite city and province as ``<base name> <direction>`` where both parts are found.

    All other text in such a value is discarded: ``PAPUA BARAT DAYA`` becomes ``PAPUA BARAT``.
    """
    return cleaned.withColumns(
        {
            name: standardize_region(
                F.col(name), dictionary.bases(name), dictionary.directions(name)
            )
            for name in REGION_COLUMNS
        }
    )


def expand_abbreviations(cleaned: DataFrame, dictionary: RegionDictionary) -> DataFrame:
    """Expand cities whose entire value is an abbreviation, and flag them in ``expanded``."""
    expanded_city = full_name(F.col("city"), dictionary.abbreviations)
    return cleaned.withColumns(
        {
            "city": F.coalesce(expanded_city, "city"),
            "expanded": expanded_city.isNotNull(),
        }
    )


def prepare_addresses(
    rows: DataFrame, dictionary: RegionDictionary, abbreviations: bool = False
) -> DataFrame:
    """Clean and standardize raw address rows before they are validated and stored."""
    cleaned = clean_addresses(rows)
    if abbreviations:
        cleaned = expand_abbreviations(cleaned, dictionary).drop("expanded")
    return standardize_regions(cleaned, dictionary)


def restandardize_regions(
    addresses: DataFrame, dictionary: RegionDictionary
) -> DataFrame:
    """Apply the current dictionary to stored regions. Changed rows keep prior values in ``old``."""
    regions = F.struct(*REGION_COLUMNS)
    return (
        addresses.withColumn("old", regions)
        .transform(map_columns, clean_text, *REGION_COLUMNS)
        .transform(expand_abbreviations, dictionary)
        .transform(standardize_regions, dictionary)
        .select(
            *addresses.columns,
            F.when(F.col("old") != regions, F.col("old")).alias("old"),
        )
    )


def strip_admin_affixes(
    cleaned: DataFrame, affixes: Mapping[str, tuple[str, str]] = ADMIN_AFFIXES
) -> DataFrame:
    """Remove each column's (prefix, suffix), so that names with and without them match."""
    return cleaned.withColumns(
        {name: strip_affix(F.col(name), *affixes[name]) for name in affixes}
    )


def first_rows_per_file(
    prepared: DataFrame, file_col: str, limit: int = 3
) -> DataFrame:
    """Return each file's first ``limit`` rows in a deterministic order, numbered in ``row_no``.

    Spark applies the limit in every task before the shuffle, so large files are not shuffled in full.
    """
    order_cols = ("id", "customer_id", "created_at", *TEXT_COLUMNS)
    row_number = F.row_number().over(
        Window.partitionBy(file_col).orderBy(*map(F.asc_nulls_last, order_cols))
    )
    return prepared.withColumn("row_no", row_number).filter(F.col("row_no") <= limit)


def get_current_addresses(addresses: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each customer's current address.

    The current address has the highest ``id``. ``created_at`` is ignored as it is often backdated.
    """
    return max_row_per_key(addresses, ["customer_id"], ["id", *columns]).drop("id")


def get_current_addresses_with_stats(addresses: DataFrame) -> DataFrame:
    """Return each customer's current address, row count and whether a later-dated row exists."""
    columns = ["id", *TEXT_COLUMNS, "created_at"]
    aggregates = [
        F.count("*").alias("address_rows"),
        F.max("created_at").alias("newest"),
    ]
    current = max_row_per_key(addresses, ["customer_id"], columns, *aggregates)
    newer_row_exists = (F.col("newest") > F.col("created_at")).eqNullSafe(True)
    return current.withColumn("newer_row_exists", newer_row_exists).drop("newest")


def province_or_unknown() -> Column:
    """Return the province label for reports, falling back to ``UNKNOWN`` if it is missing."""
    return F.when(is_non_empty(F.col("province")), F.col("province")).otherwise(UNKNOWN)
