"""Queries that expose individual load and mart steps. See ``Tables`` for ``source``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.plans import addresses, sales
from forecourt.schemas import ADDRESSES
from forecourt.sources.tables import Tables


def clean_text(spark: SparkSession, source: str) -> DataFrame:
    """Return the pending address rows with trimmed, upper-case, single-line text."""
    return addresses.clean_addresses(Tables(spark, source).drops)


def standardize_regions(spark: SparkSession, source: str) -> DataFrame:
    """Return the city and province of pending address rows as ingestion would store them."""
    reader = Tables(spark, source)
    prepared = addresses.prepare_addresses(reader.drops, reader.dictionary())
    return prepared.select("id", "customer_id", "city", "province", "file_date")


def expand_abbreviations(spark: SparkSession, source: str) -> DataFrame:
    """Return each pending row's raw and standardized city, expanding abbreviations first."""
    reader = Tables(spark, source)
    dictionary = reader.dictionary(abbreviations=True)
    return (
        reader.drops.withColumn("raw_city", F.col("city"))
        .transform(addresses.clean_addresses)
        .transform(addresses.expand_abbreviations, dictionary)
        .transform(addresses.standardize_regions, dictionary)
        .select("id", "file_date", "raw_city", "city", "expanded")
    )


def strip_affix(spark: SparkSession, source: str) -> DataFrame:
    """Return the city and province of pending rows without their administrative affixes."""
    cleaned = addresses.clean_addresses(Tables(spark, source).drops)
    return addresses.strip_admin_affixes(cleaned).select(
        "id", "file_date", "city", "province"
    )


def batch_preview(spark: SparkSession, source: str) -> DataFrame:
    """Return the first three cleaned rows of each pending daily file."""
    reader = Tables(spark, source)
    prepared = addresses.prepare_addresses(reader.drops, reader.dictionary())
    preview = addresses.first_rows_per_file(prepared, "file_date")
    return preview.select("file_date", "row_no", *ADDRESSES.columns)


def latest_address(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's current address."""
    return addresses.get_current_addresses_with_stats(Tables(spark, source).addresses)


def price_class(spark: SparkSession, source: str) -> DataFrame:
    """Return every sale with the month and price class that the sales mart groups it by."""
    labelled = sales.label_sales(Tables(spark, source).sales)
    return labelled.select("vin", "model", "periode", "price", "class")
