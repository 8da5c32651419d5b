"""Query entry points for the matchers. See ``Tables`` for the ``source`` argument."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.matching import fuzzy, identity, typos
from forecourt.sources.tables import Tables


def city_typo_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a common spelling for each rare city name that looks like a typo."""
    return typos.suggest_city_corrections(Tables(spark, source).addresses)


def vin_typo_matches(spark: SparkSession, source: str) -> DataFrame:
    """Match serviced VINs that have no sale to sold VINs that differ by one character."""
    tables = Tables(spark, source)
    return typos.find_vin_typo_matches(tables.sales, tables.visits)


def customer_master_ids(spark: SparkSession, source: str) -> DataFrame:
    """Map each customer id to a master id shared by all of that person's registrations."""
    tables = Tables(spark, source)
    return identity.master_ids(tables.customers, tables.addresses)


def shared_address_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group customers by shared current or past addresses."""
    return identity.shared_address_groups(Tables(spark, source).addresses)


def fuzzy_customer_matching(spark: SparkSession, source: str) -> DataFrame:
    """Return scored pairs of probable duplicate customers."""
    tables = Tables(spark, source)
    return fuzzy.find_probable_duplicates(tables.customers, tables.addresses)
