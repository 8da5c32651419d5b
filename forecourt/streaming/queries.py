"""Trial runs of the streaming jobs: each streams entire tables and returns its output table.

``source`` is a folder of Parquet tables, and the output is written to a scratch warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import SALES, VISITS
from forecourt.sources.tables import ADDRESS_DROPS_TABLE, Tables
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import addresses, sales, workshop


def stream_sales_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue, computed incrementally from the sales stream."""
    reader = Tables(spark, source)
    warehouse = Warehouse.scratch(spark)
    sales.track_revenue(warehouse, reader.stream(SALES.name)).awaitTermination()
    return warehouse.read(sales.LIVE_REVENUE)


def stream_latest_address(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's current address, updated incrementally from the address stream."""
    reader = Tables(spark, source)
    warehouse = Warehouse.scratch(spark)
    incoming_df = reader.stream(ADDRESS_DROPS_TABLE)
    addresses.track_current_addresses(
        warehouse, reader.addresses, incoming_df
    ).awaitTermination()
    return addresses.read_current_addresses(warehouse)


def stream_workshop_load(spark: SparkSession, source: str) -> DataFrame:
    """Return visit counts per service type over a seven-day sliding window."""
    reader = Tables(spark, source)
    warehouse = Warehouse.scratch(spark)
    workshop.track_load(warehouse, reader.stream(VISITS.name)).awaitTermination()
    return warehouse.read(workshop.WORKSHOP_LOAD)


def stream_priority_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return one alert each time a vehicle reaches medium or high service priority in a year."""
    reader = Tables(spark, source)
    warehouse = Warehouse.scratch(spark)
    workshop.raise_alerts(warehouse, reader.stream(VISITS.name)).awaitTermination()
    return warehouse.read(workshop.PRIORITY_ALERTS)


def stream_early_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Return vehicles that needed a repair within 90 days of their sale."""
    reader = Tables(spark, source)
    warehouse = Warehouse.scratch(spark)
    streams = reader.stream(SALES.name), reader.stream(VISITS.name)
    workshop.track_early_repairs(warehouse, *streams).awaitTermination()
    return warehouse.read(workshop.EARLY_REPAIRS)


def stream_repair_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Return episodes of closely spaced visits, which suggest rework."""
    reader = Tables(spark, source)
    warehouse = Warehouse.scratch(spark)
    workshop.track_episodes(warehouse, reader.stream(VISITS.name)).awaitTermination()
    return workshop.read_episodes(warehouse)
