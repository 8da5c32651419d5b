"""Query entry points for the reports. See ``Tables`` for ``source``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.periods import AS_OF
from forecourt.reports import customers, ownership, sales, workshop
from forecourt.sources.tables import Tables


def sales_by_province(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue by the buyer's current province and price class."""
    reader = Tables(spark, source)
    return sales.revenue_by_province(reader.sales, reader.addresses)


def sales_monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return each model's monthly revenue with prior periods, year-to-date total, share and rank."""
    return sales.monthly_revenue_trend(Tables(spark, source).sales)


def sales_subtotals(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue with all subtotals over year, price class and model."""
    return sales.build_revenue_cube(Tables(spark, source).sales)


def service_due_list(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List vehicles inactive for 180 days, with the name and address of the customer to remind."""
    reader = Tables(spark, source)
    return workshop.find_vehicles_due_for_service(
        reader.sales, reader.visits, reader.customers, reader.addresses, as_of.date()
    )


def service_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each vehicle's visit days, service intervals and customer count."""
    return workshop.compute_service_intervals(Tables(spark, source).visits)


def priority_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count vehicles by year-over-year service priority transition."""
    return workshop.count_priority_transitions(Tables(spark, source).visits)


def service_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return the service retention rate by monthly sales cohort and year of ownership."""
    reader = Tables(spark, source)
    return workshop.compute_cohort_retention(reader.sales, reader.visits)


def top_service_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten customers with the most workshop visits per year and province."""
    reader = Tables(spark, source)
    return workshop.rank_top_customers(reader.visits, reader.addresses)


def customer_overview(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per customer with name, current city, and purchase and service metrics."""
    reader = Tables(spark, source)
    return customers.build_customer_overview(
        reader.customers, reader.sales, reader.visits, reader.addresses
    )


def address_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's addresses as numbered versions with validity periods."""
    return customers.build_address_history(Tables(spark, source).addresses)


def province_moves(spark: SparkSession, source: str) -> DataFrame:
    """Count gross and net customer moves between provinces."""
    return customers.count_province_moves(Tables(spark, source).addresses)


def sales_address_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Return each sale with the buyer's address as of the invoice date."""
    reader = Tables(spark, source)
    return customers.join_address_as_of_sale(reader.sales, reader.addresses)


def vehicle_ownership_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each vehicle's ownership periods, distinguishing resales from one-off loans."""
    reader = Tables(spark, source)
    return ownership.build_ownership_periods(reader.sales, reader.visits)
