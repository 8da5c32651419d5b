"""Sales and visits by vehicle, keyed by upper-cased VIN."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prepare_vehicle_visits(visits: DataFrame) -> DataFrame:
    """Return the visits that have a VIN and a service date, with ``vin`` upper-cased."""
    return visits.dropna(subset=["vin", "service_date"]).withColumn(
        "vin", F.upper("vin")
    )


def get_first_sale_dates(sales: DataFrame) -> DataFrame:
    """Return each vehicle's earliest invoice date as ``sale_day``. Later invoices are corrections."""
    valid_sales = sales.dropna(subset=["vin", "invoice_date"])
    return valid_sales.groupBy(F.upper("vin").alias("vin")).agg(
        F.min("invoice_date").alias("sale_day")
    )
