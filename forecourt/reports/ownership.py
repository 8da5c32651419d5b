"""Vehicle ownership history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_ownership_periods(sales: DataFrame, visits: DataFrame) -> DataFrame:
    """Group each vehicle's consecutive contacts with the same owner into periods numbered from 1.

    A contact is a day on which a customer bought the vehicle or had it serviced. An owner bought it
    or has at least two contacts. Other customers count as borrowers and do not interrupt a period.

    Contacts are ranked within each day, then offset by a running total over one row per day.
    This limits skew: even the busiest vehicle's window partition is bounded by the date range.
    """
    contacts = _customer_vehicle_contacts(sales, visits)
    vehicle_window = Window.partitionBy("vin")
    date_window = vehicle_window.orderBy("day")
    continues_period = (
        F.lag("last_holder").over(date_window).eqNullSafe(F.col("first_holder"))
    )
    daily_offsets = (
        contacts.groupBy("vin", "day")
        .agg(
            F.min("customer_id").alias("first_holder"),
            F.max("customer_id").alias("last_holder"),
            F.count("*").alias("holders"),
        )
        .withColumn("begun", F.col("holders") - continues_period.cast("int"))
        .select(
            "vin",
            "day",
            (F.sum("begun").over(date_window) - F.col("holders")).alias(
                "periods_before"
            ),
            F.sum("begun").over(vehicle_window).alias("periods"),
        )
    )
    rank_in_day = F.row_number().over(
        Window.partitionBy("vin", "day").orderBy("customer_id")
    )
    return (
        contacts.join(daily_offsets, ["vin", "day"])
        .withColumn("period_no", (F.col("periods_before") + rank_in_day).cast("int"))
        .groupBy("vin", "period_no", "customer_id")
        .agg(
            F.min("day").alias("first_contact"),
            F.max("day").alias("last_contact"),
            F.count("*").alias("contact_days"),
            F.bool_or("is_purchase").alias("bought_here"),
            F.bool_or(F.col("period_no") == F.col("periods")).alias("is_current"),
        )
    )


def _customer_vehicle_contacts(sales: DataFrame, visits: DataFrame) -> DataFrame:
    def select_contacts(df: DataFrame, date_col: str, is_purchase: bool) -> DataFrame:
        contacts = df.select(
            F.upper("vin"), "customer_id", date_col, F.lit(is_purchase)
        )
        return contacts.toDF("vin", "customer_id", "day", "is_purchase")

    pair_window = Window.partitionBy("vin", "customer_id")
    return (
        select_contacts(sales, "invoice_date", True)
        .union(select_contacts(visits, "service_date", False))
        .filter("vin IS NOT NULL AND customer_id IS NOT NULL AND day IS NOT NULL")
        .groupBy("vin", "customer_id", "day")
        .agg(F.bool_or("is_purchase").alias("is_purchase"))
        .withColumn(
            "holds",
            F.bool_or("is_purchase").over(pair_window)
            | (F.count("*").over(pair_window) > 1),
        )
        .filter("holds")
    )
