"""Customer overview and address history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.text import is_non_empty
from forecourt.operators.skew import SkewAwareWindow, RunningAggregate, lookup
from forecourt.plans.addresses import TEXT_COLUMNS, get_current_addresses
from forecourt.plans.customers import latest_non_null
from forecourt.plans.sales import with_prices


def build_customer_overview(
    customers: DataFrame, sales: DataFrame, visits: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return one row per customer with name, current city, and purchase and service metrics.

    Each source is aggregated to one row per customer first, so the joins need no further shuffle.
    """
    customer_names = (
        customers.dropna(subset="id")
        .groupBy(F.col("id").alias("customer_id"))
        .agg(latest_non_null("name").alias("customer_name"))
    )
    purchase_stats = (
        with_prices(sales)
        .groupBy("customer_id")
        .agg(
            F.count_distinct(F.upper("vin")).alias("vehicles_bought"),
            F.sum("price").alias("total_spent"),
            F.min("invoice_date").alias("first_purchase"),
        )
    )
    service_stats = visits.groupBy("customer_id").agg(
        F.count_distinct(F.upper("service_ticket")).alias("visits"),
        F.max("service_date").alias("last_service"),
    )
    return (
        customer_names.join(
            get_current_addresses(addresses, "city"), "customer_id", "left"
        )
        .join(purchase_stats, "customer_id", "left")
        .join(service_stats, "customer_id", "left")
        .fillna(0, ["vehicles_bought", "total_spent", "visits"])
    )


def build_address_history(addresses: DataFrame) -> DataFrame:
    """Return each customer's addresses as numbered versions with validity periods (SCD Type 2).

    Consecutive identical addresses, ordered by ``id``, form one version. ``valid_from`` is the
    running maximum of ``created_at`` at its first row, so backdated rows never make it decrease.
    """
    customer_window = SkewAwareWindow(addresses, ["customer_id"], "id")
    address_struct = F.struct(*TEXT_COLUMNS)
    with_previous = customer_window.scan(
        addresses,
        previous=RunningAggregate("max", F.struct("id", address_struct.alias("place"))),
        latest_before=RunningAggregate("max", F.col("created_at")),
        rows_after=RunningAggregate("sum", F.lit(1), later=True),
    )
    version_starts = (
        with_previous.filter(~address_struct.eqNullSafe(F.col("previous.place")))
        .withColumn("valid_from", F.greatest("latest_before", "created_at"))
        .drop("previous")
    )
    versions = customer_window.scan(
        version_starts,
        versions_before=RunningAggregate("sum", F.lit(1)),
        successor=RunningAggregate(
            "min", F.struct("id", "valid_from", "rows_after"), later=True
        ),
    )
    return versions.select(
        "customer_id",
        (F.col("versions_before") + 1).cast("int").alias("version_no"),
        F.col("id").alias("first_id"),
        *TEXT_COLUMNS,
        (F.col("rows_after") - F.coalesce("successor.rows_after", F.lit(-1))).alias(
            "row_count"
        ),
        "valid_from",
        F.col("successor.valid_from").alias("valid_to"),
        F.isnull("successor").alias("is_current"),
    )


def count_province_moves(addresses: DataFrame) -> DataFrame:
    """Count moves between each pair of provinces, using each customer's consecutive addresses."""
    provinces = addresses.filter(is_non_empty(F.col("province"))).select(
        "customer_id", "id", "province"
    )
    with_previous = SkewAwareWindow(provinces, ["customer_id"], "id").scan(
        provinces, previous=RunningAggregate("max", F.struct("id", "province"))
    )
    from_province = F.col("previous.province")
    to_province = F.col("province")
    move_counts = (
        with_previous.filter(from_province != to_province)
        .groupBy(from_province.alias("from_province"), to_province.alias("to_province"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    pair_window = Window.partitionBy(
        F.sort_array(F.array("from_province", "to_province"))
    )
    return move_counts.withColumn(
        "net_moves", 2 * F.col("moves") - F.sum("moves").over(pair_window)
    )


def join_address_as_of_sale(sales: DataFrame, addresses: DataFrame) -> DataFrame:
    """Join each sale to the buyer's address as of the end of the invoice date.

    A range join would pair each of a fleet customer's sales with each of its addresses. Instead,
    both are unioned into a timeline with one row per customer and day, so each window partition is
    bounded by the date range, and the address with the highest ``id`` so far is forward-filled.
    """
    join_keys = ["customer_id", "invoice_date"]
    sales = sales.select("vin", *join_keys)
    address_events = addresses.select(
        "customer_id",
        F.col("created_at").cast("date").alias("invoice_date"),
        F.struct("id", "city", "province").alias("entered"),
    )
    sale_events = sales.dropna(subset=join_keys).select(
        *join_keys, F.lit(True).alias("sold")
    )
    timeline = (
        address_events.unionByName(sale_events, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max("entered").alias("entered"), F.bool_or("sold").alias("sold"))
    )
    customer_window = Window.partitionBy("customer_id")
    # An undated address is never effective, but it can supersede the effective one.
    dated_address = F.when(F.isnotnull("invoice_date"), F.col("entered"))
    effective_addresses = timeline.withColumns(
        {
            "address": F.max(dated_address).over(
                customer_window.orderBy("invoice_date")
            ),
            "newest_id": F.max("entered.id").over(customer_window),
        }
    )
    sale_addresses = effective_addresses.filter("sold").select(
        *join_keys,
        F.col("address.id").alias("address_id"),
        "address.city",
        "address.province",
        (F.col("newest_id") > F.col("address.id")).alias("superseded"),
    )
    return lookup(sales, sale_addresses, join_keys, "left").select(
        "vin", *sale_addresses.columns
    )
