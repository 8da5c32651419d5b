"""Workshop usage reports by vehicle and customer. Vehicles are identified by upper-cased VIN."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.labels import SERVICE_PRIORITIES, month_label, year_label
from forecourt.operators.keyed import max_row_per_key
from forecourt.operators.skew import find_hot_keys, lookup
from forecourt.plans.addresses import get_current_addresses, province_or_unknown
from forecourt.plans.customers import get_customer_names
from forecourt.plans.vehicles import get_first_sale_dates, prepare_vehicle_visits

NO_VISITS = "NONE"


def find_vehicles_due_for_service(
    sales: DataFrame,
    visits: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    as_of: date,
    min_inactive_days: int = 180,
) -> DataFrame:
    """Return vehicles with no sale or service for ``min_inactive_days``, and the customer to remind."""

    def select_contacts(df: DataFrame, date_col: str) -> DataFrame:
        return df.select(F.upper("vin"), "customer_id", date_col).toDF(
            "vin", "customer_id", "day"
        )

    contacts = select_contacts(sales, "invoice_date").union(
        select_contacts(visits, "service_date")
    )
    contacts = contacts.dropna().filter(F.col("day") <= as_of)
    due_vehicles = (
        max_row_per_key(contacts, ["vin"], ["day", "customer_id"])
        .select("vin", "customer_id", F.col("day").alias("last_contact"))
        .withColumn("days_since", F.datediff(F.lit(as_of), "last_contact"))
        .filter(F.col("days_since") >= min_inactive_days)
    )
    current_addresses = get_current_addresses(addresses, "address", "city")
    customer_details = get_customer_names(customers).join(
        current_addresses, "customer_id", "full"
    )
    hot_keys = find_hot_keys(contacts, ["customer_id"])
    reminders = lookup(
        due_vehicles, customer_details, ["customer_id"], "left", hot_keys
    )
    return reminders.select(*due_vehicles.columns, "customer_name", "address", "city")


def compute_service_intervals(visits: DataFrame) -> DataFrame:
    """Summarise each vehicle's visit days, the intervals between them and its customer count.

    Each vehicle's set of service dates is bounded by the date range, regardless of its row count.
    """
    service_history = (
        prepare_vehicle_visits(visits)
        .groupBy("vin")
        .agg(
            F.sort_array(F.collect_set("service_date")).alias("days"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    first_date = F.array_min("days")
    last_date = F.array_max("days")
    day_count = F.array_size("days")
    gaps = F.transform(
        "days", lambda day, index: F.datediff(day, F.get("days", index - 1))
    )
    return service_history.withColumn("gaps", gaps).select(
        "vin",
        day_count.cast("bigint").alias("visit_days"),
        first_date.alias("first_service"),
        last_date.alias("last_service"),
        F.array_min("gaps").alias("min_gap_days"),
        F.array_max("gaps").alias("max_gap_days"),
        F.try_divide(F.datediff(last_date, first_date), day_count - 1).alias(
            "mean_gap_days"
        ),
        "customers",
    )


def count_priority_transitions(visits: DataFrame) -> DataFrame:
    """Count vehicles by year-over-year service priority transition."""
    valid_visits = prepare_vehicle_visits(visits).dropna(subset="service_ticket")
    yearly_counts = valid_visits.groupBy(
        "vin", F.year("service_date").alias("year")
    ).count()
    # Build a year-to-priority map per vehicle, with an entry for each calendar year with a visit.
    map_entry = F.struct("year", SERVICE_PRIORITIES.label(F.col("count")))
    priority_maps = yearly_counts.groupBy("vin").agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("years")
    )
    active_years = F.map_keys("years")
    transition_year = F.explode(
        F.array_union(active_years, F.transform(active_years, lambda year: year + 1))
    )

    def get_priority(year: Column) -> Column:
        return F.coalesce(F.try_element_at("years", year), F.lit(NO_VISITS))

    year = F.col("year")
    min_year, max_year = valid_visits.agg(
        F.min(F.year("service_date")), F.max(F.year("service_date"))
    ).first()
    return (
        priority_maps.withColumn("year", transition_year)
        .filter((year > F.lit(min_year)) & (year <= F.lit(max_year)))
        .groupBy(
            year_label(year).alias("periode"),
            get_priority(year - 1).alias("from_priority"),
            get_priority(year).alias("to_priority"),
        )
        .agg(F.count("*").alias("vehicles"))
    )


def compute_cohort_retention(sales: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute the share of each monthly sales cohort serviced in each year of ownership."""
    vehicle_cohorts = get_first_sale_dates(sales).withColumn(
        "cohort", F.trunc("sale_day", "month")
    )
    # Deduplicate service dates first, so each vehicle's join input is bounded by the date range.
    service_dates = F.collect_set("service_date").alias("days")
    visit_days = prepare_vehicle_visits(visits).groupBy("vin").agg(service_dates)
    post_sale_dates = F.filter("days", lambda day: day >= F.col("sale_day"))
    ownership_years = F.transform(
        post_sale_dates, lambda day: F.floor(F.datediff(day, "sale_day") / 365) + 1
    )
    # Year 0 represents the sale itself, so its count is the cohort size.
    event_years = F.array_union(
        F.array(F.lit(0)), F.coalesce(ownership_years, F.array())
    )
    cohort_counts = (
        vehicle_cohorts.join(visit_days, "vin", "left")
        .select("cohort", F.explode(event_years).alias("year"))
        .groupBy("cohort", "year")
        .count()
        .withColumn("vehicles_sold", F.max("count").over(Window.partitionBy("cohort")))
    )
    return cohort_counts.filter(F.col("year") > 0).select(
        month_label(F.col("cohort")).alias("cohort"),
        F.col("year").cast("int").alias("ownership_year"),
        "vehicles_sold",
        F.col("count").alias("vehicles_serviced"),
        (F.col("count") / F.col("vehicles_sold")).alias("retention"),
    )


def rank_top_customers(
    visits: DataFrame, addresses: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` customers by service ticket count per year and current province.

    Each task keeps only its local top rows per group, so a large province does not cause skew.
    """
    yearly_counts = (
        visits.dropna(subset=["customer_id", "service_ticket", "service_date"])
        .groupBy("customer_id", F.year("service_date").alias("year"))
        .agg(
            F.count_distinct(F.upper("service_ticket")).alias("visits"),
            F.count_distinct(F.upper("vin")).alias("vehicles"),
        )
    )
    rank_window = Window.partitionBy("year", "province").orderBy(
        F.desc("visits"), "customer_id"
    )
    return (
        yearly_counts.join(
            get_current_addresses(addresses, "province"), "customer_id", "left"
        )
        .withColumn("province", province_or_unknown())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumn("periode", year_label(F.col("year")))
        .select("periode", "province", "place", "customer_id", "visits", "vehicles")
    )
