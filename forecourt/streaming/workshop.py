"""Streaming jobs over workshop visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.labels import SERVICE_PRIORITIES, UNKNOWN, year_label
from forecourt.operators.frames import map_columns
from forecourt.operators.skew import distinct_stream
from forecourt.plans.vehicles import prepare_vehicle_visits
from forecourt.schemas import LOAD_ID, Field, Table
from forecourt.session import materialize
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.changes import DeltaTable
from forecourt.streaming.sinks import append_rows, for_each_batch, overwrite_each_batch

REPAIR_TYPES = ("REPAIR", "WARRANTY")
MIN_SKETCH_LOG_SIZE = 4

WORKSHOP_LOAD = Table(
    "workshop_load",
    (
        Field("window_start", "date"),
        Field("window_end", "date"),
        Field("service_type", "string"),
        Field("visits", "bigint"),
        Field("late_visits", "bigint"),
    ),
    key=("window_start", "service_type"),
    exact_key=True,
)

PRIORITY_ALERTS = Table(
    "priority_alerts",
    (
        Field("periode", "string"),
        Field("vin", "string"),
        Field("customer_id", "bigint"),
        Field("priority", "string"),
        Field("threshold", "int"),
    ),
    key=("periode", "vin", "customer_id", "priority"),
    partition=LOAD_ID,
    exact_key=True,
)

EARLY_REPAIRS = Table(
    "early_repairs",
    (
        Field("vin", "string"),
        Field("invoice_date", "date"),
        Field("service_ticket", "string"),
        Field("service_date", "date"),
        Field("days_after_sale", "int"),
    ),
)

# One row per vehicle. Each interval in "runs" is an episode, or a single day that a later visit
# may extend.
REPAIR_EPISODES = Table(
    "repair_episodes",
    (
        Field("vin", "string"),
        Field("batch", "bigint"),
        Field(
            "runs",
            "array<struct<first_service:date,last_service:date,visit_rows:bigint>>",
        ),
    ),
    key=("vin",),
    partition=LOAD_ID,
    exact_key=True,
)


def aggregate_daily_visits(visits: DataFrame) -> DataFrame:
    """Count visits per day and service type, and how many were recorded on a later day."""
    service_type = F.coalesce(F.upper("service_type"), F.lit(UNKNOWN)).alias(
        "service_type"
    )
    is_late = F.col("created_at").cast("date") > F.col("service_date")
    return (
        visits.dropna(subset="service_date")
        .groupBy("service_date", service_type)
        .agg(F.count("*").alias("visits"), F.count_if(is_late).alias("late_visits"))
    )


def sliding_load(daily: DataFrame, days: int = 7) -> DataFrame:
    """Sum the counts from :func:`aggregate_daily_visits` over a window that slides by one day."""
    return (
        daily.groupBy(
            F.window(_service_timestamp_ntz(), f"{days} days", "1 day"), "service_type"
        )
        .agg(*[F.sum(name).alias(name) for name in ("visits", "late_visits")])
        .withColumns(
            {
                f"window_{bound}": F.col("window")[bound].cast("date")
                for bound in ("start", "end")
            }
        )
    )


def track_load(
    warehouse: Warehouse, visits: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain visit counts over a seven-day sliding window in ``workshop_load``.

    The state is pre-aggregated by day, so only the daily counts fan out into seven windows,
    rather than every visit.
    """
    return overwrite_each_batch(
        warehouse, WORKSHOP_LOAD, aggregate_daily_visits(visits), sliding_load, interval
    )


def detect_priority_thresholds(visits: DataFrame) -> DataFrame:
    """Return every priority reached by the distinct ticket count per year, vehicle and customer.

    Tickets are counted with a theta sketch, which retains all hashes up to its capacity and never
    estimates fewer than it retains. Sizing it to the highest threshold makes the threshold checks
    exact with bounded state.
    """
    thresholds = SERVICE_PRIORITIES.thresholds
    log_size = max(MIN_SKETCH_LOG_SIZE, max(thresholds.values()).bit_length())
    ticket_sketch = F.theta_sketch_agg(F.xxhash64(F.upper("service_ticket")), log_size)
    levels = [
        F.struct(F.lit(priority).alias("priority"), F.lit(threshold).alias("threshold"))
        for priority, threshold in thresholds.items()
    ]
    return (
        prepare_vehicle_visits(visits)
        .dropna(subset=["service_ticket", "customer_id"])
        .groupBy("vin", F.year("service_date").alias("year"), "customer_id")
        .agg(F.theta_sketch_estimate(ticket_sketch).alias("count"))
        .select(
            "*", year_label(F.col("year")).alias("periode"), F.inline(F.array(*levels))
        )
        .filter(F.col("count") >= F.col("threshold"))
        .select(*PRIORITY_ALERTS.columns)
    )


def raise_alerts(
    warehouse: Warehouse, visits: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each new alert from :func:`detect_priority_thresholds` to ``priority_alerts``."""
    table = PRIORITY_ALERTS
    warehouse.create(table)

    def append_new_alerts(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        new_alerts_df = batch_df.join(
            warehouse.read(table), list(table.key), "left_anti"
        )
        warehouse.publish(
            warehouse.stage(table, new_alerts_df.withColumn(LOAD_ID, F.lit(load_id))),
            load_id,
        )

    alerts_df = detect_priority_thresholds(visits)
    return for_each_batch(
        warehouse, table, alerts_df, append_new_alerts, "update", interval
    )


def find_early_repairs(
    sales: DataFrame, visits: DataFrame, days: int = 90
) -> DataFrame:
    """Join each sale to repairs of the same vehicle at most ``days`` days later.

    Dates are grouped into buckets of ``days + 1`` days, which become part of the join key. A sale
    is then compared only with repairs in its own bucket and the next, and a hot VIN is spread
    over many keys.
    """

    def date_bucket(date_column: str) -> Column:
        return F.floor(F.unix_date(date_column) / (days + 1))

    sales_df = (
        sales.select(F.upper("vin").alias("vin"), "invoice_date")
        .dropna()
        .transform(distinct_stream)
        .withColumn(
            "span",
            F.explode(
                F.array(date_bucket("invoice_date"), date_bucket("invoice_date") + 1)
            ),
        )
    )
    repairs_df = (
        visits.filter(F.upper("service_type").isin(*REPAIR_TYPES))
        .select("vin", "service_ticket", "service_date")
        .transform(map_columns, F.upper, "vin", "service_ticket")
        .dropna()
        .transform(distinct_stream)
        .withColumn("span", date_bucket("service_date"))
    )
    return (
        sales_df.join(repairs_df, ["vin", "span"])
        .withColumn("days_after_sale", F.datediff("service_date", "invoice_date"))
        .filter(F.col("days_after_sale").between(0, days))
        .select(*EARLY_REPAIRS.columns)
    )


def track_early_repairs(
    warehouse: Warehouse,
    sales: DataFrame,
    visits: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream :func:`find_early_repairs` to ``early_repairs``. Either join side may arrive first."""
    return append_rows(
        warehouse, EARLY_REPAIRS, find_early_repairs(sales, visits), interval
    )


def merge_visit_intervals(intervals_df: DataFrame, gap_days: int = 14) -> DataFrame:
    """Merge each vehicle's visit intervals that overlap or are at most ``gap_days`` apart."""
    vin_window = Window.partitionBy("vin").orderBy("first_service", "last_service")
    previous_end = F.max("last_service").over(
        vin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "is_apart", F.datediff("first_service", previous_end) > gap_days
        )
        .withColumn("run", F.count_if("is_apart").over(vin_window))
        .groupBy("vin", "run")
        .agg(
            F.min("first_service").alias("first_service"),
            F.max("last_service").alias("last_service"),
            F.sum("visit_rows").alias("visit_rows"),
        )
        .drop("run")
    )


def track_episodes(
    warehouse: Warehouse, visits: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Sessionize each vehicle's visits. Use :func:`read_episodes` to read the result.

    A late visit can bridge two intervals, so each batch merges its dates with the stored intervals
    of its vehicles and writes only those. Visits are pre-aggregated by day, so even a hot VIN
    sends at most one row per calendar day to a task.
    """
    warehouse.create(REPAIR_EPISODES)
    delta_table = DeltaTable(warehouse, REPAIR_EPISODES)
    interval_columns = ["first_service", "last_service", "visit_rows"]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if delta_table.has_batch(batch_id):
            return
        daily_df = materialize(
            batch_df.groupBy("vin", "service_date").count(), "visit-days"
        )
        new_df = daily_df.select("vin", "service_date", "service_date", "count").toDF(
            "vin", *interval_columns
        )
        existing_df = delta_table.read(daily_df).select("vin", F.inline("runs"))
        sorted_intervals = F.sort_array(
            F.collect_list(F.struct(*interval_columns))
        ).alias("runs")
        merged_df = (
            merge_visit_intervals(existing_df.unionByName(new_df))
            .groupBy("vin")
            .agg(sorted_intervals)
        )
        delta_table.upsert(
            merged_df.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id
        )

    visit_dates_df = prepare_vehicle_visits(visits).select("vin", "service_date")
    return for_each_batch(
        warehouse, REPAIR_EPISODES, visit_dates_df, merge_batch, interval=interval
    )


def read_episodes(warehouse: Warehouse) -> DataFrame:
    """Return the stored visit intervals that span at least two days."""
    intervals_df = (
        DeltaTable(warehouse, REPAIR_EPISODES).read().select("vin", F.inline("runs"))
    )
    return intervals_df.filter("first_service < last_service")


def _service_timestamp_ntz() -> Column:
    """Cast the service date to ``timestamp_ntz``, so that DST cannot change the length of a day."""
    return F.col("service_date").cast("timestamp_ntz")
