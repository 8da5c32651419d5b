"""Approximate aggregations that use small, mergeable sketches to avoid shuffling all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.labels import month_label, year_label
from forecourt.operators.frequent import find_frequent_values
from forecourt.plans.sales import filter_reportable_sales
from forecourt.schemas import Field, Table

# 2^15 HyperLogLog registers give a standard error of 0.6% using at most 33 kB.
HLL_PRECISION = 15
# A KLL sketch of this size has a rank error of about 0.15%.
KLL_SIZE = 2000

MONTHLY_ACTIVITY = Table(
    "workshop_activity_monthly",
    (
        Field("month", "date"),
        Field("visit_rows", "bigint"),
        Field("vehicles", "binary"),
        Field("customers", "binary"),
    ),
    key=("month",),
)


def build_monthly_activity_sketches(visits: DataFrame) -> DataFrame:
    """Build monthly visit counts and HLL sketches of distinct vehicles and customers."""

    def build_hll_sketch(value: Column) -> Column:
        return F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), HLL_PRECISION
        )

    return (
        visits.dropna(subset="service_date")
        .groupBy(F.trunc("service_date", "month").alias("month"))
        .agg(
            F.count("*").alias("visit_rows"),
            build_hll_sketch(F.upper("vin")).alias("vehicles"),
            build_hll_sketch(F.col("customer_id")).alias("customers"),
        )
    )


def estimate_activity_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up :func:`build_monthly_activity_sketches` into month, year and ``all`` estimates."""
    periods = F.array(
        month_label(F.col("month")), year_label(F.year("month")), F.lit("all")
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("vehicles", "customers")
    ]
    return (
        monthly_sketches.withColumn("periode", F.explode(periods))
        .groupBy("periode")
        .agg(F.sum("visit_rows").alias("visit_rows"), *estimates)
    )


def estimate_price_quantiles(
    sales: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90)
) -> DataFrame:
    """Estimate price percentiles per year and model. Each result is an observed price."""
    price_sketches = (
        filter_reportable_sales(sales)
        .groupBy(F.year("invoice_date").alias("year"), F.upper("model").alias("model"))
        .agg(
            F.count("*").alias("sale_count"),
            F.kll_sketch_agg_bigint("price", KLL_SIZE).alias("prices"),
        )
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("prices", F.lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    ]
    period = year_label(F.col("year")).alias("periode")
    return price_sketches.select(period, "model", "sale_count", *quantiles)


def find_heavy_hitter_customers(
    visits: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find customers with at least ``min_share`` of visits, counted to within ``error * total``."""
    heavy_hitters = find_frequent_values(visits, F.col("customer_id"), min_share, error)
    return heavy_hitters.toDF("customer_id", "visit_estimate", "total_visits")
