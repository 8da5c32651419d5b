"""Revenue reconciliation and price outlier detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.labels import month_label
from forecourt.operators.skew import (
    SkewAwareWindow,
    RunningAggregate,
    find_hot_keys,
    lookup,
)
from forecourt.plans.sales import filter_reportable_sales, with_prices
from forecourt.schemas import SALES
from forecourt.session import materialize


def reconcile_revenue(sales: DataFrame) -> DataFrame:
    """Return the monthly rows and revenue that the sales mart includes, excludes and double-counts."""
    distinct_sales = with_prices(
        sales.groupBy(*SALES.columns).agg(F.count("*").alias("copies"))
    )
    is_reportable = (
        F.isnotnull("price") & F.isnotnull("model") & F.isnotnull("invoice_date")
    )
    copies, price = F.col("copies"), F.col("price")

    def sum_if(condition: Column, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))

    monthly_totals = distinct_sales.groupBy(
        F.trunc("invoice_date", "month").alias("periode")
    ).agg(
        F.sum(copies).alias("source_rows"),
        sum_if(~is_reportable, copies).alias("excluded_rows"),
        sum_if(is_reportable, copies).alias("counted_rows"),
        sum_if(~is_reportable, price * copies).alias("excluded_total"),
        sum_if(is_reportable, price * copies).alias("mart_total"),
        sum_if(is_reportable, copies - 1).alias("repeated_rows"),
        sum_if(is_reportable, price * (copies - 1)).alias("repeated_total"),
    )
    return monthly_totals.withColumn(
        "periode", F.coalesce(month_label(F.col("periode")), F.lit("unknown"))
    )


def find_price_outliers(sales: DataFrame, factor: int = 3) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their model's yearly median."""
    group_cols = ["year", "model"]
    keyed_sales = sales.withColumns(
        {"year": F.year("invoice_date"), "model": F.upper("model")}
    )
    reportable_sales = filter_reportable_sales(keyed_sales).select(
        "vin", "invoice_date", "price", *group_cols
    )
    medians = compute_lower_medians(reportable_sales, group_cols, "price").filter(
        F.col("median") > 0
    )
    price, median = F.col("price"), F.col("median")
    # Overflow yields null and flags nothing, which is correct: the true product exceeds any price.
    outlier_side = F.when(price > F.try_multiply(median, F.lit(factor)), "high").when(
        (price <= 0) | (F.try_multiply(price, F.lit(factor)) < median), "low"
    )
    return (
        lookup(
            reportable_sales,
            medians,
            group_cols,
            hot=find_hot_keys(keyed_sales, group_cols),
        )
        .withColumns({"median_price": median, "side": outlier_side})
        .select("vin", "model", "invoice_date", "price", "median_price", "side")
        .dropna(subset="side")
    )


def compute_lower_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact lower ``median`` of an integer column per group.

    Spark's built-in exact median holds a group's values in one task. This uses cumulative counts
    over a histogram instead, splitting high-cardinality groups across tasks.
    """
    histogram = materialize(df.groupBy(*group_cols, value_col).count(), "histogram")
    count = F.col("count")
    cumulative_counts = SkewAwareWindow(histogram, group_cols, value_col).scan(
        histogram,
        below=RunningAggregate("sum", count),
        above=RunningAggregate("sum", count, later=True),
    )
    count_below = F.col("below")
    count_above = F.col("above")
    is_median = (count_below < count + count_above) & (
        count_below + count >= count_above
    )
    return cumulative_counts.filter(is_median).select(
        *group_cols, F.col(value_col).alias("median")
    )
