"""Streaming sales aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.skew import distinct_stream
from forecourt.plans.sales import filter_reportable_sales, label_sales
from forecourt.schemas import SALES, Field, Table
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.sinks import upsert_changes

LIVE_REVENUE = Table(
    "sales_monthly_live",
    (
        Field("periode", "string"),
        Field("class", "string"),
        Field("model", "string"),
        Field("sale_count", "bigint"),
        Field("total_sales", "bigint"),
    ),
    key=("periode", "class", "model"),
    exact_key=True,
)


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Deduplicate sales and aggregate revenue by month, class and upper-cased model."""
    return (
        label_sales(
            filter_reportable_sales(distinct_stream(sales.select(*SALES.columns)))
        )
        .groupBy("periode", "class", F.upper("model").alias("model"))
        .agg(F.count("*").alias("sale_count"), F.sum("price").alias("total_sales"))
    )


def track_revenue(
    warehouse: Warehouse, sales: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts :func:`monthly_revenue` into ``sales_monthly_live``."""
    return upsert_changes(warehouse, LIVE_REVENUE, monthly_revenue(sales), interval)
