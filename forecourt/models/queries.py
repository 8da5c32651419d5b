"""Query entry points for the sketches and models. See ``Tables`` for ``source``.

Sketches and fitted models are persisted to the given warehouse (a scratch warehouse by default),
and results are computed from the persisted tables.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import clean_text, is_non_empty
from forecourt.models import demand, prices, provinces, returns, segments, sketches
from forecourt.periods import AS_OF, YEAR_CLOSE
from forecourt.plans.sales import with_prices
from forecourt.session import materialize
from forecourt.sources.tables import Tables
from forecourt.sources.warehouse import Warehouse


def approx_active_vehicles(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct serviced vehicles and customers per month, per year and overall."""
    warehouse = warehouse or Warehouse.scratch(spark)
    monthly_sketches = sketches.build_monthly_activity_sketches(
        Tables(spark, source).visits
    )
    warehouse.upsert(sketches.MONTHLY_ACTIVITY, monthly_sketches)
    return sketches.estimate_activity_by_period(
        warehouse.read(sketches.MONTHLY_ACTIVITY)
    )


def approx_price_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate price percentiles per year and model, to check that the price classes still fit."""
    return sketches.estimate_price_quantiles(Tables(spark, source).sales)


def approx_heavy_customers(spark: SparkSession, source: str) -> DataFrame:
    """Find the fleet customers that account for at least 0.5% of all workshop visits."""
    return sketches.find_heavy_hitter_customers(Tables(spark, source).visits)


def price_estimate(
    spark: SparkSession,
    source: str,
    close: datetime = YEAR_CLOSE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Fit on sales before ``close``, then estimate typical prices for later or unpriced sales."""
    sales = Tables(spark, source).sales
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.replace(prices.PRICE_MODEL, prices.fit_prices(sales, close.date()))
    sales_to_score = (
        with_prices(sales.dropna(subset=["model", "invoice_date"]))
        .filter((F.col("invoice_date") >= close.date()) | F.isnull("price"))
        .select("vin", "model", "invoice_date", "price")
    )
    return prices.estimate_prices(sales_to_score, warehouse.read(prices.PRICE_MODEL))


def province_from_city(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit on stored addresses, then predict the province of each city in the pending files."""
    tables = Tables(spark, source)
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.replace(
        provinces.PROVINCE_MODEL, provinces.fit_provinces(tables.addresses)
    )
    city_counts = (
        tables.drops.groupBy(clean_text(F.col("city")))
        .count()
        .toDF("city", "row_count")
    )
    cities = materialize(city_counts, "cities").filter(is_non_empty(F.col("city")))
    return provinces.predict_provinces(cities, warehouse.read(provinces.PROVINCE_MODEL))


def service_return_model(
    spark: SparkSession, source: str, year: int = YEAR_CLOSE.year - 2
) -> DataFrame:
    """Predict vehicle return probabilities, by default for the latest year with known outcomes."""
    tables = Tables(spark, source)
    return returns.predict_return_probabilities(tables.visits, tables.sales, year)


def service_demand_forecast(
    spark: SparkSession,
    source: str,
    close: datetime = YEAR_CLOSE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compare the forecast made at ``close`` with actual daily visits per service type."""
    last_day = as_of.date() - timedelta(days=1)
    return demand.forecast_visits(Tables(spark, source).visits, close.date(), last_day)


def customer_segments(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cluster workshop customers into five segments by recency, frequency and vehicle count."""
    return segments.segment_customers(Tables(spark, source).visits, as_of.date())
