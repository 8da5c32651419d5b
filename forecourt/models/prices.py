"""Price estimation by date, using a base price per vehicle model and a shared yearly growth rate.

The fit uses yearly medians of log prices, so it is robust to prices that are off by powers of
ten, a known issue in the sales export.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.text import fold
from forecourt.operators.skew import lookup
from forecourt.plans.sales import filter_reportable_sales
from forecourt.schemas import Field, Table
from forecourt.session import materialize

# One row per normalized model name, plus a fallback row with a null key for unseen models.
PRICE_MODEL = Table(
    "price_model",
    (
        Field("model_key", "string", required=False),
        Field("log_price", "double"),
        Field("yearly_growth", "double"),
        Field("priced_on", "date"),
    ),
)

DAYS_PER_YEAR = 365.25
# Log prices are quantized to steps of 0.1% to bound the aggregation state of an exact median.
STEPS_PER_UNIT = 1000
# Bounds that prevent extreme estimates from a short history or a mistyped date.
MAX_GROWTH = 0.5
MAX_YEARS = 30


def fit_prices(sales: DataFrame, cutoff_date: date) -> DataFrame:
    """Fit the :data:`PRICE_MODEL` rows on positive prices invoiced before ``cutoff_date``."""
    training = filter_reportable_sales(sales).filter(
        (F.col("invoice_date") < cutoff_date) & (F.col("price") > 0)
    )
    quantized_log_price = F.rint(F.log("price") * STEPS_PER_UNIT)
    yearly_stats = training.groupBy(
        fold(F.col("model")).alias("model_key"), F.year("invoice_date")
    ).agg(
        F.count("*").alias("weight"),
        (F.avg(F.datediff("invoice_date", F.lit(cutoff_date))) / DAYS_PER_YEAR).alias(
            "years"
        ),
        (F.median(quantized_log_price) / STEPS_PER_UNIT).alias("level"),
    )
    yearly_stats = materialize(
        yearly_stats.select("model_key", "weight", "years", "level"), "price-cells"
    )

    growth = _estimate_pooled_growth(yearly_stats)
    detrended_level = F.rint(
        (F.col("level") - growth * F.col("years")) * STEPS_PER_UNIT
    )
    return yearly_stats.rollup("model_key").agg(
        (F.percentile(detrended_level, 0.5, F.col("weight")) / STEPS_PER_UNIT).alias(
            "log_price"
        ),
        F.lit(growth).alias("yearly_growth"),
        F.lit(cutoff_date).alias("priced_on"),
    )


def _estimate_pooled_growth(yearly_stats: DataFrame) -> float:
    """Return the within-model least-squares slope, so sales mix shifts do not count as growth."""
    weight = F.col("weight")
    model_window = Window.partitionBy("model_key")
    centred = yearly_stats.withColumns(
        {
            name: F.col(name)
            - F.sum(weight * F.col(name)).over(model_window)
            / F.sum(weight).over(model_window)
            for name in ("years", "level")
        }
    )
    years, level = F.col("years"), F.col("level")
    # The added 1 shrinks the slope towards 0 when few models were sold in more than one year.
    (slope,) = centred.agg(
        F.sum(weight * years * level) / (F.sum(weight * years**2) + 1)
    ).first()
    return max(-MAX_GROWTH, min(MAX_GROWTH, slope or 0.0))


def estimate_prices(sales: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``estimated_price`` to sales. It is null only if the model had no training data."""
    fallback = (
        model.filter(F.isnull("model_key")).select(F.struct(*model.columns)).scalar()
    )
    keyed_sales = sales.withColumn("model_key", fold(F.col("model")))
    joined = lookup(
        keyed_sales, model.select("model_key", "log_price"), ["model_key"], "left"
    )
    years = F.datediff("invoice_date", "general.priced_on") / DAYS_PER_YEAR
    years = F.greatest(F.least(years, F.lit(MAX_YEARS)), F.lit(-MAX_YEARS))
    growth = F.col("general.yearly_growth") * years
    log_price = F.coalesce("log_price", "general.log_price") + growth
    return joined.withColumn("general", fallback).select(
        *sales.columns, F.exp(log_price).alias("estimated_price")
    )
