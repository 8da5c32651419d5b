"""Sales transformations: price parsing, monthly aggregation and corrections to earlier sales."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from forecourt.functions.labels import (
    PRICE_CLASSES,
    Bands,
    timestamp_ntz_literal,
    month_label,
)
from forecourt.functions.parsing import parse_price
from forecourt.functions.text import fold
from forecourt.operators.keyed import max_row_per_key
from forecourt.operators.skew import with_group_totals

# A vehicle's current sale is the one that sorts last by these columns.
CORRECTION_ORDER = ("created_at", "invoice_date", "price", "customer_id", "model")


def price_as_integer(sales: DataFrame) -> Column:
    """Return the price in whole rupiah, whether it is stored as a string or as an integer.

    Other numeric types are rejected: removing the dot from ``12.5`` would silently inflate it.
    """
    price_type = sales.schema["price"].dataType
    if isinstance(price_type, IntegralType):
        return F.col("price").cast("bigint")
    if isinstance(price_type, StringType):
        return parse_price(F.col("price"))
    raise TypeError(
        f"price must be text or an integer, not {price_type.simpleString()}"
    )


def with_prices(sales: DataFrame) -> DataFrame:
    """Convert ``price`` to an integer. Unparseable prices become null."""
    return sales.withColumn("price", price_as_integer(sales))


def filter_reportable_sales(sales: DataFrame) -> DataFrame:
    """Keep the sales that count toward revenue: those with a parseable price, a model and a date."""
    return with_prices(sales.dropna(subset=["model", "invoice_date"])).dropna(
        subset="price"
    )


def label_sales(sales: DataFrame, classes: Bands = PRICE_CLASSES) -> DataFrame:
    """Convert prices to integers and add each sale's month (``periode``) and price ``class``."""
    return with_prices(sales).withColumns(
        {
            "periode": month_label(F.col("invoice_date")),
            "class": classes.label(F.col("price")),
        }
    )


def aggregate_by_model_spelling(
    sales: DataFrame, classes: Bands = PRICE_CLASSES
) -> DataFrame:
    """Aggregate sale count and revenue by month, class and exact model text, including null keys.

    This is the only pass over the sales. Each price is parsed once, and months are labelled and
    spellings compared only on the small result. Price classes are assigned before aggregation.
    """
    month = F.trunc("invoice_date", "month").alias("month")
    price_class = classes.label(F.col("price")).alias("class")
    # Sum as a decimal: a partial sum can overflow 64 bits even when the final sum fits.
    total = F.sum(F.col("price").cast("decimal(19,0)"))
    return (
        with_prices(sales)
        .groupBy(month, price_class, "model")
        .agg(F.count("*").alias("sale_count"), total.alias("total_sales"))
    )


def has_incomplete_mart_key() -> Column:
    """Return a predicate for aggregated rows with a null in any of the mart's key columns."""
    return F.isnull("month") | F.isnull("class") | F.isnull("model")


def merge_model_spellings(totals: DataFrame, as_of: datetime) -> DataFrame:
    """Merge :func:`aggregate_by_model_spelling` rows whose models differ only in case or accents."""
    bigint_total = F.sum("total_sales").try_cast("bigint")
    total = F.coalesce(
        bigint_total, F.raise_error("A monthly sales total does not fit into 64 bits")
    )
    return (
        totals.filter(~has_incomplete_mart_key())
        .groupBy(
            month_label(F.col("month")).alias("periode"), "class", fold(F.col("model"))
        )
        .agg(F.min("model").alias("model"), total.alias("total_sales"))
        .select(
            "periode",
            "class",
            "model",
            "total_sales",
            timestamp_ntz_literal(as_of).alias("last_updated"),
        )
    )


def build_monthly_sales(
    sales: DataFrame, as_of: datetime, classes: Bands = PRICE_CLASSES
) -> DataFrame:
    """Build the monthly sales mart: revenue per month, price class and model."""
    return merge_model_spellings(aggregate_by_model_spelling(sales, classes), as_of)


def drop_superseded(sales: DataFrame) -> DataFrame:
    """Drop sales that have a later record for the same VIN. Rows without ``created_at`` are kept."""
    keyed = sales.withColumn("vehicle", F.upper("vin"))
    with_latest = with_group_totals(keyed, ["vehicle"], {"newest": F.max("created_at")})
    is_superseded = F.isnotnull("vehicle") & (F.col("created_at") < F.col("newest"))
    return with_latest.filter(~is_superseded.eqNullSafe(True)).select(*sales.columns)


def get_current_sales(sales: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Return the current sale per upper-cased VIN, with its input row count in ``source_rows``.

    ``previous`` is an earlier result to merge the sales into. The current sale is selected as a
    maximum, so the result does not depend on how the rows are batched.
    """
    candidates = with_prices(sales.dropna(subset="vin")).select(
        F.upper("vin").alias("vin"), *CORRECTION_ORDER, F.lit(1).alias("source_rows")
    )
    if previous is not None:
        candidates = candidates.unionByName(previous)
    source_rows = F.sum("source_rows").alias("source_rows")
    return max_row_per_key(candidates, ["vin"], CORRECTION_ORDER, source_rows)
