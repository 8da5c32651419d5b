"""Revenue reports: province breakdown, monthly trend and subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.labels import PRICE_CLASSES, month_label, year_label
from forecourt.plans.addresses import get_current_addresses, province_or_unknown
from forecourt.plans.sales import filter_reportable_sales, with_prices


def revenue_by_province(sales: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return monthly revenue by the buyer's current province, pivoted by price class.

    Sales are pre-aggregated by buyer and month, so fleet customers do not skew the join.
    """
    price = F.col("price")
    measures = {"total_sales": price} | {
        f"{name.lower()}_sales": F.when(
            PRICE_CLASSES.label(price) == name, price
        ).otherwise(0)
        for name in PRICE_CLASSES.names
    }
    buyer_totals = (
        with_prices(sales)
        .dropna(subset=["invoice_date", "price"])
        .groupBy("customer_id", F.trunc("invoice_date", "month").alias("periode"))
        .agg(
            F.count("*").alias("sale_count"),
            *[F.sum(v).alias(n) for n, v in measures.items()],
        )
    )
    return (
        buyer_totals.join(
            get_current_addresses(addresses, "province"), "customer_id", "left"
        )
        .groupBy("periode", province_or_unknown().alias("province"))
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.count("customer_id").alias("buyers"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .withColumn("periode", month_label(F.col("periode")))
    )


def monthly_revenue_trend(sales: DataFrame) -> DataFrame:
    """Return each model's monthly revenue with prior periods, year-to-date total, share and rank.

    The windows process one row per model and month.
    """
    monthly_totals = (
        filter_reportable_sales(sales)
        .groupBy(
            F.upper("model").alias("model"),
            F.trunc("invoice_date", "month").alias("month"),
        )
        .agg(F.sum("price").alias("total_sales"))
        .withColumn("month_no", F.year("month") * 12 + F.month("month"))
    )
    model_window = Window.partitionBy("model").orderBy("month_no")
    ytd_window = Window.partitionBy("model", F.year("month")).orderBy("month_no")
    month_window = Window.partitionBy("month")
    revenue = F.sum("total_sales")

    def lag_revenue(months: int) -> Column:
        return F.coalesce(
            revenue.over(model_window.rangeBetween(-months, -months)), F.lit(0)
        )

    return monthly_totals.select(
        "model",
        month_label(F.col("month")).alias("periode"),
        "total_sales",
        lag_revenue(1).alias("previous_month"),
        lag_revenue(12).alias("previous_year"),
        revenue.over(ytd_window).alias("year_to_date"),
        F.try_divide("total_sales", revenue.over(month_window)).alias("month_share"),
        F.rank().over(month_window.orderBy(F.desc("total_sales"))).alias("month_rank"),
    )


def build_revenue_cube(sales: DataFrame) -> DataFrame:
    """Build a cube of revenue and buyers by year, class and model, labelling subtotals ``all``.

    A native cube with a distinct count would expand each buyer's rows eightfold. Instead, one row
    per buyer is flagged for each subtotal. This makes buyer counts additive like revenue, so the
    subtotals can be rolled up from one row per combination of dimension values.
    """
    dimensions = {
        "periode": year_label(F.year("invoice_date")),
        "class": PRICE_CLASSES.label(F.col("price")),
        "model": F.upper("model"),
    }
    buyer_totals = (
        filter_reportable_sales(sales)
        .withColumns(dimensions)
        .groupBy("customer_id", *dimensions)
        .agg(F.count("*").alias("sale_count"), F.sum("price").alias("total_sales"))
    )
    buyer_totals, flag_cols = _flag_first_customer_cells(buyer_totals, *dimensions)
    sum_exprs = [F.sum(name).alias(name) for name in ("sale_count", "total_sales")]
    buyer_counts = [
        F.count_if(F.col(c) & F.isnotnull("customer_id")).alias(c)
        for c in flag_cols.values()
    ]
    base_totals = buyer_totals.groupBy(*dimensions).agg(*sum_exprs, *buyer_counts)

    def build_subtotal_struct(grouping_set: tuple[str, ...]) -> Column:
        labels = [
            (F.col(n) if n in grouping_set else F.lit("all")).alias(n)
            for n in dimensions
        ]
        return F.struct(
            *labels,
            "sale_count",
            "total_sales",
            F.col(flag_cols[grouping_set]).alias("buyers"),
        )

    expanded_df = base_totals.select(
        F.inline(F.array(*map(build_subtotal_struct, flag_cols)))
    )
    return expanded_df.groupBy(*dimensions).agg(
        *sum_exprs, F.sum("buyers").alias("buyers")
    )


def _flag_first_customer_cells(
    df: DataFrame, dim1: str, dim2: str, dim3: str
) -> tuple[DataFrame, dict[tuple[str, ...], str]]:
    """Add a flag per grouping set of three dimensions; return the DataFrame and flag column names.

    Each flag is true for exactly one row per customer and group in its grouping set. Three sorts
    are enough, because every set of one or two dimensions is a prefix of one of the sort orders.
    """
    flag_cols = {(dim1, dim2, dim3): "first_in_cell"}
    df = df.withColumn("first_in_cell", F.lit(True))
    for sort_cols in ((dim1, dim2), (dim2, dim3), (dim3, dim1)):
        window = Window.partitionBy("customer_id").orderBy(*sort_cols)
        outer_changed, inner_changed = (
            ~F.lag(name).over(window).eqNullSafe(F.col(name)) for name in sort_cols
        )
        is_first = {
            (): F.row_number().over(window) == 1,
            sort_cols[:1]: outer_changed,
            sort_cols: outer_changed | inner_changed,
        }
        new_flag_cols = {
            dims: "_".join(("first_in", *dims))
            for dims in is_first
            if dims not in flag_cols
        }
        df = df.withColumns(
            {name: is_first[dims] for dims, name in new_flag_cols.items()}
        )
        flag_cols |= new_flag_cols
    return df, flag_cols
