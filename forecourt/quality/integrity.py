"""Primary key, column constraint and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.text import fold
from forecourt.operators.constraints import (
    ColumnRule,
    build_column_rules,
    count_violations,
    count_key_conflicts,
)
from forecourt.operators.conversion import parse_field
from forecourt.operators.frames import union_with_label
from forecourt.operators.keyed import comparison_key_names, with_comparison_key
from forecourt.operators.skew import find_hot_keys_from_counts, lookup
from forecourt.plans.sales import get_current_sales
from forecourt.schemas import Table
from forecourt.session import materialize


def find_key_violations(
    df: DataFrame, table: Table, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return keys that would fail a load because they are duplicated or already in ``existing_df``.

    ``distinct_rows`` is 1 if a key's rows are exact duplicates, and greater if they conflict.
    Violations are detected from the key columns alone; full rows are compared only for those keys.
    """
    key_cols = comparison_key_names(table)
    conflicts = materialize(
        count_key_conflicts(df, table, existing_df), "offending-keys"
    )
    conflicts = conflicts.toDF(*key_cols, "already_stored", "incoming_rows")
    hot_keys = find_hot_keys_from_counts(conflicts, key_cols, "incoming_rows")
    return (
        lookup(with_comparison_key(df, table), conflicts, key_cols, hot=hot_keys)
        .groupBy(*key_cols, "already_stored", *table.columns)
        .count()
        .groupBy(*key_cols, "already_stored")
        .agg(
            F.min(F.concat_ws("|", *table.key)).alias("key_value"),
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
        )
        .select("key_value", "row_count", "distinct_rows", "already_stored")
    )


def count_column_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count the raw rows that violate each column rule: ``not_null``, ``max_length`` and ``type``.

    The type rule applies to required columns that arrive as strings but declare another type.
    """
    actual_types = dict(df.dtypes)
    type_rules = [
        ColumnRule(
            field.name, "type", F.isnotnull(field.name) & parse_field(field).isNull()
        )
        for field in table.fields
        if field.required and actual_types[field.name] == "string" != field.type
    ]
    return count_violations(df, build_column_rules(table) + type_rules)


def find_orphan_keys(
    child_keys: Mapping[str, DataFrame], parent_keys: DataFrame
) -> DataFrame:
    """Return each child table's foreign keys that are not in ``parent_keys``, with row counts.

    Every input DataFrame has one column. Keys are aggregated first to deduplicate the join input.
    """
    foreign_keys = union_with_label(
        "table_name", {name: df.toDF("key") for name, df in child_keys.items()}
    )
    return (
        foreign_keys.dropna(subset="key")
        .groupBy("table_name", "key")
        .agg(F.count("*").alias("row_count"))
        .join(parent_keys.toDF("key").distinct(), "key", "left_anti")
        .select(
            "table_name", F.col("key").cast("string").alias("missing_key"), "row_count"
        )
    )


def find_visit_conflicts(sales: DataFrame, visits: DataFrame) -> DataFrame:
    """Return visits that predate the vehicle's current sale or record a different model.

    Either the visit has another vehicle's VIN, or one of the two rows needs a correction.
    """
    current_sales = get_current_sales(sales).select(
        "vin", F.col("model").alias("sold_model"), "invoice_date"
    )
    vehicle_visits = visits.select(
        "service_ticket", F.upper("vin").alias("vin"), "model", "service_date"
    )
    conflict_flags = {
        "other_model": (fold(F.col("model")) != fold(F.col("sold_model"))).eqNullSafe(
            True
        ),
        "before_sale": (F.col("service_date") < F.col("invoice_date")).eqNullSafe(True),
    }
    flagged_visits = lookup(vehicle_visits, current_sales, ["vin"]).withColumns(
        conflict_flags
    )
    return flagged_visits.filter(F.col("other_model") | F.col("before_sale"))


def group_model_spellings(sales: DataFrame, visits: DataFrame) -> DataFrame:
    """Map each model spelling to the group of spellings that the marts treat as one model."""
    models_by_source = {"sale": sales.select("model"), "visit": visits.select("model")}
    spellings = (
        union_with_label("kind", models_by_source)
        .dropna(subset="model")
        .groupBy(F.col("model").alias("spelling"))
        .agg(
            F.count_if(F.col("kind") == "sale").alias("sale_rows"),
            F.count_if(F.col("kind") == "visit").alias("visit_rows"),
        )
    )
    model_window = Window.partitionBy("folded")
    return spellings.withColumn("folded", fold(F.col("spelling"))).select(
        "spelling",
        F.min("spelling").over(model_window).alias("model"),
        "sale_rows",
        "visit_rows",
        F.count("*").over(model_window).alias("group_spellings"),
        F.sum(F.col("sale_rows") + F.col("visit_rows"))
        .over(model_window)
        .alias("group_rows"),
    )
