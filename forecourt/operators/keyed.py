"""Key-based operators for deduplication and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.text import fold
from forecourt.schemas import Table


def comparison_key_names(table: Table) -> list[str]:
    """Return :func:`comparison_key` column names, prefixed to avoid colliding with table columns."""
    return [f"_key_{name}" for name in table.key]


def comparison_key(table: Table) -> dict[str, Column]:
    """Return the table's key columns, normalised for comparison."""

    def normalize_key(name: str) -> Column:
        should_fold = table.field(name).type == "string" and not table.exact_key
        return fold(F.col(name)) if should_fold else F.col(name)

    return dict(zip(comparison_key_names(table), map(normalize_key, table.key)))


def with_comparison_key(df: DataFrame, table: Table) -> DataFrame:
    """Add the :func:`comparison_key` columns unless they are already present.

    Reusing them lets a DataFrame already grouped by those columns be joined without a shuffle.
    """
    if set(comparison_key_names(table)) <= set(df.columns):
        return df
    return df.withColumns(comparison_key(table))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum row per key, comparing ``order_by`` left to right with nulls lowest.

    ``extra_aggs`` are computed over all rows for the key. Partial aggregation runs before the
    shuffle, so hot keys do not cause skew.
    """
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_winner"), *extra_aggs
    )
    return max_rows.select(*keys, "_winner.*", *max_rows.columns[len(keys) + 1 :])


def upsert_rows(
    existing_df: DataFrame, incoming_df: DataFrame, table: Table
) -> DataFrame:
    """Insert rows with new keys, update non-key columns of matched rows and keep all other rows.

    Matched rows keep their existing, unnormalised key values. The job fails if ``incoming_df``
    has duplicate keys. That check reuses the join's shuffle and sort.
    """
    join_keys = comparison_key_names(table)
    row = F.struct(*[F.col(f.name).cast(f.type).alias(f.name) for f in table.fields])
    is_unique = F.count("*").over(Window.partitionBy(*join_keys)) == 1
    duplicate_key_error = F.raise_error(
        f"Upsert into {table.name} holds a key more than once"
    )
    target_df = with_comparison_key(existing_df, table).select(
        *join_keys, row.alias("_old")
    )
    source_df = with_comparison_key(incoming_df, table).select(
        *join_keys, F.when(is_unique, row).otherwise(duplicate_key_error).alias("_new")
    )

    def merge_column(name: str) -> Column:
        preferred, fallback = (
            ("_old", "_new") if name in table.key else ("_new", "_old")
        )
        preferred_value = F.when(F.col(preferred).isNotNull(), F.col(preferred)[name])
        return preferred_value.otherwise(F.col(fallback)[name]).alias(name)

    return target_df.join(source_df, join_keys, "full").select(
        *map(merge_column, table.columns)
    )
