"""Column-level data profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.parsing import birth_date_form, parse_birth_date
from forecourt.functions.text import strip_whitespace
from forecourt.session import create_small_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, min and max as text, and max length.

    The table is scanned once and unpivoted to one row per cell. Each cell has one field per data
    type, which preserves native ordering, and equal cells are pre-aggregated before the shuffle.
    """
    dtypes = sorted({dtype for _, dtype in df.dtypes})
    value_cols = {dtype: f"slot_{index}" for index, dtype in enumerate(dtypes)}

    def build_cell_struct(position: int, name: str, column_type: str) -> Column:
        values = [
            (df[name] if t == column_type else F.lit(None).cast(t)) for t in dtypes
        ]
        fields = [
            value.alias(value_col)
            for value, value_col in zip(values, value_cols.values())
        ]
        return F.struct(F.lit(position).alias("position"), *fields)

    def aggregate_as_text(agg_func) -> Column:
        return F.coalesce(
            *[_as_text(agg_func(name), dtype) for dtype, name in value_cols.items()]
        )

    cells = F.array(
        *[
            build_cell_struct(position, *column)
            for position, column in enumerate(df.dtypes)
        ]
    )
    is_null = F.coalesce(
        *[F.when(F.isnotnull(name), True) for name in value_cols.values()]
    ).isNull()
    length = (
        F.length(value_cols["string"])
        if "string" in value_cols
        else F.lit(None).cast("int")
    )
    profile = (
        df.select(F.inline(cells))
        .groupBy("position", *value_cols.values())
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            aggregate_as_text(F.min).alias("min_value"),
            aggregate_as_text(F.max).alias("max_value"),
            F.max(length).alias("max_length"),
        )
    )
    schema = "position int, column_name string"
    columns_df = create_small_df(df.sparkSession, enumerate(df.columns), schema)
    count_cols = ["row_count", "null_count", "distinct_count"]
    return (
        columns_df.join(profile, "position", "left")
        .fillna(0, count_cols)
        .drop("position")
    )


def _as_text(value: Column, dtype: str) -> Column:
    text = value.cast("string")
    return F.substring_index(text, ".", 1) if dtype.startswith("timestamp") else text


def profile_birth_date_formats(customers: DataFrame) -> DataFrame:
    """Profile raw birth dates by format or reason for parsing to null, before they are cleaned.

    ``padded_rows`` counts values with surrounding whitespace, which the initial load cannot parse.
    """
    raw_dob = F.col("dob")
    dob_counts = customers.groupBy(raw_dob.cast("string").alias("dob")).count()
    return dob_counts.groupBy(birth_date_form(raw_dob).alias("dob_form")).agg(
        F.sum("count").alias("row_count"),
        F.sum(
            F.when(raw_dob != strip_whitespace(raw_dob), F.col("count")).otherwise(0)
        ).alias("padded_rows"),
        F.min(parse_birth_date(raw_dob)).alias("earliest"),
        F.max(parse_birth_date(raw_dob)).alias("latest"),
    )
