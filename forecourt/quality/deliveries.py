"""Audits of delivered CSV files, based on a file inventory and the files' unparsed records.

``files`` has ``file_id``, ``folder``, ``file_name`` and ``header_line``. ``records`` has
``record_id``, ``file_id`` and ``record_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.csv_text import field_value, header_names, split_raw_fields
from forecourt.operators.conversion import (
    PARSE_ERROR_COLUMN,
    FIELD_COUNT_ERROR,
    parse_columns,
    inferred_type,
)
from forecourt.operators.skew import lookup
from forecourt.schemas import ADDRESSES, EXPORTS, Field, Table

BAD_RECORDS = Table(
    "unreadable_records",
    (
        Field("record_id", "bigint"),
        Field("file_name", "string"),
        Field("reason", "string"),
        Field("record_text", "string"),
    ),
    key=("record_id",),
)


def find_bad_records(
    files: DataFrame, records: DataFrame, table: Table = ADDRESSES
) -> DataFrame:
    """Return records that fail to parse against the table schema, with the first error as ``reason``."""
    positions = {
        f"{name}_at": F.array_position("names", name) - 1 for name in table.columns
    }
    values = [
        field_value(F.get("fields", f"{name}_at")).alias(name) for name in table.columns
    ]
    field_count_error = F.when(
        F.array_size("fields") != F.array_size("names"), FIELD_COUNT_ERROR
    )
    text_rows = _split_records(
        _filter_csv_files(files).withColumns(positions), records
    ).select(
        "record_id",
        "file_name",
        "record_text",
        *values,
        field_count_error.alias(PARSE_ERROR_COLUMN),
    )
    bad_records = parse_columns(text_rows, table).filter(
        F.isnotnull(PARSE_ERROR_COLUMN)
    )
    return bad_records.withColumnRenamed(PARSE_ERROR_COLUMN, "reason").select(
        *BAD_RECORDS.columns
    )


def infer_schemas(files: DataFrame, records: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each CSV file, using all its records.

    Records with the wrong number of fields are excluded.
    """
    value = F.col("value")
    column_stats = (
        _split_records(_filter_csv_files(files), records)
        .filter(F.array_size("fields") == F.array_size("names"))
        .select("file_id", F.posexplode("fields").alias("position", "written"))
        .withColumn("value", field_value(F.col("written")))
        .groupBy("file_id", "position")
        .agg(
            inferred_type(value).alias("inferred_type"),
            F.count(value).alias("value_count"),
            F.count_if(value.isNull()).alias("null_count"),
        )
    )
    header_columns = _filter_csv_files(files).select(
        "*", F.posexplode("names").alias("position", "column_name")
    )
    return (
        header_columns.join(column_stats, ["file_id", "position"], "left")
        .fillna({"inferred_type": "string", "value_count": 0, "null_count": 0})
        .select(
            "folder",
            "file_name",
            (F.col("position") + 1).alias("column_pos"),
            "column_name",
            "inferred_type",
            "value_count",
            "null_count",
        )
    )


def build_header_report(files: DataFrame, records: DataFrame) -> DataFrame:
    """Report each CSV file's record count and how its header differs from the expected columns.

    A file that matches none of the three exports is treated as an address file.
    """
    dataset = F.substring_index("file_name", ".", 1)
    actual_cols = F.split(F.lower("header_line"), ",")
    export_cols = [
        F.when(dataset == table.name, F.lit(table.columns)) for table in EXPORTS
    ]
    expected_cols = F.coalesce(*export_cols, F.lit(ADDRESSES.columns))
    record_counts = records.groupBy("file_id").count()
    return (
        _filter_csv_files(files)
        .join(record_counts, "file_id", "left")
        .select(
            "folder",
            "file_name",
            dataset.alias("dataset"),
            actual_cols.alias("column_names"),
            F.coalesce("count", F.lit(0)).alias("record_count"),
            F.array_except(expected_cols, actual_cols).alias("missing_columns"),
            F.filter(
                actual_cols, lambda name: ~F.array_contains(expected_cols, name)
            ).alias("extra_columns"),
            (actual_cols == expected_cols).alias("header_ok"),
        )
    )


def _filter_csv_files(files: DataFrame) -> DataFrame:
    is_csv = F.col("file_name").endswith(".csv")
    return files.filter(is_csv).withColumn("names", header_names(F.col("header_line")))


def _split_records(files: DataFrame, records: DataFrame) -> DataFrame:
    # Wrap the split in a generator so it is evaluated once, however many filters use its result.
    fields = F.explode(F.array(split_raw_fields(F.col("record_text"))))
    return lookup(records, files, ["file_id"]).withColumn("fields", fields)
