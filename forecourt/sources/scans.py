"""Preview the data in a landing folder without loading it."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.conversion import PARSE_ERROR_COLUMN, inferred_type
from forecourt.operators.frames import union_all
from forecourt.schemas import ADDRESSES, Table
from forecourt.session import map_concurrently, create_small_df
from forecourt.sources.csv_files import (
    field_at,
    list_csv_files,
    list_datasets,
    read_fields,
    read_header,
    read_text,
    read_typed,
)
from forecourt.sources.files import FileInfo, list_folders
from forecourt.sources.landing import select_daily_file, daily_file_name

log = logging.getLogger(__name__)

INFERRED_TYPES = ("bigint", "double", "boolean", "string")


class FolderScan(NamedTuple):
    """Rows from the valid files, and the malformed record count for each failed file."""

    rows: DataFrame
    failed_files: dict[str, int]


class InferredScan(NamedTuple):
    """DataFrames for valid files and error counts for failed ones, keyed by (folder, file name)."""

    tables: dict[tuple[str, str], DataFrame]
    failed_files: dict[tuple[str, str], int]


def scan_typed(
    spark: SparkSession, folder: str, table: Table = ADDRESSES
) -> FolderScan:
    """Read a folder's CSV files with the table's schema. A malformed record fails its file."""
    files = list_csv_files(spark, folder)
    malformed_df = read_typed(spark, files, table).filter(
        F.isnotnull(PARSE_ERROR_COLUMN)
    )
    error_counts = dict(malformed_df.groupBy("file_name").count().collect())
    for name, error_count in sorted(error_counts.items()):
        log.warning("%s was not read: it has %d bad records", name, error_count)
    valid_df = read_typed(
        spark, [file for file in files if file.name not in error_counts], table
    )
    return FolderScan(valid_df.select("file_name", *table.columns), error_counts)


def scan_inferred(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read each dataset in a folder, inferring its schema from all its records.

    Records with the wrong number of fields are dropped. Dates and timestamps remain strings.
    """
    datasets = {}
    for name, files in list_datasets(spark, folder).items():
        columns = list(
            dict.fromkeys(c for file in files for c in read_header(spark, file).names)
        )
        df = read_text(spark, files, columns).filter(F.isnull(PARSE_ERROR_COLUMN))
        values = [df[f"`{column}`"] for column in columns]
        types = df.agg(*map(inferred_type, values)).first()
        datasets[name] = df.select(
            *[value.cast(type_) for value, type_ in zip(values, types)]
        )
    return datasets


def scan_files_inferred(spark: SparkSession, root: str) -> InferredScan:
    """Read every CSV file under ``root``, inferring each file's schema from all its records.

    A record with the wrong number of fields fails its file. Folder paths are relative to ``root``.
    """
    files = _list_csv_files_recursive(spark, root)

    def scan_file(file_key: tuple[str, str]) -> tuple[DataFrame, int]:
        header = read_header(spark, files[file_key])
        raw_df = read_fields(spark, [files[file_key]], header)
        values = list(map(field_at, range(len(header.names))))
        error_count, *types = raw_df.agg(
            F.count(PARSE_ERROR_COLUMN), *map(inferred_type, values)
        ).first()
        typed_df = raw_df.select(
            *[value.cast(type_) for value, type_ in zip(values, types)]
        )
        return typed_df.toDF(*header.names), error_count

    scan = InferredScan({}, {})
    for file_key, (df, error_count) in map_concurrently(
        spark, scan_file, files
    ).items():
        if error_count:
            log.warning(
                "%s was not read: it has %d bad records",
                files[file_key].path,
                error_count,
            )
            scan.failed_files[file_key] = error_count
        else:
            scan.tables[file_key] = df
    return scan


def unpivot_typed_cells(
    spark: SparkSession, tables: Mapping[tuple[str, str], DataFrame]
) -> DataFrame:
    """Unpivot tables with any schema into one row per cell, with a value column per type."""
    metadata_ddl = "folder string, file_name string, column_pos int, column_name string"
    values_ddl = ", ".join(f"{type_}_value {type_}" for type_ in INFERRED_TYPES)
    empty_df = create_small_df(
        spark, [], f"{metadata_ddl}, inferred_type string, {values_ddl}"
    )

    def unpivot(file_key: tuple[str, str], df: DataFrame) -> DataFrame:
        fields = [
            F.struct(
                *map(F.lit, (*file_key, pos, name, dtype)),
                *[
                    F.col(str(pos)) if type_ == dtype else F.lit(None)
                    for type_ in INFERRED_TYPES
                ],
            ).cast(empty_df.schema)
            for pos, (name, dtype) in enumerate(df.dtypes, start=1)
        ]
        positional_df = df.toDF(*map(str, range(1, len(fields) + 1)))
        return positional_df.select(F.inline(F.array(*fields)))

    return union_all(
        [empty_df, *(unpivot(file_key, df) for file_key, df in tables.items())]
    )


def scan_days(
    spark: SparkSession, folder: str, days: Iterable[date], strict: bool = False
) -> DataFrame:
    """Return the file that a run would select for each day, with its record count.

    ``choice`` is exact, fallback or missing. ``strict`` disables the fallback.
    """
    files = list_csv_files(spark, folder)
    file_by_day = {day: select_daily_file(files, day, strict) for day in days}
    rows = [
        (
            (
                day,
                file.name,
                "exact" if file.name == daily_file_name(day) else "fallback",
            )
            if file
            else (day, None, "missing")
        )
        for day, file in file_by_day.items()
    ]
    choices_df = create_small_df(
        spark, rows, "execution_date date, file_name string, choice string"
    )
    records_df = read_text(
        spark, [file for file in files if file in file_by_day.values()], []
    )
    counts_df = records_df.groupBy("file_name").agg(F.count("*").alias("rows_read"))
    return (
        choices_df.join(counts_df, "file_name", "left")
        .select(*choices_df.columns, "rows_read")
        .fillna(0)
    )


def _list_csv_files_recursive(
    spark: SparkSession, root: str, folder: str = ""
) -> dict[tuple[str, str], FileInfo]:
    path = f"{root}/{folder}"
    files = {(folder, file.name): file for file in list_csv_files(spark, path)}
    for name in list_folders(spark, path):
        files |= _list_csv_files_recursive(spark, root, f"{folder}/{name}".lstrip("/"))
    return files
