"""Read CSV files, resolving columns by header name.

Files of any size are parsed as UTF-8 using the grammar in :mod:`forecourt.functions.csv_text`.
Values are not trimmed, an empty field is null unless it is quoted, and a blank line is a record
with one null field. A malformed record never fails the read: it is flagged in the ``fault``
column, and the job decides how to handle it.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.csv_text import (
    field_value,
    record_pattern,
    split_records,
    split_raw_fields,
)
from forecourt.operators.conversion import (
    PARSE_ERROR_COLUMN,
    FIELD_COUNT_ERROR,
    UNCLOSED_QUOTE_ERROR,
    parse_columns,
)
from forecourt.operators.frames import union_all
from forecourt.schemas import LOAD_ID, Table
from forecourt.session import map_concurrently, create_small_df
from forecourt.sources.csv_chunks import read_chunks
from forecourt.sources.files import FileInfo, list_files, read_first_bytes

CRLF = "\r\n"
_FIRST_READ_BYTES = 512
_HEADER_PATTERN = re.compile(f"({record_pattern(CRLF)})(?:\r?\n|(\r)(?=[^\n]))")


@dataclass(frozen=True)
class Header:
    """A file's lowercased column names and line terminator character."""

    names: tuple[str, ...]
    line_break: str


def list_csv_files(spark: SparkSession, folder: str) -> list[FileInfo]:
    """List a folder's ``.csv`` files (case-sensitive, non-recursive), sorted by name."""
    return [file for file in list_files(spark, folder) if file.name.endswith(".csv")]


def list_datasets(spark: SparkSession, folder: str) -> dict[str, list[FileInfo]]:
    """Group a folder's CSV files by dataset name, which is the file name up to its first dot."""
    datasets = defaultdict(list)
    for file in list_csv_files(spark, folder):
        datasets[file.name.partition(".")[0]].append(file)
    return dict(datasets)


@lru_cache(maxsize=2**14)
def read_header(spark: SparkSession, file: FileInfo) -> Header:
    """Parse the file's first record as its header, regardless of length."""
    read_size = _FIRST_READ_BYTES
    match = None
    at_eof = False
    while not match and not at_eof:
        content = read_first_bytes(spark, file.path, read_size)
        at_eof = len(content) < read_size
        read_size = 8 * read_size
        match = _HEADER_PATTERN.match(
            content.decode("utf-8-sig", errors="replace") + "\n" * at_eof
        )
    line, bare_cr = match.groups() if match else ("", None)
    return Header(tuple(next(csv.reader([line.lower()])) or [""]), bare_cr or "\n")


def read_text(
    spark: SparkSession, files: Sequence[FileInfo], columns: Sequence[str]
) -> DataFrame:
    """Read one row per record: ``load_id``, ``columns`` as strings, ``fault`` and ``file_name``.

    Missing columns are null and extra columns are dropped. Files with the same header share one
    scan. The read fails if a file has changed since it was listed, because its rows would
    otherwise silently get a different ``load_id``.
    """
    files_by_header = defaultdict(list)
    for file, header in map_concurrently(
        spark, lambda file: read_header(spark, file), files
    ).items():
        files_by_header[header].append(file)

    def resolve_column(header: Header, name: str) -> Column:
        value = (
            field_at(header.names.index(name)) if name in header.names else F.lit(None)
        )
        return value.cast("string").alias(name)

    scans = [
        read_fields(spark, group, header).select(
            LOAD_ID,
            *[resolve_column(header, name) for name in columns],
            PARSE_ERROR_COLUMN,
            "file_name",
        )
        for header, group in files_by_header.items()
    ]
    schema = ", ".join(
        f"`{name}` string"
        for name in (LOAD_ID, *columns, PARSE_ERROR_COLUMN, "file_name")
    )
    return union_all(scans) if scans else create_small_df(spark, [], schema)


def read_typed(
    spark: SparkSession,
    files: Sequence[FileInfo],
    table: Table,
    fractional_seconds: bool = False,
) -> DataFrame:
    """Read records with :func:`read_text` and parse the columns to the table's declared types."""
    return parse_columns(
        read_text(spark, files, table.columns), table, fractional_seconds
    )


def read_fields(
    spark: SparkSession, files: Sequence[FileInfo], header: Header
) -> DataFrame:
    """Read files that share a header into ``load_id``, ``file_name``, ``fields`` and ``fault``."""
    records = F.posexplode(split_records(F.col("text"), header.line_break))
    record = F.col("record")
    line = F.left(
        record, F.length(record) - F.when(record.endswith(CRLF), 2).otherwise(1)
    )
    count_mismatch = F.size("fields") != len(header.names)
    parse_error = F.when(record == "", UNCLOSED_QUOTE_ERROR).when(
        count_mismatch, FIELD_COUNT_ERROR
    )
    return (
        read_chunks(spark, files, header.line_break)
        .select(LOAD_ID, "file_name", "is_first", records.alias("number", "record"))
        .filter("NOT is_first OR number > 0 OR record = ''")
        # Wrap the split in explode() so it is evaluated once, however many filters use its result.
        .withColumn("fields", F.explode(F.array(split_raw_fields(line))))
        .select(LOAD_ID, "file_name", "fields", parse_error.alias(PARSE_ERROR_COLUMN))
    )


def field_at(position: int) -> Column:
    """Return the value at ``position`` in the ``fields`` array from :func:`read_fields`."""
    return field_value(F.get("fields", position))
