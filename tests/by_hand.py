"""Helpers for running queries on small inline test tables. Unspecified columns are null."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import (
    ADDRESS_SCHEMA,
    RAW_CUSTOMER_SCHEMA,
    RAW_SALE_SCHEMA,
    VISIT_SCHEMA,
)

_ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "date": "date32",
    "timestamp_ntz": "timestamp[us]",
}
_TABLES = {
    "customers": ("customers_raw", RAW_CUSTOMER_SCHEMA),
    "sales": ("sales_raw", RAW_SALE_SCHEMA),
    "visits": ("after_sales_raw", VISIT_SCHEMA),
    "addresses": ("customer_address", ADDRESS_SCHEMA),
    "drops": ("address_drops", f"{ADDRESS_SCHEMA}, file_date date"),
    "keywords": ("region_keywords", "list_name string, list_pos int, keyword string"),
    "files": (
        "landing_files",
        "file_id bigint, folder string, file_name string, header_line string",
    ),
    "records": (
        "landing_records",
        "record_id bigint, file_id bigint, record_text string",
    ),
}

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


def write_tables(folder, **tables: list) -> str:
    """Write the test tables as Parquet files and return the folder path.

    Each table is a list: a string of space-separated column names, followed by its rows. Dates
    and timestamps are given as strings.
    """
    for alias, (table_name, ddl) in _TABLES.items():
        header, *rows = tables.get(alias, [""])
        values_by_column = dict(zip(header.split(), zip(*rows)))
        columns = {
            column: pa.array(values_by_column.get(column, [None] * len(rows))).cast(
                _ARROW_TYPES.get(type_, type_)
            )
            for column, type_ in map(str.split, ddl.split(","))
        }
        pq.write_table(pa.table(columns), folder / f"{table_name}.parquet")
    return str(folder)
