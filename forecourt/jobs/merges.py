"""Deduplicate the raw exports, whose keys are not unique, to one row per VIN and per customer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from forecourt.operators.constraints import validate_rows
from forecourt.plans.customers import deduplicate_customers
from forecourt.plans.sales import get_current_sales
from forecourt.schemas import CUSTOMERS, Field, Table
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAST_BATCH_PROPERTY = "forecourt.last_batch"

CURRENT_SALES = Table(
    "sales_current",
    (
        Field("vin", "string"),
        Field("customer_id", "bigint", required=False),
        Field("model", "string", required=False),
        Field("invoice_date", "date", required=False),
        Field("price", "bigint", required=False),
        Field("created_at", "timestamp_ntz", required=False),
        Field("source_rows", "bigint"),
    ),
    key=("vin",),
    exact_key=True,
)

MERGED_CUSTOMERS = Table(
    "customers_merged",
    (
        Field("id", "bigint"),
        Field("name", "string", required=False),
        Field("dob", "date", required=False),
        Field("first_seen", "timestamp_ntz", required=False),
        Field("last_seen", "timestamp_ntz", required=False),
        Field("source_rows", "bigint"),
    ),
    key=("id",),
)


def merge_sales(warehouse: Warehouse, batch_df: DataFrame, batch_name: str) -> None:
    """Upsert raw sales and corrections into ``sales_current``, which has one row per VIN.

    The batch name is committed together with the rows, so retrying the batch is idempotent.
    """
    warehouse.create(CURRENT_SALES)
    if warehouse.properties(CURRENT_SALES).get(LAST_BATCH_PROPERTY) == batch_name:
        log.info("Sales batch %s is merged already", batch_name)
        return
    merged_df = get_current_sales(batch_df, warehouse.read(CURRENT_SALES)).select(
        *CURRENT_SALES.columns
    )
    row_count = warehouse.replace(
        CURRENT_SALES, merged_df, {LAST_BATCH_PROPERTY: batch_name}
    )
    log.info("Sales batch %s is merged: %d vehicles", batch_name, row_count)


def merge_customers(
    warehouse: Warehouse, target_table: Table = MERGED_CUSTOMERS
) -> int:
    """Deduplicate raw customers by id into ``target_table`` and return the customer count.

    If ``target_table`` has the raw table's name, the raw table is replaced in place.
    """
    staged = warehouse.stage(
        target_table, deduplicate_customers(warehouse.read(CUSTOMERS))
    )
    validate_rows(staged.rows, target_table)
    warehouse.swap(staged)
    log.info("%s: %d customers", target_table.name, staged.counts["rows"])
    return staged.counts["rows"]
