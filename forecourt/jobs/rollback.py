"""Roll back a daily address file that was loaded in error.

The file's partition of the address table is truncated rather than dropped, so its load id stays
registered and later ingests do not reload it. A corrected file is treated as a new load.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.errors import MissingFileError
from forecourt.functions.labels import timestamp_ntz_literal, now
from forecourt.operators.skew import lookup
from forecourt.plans.addresses import TEXT_COLUMNS, get_current_addresses_with_stats
from forecourt.plans.service import mart_rows_of
from forecourt.schemas import (
    ADDRESSES,
    CUSTOMERS,
    LOAD_ID,
    SERVICE_YEARLY,
    VISITS,
    Field,
    Table,
)
from forecourt.session import materialize
from forecourt.sources.landing import daily_file_name, day_of_load
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

WITHDRAWALS = Table(
    "address_withdrawals",
    (
        Field("customer_id", "bigint"),
        Field("rows_removed", "bigint"),
        Field("address_id", "bigint", required=False),
        *[Field(name, "string", required=False) for name in TEXT_COLUMNS],
        Field("mart_rows_changed", "bigint"),
    ),
    partition=LOAD_ID,
)


def roll_back_day(
    warehouse: Warehouse, file_date: date, as_of: datetime | None = None
) -> DataFrame:
    """Delete the rows loaded for ``file_date`` and restore previous addresses in the yearly mart.

    Returns each affected customer's current address and change counts. This report is written
    first and the rows are deleted last, so the next run can complete an interrupted rollback.
    """
    warehouse.create(ADDRESSES, CUSTOMERS, VISITS, SERVICE_YEARLY, WITHDRAWALS)
    load_ids = sorted(
        load_id
        for load_id in warehouse.partitions(ADDRESSES)
        if day_of_load(load_id) == file_date
    )
    if not load_ids:
        raise MissingFileError(f"{daily_file_name(file_date)} was never loaded")
    for load_id in load_ids:
        _roll_back_load(warehouse, load_id, as_of or now())
    return (
        warehouse.read_stored(WITHDRAWALS)
        .filter(F.col(LOAD_ID).isin(load_ids))
        .drop(LOAD_ID)
    )


def _roll_back_load(warehouse: Warehouse, load_id: str, as_of: datetime) -> None:
    addresses_df = warehouse.read_stored(ADDRESSES)
    is_target_load = F.col(LOAD_ID) == load_id
    if addresses_df.filter(is_target_load).isEmpty():
        return
    affected_df = addresses_df.filter(is_target_load).groupBy("customer_id").count()
    remaining_df = lookup(
        addresses_df.filter(~is_target_load), affected_df, ["customer_id"], "left_semi"
    )
    column_renames = {"count": "rows_removed", "id": "address_id"}
    restored_df = affected_df.join(
        get_current_addresses_with_stats(remaining_df), "customer_id", "left"
    )
    restored_df = materialize(
        restored_df.withColumnsRenamed(column_renames), "restored-addresses"
    )

    previous_addresses_df = restored_df.select(
        "customer_id", F.col("address").alias("earlier")
    )
    table_dfs = map(warehouse.read, (SERVICE_YEARLY, VISITS, CUSTOMERS))
    mart_updates_df = materialize(
        mart_rows_of(previous_addresses_df, *table_dfs)
        .filter(~F.col("address").eqNullSafe(F.col("earlier")))
        .withColumns(
            {"address": F.col("earlier"), "last_updated": timestamp_ntz_literal(as_of)}
        ),
        "mart-repairs",
    )

    change_counts_df = mart_updates_df.groupBy("customer_id").agg(
        F.count("*").alias("mart_rows_changed")
    )
    report_df = restored_df.join(change_counts_df, "customer_id", "left").fillna(
        0, ["mart_rows_changed"]
    )
    report_df = report_df.select(*WITHDRAWALS.columns, F.lit(load_id).alias(LOAD_ID))
    warehouse.publish(warehouse.stage(WITHDRAWALS, report_df), load_id)
    warehouse.upsert(SERVICE_YEARLY, mart_updates_df)
    warehouse.empty_load(ADDRESSES, load_id)
    log.info("Withdrew %s", load_id)
