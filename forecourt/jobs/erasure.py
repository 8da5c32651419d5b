"""Erase the personal data of long-inactive customers."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.frames import union_all
from forecourt.operators.skew import lookup
from forecourt.plans.service import mart_rows_of
from forecourt.schemas import ADDRESSES, CUSTOMERS, SERVICE_YEARLY, Field, Table
from forecourt.session import materialize
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ERASED_NAME = "ERASED"
ERASURE_LOG = Table(
    "customer_erasure_log",
    (
        Field("customer_id", "bigint"),
        Field("last_activity", "date"),
        Field("customer_rows", "bigint"),
        Field("address_rows", "bigint"),
        Field("mart_rows", "bigint"),
    ),
    key=("customer_id",),
)


class ErasureReport(NamedTuple):
    """The full erasure log and the old table versions remaining from earlier runs."""

    erased: DataFrame
    folders_to_expire: list[str]


def erase_inactive(
    warehouse: Warehouse, sales: DataFrame, visits: DataFrame, cutoff: date
) -> ErasureReport:
    """Erase customers whose last activity is before ``cutoff``, preserving all business metrics.

    Deletes their customer and address rows and redacts their name and address in the yearly mart.
    The log is written first and the customer table last, because that table is needed to link mart
    rows to customers. This lets the next run complete an interrupted one.

    Superseded versions of the three tables are deleted if this ``warehouse`` instance wrote them.
    Any others are reported, and the erasure is complete only once they have been expired.
    """
    tables = SERVICE_YEARLY, ADDRESSES, CUSTOMERS
    warehouse.create(*tables, ERASURE_LOG)
    inactive_df = _get_customer_activity(warehouse, sales, visits).filter(
        F.col("last_activity") < cutoff
    )
    inactive_df = materialize(inactive_df, "inactive-customers")
    if not inactive_df.isEmpty():
        _erase_customers(warehouse, inactive_df, visits)
    folders_to_expire = [
        folder for table in tables for folder in warehouse.discard_own_versions(table)
    ]
    for folder in folders_to_expire:
        log.warning("%s may still hold erased data and must be expired", folder)
    return ErasureReport(warehouse.read(ERASURE_LOG), folders_to_expire)


def _get_customer_activity(
    warehouse: Warehouse, sales: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return each stored customer's last activity date and customer and address row counts."""

    def select_activity(
        df: DataFrame, customer_col: str, time_col: str, kind: str = ""
    ) -> DataFrame:
        activity_date = F.col(time_col).cast("date")
        return df.select(customer_col, activity_date, F.lit(kind)).toDF(
            "customer_id", "day", "kind"
        )

    count_cols = "customer_rows", "address_rows"
    activity_dfs = [
        select_activity(warehouse.read(CUSTOMERS), "id", "created_at", "customer_rows"),
        select_activity(
            warehouse.read(ADDRESSES), "customer_id", "created_at", "address_rows"
        ),
        select_activity(sales, "customer_id", "invoice_date"),
        select_activity(visits, "customer_id", "service_date"),
        # An interrupted run may have deleted the rows that determined the last activity date.
        select_activity(warehouse.read(ERASURE_LOG), "customer_id", "last_activity"),
    ]
    return (
        union_all(activity_dfs)
        .groupBy("customer_id")
        .agg(
            F.max("day").alias("last_activity"),
            *[F.count_if(F.col("kind") == name).alias(name) for name in count_cols],
        )
        .filter("customer_id IS NOT NULL AND customer_rows + address_rows > 0")
    )


def _erase_customers(
    warehouse: Warehouse, inactive_df: DataFrame, visits: DataFrame
) -> None:
    ids_df = inactive_df.select("customer_id")
    mart_rows_df = mart_rows_of(
        ids_df, warehouse.read(SERVICE_YEARLY), visits, warehouse.read(CUSTOMERS)
    )
    redactions = {
        "customer_name": F.lit(ERASED_NAME),
        "address": F.lit(None).cast("string"),
    }
    redacted_df = materialize(mart_rows_df.withColumns(redactions), "blanked-mart-rows")

    mart_counts_df = redacted_df.groupBy("customer_id").agg(
        F.count("*").alias("mart_rows")
    )
    log_entries_df = inactive_df.join(mart_counts_df, "customer_id", "left").fillna(
        0, ["mart_rows"]
    )
    existing_log_df = warehouse.read(ERASURE_LOG)
    warehouse.upsert(
        ERASURE_LOG,
        log_entries_df.join(
            existing_log_df, ["customer_id", "last_activity"], "left_anti"
        ),
    )

    warehouse.upsert(SERVICE_YEARLY, redacted_df)
    for table, join_key in ((ADDRESSES, "customer_id"), (CUSTOMERS, "id")):
        retained_df = lookup(
            warehouse.read_stored(table), ids_df.toDF(join_key), [join_key], "left_anti"
        )
        warehouse.replace(
            table, retained_df.select(*warehouse.read_stored(table).columns)
        )
