"""Clean stored tables in place. Each table is either replaced atomically or left unchanged."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forecourt.errors import RejectedDataError
from forecourt.plans.addresses import restandardize_regions
from forecourt.plans.customers import with_birth_dates
from forecourt.plans.sales import with_prices
from forecourt.schemas import ADDRESSES, CUSTOMERS, SALES, Table
from forecourt.session import run_concurrently
from forecourt.sources.dictionary import RegionDictionary
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """Result of cleaning a table. ``status`` is replaced, skipped (empty table) or failed.

    ``unreadable`` counts the non-null values that failed to parse and became null.
    """

    table_name: str
    status: str
    rows_cleaned: int = 0
    unreadable: int = 0
    error: str | None = None


def clean_sales(warehouse: Warehouse, lenient: bool = False) -> CleaningReport:
    """Convert price strings with dot thousands separators to integers.

    An unparseable price fails the job, or becomes null if ``lenient`` is set.
    """
    return _convert_column_type(warehouse, SALES, "price", with_prices, lenient)


def clean_customers(warehouse: Warehouse) -> CleaningReport:
    """Convert mixed-format birth date strings to dates. Unparseable values become null."""
    return _convert_column_type(
        warehouse, CUSTOMERS, "dob", with_birth_dates, lenient=True
    )


def clean_raw_tables(
    warehouse: Warehouse, lenient: bool = False
) -> list[CleaningReport]:
    """Clean sales and customers concurrently. A failed job is reported and the other continues."""
    tasks = {
        SALES.name: lambda: clean_sales(warehouse, lenient),
        CUSTOMERS.name: lambda: clean_customers(warehouse),
    }
    reports = []
    for name, future in run_concurrently(warehouse.spark, tasks).items():
        if error := future.exception():
            log.error("%s was not cleaned: %s", name, error)
        reports.append(
            CleaningReport(name, "failed", error=str(error))
            if error
            else future.result()
        )
    return reports


def restandardize_addresses(
    warehouse: Warehouse, dictionary: RegionDictionary, table: Table = ADDRESSES
) -> DataFrame:
    """Apply the current region dictionary, including abbreviations, to all stored addresses.

    Returns the rows whose city or province changed, with the old and new values.
    """
    standardized_df = restandardize_regions(warehouse.read_stored(table), dictionary)
    staged = warehouse.stage(table, standardized_df, changed=F.isnotnull("old"))
    warehouse.swap(staged.without("old"))
    log.info("%s: %d rows changed", table.name, staged.counts["changed"])
    return staged.rows.filter(F.isnotnull("old")).select(
        "id",
        "customer_id",
        F.col("old.city").alias("old_city"),
        F.col("city").alias("new_city"),
        F.col("old.province").alias("old_province"),
        F.col("province").alias("new_province"),
    )


def _convert_column_type(
    warehouse: Warehouse,
    table: Table,
    column: str,
    parse: Callable[[DataFrame], DataFrame],
    lenient: bool,
) -> CleaningReport:
    stored_df = warehouse.read_stored(table)
    if stored_df.isEmpty():
        log.info("%s is empty and was left alone", table.name)
        return CleaningReport(table.name, "skipped")
    input_metrics = Observation()
    cleaned_df = parse(
        stored_df.observe(input_metrics, F.count(column).alias("values"))
    )
    staged = warehouse.stage(table, cleaned_df, values=F.isnotnull(column))
    unparseable_count = input_metrics.get["values"] - staged.counts["values"]
    if unparseable_count and not lenient:
        raise RejectedDataError(
            f"{table.name}.{column}: {unparseable_count} values are unreadable"
        )
    warehouse.swap(staged)
    report = CleaningReport(
        table.name, "replaced", staged.counts["rows"], unparseable_count
    )
    log.info("%s", report)
    return report
