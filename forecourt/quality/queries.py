"""Query entry points for the data quality checks. See ``Tables`` for ``source``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.frames import union_with_label
from forecourt.quality import (
    deliveries,
    integrity,
    profiles,
    regions,
    revenue,
    timeliness,
)
from forecourt.schemas import ADDRESSES, EXPORTS, SALES, VISITS, Table
from forecourt.session import map_concurrently
from forecourt.sources.tables import ADDRESS_DROPS_TABLE, Tables
from forecourt.sources.warehouse import Warehouse

INCOMING_TABLES = (*EXPORTS, ADDRESSES.named(ADDRESS_DROPS_TABLE))


def primary_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Find primary keys in the exports and pending address rows that would fail a load."""
    reader = Tables(spark, source)

    def find_violations(table: Table) -> DataFrame:
        existing_df = reader.addresses if table.name == ADDRESS_DROPS_TABLE else None
        return integrity.find_key_violations(
            reader.read(table.name), table, existing_df
        )

    violations = map_concurrently(spark, find_violations, INCOMING_TABLES)
    return union_with_label(
        "table_name", {table.name: df for table, df in violations.items()}
    )


def column_contract_check(spark: SparkSession, source: str) -> DataFrame:
    """Count violations of each declared column rule in the exports and pending address rows."""
    reader = Tables(spark, source)
    counts = {
        t.name: integrity.count_column_violations(reader.read(t.name), t)
        for t in INCOMING_TABLES
    }
    return union_with_label("table_name", counts)


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Find customer IDs with no matching customer, and serviced VINs with no matching sale."""
    reader = Tables(spark, source)
    child_tables = (SALES.name, VISITS.name, ADDRESSES.name, ADDRESS_DROPS_TABLE)
    customer_ids = {
        name: reader.read(name).select("customer_id") for name in child_tables
    }
    serviced_vins = {VISITS.name: reader.visits.select(F.upper("vin"))}
    orphans_by_column = {
        "customer_id": integrity.find_orphan_keys(
            customer_ids, reader.customers.select("id")
        ),
        "vin": integrity.find_orphan_keys(
            serviced_vins, reader.sales.select(F.upper("vin"))
        ),
    }
    orphans = union_with_label("column_name", orphans_by_column)
    return orphans.select("table_name", "column_name", "missing_key", "row_count")


def visit_sale_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find visits that predate the vehicle's sale or record a different model."""
    reader = Tables(spark, source)
    return integrity.find_visit_conflicts(reader.sales, reader.visits)


def collated_grouping(spark: SparkSession, source: str) -> DataFrame:
    """Map each model spelling to its case- and accent-insensitive group."""
    reader = Tables(spark, source)
    return integrity.group_model_spellings(reader.sales, reader.visits)


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile nulls, distinct values, min/max and length for each column of the four base tables."""
    reader = Tables(spark, source)
    table_names = [table.name for table in (*EXPORTS, ADDRESSES)]
    return union_with_label(
        "table_name", {n: profiles.profile_columns(reader.read(n)) for n in table_names}
    )


def dob_format_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report birth date formats and the reasons some values will parse to null."""
    return profiles.profile_birth_date_formats(Tables(spark, source).customers)


def missing_daily_files(spark: SparkSession, source: str) -> DataFrame:
    """Report the address feed by day, showing missing files and volume anomalies."""
    return timeliness.build_feed_calendar(Tables(spark, source).drops)


def late_arrivals(spark: SparkSession, source: str) -> DataFrame:
    """Report arrival lag for sales, visits and addresses, showing how long a month keeps changing."""
    reader = Tables(spark, source)
    lags = {
        SALES.name: timeliness.compute_arrival_lags(
            reader.sales, "invoice_date", "created_at"
        ),
        VISITS.name: timeliness.compute_arrival_lags(
            reader.visits, "service_date", "created_at"
        ),
        ADDRESS_DROPS_TABLE: timeliness.compute_arrival_lags(
            reader.drops, "created_at", "file_date"
        ),
    }
    return union_with_label("table_name", lags)


def extract_keywords(spark: SparkSession, source: str) -> DataFrame:
    """Extract all region keywords from each pending address row and flag ambiguous matches."""
    reader = Tables(spark, source)
    return regions.find_keyword_matches(reader.drops, reader.dictionary())


def unmapped_regions(spark: SparkSession, source: str) -> DataFrame:
    """Find pending cities and provinces that the dictionary cannot standardise, with counts."""
    reader = Tables(spark, source)
    return regions.find_unmapped_values(reader.drops, reader.dictionary())


def sales_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the sales mart with its source by month."""
    return revenue.reconcile_revenue(Tables(spark, source).sales)


def price_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find sales priced far from the median, for example because a decimal point was dropped."""
    return revenue.find_price_outliers(Tables(spark, source).sales)


def csv_bad_records(
    spark: SparkSession, source: str, folder: str = "daily"
) -> DataFrame:
    """Quarantine malformed records in a folder's address files and return the quarantine table."""
    reader = Tables(spark, source)
    warehouse = Warehouse.scratch(spark)
    files = reader.landing_files.filter(F.col("folder") == folder)
    warehouse.upsert(
        deliveries.BAD_RECORDS,
        deliveries.find_bad_records(files, reader.landing_records),
    )
    return warehouse.read(deliveries.BAD_RECORDS)


def csv_inferred_schema(spark: SparkSession, source: str) -> DataFrame:
    """Infer the schema of each delivered CSV file from all of its records."""
    reader = Tables(spark, source)
    return deliveries.infer_schemas(reader.landing_files, reader.landing_records)


def directory_scan(spark: SparkSession, source: str) -> DataFrame:
    """List the delivered CSV files with their sizes and any mismatches with the declared header."""
    reader = Tables(spark, source)
    return deliveries.build_header_report(reader.landing_files, reader.landing_records)
