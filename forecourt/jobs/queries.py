"""Dry runs of the jobs: each runs in a scratch warehouse and returns what it wrote there.

``source`` has the same meaning as in ``Tables`` and is never modified, so a job's output can
be previewed before running it against the real warehouse.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.jobs import cleaning, erasure, ingest, merges
from forecourt.operators.frames import union_all
from forecourt.periods import (
    AS_OF,
    INACTIVE_BEFORE,
    MONTH_CLOSE,
    SERVICE_CLOSE,
    VISIT_RETENTION_START,
    YEAR_CLOSE,
)
from forecourt.plans.addresses import prepare_addresses
from forecourt.plans.admission import judge_files, flag_invalid_rows
from forecourt.plans.sales import drop_superseded, build_monthly_sales
from forecourt.schemas import (
    ADDRESSES,
    CUSTOMERS,
    SALES,
    SALES_MONTHLY,
    SERVICE_YEARLY,
    Table,
)
from forecourt.session import materialize, map_concurrently
from forecourt.sources.landing import daily_file_name
from forecourt.sources.tables import Tables
from forecourt.sources.warehouse import Warehouse

ServiceSources = tuple[DataFrame, DataFrame, DataFrame]


def create_scratch_copy(reader: Tables, *tables: Table) -> Warehouse:
    """Copy source tables to a scratch warehouse, preserving dirty data and string columns."""
    warehouse = Warehouse.scratch(reader.spark)
    map_concurrently(
        reader.spark,
        lambda table: warehouse.replace(table, reader.read(table.name)),
        tables,
    )
    return warehouse


def clean_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return leniently cleaned sales, with prices as integers (null if unparseable)."""
    warehouse = create_scratch_copy(Tables(spark, source), SALES)
    cleaning.clean_sales(warehouse, lenient=True)
    return warehouse.read(SALES).withColumn("price", F.col("price").cast("bigint"))


def clean_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return cleaned customers, with ``dob`` as a date (null if unparseable)."""
    warehouse = create_scratch_copy(Tables(spark, source), CUSTOMERS)
    cleaning.clean_customers(warehouse)
    return warehouse.read(CUSTOMERS).withColumn("dob", F.col("dob").cast("date"))


def clean_raw_tables(spark: SparkSession, source: str) -> DataFrame:
    """Clean sales and customers in strict mode and return each table's status and statistics."""
    warehouse = create_scratch_copy(Tables(spark, source), SALES, CUSTOMERS)
    status_by_table = {
        report.table_name: report.status
        for report in cleaning.clean_raw_tables(warehouse)
    }

    def profile_table(table: Table, column: str) -> DataFrame:
        df = warehouse.read(table)
        return df.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(status_by_table[table.name]).alias("status"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_values"),
            F.lit(dict(df.dtypes)[column]).alias("column_type"),
        )

    return union_all([profile_table(SALES, "price"), profile_table(CUSTOMERS, "dob")])


def restandardize_stored_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Return the stored addresses that the current dictionary changes, with old and new regions."""
    reader = Tables(spark, source)
    warehouse = create_scratch_copy(reader, ADDRESSES)
    return cleaning.restandardize_addresses(
        warehouse, reader.dictionary(abbreviations=True)
    )


def merge_customer_updates(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer table after merging duplicate ids in place."""
    warehouse = create_scratch_copy(Tables(spark, source), CUSTOMERS)
    target_table = merges.MERGED_CUSTOMERS.named(CUSTOMERS.name)
    merges.merge_customers(warehouse, target_table)
    return warehouse.read(target_table)


def ingest_file_log(spark: SparkSession, source: str) -> DataFrame:
    """Return the ingest log for the pending daily files, showing which load, which fail and why."""
    reader = Tables(spark, source)
    warehouse = Warehouse.scratch(spark)
    file_dates = sorted(
        row.file_date for row in reader.drops.select("file_date").distinct().collect()
    )
    flagged_df = flag_invalid_rows(prepare_addresses(reader.drops, reader.dictionary()))
    results = judge_files(flagged_df, "file_date", file_dates, reader.addresses)
    results_by_name = {
        daily_file_name(file_date): result for file_date, result in results.items()
    }
    ingest.upsert_ingest_log(warehouse, results_by_name, reader.addresses.count())
    return warehouse.read(ingest.INGEST_LOG).drop("delivery")
