"""Customer birth date parsing, deduplication, and the directory that visits are joined to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from forecourt.functions.parsing import parse_birth_date
from forecourt.operators.keyed import max_row_per_key
from forecourt.plans.addresses import get_current_addresses


def with_birth_dates(customers: DataFrame) -> DataFrame:
    """Parse ``dob`` as a date unless it already is one. Unparseable values become null."""
    if isinstance(customers.schema["dob"].dataType, DateType):
        return customers
    return customers.withColumn("dob", parse_birth_date(F.col("dob").cast("string")))


def latest_non_null(col_name: str) -> Column:
    """Return an aggregate for a column's latest non-null value, taking the greatest on ties."""
    return F.max(F.when(F.col(col_name).isNotNull(), F.struct("created_at", col_name)))[
        col_name
    ]


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Return one row per id with the latest non-null name and birth date, chosen independently."""
    return (
        with_birth_dates(customers.dropna(subset="id"))
        .groupBy("id")
        .agg(
            latest_non_null("name").alias("name"),
            latest_non_null("dob").alias("dob"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            F.count("*").alias("source_rows"),
        )
    )


def filter_named_customers(customers: DataFrame) -> DataFrame:
    """Keep rows with both an id and a name. Only these count as known customers in the marts."""
    return customers.dropna(subset=["id", "name"]).withColumnsRenamed(
        {"id": "customer_id", "name": "customer_name"}
    )


def get_customer_names(customers: DataFrame) -> DataFrame:
    """Return the ``customer_id`` and latest ``customer_name`` of every known customer."""
    columns = ["created_at", "customer_name"]
    return max_row_per_key(
        filter_named_customers(customers), ["customer_id"], columns
    ).drop("created_at")


def build_customer_directory(
    customers: DataFrame, addresses: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per known customer with their name and the given current address columns."""
    current_addresses = get_current_addresses(addresses, *columns)
    return get_customer_names(customers).join(current_addresses, "customer_id", "left")
