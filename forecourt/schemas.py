"""Warehouse table schemas: columns, keys and the constraints enforced on load.

Parquet does not enforce key, NOT NULL or length constraints, so they are declared here and
validated by :mod:`forecourt.operators.constraints` before rows become visible.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Partition column for tables loaded by appending, with one partition per load.
LOAD_ID = "load_id"


@dataclass(frozen=True)
class Field:
    """A column definition. ``notation`` names its source format, if not the type's default."""

    name: str
    type: str
    required: bool = True
    max_chars: int | None = None
    max_bytes: int | None = None
    notation: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. String keys are case- and accent-insensitive unless ``exact_key``."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition: str | None = None
    exact_key: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, including the partition column."""
        types = {field.name: field.type for field in self.fields}
        if self.partition:
            types.setdefault(self.partition, "string")
        return ", ".join(f"`{name}` {type_}" for name, type_ in types.items())

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def named(self, name: str) -> Table:
        """Return a copy of this table definition with a different name."""
        return replace(self, name=name)


CUSTOMERS = Table(
    "customers_raw",
    (
        Field("id", "bigint"),
        Field("name", "string", max_chars=255),
        Field("dob", "date", required=False, notation="birth_date"),
        Field("created_at", "timestamp_ntz"),
    ),
    key=("id",),
    partition=LOAD_ID,
)

SALES = Table(
    "sales_raw",
    (
        Field("vin", "string", max_chars=20),
        Field("customer_id", "bigint"),
        Field("model", "string", max_chars=100),
        Field("invoice_date", "date"),
        Field("price", "bigint", notation="price"),
        Field("created_at", "timestamp_ntz"),
    ),
    key=("vin",),
    partition=LOAD_ID,
)

VISITS = Table(
    "after_sales_raw",
    (
        Field("service_ticket", "string", max_chars=20),
        Field("vin", "string", max_chars=20),
        Field("customer_id", "bigint"),
        Field("model", "string", max_chars=100),
        Field("service_date", "date"),
        Field("service_type", "string", max_chars=10),
        Field("created_at", "timestamp_ntz"),
    ),
    key=("service_ticket",),
    partition=LOAD_ID,
)

ADDRESSES = Table(
    "customer_address",
    (
        Field("id", "bigint"),
        Field("customer_id", "bigint"),
        Field("address", "string", required=False, max_bytes=65_535),
        Field("city", "string", required=False, max_chars=255),
        Field("province", "string", required=False, max_chars=255),
        Field("created_at", "timestamp_ntz", required=False),
    ),
    key=("id",),
    partition=LOAD_ID,
)

SALES_MONTHLY = Table(
    "sales_monthly",
    (
        Field("periode", "string"),
        Field("class", "string"),
        Field("model", "string"),
        Field("total_sales", "bigint"),
        Field("last_updated", "timestamp_ntz"),
    ),
    key=("periode", "class", "model"),
)

SERVICE_YEARLY = Table(
    "customer_service_yearly",
    (
        Field("periode", "string"),
        Field("vin", "string"),
        Field("customer_name", "string"),
        Field("address", "string", required=False),
        Field("count_service", "int"),
        Field("priority", "string"),
        Field("last_updated", "timestamp_ntz"),
    ),
    # The more selective column comes first, which makes sorting by the key much cheaper.
    key=("vin", "periode"),
)

# The three tables that a branch delivers as CSV exports for its initial load.
EXPORTS = (CUSTOMERS, SALES, VISITS)
MARTS = (SALES_MONTHLY, SERVICE_YEARLY)
WAREHOUSE_TABLES = (*EXPORTS, ADDRESSES, *MARTS)
