"""The warehouse: a catalog database of external Parquet tables.

Every change follows the write-audit-publish pattern. Rows are staged in a new folder that no table
references, optionally validated, and published by updating the catalog. Data files are never
overwritten, so a job can fail or be killed at any point without data loss, and a table can be
replaced by a transformation of itself. Each table is assumed to have one writer at a time.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.errors import RejectedDataError
from forecourt.operators.constraints import (
    violates_any,
    build_column_rules,
    validate_rows,
)
from forecourt.operators.keyed import upsert_rows
from forecourt.schemas import LOAD_ID, Table
from forecourt.session import new_scratch_path
from forecourt.sources import files

# Load ID for rows written by a full table replacement rather than an incremental load.
BASE_LOAD = "base"
_EXCLUDED_PARTITION = "set_aside"


@dataclasses.dataclass(frozen=True)
class StagedWrite:
    """Rows written to a staging folder but not yet published to their table."""

    spark: SparkSession
    table: Table
    folder: str
    schema: StructType
    # Metrics observed during the write: the "rows" total and any conditional counts.
    counts: Mapping[str, int]

    @cached_property
    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            files.literal_path(self.folder)
        )

    @cached_property
    def partitions(self) -> dict[str, str]:
        """Mapping of partition value to folder, for each non-empty partition."""
        names = (
            files.list_folders(self.spark, self.folder) if self.table.partition else []
        )
        return {
            _parse_partition_value(name): f"{self.folder}/{name}"
            for name in names
            if "=" in name
        }

    @property
    def column_types(self) -> list[tuple[str, str]]:
        return [(field.name, field.dataType.simpleString()) for field in self.schema]

    def without(self, column: str) -> StagedWrite:
        """Return a copy whose schema omits ``column``. The staged files are unchanged."""
        pruned_schema = StructType(
            [field for field in self.schema if field.name != column]
        )
        return dataclasses.replace(self, schema=pruned_schema)


class Warehouse:
    """A database in the session's catalog, created at ``location`` if it does not exist."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        location_clause = (
            f" LOCATION {_sql_string_literal(location)}" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location_clause}")
        metadata = dict(spark.sql(f"DESCRIBE DATABASE `{database}`").collect())
        self.location = metadata["Location"].rstrip("/")
        self._own_folders: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space, for trial runs."""
        return cls(
            spark, f"forecourt_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def qualified(self, table: Table) -> str:
        """Return the table's quoted, database-qualified name."""
        return f"`{self.database}`.`{table.name}`"

    def folder(self, table: Table) -> str:
        """Return the root folder of all table versions. It cannot clash with a managed table's."""
        return f"{self.location}/{table.name}.files"

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, completing an interrupted swap if necessary."""
        name = self.qualified(table)
        replacement_name = self._successor(table)
        if self.spark.catalog.tableExists(name):
            return True
        if self.spark.catalog.tableExists(replacement_name):
            self.spark.sql(f"ALTER TABLE {replacement_name} RENAME TO {name}")
            return True
        return False

    def create(self, *tables: Table) -> None:
        """Create any missing tables, empty and with their declared schemas."""
        for table in tables:
            if not self.exists(table):
                self._define(
                    self.qualified(table),
                    table,
                    table.ddl,
                    self._empty_folder(table),
                    {},
                )

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns with their stored types."""
        return self.read_stored(table).select(*table.columns)

    def read_stored(self, table: Table) -> DataFrame:
        """Read all stored columns, including ``load_id``."""
        self.exists(table)
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def partitions(self, table: Table) -> set[str]:
        """Return the table's partition values. For an append table these are its load IDs."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(table)}"
        ).collect()
        return {_parse_partition_value(row.partition) for row in partition_rows}

    def properties(self, table: Table) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        )

    def append(self, table: Table, rows: DataFrame, load_id: str) -> int:
        """Append the rows as one atomic load, rejecting it on any key or column rule violation.

        Returns the number of rows added, which is 0 if the table already has this load.
        """
        self.create(table)
        if load_id in self.partitions(table):
            return 0
        staged = self.stage(
            table, _conform_to_schema(rows, table).withColumn(LOAD_ID, F.lit(load_id))
        )
        validate_rows(staged.rows, table, self.read(table))
        self.publish(staged, load_id)
        return staged.counts["rows"]

    def replace(
        self, table: Table, rows: DataFrame, properties: Mapping[str, str] | None = None
    ) -> int:
        """Replace the table with ``rows``, without validation or casting. Returns the row count."""
        staged = self.stage(table, rows)
        self.swap(staged, properties)
        return staged.counts["rows"]

    def replace_partitions(self, table: Table, rows: DataFrame) -> list[str]:
        """Replace the partitions present in ``rows``, one at a time, and return their values."""
        self.create(table)
        staged = self.stage(table, _conform_to_schema(rows, table))
        existing_partitions = self.partitions(table)
        self.publish(staged, *sorted(staged.partitions.keys() - existing_partitions))
        for value in sorted(staged.partitions.keys() & existing_partitions):
            self._repoint(table, value, staged.partitions[value])
        return sorted(staged.partitions)

    def upsert(self, table: Table, rows: DataFrame) -> int:
        """Insert or update rows by key, deleting nothing. Returns the table's new row count."""
        self.create(table)
        merged_df = upsert_rows(self.read(table), rows, table)
        staged = self.stage(
            table, merged_df, invalid=violates_any(build_column_rules(table))
        )
        if invalid_count := staged.counts["invalid"]:
            raise RejectedDataError(
                f"{table.name}: {invalid_count} rows break a column rule"
            )
        self.swap(staged)
        return staged.counts["rows"]

    def stage(self, table: Table, rows: DataFrame, **conditions: Column) -> StagedWrite:
        """Write rows to a new staging folder, counting each condition's matches in the same pass."""
        if table.partition == LOAD_ID and LOAD_ID not in rows.columns:
            rows = rows.withColumn(LOAD_ID, F.lit(BASE_LOAD))
        folder = self._new_folder(table)
        observation = Observation()
        count_exprs = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        observed_df = rows.observe(
            observation, F.count("*").alias("rows"), *count_exprs
        )
        observed_df.write.parquet(folder, partitionBy=table.partition)
        return StagedWrite(self.spark, table, folder, rows.schema, observation.get)

    def stage_split(
        self, table: Table, rows: DataFrame, keep: Column, others: Sequence[str]
    ) -> tuple[StagedWrite, DataFrame]:
        """Stage the rows matching ``keep``, and return the ``others`` columns of excluded rows.

        Both come from one pass: excluded rows are written to a partition that is never published.
        """
        split_df = rows.select(
            *table.columns,
            F.when(~keep, F.struct(*others)).alias(_EXCLUDED_PARTITION),
            F.when(keep, F.col(LOAD_ID)).otherwise(_EXCLUDED_PARTITION).alias(LOAD_ID),
        )
        staged = self.stage(table, split_df, kept=F.isnull(_EXCLUDED_PARTITION))
        excluded_df = staged.rows.filter(F.col(LOAD_ID) == _EXCLUDED_PARTITION).select(
            f"{_EXCLUDED_PARTITION}.*"
        )
        return (
            dataclasses.replace(staged, counts={"rows": staged.counts["kept"]}),
            excluded_df,
        )

    def publish(self, staged: StagedWrite, *load_ids: str) -> None:
        """Register staged loads as partitions of their table, skipping any that already exist.

        Empty loads are registered too, to record that they have been processed.
        """
        name = self.qualified(staged.table)
        if mismatched_types := dict(
            set(self.spark.table(name).dtypes) - set(staged.column_types)
        ):
            raise RejectedDataError(
                f"{name} stores {mismatched_types}, unlike the new rows. Clean it first"
            )
        # Avoid ADD IF NOT EXISTS: the in-memory catalog would relocate the existing partition.
        existing_load_ids = self.partitions(staged.table)
        new_load_ids = [
            load_id for load_id in load_ids if load_id not in existing_load_ids
        ]
        self._add_partitions(name, staged, new_load_ids)

    def withdraw(self, table: Table, load_id: str) -> None:
        """Drop a load's partition from the table without deleting its files."""
        partition_clause = _partition_clause(table, load_id)
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {partition_clause}"
        )

    def empty_load(self, table: Table, load_id: str) -> None:
        """Remove a load's rows, leaving an empty partition to record that it was processed."""
        self._repoint(table, load_id, self._empty_folder(table))

    def swap(
        self, staged: StagedWrite, properties: Mapping[str, str] | None = None
    ) -> None:
        """Replace the table's data and schema with those of the staged write.

        ``properties`` are set in the same step, so they always describe the stored rows.
        An append table retains all its load IDs.
        """
        table = staged.table
        name = self.qualified(staged.table)
        staged_types = staged.column_types
        existing_types = self.spark.table(name).dtypes if self.exists(table) else []
        if existing_types == staged_types and not table.partition and not properties:
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_sql_string_literal(staged.folder)}"
            )
            return
        partition_values = set(staged.partitions)
        if table.partition == LOAD_ID and LOAD_ID in dict(existing_types):
            partition_values |= self.partitions(table)
        # No single statement changes types or all partitions. The replacement table is fully built
        # before the old one is dropped, and exists() completes the rename after a crash.
        replacement_name = self._successor(table)
        ddl = ", ".join(f"`{column}` {type_}" for column, type_ in staged_types)
        self.spark.sql(f"DROP TABLE IF EXISTS {replacement_name}")
        self._define(replacement_name, table, ddl, staged.folder, properties or {})
        self._add_partitions(replacement_name, staged, sorted(partition_values))
        if existing_types and self._detail(table, "Type") == "MANAGED":
            # This managed table was created elsewhere, and dropping it would delete its files.
            backup_name = self.qualified(
                table.named(f"{table.name}__{uuid.uuid4().hex}")
            )
            self.spark.sql(f"ALTER TABLE {name} RENAME TO {backup_name}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.exists(table)

    def unused_folders(self, table: Table) -> list[str]:
        """List the folders of replaced versions and rejected loads, for retention cleanup.

        Call only while no job is writing to the table, since staged data also appears unused.
        """
        if not self.exists(table):
            return []
        partition_values = self.partitions(table) if table.partition else ()
        referenced = {
            self._detail(table, "Location", _partition_clause(table, value))
            for value in partition_values
        }
        table_location = self._detail(table, "Location")
        root = self.folder(table)
        unused = []
        for folder in (
            f"{root}/{name}" for name in files.list_folders(self.spark, root)
        ):
            partition_folders = {
                f"{folder}/{n}"
                for n in files.list_folders(self.spark, folder)
                if "=" in n
            }
            is_referenced = (
                folder == table_location
                or folder in referenced
                or partition_folders & referenced
            )
            unused += (
                sorted(partition_folders - referenced) if is_referenced else [folder]
            )
        return unused

    def discard_own_versions(self, table: Table) -> list[str]:
        """Delete the unused folders written by this instance, and return any remaining ones."""
        unused = self.unused_folders(table)
        for folder in self._own_folders.intersection(unused):
            fs, path = files.resolve_path(self.spark, folder)
            fs.delete(path, True)
        return self.unused_folders(table)

    def _repoint(self, table: Table, value: str, folder: str) -> None:
        name = self.qualified(table)
        partition_clause = _partition_clause(table, value)
        self.spark.sql(
            f"ALTER TABLE {name} {partition_clause} SET LOCATION {_sql_string_literal(folder)}"
        )

    def _detail(self, table: Table, name: str, partition_clause: str = "") -> str:
        details = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(table)} {partition_clause}"
        ).collect()
        return next(row.data_type for row in details if row.col_name == name).rstrip(
            "/"
        )

    def _successor(self, table: Table) -> str:
        return f"`{self.database}`.`{table.name}__next`"

    def _new_folder(self, table: Table) -> str:
        folder = f"{self.folder(table)}/{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def _empty_folder(self, table: Table) -> str:
        folder = self._new_folder(table)
        files.make_folder(self.spark, folder)
        return folder

    def _define(
        self,
        name: str,
        table: Table,
        ddl: str,
        folder: str,
        properties: Mapping[str, str],
    ) -> None:
        partitioned_by = (
            f"PARTITIONED BY (`{table.partition}`)" if table.partition else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet {partitioned_by} "
            f"LOCATION {_sql_string_literal(folder)} {_tblproperties_clause(properties) if properties else ''}"
        )

    def _add_partitions(
        self, name: str, staged: StagedWrite, values: Sequence[str]
    ) -> None:
        table = staged.table
        folders = {
            v: staged.partitions.get(v) or self._empty_folder(table) for v in values
        }
        clauses = [
            f"{_partition_clause(table, v)} LOCATION {_sql_string_literal(path)}"
            for v, path in folders.items()
        ]
        if clauses:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")


def _conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in declared order and cast them. Other columns are dropped."""
    return rows.select(*[F.col(field.name).cast(field.type) for field in table.fields])


def _sql_string_literal(value: str) -> str:
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _partition_clause(table: Table, value: str) -> str:
    return f"PARTITION (`{table.partition}` = {_sql_string_literal(value)})"


def _parse_partition_value(folder_name: str) -> str:
    return unquote(folder_name.partition("=")[2])


def _tblproperties_clause(properties: Mapping[str, str]) -> str:
    pairs = ", ".join(
        f"{_sql_string_literal(name)} = {_sql_string_literal(value)}"
        for name, value in properties.items()
    )
    return f"TBLPROPERTIES ({pairs})"
