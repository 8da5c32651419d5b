"""Initial load for a branch: ingest customer, sale and visit exports into the three raw tables.

The part of a file name before the first dot is the target table, so an export can span many files.
The folder is written as one partition per table. The catalog has no multi-table transactions, so
a load is committed only once it is recorded in ``first_load_log``. Uncommitted partitions are
rolled back when a load fails, and again before the next load in case the process was killed.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.errors import MissingFileError, RejectedDataError
from forecourt.operators.constraints import (
    ColumnRule,
    build_column_rules,
    describe_key_violations,
)
from forecourt.operators.conversion import PARSE_ERROR_COLUMN, UNCLOSED_QUOTE_ERROR
from forecourt.operators.frames import union_with_label, union_all
from forecourt.operators.skew import repeat_rows
from forecourt.plans.admission import classify_export
from forecourt.schemas import EXPORTS, LOAD_ID, Field, Table
from forecourt.session import map_concurrently, create_small_df
from forecourt.sources.csv_files import (
    list_datasets,
    read_header,
    read_text,
    read_typed,
)
from forecourt.sources.files import FileInfo, exists
from forecourt.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)

Datasets = Mapping[str, Sequence[FileInfo]]

LOAD_PREFIX = "first-load-"
EXPORT_TABLES = {table.name: table for table in EXPORTS}
FIRST_LOAD_LOG = Table(
    "first_load_log",
    (
        Field("folder", "string"),
        Field("table_name", "string"),
        Field("rows_written", "bigint"),
    ),
    partition=LOAD_ID,
)


@dataclass(frozen=True)
class LoadReport:
    """Rows read and inserted per table. ``status`` is loaded, rejected or already_loaded."""

    status: str
    rows_read: Mapping[str, int] = field(default_factory=dict)
    rows_loaded: Mapping[str, int] = field(default_factory=dict)
    problems: Sequence[str] = ()


def export_quarantine(table: Table) -> Table:
    """Return the quarantine table that stores an export's rejected rows as raw strings."""
    raw_fields = [Field(name, "string", required=False) for name in table.columns]
    return Table(
        f"{table.name}_quarantine",
        (*raw_fields, Field("outcome", "string")),
        partition=LOAD_ID,
    )


def load_folder(warehouse: Warehouse, folder: str) -> LoadReport:
    """Load all exports in a folder, or none of them if any fails validation."""
    spark = warehouse.spark
    datasets = _discover_datasets(spark, folder)
    load_id = _begin_load(warehouse, datasets)
    if load_id is None:
        return LoadReport("already_loaded")
    errors = _find_schema_errors(warehouse, datasets)
    tables = [] if errors else [EXPORT_TABLES[name] for name in datasets]
    results = map_concurrently(
        spark,
        lambda t: _stage_and_validate_export(warehouse, t, datasets[t.name], load_id),
        tables,
    )
    staged_writes = [staged for staged, _ in results.values()]
    rows_read = {staged.table.name: staged.counts["rows"] for staged in staged_writes}
    errors += [error for _, table_errors in results.values() for error in table_errors]
    if errors:
        log.warning("Nothing was loaded from %s: %s", folder, "; ".join(errors))
        unread_datasets = datasets.keys() - rows_read.keys()
        rows_read |= map_concurrently(
            spark, lambda n: read_text(spark, datasets[n], []).count(), unread_datasets
        )
        return LoadReport("rejected", rows_read, dict.fromkeys(rows_read, 0), errors)
    _commit_load(warehouse, folder, load_id, staged_writes)
    return LoadReport("loaded", rows_read, rows_read)


def load_folder_with_quarantine(warehouse: Warehouse, folder: str) -> LoadReport:
    """Load the valid rows of a folder's exports and quarantine the rest with their outcome.

    Unknown tables, unknown columns and unclosed quotes are file-level errors, so they still cause
    the whole folder to be rejected.
    """
    spark = warehouse.spark
    datasets = _discover_datasets(spark, folder)
    if errors := _find_schema_errors(warehouse, datasets):
        raise RejectedDataError("; ".join(errors))
    load_id = _begin_load(warehouse, datasets)
    if load_id is None:
        return LoadReport("already_loaded")
    warehouse.create(*map(export_quarantine, EXPORTS))
    splits = map_concurrently(
        spark,
        lambda name: _stage_with_quarantine(
            warehouse, EXPORT_TABLES[name], datasets[name], load_id
        ),
        datasets,
    )
    _commit_load(
        warehouse,
        folder,
        load_id,
        [staged for pair in splits.values() for staged in pair],
    )
    return LoadReport(
        "loaded",
        {
            name: sum(staged.counts["rows"] for staged in pair)
            for name, pair in splits.items()
        },
        {
            name: staged_valid.counts["rows"]
            for name, (staged_valid, _) in splits.items()
        },
    )


def load_branches(
    spark: SparkSession, root: str, warehouses: Mapping[str, Warehouse]
) -> DataFrame:
    """Concurrently load each named folder under ``root`` into its own warehouse.

    Returns one row per folder and dataset, with the rows read and the table's totals after loading.
    """
    reports = map_concurrently(
        spark, lambda f: load_folder(warehouses[f], f"{root}/{f}"), warehouses
    )
    records = [
        (name, *table_count)
        for name, report in reports.items()
        for table_count in report.rows_read.items()
    ]
    read_counts_df = create_small_df(
        spark, records, "folder string, table_name string, rows_read bigint"
    )
    measures = ["rows_loaded", "price_total", "dob_count"]
    if not warehouses:
        return read_counts_df.withColumns(
            dict.fromkeys(measures, F.lit(0).cast("bigint"))
        )
    totals = map_concurrently(
        spark, lambda name: control_totals(warehouses[name]), warehouses
    )
    loaded_totals_df = union_with_label("folder", totals).filter(
        F.col("outcome") == "loaded"
    )
    return (
        read_counts_df.join(loaded_totals_df, ["folder", "table_name"], "left")
        .withColumnRenamed("row_count", "rows_loaded")
        .select(*read_counts_df.columns, *measures)
        .fillna(0)
    )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts per table and outcome, for a branch to reconcile against its exports.

    Totals for loaded rows also include the sum of prices and the count of non-null birth dates.
    """
    warehouse.create(*EXPORTS)
    defaults = {
        "outcome": F.lit("loaded"),
        "price": F.lit(0),
        "dob": F.lit(None).cast("date"),
    }

    def select_measures(table: Table, df: DataFrame) -> DataFrame:
        filled_df = df.withColumns(
            {name: defaults[name] for name in defaults.keys() - df.columns}
        )
        return filled_df.select(F.lit(table.name).alias("table_name"), *defaults)

    dfs = [select_measures(table, warehouse.read(table)) for table in EXPORTS]
    dfs += [
        select_measures(
            table, warehouse.read(export_quarantine(table)).select("outcome")
        )
        for table in EXPORTS
        if warehouse.exists(export_quarantine(table))
    ]
    return (
        union_all(dfs)
        .groupBy("table_name", "outcome")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("price").alias("price_total"),
            F.count("dob").alias("dob_count"),
        )
    )


def _discover_datasets(spark: SparkSession, folder: str) -> Datasets:
    if not exists(spark, folder):
        raise MissingFileError(f"The export folder {folder} does not exist")
    return list_datasets(spark, folder)


def _find_schema_errors(warehouse: Warehouse, datasets: Datasets) -> list[str]:
    errors = [
        f"{name}: unknown table" for name in datasets if name not in EXPORT_TABLES
    ]
    for table in EXPORTS:
        for file in datasets.get(table.name, ()):
            if unknown_columns := set(read_header(warehouse.spark, file).names) - set(
                table.columns
            ):
                errors.append(f"{file.name}: unknown columns {sorted(unknown_columns)}")
    return errors


def _stage_and_validate_export(
    warehouse: Warehouse, table: Table, files: Sequence[FileInfo], load_id: str
) -> tuple[StagedWrite, list[str]]:
    """Stage an export and list its errors. Column rule violations are counted during parsing."""
    typed_df = read_typed(warehouse.spark, files, table)
    df = typed_df.select(
        *table.columns, PARSE_ERROR_COLUMN, F.lit(load_id).alias(LOAD_ID)
    )
    rules = [
        ColumnRule("record", "readable", F.isnotnull(PARSE_ERROR_COLUMN)),
        *build_column_rules(table),
    ]
    violation_exprs = {f"{rule.column} {rule.name}": rule.broken for rule in rules}
    staged = warehouse.stage(table, df, **violation_exprs)
    violation_counts = {
        rule: staged.counts[rule] for rule in violation_exprs if staged.counts[rule]
    }
    errors = [
        f"{table.name}: {count} rows break {rule}"
        for rule, count in violation_counts.items()
    ]
    return staged, errors + describe_key_violations(
        staged.rows, table, warehouse.read(table)
    )


def _stage_with_quarantine(
    warehouse: Warehouse, table: Table, files: Sequence[FileInfo], load_id: str
) -> tuple[StagedWrite, StagedWrite]:
    """Stage an export's valid rows for the target table and the rest for its quarantine table."""
    raw_df = read_text(warehouse.spark, files, table.columns)
    classified_df = classify_export(raw_df, table, warehouse.read(table))
    staged_valid, rejected_df = warehouse.stage_split(
        table,
        classified_df.withColumn(LOAD_ID, F.lit(load_id)),
        keep=F.col("outcome") == "loaded",
        others=["raw", "outcome", "copies", LOAD_ID],
    )
    quarantine_df = repeat_rows(rejected_df, "copies").select(
        "raw.*", "outcome", LOAD_ID
    )
    has_unclosed_quote = F.col("outcome") == UNCLOSED_QUOTE_ERROR
    staged_quarantine = warehouse.stage(
        export_quarantine(table), quarantine_df, unclosed=has_unclosed_quote
    )
    if staged_quarantine.counts["unclosed"]:
        raise RejectedDataError(f"{table.name}: a file has a quote that never closes")
    return staged_valid, staged_quarantine


def _begin_load(warehouse: Warehouse, datasets: Datasets) -> str | None:
    """Prepare the tables and return the load id for these files, or None if already loaded."""
    warehouse.create(*EXPORTS, FIRST_LOAD_LOG)
    _roll_back_incomplete_loads(warehouse)
    file_keys = sorted(
        f"{f.path} {f.load_id}" for files in datasets.values() for f in files
    )
    load_id = (
        LOAD_PREFIX + hashlib.sha256("\n".join(file_keys).encode()).hexdigest()[:16]
    )
    return None if load_id in warehouse.partitions(FIRST_LOAD_LOG) else load_id


def _commit_load(
    warehouse: Warehouse,
    folder: str,
    load_id: str,
    staged_writes: Iterable[StagedWrite],
) -> None:
    staged_writes = list(staged_writes)
    log_entries = [
        (folder, staged.table.name, staged.counts["rows"], load_id)
        for staged in staged_writes
    ]
    log_df = create_small_df(warehouse.spark, log_entries, FIRST_LOAD_LOG.ddl)
    try:
        for staged in (*staged_writes, warehouse.stage(FIRST_LOAD_LOG, log_df)):
            warehouse.publish(staged, load_id)
    except Exception:
        _roll_back_incomplete_loads(warehouse)
        raise
    for _, table_name, rows_written, _ in log_entries:
        log.info("%s: %d rows inserted from %s", table_name, rows_written, folder)


def _roll_back_incomplete_loads(warehouse: Warehouse) -> None:
    committed_load_ids = warehouse.partitions(FIRST_LOAD_LOG)
    for table in filter(warehouse.exists, (*EXPORTS, *map(export_quarantine, EXPORTS))):
        for load_id in warehouse.partitions(table) - committed_load_ids:
            if load_id.startswith(LOAD_PREFIX):
                log.warning(
                    "Withdrawing the unfinished %s from %s", load_id, table.name
                )
                warehouse.withdraw(table, load_id)
