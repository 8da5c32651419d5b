"""Ingest daily address files: read, clean, standardise, validate, append and archive.

Each file is written as one partition of the address table, keyed by the file's ``load_id``. The
partitions therefore record which files are loaded, so if a run stops between appending a file and
archiving it, the next run completes the archiving.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forecourt.errors import MissingFileError, RejectedDataError
from forecourt.operators.conversion import PARSE_ERROR_COLUMN
from forecourt.plans.addresses import first_rows_per_file, prepare_addresses
from forecourt.plans.admission import (
    FileValidationResult,
    judge_files,
    flag_invalid_rows,
)
from forecourt.schemas import LOAD_ID, Field, Table
from forecourt.session import create_small_df
from forecourt.sources.csv_files import list_csv_files, read_typed
from forecourt.sources.dictionary import load_dictionary
from forecourt.sources.files import FileInfo, list_files
from forecourt.sources.landing import AddressFeed, daily_file_name, day_of_load
from forecourt.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)

INGEST_LOG = Table(
    "address_ingest_log",
    (
        Field("delivery", "string"),
        Field("file_date", "date", required=False),
        Field("rows_read", "bigint"),
        Field("invalid_rows", "bigint"),
        Field("repeated_ids", "bigint"),
        Field("stored_ids", "bigint"),
        Field("status", "string"),
        Field("rows_loaded", "bigint"),
        Field("table_rows", "bigint"),
    ),
    key=("delivery",),
    exact_key=True,
)


def ingest_day(
    warehouse: Warehouse, feed: AddressFeed, file_date: date, strict: bool = True
) -> FileValidationResult | None:
    """Load the file for ``file_date``, or raise if it is missing or rejected.

    Returns None if an earlier run already loaded it. If the file is missing and ``strict`` is
    False, falls back to the first CSV file in the landing folder.
    """
    warehouse.create(feed.table)
    already_loaded = file_date in map(day_of_load, warehouse.partitions(feed.table))
    file = feed.file_for(warehouse.spark, file_date, strict or already_loaded)
    if file is None and not already_loaded:
        raise MissingFileError(
            f"{daily_file_name(file_date)} is not in {feed.landing_folder}"
        )
    result = ingest_files(warehouse, feed, [file]).get(file.name) if file else None
    if result and not result.accepted:
        raise RejectedDataError(f"{file.name} was rejected: {result}")
    return result


def ingest_waiting(
    warehouse: Warehouse, feed: AddressFeed
) -> dict[str, FileValidationResult]:
    """Load every daily file in the landing folder, in date order."""
    return ingest_files(warehouse, feed, feed.waiting_files(warehouse.spark))


def ingest_files(
    warehouse: Warehouse, feed: AddressFeed, files: Sequence[FileInfo]
) -> dict[str, FileValidationResult]:
    """Load each file atomically and return the new files' validation results, keyed by file name.

    Accepted files are archived. A rejected file stays in the landing folder and does not block
    later files. All files are parsed and cleaned in one Spark job.
    """
    new_files = filter_unloaded_files(warehouse, feed.table, files)
    results = _append_accepted(warehouse, feed, new_files) if new_files else {}
    archive_loaded(warehouse, feed)
    return results


def _append_accepted(
    warehouse: Warehouse, feed: AddressFeed, files: Sequence[FileInfo]
) -> dict[str, FileValidationResult]:
    staged, results = stage_and_validate(warehouse, feed, files)
    if log.isEnabledFor(logging.DEBUG):
        log.debug(
            "First cleaned rows: %s",
            first_rows_per_file(staged.rows, LOAD_ID).collect(),
        )

    # Write the log first so every loaded file has an entry. A retry overwrites any other entries.
    upsert_ingest_log(warehouse, results, warehouse.read(feed.table).count())
    for file in files:
        result = results[file.load_id]
        level = logging.INFO if result.accepted else logging.WARNING
        log.log(level, "%s %s: %s", file.name, result.status, result)
    warehouse.publish(
        staged, *[load_id for load_id, result in results.items() if result.accepted]
    )
    return {file.name: results[file.load_id] for file in files}


def stage_and_validate(
    warehouse: Warehouse, feed: AddressFeed, files: Sequence[FileInfo]
) -> tuple[StagedWrite, dict[str, FileValidationResult]]:
    """Stage the files' cleaned rows and return them with validation results keyed by load id."""
    columns = *feed.table.columns, "invalid", PARSE_ERROR_COLUMN, LOAD_ID
    df = read_prepared(warehouse, feed, files).select(*columns)
    observation = Observation()
    df = df.observe(
        observation, F.min("id").alias("least"), F.max("id").alias("greatest")
    )
    staged = warehouse.stage(feed.table, df)
    load_ids = [file.load_id for file in files]
    id_range = observation.get["least"], observation.get["greatest"]
    return staged, judge_files(
        staged.rows, LOAD_ID, load_ids, warehouse.read(feed.table), id_range
    )


def read_prepared(
    warehouse: Warehouse, feed: AddressFeed, files: Sequence[FileInfo]
) -> DataFrame:
    """Read the given feed files as typed rows and apply :func:`prepare_rows`."""
    return prepare_rows(
        read_typed(warehouse.spark, files, feed.table, feed.fractions), feed
    )


def prepare_rows(typed_df: DataFrame, feed: AddressFeed) -> DataFrame:
    """Clean and standardise a feed's rows, and add the ``invalid`` flag."""
    dictionary = load_dictionary(typed_df.sparkSession, feed.dictionary_path)
    return flag_invalid_rows(
        prepare_addresses(typed_df, dictionary, feed.abbreviations), feed.table
    )


def archive_loaded(warehouse: Warehouse, feed: AddressFeed) -> None:
    """Archive the files in the landing folder that have been loaded into the table.

    The folder is listed again, so a file that was overwritten after being read is not archived.
    """
    existing_load_ids = warehouse.partitions(feed.table)
    for file in list_csv_files(warehouse.spark, feed.landing_folder):
        if file.load_id in existing_load_ids:
            feed.archive(warehouse.spark, file)


def filter_unloaded_files(
    warehouse: Warehouse, table: Table, files: Sequence[FileInfo]
) -> list[FileInfo]:
    """Return the files not yet loaded into the table, creating the table if it does not exist."""
    warehouse.create(table)
    existing_load_ids = warehouse.partitions(table)
    return [file for file in files if file.load_id not in existing_load_ids]


def read_archived_rows(warehouse: Warehouse, feed: AddressFeed) -> DataFrame:
    """Return the rows loaded from archived files, with the file name in ``archived_as``."""
    archived_files = list_files(warehouse.spark, feed.archive_folder)
    # On a name collision, a file is archived under its load id.
    records = [
        (load_id, file.name)
        for file in archived_files
        for load_id in (file.load_id, file.name)
    ]
    file_names_df = create_small_df(
        warehouse.spark, records, f"{LOAD_ID} string, archived_as string"
    )
    archived_df = warehouse.read_stored(feed.table).join(file_names_df, LOAD_ID)
    return archived_df.select(*feed.table.columns, "archived_as")


def upsert_ingest_log(
    warehouse: Warehouse,
    verdicts: Mapping[str, FileValidationResult],
    table_row_count: int,
) -> None:
    """Upsert one log entry per delivery. ``table_row_count`` is the count before the first one."""
    log_entries = []
    for load_id, result in verdicts.items():
        table_row_count += result.rows_loaded
        violation_counts = (result.invalid_rows, result.repeated_ids, result.stored_ids)
        outcome = (result.status, result.rows_loaded, table_row_count)
        log_entries.append(
            (
                load_id,
                day_of_load(load_id),
                result.rows_read,
                *violation_counts,
                *outcome,
            )
        )
    warehouse.upsert(
        INGEST_LOG, create_small_df(warehouse.spark, log_entries, INGEST_LOG.ddl)
    )
