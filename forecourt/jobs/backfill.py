"""Load address files with row-level validation, quarantining bad rows and loading the rest."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.jobs.ingest import archive_loaded, filter_unloaded_files, read_prepared
from forecourt.operators.conversion import PARSE_ERROR_COLUMN, UNCLOSED_QUOTE_ERROR
from forecourt.plans.admission import classify_addresses
from forecourt.schemas import LOAD_ID, Field, Table
from forecourt.session import materialize, map_concurrently
from forecourt.sources.files import FileInfo
from forecourt.sources.landing import AddressFeed, file_date
from forecourt.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)


def address_quarantine_table(table: Table) -> Table:
    """Define the quarantine table for invalid and conflicting address rows, in cleaned form."""
    metadata_fields = (
        Field("file_date", "date"),
        Field("outcome", "string"),
        Field(PARSE_ERROR_COLUMN, "string"),
    )
    fields = [
        Field(f.name, f.type, required=False) for f in (*table.fields, *metadata_fields)
    ]
    return replace(table, name=f"{table.name}_quarantine", fields=tuple(fields), key=())


def backfill_pending_files(warehouse: Warehouse, feed: AddressFeed) -> DataFrame:
    """Load and archive all pending daily files in one batch. Returns rows with their ``outcome``."""
    classified_df = load_rows(warehouse, feed, feed.waiting_files(warehouse.spark))
    archive_loaded(warehouse, feed)
    return classified_df


def load_rows(
    warehouse: Warehouse, feed: AddressFeed, files: Sequence[FileInfo]
) -> DataFrame:
    """Append the first valid row for each new id, skip replays and quarantine all other rows.

    Writes to both tables are idempotent per file, so the same files can be retried after a failure.
    A file with an unclosed quote cannot be split into rows and is not loaded into either table.
    """
    table = feed.table
    quarantine = address_quarantine_table(feed.table)
    warehouse.create(quarantine)
    files = filter_unloaded_files(warehouse, table, files)
    prepared_df = read_prepared(warehouse, feed, files)
    # Materialize to avoid reparsing the CSV files in each downstream step.
    incoming_df = materialize(
        prepared_df.withColumn("file_date", file_date(F.col("file_name"))), "incoming"
    )
    malformed_ids = find_malformed_loads(incoming_df)
    load_ids = [file.load_id for file in files if file.load_id not in malformed_ids]
    classified_df = classify_addresses(
        incoming_df.filter(~F.col(LOAD_ID).isin(malformed_ids)), warehouse.read(table)
    )

    def stage_rows(target: Table) -> StagedWrite:
        target_outcomes = ("loaded",) if target == table else ("invalid", "conflict")
        target_df = classified_df.filter(F.col("outcome").isin(*target_outcomes))
        return warehouse.stage(target, target_df.select(*target.columns, LOAD_ID))

    # Publish the quarantine first: a file counts as loaded once it is in the address table.
    for target, staged in map_concurrently(
        warehouse.spark, stage_rows, (quarantine, table)
    ).items():
        warehouse.publish(staged, *load_ids)
        log.info(
            "%s: %d rows from %d files",
            target.name,
            staged.counts["rows"],
            len(load_ids),
        )
    return classified_df


def find_malformed_loads(df: DataFrame) -> list[str]:
    """Return the load ids of files that end inside a quoted field."""
    malformed_df = df.filter(F.col(PARSE_ERROR_COLUMN) == UNCLOSED_QUOTE_ERROR).select(
        LOAD_ID
    )
    load_ids = [load_id for (load_id,) in malformed_df.collect()]
    for load_id in load_ids:
        log.warning("%s was not loaded: one of its quotes never closes", load_id)
    return load_ids
