"""Streaming ingestion of daily address files and address rows.

File streams are used only for file discovery. Each micro-batch is parsed by the batch reader, so
every file is read using its own header and large files are split across tasks. Tables track which
files they have loaded, so replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.jobs.backfill import load_rows, find_malformed_loads
from forecourt.jobs.ingest import (
    archive_loaded,
    filter_unloaded_files,
    read_prepared,
    stage_and_validate,
)
from forecourt.jobs.marts import refresh_marts
from forecourt.operators.conversion import PARSE_ERROR_COLUMN, UNCLOSED_QUOTE_ERROR
from forecourt.plans.addresses import TEXT_COLUMNS, clean_addresses
from forecourt.schemas import ADDRESSES, LOAD_ID, MARTS, Field, Table
from forecourt.session import create_small_df
from forecourt.sources.files import FileInfo, literal_path
from forecourt.sources.landing import (
    DAILY_GLOB,
    AddressFeed,
    parse_file_date,
    day_of_load,
    file_date,
)
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.changes import DeltaTable
from forecourt.streaming.sinks import for_each_batch

ADDRESS_STAGING = Table(
    "customer_address_staging",
    (
        *[Field(field.name, field.type, required=False) for field in ADDRESSES.fields],
        Field("file_date", "date", required=False),
        Field(PARSE_ERROR_COLUMN, "string", required=False),
    ),
    partition=LOAD_ID,
)

FILE_OUTCOMES = Table(
    "address_file_outcomes",
    (
        Field("delivery", "string"),
        Field("file_name", "string"),
        Field("outcome", "string"),
        Field("findings", "string"),
    ),
    key=("delivery",),
    exact_key=True,
)

CURRENT_ADDRESSES = Table(
    "customer_address_current",
    (
        Field("customer_id", "bigint"),
        Field("id", "bigint"),
        *[Field(name, "string", required=False) for name in TEXT_COLUMNS],
    ),
    key=("customer_id",),
    partition=LOAD_ID,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def stage_files(
    warehouse: Warehouse,
    feed: AddressFeed,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the cleaned, unvalidated rows of daily files to a staging table as the files land."""
    table = ADDRESS_STAGING

    def append_files(files: list[FileInfo]) -> None:
        df = read_prepared(warehouse, feed, files)
        df = df.withColumn("file_date", file_date(F.col("file_name")))
        has_unclosed_quote = F.col(PARSE_ERROR_COLUMN) == UNCLOSED_QUOTE_ERROR
        staged = warehouse.stage(
            table, df.select(*table.columns, LOAD_ID), unclosed=has_unclosed_quote
        )
        malformed_load_ids = (
            find_malformed_loads(staged.rows) if staged.counts["unclosed"] else []
        )
        warehouse.publish(
            staged,
            *[file.load_id for file in files if file.load_id not in malformed_load_ids],
        )

    return _start_file_stream(
        warehouse, feed, table, append_files, files_per_batch, interval
    )


def load_files(
    warehouse: Warehouse,
    feed: AddressFeed,
    refresh: bool = False,
    files_per_batch: int | None = None,
    interval: str | None = None,
    whole_files: bool = False,
) -> StreamingQuery:
    """Load daily files into the address table exactly once, and archive them.

    Invalid rows are quarantined. With ``whole_files``, one invalid row rejects its entire file
    instead, and ``address_file_outcomes`` records the reason. With ``refresh``, both marts are
    refreshed after each batch, as of the start of the day after the latest file date.
    """
    warehouse.create(*(MARTS if refresh else ()))

    def load_batch(files: list[FileInfo]) -> None:
        if files:
            (_load_whole_files if whole_files else load_rows)(warehouse, feed, files)
        archive_loaded(warehouse, feed)
        file_dates = list(
            filter(None, map(day_of_load, warehouse.partitions(feed.table)))
        )
        if refresh and file_dates:
            as_of = datetime.combine(max(file_dates) + timedelta(days=1), time.min)
            refresh_marts(warehouse, as_of, feed.table)

    return _start_file_stream(
        warehouse, feed, feed.table, load_batch, files_per_batch, interval
    )


def load_available(
    warehouse: Warehouse,
    feed: AddressFeed,
    refresh: bool = False,
    files_per_batch: int | None = None,
    whole_files: bool = False,
) -> None:
    """Run :func:`load_files` until all available files have been processed."""
    load_files(
        warehouse, feed, refresh, files_per_batch, None, whole_files
    ).awaitTermination()


def read_file_outcomes(warehouse: Warehouse, feed: AddressFeed) -> DataFrame:
    """Return file-level validation outcomes, once per loaded row and once per rejected file."""
    warehouse.create(feed.table, FILE_OUTCOMES)
    outcomes_df = warehouse.read(FILE_OUTCOMES).withColumnRenamed("delivery", LOAD_ID)
    loaded_df = warehouse.read_stored(feed.table).join(outcomes_df, LOAD_ID)
    combined_df = loaded_df.unionByName(
        outcomes_df.filter("outcome != 'loaded'"), allowMissingColumns=True
    )
    return combined_df.select("file_name", "outcome", *feed.table.columns)


def track_current_addresses(
    warehouse: Warehouse,
    stored: DataFrame,
    incoming: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the row with the highest id per customer, seeded from the ``stored`` addresses.

    Taking a maximum is order-independent and idempotent, so each batch writes its own latest rows
    without reading the table. Use :func:`read_current_addresses` to read the result.
    """
    table = CURRENT_ADDRESSES
    delta_table = DeltaTable(warehouse, table)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        delta_table.upsert(delta_table.winners(batch_df), batch_id)

    if not warehouse.exists(table):
        warehouse.replace(table, delta_table.winners(stored))
    cleaned_df = clean_addresses(
        incoming.dropna(subset=["id", "customer_id"]).select(*table.columns)
    )
    return for_each_batch(warehouse, table, cleaned_df, upsert_batch, interval=interval)


def read_current_addresses(warehouse: Warehouse) -> DataFrame:
    return DeltaTable(warehouse, CURRENT_ADDRESSES).read()


def _load_whole_files(
    warehouse: Warehouse, feed: AddressFeed, files: list[FileInfo]
) -> None:
    staged, validation_results = stage_and_validate(warehouse, feed, files)
    outcome_rows = [
        (file.load_id, file.name, result.outcome, str(result))
        for file, result in zip(files, validation_results.values())
    ]
    warehouse.upsert(
        FILE_OUTCOMES, create_small_df(warehouse.spark, outcome_rows, FILE_OUTCOMES.ddl)
    )
    warehouse.publish(
        staged,
        *[load_id for load_id, result in validation_results.items() if result.accepted],
    )


def _start_file_stream(
    warehouse: Warehouse,
    feed: AddressFeed,
    table: Table,
    load_fn: Callable[[list[FileInfo]], None],
    files_per_batch: int | None,
    interval: str | None,
) -> StreamingQuery:
    """Stream new daily files to ``load_fn`` in date order, and reject any it does not load."""
    spark = warehouse.spark
    warehouse.create(table)
    # By default Spark skips a file that is a week older than the newest one.
    options = {"maxFileAge": "36500d", "ignoreMissingFiles": True}
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**options)
    )
    files_df = reader.load(
        f"{literal_path(feed.landing_folder.rstrip('/'))}/{DAILY_GLOB}"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        file_dates = [
            parse_file_date(path.rpartition("/")[2]) for (path,) in batch_df.collect()
        ]
        # Spark orders files by modification time, so also include pending files with earlier dates.
        latest_date = max(filter(None, file_dates), default=date.min)
        pending_files = [
            file
            for file in feed.waiting_files(spark)
            if parse_file_date(file.name) <= latest_date
        ]
        load_fn(filter_unloaded_files(warehouse, table, pending_files))
        for file in filter_unloaded_files(warehouse, table, pending_files):
            feed.set_aside(spark, file)

    return for_each_batch(
        warehouse, table, files_df.select("path"), process_batch, interval=interval
    )
