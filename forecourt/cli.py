"""Run a warehouse job. The exit status is 1 if data was missing, rejected or not refreshed."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import ForecourtError, RejectedDataError
from forecourt.functions.labels import now
from forecourt.jobs import (
    backfill,
    cleaning,
    erasure,
    first_load,
    ingest,
    marts,
    merges,
    rollback,
    runs,
)
from forecourt.jobs import queries as job_queries
from forecourt.matching import queries as matching_queries
from forecourt.models import queries as model_queries
from forecourt.plans import queries as plan_queries
from forecourt.quality import queries as quality_queries
from forecourt.reports import queries as report_queries
from forecourt.schemas import (
    ADDRESSES,
    CUSTOMERS,
    MARTS,
    SALES,
    VISITS,
    WAREHOUSE_TABLES,
)
from forecourt.session import build_session
from forecourt.sources import queries as source_queries
from forecourt.sources.dictionary import load_dictionary
from forecourt.sources.jdbc import Database
from forecourt.sources.landing import AddressFeed
from forecourt.sources.scans import scan_inferred
from forecourt.sources.tables import CATALOG_PREFIX, ADDRESS_DROPS_TABLE, Tables
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import addresses as address_streams
from forecourt.streaming import queries as stream_queries
from forecourt.streaming import sales as sales_streams
from forecourt.streaming import workshop as workshop_streams

log = logging.getLogger(__name__)

QUERY_MODULES = (
    job_queries,
    matching_queries,
    model_queries,
    plan_queries,
    quality_queries,
    report_queries,
    source_queries,
    stream_queries,
)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}
# Each live table's stream, and the tables that it reads.
TRACKERS = {
    "revenue": (sales_streams.track_revenue, SALES.name),
    "current-addresses": (address_streams.track_current_addresses, ADDRESS_DROPS_TABLE),
    "workshop-load": (workshop_streams.track_load, VISITS.name),
    "priority-alerts": (workshop_streams.raise_alerts, VISITS.name),
    "repair-episodes": (workshop_streams.track_episodes, VISITS.name),
    "early-repairs": (workshop_streams.track_early_repairs, SALES.name, VISITS.name),
}
TABLES = {table.name: table for table in WAREHOUSE_TABLES}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(
        logging.DEBUG if options.verbose else logging.INFO
    )
    conf = dict(setting.split("=", 1) for setting in options.conf)
    spark = spark or build_session(options.master, conf, metastore=True)
    try:
        options.run(Warehouse(spark, options.database, options.location), options)
    except ForecourtError as error:
        log.error("%s", error)
        return 1
    return 0


def _create(warehouse: Warehouse, options: Namespace) -> None:
    """Create the database and its six tables where they are absent."""
    warehouse.create(*WAREHOUSE_TABLES)


def _inspect(warehouse: Warehouse, options: Namespace) -> None:
    """Show the datasets in a folder of CSV files, with their sizes and inferred types."""
    for name, rows in scan_inferred(warehouse.spark, options.folder).items():
        print(f"{name}: {rows.count()} rows of {rows.schema.toDDL()}")


def _first_load(warehouse: Warehouse, options: Namespace) -> None:
    """Load a folder of customer, sale and visit exports."""
    load = (
        first_load.load_folder_with_quarantine
        if options.quarantine
        else first_load.load_folder
    )
    if load(warehouse, options.folder).problems:
        raise RejectedDataError(f"{options.folder} was rejected")


def _ingest(warehouse: Warehouse, options: Namespace) -> None:
    """Load one day's address file or all waiting ones, each whole or not at all."""
    if options.date:
        ingest.ingest_day(
            warehouse,
            _build_address_feed(options),
            options.date,
            strict=not options.fallback,
        )
        return
    verdicts = ingest.ingest_waiting(warehouse, _build_address_feed(options))
    if rejected := [name for name, verdict in verdicts.items() if not verdict.accepted]:
        raise RejectedDataError(f"Left in the landing folder: {', '.join(rejected)}")


def _backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Load all waiting address files, setting bad rows aside."""
    feed = _build_address_feed(options)
    files = feed.waiting_files(warehouse.spark)
    backfill.backfill_pending_files(warehouse, feed)
    if left := [
        file.name for file in ingest.filter_unloaded_files(warehouse, feed.table, files)
    ]:
        raise RejectedDataError(f"Left in the landing folder: {', '.join(left)}")


def _stream(warehouse: Warehouse, options: Namespace) -> None:
    """Load address files as a stream, setting bad rows aside."""
    settings = (
        warehouse,
        _build_address_feed(options),
        options.refresh,
        options.files_per_batch,
    )
    address_streams.load_files(
        *settings, options.interval, options.whole_files
    ).awaitTermination()


def _track(warehouse: Warehouse, options: Namespace) -> None:
    """Keep a live table current from folders into which Parquet files arrive."""
    start, *inputs = TRACKERS[options.name]
    streams = [Tables(warehouse.spark, options.source).stream(name) for name in inputs]
    stored = [warehouse.read(ADDRESSES)] if inputs == [ADDRESS_DROPS_TABLE] else []
    start(warehouse, *stored, *streams, options.interval).awaitTermination()


def _daily(warehouse: Warehouse, options: Namespace) -> None:
    """Load a day's address file and then refresh both marts."""
    runs.run_day(warehouse, _build_address_feed(options), options.date, options.as_of)


def _build(warehouse: Warehouse, options: Namespace) -> None:
    """Build everything from a folder of exports and the waiting address files."""
    runs.build_warehouse(
        warehouse, options.folder, _build_address_feed(options), options.as_of
    )


def _refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Refresh both marts, or only the months or vehicles that new loads touch."""
    as_of = options.as_of or now()
    stored = warehouse.read_stored
    if options.touched_months:
        marts.refresh_touched_months(warehouse, stored(SALES), as_of)
    if options.touched_vehicles:
        sources = map(stored, (VISITS, CUSTOMERS, ADDRESSES))
        marts.refresh_touched_vehicles(warehouse, *sources, as_of)
    if not options.touched_months and not options.touched_vehicles:
        marts.refresh_marts(warehouse, as_of)


def _withdraw(warehouse: Warehouse, options: Namespace) -> None:
    """Take a wrongly loaded daily file out of the address table and repair the yearly mart."""
    rollback.roll_back_day(warehouse, options.date, options.as_of)


def _erase(warehouse: Warehouse, options: Namespace) -> None:
    """Erase customers who were last active before a day. Lists old versions to be expired."""
    activity = warehouse.read(SALES), warehouse.read(VISITS)
    for folder in erasure.erase_inactive(
        warehouse, *activity, options.cutoff
    ).folders_to_expire:
        print(folder)


def _clean(warehouse: Warehouse, options: Namespace) -> None:
    """Retype stored prices and birth dates that are still text."""
    reports = cleaning.clean_raw_tables(warehouse, options.lenient)
    if failed := [report.table_name for report in reports if report.error]:
        raise RejectedDataError(f"Left as it was: {', '.join(failed)}")


def _restandardize(warehouse: Warehouse, options: Namespace) -> None:
    """Apply the current dictionary to all stored addresses."""
    dictionary = load_dictionary(warehouse.spark, options.dictionary)
    cleaning.restandardize_addresses(warehouse, dictionary)


def _merge_customers(warehouse: Warehouse, options: Namespace) -> None:
    """Store one row per customer id in customers_merged."""
    merges.merge_customers(warehouse)


def _export(warehouse: Warehouse, options: Namespace) -> None:
    """Bring a table up to date in a relational database."""
    table = TABLES[options.name]
    database = Database(warehouse.spark, options.url)
    merge = database.upsert if table in MARTS else database.append
    (database.replace if options.replace else merge)(table, warehouse.read(table))


def _import(warehouse: Warehouse, options: Namespace) -> None:
    """Take over a table from a relational database."""
    table = TABLES[options.name]
    rows = Database(warehouse.spark, options.url).read(table)
    if table in MARTS:
        warehouse.upsert(table, rows)
    else:
        log.info(
            "%s: %d rows imported",
            table.name,
            warehouse.append(table, rows, "imported"),
        )


def _query(warehouse: Warehouse, options: Namespace) -> None:
    """Run an audit, report, matcher, estimate or trial run."""
    source = options.source or CATALOG_PREFIX + warehouse.database
    query = QUERIES[options.name]
    dates = {
        name: getattr(options, name)
        for name in ("as_of", "close")
        if getattr(options, name)
    }
    if unknown := dates.keys() - inspect.signature(query).parameters.keys():
        raise ForecourtError(
            f"{options.name} does not take {' or '.join(sorted(unknown))}"
        )
    result = query(warehouse.spark, source, **dates)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _unused_folders(warehouse: Warehouse, options: Namespace) -> None:
    """List the folders that the six tables no longer need."""
    for table in WAREHOUSE_TABLES:
        for folder in warehouse.unused_folders(table):
            print(folder)


def _build_address_feed(options: Namespace) -> AddressFeed:
    return AddressFeed(
        options.landing,
        options.archive,
        options.dictionary,
        ADDRESSES.named(options.table),
        options.abbreviations,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="forecourt", description=__doc__)
    parser.add_argument(
        "--database", default="dealer", help="catalog database (default: dealer)"
    )
    parser.add_argument(
        "--location", help="folder of the database, if it has to be created"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--conf", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument(
        "--verbose", action="store_true", help="also log the first rows of files"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *shared: ArgumentParser) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        added.set_defaults(run=run)
        return added

    regions, stamp, exports, remote = (ArgumentParser(add_help=False) for _ in range(4))
    regions.add_argument(
        "--dictionary", help="JSON region dictionary (default: built in)"
    )
    stamp.add_argument(
        "--as-of", type=datetime.fromisoformat, help="mart stamp (default: now)"
    )
    exports.add_argument("folder", help="folder of CSV exports")
    remote.add_argument("name", choices=TABLES)
    remote.add_argument("url", help="JDBC URL")
    feed = ArgumentParser(add_help=False, parents=[regions])
    feed.add_argument(
        "--landing", required=True, help="folder in which daily files arrive"
    )
    feed.add_argument(
        "--archive", required=True, help="folder to which loaded files move"
    )
    feed.add_argument("--table", default=ADDRESSES.name, help="address table to fill")
    feed.add_argument(
        "--abbreviations", action="store_true", help="spell out short city names"
    )

    command(_create)
    command(_inspect, exports)
    loading = command(_first_load, exports)
    loading.add_argument("--quarantine", action="store_true", help="set bad rows aside")
    ingesting = command(_ingest, feed)
    ingesting.add_argument(
        "--date", type=date.fromisoformat, help="load only this day's file"
    )
    ingesting.add_argument(
        "--fallback", action="store_true", help="or else the first CSV file"
    )
    command(_backfill, feed)
    streaming = command(_stream, feed)
    streaming.add_argument(
        "--refresh", action="store_true", help="refresh marts after each batch"
    )
    streaming.add_argument(
        "--interval", help="keep running and look this often, as in '1 minute'"
    )
    streaming.add_argument("--files-per-batch", type=int)
    streaming.add_argument(
        "--whole-files", action="store_true", help="set bad files aside instead"
    )
    tracking = command(_track)
    tracking.add_argument("name", choices=TRACKERS)
    tracking.add_argument(
        "source", help="folder that holds a <table>.parquet folder per input"
    )
    tracking.add_argument(
        "--interval", help="keep running and look this often, as in '1 minute'"
    )
    command(_daily, feed, stamp).add_argument("date", type=date.fromisoformat)
    command(_build, exports, feed, stamp)
    refreshing = command(_refresh, stamp)
    refreshing.add_argument(
        "--touched-months", action="store_true", help="sales, by month"
    )
    refreshing.add_argument(
        "--touched-vehicles", action="store_true", help="service, by key"
    )
    command(_withdraw, stamp).add_argument("date", type=date.fromisoformat)
    command(_erase).add_argument("cutoff", type=date.fromisoformat)
    command(_clean).add_argument(
        "--lenient", action="store_true", help="null unreadable prices"
    )
    command(_restandardize, regions)
    command(_merge_customers)
    command(_export, remote).add_argument(
        "--replace", action="store_true", help="swap it whole"
    )
    command(_import, remote)
    querying = command(_query)
    querying.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    querying.add_argument(
        "--source", help="folder of Parquet tables (default: the warehouse)"
    )
    querying.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the moment to report on"
    )
    querying.add_argument(
        "--close", type=datetime.fromisoformat, help="the last close before it"
    )
    querying.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    command(_unused_folders)
    return parser
