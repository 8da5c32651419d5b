"""Discover and archive the daily address files in the landing folder."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from forecourt.schemas import ADDRESSES, Table
from forecourt.sources.csv_files import list_csv_files
from forecourt.sources.files import FileInfo, move_to_folder

log = logging.getLogger(__name__)

# A daily file is named customer_address_YYYYMMDD.csv.
DAILY_PREFIX = "customer_address_"
DAILY_GLOB = f"{DAILY_PREFIX}{'[0-9]' * 8}.csv"
_DAILY_NAME_PATTERN = rf"{DAILY_PREFIX}([0-9]{{4}})([0-9]{{2}})([0-9]{{2}})\.csv"


def daily_file_name(day: date) -> str:
    return f"{DAILY_PREFIX}{day.isoformat().replace('-', '')}.csv"


def parse_file_date(file_name: str) -> date | None:
    """Parse the date from a daily file name, or return None for any other name."""
    match = re.fullmatch(_DAILY_NAME_PATTERN, file_name)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def day_of_load(load_id: str) -> date | None:
    """Return the file date in a load ID, or None if the load is not from a daily file."""
    return parse_file_date(load_id.partition("@")[0])


def file_date(file_name: Column) -> Column:
    """Extract the date from a column of daily file names."""
    return F.regexp_replace(file_name, _DAILY_NAME_PATTERN, "$1-$2-$3").try_cast("date")


def select_daily_file(
    files: Sequence[FileInfo], day: date, strict: bool = False
) -> FileInfo | None:
    """Return the file for ``day``, falling back to the first file by name unless ``strict``."""
    expected_name = daily_file_name(day)
    exact_match = next((file for file in files if file.name == expected_name), None)
    if exact_match or strict or not files:
        return exact_match
    fallback = min(files, key=lambda file: file.name)
    log.warning("%s is missing, falling back to %s", expected_name, fallback.name)
    return fallback


@dataclass(frozen=True)
class AddressFeed:
    """Address feed configuration: landing and archive folders, dictionary and target table.

    ``abbreviations`` expands abbreviated city names before regions are standardised. If
    ``fractions`` is false, timestamps with fractional seconds fail to parse. Streaming jobs move
    files that they cannot load to the landing folder's ``rejected`` subfolder.
    """

    landing_folder: str
    archive_folder: str
    dictionary_path: str | None = None
    table: Table = ADDRESSES
    abbreviations: bool = False
    fractions: bool = True

    def waiting_files(self, spark: SparkSession) -> list[FileInfo]:
        """List the pending daily files in the landing folder, sorted by date."""
        return [
            file
            for file in list_csv_files(spark, self.landing_folder)
            if parse_file_date(file.name)
        ]

    def file_for(
        self, spark: SparkSession, day: date, strict: bool = True
    ) -> FileInfo | None:
        return select_daily_file(
            list_csv_files(spark, self.landing_folder), day, strict
        )

    def archive(self, spark: SparkSession, file: FileInfo) -> None:
        log.info("Archived %s", move_to_folder(spark, file, self.archive_folder))

    def set_aside(self, spark: SparkSession, file: FileInfo) -> None:
        log.warning(
            "Set aside %s",
            move_to_folder(spark, file, f"{self.landing_folder}/rejected"),
        )
