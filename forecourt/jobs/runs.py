"""The two end-to-end entry points: the scheduled daily run and a full build from files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from forecourt.jobs.first_load import LoadReport, load_folder_with_quarantine
from forecourt.jobs.ingest import ingest_day, ingest_waiting
from forecourt.jobs.marts import RefreshReport, refresh_marts
from forecourt.plans.admission import FileValidationResult
from forecourt.schemas import EXPORTS, MARTS
from forecourt.sources.landing import AddressFeed
from forecourt.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyReport:
    """Result of a daily run. ``file`` is None if an earlier attempt already loaded the file."""

    file: FileValidationResult | None
    marts: Sequence[RefreshReport]


@dataclass(frozen=True)
class BuildReport:
    exports: LoadReport
    files: Mapping[str, FileValidationResult]
    marts: Sequence[RefreshReport]


def run_day(
    warehouse: Warehouse,
    feed: AddressFeed,
    execution_date: date,
    as_of: datetime | None = None,
) -> DailyReport:
    """Ingest the file for ``execution_date``, then refresh both marts.

    A missing or rejected file raises and leaves the marts unchanged. Earlier dates are not
    backfilled. A retry resumes where the last attempt stopped.
    """
    warehouse.create(*MARTS)
    file_result = ingest_day(warehouse, feed, execution_date)
    return DailyReport(file_result, refresh_marts(warehouse, as_of, feed.table))


def build_warehouse(
    warehouse: Warehouse,
    export_folder: str,
    feed: AddressFeed,
    as_of: datetime | None = None,
) -> BuildReport:
    """Run the initial CSV load, ingest all pending daily files, then refresh both marts.

    Every stage is idempotent, so a restart produces the same tables.
    """
    warehouse.create(*EXPORTS, feed.table, *MARTS)
    load_report = load_folder_with_quarantine(warehouse, export_folder)
    file_results = ingest_waiting(warehouse, feed)
    return BuildReport(
        load_report, file_results, refresh_marts(warehouse, as_of, feed.table)
    )
