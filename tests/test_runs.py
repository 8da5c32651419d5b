"""End-to-end tests of the jobs that load source files and refresh the marts."""

from datetime import date, datetime

import pytest
from forecourt.errors import MissingFileError, RejectedDataError
from forecourt.jobs import first_load, runs
from forecourt.schemas import ADDRESSES, MARTS, SALES_MONTHLY, SERVICE_YEARLY
from tests.branch import (
    EXPECTED_SALES_MART,
    EXPECTED_SERVICE_MART,
    write_sample_address_file,
    write_exports,
)
from tests.helpers import (
    SimulatedCrash,
    address_record,
    file_names,
    crash_on_call,
    write_landing_file,
    collect_sorted,
)

AS_OF = datetime(2026, 3, 2)


def assert_marts_are_complete(warehouse):
    assert collect_sorted(warehouse.read(SALES_MONTHLY)) == [
        (*row, AS_OF) for row in EXPECTED_SALES_MART
    ]
    assert collect_sorted(warehouse.read(SERVICE_YEARLY)) == [
        (*row, AS_OF) for row in EXPECTED_SERVICE_MART
    ]
    assert warehouse.read(ADDRESSES).count() == 2


def test_build_recovers_from_crashes_between_stages(
    warehouse, feed, tmp_path, monkeypatch
):
    exports = write_exports(tmp_path / "exports")
    write_sample_address_file(feed)
    for next_stage in ("ingest_waiting", "refresh_marts"):
        crash_on_call(monkeypatch, runs, next_stage)
        with pytest.raises(SimulatedCrash):
            runs.build_warehouse(warehouse, exports, feed, AS_OF)
    report = runs.build_warehouse(warehouse, exports, feed, AS_OF)
    assert report.exports.status == "already_loaded" and not report.files
    assert_marts_are_complete(warehouse)


def test_daily_run_refreshes_marts_only_after_loading_run_date_file(
    warehouse, feed, tmp_path, monkeypatch
):
    first_load.load_folder(warehouse, write_exports(tmp_path / "exports"))
    write_sample_address_file(feed)
    write_landing_file(feed, "20260228", address_record(""))
    with pytest.raises(MissingFileError):
        runs.run_day(warehouse, feed, date(2026, 3, 2), AS_OF)
    with pytest.raises(RejectedDataError):
        runs.run_day(warehouse, feed, date(2026, 2, 28), AS_OF)
    assert all(warehouse.read(mart).isEmpty() for mart in MARTS)

    crash_on_call(monkeypatch, runs, "refresh_marts")
    with pytest.raises(SimulatedCrash):
        runs.run_day(warehouse, feed, date(2026, 3, 1), AS_OF)
    assert runs.run_day(warehouse, feed, date(2026, 3, 1), AS_OF).file is None
    assert_marts_are_complete(warehouse)
    assert file_names(feed.landing_folder) == ["customer_address_20260228.csv"]
