"""Test daily file rollback and customer erasure, with a simulated crash at each step."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt.errors import MissingFileError
from forecourt.jobs import ingest, rollback, runs
from forecourt.schemas import ADDRESSES, SERVICE_YEARLY
from forecourt.sources.warehouse import Warehouse
from tests.branch import EXPECTED_SERVICE_MART, write_sample_address_file, write_exports
from tests.helpers import (
    SimulatedCrash,
    address_record,
    crash_on_call,
    write_landing_file,
    collect_sorted,
)

BUILT_AT = datetime(2026, 3, 3)


@pytest.fixture
def built(warehouse, feed, tmp_path):
    write_sample_address_file(feed)
    write_landing_file(
        feed,
        "20260302",
        "3,11,Jl. Salah 3,,,",
        address_record(4, 13),
        address_record(5, 99),
    )
    extra_lines = {
        "after_sales_raw.csv": ["W4,BBB2,12,GUNUNG,2024-03-01,TYRE,2024-03-01 7:15:00"]
    }
    runs.build_warehouse(
        warehouse, write_exports(tmp_path / "exports", extra_lines), feed, BUILT_AT
    )
    return warehouse


def list_table_files(warehouse, *tables):
    return [sorted(warehouse.read(table).inputFiles()) for table in tables]


def test_rollback_recovers_from_crashes_and_prevents_reingestion(
    built, feed, monkeypatch
):
    file_date = date(2026, 3, 2)
    for method_name in ("upsert", "empty_load"):
        crash_on_call(monkeypatch, Warehouse, method_name)
        with pytest.raises(SimulatedCrash):
            rollback.roll_back_day(built, file_date)
    report = collect_sorted(
        rollback.roll_back_day(built, file_date).drop("city", "province")
    )
    assert report == [
        (11, 1, 2, "JL. BARU 2, RT 1", 1),
        (13, 1, None, None, 1),
        (99, 1, None, None, 0),
    ]
    mart_df = built.read(SERVICE_YEARLY).filter("vin != 'BBB2'").drop("last_updated")
    assert collect_sorted(mart_df) == EXPECTED_SERVICE_MART

    tables = ADDRESSES, SERVICE_YEARLY, rollback.WITHDRAWALS
    files_before = list_table_files(built, *tables)
    file_name = "customer_address_20260302.csv"
    Path(feed.archive_folder, file_name).rename(Path(feed.landing_folder, file_name))
    ingest.ingest_waiting(built, feed)
    rollback.roll_back_day(built, file_date)
    assert list_table_files(built, *tables) == files_before and collect_sorted(
        built.read(ADDRESSES), "id"
    ) == [1, 2]
    with pytest.raises(MissingFileError):
        rollback.roll_back_day(built, date(2026, 3, 9))
