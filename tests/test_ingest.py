import random
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest

from forecourt.errors import MissingFileError, RejectedDataError
from forecourt.jobs import backfill, ingest
from forecourt.plans.admission import FileValidationResult, judge_files
from forecourt.schemas import ADDRESSES
from forecourt.session import create_small_df
from forecourt.sources.landing import AddressFeed
from forecourt.sources.warehouse import Warehouse
from tests.helpers import (
    ADDRESS_HEADER,
    ADDRESS_SCHEMA,
    SimulatedCrash,
    address_record,
    row_multiset,
    file_names,
    crash_on_call,
    write_landing_file,
    with_read_counter,
    collect_sorted,
    write_csv,
)

QUARANTINE = backfill.address_quarantine_table(ADDRESSES)


def list_file_days(folder):
    return [
        name.removeprefix("customer_address_202603")[:2] for name in file_names(folder)
    ]


def test_file_is_cleaned_standardized_loaded_and_archived(warehouse, feed):
    write_landing_file(
        feed,
        "20260301",
        '1,2," jl. a,\n""b"" ",Kota Jakarta Barat,"",2026-03-01 9:00:00.25',
    )
    result = ingest.ingest_day(warehouse, feed, date(2026, 3, 1))
    assert (result.rows_read, result.rows_loaded) == (1, 1)
    assert collect_sorted(warehouse.read(ADDRESSES)) == [
        (
            1,
            2,
            'JL. A, "B"',
            "JAKARTA BARAT",
            "",
            datetime(2026, 3, 1, 9, 0, 0, 250_000),
        )
    ]
    assert (
        list_file_days(feed.landing_folder),
        list_file_days(feed.archive_folder),
    ) == ([], ["01"])
    assert ingest.ingest_day(warehouse, feed, date(2026, 3, 1)) is None


def test_rejected_file_stays_in_landing_and_does_not_reserve_ids(warehouse, feed):
    write_landing_file(feed, "20260301", address_record(1))
    write_landing_file(feed, "20260302", address_record(2), address_record(1))
    write_landing_file(feed, "20260303", address_record(2))
    write_landing_file(feed, "20260304", address_record(3), address_record(3))
    write_landing_file(
        feed, "20260305", address_record(4), address_record(5, customer_id="")
    )
    write_landing_file(feed, "20260306", address_record(6), "7,too,few")
    write_landing_file(feed, "20260307", address_record(8, street="é" * 32_768))
    write_landing_file(feed, "20260308")
    ingest.ingest_waiting(warehouse, feed)

    log_rows = collect_sorted(warehouse.read(ingest.INGEST_LOG).drop("delivery"))
    assert [row[1:] for row in log_rows] == [
        (1, 0, 0, 0, "loaded", 1, 1),
        (2, 0, 0, 1, "rejected", 0, 1),
        (1, 0, 0, 0, "loaded", 1, 2),
        (2, 0, 1, 0, "rejected", 0, 2),
        (2, 1, 0, 0, "rejected", 0, 2),
        (2, 1, 0, 0, "rejected", 0, 2),
        (1, 1, 0, 0, "rejected", 0, 2),
        (0, 0, 0, 0, "loaded", 0, 2),
    ]
    ingest.ingest_waiting(warehouse, feed)
    assert collect_sorted(warehouse.read(ADDRESSES), "id") == [1, 2]
    assert list_file_days(feed.archive_folder) == ["01", "03", "08"]
    assert list_file_days(feed.landing_folder) == ["02", "04", "05", "06", "07"]


def test_staged_files_are_validated_in_single_scan(warehouse, feed, monkeypatch):
    read_counters = []

    def validate_with_counter(df, *args):
        instrumented_df, rows_read = with_read_counter(df)
        read_counters.append(rows_read)
        return judge_files(instrumented_df, *args)

    monkeypatch.setattr(ingest, "judge_files", validate_with_counter)
    write_landing_file(feed, "20260301", *map(address_record, [1, 2**63 - 1]))
    ingest.ingest_waiting(warehouse, feed)
    daily_ids = [["", "", 3], [3], ["", 3, 3, 4], [], [1, 5, 2**63 - 1], [4, 5]]
    for day, ids in enumerate(daily_ids, start=2):
        write_landing_file(feed, f"2026030{day}", *map(address_record, ids))
    assert list(ingest.ingest_waiting(warehouse, feed).values()) == [
        FileValidationResult(3, invalid_rows=2),
        FileValidationResult(1),
        FileValidationResult(4, invalid_rows=1, repeated_ids=1, stored_ids=1),
        FileValidationResult(0),
        FileValidationResult(3, stored_ids=2),
        FileValidationResult(2),
    ]
    assert [counter.value for counter in read_counters] == [2, sum(map(len, daily_ids))]


@pytest.mark.parametrize("records", [0, 2])
def test_file_without_ids_returns_validation_result(warehouse, feed, records):
    write_landing_file(feed, "20260301", *[address_record("")] * records)
    results = ingest.ingest_waiting(warehouse, feed)
    assert list(results.values()) == [
        FileValidationResult(records, invalid_rows=records)
    ]


def test_batch_validation_matches_sequential_loading(spark):
    rng = random.Random(2)
    files = {
        name: [
            (rng.randrange(500), rng.random() < 0.03) for _ in range(rng.randrange(6))
        ]
        for name in range(150)
    }
    existing_ids = set(rng.sample(range(500), 15))
    rows = [(name, *row) for name, records in files.items() for row in records]
    actual = judge_files(
        create_small_df(spark, rows, "file int, id bigint, invalid boolean"),
        "file",
        list(files),
        create_small_df(spark, [(id_,) for id_ in existing_ids], "id bigint"),
    )

    for name, records in files.items():
        id_counts = Counter(id_ for id_, _ in records)
        duplicate_count = sum(count > 1 for count in id_counts.values())
        invalid_count = sum(is_invalid for _, is_invalid in records)
        expected = FileValidationResult(
            len(records),
            invalid_count,
            duplicate_count,
            len(existing_ids & id_counts.keys()),
        )
        assert actual[name] == expected
        if expected.accepted:
            existing_ids |= id_counts.keys()


@pytest.mark.parametrize(
    "owner, step, call", [(Warehouse, "publish", 1), (AddressFeed, "archive", 2)]
)
def test_restart_after_crash_ingests_exactly_once(
    warehouse, feed, monkeypatch, owner, step, call
):
    write_landing_file(feed, "20260301", address_record(1))
    write_landing_file(feed, "20260302", address_record(2))
    write_landing_file(feed, "20260303", address_record(2), address_record(3))
    crash_on_call(monkeypatch, owner, step, call)
    with pytest.raises(SimulatedCrash):
        ingest.ingest_waiting(warehouse, feed)

    restarted = Warehouse(warehouse.spark.newSession(), warehouse.database)
    ingest.ingest_waiting(restarted, feed)
    assert collect_sorted(restarted.read(ADDRESSES), "id") == [1, 2]
    assert (
        list_file_days(feed.archive_folder),
        list_file_days(feed.landing_folder),
    ) == (["01", "02"], ["03"])
    assert collect_sorted(restarted.read(ingest.INGEST_LOG), "status") == [
        "loaded",
        "loaded",
        "rejected",
    ]


def test_redelivered_file_with_same_name_is_revalidated(warehouse, feed):
    day = date(2026, 3, 1)
    for id_ in (1, 20):
        write_landing_file(feed, "20260301", address_record(id_))
        ingest.ingest_day(warehouse, feed, day)
    write_landing_file(feed, "20260301", address_record(1), address_record(3))
    with pytest.raises(RejectedDataError):
        ingest.ingest_day(warehouse, feed, day)
    assert collect_sorted(warehouse.read(ADDRESSES), "id") == [1, 20]
    lineage = collect_sorted(
        ingest.read_archived_rows(warehouse, feed), "id", "archived_as"
    )
    assert lineage == list(zip((1, 20), file_names(feed.archive_folder), strict=True))


def test_file_modified_after_listing_fails_without_data_loss(warehouse, feed):
    write_landing_file(feed, "20260301", address_record(1))
    stale_listing = feed.waiting_files(warehouse.spark)
    write_landing_file(feed, "20260301", address_record(1), address_record(2))
    with pytest.raises(Exception, match="has changed"):
        ingest.ingest_files(warehouse, feed, stale_listing)
    ingest.ingest_waiting(warehouse, feed)
    assert collect_sorted(warehouse.read(ADDRESSES), "id") == [1, 2]


def test_fallback_abbreviations_and_target_table_are_opt_in(warehouse, feed):
    feed = replace(feed, table=ADDRESSES.named("branch_address"), abbreviations=True)
    write_csv(f"{feed.landing_folder}/backlog.csv", ADDRESS_HEADER, "1,1,,jaksel,,")
    with pytest.raises(MissingFileError):
        ingest.ingest_day(warehouse, feed, date(2026, 3, 1))
    ingest.ingest_day(warehouse, feed, date(2026, 3, 1), strict=False)
    assert collect_sorted(warehouse.read(feed.table), "city") == ["JAKARTA SELATAN"]
    assert not warehouse.exists(ADDRESSES)


@pytest.fixture
def contested_files(spark, warehouse, feed):
    existing_row = (
        1,
        1,
        "JL. CONTOH 1",
        "BEKASI",
        "JAWA BARAT",
        datetime(2026, 3, 1, 9),
    )
    warehouse.replace(ADDRESSES, create_small_df(spark, [existing_row], ADDRESS_SCHEMA))
    write_landing_file(
        feed,
        "20260301",
        address_record(1),
        address_record(1, 9),
        *[address_record(2, 5)] * 40,
    )
    write_landing_file(
        feed, "20260302", address_record(2, 4), address_record(3, ""), address_record(3)
    )


def test_backfill_excludes_invalid_conflicting_and_replayed_rows(
    warehouse, feed, contested_files, small_hot_keys
):
    outcomes_df = backfill.backfill_pending_files(warehouse, feed)
    assert row_multiset(outcomes_df, "id", "customer_id", "outcome") == {
        (1, 1, "replay"): 1,
        (1, 9, "conflict"): 1,
        (2, 5, "loaded"): 1,
        (2, 5, "replay"): 39,
        (2, 4, "conflict"): 1,
        (3, None, "invalid"): 1,
        (3, 1, "loaded"): 1,
    }
    assert backfill.backfill_pending_files(warehouse, feed).isEmpty()
    assert collect_sorted(warehouse.read(ADDRESSES), "id", "customer_id") == [
        (1, 1),
        (2, 5),
        (3, 1),
    ]


def test_backfill_recovers_from_crash_between_table_writes(
    warehouse, feed, contested_files, monkeypatch
):
    crash_on_call(monkeypatch, Warehouse, "publish", 2)
    with pytest.raises(SimulatedCrash):
        backfill.backfill_pending_files(warehouse, feed)
    backfill.backfill_pending_files(warehouse, feed)
    assert collect_sorted(warehouse.read(ADDRESSES), "id") == [1, 2, 3]
    quarantined_rows = collect_sorted(warehouse.read(QUARANTINE), "id", "outcome")
    assert quarantined_rows == [(1, "conflict"), (2, "conflict"), (3, "invalid")]
    assert file_names(feed.landing_folder) == []
