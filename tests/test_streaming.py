"""Test that streaming results are independent of batch boundaries, restarts and replays."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.crosscheck import load_sql
from forecourt.jobs import first_load
from forecourt.jobs.backfill import address_quarantine_table
from forecourt.schemas import ADDRESSES, SALES, SALES_MONTHLY, SERVICE_YEARLY, VISITS
from forecourt.session import create_small_df
from forecourt.sources.tables import ADDRESS_DROPS_TABLE, Tables
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import addresses, changes, sales, workshop
from tests.branch import EXPECTED_SALES_MART, write_sample_address_file, write_exports
from tests.helpers import (
    ADDRESS_SCHEMA,
    VISIT_SCHEMA,
    address_record,
    assert_equals_sql,
    row_multiset,
    file_names,
    write_landing_file,
    collect_sorted,
    write_csv,
)

STREAMS = {
    "stream_sales_monthly": (sales.track_revenue, [SALES.name], sales.LIVE_REVENUE),
    "stream_workshop_load": (
        workshop.track_load,
        [VISITS.name],
        workshop.WORKSHOP_LOAD,
    ),
    "stream_priority_alerts": (
        workshop.raise_alerts,
        [VISITS.name],
        workshop.PRIORITY_ALERTS,
    ),
    "stream_repair_episodes": (
        workshop.track_episodes,
        [VISITS.name],
        workshop.REPAIR_EPISODES,
    ),
    "stream_early_repairs": (
        workshop.track_early_repairs,
        [SALES.name, VISITS.name],
        workshop.EARLY_REPAIRS,
    ),
    "stream_latest_address": (
        addresses.track_current_addresses,
        [ADDRESS_DROPS_TABLE],
        addresses.CURRENT_ADDRESSES,
    ),
}


def read_result(warehouse, table):
    readers = {
        workshop.REPAIR_EPISODES: workshop.read_episodes,
        addresses.CURRENT_ADDRESSES: addresses.read_current_addresses,
    }
    return readers[table](warehouse) if table in readers else warehouse.read(table)


def fail_once_after(monkeypatch, target, *methods):
    """Make the next call to any of the methods raise after completing, forcing a batch replay."""
    for method in methods:

        def call_then_fail(*args, original=getattr(target, method)):
            monkeypatch.undo()
            original(*args)
            raise RuntimeError("Made-up failure")

        monkeypatch.setattr(target, method, call_then_fail)


@pytest.mark.parametrize("name", STREAMS)
def test_interleaved_batches_with_replay_match_reference_sql(
    name, spark, warehouse, data_root, tmp_path, monkeypatch
):
    start_query, inputs, output = STREAMS[name]
    source = data_root / "sf0.001"
    static_dfs = (
        [Tables(spark, source).addresses] if inputs == [ADDRESS_DROPS_TABLE] else []
    )

    def write_batch(offset):
        for table in inputs:
            rows = pq.read_table(source / f"{table}.parquet")
            (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                rows[offset::2], tmp_path / f"{table}.parquet" / f"{offset}.parquet"
            )

    def run_stream():
        start_query(
            warehouse, *static_dfs, *map(Tables(spark, tmp_path).stream, inputs)
        ).awaitTermination()

    write_batch(0)
    run_stream()
    write_batch(1)
    if output is not workshop.EARLY_REPAIRS:
        fail_once_after(monkeypatch, Warehouse, "swap", "publish")
        with pytest.raises(StreamingQueryException, match="Made-up failure"):
            run_stream()
    run_stream()
    assert_equals_sql(
        read_result(warehouse, output).toArrow(), load_sql(f"streaming/{name}"), source
    )


def make_visits_df(spark, *days):
    rows = [
        (f"T{day}", "v1", 1, "M", date(2025, 1, day), "REPAIR", None) for day in days
    ]
    return create_small_df(spark, rows, VISIT_SCHEMA).coalesce(1)


def deliver_batch_and_read(warehouse, source_dir, start_query, table, batch_df):
    batch_df.write.mode("append").parquet(str(source_dir / f"{VISITS.name}.parquet"))
    start_query(
        warehouse, Tables(warehouse.spark, source_dir).stream(VISITS.name)
    ).awaitTermination()
    return warehouse.read_stored(table)


def test_late_arriving_visit_merges_two_episodes(spark, warehouse, tmp_path):
    def ingest_and_get_episodes(*days):
        stream = workshop.track_episodes, workshop.REPAIR_EPISODES
        deliver_batch_and_read(
            warehouse, tmp_path, *stream, make_visits_df(spark, *days)
        )
        episodes = collect_sorted(workshop.read_episodes(warehouse))
        return [
            (first.day, last.day, visit_count)
            for _, first, last, visit_count in episodes
        ]

    assert ingest_and_get_episodes(1, 2, 17, 31) == [(1, 2, 2), (17, 31, 2)]
    assert ingest_and_get_episodes(3) == [(1, 31, 5)]


def test_batch_writes_only_affected_vehicles(spark, warehouse, tmp_path):
    stream = workshop.track_episodes, workshop.REPAIR_EPISODES
    for days in (range(1, 29), [5]):
        visits_df = make_visits_df(spark, *days)
        visits_df = visits_df.withColumn("vin", visits_df.service_ticket)
        stored_df = deliver_batch_and_read(warehouse, tmp_path, *stream, visits_df)
    assert row_multiset(stored_df, "load_id") == {("batch-0",): 28, ("batch-1",): 1}


def test_current_addresses_append_deltas_until_compaction(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "DELTAS_BEFORE_COMPACTION", 2)

    def make_df(*pairs):
        return create_small_df(
            spark, [(*p, None, None, None, None) for p in pairs], ADDRESS_SCHEMA
        )

    def ingest_and_count_by_load(*pairs):
        make_df(*pairs).write.mode("append").parquet(
            str(tmp_path / f"{ADDRESS_DROPS_TABLE}.parquet")
        )
        stored_df = make_df(*zip(range(10, 60), range(50)))
        stream_df = Tables(spark, tmp_path).stream(ADDRESS_DROPS_TABLE)
        addresses.track_current_addresses(
            warehouse, stored_df, stream_df
        ).awaitTermination()
        return row_multiset(
            warehouse.read_stored(addresses.CURRENT_ADDRESSES), "load_id"
        )

    ingest_and_count_by_load((100, 0))
    assert ingest_and_count_by_load((1, 1)) == {
        ("base",): 50,
        ("batch-0",): 1,
        ("batch-1",): 1,
    }
    assert ingest_and_count_by_load((101, 2)) == {("base",): 50}
    current = collect_sorted(
        addresses.read_current_addresses(warehouse), "customer_id", "id"
    )
    assert current[:4] == [(0, 100), (1, 11), (2, 101), (3, 13)]


def test_alert_is_raised_in_batch_that_reaches_threshold(spark, warehouse, tmp_path):
    stream = workshop.raise_alerts, workshop.PRIORITY_ALERTS
    for days in ([1, 2, 3, 4, 4], [5], range(5, 12)):
        alerts_df = deliver_batch_and_read(
            warehouse, tmp_path, *stream, make_visits_df(spark, *days)
        )
    assert collect_sorted(alerts_df, "threshold", "load_id") == [
        (5, "batch-1"),
        (11, "batch-2"),
    ]


def test_staging_ingests_late_files_once_and_ignores_nonmatching_names(warehouse, feed):
    write_landing_file(
        feed, "20260302", address_record(1), address_record(1), address_record("x")
    )
    write_csv(
        f"{feed.landing_folder}/customer_address_20260303.csv.tmp", "half written"
    )
    addresses.stage_files(warehouse, feed).awaitTermination()
    write_landing_file(feed, "20260301", address_record(2))
    os.utime(f"{feed.landing_folder}/customer_address_20260301.csv", (1e9, 1e9))
    addresses.stage_files(warehouse, feed).awaitTermination()
    assert collect_sorted(
        warehouse.read(addresses.ADDRESS_STAGING), "id", "file_date", "fault"
    ) == [
        (None, date(2026, 3, 2), "id"),
        (1, date(2026, 3, 2), None),
        (1, date(2026, 3, 2), None),
        (2, date(2026, 3, 1), None),
    ]


def test_malformed_file_is_rejected_without_blocking_other_files(warehouse, feed):
    header = "CUSTOMER_ID,id,address,city,province,created_at"
    write_csv(
        f"{feed.landing_folder}/customer_address_20260301.csv",
        header,
        address_record(1, 2),
    )
    write_landing_file(
        feed, "20260302", address_record(3), address_record(4, street='"never closed')
    )
    write_landing_file(feed, "20260303", address_record(5))
    addresses.stage_files(warehouse, feed).awaitTermination()
    assert collect_sorted(warehouse.read(addresses.ADDRESS_STAGING), "id") == [2, 5]
    assert file_names(f"{feed.landing_folder}/rejected") == [
        "customer_address_20260302.csv"
    ]


def test_file_with_invalid_date_is_ignored_and_ids_stay_unique(warehouse, feed):
    write_landing_file(feed, "20260301", address_record(1, street="old"))
    addresses.load_available(warehouse, feed)
    write_landing_file(
        feed, "20260231", address_record(1, street="new"), address_record(2)
    )
    addresses.load_available(warehouse, feed)
    assert collect_sorted(warehouse.read(ADDRESSES), "id", "address") == [(1, "OLD")]
    assert file_names(feed.landing_folder) == ["customer_address_20260231.csv"]


def test_whole_files_are_validated_in_date_order_across_restart(
    warehouse, feed, monkeypatch
):
    write_landing_file(feed, "20260305", address_record(1), address_record(5))
    write_landing_file(feed, "20260304", address_record(2))
    write_landing_file(feed, "20260303")
    write_landing_file(feed, "20260302", address_record(2), "", address_record(3))
    write_landing_file(feed, "20260301", address_record(1))
    fail_once_after(monkeypatch, Warehouse, "publish")
    with pytest.raises(StreamingQueryException, match="Made-up failure"):
        addresses.load_available(warehouse, feed, files_per_batch=2, whole_files=True)
    addresses.load_available(warehouse, feed, files_per_batch=2, whole_files=True)

    outcomes = collect_sorted(
        addresses.read_file_outcomes(warehouse, feed), "file_name", "outcome", "id"
    )
    assert [row[1:] for row in outcomes] == [
        ("loaded", 1),
        ("unreadable", None),
        ("empty", None),
        ("loaded", 2),
        ("rejected", None),
    ]
    assert len(file_names(feed.archive_folder)) == 3
    assert len(file_names(f"{feed.landing_folder}/rejected")) == 2


def test_restart_completes_refresh_without_duplicate_load(
    warehouse, feed, tmp_path, monkeypatch
):
    first_load.load_folder(warehouse, write_exports(tmp_path / "exports"))
    write_sample_address_file(feed)
    addresses.load_available(warehouse, feed, refresh=True)
    assert (
        collect_sorted(warehouse.read(SERVICE_YEARLY), "address")[-1]
        == "JL. BARU 2, RT 1"
    )

    new_address = address_record(3, 11, "Jl. Pindah 3")
    write_landing_file(
        feed,
        "20260305",
        new_address,
        new_address,
        address_record(1, 12),
        address_record(""),
    )
    fail_once_after(monkeypatch, addresses, "load_rows")
    with pytest.raises(StreamingQueryException, match="Made-up failure"):
        addresses.load_available(warehouse, feed, refresh=True)
    addresses.load_available(warehouse, feed, refresh=True)

    last_updated = datetime(2026, 3, 6)
    assert collect_sorted(warehouse.read(ADDRESSES), "id") == [1, 2, 3]
    quarantine_df = warehouse.read(address_quarantine_table(ADDRESSES))
    assert collect_sorted(quarantine_df, "outcome") == ["conflict", "invalid"]
    assert collect_sorted(warehouse.read(SALES_MONTHLY)) == [
        (*row, last_updated) for row in EXPECTED_SALES_MART
    ]
    service_rows = collect_sorted(
        warehouse.read(SERVICE_YEARLY), "address", "last_updated"
    )
    assert service_rows == [(None, last_updated), ("JL. PINDAH 3", last_updated)]
    assert (
        file_names(feed.landing_folder) == []
        and len(file_names(feed.archive_folder)) == 2
    )
