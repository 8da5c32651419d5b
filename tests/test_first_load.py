from datetime import date

import pytest

from forecourt.errors import MissingFileError, RejectedDataError
from forecourt.jobs import first_load
from forecourt.plans import admission
from forecourt.schemas import CUSTOMERS, EXPORTS, SALES
from forecourt.session import materialize, create_small_df
from forecourt.sources.warehouse import Warehouse
from tests.branch import write_exports
from tests.helpers import (
    SimulatedCrash,
    crash_on_call,
    with_read_counter,
    collect_sorted,
    get_physical_plan,
    write_csv,
)

CREATED_AT = "2024-01-01 9:00:00"


def export_row_counts(warehouse):
    return [warehouse.read(table).count() for table in EXPORTS]


def classify_customer_records(spark, records, stored_ids=()):
    """Classify synthetic (id, name) customer records and return their load outcomes."""
    schema = "id string, name string, dob string, created_at string, fault string"
    raw_df = create_small_df(
        spark, [(*record, None, CREATED_AT, None) for record in records], schema
    )
    stored_keys_df = create_small_df(spark, [(id_,) for id_ in stored_ids], "id bigint")
    return admission.classify_export(raw_df, CUSTOMERS, stored_keys_df)


def test_valid_folder_loads_once_with_typed_values(warehouse, tmp_path):
    extra_files = {
        "customers_raw.2.csv": ["created_at,id,name", f"{CREATED_AT},15,Dewi"],
        "notes.txt": ["x"],
    }
    folder = write_exports(tmp_path / "first", extra_files)
    report = first_load.load_folder(warehouse, folder)
    assert report.rows_loaded == {
        "customers_raw": 5,
        "sales_raw": 4,
        "after_sales_raw": 3,
    }
    birth_dates = [date(1991, 2, 3), date(1985, 12, 24), date(1979, 6, 5), None, None]
    assert collect_sorted(warehouse.read(CUSTOMERS), "id", "dob") == list(
        enumerate(birth_dates, start=11)
    )
    assert collect_sorted(warehouse.read(SALES), "price")[0] == 250_000_000

    assert first_load.load_folder(warehouse, folder).status == "already_loaded"
    assert (
        first_load.load_folder(warehouse, write_exports(tmp_path / "copy")).status
        == "rejected"
    )
    assert export_row_counts(warehouse) == [5, 4, 3]


@pytest.mark.parametrize(
    "name, lines, problem",
    [
        ("sales_raw.csv", [f"E5,11,X,2024-01-01,Rp 1,{CREATED_AT}"], "readable"),
        ("sales_raw.csv", [f"ááá1,11,X,2024-01-01,1,{CREATED_AT}"], "repeated"),
        (
            "sales_raw.csv",
            [f"{'V' * 21},11,X,2024-01-01,1,{CREATED_AT}"],
            "vin max_length",
        ),
        ("customers_raw.csv", [f"15,,,{CREATED_AT}"], "name not_null"),
        ("customers_raw.2.csv", ["id,nickname"], "unknown columns"),
        ("parts.csv", ["part", "wheel"], "unknown table"),
    ],
)
def test_single_validation_error_rejects_entire_load(
    warehouse, tmp_path, name, lines, problem
):
    report = first_load.load_folder(warehouse, write_exports(tmp_path, {name: lines}))
    assert report.status == "rejected" and problem in "; ".join(report.problems)
    assert report.rows_read["after_sales_raw"] == 3 and not any(
        report.rows_loaded.values()
    )
    assert export_row_counts(warehouse) == [0, 0, 0]


def test_interrupted_load_is_rolled_back_by_next_load(warehouse, tmp_path, monkeypatch):
    folder = write_exports(tmp_path / "branch")
    crash_on_call(monkeypatch, Warehouse, "publish", 3)
    with pytest.raises(SimulatedCrash):
        first_load.load_folder(warehouse, folder)
    assert any(export_row_counts(warehouse))

    write_csv(tmp_path / "other" / "parts.csv", "part")
    first_load.load_folder(warehouse, str(tmp_path / "other"))
    assert export_row_counts(warehouse) == [0, 0, 0]
    assert first_load.load_folder(warehouse, folder).status == "loaded"
    assert export_row_counts(warehouse) == [4, 4, 3]


@pytest.mark.parametrize("copies", [3, 60])
def test_quarantines_invalid_rows_with_first_failure_reason(
    warehouse, tmp_path, request, copies
):
    if copies > 3:
        request.getfixturevalue("small_hot_keys")
    sales = [
        f"M1,,X,2024-01-01,Rp 1,{CREATED_AT}",
        f"{'P' * 21},11,X,2024-01-01,Rp 1,{CREATED_AT}",
        f"{'L' * 21},11,X,2024-01-01,1,{CREATED_AT}",
        f"U1,11,X,someday,1,{CREATED_AT}",
        "U2,11",
        f"BBB2,12,X,2024-01-01,free,{CREATED_AT}",
        *[f"aaa1,11,X,2024-01-01,1.000,{CREATED_AT}"] * 2,
        *[f"R1,11,X,2024-01-01,1.000,{CREATED_AT}"] * copies,
    ]
    folder = write_exports(tmp_path, {"sales_raw.csv": sales})
    report = first_load.load_folder_with_quarantine(warehouse, folder)

    assert (report.rows_read[SALES.name], report.rows_loaded[SALES.name]) == (
        4 + len(sales),
        4,
    )
    assert collect_sorted(warehouse.read(SALES), "vin") == [
        "BBB2",
        "CCC3",
        "DDD4",
        "R1",
    ]
    quarantined_df = warehouse.read(first_load.export_quarantine(SALES))
    assert collect_sorted(quarantined_df, "outcome", "vin", "price") == [
        ("bad_price", "BBB2", "free"),
        ("bad_price", "P" * 21, "Rp 1"),
        ("key_conflict", "AAA1", "250.000.000"),
        ("key_conflict", "aaa1", "1.000"),
        ("missing_value", "M1", "Rp 1"),
        *[("repeat", "R1", "1.000")] * (copies - 1),
        ("repeat", "aaa1", "1.000"),
        ("too_long", "L" * 21, "1"),
        ("unreadable", "U1", "1"),
        ("unreadable", "U2", None),
    ]


def test_parsed_export_without_hot_keys_is_read_once(spark, monkeypatch):
    read_counters = []

    def materialize_with_counter(df, label):
        counted_df, rows_read = with_read_counter(materialize(df, label))
        read_counters.append(rows_read)
        return counted_df

    monkeypatch.setattr(admission, "materialize", materialize_with_counter)
    records = [("1", "Ayu"), (None, "Bayu")] * 2 + [
        ("x", "Citra"),
        ("2", None),
        ("3", "Dewi"),
    ]
    assert collect_sorted(
        classify_customer_records(spark, records, [3]), "outcome", "raw.id", "copies"
    ) == [
        ("key_conflict", "3", 1),
        ("loaded", "1", 1),
        ("missing_value", None, 2),
        ("missing_value", "2", 1),
        ("repeat", "1", 1),
        ("unreadable", "x", 1),
    ]
    assert [counter.value for counter in read_counters] == [len(records)]
    assert classify_customer_records(spark, [], [3]).isEmpty()


@pytest.mark.parametrize(
    "ids, stored", [(["7"] * 90, []), ([None] * 90, []), (["1"], [7] * 90)]
)
def test_splits_hot_key_in_incoming_or_stored_data(spark, small_hot_keys, ids, stored):
    records = [(id_, f"Name {i}") for i, id_ in enumerate(ids)]
    outcomes_df = classify_customer_records(spark, records, stored)
    assert "BroadcastHashJoin" in get_physical_plan(outcomes_df)
    assert sum(collect_sorted(outcomes_df, "copies")) == len(records)


def test_second_branch_cannot_overwrite_existing_key(warehouse, tmp_path):
    for branch, records in {"a": ["7,Ayu"], "b": ["+007,Bayu", "8,Citra"]}.items():
        lines = [f"{record},{CREATED_AT}" for record in records]
        write_csv(tmp_path / branch / "customers_raw.csv", "id,name,created_at", *lines)
        first_load.load_folder_with_quarantine(warehouse, str(tmp_path / branch))
    assert collect_sorted(warehouse.read(CUSTOMERS), "id", "name") == [
        (7, "Ayu"),
        (8, "Citra"),
    ]
    assert collect_sorted(first_load.control_totals(warehouse)) == [
        ("customers_raw", "key_conflict", 1, 0, 0),
        ("customers_raw", "loaded", 2, 0, 0),
    ]


def test_load_with_quarantine_rejects_unknown_table(warehouse, tmp_path):
    with pytest.raises(RejectedDataError, match="unknown table"):
        first_load.load_folder_with_quarantine(
            warehouse, write_exports(tmp_path, {"x.csv": ["x"]})
        )


def test_missing_folder_raises_error(warehouse, tmp_path):
    with pytest.raises(MissingFileError):
        first_load.load_folder(warehouse, str(tmp_path / "absent"))
