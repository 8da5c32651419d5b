import csv
import io
import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from forecourt.errors import RejectedDataError
from forecourt.jobs import backfill, first_load
from forecourt.schemas import ADDRESSES
from forecourt.session import configured
from forecourt.sources import scans
from forecourt.sources.csv_files import (
    list_csv_files,
    list_datasets,
    read_text,
    read_typed,
)
from tests.helpers import (
    ADDRESS_HEADER,
    address_record,
    row_multiset,
    file_names,
    write_landing_file,
    collect_sorted,
    write_csv,
)

TINY_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "257"}


@pytest.fixture
def block_reader(spark):
    with configured(spark, TINY_PARTITIONS_CONF):
        yield


@pytest.fixture(params=["whole", "in blocks"])
def either_reader(request):
    if request.param == "in blocks":
        request.getfixturevalue("block_reader")


def read(spark, folder, *columns):
    return read_text(spark, list_csv_files(spark, str(folder)), columns)


@pytest.mark.parametrize("ending", ["\r\n", "\n", "\r"])
def test_arbitrary_text_round_trip(spark, tmp_path, either_reader, ending):
    rng = random.Random(5)
    tokens = ["a", "é", " ", ",", '"', '""', "\n", "\r\n", "\r", "\\", "#", "\n\n\n"]

    def generate_value():
        return rng.choice([None, "".join(rng.choices(tokens, k=rng.randrange(6)))])

    def quote_field(field):
        return "" if field is None else '"' + field.replace('"', '""') + '"'

    records = [(f"{i:03}", generate_value(), generate_value()) for i in range(300)]
    records.append(("300", "a line that spans many blocks\n" * 40, None))
    lines = [",".join(map(quote_field, record)) for record in records]
    write_csv(tmp_path / "a.csv", "n,x,y", *lines, "", ending=ending)
    df = read(spark, tmp_path, "n", "x", "y")
    assert collect_sorted(df, "n", "x", "y", "fault") == [
        (*record, None) for record in records
    ]


def test_columns_are_resolved_by_name(spark, tmp_path, either_reader):
    write_csv(tmp_path / "a.csv", "\N{BYTE ORDER MARK}X,Y", "1, 2 ")
    write_csv(tmp_path / "b.csv", "y,extra,x", "4,dropped,3")
    write_csv(tmp_path / "c.csv", "x", "5")
    write_csv(tmp_path / "d.csv", "x,y")
    write_csv(tmp_path / "e.csv")
    df = read(spark, tmp_path, "x", "y")
    assert collect_sorted(df, "x", "y") == [("1", " 2 "), ("3", "4"), ("5", None)]
    assert collect_sorted(df, "fault") == [None] * 3


def test_detects_field_count_mismatch_despite_column_pruning(
    spark, tmp_path, either_reader
):
    write_csv(tmp_path / "a.csv", "x,y,z", "1,,", "2,b", "", "3,b,c,")
    df = read(spark, tmp_path, "x")
    expected_faults = {
        "1": None,
        "2": "field_count",
        None: "field_count",
        "3": "field_count",
    }
    assert dict(collect_sorted(df, "x", "fault")) == expected_faults
    assert df.filter("fault IS NOT NULL").count() == 3
    assert df.count() == 4


def test_file_name_and_load_id_match_file_listing(spark, tmp_path, either_reader):
    for name in ["plain.csv", "_extra.csv", ".dot.csv", "it's 100% [odd]+{é}*.csv"]:
        write_csv(tmp_path / "a folder" / name, "x", "1")
    files = list_csv_files(spark, str(tmp_path / "a folder"))
    df = read_text(spark, files, ["x"])
    assert collect_sorted(df, "file_name", "load_id") == [
        (file.name, file.load_id) for file in files
    ]


@pytest.mark.parametrize("block_bytes", [61, 150, 10**6])
def test_record_boundaries_are_independent_of_block_size(spark, tmp_path, block_bytes):
    # Fuzz the file contents to cover stray quotes, blank lines and unclosed quotes.
    rng, expected = random.Random(9), Counter()
    for i in range(6):
        body = "".join(rng.choices([*'"",,,\n\naaaaé', "\r\n"], k=250))
        (tmp_path / f"{i}.csv").write_bytes(f"x,y\n{body}\n".encode())
        *records, last_record = csv.reader(io.StringIO(f"{body}\nEND", newline=""))
        expected[f"{i}.csv", "unclosed_quote", ""] += last_record != ["END"]
        for fields in records:
            fault = None if len(fields) == 2 else "field_count"
            expected[f"{i}.csv", fault, "".join(fields[:2]).replace('"', "")] += 1
    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}):
        unquoted = F.replace(F.concat_ws("", "x", "y"), F.lit('"'))
        assert (
            row_multiset(
                read(spark, tmp_path, "x", "y"), "file_name", "fault", unquoted
            )
            == expected
        )


def test_large_file_with_stray_quote_is_parsed_in_parallel(
    spark, tmp_path, block_reader
):
    streets = ['pipa 5" no 1' if i == 10 else "Jl. Contoh" for i in range(200)]
    write_csv(
        tmp_path / "a.csv",
        "n,x",
        *[f"{n:03},{street}" for n, street in enumerate(streets)],
    )
    df = read(spark, tmp_path, "n", "x")
    assert [row[1:] for row in collect_sorted(df, "n", "x", "fault")] == [
        (s, None) for s in streets
    ]
    assert len(row_multiset(df, F.spark_partition_id())) > 4


def test_reads_long_multiline_header(spark, tmp_path):
    extra_columns = [f"a column that nobody asked for {i}" for i in range(1000)]
    write_csv(
        tmp_path / "a.csv",
        ",".join([*extra_columns, '"two\nlines"', "x"]),
        "," * 1001 + "7",
    )
    assert collect_sorted(read(spark, tmp_path, "x"), "x", "fault") == [("7", None)]


def test_unclosed_quote_rejects_file_even_with_row_level_quarantine(
    warehouse, feed, tmp_path, either_reader
):
    write_landing_file(
        feed,
        "20260301",
        *[address_record(n, street='"open' * (n == 2)) for n in range(20)],
    )
    write_landing_file(feed, "20260302", address_record(50))
    backfill.backfill_pending_files(warehouse, feed)
    assert collect_sorted(warehouse.read(ADDRESSES), "id") == [50]
    assert file_names(feed.landing_folder) == ["customer_address_20260301.csv"]

    write_csv(tmp_path / "exports" / "customers_raw.csv", "id,name", '1,"open', "2,Ayu")
    with pytest.raises(RejectedDataError, match="never closes"):
        first_load.load_folder_with_quarantine(warehouse, str(tmp_path / "exports"))


def test_reports_first_unparseable_column(spark, tmp_path):
    records = [
        "1,2,a,,,2026-03-01 9:05:00",
        "x,y,b,,,",
        "3,NULL,c,,,",
        '"",4,d,,,',
        "5,6,e,,,now",
    ]
    write_csv(tmp_path / "a.csv", ADDRESS_HEADER, *records)
    df = read_typed(spark, list_csv_files(spark, str(tmp_path)), ADDRESSES)
    assert collect_sorted(df, "address", "fault", "created_at") == [
        ("a", None, datetime(2026, 3, 1, 9, 5)),
        ("b", "id", None),
        ("c", "customer_id", None),
        ("d", "id", None),
        ("e", "created_at", None),
    ]


def test_dataset_name_is_file_name_before_first_dot(spark, tmp_path):
    for name in ["a.csv", "a.v2.csv", "b.csv", "c.CSV", "d.csv.tmp", "inner.csv/e.csv"]:
        write_csv(tmp_path / name, "x")
    datasets = list_datasets(spark, str(tmp_path))
    names = {
        dataset: [file.name for file in files] for dataset, files in datasets.items()
    }
    assert names == {"a": ["a.csv", "a.v2.csv"], "b": ["b.csv"]}
    assert list_datasets(spark, str(tmp_path / "absent")) == {}


def test_malformed_record_fails_only_its_file(spark, tmp_path):
    write_csv(
        tmp_path / "bad.csv", ADDRESS_HEADER, address_record(1), address_record("x")
    )
    write_csv(
        tmp_path / "good.csv", ADDRESS_HEADER, address_record(2), address_record(2)
    )
    scan = scans.scan_typed(spark, str(tmp_path))
    assert collect_sorted(scan.rows, "file_name", "id") == [("good.csv", 2)] * 2
    assert scan.failed_files == {"bad.csv": 1}


def test_types_are_inferred_from_all_records(spark, tmp_path):
    header = "N,Km.Driven,ok,day,price,nothing"
    write_csv(tmp_path / "trips.1.csv", header, "1,2,TRUE,2026-01-01,1.000.000,")
    write_csv(tmp_path / "trips.2.csv", header, "-2,2.5,false,2026-01-02,5,", "too,few")
    trips_df = scans.scan_inferred(spark, str(tmp_path))["trips"]
    assert trips_df.columns == header.lower().split(",")
    assert [dtype for _, dtype in trips_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        *["string"] * 3,
    ]
    assert collect_sorted(trips_df)[0] == (-2, 2.5, False, "2026-01-02", "5", None)


def test_infers_schema_per_file_and_reports_failed_files(spark, tmp_path):
    write_csv(tmp_path / "a" / "b" / "one.csv", "N,n,ok", "007,NULL,true", ',"",')
    write_csv(tmp_path / "a" / "two.csv", "n", "1.5", "", "2")
    write_csv(tmp_path / "bad.csv", "n,m", "1,2", "", "3,4")
    scan = scans.scan_files_inferred(spark, str(tmp_path))
    assert scan.failed_files == {("", "bad.csv"): 1}
    assert collect_sorted(scan.tables["a/b", "one.csv"]) == [
        (None, "", None),
        (7, "NULL", True),
    ]
    cells = collect_sorted(scans.unpivot_typed_cells(spark, scan.tables))
    assert len(cells) == 9 and cells[1] == (
        "a",
        "two.csv",
        1,
        "n",
        "double",
        None,
        1.5,
        None,
        None,
    )


def test_missing_daily_file_uses_fallback_unless_strict(spark, tmp_path, caplog):
    write_csv(tmp_path / "customer_address_20260501.csv", ADDRESS_HEADER)
    write_csv(
        tmp_path / "backlog.csv",
        ADDRESS_HEADER,
        address_record(1, street='"a\nb"'),
        "bad",
    )
    days = [date(2026, 5, 1), date(2026, 5, 2)]
    exact_match = (days[0], "customer_address_20260501.csv", "exact", 0)
    lenient_rows = collect_sorted(scans.scan_days(spark, str(tmp_path), days))
    assert lenient_rows == [exact_match, (days[1], "backlog.csv", "fallback", 2)]
    assert "falling back to backlog.csv" in caplog.text
    strict_rows = collect_sorted(
        scans.scan_days(spark, str(tmp_path), days, strict=True)
    )
    assert strict_rows == [exact_match, (days[1], None, "missing", 0)]
