"""Helpers for building test inputs and comparing results. All people and places are fictional."""

from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from forecourt.schemas import ADDRESSES
from forecourt.session import create_small_df

ADDRESS_HEADER = ",".join(ADDRESSES.columns)
ADDRESS_SCHEMA = (
    "id bigint, customer_id bigint, address string, city string, province string,"
    " created_at timestamp_ntz"
)
RAW_CUSTOMER_SCHEMA = "id bigint, name string, dob string, created_at timestamp_ntz"
RAW_SALE_SCHEMA = (
    "vin string, customer_id bigint, model string, invoice_date date, price string,"
    " created_at timestamp_ntz"
)
VISIT_SCHEMA = (
    "service_ticket string, vin string, customer_id bigint, model string, service_date date,"
    " service_type string, created_at timestamp_ntz"
)


class SimulatedCrash(BaseException):
    """Simulates a process crash. No exception handler in the library catches it."""


def row_multiset(df, *columns) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_sorted(df, *columns) -> list:
    """Collect the rows as sorted tuples, nulls first. Return scalars if one column is given."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_physical_plan(df) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator counting rows read by all later actions."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def evaluate_column_function(spark, function, values, data_type="string") -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_small_df(spark, enumerate(values), f"position int, value {data_type}")
    # The shuffle keeps the optimizer from evaluating the expression without generating code.
    results = dict(
        df.repartition(1).select("position", function(F.col("value"))).collect()
    )
    return [results[position] for position in range(len(values))]


def assert_maps(spark, function, cases: dict, data_type="string") -> None:
    assert (
        dict(
            zip(
                cases, evaluate_column_function(spark, function, list(cases), data_type)
            )
        )
        == cases
    )


def write_csv(path, *lines: str, ending: str = "\r\n") -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(ending.join(lines).encode())


def write_landing_file(feed, day: str, *records: str) -> None:
    write_csv(
        f"{feed.landing_folder}/customer_address_{day}.csv", ADDRESS_HEADER, *records
    )


def address_record(id_, customer_id=1, street="Jl. Contoh 1") -> str:
    return f"{id_},{customer_id},{street},Bekasi,Jawa Barat,2026-03-01 9:00:00"


def file_names(directory) -> list[str]:
    return sorted(path.name for path in Path(directory).glob("[!.]*"))


def crash_on_call(monkeypatch, target, method_name: str, call_number: int = 1) -> None:
    """Patch a method so that its nth call raises :class:`SimulatedCrash` instead of running."""
    original = getattr(target, method_name)
    call_counter = iter(range(1, 1_000_000))

    def call_or_crash(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, call_or_crash)


def connect_duckdb(source_dir):
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_equals_sql(result, sql: str, source_dir) -> None:
    """Assert that an Arrow table matches the columns, types and rows of a DuckDB query."""
    connection = connect_duckdb(source_dir)
    actual = connection.from_arrow(result)
    expected = connection.sql(sql)
    assert dict(zip(actual.columns, actual.types)) == dict(
        zip(expected.columns, expected.types)
    )
    assert actual.columns == expected.columns

    def normalize_value(value):
        if isinstance(value, float):
            return f"{value:.9g}"
        return tuple(value) if isinstance(value, list) else value

    actual_rows, expected_rows = (
        Counter(tuple(map(normalize_value, row)) for row in relation.fetchall())
        for relation in (actual, expected)
    )
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus {extra[:3]}, missing {missing[:3]}"
