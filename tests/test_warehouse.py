from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from forecourt.errors import RejectedDataError
from forecourt.schemas import LOAD_ID, WAREHOUSE_TABLES, Field, Table
from forecourt.session import create_small_df
from forecourt.sources.warehouse import Warehouse
from tests.helpers import SimulatedCrash, collect_sorted

STOCK = Table(
    "stock",
    (Field("part", "string", max_chars=5), Field("units", "bigint", required=False)),
    key=("part",),
)
DELIVERIES = replace(STOCK, name="deliveries", partition=LOAD_ID)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, "part string, units int")


def test_create_is_idempotent_and_uses_declared_schema(warehouse, rows):
    warehouse.upsert(STOCK, rows(("a", 1)))
    warehouse.create(STOCK, *WAREHOUSE_TABLES)
    assert collect_sorted(warehouse.read(STOCK)) == [("a", 1)]
    for table in (STOCK, *WAREHOUSE_TABLES):
        assert warehouse.read(table).dtypes == [(f.name, f.type) for f in table.fields]


def test_tables_can_be_queried_with_sql_from_another_session(spark, tmp_path, rows):
    warehouse = Warehouse(spark, "sql_access", str(tmp_path / "the dealer's data"))
    warehouse.append(DELIVERIES, rows(("a", 1)), "it's 100%/odd")
    actual = spark.newSession().sql("SELECT * FROM sql_access.deliveries")
    assert collect_sorted(actual) == [("a", 1, "it's 100%/odd")]
    assert warehouse.partitions(DELIVERIES) == {"it's 100%/odd"}
    assert warehouse.unused_folders(DELIVERIES) == []


def test_append_is_idempotent_per_load_id(warehouse, rows):
    assert warehouse.append(DELIVERIES, rows(("a", 1), ("b", None)), "first") == 2
    assert warehouse.append(DELIVERIES, rows(("a", 1), ("b", None)), "first") == 0
    assert (
        warehouse.append(DELIVERIES, rows(("a ", 3)).select("units", "part"), "second")
        == 1
    )
    assert collect_sorted(warehouse.read(DELIVERIES)) == [
        ("a", 1),
        ("a ", 3),
        ("b", None),
    ]


def test_republishing_load_preserves_original_rows(warehouse, rows):
    warehouse.append(DELIVERIES, rows(("a", 1)), "first")
    empty_df = warehouse.read(DELIVERIES).filter("false")
    warehouse.publish(warehouse.stage(DELIVERIES, empty_df), "first")
    assert collect_sorted(warehouse.read(DELIVERIES)) == [("a", 1)]


def test_constraint_violation_rejects_entire_load(warehouse, rows):
    warehouse.append(DELIVERIES, rows(("é", 1)), "first")
    violations = {
        "E": "already stored",
        "OK": "repeated",
        None: "not_null",
        "longer": "max_length",
    }
    for part, message in violations.items():
        with pytest.raises(RejectedDataError, match=message):
            warehouse.append(DELIVERIES, rows(("ok", 1), (part, 2)), "second")
    assert collect_sorted(warehouse.read(DELIVERIES)) == [("é", 1)]


def test_upsert_inserts_updates_and_never_deletes(warehouse, rows):
    warehouse.upsert(STOCK, rows(("a", 1), ("bé", 2), ("c", 3)))
    for _ in range(2):
        assert warehouse.upsert(STOCK, rows(("BE", 5), ("c", None), ("d", 4))) == 4
        assert collect_sorted(warehouse.read(STOCK)) == [
            ("a", 1),
            ("bé", 5),
            ("c", None),
            ("d", 4),
        ]


def test_exact_key_is_case_sensitive(warehouse, rows):
    assert (
        warehouse.upsert(replace(STOCK, exact_key=True), rows(("a", 1), ("A", 2))) == 2
    )


def test_failed_upsert_leaves_table_unchanged(warehouse, rows):
    warehouse.upsert(STOCK, rows(("a", 1)))
    with pytest.raises(Exception, match="more than once"):
        warehouse.upsert(STOCK, rows(("b", 1), ("B", 2)))
    with pytest.raises(RejectedDataError):
        warehouse.upsert(STOCK, rows(("a", 2), (None, 2)))
    assert collect_sorted(warehouse.read(STOCK)) == [("a", 1)]


def test_replace_can_rewrite_table_with_new_column_types(warehouse, rows):
    warehouse.append(DELIVERIES, rows(("a", 1)), "first")
    warehouse.append(DELIVERIES, rows(), "empty")
    cast_df = warehouse.read_stored(DELIVERIES).withColumn(
        "units", F.col("units").cast("string")
    )
    warehouse.replace(DELIVERIES, cast_df)
    assert collect_sorted(warehouse.read(DELIVERIES)) == [("a", "1")]
    assert warehouse.partitions(DELIVERIES) == {"first", "empty"}


def test_append_rejects_schema_mismatch(warehouse, rows):
    warehouse.replace(DELIVERIES, rows(("a", 1)).withColumn("units", F.lit("1.000")))
    with pytest.raises(RejectedDataError, match="units"):
        warehouse.append(DELIVERIES, rows(("b", 2)), "typed")
    assert collect_sorted(warehouse.read(DELIVERIES)) == [("a", "1.000")]


def test_replace_backs_up_managed_table(spark, warehouse, rows):
    rows(("old", 1)).write.saveAsTable(warehouse.qualified(DELIVERIES))
    warehouse.replace(DELIVERIES, rows(("new", 1)))
    names = sorted(table.name for table in spark.catalog.listTables(warehouse.database))
    parts = [
        collect_sorted(warehouse.read(DELIVERIES.named(name)), "part") for name in names
    ]
    assert parts == [["new"], ["old"]]


@pytest.mark.parametrize(
    "statement, survivor",
    [("CREATE TABLE", "old"), (" ADD ", "old"), ("RENAME", "new")],
)
def test_interrupted_replace_recovers_to_consistent_table(
    spark, warehouse, rows, monkeypatch, statement, survivor
):
    warehouse.replace(DELIVERIES, rows(("old", 1)))
    original_sql = spark.sql

    def crash_on_statement(query):
        if statement in query:
            raise SimulatedCrash
        return original_sql(query)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(spark, "sql", crash_on_statement)
        warehouse.replace(DELIVERIES, rows(("new", 1)))
    restarted = Warehouse(spark, warehouse.database)
    restarted.create(DELIVERIES)
    assert collect_sorted(restarted.read(DELIVERIES)) == [(survivor, 1)]
    restarted.replace(DELIVERIES, rows(("next", 1)))
    assert collect_sorted(restarted.read(DELIVERIES)) == [("next", 1)]


def test_unused_folders_match_replaced_partitions(warehouse, rows):
    partitioned_table = replace(STOCK, partition="part")
    warehouse.replace_partitions(partitioned_table, rows(("a", 1), ("b", 1)))
    original_files = set(warehouse.read(partitioned_table).inputFiles())
    assert warehouse.replace_partitions(
        partitioned_table, rows(("b", 2), ("c", 2))
    ) == ["b", "c"]
    assert collect_sorted(warehouse.read(partitioned_table)) == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
    ]

    (replaced_file,) = original_files - set(
        warehouse.read(partitioned_table).inputFiles()
    )
    (unused_folder,) = warehouse.unused_folders(partitioned_table)
    assert replaced_file.split("/")[-3:-1] == unused_folder.split("/")[-2:]
