from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from forecourt.errors import RejectedDataError
from forecourt.jobs import cleaning, merges
from forecourt.schemas import ADDRESSES, CUSTOMERS, SALES
from forecourt.session import create_small_df
from forecourt.sources.dictionary import INDONESIA_DICTIONARY
from tests.helpers import (
    ADDRESS_SCHEMA,
    RAW_CUSTOMER_SCHEMA,
    RAW_SALE_SCHEMA,
    collect_sorted,
)


def raw_sales(spark, *prices):
    return create_small_df(
        spark, [("V", 1, "M", None, p, None) for p in prices], RAW_SALE_SCHEMA
    )


def raw_customers(spark, *birth_dates):
    return create_small_df(
        spark, [(1, "Ayu", d, None) for d in birth_dates], RAW_CUSTOMER_SCHEMA
    )


def test_cleaning_is_idempotent(spark, warehouse):
    warehouse.replace(SALES, raw_sales(spark, "1.000", "1.000", "-5", None))
    warehouse.replace(CUSTOMERS, raw_customers(spark, " 4/3/1987", "kosong"))
    for _ in range(2):
        reports = cleaning.clean_raw_tables(warehouse)
        assert [(r.status, r.rows_cleaned) for r in reports] == [
            ("replaced", 4),
            ("replaced", 2),
        ]
        assert collect_sorted(warehouse.read(SALES), "price") == [None, -5, 1000, 1000]
        assert collect_sorted(warehouse.read(CUSTOMERS), "dob") == [
            None,
            date(1987, 3, 4),
        ]


def test_unparseable_price_raises_unless_lenient(spark, warehouse):
    warehouse.replace(SALES, raw_sales(spark, "1.000", "Rp 5", None))
    with pytest.raises(RejectedDataError, match="1 values"):
        cleaning.clean_sales(warehouse)
    assert collect_sorted(warehouse.read(SALES), "price") == [None, "1.000", "Rp 5"]
    assert cleaning.clean_sales(warehouse, lenient=True).unreadable == 1
    assert collect_sorted(warehouse.read(SALES), "price") == [None, None, 1000]


def test_cleaning_failure_is_isolated_per_table(spark, warehouse):
    warehouse.replace(SALES, raw_sales(spark, "1").withColumn("price", F.lit(12.5)))
    warehouse.replace(CUSTOMERS, raw_customers(spark, "1987-03-04"))
    sales_report, customers_report = cleaning.clean_raw_tables(warehouse)
    assert (sales_report.status, customers_report.status) == ("failed", "replaced")
    assert "not double" in sales_report.error
    assert collect_sorted(warehouse.read(SALES), "price") == [12.5]


def test_cleaning_skips_empty_table(spark, warehouse):
    warehouse.replace(SALES, raw_sales(spark))
    assert cleaning.clean_sales(warehouse).status == "skipped"
    assert dict(warehouse.read(SALES).dtypes)["price"] == "string"


def test_restandardize_preserves_rows_and_load_ids(spark, warehouse):
    rows = [
        (1, 1, " as it was ", "JAKSEL", None, None),
        (2, 1, None, "BEKASI", "JAWA BARAT", None),
    ]
    warehouse.append(ADDRESSES, create_small_df(spark, rows, ADDRESS_SCHEMA), "march")
    changes_df = cleaning.restandardize_addresses(warehouse, INDONESIA_DICTIONARY)
    assert collect_sorted(changes_df) == [
        (1, 1, "JAKSEL", "JAKARTA SELATAN", None, None)
    ]
    assert collect_sorted(warehouse.read_stored(ADDRESSES)) == [
        (1, 1, " as it was ", "JAKARTA SELATAN", None, None, "march"),
        (*rows[1], "march"),
    ]


def test_retried_sales_batch_is_not_double_counted(spark, warehouse):
    newer_row = ("v1", 1, "CORRECTED", None, None, datetime(2026, 2, 1))
    older_row = ("V1", 1, "ORIGINAL", None, "1.000", datetime(2026, 1, 1))
    for batch_id, row in [
        ("first", newer_row),
        ("second", older_row),
        ("second", older_row),
    ]:
        merges.merge_sales(
            warehouse, create_small_df(spark, [row], RAW_SALE_SCHEMA), batch_id
        )
    assert collect_sorted(warehouse.read(merges.CURRENT_SALES)) == [
        ("V1", *newer_row[1:], 2)
    ]
