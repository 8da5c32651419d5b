"""Generate a deliberately corrupted copy of the sample tables as synthetic test data.

The copy has nulls in every nullable column, duplicate rows, hot keys that cover a third of a
table, and hand-written edge cases.
"""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NON_NULL_COLUMNS = {
    "customers_raw": (),
    "sales_raw": (),
    "after_sales_raw": (),
    "customer_address": ("id", "customer_id"),
    "address_drops": ("file_date", "id", "customer_id"),
}
TABLES_WITH_DUPLICATES = ("customers_raw", "sales_raw", "after_sales_raw")
HOT_VALUES = {
    "customers_raw": [{"name": "Budi  contoh", "dob": "1/2/1980"}],
    "sales_raw": [{"customer_id": 7}, {"vin": "HOT0000VIN"}],
    "after_sales_raw": [{"customer_id": 7}, {"vin": "hot0000vin"}],
    "customer_address": [
        {"customer_id": 7},
        {"address": "JL. RAMAI 1", "city": "GIRAN LOR"},
    ],
    "address_drops": [{"customer_id": 7}],
}

_END_OF_MONTH_TIMESTAMP = datetime(2026, 4, 30, 23, 59, 59, 999_999)
_DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30)
_LEAP_DAY = date(2024, 2, 29)
EXTRA_ROWS = {
    "customers_raw": [
        (2**62, "", "0001-1-1", _END_OF_MONTH_TIMESTAMP),
        (2**62, "\U0001f697", "31/12/9999", _END_OF_MONTH_TIMESTAMP),
        (-1, "Zoë", "0000-01-01", None),
    ],
    "sales_raw": [
        ("", -1, "", _LEAP_DAY, "+5", _END_OF_MONTH_TIMESTAMP),
        ("é1", 2**62, "Sèlvano", _LEAP_DAY, " 250.000.001 ", _DST_GAP_TIMESTAMP),
        ("E1", 2**62, "SELVANO", _LEAP_DAY, "400.000.000", _DST_GAP_TIMESTAMP),
        ("E2", 7, "all", date(1999, 12, 31), "\t1", None),
        ("E3", 7, "all", date(1999, 12, 31), "-0", None),
    ],
    "after_sales_raw": [
        ("", "", -1, "", _LEAP_DAY, "", _END_OF_MONTH_TIMESTAMP),
        ("T-é", "é1", 2**62, "X", _LEAP_DAY, "repair", _END_OF_MONTH_TIMESTAMP),
        ("t-E", "E1", -1, "X", _LEAP_DAY, "Warranty", None),
        (None, "E4", 7, "X", date(1999, 12, 31), None, None),
    ],
    "customer_address": [
        (-5, 2**62, "", " selkid\n", "", _DST_GAP_TIMESTAMP),
        (2**63 - 1, 2**62, None, "", None, None),
    ],
    "address_drops": [
        (-6, -1, '"', "a.b\nlor", "\\", _DST_GAP_TIMESTAMP, date(2026, 5, 20)),
        (-7, -1, "\r\n", "AXB LOR", ",", _END_OF_MONTH_TIMESTAMP, date(2026, 5, 20)),
    ],
    "region_keywords": [
        ("city_prefix", 20, "A.B"),
        ("city_prefix", 21, ""),
        ("city", 9, "LOR"),
        ("district", 0, "GIRAN"),
    ],
    "city_abbreviations": [("AXB LOR", "A.B KIDUL")],
    "landing_files": [
        (901, "daily", "odd [1] 100%+.csv", "City,ID"),
        (902, "daily", "odd2.csv", "id,created_at"),
        (903, "init_odd", "customers_raw.csv", "name,id,created_at"),
        (904, "init_unknown", "parts.csv", "part"),
    ],
    "landing_records": [
        (-1, 901, '"a,""b""\r\n",+007'),
        (-2, 901, '"",'),
        (-3, 902, '"",2026-01-01 1:00:00'),
        (-4, 902, "1,2026-02-30 1:00:00"),
        (-5, 902, "1,2026-01-01 1:00:00.5"),
        (-6, 902, "1,,"),
        (-7, 903, '"",1,2026-01-01 1:00:00'),
        (-8, 904, "wheel"),
    ],
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> Path:
    rng = random.Random(1)
    for name, extra_rows in EXTRA_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        nullable_columns = [
            c for c in table.column_names if c not in NON_NULL_COLUMNS.get(name, [c])
        ]
        for row in rows:
            for hot_values in HOT_VALUES.get(name, ()):
                if rng.random() < 1 / 3:
                    row.update(hot_values)
            row.update(
                {column: None for column in nullable_columns if rng.random() < 0.03}
            )
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rows += [dict(zip(table.column_names, row)) for row in extra_rows]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return target_dir
