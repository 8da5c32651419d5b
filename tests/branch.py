"""Test data for a fictional branch: three exports, a daily address file and the expected marts."""

from pathlib import Path

from tests.helpers import write_landing_file, write_csv

EXPORT_FILES = {
    "customers_raw.csv": [
        "ID,Name,dob,created_at",
        "11,Ayu,1991-02-03,2024-01-05 8:00:00",
        "12,Bayu,1985/12/24,2024-01-06 10:00:00",
        "13,Citra,05/06/1979,2024-01-07 9:30:00",
        '14,"PT Contoh, Tbk",Kosong,2024-01-08 16:45:00',
    ],
    "sales_raw.csv": [
        "vin,customer_id,model,invoice_date,price,created_at",
        "AAA1,11,LINTAS,2024-02-01,250.000.000,2024-02-01 9:00:00",
        "BBB2,12,GUNUNG,2024-02-29,400.000.001,2024-02-29 9:00:00",
        "CCC3,14,Lintas,2024-07-10,300.000.000,2024-07-10 9:00:00",
        "DDD4,14,LINTAS,2024-07-11,300.000.000,2024-07-11 9:00:00",
    ],
    "after_sales_raw.csv": [
        "service_ticket,vin,customer_id,model,service_date,service_type,created_at",
        "W1,AAA1,11,LINTAS,2024-08-01,ROUTINE,2024-08-01 7:15:00",
        "W2,AAA1,11,LINTAS,2024-11-01,TYRE,2024-11-01 7:15:00",
        "W3,ZZZ9,13,GUNUNG,2025-01-02,REPAIR,2025-01-02 7:15:00",
    ],
}

EXPECTED_SALES_MART = [
    ("2024-02", "HIGH", "GUNUNG", 400_000_001),
    ("2024-02", "LOW", "LINTAS", 250_000_000),
    ("2024-07", "MEDIUM", "LINTAS", 600_000_000),
]
EXPECTED_SERVICE_MART = [
    ("2024", "AAA1", "Ayu", "JL. BARU 2, RT 1", 2, "LOW"),
    ("2025", "ZZZ9", "Citra", None, 1, "LOW"),
]


def write_exports(folder: Path, extra_lines: dict[str, list[str]] | None = None) -> str:
    """Write the export CSVs, plus any extra lines or files, and return the folder path."""
    extra_lines = extra_lines or {}
    for name in EXPORT_FILES | extra_lines:
        write_csv(
            folder / name, *EXPORT_FILES.get(name, []), *extra_lines.get(name, [])
        )
    return str(folder)


def write_sample_address_file(feed) -> None:
    write_landing_file(
        feed,
        "20260301",
        "1,11,Jl. Lama 1,Bekasi,Jawa Barat,2026-03-01 9:00:00",
        '2,11,"Jl. Baru 2, RT 1",Kota Jakarta Timur,DKI Jakarta,2020-01-01 9:00:00',
    )
