"""Test the data quality audits against hand-computed results for ties, nulls and boundaries."""

from forecourt.quality import queries
from tests.by_hand import day

KEYWORDS = [
    "list_name list_pos keyword",
    ("city_prefix", 0, "JAKARTA"),
    ("city", 0, "BARAT"),
    ("city", 1, "BARAT DAYA"),
    ("city", 2, "UTARA"),
    ("province_prefix", 0, "JAWA"),
    ("province", 0, ""),
]


def test_primary_key_check(answer):
    actual = answer(
        queries.primary_key_check,
        customers=[
            "id name",
            (1, None),
            (1, None),
            (2, "a"),
            (2, "A"),
            (None, "x"),
            (None, "x"),
        ],
        sales=["vin", ("é1",), ("E1",), ("e1",), ("e1",), ("E1 ",)],
        drops=["id file_date", (7, "2026-03-01"), (7, "2026-03-02"), (8, "2026-03-01")],
        addresses=["id customer_id", (8, 1), (9, 1)],
    )
    assert actual == [
        ("address_drops", "7", 2, 1, False),
        ("address_drops", "8", 1, 1, True),
        ("customers_raw", "1", 2, 1, False),
        ("customers_raw", "2", 2, 2, False),
        ("sales_raw", "E1", 4, 3, False),
    ]


def test_column_contract_check(answer):
    prices = [" +1.000 ", str(2**63 - 1), str(2**63), "", None]
    actual = answer(
        queries.column_contract_check,
        sales=["vin price", *zip(["é" * 20, "V" * 21, "", None, None], prices)],
        drops=[
            "id customer_id address",
            (1, 1, "é" * 32_767 + "a"),
            (None, 1, "é" * 32_768),
        ],
    )
    assert (
        len(actual) == 18 + 10 + 1
        and ("customers_raw", "name", "max_length", 0, 0) in actual
    )
    assert [
        row for row in actual if row[1] in ("vin", "price", "address", "id") and row[3]
    ] == [
        ("address_drops", "address", "max_length", 1, 2),
        ("address_drops", "id", "not_null", 1, 2),
        ("sales_raw", "price", "not_null", 1, 5),
        ("sales_raw", "price", "type", 2, 5),
        ("sales_raw", "vin", "max_length", 1, 5),
        ("sales_raw", "vin", "not_null", 2, 5),
    ]


def test_orphan_references(answer):
    actual = answer(
        queries.orphan_references,
        customers=["id", (1,), (1,), (None,)],
        sales=["vin customer_id", ("a", 1), (None, 2), ("b", 2), ("b", None)],
        visits=["vin customer_id", ("A", 1), ("a ", 1), ("á", None), (None, 1)],
    )
    assert actual == [
        ("after_sales_raw", "vin", "A ", 1),
        ("after_sales_raw", "vin", "Á", 1),
        ("sales_raw", "customer_id", "2", 2),
    ]


def test_visit_sale_conflicts(answer):
    def select_conflict_flags(spark, source):
        conflicts_df = queries.visit_sale_conflicts(spark, source)
        return conflicts_df.select("service_ticket", "other_model", "before_sale")

    sales = [
        ("V", "Old", "2025-01-01", None),
        ("v", "Séri", "2025-02-01", "2025-02-02"),
    ]
    visits = [
        ("1", "SERI", "2025-02-01"),
        ("2", "Old", None),
        ("3", None, "2025-01-31"),
    ]
    assert answer(
        select_conflict_flags,
        sales=["vin model invoice_date created_at", *sales],
        visits=[
            "service_ticket model service_date vin",
            *[(*visit, "v") for visit in visits],
        ],
    ) == [("2", True, False), ("3", False, True)]


def test_collated_grouping(answer):
    actual = answer(
        queries.collated_grouping,
        sales=["model", ("éa",), ("éa",), ("EA ",), (None,)],
        visits=["model", ("Ea",), ("éa",), ("",)],
    )
    assert actual == [
        ("", "", 0, 1, 1, 1),
        ("EA ", "EA ", 1, 0, 1, 1),
        ("Ea", "Ea", 0, 1, 2, 4),
        ("éa", "Ea", 2, 1, 2, 4),
    ]


def test_column_profile(answer):
    rows = [
        (10, "a", "2026-01-01 08:00:00.5"),
        (9, "Z😀", "2026-01-01 08:00:00"),
        (9, None, None),
    ]
    actual = answer(queries.column_profile, customers=["id name created_at", *rows])
    assert [row[1:] for row in actual if row[0] == "customers_raw"] == [
        ("created_at", 3, 1, 2, "2026-01-01 08:00:00", "2026-01-01 08:00:00", None),
        ("dob", 3, 3, 0, None, None, None),
        ("id", 3, 0, 2, "9", "10", None),
        ("name", 3, 1, 2, "Z😀", "a", 2),
    ]
    assert ("sales_raw", "vin", 0, 0, 0, None, None, None) in actual


def test_dob_format_audit(answer):
    values = [
        None,
        " none",
        "",
        "nullable",
        "1990-1-2\t",
        "0001-01-01",
        "29/2/2000",
        "29/2/1900",
    ]
    assert answer(queries.dob_format_audit, customers=["dob", *zip(values)]) == [
        ("contains_token", 1, 0, None, None),
        ("dmy_slash", 1, 0, day("2000-02-29"), day("2000-02-29")),
        ("missing", 1, 0, None, None),
        ("null_token", 2, 1, None, None),
        ("unparsed", 1, 0, None, None),
        ("ymd_dash", 2, 1, day("0001-01-01"), day("1990-01-02")),
    ]


def test_missing_daily_files(answer):
    days = ["2026-03-01"] * 4 + ["2026-03-02", "2026-03-10"]
    actual = answer(queries.missing_daily_files, drops=["file_date", *zip(days)])
    assert [row[1:] for row in actual if row[0].day in (1, 2, 8, 9, 10)] == [
        (4, False, 0, None, None),
        (1, False, 0, 4.0, 0.25),
        (0, True, 6, 2.5, 0.0),
        (0, True, 7, 1.0, 0.0),
        (1, False, 0, None, None),
    ]


def test_late_arrivals(answer):
    created_timestamps = [
        "2025-01-31 23:59:59",
        "2025-02-01 00:00:00",
        "2025-01-27 10:00:00",
        None,
    ]
    actual = answer(
        queries.late_arrivals,
        sales=[
            "invoice_date created_at",
            *[("2025-01-31", ts) for ts in created_timestamps],
        ],
        drops=["created_at file_date", ("2025-03-05 23:00:00", "2026-03-05")],
    )
    assert actual == [
        ("address_drops", "2025-03", 1, 1, 1, 365, 365.0),
        ("sales_raw", "2025-01", 3, 1, 1, 1, -1.0),
    ]


def test_extract_keywords(answer):
    drops = [
        "id city province",
        (1, "barat daya\nbarat", None),
        (2, "utarabarat", "Jawa"),
    ]
    assert answer(queries.extract_keywords, drops=drops, keywords=KEYWORDS) == [
        (1, None, [], ["BARAT", "BARAT"], None, None, False),
        (2, None, [], ["UTARA", "BARAT"], ["JAWA"], [], True),
    ]


def test_unmapped_regions(answer):
    drops = [
        "customer_id city province file_date",
        (1, " barat", "Jawa", "2026-03-02"),
        (None, "Barat", " ", "2026-03-01"),
        (1, "Utara Jakarta", "Bali", "2026-03-03"),
    ]
    assert answer(queries.unmapped_regions, drops=drops, keywords=KEYWORDS) == [
        ("city", "BARAT", "base", 2, 1, day("2026-03-01")),
        ("province", "BALI", "both", 1, 1, day("2026-03-03")),
        ("province", "JAWA", "direction", 1, 1, day("2026-03-02")),
    ]


def test_sales_reconciliation(answer):
    dated_sales = [("M", "1.000")] * 3 + [
        ("M", "1000"),
        (None, "7"),
        (None, "7"),
        ("M", "Rp 5"),
    ]
    sales = [
        "model price invoice_date",
        *[(*s, "2025-01-31") for s in dated_sales],
        ("M", "9", None),
    ]
    assert answer(queries.sales_reconciliation, sales=sales) == [
        ("2025-01", 7, 3, 4, 14, 4000, 2, 2000),
        ("unknown", 1, 1, 0, 9, 0, 0, 0),
    ]


def test_price_outliers(answer):
    # The lower median of the eight prices is 30; 10 and 90 fall exactly on the outlier thresholds.
    sales = [("m", str(price)) for price in (9, 10, 20, 30, 31, 90, 91, 91)]
    sales += [("free", "0"), ("free", "0"), ("free", "500")]
    rows = ["model price invoice_date", *[(*sale, "2025-06-01") for sale in sales]]
    assert [row[1:] for row in answer(queries.price_outliers, sales=rows)] == [
        ("M", day("2025-06-01"), 9, 30, "low"),
        *[("M", day("2025-06-01"), 91, 30, "high")] * 2,
    ]


def test_csv_bad_records(answer):
    lines = [",", "2026-03-01 9:00:00,+1", "", "2026-02-30 9:00:00,NULL", '"",1', ",1,"]
    files = [(1, "daily", "a.csv", "Created_At,ID"), (2, "daily", "b.CSV", "id")]
    records = [
        (record_id, file_id, line)
        for record_id, line in enumerate(lines)
        for file_id in (1, 2)
    ]
    actual = answer(
        queries.csv_bad_records,
        files=["file_id folder file_name header_line", *files],
        records=["record_id file_id record_text", *records],
    )
    reasons = ["field_count", "id", "created_at", "field_count"]
    assert actual == [
        (n, "a.csv", reason, lines[n]) for n, reason in enumerate(reasons, start=2)
    ]


def test_csv_inferred_schema(answer):
    lines = ["007,1,TRUE,1.5,", f',{2**63},false,"",', "x,x"]
    actual = answer(
        queries.csv_inferred_schema,
        files=[
            "file_id folder file_name header_line",
            (1, "any", "a.csv", "A,b,c,d,e"),
        ],
        records=[
            "record_id file_id record_text",
            *[(n, 1, line) for n, line in enumerate(lines)],
        ],
    )
    assert [row[2:] for row in actual] == [
        (1, "a", "bigint", 1, 1),
        (2, "b", "double", 2, 0),
        (3, "c", "boolean", 2, 0),
        (4, "d", "string", 2, 0),
        (5, "e", "string", 0, 2),
    ]


def test_directory_scan(answer):
    files = [
        (1, "f", "customers_raw.2.csv", "ID,name,dob,created_at"),
        (2, "f", "customers_raw.csv", "x,name, id,x"),
        (3, "f", "notes.txt", "x"),
    ]
    actual = answer(
        queries.directory_scan,
        files=["file_id folder file_name header_line", *files],
        records=["record_id file_id record_text", (1, 2, "")],
    )
    assert [row[3:] for row in actual] == [
        (["id", "name", "dob", "created_at"], 0, [], [], True),
        (
            ["x", "name", " id", "x"],
            1,
            ["id", "dob", "created_at"],
            ["x", " id", "x"],
            False,
        ),
    ]
