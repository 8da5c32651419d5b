"""Report tests with hand-computed expected results, covering ties, nulls and boundaries."""

from collections import defaultdict
from itertools import product

from forecourt.reports import queries
from tests.by_hand import day, parse_timestamp


def test_sales_by_province(answer):
    sales = [
        (1, "250.000.000"),
        (1, "250000001"),
        (2, "400000000"),
        (None, "400000001"),
        (1, "?"),
    ]
    actual = answer(
        queries.sales_by_province,
        sales=[
            "customer_id price invoice_date",
            *[(*sale, "2025-01-31") for sale in sales],
        ],
        addresses=[
            "id customer_id province",
            (1, 1, "A"),
            (4, 1, "B"),
            (2, 2, "A"),
            (3, 2, ""),
        ],
    )
    assert actual == [
        ("2025-01", "B", 2, 1, 500_000_001, 250_000_000, 250_000_001, 0),
        ("2025-01", "UNKNOWN", 2, 1, 800_000_001, 0, 400_000_000, 400_000_001),
    ]


def test_sales_monthly_trend(answer):
    sales = [
        "model invoice_date price",
        ("a", "2024-01-31", "3"),
        ("A", "2024-12-01", "5"),
        ("A", "2025-01-01", "2"),
        ("B", "2025-01-01", "2"),
        ("A", "2025-03-01", "0"),
    ]
    assert answer(queries.sales_monthly_trend, sales=sales) == [
        ("A", "2024-01", 3, 0, 0, 3, 1.0, 1),
        ("A", "2024-12", 5, 0, 0, 8, 1.0, 1),
        ("A", "2025-01", 2, 5, 3, 2, 0.5, 1),
        ("A", "2025-03", 0, 0, 0, 2, None, 1),
        ("B", "2025-01", 2, 0, 0, 2, 0.5, 1),
    ]


def test_sales_subtotals(answer):
    sales = [(1, "all", "2024-12-31", "1"), (1, "ALL", "2025-01-01", "2")]
    sales += [(2, None, "2025-01-01", "4")]
    actual = answer(
        queries.sales_subtotals, sales=["customer_id model invoice_date price", *sales]
    )
    assert actual == [
        (year, price_class, model, *totals)
        for year, *totals in (("2024", 1, 1, 1), ("2025", 1, 2, 1), ("all", 2, 3, 1))
        for price_class in ("LOW", "all")
        for model in ("ALL", "all")
    ]
    assert answer(queries.sales_subtotals) == []


def test_sales_subtotals_count_distinct_buyers(answer):
    prices = {"LOW": 1, "HIGH": 400_000_001}
    cells = list(product(("2024", "2025"), prices, "AB"))
    # One buyer per subset of cube cells, plus a sale with a null buyer in every cell.
    purchases = [
        (n, cell) for n in range(256) for bit, cell in enumerate(cells) if n >> bit & 1
    ]
    purchases += [(None, cell) for cell in [*cells, ("2023", "LOW", "C")]] + purchases[
        :9
    ]
    groups = defaultdict(list)
    for buyer, cell in purchases:
        for key in product(*[(value, "all") for value in cell]):
            groups[key].append((buyer, prices[cell[1]]))
    sales = [
        (n, model, f"{year}-06-01", str(prices[band]))
        for n, (year, band, model) in purchases
    ]
    actual = answer(
        queries.sales_subtotals, sales=["customer_id model invoice_date price", *sales]
    )
    assert actual == [
        (
            *key,
            len(rows),
            sum(price for _, price in rows),
            len(dict(rows).keys() - {None}),
        )
        for key, rows in sorted(groups.items())
    ]


def test_service_due_list(answer):
    # 2 November 2025 is 180 days before 1 May 2026.
    visits = [("a", 1, "2025-11-02"), ("A", 1, "2026-05-02"), ("B", 1, "2025-11-03")]
    actual = answer(
        queries.service_due_list,
        sales=[
            "vin customer_id invoice_date",
            ("A", 2, "2025-11-02"),
            ("C", 9, "2025-11-01"),
        ],
        visits=["vin customer_id service_date", *visits, ("C", None, "2026-04-01")],
        customers=["id name", (2, "Ayu"), (2, "Bayu"), (2, None)],
        addresses=[
            "id customer_id address city",
            (1, 2, "OLD", "X"),
            (2, 2, None, "Y"),
        ],
    )
    assert actual == [
        ("A", 2, day("2025-11-02"), 180, "Bayu", None, "Y"),
        ("C", 9, day("2025-11-01"), 181, None, None, None),
    ]


def test_service_intervals(answer):
    visits = [("a", 1, "2025-01-01"), ("A", 2, "2025-01-01"), ("A", None, "2025-01-02")]
    visits += [("A", 1, "2025-01-06"), ("A ", None, "2025-01-01"), ("A", 3, None)]
    assert answer(
        queries.service_intervals, visits=["vin customer_id service_date", *visits]
    ) == [
        ("A", 3, day("2025-01-01"), day("2025-01-06"), 1, 4, 2.5, 2),
        ("A ", 1, day("2025-01-01"), day("2025-01-01"), None, None, None, 0),
    ]


def test_priority_transitions(answer):
    counts = {("a", 2022): 4, ("A", 2023): 5, ("B", 2022): 10, ("B", 2025): 11}
    visits = [
        ("T", vin, f"{year}-06-01")
        for (vin, year), n in counts.items()
        for _ in range(n)
    ]
    rows = ["service_ticket vin service_date", *visits, (None, "A", "2026-01-01")]
    assert answer(queries.priority_transitions, visits=rows) == [
        ("2023", "LOW", "MED", 1),
        ("2023", "MED", "NONE", 1),
        ("2024", "MED", "NONE", 1),
        ("2025", "NONE", "HIGH", 1),
    ]


def test_service_retention(answer):
    visits = [
        ("A", "2021-01-01"),
        ("a", "2021-12-31"),
        ("B", "2021-01-30"),
        ("B", "2022-01-31"),
    ]
    actual = answer(
        queries.service_retention,
        sales=[
            "vin invoice_date",
            ("A", "2021-01-01"),
            ("a", "2021-06-01"),
            ("B", "2021-01-31"),
        ],
        visits=[
            "vin service_date",
            *visits,
            ("A", "2022-01-01"),
            ("UNSOLD", "2021-05-01"),
        ],
    )
    assert actual == [("2021-01", 1, 2, 1, 0.5), ("2021-01", 2, 2, 2, 1.0)]


def test_top_service_customers(answer):
    visits = [(customer, "t", None) for customer in range(1, 13)]
    visits += [(11, "T", "V"), (12, "U", "v"), (12, "U", "V"), (5, None, "V")]
    rows = [
        "customer_id service_ticket vin service_date",
        *[(*v, "2025-01-01") for v in visits],
    ]
    assert answer(queries.top_service_customers, visits=rows) == [
        ("2025", "UNKNOWN", 1, 12, 2, 1),
        *[
            ("2025", "UNKNOWN", customer + 1, customer, 1, 0)
            for customer in range(1, 10)
        ],
    ]


def test_customer_overview(answer):
    sales = [(1, "v", "1.000", "2025-02-01")] * 2
    sales += [(1, "V", "?", "2025-01-01"), (9, "W", "5", None)]
    customers = [(1, "Zed", None), (1, "Ayu", "2020-01-01"), (2, None, None)]
    actual = answer(
        queries.customer_overview,
        customers=["id name created_at", *customers],
        addresses=["id customer_id city", (2, 1, "NEW"), (1, 1, "OLD")],
        sales=["customer_id vin price invoice_date", *sales],
        visits=[
            "customer_id service_ticket service_date",
            (1, "t", None),
            (1, None, "2025-03-01"),
        ],
    )
    assert actual == [
        (1, "Ayu", "NEW", 1, 2000, day("2025-01-01"), 1, day("2025-03-01")),
        (2, None, None, 0, 0, None, 0, None),
    ]


def test_address_history(answer):
    rows = [
        (1, "A", None),
        (2, "A", "2025-06-01"),
        (3, None, "2025-01-01"),
        (4, "A", "2025-09-01"),
    ]
    addresses = ["id address created_at customer_id", *[(*row, 7) for row in rows]]
    june = parse_timestamp("2025-06-01")
    september = parse_timestamp("2025-09-01")
    assert answer(queries.address_history, addresses=addresses) == [
        (7, 1, 1, "A", None, None, 2, None, june, False),
        (7, 2, 3, None, None, None, 1, june, september, False),
        (7, 3, 4, "A", None, None, 1, september, None, True),
    ]


def test_province_moves(answer):
    rows = [(1, province) for province in ("A", "", "B", None, "B", "A", "B")] + [
        (2, "A"),
        (2, "a"),
    ]
    addresses = ["id customer_id province", *[(n, *row) for n, row in enumerate(rows)]]
    assert answer(queries.province_moves, addresses=addresses) == [
        ("A", "B", 2, 1, 1),
        ("A", "a", 1, 1, 1),
        ("B", "A", 1, 1, -1),
    ]


def test_sales_address_as_of(answer):
    addresses = [(1, 1, "X", "2025-01-10 23:59:59"), (2, 1, "Y", "2025-03-01")]
    addresses += [
        (3, 1, None, "2025-02-01"),
        (4, 2, "Z", "2025-01-01"),
        (5, 2, "NEVER", None),
    ]
    sale_dates = ["2025-01-09", "2025-01-10", "2025-04-01", None]
    actual = answer(
        queries.sales_address_as_of,
        sales=[
            "customer_id invoice_date",
            *[(1, d) for d in sale_dates],
            *[(2, "2025-04-01")] * 2,
        ],
        addresses=["id customer_id city created_at", *addresses],
    )
    assert [row[1:] for row in actual] == [
        (1, None, None, None, None, None),
        (1, day("2025-01-09"), None, None, None, None),
        (1, day("2025-01-10"), 1, "X", None, True),
        (1, day("2025-04-01"), 3, None, None, False),
        *[(2, day("2025-04-01"), 4, "Z", None, True)] * 2,
    ]


def test_vehicle_ownership_history(answer):
    visits = [
        (1, 1),
        (9, 2),
        (9, 2),
        (1, 3),
        (2, 3),
        (2, 4),
        (1, 5),
        (None, 6),
        (None, 7),
    ]
    actual = answer(
        queries.vehicle_ownership_history,
        sales=["vin customer_id invoice_date", ("v", 1, "2025-01-01")],
        visits=[
            "vin customer_id service_date",
            *[("V", c, f"2025-01-0{d}") for c, d in visits],
        ],
    )
    assert [(*row[1:3], row[3].day, row[4].day, *row[5:]) for row in actual] == [
        (1, 1, 1, 3, 2, True, False),
        (2, 2, 3, 4, 2, False, False),
        (3, 1, 5, 5, 1, False, True),
    ]
