from datetime import date, datetime

import pytest
from forecourt.plans.sales import build_monthly_sales
from forecourt.session import create_small_df
from tests.helpers import (
    ADDRESS_SCHEMA,
    RAW_CUSTOMER_SCHEMA,
    RAW_SALE_SCHEMA,
    VISIT_SCHEMA,
    collect_sorted,
)

EARLIER = datetime(2026, 1, 1)
LATER = datetime(2026, 5, 1)


@pytest.fixture
def sales(spark):
    def build(*rows):
        """Build raw sales from (month in 2025, model, price) tuples with an optional creation time."""
        records = [
            (
                "V",
                1,
                model,
                month and date(2025, month, 15),
                price,
                *(created_at or [None]),
            )
            for month, model, price, *created_at in rows
        ]
        return create_small_df(spark, records, RAW_SALE_SCHEMA)

    return build


@pytest.fixture
def odd_sources(spark):
    def build(*extra_visits):
        """Build synthetic sources with null keys, duplicate rows and an unknown customer ID."""
        day = date(2025, 1, 1)
        visits = [
            *[("T1", "Á", 1, day, EARLIER)] * 2,
            (None, "a", 1, day, None),
            ("T2", "B", 2, day, None),
            ("T3", "STRANGER", 99, day, None),
            ("T4", None, 1, day, None),
            ("T5", "C", None, day, None),
            ("T6", "D", 1, None, None),
            *extra_visits,
        ]
        visits = [(*visit[:3], "M", visit[3], "TYRE", visit[4]) for visit in visits]
        customers = [(1, "Ayu"), (1, "Ayu"), (2, "Bayu"), (2, None), (None, "Citra")]
        return (
            create_small_df(spark, visits, VISIT_SCHEMA),
            create_small_df(
                spark, [(*row, None, None) for row in customers], RAW_CUSTOMER_SCHEMA
            ),
            create_small_df(spark, [(1, 2, "HOME", None, None, None)], ADDRESS_SCHEMA),
        )

    return build


def test_total_sales_tolerates_partial_sum_outside_bigint_range(sales):
    sales_df = sales(
        (1, "A", str(-(2**63))), (1, "A", "-5"), (1, "A", "10")
    ).coalesce(1)
    assert collect_sorted(build_monthly_sales(sales_df, LATER), "total_sales") == [
        -(2**63) + 5
    ]
