"""Test physical plan properties that affect scalability but are not visible in query results."""

import re

import pytest

from forecourt.cli import QUERIES
from forecourt.periods import AS_OF
from forecourt.plans.sales import build_monthly_sales
from forecourt.session import configured
from forecourt.sources.tables import Tables
from tests.helpers import get_physical_plan

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if re.search("plans|reports", query.__module__)
]
NARROW_QUERIES = [
    "clean_text",
    "standardize_regions",
    "expand_abbreviations",
    "price_class",
]


@pytest.fixture
def source(spark, data_root):
    """Yield the sample data path with auto-broadcast joins disabled to simulate large tables."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield str(data_root / "sf0.001")


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_python_udf_cross_join_broadcast_or_single_partition(
    spark, source, name
):
    plan = get_physical_plan(QUERIES[name](spark, source))
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan)


@pytest.mark.parametrize("name", NARROW_QUERIES)
def test_cleaning_queries_do_not_shuffle(spark, source, name):
    assert "Exchange" not in get_plan_operators(QUERIES[name](spark, source))


@pytest.mark.parametrize("name", ["batch_preview", "top_service_customers"])
def test_top_n_limit_is_applied_before_shuffle(spark, source, name):
    assert (
        get_plan_operators(QUERIES[name](spark, source)).count("WindowGroupLimit") == 2
    )


def test_sales_mart_uses_single_scan_with_column_pruning(spark, source):
    plan = get_physical_plan(build_monthly_sales(Tables(spark, source).sales, AS_OF))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<model:string,invoice_date:date,price:string>"
    ]


def test_subtotals_aggregate_customers_before_explode(spark, source):
    plan = get_physical_plan(QUERIES["sales_subtotals"](spark, source))
    _, downstream_plan = re.split(
        r"^\(\d+\) Generate", plan, maxsplit=1, flags=re.MULTILINE
    )
    assert "customer_id" not in downstream_plan
