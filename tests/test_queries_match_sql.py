"""Test that each query with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import forecourt
from forecourt import settings
from forecourt.cli import QUERIES
from forecourt.crosscheck import load_sql
from forecourt.session import configured
from tests.helpers import assert_equals_sql
from tests.odd_tables import write_edge_case_tables

SQL_QUERIES = {
    path.stem: f"{path.parent.parent.name}/{path.stem}"
    for path in sorted(Path(forecourt.__file__).parent.glob("*/sql/*.sql"))
    if path.stem in QUERIES
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def source(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return data_root / "sf0.001"
    return write_edge_case_tables(data_root / "sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def results(request, spark, source):
    """Run the selected queries concurrently, since scheduling overhead dominates small queries."""
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in tests)

    def run_query(name):
        return QUERIES[name](spark, str(source)).toArrow()

    with configured(spark, {settings.HOT_KEY_MIN_ROWS: "50"}), ThreadPoolExecutor(
        4
    ) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_sql(name, results, source):
    assert_equals_sql(results[name].result(), load_sql(SQL_QUERIES[name]), source)
