"""Compare corpus query results on the sample tables with DuckDB."""

import pytest

from forecourt.crosscheck import load_sql
from forecourt.llm import queries
from tests.helpers import assert_equals_sql, connect_duckdb

STATEMENTS = {
    "text_measures": queries.quality_verdicts,
    "benchmark_overlap": queries.benchmark_overlap,
    "balanced_shards": queries.balanced_shards,
    "repeated_passages": queries.repeated_passages,
    "repeated_lines": queries.repeated_lines,
    "archived_pages": queries.archived_pages,
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, data_root, name):
    source_dir = data_root / "sf0.001"
    sql = load_sql(f"llm/{name}")
    expected_columns = connect_duckdb(source_dir).sql(sql).columns
    result_df = STATEMENTS[name](spark, str(source_dir)).select(*expected_columns)
    assert_equals_sql(result_df.toArrow(), sql, source_dir)
