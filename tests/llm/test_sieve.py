import pytest
from pyspark.sql import functions as F

from forecourt.llm import sieve
from forecourt.llm.documents import prefix_input_columns, join_results, row_key
from tests.llm.corpora import documents, edge_case_rows, generate_text, result_multiset


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_plain_join_even_when_saturated(
    spark, monkeypatch, how
):
    rows = [(n, generate_text(n, 3)) for n in range(200)] + edge_case_rows()
    left_df = prefix_input_columns(documents(spark, rows), key=row_key())
    right_df = left_df.select("key").distinct().filter("key.text_hash % 2 = 0")
    right_df = right_df.withColumn("found", F.lit(True))
    columns = ["key", "carried_text", *["found"] * (how == "left")]
    expected = result_multiset(join_results(left_df, right_df, how), *columns)
    assert (
        result_multiset(sieve.join_with_bloom_filter(left_df, right_df, how), *columns)
        == expected
    )
    monkeypatch.setattr(sieve, "FILTER_WORDS", 2)
    assert (
        result_multiset(sieve.join_with_bloom_filter(left_df, right_df, how), *columns)
        == expected
    )


def test_bloom_filter_has_low_false_positive_rate(spark, monkeypatch):
    monkeypatch.setattr(sieve, "FILTER_WORDS", 2**10)
    df = spark.range(100_000).select(F.struct(F.col("id").alias("rank")).alias("key"))
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        df, df.filter("key.rank % 10 = 0")
    )
    assert unmatched_df.filter("key.rank % 10 = 0").isEmpty()
    assert (
        candidates_df.count() == 100_000 - unmatched_df.count() < 10_000 + 0.07 * 90_000
    )
    assert sieve.split_by_bloom_filter(df, df.limit(0))[0].isEmpty()
