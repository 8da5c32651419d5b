"""Test that splitting hot keys balances partitions without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forecourt.operators import skew
from forecourt.operators.skew import SkewAwareWindow, RunningAggregate
from forecourt.session import configured, create_small_df
from tests.helpers import row_multiset, with_read_counter

pytestmark = pytest.mark.usefixtures("small_hot_keys")

PLAIN_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def facts(spark):
    """Return skewed facts: about 50% key 7, 25% null keys, and unevenly distributed positions."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice([7, 7, None, rng.randrange(200)]),
            i if i % 5 else 2**60 + i,
            rng.choice([None, rng.randrange(1000), rng.randrange(1000)]),
        )
        for i in range(2000)
    ]
    return create_small_df(spark, rows, "key bigint, position bigint, value int")


def get_max_partition_share(df) -> float:
    row_counts = row_multiset(df.select(F.spark_partition_id(), F.struct("*")))
    partition_ids = [partition_id for partition_id, _ in row_counts.elements()]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_hot_key_bucket_count_is_proportional_to_frequency(facts):
    min_buckets, max_buckets = sorted(skew.find_hot_keys(facts, ["key"]).values())
    assert min_buckets in (4, 5) and max_buckets in (8, 9)
    assert skew.find_hot_keys(facts, ["position"]) == {}
    assert skew.find_hot_keys(facts.filter("false"), ["key"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, facts, how):
    labels = [(7, "a"), (7, "b"), (None, "c"), *[(key, "d") for key in range(100, 300)]]
    dimension_df = create_small_df(spark, labels, "key int, label string")
    expected = facts.join(dimension_df, "key", how)
    assert row_multiset(skew.lookup(facts, dimension_df, ["key"], how)) == row_multiset(
        expected
    )


def test_lookup_salts_hot_key_with_identical_rows(spark):
    duplicates_df = spark.range(3200, numPartitions=32).select(
        F.least("id", F.lit(0)).alias("key")
    )
    dimension_df = spark.range(10).toDF("key")
    with configured(spark, PLAIN_SHUFFLE_CONF):
        assert get_max_partition_share(duplicates_df.join(dimension_df, "key")) == 1
        assert (
            get_max_partition_share(skew.lookup(duplicates_df, dimension_df, ["key"]))
            < 0.25
        )


def test_group_totals_match_window_aggregates(spark, facts):
    totals = {"rows": F.count("*"), "least": F.min("value")}
    expected = facts.withColumns(
        {n: t.over(Window.partitionBy("key")) for n, t in totals.items()}
    )
    with configured(spark, PLAIN_SHUFFLE_CONF):
        actual = skew.with_group_totals(facts, ["key"], totals)
        assert row_multiset(actual) == row_multiset(expected)
        assert (
            get_max_partition_share(actual) < 0.45 < get_max_partition_share(expected)
        )


def test_running_aggregates_match_window_functions(spark, facts):
    window = Window.partitionBy("key").orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected = facts.select(
        "position",
        F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        F.lag("value").over(window),
        F.min("value").over(following_window),
    )
    with configured(spark, PLAIN_SHUFFLE_CONF):
        actual = SkewAwareWindow(facts, ["key"], "position").scan(
            facts,
            total=RunningAggregate("sum", F.col("value")),
            previous=RunningAggregate("max", F.struct("position", "value")),
            least_later=RunningAggregate("min", F.col("value"), later=True),
        )
        assert row_multiset(
            actual, "position", "total", "previous.value", "least_later"
        ) == row_multiset(expected)
        assert get_max_partition_share(actual) < 0.15


def test_finds_hot_keys_for_multiple_groupings_in_one_scan(spark, small_hot_keys):
    values = [
        (None if n % 2 else n, "busy" if n % 5 == 0 else f"v{n}") for n in range(90)
    ]
    df = create_small_df(spark, values, "owner int, vehicle string")
    expected = {
        **skew.find_hot_keys(df, ["owner"]),
        **skew.find_hot_keys(df, ["vehicle"]),
    }
    instrumented_df, rows_read = with_read_counter(df)
    assert (
        skew.find_hot_keys_for_groupings(instrumented_df, ["owner"], ["vehicle"])
        == expected
    )
    assert (len(expected), rows_read.value) == (2, len(values))
    assert skew.find_hot_keys_for_groupings(df.limit(0), ["owner"], ["vehicle"]) == {}


@pytest.mark.parametrize("busy_key", [None, 7, -1, 2**40])
def test_skew_precheck_flags_hot_key_at_threshold_but_not_unique_keys(spark, busy_key):
    def may_be_skewed(num_rows, hot_key_rows):
        key = F.when(F.col("id") < hot_key_rows, F.lit(busy_key)).otherwise(F.col("id"))
        df = spark.range(num_rows).select(key.alias("key"))
        return df.agg(skew.may_have_hot_keys(df, ["key"])).first()[0]

    with configured(spark, PLAIN_SHUFFLE_CONF):
        assert may_be_skewed(640_000, 10_000) is True
        assert may_be_skewed(640_000, 0) is False
        assert may_be_skewed(0, 0) is False


def test_repeat_rows_inverts_group_by_count(spark):
    counts = {"none": 0, "one": 1, "chunk": skew.COPIES_PER_CHUNK, "many": 25_001}
    repeated_df = skew.repeat_rows(
        create_small_df(spark, counts.items(), "name string, n bigint"), "n"
    )
    assert repeated_df.columns == ["name"]
    assert dict(repeated_df.groupBy("name").count().collect()) | {"none": 0} == counts


def test_repeat_rows_numbers_copies_across_chunks(spark):
    n = 2 * skew.COPIES_PER_CHUNK + 1
    repeated_df = skew.repeat_rows(
        create_small_df(spark, [(n,)], "n bigint"), "n", number="copy"
    )
    assert sorted(row_multiset(repeated_df).elements()) == [(i,) for i in range(n)]
