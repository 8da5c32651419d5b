"""Skew-aware joins and windows for data in which one key holds a large share of the rows.

A fleet customer can account for a third of all visits. Adaptive query execution (AQE) handles
such skew only in a join between two plain shuffles: not in a window, and not when one side is an
aggregate on the join key, as in every customer lookup here. These operators detect hot keys and
distribute them across tasks. Which keys count as hot affects partitioning, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt import settings
from forecourt.operators.frequent import find_frequent_values

# Maps the hash of each hot key to its number of splits.
HotKeys = Mapping[int, int]

# The smallest share of rows that can be resolved at Spark's maximum sketch size.
MIN_HOT_KEY_SHARE = 1e-5
COPIES_PER_CHUNK = 10_000
SKEW_CHECK_BUCKETS = 64


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys that would fill more than half a shuffle partition on their own.

    This scans the key columns and shuffles only sketches. With ``p`` partitions it returns at
    most ``4p`` keys regardless of table size, which bounds everything that this module collects
    or broadcasts.
    """
    spark = rows.sparkSession
    min_share = max(1 / (2 * settings.shuffle_partitions(spark)), MIN_HOT_KEY_SHARE)
    frequent = find_frequent_values(
        rows, F.xxhash64(*keys), min_share, error=min_share / 2
    ).collect()
    min_rows = settings.hot_key_min_rows(spark)
    return {
        key_hash: math.ceil(estimate / total / min_share)
        for key_hash, estimate, total in frequent
        if estimate >= min_rows
    }


def find_hot_keys_for_groupings(rows: DataFrame, *groupings: Sequence[str]) -> HotKeys:
    """Find hot keys for several groupings in one scan. The result is valid for any of them."""
    spark = rows.sparkSession
    # Every row is counted once per grouping, so scale the threshold down to match.
    min_share = max(
        1 / (2 * settings.shuffle_partitions(spark) * len(groupings)), MIN_HOT_KEY_SHARE
    )
    hashes = F.explode(F.array(*[F.xxhash64(*keys) for keys in groupings]))
    frequent = find_frequent_values(rows, hashes, min_share, error=min_share / 2)
    hot_counts = frequent.filter(
        F.col("estimate") >= settings.hot_key_min_rows(spark)
    ).collect()
    return {
        key_hash: math.ceil(estimate / total / min_share)
        for key_hash, estimate, total in hot_counts
    }


def may_have_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return an aggregate that indicates whether a :func:`find_hot_keys` scan is worthwhile.

    Use it with ``observe`` on an existing pass over the data. Rows are counted in a few buckets by
    key hash. Low-frequency keys fill these evenly, while a hot key raises its bucket above the
    mean by its own row count. Each task reports only the bucket counts, regardless of table size.
    """
    spark, total = rows.sparkSession, F.count("*")
    bucket = F.pmod(F.xxhash64(*keys), SKEW_CHECK_BUCKETS)
    # With a counter for every bucket, the sketch is exact.
    top_bucket = F.get(
        F.call_function("approx_top_k", bucket, F.lit(1), F.lit(SKEW_CHECK_BUCKETS)), 0
    )
    half_partition_rows = total / (2 * settings.shuffle_partitions(spark))
    threshold = F.greatest(half_partition_rows, F.lit(settings.hot_key_min_rows(spark)))
    # Halve the threshold to allow for random variation in the distribution of the other keys.
    return (
        top_bucket["count"] - total / SKEW_CHECK_BUCKETS >= threshold / 2
    ).eqNullSafe(True)


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], rows: str
) -> HotKeys:
    """Find hot keys from precomputed counts in column ``rows``, bounded as in :func:`find_hot_keys`."""
    spark = counts.sparkSession
    partitions = settings.shuffle_partitions(spark)
    min_rows = settings.hot_key_min_rows(spark)
    top_keys = (
        counts.filter(F.col(rows) >= min_rows)
        .orderBy(F.desc(rows))
        .limit(4 * partitions)
    )
    hot_counts = top_keys.select(F.xxhash64(*keys), rows).collect()
    return {
        key_hash: min(math.ceil(n / min_rows), 2 * partitions)
        for key_hash, n in hot_counts
    }


def num_splits_for_key(key_hash: Column, hot: HotKeys) -> Column:
    """Return the number of splits for a key hash, or 1 if the key is not hot."""
    return (
        F.when(key_hash.isin(*hot), _key_hash_map(hot)[key_hash]).otherwise(1)
        if hot
        else F.lit(1)
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    hot: HotKeys | None = None,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join facts to a dimension, salting hot keys and replicating their dimension rows.

    Pass ``hot`` when the keys can be counted on something cheaper than ``facts``, and ``salt_by``
    to compute the salt from a subset of the fact columns.
    """
    keys = list(keys)
    hot = find_hot_keys(facts, keys) if hot is None else hot
    if not hot:
        return facts.join(dimension, keys, how)
    # Equal values produce the same hash only if they have the same type on both sides.
    cast_keys = [
        F.col(key).try_cast(facts.schema.toNullable()[key].dataType) for key in keys
    ]
    num_splits = num_splits_for_key(F.xxhash64(*cast_keys), hot)
    # Unlike a random salt, this one is deterministic across task retries. Including the
    # partition id spreads out identical rows.
    salt = F.pmod(
        F.hash(*(salt_by or facts.columns), F.spark_partition_id()), num_splits
    )
    replicas = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    return (
        facts.withColumn("_salt", salt)
        .join(replicas, [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row.

    Non-skewed groups use a window. Rows with hot keys are not shuffled at all: their aggregates,
    one row per hot key, are added with a broadcast join.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    window_exprs = {
        name: agg.over(Window.partitionBy(*keys)) for name, agg in aggregates.items()
    }
    if not hot:
        return rows.withColumns(window_exprs)
    is_hot = F.xxhash64(*keys).isin(*hot)
    # Joining on a struct lets null keys match each other, as they do in a window.
    hot_rows = rows.filter(is_hot).withColumn("_group", F.struct(*keys))
    hot_totals = hot_rows.groupBy("_group").agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    return (
        rows.filter(~is_hot)
        .withColumns(window_exprs)
        .unionByName(hot_rows.join(F.broadcast(hot_totals), "_group").drop("_group"))
    )


def repeat_rows(rows: DataFrame, copies: str, number: str = "_copy") -> DataFrame:
    """Repeat each row by the count in column ``copies``, exploding large counts in chunks.

    If ``number`` is given, add a column of that name with each copy's zero-based index.
    """
    chunk_starts = F.sequence(F.lit(0), F.col(copies) - 1, F.lit(COPIES_PER_CHUNK))
    chunk_size = F.least(F.col(copies) - F.col("_start"), F.lit(COPIES_PER_CHUNK))
    chunks = rows.filter(F.col(copies) > 0).withColumn(
        "_start", F.explode(chunk_starts)
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .withColumn(number, F.col("_start") + F.col("_copy") - 1)
        .drop(copies, "_start", "_copy")
    )


def distinct_stream(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream, first within each task and then globally across micro-batches.

    A streaming ``dropDuplicates`` has no partial aggregation, so on its own it would send all
    duplicates of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates()


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows in a group, or the following rows if ``later`` is set.

    The current row is excluded. For an empty frame, a sum is 0 and a minimum or maximum is null.
    """

    kind: Literal["min", "max", "sum"]
    value: Column
    later: bool = False

    def aggregate(self, value: Column) -> Column:
        return {"min": F.min, "max": F.max, "sum": F.sum}[self.kind](value)

    def frame(self, partition_cols: Sequence[str], order_col: str) -> WindowSpec:
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort instead.
        sort_order = F.desc(order_col) if self.later else F.asc(order_col)
        window = Window.partitionBy(*partition_cols).orderBy(sort_order)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def combine(self, one: Column, other: Column) -> Column:
        if self.kind == "sum":
            return F.coalesce(one, F.lit(0)) + F.coalesce(other, F.lit(0))
        return F.least(one, other) if self.kind == "min" else F.greatest(one, other)


class SkewAwareWindow:
    """Running aggregates per group, ordered by an integer column that is unique within the group.

    A hot group is split into segments of roughly equal size. Each segment is processed by its own
    task, and a table with one row per segment carries the aggregates across segment boundaries.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_col: str):
        self._keys = list(keys)
        self._order = order_col
        self._cuts = self._find_cuts(rows)

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add the named running aggregates to the original rows, or to any subset of them.

        The result keeps a ``_segment`` column, so that scanning it again needs no new shuffle.
        """
        if "_segment" not in rows.columns:
            rows = rows.withColumn("_segment", self._segment())
        partition_cols = [*self._keys, "_segment"]
        windowed = rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    agg.frame(partition_cols, self._order)
                )
                for name, agg in aggregates.items()
            }
        )
        carry_values = {name: F.lit(None) for name in aggregates}
        if self._cuts:
            carry_df = F.broadcast(self._carries(rows, aggregates))
            windowed = windowed.join(
                carry_df, F.struct(*partition_cols) == F.col("_carry_to"), "left"
            )
            carry_values = {name: F.col("_carry")[name] for name in aggregates}
        combined = {
            name: agg.combine(F.col(name), carry_values[name])
            for name, agg in aggregates.items()
        }
        return windowed.withColumns(combined).drop("_carry_to", "_carry")

    def _carries(
        self, rows: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Aggregate the preceding or following segments for each segment of a hot group."""
        partition_cols = [*self._keys, "_segment"]
        segment_totals = (
            rows.filter(F.col("_segment") >= 0)
            .groupBy(*partition_cols)
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        carry_values = [
            agg.aggregate(F.col(name))
            .over(agg.frame(self._keys, "_segment"))
            .alias(name)
            for name, agg in aggregates.items()
        ]
        return segment_totals.select(
            F.struct(*partition_cols).alias("_carry_to"),
            F.struct(*carry_values).alias("_carry"),
        )

    def _find_cuts(self, rows: DataFrame) -> dict[int, list[int]]:
        """Return each hot key's segment boundaries: order column quantiles, about one per split."""
        hot = find_hot_keys(rows, self._keys)
        if not hot:
            return {}
        max_splits = max(hot.values())
        key_hash = F.xxhash64(*self._keys)
        quantiles = F.percentile_approx(
            self._order, [i / max_splits for i in range(1, max_splits)]
        )
        stride = F.floor(max_splits / _key_hash_map(hot)[F.col("key")])
        boundaries = (
            rows.filter(key_hash.isin(*hot))
            .groupBy(key_hash.alias("key"))
            .agg(quantiles.alias("cuts"))
            .select(
                "key",
                F.filter("cuts", lambda _, position: (position + 1) % stride == 0),
            )
        )
        return dict(boundaries.collect())

    def _segment(self) -> Column:
        """Count the boundaries at or below a row by binary search. Return -1 for non-hot keys."""
        if not self._cuts:
            return F.lit(-1)
        key_hash = F.xxhash64(*self._keys)
        boundaries = _key_hash_map(self._cuts)[key_hash]
        max_boundaries = max(map(len, self._cuts.values()))
        steps = [2**power for power in reversed(range(max_boundaries.bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            can_advance = F.try_element_at(boundaries, index + step) <= F.col(
                self._order
            )
            return F.when(can_advance, index + step).otherwise(index)

        segment_index = F.aggregate(F.lit(steps), F.lit(0), advance)
        return F.when(key_hash.isin(*self._cuts), segment_index).otherwise(-1)


def _key_hash_map(values: Mapping[int, object]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))
