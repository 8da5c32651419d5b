"""Split a corpus into contiguous shards of roughly equal byte size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt import settings
from forecourt.llm.documents import (
    prefix_input_columns,
    find_hot_row_keys,
    salt_hot_rows,
    restore_input_columns,
    row_key,
)
from forecourt.llm.expressions import null_to_empty
from forecourt.operators.skew import num_splits_for_key
from forecourt.session import materialize

RANGES_PER_PARTITION = 4

# Global sort key: the rank, a tie-breaking hash, and a salt that splits up identical rows.
_SORT_COLUMNS = ("rank", "tie", "piece")
_RangeBoundary = tuple[int, int, int]


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add ``size``, ``shard`` (0-based) and ``slot`` (consecutive from 0 within each shard).

    A document's size is its UTF-8 length plus one separator byte, so a null text has size 1.
    Documents are ordered by id and their cumulative size is split into equal intervals. Each
    document is assigned to the shard containing its midpoint, so a shard deviates from its target
    size by less than the largest document. Shards can be empty only if documents exceed the target.

    Null ids sort last. Rows with the same id are ordered by a hash of their text, and identical
    rows get consecutive positions.

    To avoid a global sort, rows are range-partitioned into roughly equal row counts. One total per
    range is collected, and each range offsets its running sum by the totals of preceding ranges.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size = (F.octet_length(null_to_empty(F.col("text"))) + 1).cast("long")
    keyed_df = _with_sort_columns(prefix_input_columns(docs, key=row_key(), size=size))
    sizes_df = materialize(keyed_df.select(*_SORT_COLUMNS, "size"), "sizes")
    ranges = _Ranges.of(sizes_df)

    shard_starts = dict(
        ranges.place(sizes_df, num_shards)
        .groupBy("shard")
        .agg(F.min("number"))
        .collect()
    )
    slot = (
        F.col("number")
        - _long_array_literal(_to_dense_list(shard_starts, num_shards))[F.col("shard")]
    )
    result_columns = {"size": F.col("size"), "shard": F.col("shard"), "slot": slot}
    return restore_input_columns(ranges.place(keyed_df, num_shards), result_columns)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one directory per shard. Reading its files in name order yields slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_sort_columns(df: DataFrame) -> DataFrame:
    hot_keys = find_hot_row_keys(df)
    salt = F.pmod(F.xxhash64("copy"), num_splits_for_key(F.xxhash64("key"), hot_keys))
    sort_columns = {
        "rank": F.col("key.rank"),
        "tie": F.col("key.text_hash"),
        "piece": salt,
    }
    return salt_hot_rows(df, hot_keys).withColumns(sort_columns)


@dataclass(frozen=True)
class _Ranges:
    """Sort key range boundaries, with prefix sums of bytes and rows that end in the grand totals."""

    cuts: Sequence[_RangeBoundary]
    bytes_before: Sequence[int]
    rows_before: Sequence[int]

    @classmethod
    def of(cls, sizes_df: DataFrame) -> _Ranges:
        num_ranges = RANGES_PER_PARTITION * settings.shuffle_partitions(
            sizes_df.sparkSession
        )
        probabilities = F.expr(
            f"array({','.join(f'{step / num_ranges}D' for step in range(1, num_ranges))})"
        )
        quantiles, hot_key_boundaries = sizes_df.agg(
            F.percentile_approx("rank", probabilities, 10 * num_ranges),
            # Safe to collect: all hot-key splits total a small multiple of the shuffle partition count.
            F.collect_set(F.when(F.col("piece") > 0, F.struct(*_SORT_COLUMNS))),
        ).first()
        # Split a rank that spans several ranges at equal intervals of the tie-breaking hash.
        boundaries = [
            (rank_, step * 2**64 // num_splits - 2**63, 0)
            for rank_, num_splits in sorted(Counter(quantiles or [0]).items())
            for step in range(num_splits)
        ]
        boundaries = sorted([*boundaries, *map(tuple, hot_key_boundaries)])
        totals = (
            sizes_df.groupBy(_range_number(boundaries))
            .agg(F.sum("size"), F.count("*"))
            .collect()
        )

        def prefix_sums(field_index: int) -> list[int]:
            range_totals = _to_dense_list(
                {row[0]: row[field_index] for row in totals}, len(boundaries) + 1
            )
            return list(accumulate(range_totals, initial=0))

        return cls(boundaries, prefix_sums(1), prefix_sums(2))

    def place(self, df: DataFrame, num_shards: int) -> DataFrame:
        """Add each row's global 0-based row ``number`` and its ``shard``."""
        range_id = F.col("range")
        window = Window.partitionBy(range_id).orderBy(*_SORT_COLUMNS, "size")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        end_offset = _long_array_literal(self.bytes_before)[range_id] + F.sum(
            "size"
        ).over(running_window)
        twice_midpoint = (2 * end_offset - F.col("size")).cast("decimal(20,0)")
        twice_total = F.lit(2 * max(self.bytes_before[-1], 1))
        position_columns = {
            "number": _long_array_literal(self.rows_before)[range_id]
            + F.row_number().over(window)
            - 1,
            "shard": F.call_function(
                "div", twice_midpoint * num_shards, twice_total
            ).cast("int"),
        }
        return df.withColumn("range", _range_number(self.cuts)).withColumns(
            position_columns
        )


def _range_number(boundaries: Sequence[_RangeBoundary]) -> Column:
    """Count the boundaries at or before the row's sort key using binary search."""
    steps = [2**power for power in reversed(range(len(boundaries).bit_length()))]
    boundary_arrays = dict(
        zip(_SORT_COLUMNS, map(_long_array_literal, zip(*boundaries)))
    )

    def advance(index: Column, step: Column) -> Column:
        is_at_or_before = F.lit(True)
        for name, values in reversed(boundary_arrays.items()):
            boundary = F.try_element_at(values, index + step)
            is_at_or_before = (boundary < F.col(name)) | (
                boundary == F.col(name)
            ) & is_at_or_before
        return F.when(is_at_or_before, index + step).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _to_dense_list(values: Mapping[int, int], length: int) -> list[int]:
    return [values.get(index, 0) for index in range(length)]


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal in a single JVM call, since ``lit`` makes one call per element."""
    return F.expr(f"array({','.join(f'{value}L' for value in values)})")
