"""Corpus-wide aggregation over hundreds of keys per document.

One Spark row per key would be many times larger than the corpus, so documents are grouped into
blocks of a few megabytes. Each block pre-aggregates its keys and sends one message (a row of
arrays) to each key bucket. A bucket replies only where the global result differs from the block's
local one, and replies are cogrouped with their block. Even a hot key is sent only once per block.

Tasks are stateless between these steps: each block recomputes its keys in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    expand_counts,
    flatten_list_array,
    list_array,
    mix64,
    sizes_to_offsets,
    run_start_mask,
)
from forecourt.operators.frames import union_with_label

BLOCK_BYTES_CONF = "spark.forecourt.llm.blockBytes"
# A task needs about 20 times the block size in memory.
SMALLEST_BLOCK_BYTES = 4 * 2**20
LARGEST_BLOCK_BYTES = 16 * 2**20
# Target block bytes per bucket, chosen to keep message headers small relative to the payload.
BYTES_PER_MESSAGE = 2**14
MESSAGE_SCHEMA = "bucket int, block int, first int"
REPLY_SCHEMA = "block int, positions array<int>, values array<long>"


@dataclass(frozen=True)
class Blocks:
    """Rows assigned a ``block`` number in ``[0, count)``. ``count`` is also the bucket count."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame, row_hash: Column, total_bytes: int) -> Blocks:
        spark = df.sparkSession
        block_size = int(
            spark.conf.get(BLOCK_BYTES_CONF, None) or block_bytes(total_bytes)
        )
        n_blocks = max(
            math.ceil(total_bytes / block_size), spark.sparkContext.defaultParallelism
        )
        return cls(df.withColumn("block", block_number(row_hash, n_blocks)), n_blocks)

    def map(
        self, func: Callable[..., pa.Table], schema: str, **replies: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each block's rows, passing the block's replies as keyword arguments."""
        if not replies:
            return self.rows.groupBy("block").applyInArrow(
                lambda rows: func(rows), schema
            )
        topics = list(replies)

        def apply_with_replies(rows: pa.Table, block_replies: pa.Table) -> pa.Table:
            by_topic = {
                topic: block_replies.filter(pc.equal(block_replies["topic"], topic))
                for topic in topics
            }
            return func(rows, **by_topic)

        grouped_replies = union_with_label("topic", replies).groupBy("block")
        return (
            self.rows.groupBy("block")
            .cogroup(grouped_replies)
            .applyInArrow(apply_with_replies, schema)
        )


def block_bytes(total_bytes: int) -> int:
    """Return the block size in bytes. It affects performance only, never results.

    Every block writes to every bucket, so scaling blocks with the square root of the corpus size
    keeps the message size constant, up to the memory limit.
    """
    ideal_bytes = math.isqrt(total_bytes * BYTES_PER_MESSAGE)
    return min(max(ideal_bytes, SMALLEST_BLOCK_BYTES), LARGEST_BLOCK_BYTES)


def block_number(row_hash: Column, n_blocks: int) -> Column:
    return F.pmod(row_hash, F.lit(n_blocks)).cast("int")


class BucketMessages:
    """A block's entries, hash-partitioned into buckets by ``partition_keys``."""

    def __init__(self, partition_keys: np.ndarray, n_buckets: int):
        buckets = ((mix64(partition_keys) >> 32) * n_buckets >> 32).astype(
            np.min_scalar_type(n_buckets)
        )
        self.order = np.argsort(buckets, kind="stable")
        self._firsts = np.flatnonzero(run_start_mask(buckets[self.order]))
        self._buckets = buckets[self.order[self._firsts]]

    def pack(self, block: int, **columns: np.ndarray | pa.Array) -> pa.Table:
        """Return one row per bucket, with the bucket's entries packed into one array per column."""
        sizes = np.diff(self._firsts, append=len(self.order))
        header = {
            "bucket": self._buckets,
            "block": [block] * len(sizes),
            "first": self._firsts,
        }
        return pa.table(
            {name: pa.array(values, pa.int32()) for name, values in header.items()}
            | {
                name: list_array(values.take(self.order), sizes)
                for name, values in columns.items()
            }
        )

    def updated(self, values: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Return a copy of ``values`` with the updates from ``replies`` applied."""
        result = values.astype(np.int64)
        result[self.order[flatten_list_array(replies["positions"])[0]]] = (
            flatten_list_array(replies["values"])[0]
        )
        return result


def build_replies(
    messages: pa.Table, sizes: np.ndarray, values: np.ndarray, is_changed: np.ndarray
) -> pa.Table:
    """Build replies to the sending blocks, containing the ``values`` selected by ``is_changed``."""
    message_indices, offsets = (column[is_changed] for column in expand_counts(sizes))
    positions = messages["first"].to_numpy()[message_indices] + offsets
    counts = np.bincount(message_indices, minlength=len(sizes))
    columns = {
        "block": messages["block"],
        "positions": list_array(positions.astype(np.int32), counts),
        "values": list_array(values[is_changed].astype(np.int64), counts),
    }
    return pa.table(columns).filter(counts > 0)


def reduce_by_key(
    keys: np.ndarray, values: np.ndarray, combine: np.ufunc
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one entry index per distinct key, each key's aggregate, and each entry's group id."""
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = sizes_to_offsets(is_first)[1:] - 1
    return (
        order[is_first],
        combine.reduceat(values[order], np.flatnonzero(is_first)),
        group_ids,
    )


@dataclass(frozen=True)
class KeyAggregator:
    """Aggregates values by 64-bit key across blocks and sends each block the totals for its keys.

    A 32-bit ``key_type`` truncates keys for the shuffle. About one key in ten thousand then
    collides with another in its bucket and shares its total, consistently across all blocks.
    """

    combine: np.ufunc
    n_buckets: int
    key_type: type = np.int32

    @property
    def schema(self) -> str:
        element_type = {np.int32: "int", np.int64: "long"}[self.key_type]
        return f"{MESSAGE_SCHEMA}, keys array<{element_type}>, values array<{element_type}>"

    def ask(
        self,
        block: int,
        keys: np.ndarray,
        values: np.ndarray,
        partition_keys: np.ndarray | None = None,
    ) -> pa.Table:
        """Build a block's messages. Keys combine only if their ``partition_keys`` share a bucket."""
        key_indices, totals, _ = reduce_by_key(keys, values, self.combine)
        messages = BucketMessages(
            (keys if partition_keys is None else partition_keys)[key_indices],
            self.n_buckets,
        )
        keys = keys[key_indices].astype(self.key_type)
        totals = totals.astype(self.key_type)
        return messages.pack(block, keys=keys, values=totals)

    def replies(self, messages: DataFrame) -> DataFrame:
        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            (keys, sizes), (values, _) = flatten_list_array(
                bucket["keys"]
            ), flatten_list_array(bucket["values"])
            _, totals, group_ids = reduce_by_key(
                keys, values.astype(np.int64), self.combine
            )
            return build_replies(
                bucket, sizes, totals[group_ids], totals[group_ids] != values
            )

        return messages.groupBy("bucket").applyInArrow(aggregate_bucket, REPLY_SCHEMA)

    def totals(
        self,
        replies: pa.Table,
        keys: np.ndarray,
        values: np.ndarray,
        partition_keys: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the corpus-wide total for each entry that the block passed to :meth:`ask`."""
        key_indices, totals, group_ids = reduce_by_key(keys, values, self.combine)
        messages = BucketMessages(
            (keys if partition_keys is None else partition_keys)[key_indices],
            self.n_buckets,
        )
        return messages.updated(totals, replies)[group_ids]
