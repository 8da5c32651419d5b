"""Shared substring deduplication helpers: text blocks, exact duplicates and span removal."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    binary_array,
    flatten_text_bytes,
    flatten_list_array,
    range_mask,
    list_array,
)
from forecourt.llm.blocks import Blocks, block_number
from forecourt.llm.documents import (
    find_hot_row_keys,
    materialize_with_total,
    salt_hot_rows,
    row_key,
)
from forecourt.llm.expressions import digest, null_to_empty
from forecourt.operators.skew import with_group_totals
from forecourt.session import materialize

SPANS_TYPE = "array<struct<start: long, end: long>>"


class TextBlock:
    """One block's documents in deterministic order, concatenated into a single byte buffer."""

    def __init__(self, rows: pa.Table, copies: pa.Table):
        rows = rows.sort_by("row_hash")
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.has_text = rows["content"].is_valid()
        self.ranks = rows["rank"].to_numpy()
        self.data, self.offsets = flatten_text_bytes(rows["content"])
        self.is_copy = np.isin(
            rows["row_hash"].to_numpy(), flatten_list_array(copies["values"])[0]
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each document's bytes with the given ranges removed.

        The ranges must be sorted and must not cross document boundaries.
        """
        n_removed = sum_per_document(self.offsets, starts, ends - starts)
        remaining_bytes = self.data[~range_mask(starts, ends, len(self.data))]
        return binary_array(remaining_bytes, np.diff(self.offsets) - n_removed)


class TextBlocks:
    """A corpus partitioned into blocks, with exact duplicates of earlier documents flagged.

    Every window in an exact duplicate is a repeat and never a first occurrence, so duplicates are
    excluded from the search, however many there are. Identical rows (including the id) are salted
    across blocks when their key is hot.
    """

    def __init__(self, docs: DataFrame):
        rows = docs.select(
            row_key().alias("key"), F.col("text").cast("binary").alias("content")
        )
        rows = salt_hot_rows(rows, find_hot_row_keys(rows)).select(
            "key.doc_id",
            "key.rank",
            F.xxhash64("key", "copy").alias("row_hash"),
            "content",
        )
        content = null_to_empty(F.col("content").cast("string"))
        digests = rows.select(
            "rank",
            "row_hash",
            digest(content).alias("digest"),
            F.length("content").alias("size"),
        )
        digests, total_bytes = materialize_with_total(
            digests, "text-digests", F.col("size")
        )
        self._blocks = Blocks.of(rows, F.col("row_hash"), total_bytes)
        self.count = self._blocks.count
        duplicates = (
            with_group_totals(digests, ["digest"], {"first": F.min("rank")})
            .filter("rank > first")
            .groupBy(block_number(F.col("row_hash"), self.count).alias("block"))
            .agg(F.collect_set("row_hash").alias("values"))
            .withColumn("positions", F.array().cast("array<int>"))
        )
        self._copies = materialize(duplicates, "copies")

    def map(
        self, func: Callable[..., pa.Table], schema: str, **side_inputs: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each :class:`TextBlock`, passing that block's side inputs by keyword.

        All such calls within one query reuse the same shuffle of the texts.
        """

        def process_block(
            rows: pa.Table, copies: pa.Table, **block_inputs: pa.Table
        ) -> pa.Table:
            return func(TextBlock(rows, copies), **block_inputs)

        return self._blocks.map(
            process_block, schema, copies=self._copies, **side_inputs
        )


def window_mask(
    offsets: np.ndarray, window_size: int, selected_docs: np.ndarray
) -> np.ndarray:
    """Return a mask of the start positions whose window fits within a selected document."""
    starts = offsets[:-1][selected_docs]
    ends = offsets[1:][selected_docs]
    return range_mask(starts, np.maximum(ends - window_size + 1, starts), offsets[-1])


def covered_ranges(
    is_repeated: np.ndarray, window_size: int, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the windows flagged in ``is_repeated`` into maximal ranges within each document."""
    boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    starts = boundaries[::2]
    ends = boundaries[1::2] + window_size - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | np.isin(starts[1:], offsets)
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def document_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the document containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def sum_per_document(
    offsets: np.ndarray, positions: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return np.bincount(
        document_indices(offsets, positions), values, len(offsets) - 1
    ).astype(np.int64)


def span_lists(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Group sorted ranges into one span list per document, using document-relative offsets."""
    doc_indices = document_indices(offsets, starts)
    doc_starts = offsets[doc_indices]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return list_array(spans, np.bincount(doc_indices, minlength=len(offsets) - 1))
