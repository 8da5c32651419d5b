"""Byte-level substring deduplication using partitioned suffix arrays.

A corpus-wide suffix array does not fit on one machine, but identical windows only need to be in
the same partition. A window's anchor (minimizer) is the minimum hash of its half-length substrings,
so identical windows have the same anchor. Deduplication makes three passes over blocks of documents:

1. Count the anchors. A window whose anchor occurs only once cannot be a duplicate.
2. Shuffle the text around each remaining anchor to that anchor's bucket, where suffix and LCP
   arrays group identical windows and find the earliest document in each group.
3. Remove the duplicate windows reported by the buckets.

Each block deduplicates its segments before the shuffle. Windows around a hot anchor are routed
individually by their own hash to avoid skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    SLICE_SIZE,
    flatten_text_bytes,
    expand_counts,
    flatten_list_array,
    gather_ranges,
    hash_ranges,
    mix64,
    sliding_uint64,
    sizes_to_offsets,
    run_start_mask,
    slices_by_weight,
)
from forecourt.llm.blocks import (
    MESSAGE_SCHEMA,
    REPLY_SCHEMA,
    BucketMessages,
    KeyAggregator,
    reduce_by_key,
    build_replies,
)
from forecourt.llm.documents import MAX_RANK
from forecourt.llm.repeats import (
    SPANS_TYPE,
    TextBlock,
    TextBlocks,
    covered_ranges,
    document_indices,
    sum_per_document,
    span_lists,
    window_mask,
)
from forecourt.llm.suffix_array import lcp_array, suffix_array

# The duplicate flags for a segment's windows must fit in the bits of a single long.
SEGMENT_WINDOWS = 63
# Sub-partitions (lanes) per bucket. One suffix array is built per batch (slab) of whole lanes.
LANES = 128
SLAB_BYTES = 2**18

_SEGMENTS_SCHEMA = (
    f"{MESSAGE_SCHEMA}, texts array<binary>, ranks array<long>, lanes array<byte>"
)
_RESULT_SCHEMA = f"doc_id long, has_text boolean, kept binary, n_bytes long, n_removed long, spans {SPANS_TYPE}"


def remove_repeated_bytes(
    docs: DataFrame, window_bytes: int = 50, hot_anchor_segments: int = 2**14
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in an earlier document.

    Texts are compared as UTF-8 bytes. Windows never cross document boundaries and are matched
    against the original input. Repeats within a document, or among rows with the same id, are
    kept. Other columns are ignored. Each output row contains:

    - ``doc_id``, ``n_bytes`` and ``n_removed``.
    - ``removed_spans``: maximal removed byte ranges, from ``start`` (0-based) to ``end`` (exclusive).
    - ``kept``: the remaining bytes, empty for a null text.
    - ``text``: ``kept`` as a string, null for a null text. A split character becomes U+FFFD.

    ``hot_anchor_segments`` caps the segments one anchor sends to a task and never affects the result.
    """
    if window_bytes < 2:
        raise ValueError("A window needs at least two bytes")
    corpus = TextBlocks(docs)
    anchor_counts = KeyAggregator(np.add, corpus.count)

    def count_anchors(block: TextBlock) -> pa.Table:
        _, counts, anchors = _anchor_runs(block, window_bytes)
        return anchor_counts.ask(block.number, anchors, _n_segments(counts))

    def build_segments(block: TextBlock, counted: pa.Table) -> _Segments:
        return _Segments(
            block, window_bytes, anchor_counts, counted, hot_anchor_segments
        )

    def emit_segments(block: TextBlock, counted: pa.Table) -> pa.Table:
        return build_segments(block, counted).pack()

    def remove_duplicates(
        block: TextBlock, counted: pa.Table, verdicts: pa.Table
    ) -> pa.Table:
        is_duplicate = build_segments(block, counted).repeated_windows(verdicts)
        is_duplicate |= window_mask(block.offsets, window_bytes, block.is_copy)
        starts, ends = covered_ranges(is_duplicate, window_bytes, block.offsets)
        columns = {
            "doc_id": block.doc_ids,
            "has_text": block.has_text,
            "kept": block.without(starts, ends),
            "n_bytes": np.diff(block.offsets),
            "n_removed": sum_per_document(block.offsets, starts, ends - starts),
            "spans": span_lists(block.offsets, starts, ends),
        }
        return pa.table(columns)

    counts_df = anchor_counts.replies(corpus.map(count_anchors, anchor_counts.schema))
    masks_df = (
        corpus.map(emit_segments, _SEGMENTS_SCHEMA, counted=counts_df)
        .groupBy("bucket")
        .applyInArrow(
            lambda messages: _find_bucket_repeats(messages, window_bytes), REPLY_SCHEMA
        )
    )
    return corpus.map(
        remove_duplicates, _RESULT_SCHEMA, counted=counts_df, verdicts=masks_df
    ).select(
        "doc_id",
        F.when(
            F.col("has_text"), F.make_valid_utf8(F.col("kept").cast("string"))
        ).alias("text"),
        "kept",
        "n_bytes",
        "n_removed",
        F.col("spans").alias("removed_spans"),
    )


class _Segments:
    """The stretches of a block whose windows share an anchor that occurs more than once."""

    def __init__(
        self,
        block: TextBlock,
        window_bytes: int,
        aggregator: KeyAggregator,
        counted: pa.Table,
        hot: int,
    ):
        starts, counts, anchors = _anchor_runs(block, window_bytes)
        totals = aggregator.totals(counted, anchors, _n_segments(counts))
        strides = np.where(totals > hot, 1, SEGMENT_WINDOWS)
        run_ids, local_indices = expand_counts(
            np.where(totals > 1, _n_segments(counts, strides), 0)
        )
        window_offsets = local_indices * strides[run_ids]

        self._block, self._length = block, window_bytes
        self._starts = starts[run_ids] + window_offsets
        self._counts = np.minimum(counts[run_ids] - window_offsets, strides[run_ids])
        self._ranks = block.ranks[document_indices(block.offsets, self._starts)]

        # Deduplicate segments before the shuffle, keeping the rank of the earliest document.
        hashes = hash_ranges(block.data, self._starts, self._counts + window_bytes - 1)
        self._sent, self._earliest, self._numbers = reduce_by_key(
            hashes, self._ranks, np.minimum
        )
        run_ids = run_ids[self._sent]
        self._routes = np.where(
            totals[run_ids] > hot, hashes[self._sent], anchors[run_ids]
        )
        self._parcels = BucketMessages(self._routes, aggregator.n_buckets)

    def pack(self) -> pa.Table:
        sizes = self._counts[self._sent] + self._length - 1
        return self._parcels.pack(
            self._block.number,
            texts=gather_ranges(self._block.data, self._starts[self._sent], sizes),
            ranks=self._earliest,
            lanes=(self._routes % LANES).astype(np.int8),
        )

    def repeated_windows(self, replies: pa.Table) -> np.ndarray:
        """Flag each position in the block whose window also occurs in an earlier document."""
        masks = self._parcels.updated(np.zeros(len(self._sent)), replies)[self._numbers]
        masks[self._ranks > self._earliest[self._numbers]] = -1
        is_duplicate = np.zeros(len(self._block.data), bool)
        for chunk in slices_by_weight(self._counts, SLICE_SIZE):
            segment_ids, bit_indices = expand_counts(self._counts[chunk])
            is_duplicate[self._starts[chunk][segment_ids] + bit_indices] = (
                masks[chunk][segment_ids] >> bit_indices
            ) & 1
        return is_duplicate


def _n_segments(
    counts: np.ndarray, stride: int | np.ndarray = SEGMENT_WINDOWS
) -> np.ndarray:
    return (counts + stride - 1) // stride


def _anchor_runs(
    block: TextBlock, window_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor of each run of windows that share an anchor."""
    is_eligible = window_mask(block.offsets, window_bytes, ~block.is_copy)
    words64 = sliding_uint64(block.data, window_bytes)
    anchors = np.empty(len(block.data), np.uint64)
    for start in range(0, len(anchors), SLICE_SIZE):
        anchors[start : start + SLICE_SIZE] = _anchors(
            words64[start : start + SLICE_SIZE + window_bytes], window_bytes
        )
    starts = np.flatnonzero(run_start_mask(anchors) | run_start_mask(is_eligible))
    counts = np.diff(starts, append=len(anchors))[is_eligible[starts]]
    starts = starts[is_eligible[starts]]
    return starts, counts, anchors[starts]


def _anchors(words64: np.ndarray, window_bytes: int) -> np.ndarray:
    """Compute the anchor of the window at each position except the last ``window_bytes``."""
    gram_size = window_bytes // 2
    words64 = np.ascontiguousarray(words64)
    n_grams = len(words64) - gram_size
    hashes = words64[max(gram_size - 8, 0) :][:n_grams] << 8 * max(8 - gram_size, 0)
    for offset in range(0, gram_size - 8, 8):
        hashes *= GOLDEN_GAMMA
        hashes ^= hashes >> 32
        hashes += words64[offset:][:n_grams]
    hashes = mix64(hashes)

    grams_covered = 1
    grams_per_window = window_bytes - gram_size + 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        grams_covered = grams_covered + step
    return hashes


def _find_bucket_repeats(messages: pa.Table, window_bytes: int) -> pa.Table:
    """Build replies with per-segment bitmasks of the windows that occur in an earlier document."""
    (ranks, sizes), (lanes, _) = flatten_list_array(
        messages["ranks"]
    ), flatten_list_array(messages["lanes"])
    encoded = messages["texts"].combine_chunks().flatten().dictionary_encode()
    unique_indices, min_ranks, inverse_indices = reduce_by_key(
        encoded.indices.to_numpy(), ranks, np.minimum
    )
    texts = encoded.dictionary
    lanes = lanes[unique_indices]

    masks = np.zeros(len(texts), np.int64)
    lane_bytes = np.bincount(lanes, np.diff(flatten_text_bytes(texts)[1])).astype(
        np.int64
    )
    for slab in slices_by_weight(lane_bytes, SLAB_BYTES):
        segment_ids = np.flatnonzero((lanes >= slab.start) & (lanes <= slab.stop - 1))
        masks[segment_ids] = _find_slab_repeats(
            texts.take(segment_ids), min_ranks[segment_ids], window_bytes
        )
    masks = np.where(ranks > min_ranks[inverse_indices], -1, masks[inverse_indices])
    return build_replies(messages, sizes, masks, masks != 0)


def _find_slab_repeats(
    texts: pa.Array, ranks: np.ndarray, window_bytes: int
) -> np.ndarray:
    data, offsets = flatten_text_bytes(texts)
    n_windows = np.diff(offsets) - window_bytes + 1
    segment_ids, bit_indices = expand_counts(n_windows)
    window_starts = offsets[segment_ids] + bit_indices
    # Windows that cross a segment boundary are invalid, so they keep the MAX_RANK sentinel.
    doc_ranks = np.full(len(data), MAX_RANK)
    doc_ranks[window_starts] = ranks[segment_ids]

    suffixes = suffix_array(data, window_bytes)
    group_starts = np.flatnonzero(
        lcp_array(data, suffixes, window_bytes) < window_bytes
    )
    min_ranks = np.minimum.reduceat(doc_ranks[suffixes], group_starts)
    doc_ranks[suffixes] = np.repeat(min_ranks, np.diff(group_starts, append=len(data)))
    is_duplicate = doc_ranks[window_starts] < ranks[segment_ids]
    return np.add.reduceat(
        is_duplicate.astype(np.int64) << bit_indices, sizes_to_offsets(n_windows)[:-1]
    )
