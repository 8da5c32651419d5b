"""Two-stage suffix array construction and longest common prefix (LCP) arrays.

The method is from Itoh and Tanaka, "An efficient method for in memory construction of suffix
arrays" (SPIRE 1999), with the suffix types of Ko and Aluru (CPM 2003). Suffixes are compared up to
a given depth, treating the text as zero-padded.
"""

from __future__ import annotations

import numpy as np

from forecourt.llm.arrays import (
    expand_counts,
    sliding_uint64,
    sizes_to_offsets,
    run_start_mask,
)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a non-empty text, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successors) are sorted directly. They fill the
    tail of their first byte's bucket, and one scan over the buckets induces the L-type suffixes.
    """
    is_s_type = _s_type_mask(text)
    s_suffixes = _sort_directly(text, np.flatnonzero(is_s_type), depth)

    bucket_offsets = sizes_to_offsets(np.bincount(text, minlength=256))
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    buckets, local_indices = expand_counts(s_counts)
    suffixes = np.empty(len(text), np.int64)
    suffixes[(bucket_offsets[1:] - s_counts)[buckets] + local_indices] = s_suffixes
    _induce_l_type_suffixes(text, suffixes, bucket_offsets)
    return suffixes


def lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix with the previous one, capped at ``depth`` bytes."""
    words64 = sliding_uint64(text, depth)
    lcp = np.zeros(len(suffixes), np.int32)
    indices = np.arange(1, len(suffixes))
    left = suffixes[:-1]
    right = suffixes[1:]
    for offset in range(0, depth, 8):
        diff_bits = words64[offset:][left] ^ words64[offset:][right]
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lcp[indices] += trailing_zeros >> 3
        tied = np.flatnonzero(diff_bits == 0)
        indices = indices[tied]
        left = left[tied]
        right = right[tied]
    return np.minimum(lcp, depth)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes: those whose first byte is smaller than the next differing byte."""
    run_starts = np.flatnonzero(run_start_mask(text))
    is_s_run = np.append(text[run_starts[:-1]] < text[run_starts[1:]], False)
    return np.repeat(is_s_run, np.diff(run_starts, append=len(text)))


def _sort_directly(text: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes a few bytes at a time, refining only the groups that are still tied."""
    words64 = sliding_uint64(text, depth)
    tied = np.arange(len(positions))
    group_ids = np.zeros(len(positions), np.uint64)
    offset = 0
    while offset < depth and len(tied):
        width = (63 - int(group_ids[-1]).bit_length()) // 8
        unsorted = positions[tied]
        keys = (group_ids << 8 * width) | (
            words64[offset:][unsorted].byteswap() >> 64 - 8 * width
        )
        sort_order = np.argsort(keys)
        positions[tied] = unsorted[sort_order]
        is_first = run_start_mask(keys[sort_order])
        is_tied = ~(is_first & np.append(is_first[1:], True))
        tied = tied[is_tied]
        group_ids = np.cumsum(is_first[is_tied], dtype=np.uint64)
        offset += width
    return positions


def _induce_l_type_suffixes(
    text: np.ndarray, suffixes: np.ndarray, bucket_offsets: np.ndarray
) -> None:
    """Fill the head of each bucket with its L-type suffixes, ordered by their successors."""
    heads = bucket_offsets[:-1].copy()
    suffixes[heads[text[-1]]] = len(text) - 1
    heads[text[-1]] += 1

    def get_predecessors(start: int, end: int) -> np.ndarray:
        positions = suffixes[start:end]
        return positions[positions > 0] - 1

    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # Runs of this byte induce suffixes into the bucket that is being scanned.
        cursor = bucket_offsets[byte]
        while cursor < heads[byte]:
            predecessors = get_predecessors(cursor, heads[byte])
            cursor = heads[byte]
            predecessors = predecessors[text[predecessors] == byte]
            suffixes[cursor : cursor + len(predecessors)] = predecessors
            heads[byte] += len(predecessors)

        predecessors = get_predecessors(bucket_offsets[byte], bucket_offsets[byte + 1])
        predecessors = predecessors[text[predecessors] > byte]
        counts = np.bincount(text[predecessors], minlength=256)
        buckets, local_indices = expand_counts(counts)
        suffixes[heads[buckets] + local_indices] = predecessors[
            np.argsort(text[predecessors], kind="stable")
        ]
        heads += counts
