"""Word shingle sets and their bottom-k sketches, using a single 64-bit hash function."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.llm.arrays import (
    binary_array,
    flatten_text_bytes,
    expand_counts,
    find_words,
    list_array,
    mix64,
    sizes_to_offsets,
    run_start_mask,
    slices_by_weight,
)

_TEXT_BATCH_BYTES = 2**19
_SHINGLE_SET_SCHEMA = "set_id binary, n_shingles long, values array<long>"


def shingle_sets(
    df: DataFrame, shingle_size: int, sketch_size: int | None = None
) -> DataFrame:
    """Replace ``text`` with its set of ``shingle_size``-word shingles, ignoring ASCII case.

    ``values`` holds the shingle hashes in ascending order, truncated to ``sketch_size`` if given.
    ``n_shingles`` and the 128-bit ``set_id`` always describe the full set. A text with fewer than
    ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    passthrough_schema = df.drop("text").schema

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_weight(
                np.diff(flatten_text_bytes(batch["text"])[1]), _TEXT_BATCH_BYTES
            ):
                values, sizes = _compute_shingle_hashes(
                    batch["text"][chunk], shingle_size
                )
                set_columns = {"set_id": _set_ids(values, sizes), "n_shingles": sizes}
                if sketch_size is not None:
                    values = values[expand_counts(sizes)[1] < sketch_size]
                    sizes = np.minimum(sizes, sketch_size)
                passthrough_columns = {
                    name: batch[name][chunk] for name in passthrough_schema.names
                }
                yield pa.record_batch(
                    passthrough_columns
                    | set_columns
                    | {"values": list_array(values, sizes)}
                )

    schema = StructType([*passthrough_schema, *StructType.fromDDL(_SHINGLE_SET_SCHEMA)])
    return df.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        shingle_batches, schema
    )


def _compute_shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the count per text."""
    data, offsets = flatten_text_bytes(texts)
    is_upper = data - np.uint8(ord("A")) < 26
    _, word_hashes, word_offsets = find_words(
        data + is_upper * np.uint8(ord("a") - ord("A")), offsets
    )

    n_words = np.diff(word_offsets)
    counts = np.where(n_words > 0, np.maximum(n_words - shingle_size + 1, 1), 0)
    doc_indices, positions = expand_counts(counts)
    starts = word_offsets[doc_indices] + positions
    doc_lengths = n_words[doc_indices]
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(shingle_size):
        hashes = mix64(
            hashes + word_hashes.take(starts + step, mode="clip") * (step < doc_lengths)
        )

    values = hashes.view(np.int64)
    shingle_offsets = sizes_to_offsets(counts).tolist()
    for start, end in zip(shingle_offsets, shingle_offsets[1:]):
        values[start:end].sort()
    is_first = run_start_mask(values) | run_start_mask(doc_indices)
    return values[is_first], np.bincount(doc_indices[is_first], minlength=len(counts))


def _set_ids(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compute a 128-bit fingerprint for each set from two independent sums of its hashes."""
    values, offsets = values.view(np.uint64), sizes_to_offsets(sizes)
    sums = [
        np.diff(np.cumulative_sum(terms, include_initial=True)[offsets])
        for terms in (values, mix64(values))
    ]
    return binary_array(
        np.column_stack(sums).view(np.uint8).ravel(), np.full(len(sizes), 16)
    )
