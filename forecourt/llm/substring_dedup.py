"""Word-level substring deduplication using recompression.

:mod:`forecourt.llm.recompression` assigns identical windows the same symbols in every task.
Deduplication makes three passes over blocks of documents:

1. Count each window's longest symbol across the corpus. Adjacent windows usually share this
   symbol, and a window whose symbol occurs only once cannot be a duplicate.
2. For the remaining windows, find the earliest document with the same signature over all symbols.
3. Remove the windows that first occur in another document.

No passages are shuffled and no document pairs are generated, so even a passage that appears in a
third of the corpus costs only one entry per window per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import find_words, run_start_mask
from forecourt.llm.blocks import KeyAggregator
from forecourt.llm.recompression import parse_windows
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

_RESULT_SCHEMA = f"doc_id long, has_text boolean, kept binary, n_words long, n_removed long, spans {SPANS_TYPE}"


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every word covered by a window that also occurs in an earlier document.

    Words are split on ASCII whitespace and compared without normalization. Windows never cross
    document boundaries and are matched against the original input. Repeats within a document, or
    among rows with the same id, are kept. Other columns are ignored. Each output row contains:

    - ``doc_id``, ``n_words`` and ``n_removed``.
    - ``removed_spans``: maximal removed word ranges, from ``start`` (0-based) to ``end`` (exclusive).
    - ``text``: the text without those words and their trailing whitespace. Nulls are preserved.
    """
    if window_words < 2:
        raise ValueError("A window needs at least two words")
    corpus = TextBlocks(docs)
    symbol_counts = KeyAggregator(np.add, corpus.count)
    min_ranks = KeyAggregator(np.minimum, corpus.count, np.int64)

    def count_symbols(block: TextBlock) -> pa.Table:
        return symbol_counts.ask(
            block.number, *_ParsedBlock(block, window_words).top_symbols()
        )

    def emit_signatures(block: TextBlock, counted: pa.Table) -> pa.Table:
        parsed = _ParsedBlock(block, window_words)
        candidates = parsed.suspects(symbol_counts, counted)
        return min_ranks.ask(block.number, *parsed.claims(candidates))

    def remove_duplicates(
        block: TextBlock, counted: pa.Table, holders: pa.Table
    ) -> pa.Table:
        parsed = _ParsedBlock(block, window_words)
        candidates = parsed.suspects(symbol_counts, counted)
        signatures, ranks, routing_keys = parsed.claims(candidates)
        is_duplicate = window_mask(parsed.offsets, window_words, block.is_copy)
        is_duplicate[candidates] = (
            min_ranks.totals(holders, signatures, ranks, routing_keys) < ranks
        )
        return parsed.without(
            *covered_ranges(is_duplicate, window_words, parsed.offsets)
        )

    counts_df = symbol_counts.replies(corpus.map(count_symbols, symbol_counts.schema))
    signatures_df = corpus.map(emit_signatures, min_ranks.schema, counted=counts_df)
    return corpus.map(
        remove_duplicates,
        _RESULT_SCHEMA,
        counted=counts_df,
        holders=min_ranks.replies(signatures_df),
    ).select(
        "doc_id",
        F.when(F.col("has_text"), F.col("kept").cast("string")).alias("text"),
        "n_words",
        "n_removed",
        F.col("spans").alias("removed_spans"),
    )


class _ParsedBlock:
    """A tokenized block and the recompression symbols of its windows."""

    def __init__(self, block: TextBlock, window_words: int):
        self._block = block
        self._word_starts, word_hashes, self.offsets = find_words(
            block.data, block.offsets
        )
        self._tops, self._signatures = parse_windows(word_hashes, window_words)
        is_eligible = window_mask(self.offsets, window_words, ~block.is_copy)
        self._windows = np.flatnonzero(is_eligible)
        self._has_new_top = (run_start_mask(self._tops) | run_start_mask(is_eligible))[
            self._windows
        ]

    def top_symbols(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest symbol and a count of 1 for each run of windows that share it."""
        symbols = self._tops[self._windows[self._has_new_top]]
        return symbols, np.ones(len(symbols), np.int64)

    def suspects(self, aggregator: KeyAggregator, counted: pa.Table) -> np.ndarray:
        """Return the candidate windows, whose longest symbol occurs more than once."""
        is_shared = aggregator.totals(counted, *self.top_symbols()) > 1
        return self._windows[is_shared[np.cumsum(self._has_new_top) - 1]]

    def claims(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the signatures, document ranks and routing keys of the given windows.

        Routing keys also depend on the longest symbol, so colliding signatures usually land in
        different buckets and the collision risk per window does not grow with the corpus.
        """
        signatures = self._signatures[windows]
        ranks = self._block.ranks[document_indices(self.offsets, windows)]
        return signatures, ranks, signatures ^ self._tops[windows]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Build the block's result table with the given word ranges removed."""
        block = self._block
        next_word_starts = np.append(self._word_starts, len(block.data))[ends]
        text_ends = block.offsets[document_indices(self.offsets, starts) + 1]
        columns = {
            "doc_id": block.doc_ids,
            "has_text": block.has_text,
            "kept": block.without(
                self._word_starts[starts], np.minimum(next_word_starts, text_ends)
            ),
            "n_words": np.diff(self.offsets),
            "n_removed": sum_per_document(self.offsets, starts, ends - starts),
            "spans": span_lists(self.offsets, starts, ends),
        }
        return pa.table(columns)
