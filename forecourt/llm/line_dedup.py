"""Deduplicate sequences of lines across the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.documents import (
    prefix_input_columns,
    input_column,
    join_results,
    restore_input_columns,
    row_key,
)
from forecourt.llm.expressions import (
    WORD_PATTERN,
    total_span_length,
    digest,
    let,
    split_lines,
    merge_window_spans,
    window_starts,
)
from forecourt.operators.skew import with_group_totals
from forecourt.session import materialize


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from ``text`` every window of lines that duplicates an earlier one in the corpus.

    Windows overlap and are matched exactly against the original input. Earlier means in a preceding
    document or earlier in the same one. Lines of a first occurrence are removed only if they also
    fall in a different window that is a duplicate. Entirely blank windows are ignored.

    Preserves the input columns and adds ``n_lines``, ``n_removed`` and ``removed_spans``, the
    maximal zero-based ranges ``[start, end)`` of removed lines. Null text and text shorter than
    one window are unchanged, and text with all lines removed becomes empty. Rows that share an id
    are ordered by text hash; identical rows are not deduplicated against each other.

    Only window digests are shuffled by content, and digests of hot windows skip that shuffle.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    digests = let(
        split_lines(F.col("text")), lambda lines: _window_digests(lines, window_lines)
    )
    windows = docs.select(row_key().alias("key"), "text").select(
        "key", F.posexplode(digests)
    )
    windows = materialize(
        windows.toDF("key", "start", "digest").dropna(), "line-windows"
    )

    position = F.struct("key", "start")
    duplicate_starts = (
        with_group_totals(windows, ["digest"], {"first": F.min(position)})
        .filter(position > F.col("first"))
        .groupBy("key")
        .agg(F.collect_set("start").alias("starts"))
    )
    rows = join_results(
        prefix_input_columns(docs, key=row_key()), duplicate_starts, "left"
    )
    starts = F.coalesce("starts", F.array().cast("array<int>"))
    rows = rows.withColumn("spans", merge_window_spans(starts, window_lines))

    text, spans = input_column("text"), F.col("spans")
    deduplicated_text = let(
        split_lines(text),
        lambda lines: F.array_join(_lines_outside_spans(lines, spans), "\n"),
    )
    results = {
        "text": F.when(F.size(spans) > 0, deduplicated_text).otherwise(text),
        "n_lines": F.size(split_lines(text)).cast("long"),
        "n_removed": total_span_length(spans),
        "removed_spans": spans,
    }
    return restore_input_columns(rows, results)


def _window_digests(lines: Column, width: int) -> Column:
    """Return the digest of each window, or null for blank windows."""

    def hash_window(start: Column) -> Column:
        window = F.concat_ws("\n", *[lines[start + offset] for offset in range(width)])
        return let(window, lambda text: F.when(text.rlike(WORD_PATTERN), digest(text)))

    return F.transform(window_starts(lines, width), hash_window)


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by any span."""
    gap_starts = F.concat(F.array(F.lit(0)), spans["end"])
    gap_ends = F.concat(spans["start"], F.array(F.size(lines)))
    return F.flatten(
        F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(lines, start + 1, end - start),
        )
    )
