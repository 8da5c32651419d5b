"""Column expressions for the words, lines and sliding windows of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A Spark array holds at most 2 GB, which is fewer than 2**28 strings.
POSITION_BITS = 28
POSITION_MASK = 2**POSITION_BITS - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    An expression inlined in a lambda would be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), F.lit(0))


def split_words(text: Column) -> Column:
    """Split on ASCII whitespace, using a single-character split as it is faster than a regex."""
    normalized = null_to_empty(text)
    for whitespace_char in "\t\n\v\f\r":
        normalized = F.replace(normalized, F.lit(whitespace_char), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def split_lines(text: Column) -> Column:
    """Split on line feeds. Empty text yields one empty line, and null yields an empty array."""
    return F.coalesce(F.split(text, "\n"), F.array().cast("array<string>"))


def digest(value: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, to be shuffled in place of the full text."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def window_starts(items: Column, width: int | Column) -> Column:
    """Return the zero-based start index of each sliding window of ``width`` array elements."""
    last_start = F.size(items) - width
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def pack_hash_position(content_hash: Column, position: Column) -> Column:
    """Pack a hash into the high bits of a long and a position into the low bits.

    Packed values sort by hash, then by position.
    """
    return F.shiftleft(content_hash, POSITION_BITS).bitwiseOR(position)


def hash_part(placed: Column) -> Column:
    return F.shiftright(placed, POSITION_BITS)


def unpack_position(placed: Column) -> Column:
    return placed.bitwiseAND(POSITION_MASK).cast("int")


def merge_window_spans(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows of ``width`` at ``starts`` into ``[start, end)`` spans."""

    def build_spans(sorted_starts: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return F.coalesce(right - left > width, F.lit(True))

        first_starts = F.filter(
            sorted_starts, lambda start, i: has_gap(F.get(sorted_starts, i - 1), start)
        )
        last_starts = F.filter(
            sorted_starts, lambda start, i: has_gap(start, F.get(sorted_starts, i + 1))
        )
        return F.zip_with(
            first_starts,
            last_starts,
            lambda first, last: F.struct(
                first.alias("start"), (last + width).alias("end")
            ),
        )

    return let(F.sort_array(starts), build_spans)


def total_span_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
