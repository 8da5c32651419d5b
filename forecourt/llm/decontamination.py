"""Detect benchmark contamination in training documents using winnowing.

The method is from Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document
fingerprinting" (SIGMOD 2003). Each window of words is fingerprinted by its minimum k-gram hash.
The fingerprint depends only on the window, so a window shared by a document and a benchmark item
selects the same k-gram in both, and a join on fingerprints has no false negatives. Each hit is
then extended to the surrounding windows, whose words are compared exactly.

Benchmark windows are deduplicated before the search. Item ids are resolved afterwards, once per
document and item set, so a prompt shared by thousands of items does not fan out per occurrence.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.documents import (
    prefix_input_columns,
    evaluated_once,
    join_results,
    materialize_with_total,
    restore_input_columns,
    row_key,
)
from forecourt.llm.expressions import (
    total_span_length,
    hash_part,
    let,
    extract_matches,
    merge_window_spans,
    pack_hash_position,
    unpack_position,
    window_starts,
)
from forecourt.operators.frames import union_all
from forecourt.operators.skew import lookup
from forecourt.session import materialize

# Runs of digits, ASCII letters and non-ASCII characters.
TOKEN_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# Each extension takes about 60 bytes. Larger benchmarks fall back to a shuffle join.
MAX_BROADCAST_EXTENSIONS = 1_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` items (``item_id``, ``text``).

    Texts are compared word by word, ignoring ASCII case and punctuation. Each item is split into
    sliding windows of ``window_words`` words. A shorter item forms a single window, and an item
    without words has none. The added columns are:

    - ``n_words``: the document's word count.
    - ``n_hit``: the number of words covered by a matching window.
    - ``hit_spans``: those words as maximal zero-based ranges ``[start, end)``.
    - ``item_ids``: the sorted, distinct ids of the items with a matching window.
    - ``contaminated``: whether any window matches.

    A null text has no words. An item with a null id produces hits but is not listed. Duplicate
    items count once, and duplicate documents each get the same result.
    """
    item_windows = materialize(
        _item_windows(benchmark, window_words).distinct(), "item-windows"
    )
    unique_windows = materialize(
        item_windows.groupBy("window").agg(_set_id("item_id").alias("holders")),
        "wanted",
    )
    hits = _find_window_occurrences(docs, unique_windows, window_words, gram_words)
    hits_per_document = hits.groupBy("key").agg(
        F.collect_set(F.struct("start", "length")).alias("windows"),
        F.collect_set("holders").alias("holders"),
    )
    positions = F.transform(
        "windows",
        lambda window: F.sequence(window.start, window.start + window["length"] - 1),
    )
    spans = merge_window_spans(F.array_distinct(F.flatten(positions)), 1)
    matches = materialize(
        hits_per_document.select("key", spans.alias("spans"), "holders"), "leaks"
    )
    matches = matches.drop("holders").join(
        _collect_item_ids(matches, item_windows, unique_windows), "key"
    )

    def coalesce_to_empty(name: str) -> Column:
        return F.coalesce(name, F.array().cast(matches.schema[name].dataType))

    n_words = F.size(extract_matches(F.col("text"), TOKEN_PATTERN)).cast("long")
    rows = join_results(
        prefix_input_columns(docs, key=row_key(), n_words=n_words), matches, "left"
    )
    results = {
        "n_words": F.col("n_words"),
        "n_hit": total_span_length(coalesce_to_empty("spans")),
        "hit_spans": coalesce_to_empty("spans"),
        "item_ids": coalesce_to_empty("item_ids"),
        "contaminated": F.col("spans").isNotNull(),
    }
    return restore_input_columns(rows, results)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` would flag, leaving the rest unchanged."""
    unique_windows = _item_windows(benchmark, window_words).select("window").distinct()
    hits = _find_window_occurrences(
        docs, materialize(unique_windows, "wanted"), window_words, gram_words
    )
    contaminated_keys = materialize(hits.select("key").distinct(), "leaks")
    return restore_input_columns(
        join_results(
            prefix_input_columns(docs, key=row_key()), contaminated_keys, "left_anti"
        )
    )


def _find_window_occurrences(
    docs: DataFrame, unique_windows: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return each match's document ``key``, ``start``, ``length`` and any extra window columns."""
    if not 1 <= gram_words <= window_words:
        raise ValueError("A k-gram must have at least one word and fit in a window")
    windows = unique_windows.select(F.split("window", " ").alias("words"))

    # Windows shorter than a k-gram need a smaller k. For each k, the winnowing span is the
    # length of the shortest window that uses it.
    gram_size = F.least(F.size("words"), F.lit(gram_words))
    span_by_gram_size = dict(
        windows.groupBy(gram_size).agg(F.min(F.size("words"))).collect()
    )
    span_by_gram_size = span_by_gram_size or {gram_words: window_words}

    tokenized_docs = docs.select(
        row_key().alias("key"),
        extract_matches(F.col("text"), TOKEN_PATTERN).alias("words"),
    )
    candidates = union_all(
        _extend_hits(
            winnow(tokenized_docs, k, span),
            _fingerprint_window_offsets(windows.filter(gram_size == k), k, span),
            window_words,
        )
        for k, span in span_by_gram_size.items()
    )
    return lookup(
        materialize(candidates, "candidate-windows"), unique_windows, ["window"]
    ).drop("window")


def winnow(rows: DataFrame, gram_words: int, span: int) -> DataFrame:
    """Select the minimum k-gram hash of every ``span`` consecutive ``words``, once per position.

    Adds ``fingerprint`` and its ``position``. Exploding to one row per window before deduplicating
    keeps the work in a single codegen loop, whereas array functions would be interpreted.
    """
    start = F.col("window_start")
    n_grams = span - gram_words + 1

    def pack_gram_hash(offset: int) -> Column:
        gram_hash = F.xxhash64(
            *[F.get("hashes", start + (offset + i)) for i in range(gram_words)]
        )
        return pack_hash_position(gram_hash, start + offset)

    def select_min_hash(offsets: range) -> Column:
        hashes = [F.col(f"gram_{offset + 1}") for offset in offsets]
        return F.least(*hashes) if len(hashes) > 1 else hashes[0]

    current_min = select_min_hash(range(n_grams))
    previous_min = select_min_hash(range(-1, n_grams - 1))
    return (
        # Fingerprints only generate candidates, so lowercasing non-ASCII characters too is safe.
        rows.withColumn(
            "hashes", F.transform("words", lambda word: F.xxhash64(F.lower(word)))
        )
        .withColumn("window_start", F.explode(window_starts(F.col("hashes"), span)))
        .withColumns(
            {
                f"gram_{offset + 1}": pack_gram_hash(offset)
                for offset in range(-1, n_grams)
            }
        )
        .transform(evaluated_once, "choices", F.array(current_min, previous_min))
        .filter("window_start = 0 OR choices[0] != choices[1]")
        .select(
            *rows.columns,
            "window_start",
            hash_part(F.col("choices")[0]).alias("fingerprint"),
            unpack_position(F.col("choices")[0]).alias("position"),
        )
    )


def _join_lowercase_words(words: Column) -> Column:
    return F.translate(
        F.array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase
    )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        width = F.greatest(F.least(F.size(words), F.lit(window_words)), F.lit(1))
        return F.transform(
            window_starts(words, width), lambda i: F.slice(words, i + 1, width)
        )

    exploded_windows = F.explode(
        let(extract_matches(F.col("text"), TOKEN_PATTERN), build_windows)
    ).alias("words")
    window = _join_lowercase_words(F.col("words")).alias("window")
    return benchmark.select("item_id", exploded_windows).select("item_id", window)


def _set_id(member_col: str) -> Column:
    """Hash a group of distinct members to an order-independent 128-bit id without collecting them."""
    return F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(salt), member_col)).alias(salt) for salt in "ab"]
    )


def _collect_item_ids(
    matches: DataFrame, item_windows: DataFrame, unique_windows: DataFrame
) -> DataFrame:
    """Resolve the item set ids in ``holders`` to sorted ``item_ids`` for each document ``key``."""
    set_members = (
        lookup(item_windows, unique_windows, ["window"])
        .select("holders", "item_id")
        .distinct()
    )
    matched_sets = matches.select("key", F.explode("holders").alias("holders"))
    matched_items = lookup(matched_sets, set_members, ["holders"])
    return matched_items.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def _fingerprint_window_offsets(
    windows: DataFrame, gram_words: int, span: int
) -> DataFrame:
    """For each fingerprint, collect its offset in and the length of each window that selects it."""
    extension = F.struct(
        F.col("position").alias("lead"), F.size("words").alias("length")
    )
    extensions, n_extensions = materialize_with_total(
        winnow(windows.select("words"), gram_words, span)
        .filter("window_start = 0")
        .groupBy("fingerprint")
        .agg(F.collect_set(extension).alias("extensions")),
        "item-fingerprints",
        F.size("extensions"),
    )
    return (
        F.broadcast(extensions)
        if n_extensions <= MAX_BROADCAST_EXTENSIONS
        else extensions
    )


def _extend_hits(
    fingerprints: DataFrame, extensions: DataFrame, window_words: int
) -> DataFrame:
    """Extend fingerprint hits to candidate windows using the benchmark's offsets and lengths."""
    # Keep only the words near each fingerprint, in case the join requires a shuffle.
    context_start = F.greatest(F.col("position") - window_words + 1, F.lit(0))
    context = F.slice("words", context_start + 1, 2 * window_words - 1).alias("context")
    start = F.col("position") - F.col("lead")
    words = F.slice("context", start - context_start + 1, F.col("length"))
    return (
        fingerprints.select("key", "fingerprint", "position", context)
        .join(extensions, "fingerprint")
        .select("*", F.inline("extensions"))
        .filter(
            (start >= 0)
            & (start + F.col("length") <= context_start + F.size("context"))
        )
        .select(
            "key",
            start.alias("start"),
            "length",
            _join_lowercase_words(words).alias("window"),
        )
    )
