"""Heuristic quality filters: remove non-prose lines, then decide which documents to keep.

Everything is a projection of built-in functions, so there is no shuffle and no key skew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.documents import (
    prefix_input_columns,
    input_column,
    evaluated_once,
    restore_input_columns,
)
from forecourt.llm.expressions import (
    WORD_PATTERN,
    total_span_length,
    hash_part,
    let,
    split_lines,
    merge_window_spans,
    null_to_empty,
    pack_hash_position,
    unpack_position,
    window_starts,
    word_count,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WORDS = 3
LINE_REJECTION_REASONS = ("navigation", "boilerplate", "punctuation")

_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
_UNUSUAL_MARK = r"[!?#*$%&|<>=_~^@{}\\]"
_MENU_SEPARATOR = r" [|>»›•·/] "
_MENU_LABEL = (
    r"(?i)^\W*+(?:home|menu|search|share|next|previous|log ?in|sign (?:in|up)|read more"
    r"|back to top|skip to (?:main )?content)\W*+$"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`evaluate_document_quality`."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Maximum percentage of the text's characters that line filtering may remove.
    max_loss_percent: int = 40
    max_mark_percent: int = 10
    max_menu_item_words: int = 3
    # Longer lines containing a boilerplate phrase are treated as prose that happens to mention it.
    max_boilerplate_chars: int = 200
    boilerplate: tuple[str, ...] = (
        "all rights reserved",
        "licensed under",
        "released under",
        "privacy policy",
        "terms of use",
        "terms of service",
        "cookie policy",
        "use cookies",
        "uses cookies",
        "enable javascript",
        "subscribe to our newsletter",
        "lorem ipsum",
    )


def evaluate_document_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, cleaned text and a ``kept`` flag to each document.

    The metrics are computed on the original text:

    - ``n_words`` and ``word_chars``: the word count and the total code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    - ``base_failed``: too few words, or too many repeated words.

    ``clean_text`` excludes the lines rejected by :func:`line_fault`. ``n_navigation_lines``,
    ``n_boilerplate_lines`` and ``n_punctuation_lines`` count them, and ``lost_chars`` counts the
    characters removed. ``kept`` is false if ``base_failed`` or if too much text was removed.

    Null text has all-zero metrics, stays null and is not kept. Rows are evaluated independently,
    so ids, ties and duplicate rows do not affect the result.
    """
    text = input_column("text")
    metrics = F.col("measures")
    cleaned = F.col("cleaning")
    df = evaluated_once(
        prefix_input_columns(docs), "measures", _compute_text_metrics(text)
    )
    df = evaluated_once(
        df, "cleaning", let(split_lines(text), lambda lines: _clean_lines(lines, rules))
    )

    n_words = metrics["n_words"]
    n_chars = F.length(null_to_empty(text)).cast("long")
    too_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | too_repetitive
    lost_chars = n_chars - F.length(cleaned["text"])
    results = {
        **{name: metrics[name] for name in df.schema["measures"].dataType.names},
        "base_failed": base_failed,
        "kept": ~base_failed & (100 * lost_chars <= rules.max_loss_percent * n_chars),
        **{f"n_{reason}_lines": cleaned[reason] for reason in LINE_REJECTION_REASONS},
        "lost_chars": lost_chars,
        "clean_text": F.when(text.isNotNull(), cleaned["text"]),
    }
    return restore_input_columns(df, results)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return passing documents with their input columns, removing rejected lines from ``text``."""
    evaluated = evaluate_document_quality(
        prefix_input_columns(docs, text=F.col("text")), rules
    )
    return restore_input_columns(
        evaluated.filter("kept"), {"text": F.col("clean_text")}
    )


def line_fault(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule that a line violates, or null. Blank lines always pass.

    - ``navigation``: a standalone menu label, or three or more short delimited items.
    - ``boilerplate``: a short line with a legal or cookie phrase.
    - ``punctuation``: no terminal punctuation in its second half, or too many special characters.
    """
    length = F.length(line).cast("long")
    is_short = length <= rules.max_boilerplate_chars
    is_menu = let(
        F.regexp_count(line, F.lit(_MENU_SEPARATOR)),
        lambda n: (n >= 2)
        & (word_count(line) - n <= rules.max_menu_item_words * (n + 1)),
    )
    phrases = F.lit([phrase.lower() for phrase in rules.boilerplate]).cast(
        "array<string>"
    )
    has_phrase = let(
        F.lower(line), lambda lowered: F.exists(phrases, lambda p: lowered.contains(p))
    )
    lacks_sentence_end = ~F.substr(line, F.floor(length / 2).cast("int")).rlike(
        _SENTENCE_END
    )
    is_symbol_heavy = let(
        F.regexp_count(line, F.lit(_UNUSUAL_MARK)).cast("long"),
        lambda n: (n > 3) & (100 * n > rules.max_mark_percent * length),
    )
    reason = (
        F.when(is_menu | is_short & line.rlike(_MENU_LABEL), "navigation")
        .when(is_short & has_phrase, "boilerplate")
        .when(lacks_sentence_end | is_symbol_heavy, "punctuation")
    )
    return F.when(line.rlike(WORD_PATTERN), reason)


def _clean_lines(lines: Column, rules: QualityRules) -> Column:
    def build_result(reasons: Column) -> Column:
        def count_rejected(reason: str) -> Column:
            return (
                F.size(F.filter(reasons, lambda r: r == reason))
                .cast("long")
                .alias(reason)
            )

        valid_lines = F.filter(lines, lambda _, i: reasons[i].isNull())
        return F.struct(
            F.array_join(valid_lines, "\n").alias("text"),
            *map(count_rejected, LINE_REJECTION_REASONS),
        )

    return let(F.transform(lines, lambda line: line_fault(line, rules)), build_result)


def _compute_text_metrics(text: Column) -> Column:
    nonblank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(null_to_empty(text), F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                nonblank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": total_span_length(
                merge_window_spans(_repeated_windows(words), REPEAT_WORDS)
            ),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return let(split_words(text), build_metrics)


def _repeated_windows(words: Column) -> Column:
    """Return the start positions of repeated n-grams, matched by hash and then verified exactly."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WORDS)]

    def hash_ngram(start: Column) -> Column:
        return pack_hash_position(F.hash(*get_ngram(start)).cast("long"), start)

    def resolve_ngram(packed: Column) -> Column:
        start = unpack_position(packed)
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    candidates = _filter_duplicated_items(
        F.transform(window_starts(words, REPEAT_WORDS), hash_ngram), hash_part
    )
    return _filter_duplicated_items(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram["window"]
    )["start"]


def _filter_duplicated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` is not unique. It must be the items' leading sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, i: Column) -> Column:
            prev_key = key(F.get(sorted_items, i - 1))
            next_key = key(F.get(sorted_items, i + 1))
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_duplicate)

    return let(F.sort_array(items), keep_duplicates)
