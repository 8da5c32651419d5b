"""Dictionary keyword matching for string columns.

Keywords match as literal, case-sensitive substrings. The leftmost match takes precedence, with
ties broken by keyword order. Empty keywords never match.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_MATCHES_NOTHING = "(?!)"


def _keyword_pattern(keywords: Iterable[str]) -> str:
    words = [word for word in keywords if word]
    if not words:
        return _MATCHES_NOTHING
    # A lookahead on the first character avoids trying every keyword at every position.
    first_chars = re.escape("".join(sorted({word[0] for word in words})))
    return f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, words))})"


def has_keyword(text: Column, keywords: Iterable[str]) -> Column:
    return text.rlike(_keyword_pattern(keywords))


def extract_first_keyword(text: Column, keywords: Iterable[str]) -> Column:
    """Return the leftmost keyword in the text, or null if none matches."""
    return F.regexp_substr(text, F.lit(_keyword_pattern(keywords)))


def extract_all_keywords(text: Column, keywords: Iterable[str]) -> Column:
    """Return all non-overlapping keyword matches from left to right."""
    return F.regexp_extract_all(text, F.lit(_keyword_pattern(keywords)), F.lit(0))


def standardize_region(
    text: Column, base_names: Iterable[str], directions: Iterable[str]
) -> Column:
    """Return ``<base name> <direction>`` if the text contains both, otherwise the original text."""
    # Two lookaheads match the parts independently in a single call.
    pattern = rf"(?s)\A(?=.*?({_keyword_pattern(directions)}))(?=.*?({_keyword_pattern(base_names)})).*"
    return F.regexp_replace(text, pattern, "$2 $1")


def full_name(text: Column, abbreviations: Mapping[str, str]) -> Column:
    """Expand text that exactly matches an abbreviation, otherwise return null."""
    short_forms = F.lit(list(abbreviations)).cast("array<string>")
    expansions = F.lit(list(abbreviations.values())).cast("array<string>")
    return F.try_element_at(F.map_from_arrays(short_forms, expansions), text)
