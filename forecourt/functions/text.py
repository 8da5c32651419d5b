"""Helpers for normalizing and comparing free text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

COMBINING_ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))
# All precomposed Latin, Greek and Cyrillic letters lie in this range.
ACCENTED_LETTERS = range(0x00C0, 0x2000)


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. ``trim`` alone removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def flatten_newlines(text: Column) -> Column:
    """Replace each line feed with one space."""
    return F.replace(text, F.lit("\n"), F.lit(" "))


def clean_text(text: Column) -> Column:
    """Strip, uppercase and flatten newlines. Nulls are preserved and blank text becomes empty."""
    return flatten_newlines(F.upper(strip_whitespace(text)))


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive spaces and trim leading and trailing spaces."""
    return F.trim(F.regexp_replace(text, " {2,}", " "))


def strip_affix(text: Column, prefix: str = "", suffix: str = "") -> Column:
    """Remove a literal prefix once, then a literal suffix once from the remainder."""
    without_prefix = F.regexp_replace(text, rf"\A{re.escape(prefix)}", "")
    return F.regexp_replace(without_prefix, rf"{re.escape(suffix)}\z", "")


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def is_token(text: Column, tokens: Iterable[str]) -> Column:
    """Check whether the stripped text equals one of the uppercase tokens, ignoring case."""
    return F.upper(strip_whitespace(text)).isin(*tokens)


def contains_token(text: Column, tokens: Iterable[str]) -> Column:
    """Check whether the text contains any of the uppercase tokens, ignoring case."""
    return F.upper(text).rlike("|".join(map(re.escape, tokens)))


def fold(text: Column) -> Column:
    """Return a case- and accent-insensitive comparison key. Spaces are significant.

    Grouping on this key is several times faster than on an ICU collation, because it hashes
    and sorts as plain bytes and ASCII text skips the accent table.
    """
    upper = F.upper(text)
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, upper).otherwise(F.translate(upper, *_accent_table()))


@cache
def _accent_table() -> tuple[str, str]:
    """Build ``translate`` arguments that unaccent uppercase letters and drop combining accents."""
    base_letters = {}
    for letter in map(chr, ACCENTED_LETTERS):
        base = unicodedata.normalize("NFD", letter).rstrip(COMBINING_ACCENTS)
        if letter.isupper() and len(base) == 1 and base != letter:
            base_letters[letter] = base
    return "".join(base_letters) + COMBINING_ACCENTS, "".join(base_letters.values())
