"""Parse numbers, dates and timestamps from strings. Invalid input returns null and never raises.

Spark's casts tolerate padding, partial dates and trailing text, so each parser first validates
the exact format and leaves only range and calendar checks to the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import contains_token, is_token, strip_whitespace

# Placeholders entered for an unknown birth date. "Kosong" is Indonesian for "empty".
NULL_TOKENS = ("NULL", "KOSONG", "NONE", "")
# Placeholders that also indicate an unknown value when they appear as substrings.
NULL_FRAGMENTS = ("NULL", "KOSONG")

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_CLOCK = r"\d\d?:[0-5]\d:[0-5]\d"

# Accepted birth date formats. Dates that end in the year are parsed day-first.
BIRTH_DATE_LAYOUTS = {
    "ymd_dash": rf"(?<y>{_YEAR})-(?<m>\d\d?)-(?<d>\d\d?)",
    "ymd_slash": rf"(?<y>{_YEAR})/(?<m>\d\d?)/(?<d>\d\d?)",
    "dmy_slash": rf"(?<d>\d\d?)/(?<m>\d\d?)/(?<y>{_YEAR})",
}


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.when(matches(text, r"[+-]?\d+"), text.try_cast("bigint"))


def strip_thousands(text: Column) -> Column:
    """Remove all dots. Rupiah amounts have no decimals, so ``12.5`` becomes ``125``."""
    return F.replace(text, F.lit("."), F.lit(""))


def parse_price(text: Column) -> Column:
    """Parse an integer rupiah amount, allowing dot thousands separators and surrounding spaces."""
    return parse_integer(F.trim(strip_thousands(text)))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(matches(text, _ISO_DATE), text.try_cast("date"))


def parse_timestamp(text: Column, fractions: bool = False) -> Column:
    """Parse a ``yyyy-MM-dd H:mm:ss`` timestamp, optionally with up to microsecond precision."""
    pattern = f"{_ISO_DATE} {_CLOCK}" + (r"(\.\d{1,6})?" if fractions else "")
    return F.when(matches(text, pattern), text.try_cast("timestamp_ntz"))


def parse_birth_date(text: Column, strip: bool = True) -> Column:
    """Parse a date in any of :data:`BIRTH_DATE_LAYOUTS`. Padded input requires ``strip``."""
    if strip:
        text = strip_whitespace(text)
    ymd_candidates = [
        F.when(
            matches(text, pattern), F.regexp_replace(text, pattern, "${y}-${m}-${d}")
        )
        for pattern in BIRTH_DATE_LAYOUTS.values()
    ]
    return F.coalesce(*ymd_candidates).try_cast("date")


def birth_date_form(text: Column) -> Column:
    """Return the name of a birth date's format, or the reason it parses to null."""
    format_label = (
        F.when(text.isNull(), "missing")
        .when(is_token(text, NULL_TOKENS), "null_token")
        .when(contains_token(text, NULL_FRAGMENTS), "contains_token")
        .when(parse_birth_date(text).isNull(), "unparsed")
    )
    for name, pattern in BIRTH_DATE_LAYOUTS.items():
        format_label = format_label.when(matches(strip_whitespace(text), pattern), name)
    return format_label
