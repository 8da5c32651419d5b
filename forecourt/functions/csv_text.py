"""CSV grammar and helpers for parsing CSV text in a string column.

The grammar follows RFC 4180. A quote opens a quoted field only at the start of the field and is
literal text elsewhere. Unlike ``from_csv``, which needs a fixed schema, these helpers return
arrays, so files with different headers can share a plan and field count mismatches are detectable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent regex stack overflows on long fields.
_QUOTED = r'(?:"[^"]*+")*+'
_NEXT_FIELD = rf",({_QUOTED}[^,]*+)"


def record_pattern(line_breaks: str) -> str:
    """Build a regex matching a record up to the first unquoted character in ``line_breaks``.

    A record with an unclosed quote does not match in full.
    """
    field_pattern = rf'{_QUOTED}(?!")[^,{line_breaks}]*+'
    return f"{field_pattern}(?:,{field_pattern})*+"


def split_records(text: Column, line_break: str) -> Column:
    """Split text ending in ``line_break`` into records, keeping each record's terminator.

    If the text ends inside a quoted field, the last record is returned as an empty string.
    """
    pattern = f"({record_pattern(line_break)}{line_break})|(?s:.++)"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(1))


def split_fields(record: Column) -> Column:
    """Parse an RFC 4180 record into an array of field values."""
    return F.transform(split_raw_fields(record), field_value)


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_NEXT_FIELD), F.lit(1)
    )


def field_value(written: Column) -> Column:
    """Unquote and unescape a raw field. An empty field is null unless it is quoted."""
    unquoted = F.substring(written, 2, F.length(written) - 2)
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    is_quoted = written.startswith('"') & written.endswith('"')
    return F.when(is_quoted, unescaped).when(written != "", written)


def header_names(header_line: Column) -> Column:
    """Return the lowercase column names of a header line, in order and untrimmed."""
    return F.transform(
        split_fields(F.lower(header_line)), lambda name: F.coalesce(name, F.lit(""))
    )
