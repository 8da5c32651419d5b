"""Parse string columns into the types declared by a :class:`Table`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import parsing
from forecourt.schemas import Field, Table

# Holds the reason a record is malformed: one of the two error codes below, or the name of the
# first column that fails to parse. Null for a valid record.
PARSE_ERROR_COLUMN = "fault"
FIELD_COUNT_ERROR = "field_count"
# An unclosed quote consumes the rest of the file, so jobs must not treat the file as processed.
UNCLOSED_QUOTE_ERROR = "unclosed_quote"


def parse_field(field: Field, fractions: bool = False) -> Column:
    """Parse a string column into the field's type, returning null where parsing fails."""
    text = F.col(field.name)
    match field.notation or field.type:
        case "string":
            return text
        case "bigint":
            return parsing.parse_integer(text)
        case "price":
            return parsing.parse_price(text)
        case "date":
            return parsing.parse_iso_date(text)
        case "birth_date":
            return parsing.parse_birth_date(text, strip=False)
        case "timestamp_ntz":
            return parsing.parse_timestamp(text, fractions)
    return text.try_cast(field.type)


def parse_columns(df: DataFrame, table: Table, fractions: bool = False) -> DataFrame:
    """Parse the table's columns and record the name of the first that fails in ``fault``.

    An existing parse error takes precedence, and other columns pass through unchanged.
    Unparseable birth dates are common and are treated as unknown rather than as errors.
    ``fractions`` allows fractional seconds in timestamps.
    """
    fields = [field for field in table.fields if field.type != "string"]
    parsed_df = df.withColumns(
        {f"_typed_{f.name}": parse_field(f, fractions) for f in fields}
    )
    typed_cols = {field.name: F.col(f"_typed_{field.name}") for field in fields}
    errors = [
        (
            F.col(PARSE_ERROR_COLUMN)
            if PARSE_ERROR_COLUMN in df.columns
            else F.lit(None).cast("string")
        )
    ]
    errors += [
        F.when(
            F.col(field.name).isNotNull() & typed_cols[field.name].isNull(), field.name
        )
        for field in fields
        if field.notation != "birth_date"
    ]
    data_cols = [name for name in df.columns if name != PARSE_ERROR_COLUMN]
    return parsed_df.select(
        *[typed_cols.get(name, F.col(name)).alias(name) for name in data_cols],
        F.coalesce(*errors).alias(PARSE_ERROR_COLUMN),
    )


def inferred_type(text: Column) -> Column:
    """Aggregate to the first of bigint, double, boolean and string that fits every value.

    Dates, times and dotted prices remain strings so that inference does not pre-empt cleaning.
    """

    def all_values_match(predicate: Column) -> Column:
        return F.bool_and(F.when(text.isNotNull(), predicate))

    return (
        F.when(all_values_match(parsing.parse_integer(text).isNotNull()), "bigint")
        .when(all_values_match(parsing.matches(text, r"[+-]?\d+(\.\d+)?")), "double")
        .when(all_values_match(parsing.matches(text, "(?i)true|false")), "boolean")
        .otherwise("string")
    )
