"""Validate rows against the key and column constraints declared by a :class:`Table`."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.errors import RejectedDataError
from forecourt.operators.keyed import comparison_key
from forecourt.schemas import Table


class ColumnRule(NamedTuple):
    """A validation rule for a single column. ``broken`` is true for rows that violate it."""

    column: str
    name: str
    broken: Column


def build_not_null_rules(table: Table) -> list[ColumnRule]:
    return [
        ColumnRule(f.name, "not_null", F.col(f.name).isNull())
        for f in table.fields
        if f.required
    ]


def build_length_rules(table: Table) -> list[ColumnRule]:
    return [
        ColumnRule(field.name, "max_length", length_fn(field.name) > limit)
        for field in table.fields
        for length_fn, limit in (
            (F.length, field.max_chars),
            (F.octet_length, field.max_bytes),
        )
        if limit is not None
    ]


def build_column_rules(table: Table) -> list[ColumnRule]:
    return build_not_null_rules(table) + build_length_rules(table)


def violates_any(rules: Iterable[ColumnRule]) -> Column:
    """Return a non-null predicate that is true for rows violating at least one rule."""
    return reduce(
        operator.or_, [rule.broken for rule in rules], F.lit(False)
    ).eqNullSafe(True)


def count_violations(df: DataFrame, rules: Iterable[ColumnRule]) -> DataFrame:
    """Count violating rows in a single pass, returning one row per rule."""
    results = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule"),
            F.count_if(rule.broken).alias("violations"),
            F.count("*").alias("rows_checked"),
        )
        for rule in rules
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def find_conflicting_keys(
    df: DataFrame, table: Table, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the non-null keys in ``df`` that are duplicated or already in ``existing_df``.

    ``already_stored`` flags the latter case. Only key columns are read and shuffled.
    """
    return count_key_conflicts(df, table, existing_df).drop("incoming_rows")


def count_key_conflicts(
    df: DataFrame, table: Table, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the same keys as :func:`find_conflicting_keys`, with an ``incoming_rows`` count."""
    key_cols = comparison_key(table)
    keyed_df = df.dropna(subset=table.key).withColumns(key_cols)
    keys_df = keyed_df.select(*key_cols, F.lit(False).alias("stored"))
    if existing_df is not None:
        keys_df = keys_df.union(
            existing_df.withColumns(key_cols).select(*key_cols, F.lit(True))
        )
    return (
        keys_df.groupBy(*key_cols)
        .agg(
            F.count_if(~F.col("stored")).alias("incoming"),
            F.bool_or("stored").alias("stored"),
        )
        .filter(F.col("incoming") + F.col("stored").cast("int") > 1)
        .select(*key_cols, "stored", "incoming")
        .toDF(*table.key, "already_stored", "incoming_rows")
    )


def describe_key_violations(
    df: DataFrame, table: Table, existing_df: DataFrame | None = None
) -> list[str]:
    """Describe the key conflicts that prevent appending ``df`` to ``existing_df``."""
    conflict_count = (
        find_conflicting_keys(df, table, existing_df).count() if table.key else 0
    )
    return (
        [f"{table.name}: {conflict_count} keys are repeated or already stored"]
        if conflict_count
        else []
    )


def describe_column_violations(df: DataFrame, table: Table) -> list[str]:
    """Return a message for each column rule violated by at least one row."""
    rules = build_column_rules(table)
    return [
        f"{table.name}: {result.violations} rows break {result.column_name} {result.rule}"
        for result in (count_violations(df, rules).collect() if rules else [])
        if result.violations
    ]


def validate_rows(
    df: DataFrame, table: Table, existing_df: DataFrame | None = None
) -> None:
    """Raise :class:`RejectedDataError` if appending ``df`` would violate a table constraint."""
    if violations := describe_column_violations(df, table) + describe_key_violations(
        df, table, existing_df
    ):
        raise RejectedDataError("; ".join(violations))
