"""File-level and row-level validation of data before it is loaded into a keyed table."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from forecourt.operators.constraints import (
    violates_any,
    find_conflicting_keys,
    build_column_rules,
    build_length_rules,
    build_not_null_rules,
)
from forecourt.operators.conversion import (
    PARSE_ERROR_COLUMN,
    FIELD_COUNT_ERROR,
    UNCLOSED_QUOTE_ERROR,
    parse_columns,
    parse_field,
)
from forecourt.operators.frames import union_all
from forecourt.operators.keyed import comparison_key
from forecourt.operators.skew import (
    find_hot_keys,
    lookup,
    may_have_hot_keys,
    with_group_totals,
)
from forecourt.schemas import ADDRESSES, Table
from forecourt.session import materialize

# Files are validated in groups. A set of files is encoded as a 64-bit mask, in which bit 0
# represents the stored table and the sign bit is unused.
FILES_PER_GROUP = 62
_STORED_BIT = 1

# Among incoming address rows with the same id, the one that sorts first by these columns is loaded.
DEDUP_ORDER = ("file_date", "created_at", "customer_id", "address", "city", "province")


@dataclass(frozen=True)
class FileValidationResult:
    """Validation counts for one address file. Any violation rejects the whole file."""

    rows_read: int = 0
    invalid_rows: int = 0
    repeated_ids: int = 0
    stored_ids: int = 0
    # The subset of invalid rows that failed to parse.
    unreadable_rows: int = field(default=0, compare=False)

    @property
    def accepted(self) -> bool:
        return not (self.invalid_rows or self.repeated_ids or self.stored_ids)

    @property
    def status(self) -> str:
        return "loaded" if self.accepted else "rejected"

    @property
    def outcome(self) -> str:
        """``empty`` or ``unreadable`` where applicable, otherwise the status."""
        if not self.rows_read:
            return "empty"
        return "unreadable" if self.unreadable_rows else self.status

    @property
    def rows_loaded(self) -> int:
        return self.rows_read if self.accepted else 0


def flag_invalid_rows(prepared: DataFrame, table: Table = ADDRESSES) -> DataFrame:
    """Flag rows as ``invalid`` if parsing failed or their cleaned values violate a column rule."""
    is_invalid = violates_any(build_column_rules(table))
    if PARSE_ERROR_COLUMN in prepared.columns:
        is_invalid |= F.isnotnull(PARSE_ERROR_COLUMN)
    return prepared.withColumn("invalid", is_invalid)


def judge_files(
    rows: DataFrame,
    file: str,
    files: Sequence[Hashable],
    existing: DataFrame,
    id_range: tuple[int | None, int | None] | None = None,
) -> dict[Hashable, FileValidationResult]:
    """Validate files as if they were loaded sequentially, in the given order.

    ``rows`` has ``id``, ``invalid`` and the column named by ``file``. Whether a file's ids
    conflict depends on which earlier files were accepted, but a loop over files would scan the
    stored table once per file. Instead Spark computes which files share ids, and only the final
    decision, on one row per file, is made sequentially.

    Passing the rows' minimum and maximum id as ``id_range`` saves a scan.
    """
    results: dict[Hashable, FileValidationResult] = {}
    has_parse_error = (
        F.isnotnull(PARSE_ERROR_COLUMN)
        if PARSE_ERROR_COLUMN in rows.columns
        else F.lit(False)
    ).alias("unreadable")
    # If the backlog spans several groups, compute a narrower id range for each group instead.
    known_range = id_range if len(files) <= FILES_PER_GROUP else None
    for group in batched(files, FILES_PER_GROUP):
        accepted = [name for name, result in results.items() if result.accepted]
        existing_ids = existing.select("id").union(
            rows.filter(F.col(file).isin(accepted)).select("id")
        )
        slot = (
            F.array_position(F.lit(list(group)), F.col(file)).cast("int").alias("slot")
        )
        group_rows = rows.filter(F.col(file).isin(*group)).select(
            slot, "id", "invalid", has_parse_error
        )
        min_id, max_id = known_range or group_rows.agg(F.min("id"), F.max("id")).first()
        # New ids are usually higher than existing ones, so this filter skips most of the table.
        ids_in_range = existing_ids.filter(
            F.col("id").between(F.lit(min_id), F.lit(max_id))
        )
        by_slot = _validate_file_group(group_rows, ids_in_range)
        results |= {
            name: by_slot.get(n, FileValidationResult())
            for n, name in enumerate(group, start=1)
        }
    return results


def _validate_file_group(
    rows: DataFrame, existing_ids: DataFrame
) -> dict[int, FileValidationResult]:
    counts = {
        "rows_read": F.count("*"),
        "invalid_rows": F.count_if("invalid"),
        "unreadable_rows": F.count_if("unreadable"),
        "repeated_ids": (F.isnotnull("id") & (F.count("*") > 1)).cast("int"),
    }
    id_counts = rows.groupBy("slot", "id").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    aggregates = [F.sum(name).alias(name) for name in counts]
    overlaps = _count_overlapping_ids(id_counts, existing_ids, *aggregates).persist()
    try:
        file_stats = (
            overlaps.groupBy("slot")
            .agg(F.bit_or("earlier").alias("rivals"), *aggregates)
            .collect()
        )
        results = {
            row.slot: FileValidationResult(**{name: row[name] for name in counts})
            for row in file_stats
        }
        overlap_masks = {row.slot: row.rivals for row in file_stats if row.rivals}
        loaded_mask = _STORED_BIT
        for slot, result in sorted(results.items()):
            if result.accepted and not overlap_masks.get(slot, 0) & loaded_mask:
                loaded_mask |= 1 << slot
        conflicts = overlaps.filter(F.col("earlier").bitwiseAND(loaded_mask) != 0)
        conflict_counts = (
            dict(conflicts.groupBy("slot").sum("ids").collect())
            if overlap_masks
            else {}
        )
    finally:
        overlaps.unpersist()
    return {
        slot: replace(r, stored_ids=conflict_counts.get(slot, 0))
        for slot, r in results.items()
    }


def _count_overlapping_ids(
    id_counts: DataFrame, existing_ids: DataFrame, *aggregates: Column
) -> DataFrame:
    """Count ``ids`` by file ``slot`` and by the bitmask of ``earlier`` sources that contain them.

    The zero mask is included, so ``aggregates`` cover the whole file. ``id_counts`` has one row
    per file and id, which keeps window partitions small however often an id is duplicated.
    """
    slot_bit = F.expr("shiftleft(1L, slot)")
    source_mask = F.bit_or(slot_bit).over(Window.partitionBy("id"))
    earlier_mask = F.when(
        F.isnotnull("id"), source_mask.bitwiseAND(slot_bit - 1)
    ).otherwise(0)
    return (
        id_counts.unionByName(
            existing_ids.withColumn("slot", F.lit(0)), allowMissingColumns=True
        )
        .withColumn("earlier", earlier_mask)
        .filter(F.col("slot") > 0)
        .groupBy("slot", "earlier")
        .agg(F.count("*").alias("ids"), *aggregates)
    )


def classify_addresses(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign each incoming address row an ``outcome``: invalid, loaded, replay or conflict.

    ``rows`` must have ``invalid`` and ``file_date``. The canonical row for an id is its existing
    row, or else its first valid incoming row, which is loaded. Any other row is a replay if it
    equals the canonical row, and a conflict otherwise. Duplicate ids are detected from the id
    column alone, so that full rows are compared only for those few ids.
    """
    valid = rows.filter(~F.col("invalid"))
    min_id, max_id = valid.agg(F.min("id"), F.max("id")).first()
    existing_in_range = existing.filter(
        F.col("id").between(F.lit(min_id), F.lit(max_id))
    )
    conflicting_ids = materialize(
        find_conflicting_keys(valid, ADDRESSES, existing_in_range), "contested"
    )

    hot_keys = find_hot_keys(valid, ["id"])
    candidates = valid.withColumn("is_new", F.lit(True)).unionByName(
        existing_in_range.withColumn("is_new", F.lit(False)), allowMissingColumns=True
    )
    candidates = lookup(candidates, conflicting_ids, ["id"], "left_semi", hot_keys)
    # Row numbers break ties between exact duplicates. Materialize them to keep them stable.
    candidates = materialize(
        candidates.withColumn("row_no", F.monotonically_increasing_id()), "claims"
    )
    values = F.struct(*DEDUP_ORDER[1:])
    canonical_row = F.min(
        F.struct("is_new", "file_date", values.alias("values"), "row_no")
    )
    outcome = (
        F.when(F.col("holder.row_no") == F.col("row_no"), "loaded")
        .when(values.eqNullSafe(F.col("holder.values")), "replay")
        .otherwise("conflict")
    )
    resolved = with_group_totals(
        candidates, ["id"], {"holder": canonical_row}, hot_keys
    )
    groups = [
        (rows.filter("invalid"), F.lit("invalid")),
        (
            lookup(valid, conflicting_ids, ["id"], "left_anti", hot_keys),
            F.lit("loaded"),
        ),
        (resolved.filter("is_new"), outcome),
    ]
    return union_all(
        df.select(*rows.columns, label.alias("outcome")) for df, label in groups
    )


def classify_export(
    text_rows: DataFrame, table: Table, existing: DataFrame
) -> DataFrame:
    """Return an export's distinct, typed rows with ``raw`` text, ``outcome`` and ``copies``.

    Row-level validation errors take precedence. Among identical valid rows, all but one are a
    ``repeat``. Distinct valid rows that share a key, or use an existing one, are all a
    ``key_conflict``, because there is no way to tell which is correct.
    """
    key_exprs = comparison_key(table)
    typed_key = {name: parse_field(table.field(name)) for name in table.key}
    incoming = text_rows.withColumns({"raw": F.struct(*table.columns), **typed_key})
    incoming = incoming.withColumns(key_exprs).select(
        *key_exprs, "raw", PARSE_ERROR_COLUMN
    )
    observation = Observation()
    may_be_skewed = may_have_hot_keys(incoming, list(key_exprs))
    incoming = materialize(
        incoming.observe(observation, may_be_skewed.alias("suspect")), "export"
    )
    existing_keys = existing.withColumns(key_exprs).select(*key_exprs)
    candidates = incoming.unionByName(existing_keys, allowMissingColumns=True)
    # An export's keys are mostly unique, so it rarely needs a separate scan for hot keys.
    hot_keys = find_hot_keys(
        candidates if observation.get["suspect"] else existing_keys, list(key_exprs)
    )
    if not hot_keys:
        # Repartition by key so the duplicate count and the per-key count share one shuffle.
        candidates = candidates.repartition(*key_exprs)
    distinct_rows = candidates.groupBy(*candidates.columns).agg(
        F.count("*").alias("copies")
    )
    aggregates = {"claims": F.count_if(F.isnull("flaw") | F.isnull("raw"))}
    validated = with_group_totals(
        _with_validation_errors(distinct_rows, table),
        list(key_exprs),
        aggregates,
        hot_keys,
    )

    def build_outcome(outcome: Column, copies: Column) -> Column:
        return F.struct(outcome.alias("outcome"), copies.cast("bigint").alias("copies"))

    first_outcome = F.when(F.col("claims") > 1, "key_conflict").otherwise("loaded")
    outcome_counts = F.when(
        F.isnull("flaw"),
        F.array(
            build_outcome(first_outcome, F.lit(1)),
            build_outcome(F.lit("repeat"), F.col("copies") - 1),
        ),
    ).otherwise(F.array(build_outcome(F.col("flaw"), F.col("copies"))))
    classified = validated.select(*table.columns, "raw", F.inline(outcome_counts))
    return classified.filter(F.isnotnull("raw") & (F.col("copies") > 0))


def _with_validation_errors(rows: DataFrame, table: Table) -> DataFrame:
    """Parse ``raw`` into typed columns and add the first non-key validation error as ``flaw``."""
    text_rows = rows.select("*", "raw.*").withColumn(
        "incomplete", violates_any(build_not_null_rules(table))
    )
    validation_error = (
        F.when(F.col(PARSE_ERROR_COLUMN) == UNCLOSED_QUOTE_ERROR, UNCLOSED_QUOTE_ERROR)
        .when(F.col(PARSE_ERROR_COLUMN) == FIELD_COUNT_ERROR, "unreadable")
        .when(F.col("incomplete"), "missing_value")
        .when(F.col(PARSE_ERROR_COLUMN) == "price", "bad_price")
        .when(F.isnotnull(PARSE_ERROR_COLUMN), "unreadable")
        .when(violates_any(build_length_rules(table)), "too_long")
    )
    return parse_columns(text_rows, table, fractions=True).withColumn(
        "flaw", validation_error
    )
