"""Helpers for keying, ordering and joining documents while preserving their input columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forecourt import settings
from forecourt.operators.skew import HotKeys, find_hot_keys, lookup
from forecourt.session import materialize
from forecourt.sources.files import resolve_path
from forecourt.sources.tables import Tables

MAX_RANK = 2**63 - 1
_INPUT_PREFIX = "carried_"


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning a single small file to use all cores."""
    docs = Tables(spark, source).read("documents")
    files = docs.inputFiles()
    if len(files) == 1:
        fs, path = resolve_path(spark, spark._jvm.java.net.URI(files[0]))
        if fs.getFileStatus(path).getLen() < settings.max_partition_bytes(spark):
            return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def rank() -> Column:
    """Return a document's sort key in the corpus: its id, with nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK))


def row_key() -> Column:
    """Build a key that sorts by rank and disambiguates duplicate or null ids by text hash."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(rank().alias("rank"), doc_id, F.xxhash64("text").alias("text_hash"))


def prefix_input_columns(docs: DataFrame, **working_columns: Column) -> DataFrame:
    """Add working columns, prefixing the input columns to avoid name collisions."""
    prefixed_columns = [
        F.col(_quote_identifier(name)).alias(_INPUT_PREFIX + name)
        for name in docs.columns
    ]
    return docs.select(
        *prefixed_columns,
        *[column.alias(name) for name, column in working_columns.items()],
    )


def input_column(name: str) -> Column:
    return F.col(_quote_identifier(_INPUT_PREFIX + name))


def restore_input_columns(
    rows: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Undo :func:`prefix_input_columns`. Results replace same-named columns or are appended."""
    remaining_results = dict(results or {})
    input_names = [
        name.removeprefix(_INPUT_PREFIX)
        for name in rows.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    columns = [
        (
            remaining_results.pop(name.lower()).alias(name.lower())
            if name.lower() in remaining_results
            else input_column(name).alias(name)
        )
        for name in input_names
    ]
    return rows.select(
        *columns, *[column.alias(name) for name, column in remaining_results.items()]
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a join side that grows with the corpus.

    Spark might otherwise broadcast it based on its compressed size.
    """
    return rows.hint("merge")


def find_hot_row_keys(rows: DataFrame) -> HotKeys:
    """Find hot values of ``key``, a :func:`row_key`. Text is scanned only if an id is hot."""
    return find_hot_keys(rows, ["key"]) if find_hot_keys(rows, ["key.rank"]) else {}


def join_results(rows: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to their results on ``key``, handling skew from duplicate documents."""
    return lookup(
        rows,
        disable_broadcast(results),
        ["key"],
        how,
        find_hot_row_keys(rows),
        salt_by=["key"],
    )


def salt_hot_rows(rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add a ``copy`` salt column that is unique per row of a hot ``key`` and 0 otherwise.

    Salted rows are materialized so that the salts are stable across scans and task retries.
    """
    unsalted = rows.withColumn("copy", F.lit(0).cast("long"))
    if not hot_keys:
        return unsalted
    is_hot = F.xxhash64("key").isin(*hot_keys)
    salted = rows.filter(is_hot).withColumn("copy", F.monotonically_increasing_id())
    return unsalted.filter(~is_hot).unionByName(materialize(salted, "numbered-copies"))


def evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that filters do not recompute it."""
    return rows.withColumn(name, F.explode(F.array(value)))


def materialize_with_total(
    rows: DataFrame, label: str, amount: Column
) -> tuple[DataFrame, int]:
    """Materialize rows to shared scratch storage and sum ``amount`` in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.sum(amount).alias("total")), label
    )
    return materialized, observation.get["total"] or 0


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
