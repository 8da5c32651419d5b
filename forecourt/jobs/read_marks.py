"""Checkpoints that track how far an incremental refresh has read its sources."""

from __future__ import annotations

from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forecourt.functions.labels import timestamp_ntz_literal
from forecourt.operators.frames import union_with_label
from forecourt.plans.history import entered_since
from forecourt.schemas import LOAD_ID, Field, Table
from forecourt.session import materialize, create_small_df
from forecourt.sources.warehouse import Warehouse

_CHECKPOINT_SCHEMA = "kind string, mark string, copies bigint"


class ReadCheckpoints:
    """Read checkpoints for one mart. Save them last, so that an interrupted run is reprocessed.

    A source with a ``load_id`` is a stored table and is checkpointed per load, ignoring row
    timestamps. Other sources rely on ``created_at`` to detect new rows. Their checkpoint is a
    watermark (the latest timestamp not in the future) plus a hash of each row at or after it. A
    late row with an older or null timestamp is only picked up when its key is next updated.
    """

    def __init__(self, warehouse: Warehouse, mart: Table):
        fields = [Field(name, "string") for name in ("source", "kind", "mark")]
        self._table = Table(
            f"{mart.name}_read_marks", (*fields, Field("copies", "bigint"))
        )
        self._warehouse = warehouse
        self._next: dict[str, DataFrame] = {}
        warehouse.create(self._table)
        self._saved = warehouse.read(self._table)
        # Collect only one row per source or load. Row-level hashes stay in the table.
        self._positions = self._saved.filter("kind != 'row'").collect()

    def has_read(self, source: Table) -> bool:
        """Return whether the source has a saved checkpoint. If not, all its rows are unread."""
        return any(position.source == source.name for position in self._positions)

    def unread(self, source: Table, df: DataFrame, as_of: datetime) -> DataFrame:
        """Return the rows not covered by a saved checkpoint, or all rows on the first run."""
        if LOAD_ID in df.columns:
            result = _get_new_rows_by_load(df, self._marks(source, "folder"))
        else:
            checkpoint_df = self._saved.filter(F.col("source") == source.name)
            result = _get_new_rows_by_watermark(
                df, max(self._marks(source, "time"), default=None), checkpoint_df, as_of
            )
        new_df, self._next[source.name] = result
        return new_df

    def save(self) -> None:
        self._warehouse.replace(self._table, union_with_label("source", self._next))

    def _marks(self, source: Table, kind: str) -> set[str]:
        return {
            p.mark for p in self._positions if (p.source, p.kind) == (source.name, kind)
        }


def _get_new_rows_by_load(
    df: DataFrame, processed_folders: set[str]
) -> tuple[DataFrame, DataFrame]:
    # A rewritten load moves to a new folder, so it is treated as new again.
    folders = {unquote(file.rpartition("/")[0]) for file in df.inputFiles()}
    new_folders = folders - processed_folders
    load_ids = [unquote(folder.rpartition(f"/{LOAD_ID}=")[2]) for folder in new_folders]
    records = [("folder", folder, 1) for folder in folders]
    return df.filter(F.col(LOAD_ID).isin(load_ids)), create_small_df(
        df.sparkSession, records, _CHECKPOINT_SCHEMA
    )


def _get_new_rows_by_watermark(
    df: DataFrame,
    saved_watermark: str | None,
    checkpoint_df: DataFrame,
    as_of: datetime,
) -> tuple[DataFrame, DataFrame]:
    created_at = F.col("created_at")
    watermark = (
        datetime.fromisoformat(saved_watermark) if saved_watermark else datetime.min
    )
    is_in_range = created_at.between(
        timestamp_ntz_literal(watermark), timestamp_ntz_literal(as_of)
    )
    max_created_at = (
        F.max(F.when(is_in_range, created_at)).cast("string").alias("newest")
    )
    hashed_df = df.withColumn("mark", F.md5(F.to_json(F.struct(*df.columns))))
    if saved_watermark:
        # The new rows and next checkpoint both come from this subset, so the source is scanned once.
        observation = Observation()
        hashed_df = materialize(
            entered_since(hashed_df, watermark).observe(observation, max_created_at),
            "recent-rows",
        )
        match_counts_df = (
            hashed_df.select("mark")
            .join(checkpoint_df, "mark")
            .groupBy("mark", "copies")
            .count()
        )
        unchanged_df = match_counts_df.filter(F.col("count") == F.col("copies"))
        new_df = hashed_df.join(unchanged_df, "mark", "left_anti").drop("mark")
        metrics = observation.get
    else:
        new_df = df
        metrics = df.agg(max_created_at).first()
    watermark = (
        datetime.fromisoformat(metrics["newest"]) if metrics["newest"] else watermark
    )
    watermark_df = create_small_df(
        df.sparkSession, [("time", watermark.isoformat(), 1)], _CHECKPOINT_SCHEMA
    )
    hash_counts_df = (
        entered_since(hashed_df, watermark).groupBy(F.lit("row"), "mark").count()
    )
    return new_df, watermark_df.unionByName(
        hash_counts_df.toDF("kind", "mark", "copies")
    )
