"""Merge-on-read keyed tables that a stream updates by writing only each batch's changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.keyed import max_row_per_key
from forecourt.schemas import LOAD_ID, Table
from forecourt.sources.warehouse import BASE_LOAD, Warehouse

DELTAS_BEFORE_COMPACTION = 64


@dataclass(frozen=True)
class DeltaTable:
    """A table that resolves each key to its maximum row, comparing columns from left to right.

    Every batch appends its rows as one delta load, and reads deduplicate by key. Periodic
    compaction replaces all loads with the deduplicated rows, which limits read amplification.
    """

    warehouse: Warehouse
    table: Table

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally restricted to ``keys``."""
        df = self.warehouse.read(self.table)
        if keys is not None:
            df = df.join(keys, list(self.table.key), "left_semi")
        return self.winners(df)

    def winners(self, rows: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self.table.columns if name not in self.table.key
        ]
        return max_row_per_key(rows, self.table.key, value_columns)

    def has_batch(self, number: int) -> bool:
        return _batch_load_id(number) in self.warehouse.partitions(self.table)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Publish a batch's rows as a delta, unless the table already has that batch."""
        warehouse = self.warehouse
        table = self.table
        load_id = _batch_load_id(batch_id)
        delta_df = rows.select(*table.columns, F.lit(load_id).alias(LOAD_ID))
        warehouse.publish(warehouse.stage(table, delta_df), load_id)
        # Keep the latest load registered, because Spark may replay that batch.
        older_load_ids = warehouse.partitions(table) - {BASE_LOAD, load_id}
        if len(older_load_ids) >= DELTAS_BEFORE_COMPACTION:
            warehouse.replace(table, self.read())
            for compacted_load_id in older_load_ids:
                warehouse.withdraw(table, compacted_load_id)


def _batch_load_id(batch_id: int) -> str:
    return f"batch-{batch_id}"
