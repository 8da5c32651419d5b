"""Streaming sinks that write to the warehouse.

Checkpoints and state are stored under the warehouse location, so a restarted query resumes where
it stopped. Without a trigger ``interval``, such as ``"1 minute"``, a query processes all available
data and terminates.

No stream sets a watermark. Sales and visits can arrive months late and must still be counted, so
state is retained indefinitely. It is stored in RocksDB, outside the executors' heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forecourt.schemas import Table
from forecourt.session import configured, is_local_mode, get_unset_conf
from forecourt.sources.warehouse import Warehouse

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_batch(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Stream to a table with ``write_batch``, which must be idempotent as batches may replay."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return _start_query(warehouse, table, writer, interval, DataStreamWriter.start)


def upsert_changes(
    warehouse: Warehouse,
    table: Table,
    aggregated_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the groups of a streaming aggregate that changed in each batch.

    The rows are totals rather than increments, so replaying a batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.upsert(table, batch_df)

    warehouse.create(table)
    return for_each_batch(
        warehouse, table, aggregated_df, upsert_batch, "update", interval
    )


def overwrite_each_batch(
    warehouse: Warehouse,
    table: Table,
    aggregated_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    interval: str | None = None,
) -> StreamingQuery:
    """On each batch, apply ``transform`` to the complete aggregate and overwrite the table."""

    def overwrite_table(batch_df: DataFrame, _: int) -> None:
        warehouse.replace(table, transform(batch_df).select(*table.columns))

    warehouse.create(table)
    return for_each_batch(
        warehouse, table, aggregated_df, overwrite_table, "complete", interval
    )


def append_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append to a table through Spark's file sink, which commits each batch exactly once."""
    folder = f"{warehouse.folder(table)}/stream"
    writer = (
        df.select(*table.columns).writeStream.format("parquet").option("path", folder)
    )
    name = warehouse.qualified(table)
    return _start_query(warehouse, table, writer, interval, lambda w: w.toTable(name))


def _start_query(
    warehouse: Warehouse,
    table: Table,
    writer: DataStreamWriter,
    interval: str | None,
    start_fn: Callable[[DataStreamWriter], StreamingQuery],
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = f"{warehouse.location}/_streams/{table.name}"
    spark = warehouse.spark
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local_mode(spark):
        # Each partition has its own state store, and Spark's default of 200 overloads one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A streaming query copies the session config when it starts.
    with configured(spark, get_unset_conf(spark, defaults)):
        return start_fn(
            writer.trigger(**trigger).option("checkpointLocation", checkpoint_path)
        )
