"""SparkSession setup and session utilities shared by all jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

K = TypeVar("K")
V = TypeVar("V")

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 8

# Defaults, applied unless the cluster or the caller overrides them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
# These can only be set at session startup.
STARTUP_CONF = {
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job runs more than the default 100 generated classes, and streams run them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With one class loader per session, every stream would recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
    metastore: bool = False,
) -> SparkSession:
    """Get or create a SparkSession. With ``metastore``, warehouse tables persist across runs."""
    builder = SparkSession.builder.appName("forecourt").config(
        map={**STARTUP_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    if metastore:
        builder = builder.enableHiveSupport()
    spark = builder.getOrCreate()
    for name, value in get_unset_conf(spark, DEFAULT_CONF).items():
        spark.conf.set(name, value)
    return spark


def get_unset_conf(spark: SparkSession, conf: Mapping[str, str]) -> dict[str, str]:
    """Return the entries of ``conf`` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in conf.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared ``spark.checkpoint.dir`` directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/forecourt/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    The result survives executor loss, has no lineage to recompute and gives the
    optimizer accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [[] for _ in struct]
    return spark.createDataFrame(
        pa.table([pa.array(c) for c in columns], struct.names), struct
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[K, Callable[[], V]]
) -> dict[K, Future[V]]:
    """Run independent steps concurrently and return their completed futures, including failures."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }


def map_concurrently(
    spark: SparkSession, func: Callable[[K], V], items: Iterable[K]
) -> dict[K, V]:
    """Apply ``func`` to each item concurrently. Once all finish, raise the first error, if any."""
    futures = run_concurrently(
        spark, {item: (lambda item=item: func(item)) for item in items}
    )
    return {item: future.result() for item, future in futures.items()}
