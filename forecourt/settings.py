"""Tuning settings, stored in the Spark session config so they can be set with ``--conf``."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

HOT_KEY_MIN_ROWS = "spark.forecourt.hotKey.minRows"
JDBC_URL = "spark.forecourt.jdbc.url"


def hot_key_min_rows(spark: SparkSession) -> int:
    """Return the minimum row count for splitting a key, regardless of its share of the table."""
    return int(spark.conf.get(HOT_KEY_MIN_ROWS, "10000"))


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per input partition for splittable files."""
    return _get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes. A negative value disables broadcasting."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def jdbc_url(spark: SparkSession) -> str | None:
    """Return the JDBC URL of the target database for table copies, if configured."""
    return spark.conf.get(JDBC_URL, None)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
