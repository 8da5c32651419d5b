"""Find frequent values (heavy hitters) in a single pass, without shuffling the input rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-task sketches are first merged into this many groups, so no single task receives them all.
MERGE_GROUPS = 256


def find_frequent_values(
    df: DataFrame, value: Column, min_share: float, error: float
) -> DataFrame:
    """Find every ``value`` in at least ``min_share`` of rows, and none below ``min_share - error``.

    Each result has a row count ``estimate`` and the exact ``total``. Nulls are ignored. A
    frequent-items sketch with ``m`` counters never underestimates, and overestimates by at most
    ``3.5 / m`` of the total.
    """
    num_counters = math.ceil(4 / error)
    top_k = math.ceil(1 / (min_share - error))
    return (
        df.select(value.alias("value"))
        .dropna()
        .groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
        )
        # Group by a constant so that empty input, which has no sketches to combine, yields no rows.
        .groupBy(F.lit(True))
        .agg(
            F.sum("rows").alias("total"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total")
        .toDF("value", "estimate", "total")
        .filter(F.col("estimate") / F.col("total") >= min_share)
    )
