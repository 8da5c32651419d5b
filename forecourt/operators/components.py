"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each node picks the lowest-hash node among itself and its neighbours as its representative. This
shrinks any graph by a constant factor on average, so a chain of ``n`` nodes takes about
``log n`` iterations, and fully contracted components drop out of later iterations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from forecourt import settings
from forecourt.operators.skew import HotKeys, find_hot_keys, lookup, with_group_totals
from forecourt.session import materialize


def build_star_edges(
    df: DataFrame, node_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Build edges ``(a, b)`` from each node to the minimum node with the same ``group_cols``.

    This gives the same connectivity as all pairs within each group, with at most one edge per row.
    """
    with_min_node = with_group_totals(
        df.select(node_col, *group_cols), group_cols, {"b": F.min(node_col)}
    )
    return with_min_node.select(F.col(node_col).alias("a"), "b").filter(
        F.col("a") != F.col("b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` in the undirected edges ``(a, b)``, with its ``component``.

    The component label is one of its nodes, but not necessarily the minimum.
    """
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    edges = materialize(edges, "edges").select(F.inline(both_directions))

    iterations: list[tuple[DataFrame, HotKeys]] = []
    is_cross_group = F.col("group_a") != F.col("group_b")
    min_hub_degree = settings.hot_key_min_rows(edges.sparkSession)
    remaining_edges = math.inf
    while remaining_edges:
        hubs = find_hot_keys(edges, ["a"]) if remaining_edges >= min_hub_degree else {}
        observation = Observation()
        contracted = _contract_edges(edges.distinct(), seed=len(iterations), hubs=hubs)
        contracted = contracted.observe(
            observation, F.count_if(is_cross_group).alias("left")
        )
        contracted = materialize(contracted, "contraction")
        iterations.append(
            (contracted.select("a", "group_a").distinct().toDF("node", "group"), hubs)
        )
        edges = (
            contracted.filter(is_cross_group)
            .select("group_a", "group_b")
            .toDF("a", "b")
        )
        remaining_edges = observation.get["left"]

    # Propagate labels backwards from the last iteration so the large tables are joined only once.
    labels = iterations.pop()[0].toDF("node", "component")
    for node_groups, hubs in reversed(iterations):
        joined = lookup(
            node_groups, labels.toDF("group", "component"), ["group"], "left", hubs
        )
        labels = joined.select(
            "node", F.coalesce("component", "group").alias("component")
        )
    return labels


def _contract_edges(edges: DataFrame, seed: int, hubs: HotKeys) -> DataFrame:
    """Assign each edge's endpoints to groups. Edges must be listed in both directions."""

    def build_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("rank"),
            F.col(node_col).alias("node"),
        )

    def with_source_group(df: DataFrame) -> DataFrame:
        df = with_group_totals(
            df, ["a"], {"neighbour": F.min(build_sort_key("b"))}, hubs
        )
        return df.withColumn(
            "group_a", F.least("neighbour", build_sort_key("a"))["node"]
        )

    reversed_edges = (
        with_source_group(edges).select("b", "a", "group_a").toDF("a", "b", "group_b")
    )
    return (
        with_source_group(reversed_edges).select("a", "group_a", "group_b").distinct()
    )
