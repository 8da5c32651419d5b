"""Find the near-duplicate edges that comparing each set with a hub can miss.

A neighbourhood is the union of all posting lists with the same hub. Any two similar sets share a
posting list, so they are either a hub and its member or two members of one neighbourhood. Core
members, those known to be connected to the hub, need no comparison with each other. The rest are
compared exactly with all members, in bounded-size tiles that emit at most one edge per member.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import expand_counts, flatten_list_array, run_start_mask
from forecourt.llm.blocks import Blocks, KeyAggregator
from forecourt.llm.documents import materialize_with_total
from forecourt.operators.skew import HotKeys, lookup, with_group_totals
from forecourt.session import materialize

# A tile is two chunks of members. A member's weight is its shingle count plus a fixed cost for
# its row in the pairwise matrix.
CHUNK_WEIGHT = 2**18
MEMBER_WEIGHT = 2**9
_MATRIX_COLUMNS = 2**12


def find_neighbourhood_edges(
    pairs: DataFrame,
    verified_pairs: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    hot_hubs: HotKeys,
) -> DataFrame:
    """Return edges ``(a, b)`` that, together with ``verified_pairs``, connect all similar sets."""
    members = materialize(
        _find_unresolved_neighbourhoods(pairs, verified_pairs, hot_hubs),
        "neighbourhoods",
    )
    sets = _with_shared_counts(sets.join(members, "set_id", "left_semi"))
    members = members.join(sets, "set_id")

    # Shingles unique to a set cap its similarity to every other set, even the smallest. This prunes
    # large groups that share a long passage and little else, without any pairwise comparison.
    min_sizes = members.groupBy("hub").agg(F.min("n_shingles").alias("smallest"))
    size = F.col("n_shingles")
    n_shared = F.col("n_shared")
    p, q = threshold.numerator, threshold.denominator
    can_match = (n_shared * q >= size * p) & (
        n_shared * (p + q) >= (size + F.col("smallest")) * p
    )
    members = lookup(members, min_sizes, ["hub"], hot=hot_hubs).filter(can_match)

    tiles = _tiled(members, hot_hubs).select("hub", "tile", "set_id", "known", "values")
    return tiles.groupBy("hub", "tile").applyInArrow(
        lambda tile: _spanning_edges(tile, threshold), "a binary, b binary"
    )


def _find_unresolved_neighbourhoods(
    pairs: DataFrame, verified_pairs: DataFrame, hot_hubs: HotKeys
) -> DataFrame:
    """Return the members of neighbourhoods that may contain a new edge.

    Members with the same ``known`` label are already connected through their best matching hub.
    """
    best_hub = F.max(F.struct("typicality", "hub"))["hub"].alias("label")
    labels = verified_pairs.groupBy("set_id").agg(
        best_hub, F.collect_set("hub").alias("hubs")
    )
    hub_labels = labels.select("set_id", "label").toDF("hub", "hub_label")
    members = lookup(
        pairs.join(labels, "set_id", "left"), hub_labels, ["hub"], "left", hot_hubs
    )

    core_label = F.coalesce("hub_label", "hub")
    known_label = F.when(F.array_contains("hubs", F.col("hub")), core_label)
    members = members.withColumn("known", F.coalesce(known_label, "label", "set_id"))
    label_bounds = {"least": F.min("known"), "greatest": F.max("known")}
    return (
        with_group_totals(members, ["hub"], label_bounds, hot_hubs)
        .filter("least != greatest")
        .select(
            "hub", "set_id", "known", (F.col("known") == core_label).alias("is_core")
        )
    )


def _with_shared_counts(sets: DataFrame) -> DataFrame:
    """Add ``n_shared``, an upper bound on how many of a set's shingles occur in another set."""
    sets, n_hashes = materialize_with_total(sets, "open-sets", F.col("n_shingles"))
    blocks = Blocks.of(sets, F.xxhash64("set_id"), 8 * n_hashes)
    aggregator = KeyAggregator(np.add, blocks.count)

    def count_hashes(block: pa.Table) -> pa.Table:
        values, _ = flatten_list_array(block["values"])
        return aggregator.ask(
            block["block"][0].as_py(), values.view(np.uint64), np.ones_like(values)
        )

    def count_shared(block: pa.Table, counted: pa.Table) -> pa.Table:
        values, sizes = flatten_list_array(block["values"])
        is_shared = (
            aggregator.totals(counted, values.view(np.uint64), np.ones_like(values)) > 1
        )
        n_shared = np.bincount(expand_counts(sizes)[0][is_shared], minlength=len(sizes))
        return pa.table({"set_id": block["set_id"], "n_shared": n_shared})

    hash_counts = aggregator.replies(blocks.map(count_hashes, aggregator.schema))
    shared_counts = blocks.map(
        count_shared, "set_id binary, n_shared long", counted=hash_counts
    )
    return sets.join(materialize(shared_counts, "shared-counts"), "set_id")


def _tiled(members: DataFrame, hot_hubs: HotKeys) -> DataFrame:
    """Replicate each member to every ``tile`` containing its chunk, skipping core-core tiles."""
    is_core = F.col("is_core")

    def estimate_chunks(condition: Column) -> Column:
        return F.sum(
            F.when(condition, (F.col("n_shingles") + MEMBER_WEIGHT) / CHUNK_WEIGHT)
        )

    aggregations = {
        "loose": estimate_chunks(~is_core),
        "core": estimate_chunks(is_core),
        "members": F.count("*"),
    }
    members = with_group_totals(members, ["hub"], aggregations, hot_hubs)
    n_noncore = F.ceil("loose")
    n_core = F.coalesce(F.ceil("core"), F.lit(0))
    set_hash = F.xxhash64("set_id")
    chunk = F.when(is_core, n_noncore + F.pmod(set_hash, n_core)).otherwise(
        F.pmod(set_hash, n_noncore)
    )
    n_partners = F.when(is_core, n_noncore).otherwise(n_noncore + n_core)
    return (
        members.filter("loose > 0 AND members > 1")
        .withColumn("chunk", chunk)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        # Tiles also compare within each chunk, so self-pairing is only needed for a single chunk.
        .filter((F.col("chunk") != F.col("partner")) | (n_noncore + n_core == 1))
        .withColumn("tile", F.sort_array(F.array("chunk", "partner")))
    )


def _spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link each member to the first member of its component in this tile, skipping known links."""
    values, sizes = flatten_list_array(tile["values"])
    size_sums = np.add.outer(sizes, sizes, dtype=np.int64)
    p, q = threshold.numerator, threshold.denominator
    labels = tile["known"].combine_chunks().dictionary_encode().indices.to_numpy()
    adjacency = (
        _pairwise_intersection_sizes(values, sizes) * (p + q) >= size_sums * p
    ) | np.equal.outer(labels, labels)

    roots = np.full(len(sizes), -1)
    for root in range(len(sizes)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    edges = pa.table({"a": tile["set_id"], "b": tile["set_id"].take(roots)})
    return edges.filter(labels != labels[roots])


def _pairwise_intersection_sizes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of set intersection sizes. Only off-diagonal entries are meaningful."""
    order = np.argsort(values)
    is_first = run_start_mask(values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = expand_counts(sizes)[0][order][is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    batch_starts = np.flatnonzero(run_start_mask(columns // _MATRIX_COLUMNS)).tolist()
    for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
        batch_columns = columns[batch] % _MATRIX_COLUMNS
        incidence = np.zeros((len(sizes), batch_columns[-1] + 1), np.float32)
        incidence[rows[batch], batch_columns] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
