"""Group near-duplicate documents using bottom-k MinHash sketches.

A sketch is the ``k`` smallest shingle hashes of a document (Broder, "On the resemblance and
containment of documents", 1997). The algorithm avoids enumerating all pairs within a group:

1. Deduplicate identical shingle sets.
2. Apply prefix filtering: similar sets share most of their sketch, so each is indexed under only
   its rarest hashes. Boilerplate is frequent and stays out of the inverted index.
3. Pair the members of each posting list with its hub (its most typical member). Filter the pairs
   by their union-sketch estimate, then verify them with the Jaccard similarity of the full sets.
4. Two members of a posting list can be similar even if one is not similar to the hub.
   :mod:`forecourt.llm.neighbourhoods` finds those edges by exact comparison.
5. Compute the groups as the connected components of the similarity graph.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    expand_counts,
    flatten_list_array,
    list_array,
    sizes_to_offsets,
)
from forecourt.llm.blocks import Blocks, KeyAggregator
from forecourt.llm.documents import (
    prefix_input_columns,
    join_results,
    materialize_with_total,
    restore_input_columns,
    row_key,
)
from forecourt.llm.neighbourhoods import find_neighbourhood_edges
from forecourt.llm.shingles import shingle_sets
from forecourt.operators.components import connected_components
from forecourt.operators.skew import find_hot_keys, lookup, with_group_totals
from forecourt.session import materialize

_KEY_TYPE = "struct<rank: long, doc_id: long, text_hash: long>"
_ENTRY_SCHEMA = (
    f"set_id binary, key {_KEY_TYPE}, n_shingles long, sketch array<long>, lists array<long>,"
    " typicality double"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    ``miss_probability`` bounds the false-negative probability for a pair exactly at the threshold.
    The probability is lower for more similar pairs, and zero if their union fits in a sketch.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 128
    miss_probability: float = 1e-12

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs a word"
            )
        if not self.min_common:
            raise ValueError(
                "The sketch is too small for this threshold and miss probability"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def min_common(self) -> int:
        """High-probability lower bound on a similar pair's overlap within a full union sketch."""
        k, p = self.sketch_size, self.ratio
        cdf = accumulate(
            math.comb(k, i) * p**i * (1 - p) ** (k - i) for i in range(k + 1)
        )
        return next(
            i
            for i, probability in enumerate(cdf)
            if probability > self.miss_probability
        )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    ``component_id`` is the earliest id in the connected component, and ``kept`` is true if that is
    the document's own id. Null texts and texts without words have an empty set and match nothing.
    Rows that share an id are linked only through their texts. Other columns are ignored, and
    empty input returns no rows.
    """
    doc_id = F.col("key.doc_id")
    component_id = F.col("first.doc_id")
    return _with_group_representative(docs, config).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the earliest, with all its columns."""
    representative_keys = (
        _with_group_representative(docs, config).filter("key = first").select("key")
    )
    representatives = join_results(
        prefix_input_columns(docs, key=row_key()), representative_keys, "left_semi"
    )
    return restore_input_columns(representatives.dropDuplicates(["key"]))


def _with_group_representative(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, and its group's earliest key as ``first``."""
    texts = docs.select(row_key().alias("key"), "text")
    sketches, n_hashes = materialize_with_total(
        shingle_sets(texts, config.shingle_words, config.sketch_size),
        "sketches",
        F.size("values"),
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min(F.struct("key", "n_shingles", "values")).alias("earliest"))
        .select("set_id", "earliest.*")
    )
    entries = materialize(
        _build_prefix_index_entries(distinct_sets, n_hashes, config), "list-entries"
    )
    components = connected_components(_find_similarity_edges(entries, texts, config))

    first_keys = sketches.groupBy("set_id").agg(F.min("key").alias("first"))
    linked_sets = materialize(
        first_keys.join(components.toDF("set_id", "group"), "set_id"), "linked-sets"
    )
    linked_sets = with_group_totals(
        linked_sets, ["group"], {"group_first": F.min("first")}
    )
    first_keys = first_keys.join(
        linked_sets.select("set_id", "group_first"), "set_id", "left"
    )
    joined = lookup(sketches.drop("values"), first_keys, ["set_id"])
    representative_key = F.when(
        F.col("n_shingles") > 0, F.coalesce("group_first", "first")
    )
    return joined.select(
        "key", "n_shingles", F.coalesce(representative_key, "key").alias("first")
    )


def _build_prefix_index_entries(
    sets: DataFrame, n_hashes: int, config: SimilarityConfig
) -> DataFrame:
    """Return the sets that may have a match, each with the prefix hashes to index it under.

    If two sketches share at least ``m`` hashes, the rarest of these is not among the ``m - 1``
    most frequent hashes of either. A hash found in only one sketch needs no posting list.
    """
    blocks = Blocks.of(sets, F.xxhash64("set_id"), 8 * n_hashes)
    aggregator = KeyAggregator(np.add, blocks.count)
    threshold = config.ratio
    k = config.sketch_size
    min_common = config.min_common

    def count_hashes(block: pa.Table) -> pa.Table:
        hashes, _ = flatten_list_array(block["values"])
        return aggregator.ask(
            block["block"][0].as_py(), hashes.view(np.uint64), np.ones_like(hashes)
        )

    def select_prefixes(block: pa.Table, counted: pa.Table) -> pa.Table:
        hashes, sizes = flatten_list_array(block["values"])
        counts = aggregator.totals(
            counted, hashes.view(np.uint64), np.ones_like(hashes)
        )
        set_indices, positions = expand_counts(sizes)
        frequency_order = np.lexsort((counts, set_indices))
        hashes = hashes[frequency_order]
        counts = counts[frequency_order]

        n_shingles = block["n_shingles"].to_numpy()
        min_overlap = -(-n_shingles * threshold.numerator // threshold.denominator)
        min_overlap = np.where(
            n_shingles <= int(threshold * k),
            min_overlap,
            np.minimum(min_overlap, min_common),
        )
        is_indexed = (positions <= (sizes - min_overlap)[set_indices]) & (counts > 1)
        n_postings = np.bincount(set_indices[is_indexed], minlength=len(sizes))

        # Typicality estimates the shingles a set shares with most similar sets, minus the rest.
        median_count = counts[sizes_to_offsets(sizes)[:-1] + sizes // 2]
        n_frequent = np.bincount(set_indices, 2 * counts > median_count[set_indices])
        columns = {name: block[name] for name in ("set_id", "key", "n_shingles")} | {
            "sketch": block["values"],
            "lists": list_array(hashes[is_indexed], n_postings),
            "typicality": n_shingles * (2 * n_frequent / sizes - 1),
        }
        return pa.table(columns).filter(n_postings > 0)

    hash_counts = aggregator.replies(blocks.map(count_hashes, aggregator.schema))
    return blocks.map(select_prefixes, _ENTRY_SCHEMA, counted=hash_counts)


def _find_similarity_edges(
    entries: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full similarity graph."""
    postings = entries.select(F.explode("lists").alias("value"), "set_id", "typicality")
    hub_agg = {"best": F.max(F.struct("typicality", "set_id"))}
    pairs = materialize(
        with_group_totals(postings, ["value"], hub_agg)
        .select(F.col("best.set_id").alias("hub"), "best.typicality", "set_id")
        .filter("hub != set_id")
        .distinct(),
        "hub-pairs",
    )
    hot_hubs = find_hot_keys(pairs, ["hub"])

    def join_pair_values(df: DataFrame, sets: DataFrame, column: str) -> DataFrame:
        df = df.join(sets.select("set_id", F.col(column).alias("own")), "set_id")
        hub_values = sets.select(
            F.col("set_id").alias("hub"), F.col(column).alias("other")
        )
        return lookup(df, hub_values, ["hub"], hot=hot_hubs)

    candidate_texts = join_results(
        texts, entries.select("key"), "left_semi"
    ).dropDuplicates(["key"])
    full_sets = materialize(
        shingle_sets(candidate_texts.drop("key"), config.shingle_words), "sets"
    )

    member_hashes = F.col("own")
    hub_hashes = F.col("other")
    candidates = join_pair_values(pairs, entries, "sketch").filter(
        _is_candidate_pair(member_hashes, hub_hashes, config)
    )
    verified_pairs = join_pair_values(
        candidates.select(*pairs.columns), full_sets, "values"
    )
    verified_pairs = verified_pairs.filter(
        _is_similar(member_hashes, hub_hashes, config.ratio)
    )
    verified_pairs = materialize(verified_pairs.select(*pairs.columns), "hub-links")

    neighbourhood_edges = find_neighbourhood_edges(
        pairs, verified_pairs, full_sets, config.ratio, hot_hubs
    )
    return (
        verified_pairs.select("hub", "set_id")
        .toDF("a", "b")
        .unionByName(neighbourhood_edges)
    )


def _is_candidate_pair(left: Column, right: Column, config: SimilarityConfig) -> Column:
    """Check whether the union-sketch Jaccard estimate is high enough for a possible match."""
    k = config.sketch_size
    union_sketch = F.slice(F.sort_array(F.array_union(left, right)), 1, k)
    shared_hashes = F.array_intersect(union_sketch, F.array_intersect(left, right))
    return F.size(shared_hashes) * k >= F.size(union_sketch) * config.min_common


def _is_similar(left: Column, right: Column, threshold: Fraction) -> Column:
    intersection_size = F.size(F.array_intersect(left, right)).cast("long")
    size_sum = F.size(left).cast("long") + F.size(right)
    return (
        intersection_size * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )
