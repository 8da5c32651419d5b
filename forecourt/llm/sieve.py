"""Bloom filter joins that avoid shuffling documents with no matching result.

Contamination, duplicates and revisits affect a minority of a corpus, but a plain join would shuffle
every text. A Bloom filter on the result ids selects candidate documents, and only those are joined.
The filter is a table with a fixed number of 64-bit words, so it can be broadcast at any scale.
More results raise the false positive rate, but the exact join keeps the output unchanged.
"""

from __future__ import annotations

from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.documents import join_results

# At most 16 MiB of values. Ten million results give a false positive rate of about 5%.
FILTER_WORDS = 2**20
BITS_PER_ID = 3


def split_by_bloom_filter(
    rows: DataFrame, results_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in ``results_df`` and definite non-matches.

    Both outputs read ``rows`` and ``results_df``, so expensive inputs should be materialized first.
    """
    id_hash = F.xxhash64("key.rank")
    word_index = F.pmod(id_hash, F.lit(FILTER_WORDS))
    bit_mask = _bloom_bit_mask(id_hash)
    bloom_df = results_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(bit_mask).alias("sieve_bits")
    )
    probed_df = rows.join(
        F.broadcast(bloom_df), word_index == F.col("sieve_word"), "left"
    )
    may_match = F.col("sieve_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed_df.filter(may_match).drop(*bloom_df.columns), probed_df.filter(
        ~may_match
    ).drop(*bloom_df.columns)


def join_with_bloom_filter(
    rows: DataFrame,
    results_df: DataFrame,
    how: Literal["left", "left_semi", "left_anti"],
) -> DataFrame:
    """Like :func:`join_results`, but shuffle only the candidates from :func:`split_by_bloom_filter`."""
    candidates_df, unmatched_df = split_by_bloom_filter(rows, results_df)
    joined_df = join_results(candidates_df, results_df, how)
    return (
        joined_df
        if how == "left_semi"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def _bloom_bit_mask(id_hash: Column) -> Column:
    """Return the bits an id sets in its filter word, derived from the upper half of its hash."""

    def single_bit_mask(index: int) -> Column:
        bit_position = F.shiftright(id_hash, 32 + 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)

    return reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(single_bit_mask, range(BITS_PER_ID))
    )
