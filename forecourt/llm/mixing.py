"""Mix sources to target weights using Sainte-Laguë apportionment.

Each source is treated as a stream of words: its documents in seeded random order, repeated up to
the epoch limit. Streams are split into blocks of equal word count. Each shard's blocks are the
seats apportioned among the sources, and each source fills its quota with the next blocks of its
stream. A document is therefore repeated only after all others in its source have been used.

Sources are the components of the mixture, and apportionment sorts only a few rows per source.
Documents are sorted only within a ``lane``, a small random bucket of one source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt import settings
from forecourt.llm.documents import (
    prefix_input_columns,
    input_column,
    disable_broadcast,
    restore_input_columns,
    row_key,
)
from forecourt.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    extract_matches,
    word_count,
)
from forecourt.operators.skew import HotKeys, find_hot_keys, lookup, repeat_rows
from forecourt.session import materialize

LANES_PER_PARTITION = 4
# Shrink blocks until the smallest target spans this many, to limit per-source rounding error.
MIN_BLOCKS_PER_SOURCE = 512


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a data mixture.

    ``quotas`` holds the number of ``blocks`` per ``source`` and ``shard``. ``usage`` has one row
    per document: ``doc_id``, ``source``, ``size`` in words, its source's ``source_size`` and
    ``target``, its ``offset`` within one epoch of the stream, and the words ``taken`` across all
    epochs. ``hot`` identifies the documents duplicated often enough to need skew handling.
    """

    block_words: int
    quotas: DataFrame
    usage: DataFrame
    hot: HotKeys

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per time it is sampled, with its original columns.

        If a source's last block ends mid-document, that sample's text is truncated there.
        """
        join_key = F.struct(row_key().alias("key"), "source")
        samples = self._uses().select(_planning_key(), "size", "n_words", "offset")
        rows = prefix_input_columns(docs, planned=join_key).dropDuplicates(["planned"])
        rows = lookup(disable_broadcast(samples), rows, ["planned"], hot=self.hot)
        text = input_column("text")
        leading_words = F.slice(
            extract_matches(text, f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
            1,
            F.col("n_words").cast("int"),
        )
        is_truncated = F.col("n_words") < F.col("size")
        return restore_input_columns(
            rows,
            {
                "text": F.when(is_truncated, F.array_join(leading_words, "")).otherwise(
                    text
                )
            },
        )

    def passages(self) -> DataFrame:
        """Return each shard's passages: ``n_words`` from ``first_word``, per document and epoch."""
        shard_start = (
            _exclusive_running_sum(F.col("blocks"), ["source"], ["shard"])
            * self.block_words
        )
        shard_ranges = (
            self.quotas.filter("blocks > 0")
            .withColumn("start", shard_start)
            .withColumn("end", F.col("start") + F.col("blocks") * self.block_words)
            .groupBy(F.struct("source").alias("stream"))
            .agg(F.collect_list(F.struct("shard", "start", "end")).alias("stretches"))
        )
        sample_start = F.col("epoch") * F.col("source_size") + F.col("offset")
        sample_end = sample_start + F.col("n_words")
        overlapping_ranges = F.filter(
            "stretches",
            lambda span: (span["start"] < sample_end) & (span["end"] > sample_start),
        )
        overlap_start = F.greatest("start", sample_start)
        overlap_end = F.least("end", sample_end)
        return (
            self._uses()
            .join(
                materialize(shard_ranges, "stretches"),
                F.struct("source") == F.col("stream"),
            )
            .select("*", F.inline(overlapping_ranges))
            .withColumns(
                {
                    "first_word": overlap_start - sample_start,
                    "n_words": overlap_end - overlap_start,
                }
            )
            .select("shard", "source", "doc_id", "epoch", "first_word", "n_words")
        )

    def _uses(self) -> DataFrame:
        epochs = F.sequence(
            F.lit(0), F.ceil(F.try_divide("taken", "size")).cast("int") - 1
        )
        samples = self.usage.filter("taken > 0").withColumn("epoch", F.explode(epochs))
        remaining_words = F.col("taken") - F.col("epoch") * F.col("size")
        return samples.withColumn("n_words", F.least("size", remaining_words))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    shards: int = 16,
    max_block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mix with a budget of ``budget_share`` times the word count of ``docs``.

    ``docs`` needs a ``source`` column, and ``weights`` has a ``weight`` per ``source``. Null is a
    valid source, multiple weights for a source are summed, and sources without a positive weight
    are excluded. Targets are capped at ``max_epochs`` times the source size; the excess is
    redistributed by weight, or dropped once all sources are capped. Each source is allocated its
    target rounded to whole blocks.

    Documents without words are never sampled, and duplicate rows count as separate documents. Tied
    quotients go to the source that sorts first. The plan is deterministic given the rows and seed.
    """
    if min(max_epochs, shards, max_block_words) < 1 or budget_share < 0:
        raise ValueError(
            "Epochs, shards and block size must be at least 1, the budget at least 0"
        )
    n_lanes = LANES_PER_PARTITION * settings.shuffle_partitions(docs.sparkSession)
    sort_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 32)
    doc_sizes = materialize(
        docs.select(
            row_key().alias("key"), "source", word_count(F.col("text")).alias("size")
        ),
        "word-counts",
    )
    # Lanes range-partition the sort hash, so the lane count does not affect document order.
    lane = F.struct("source", F.shiftright(sort_hash * n_lanes, 32).alias("number"))
    doc_sizes = doc_sizes.withColumns({"draw": sort_hash, "lane": lane})

    sources = _compute_source_targets(doc_sizes, weights, budget_share, max_epochs)
    sources = materialize(sources, "targets")
    target_stats = (
        sources.filter("target > 0").agg(F.sum("target"), F.min("target")).first()
    )
    budget, min_target = (round(words or 0) for words in target_stats)
    block_words = min(max(min_target // MIN_BLOCKS_PER_SOURCE, 1), max_block_words)
    votes = sources.select("source", F.col("target").alias("votes"))
    quotas = materialize(
        apportion(votes, round(budget / block_words), shards), "quotas"
    )

    allocations = quotas.groupBy("source").agg(
        (F.sum("blocks") * block_words).alias("granted")
    )
    used_words = F.least(
        F.coalesce("granted", F.lit(0)), max_epochs * F.col("source_size")
    )
    sources = _join_sources(sources, allocations).withColumn("used", used_words)
    hot_keys = find_hot_keys(doc_sizes.select(_planning_key()), ["planned"])
    return Mix(
        block_words,
        quotas,
        _compute_document_usage(doc_sizes, sources, hot_keys),
        hot_keys,
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def apportion(votes: DataFrame, seats: int, shards: int = 1) -> DataFrame:
    """Allocate seats to each ``source`` by the highest quotients of ``votes`` over 1, 3, 5, etc.

    Seats fill the shards evenly in allocation order. Returns the number of ``blocks`` per
    ``shard`` for each source with positive votes.

    With ``n`` sources, an allocation deviates from the source's exact quota by at most its share
    of ``n`` seats. Only the quotients within that margin are ranked, regardless of the seat count.
    """
    global_window = Window.partitionBy()
    shard_window = Window.partitionBy("shard")
    cumulative_seat_counts = F.lit(
        [seats * (shard + 1) // shards for shard in range(shards)]
    )
    share = F.col("share")
    seat_count = F.col("house_size")
    slack = F.col("slack")
    candidate_seats = F.sequence("certain", F.ceil(share * (seat_count + slack)))
    quotient_window = shard_window.orderBy(
        F.desc(F.col("votes") / (2 * F.col("seat") + 1)), F.asc_nulls_last("source")
    )
    cumulative_allocations = (
        votes.filter("votes > 0")
        .withColumn("share", F.col("votes") / F.sum("votes").over(global_window))
        .withColumn("slack", F.count("*").over(global_window))
        .select("*", F.posexplode(cumulative_seat_counts).alias("shard", "house_size"))
        .withColumn(
            "certain", F.greatest(F.floor(share * (seat_count - slack)), F.lit(0))
        )
        .withColumn("open_seats", seat_count - F.sum("certain").over(shard_window))
        .withColumn("seat", F.explode(candidate_seats))
        .withColumn("wins", F.row_number().over(quotient_window) <= F.col("open_seats"))
        .groupBy("shard", "source")
        .agg((F.min("certain") + F.count_if("wins")).alias("so_far"))
    )
    previous_total = F.lag("so_far", 1, 0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return cumulative_allocations.select(
        "shard", "source", (F.col("so_far") - previous_total).alias("blocks")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and its target word count by water-filling.

    Sources are ordered by when they reach capacity. Each implies a level (words per unit weight),
    assuming all preceding sources are at capacity. The level rises while that assumption holds
    and falls afterwards, so the maximum is used.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("given")
    )
    weight = F.when(F.col("given") > 0, F.col("given")).otherwise(0.0)
    capacity = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)

    saturation_level = F.try_divide(capacity, weight)
    global_window = Window.partitionBy()
    preceding_window = _preceding_rows_window([], [saturation_level, F.col("source")])
    following_window = _preceding_rows_window(
        [], [F.desc(saturation_level), F.desc("source")]
    )
    budget = budget_share * F.sum("source_size").over(global_window)
    remaining_words = budget - F.coalesce(
        F.sum(capacity).over(preceding_window), F.lit(0)
    )
    remaining_weight = weight + F.coalesce(
        F.sum(weight).over(following_window), F.lit(0)
    )
    target = F.least(
        capacity.cast("double"), weight * F.max("level").over(global_window)
    )
    return (
        _join_sources(source_sizes, weights)
        .withColumn("level", F.try_divide(remaining_words, remaining_weight))
        .select("source", "source_size", target.alias("target"))
    )


def _compute_document_usage(
    doc_sizes: DataFrame, sources: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Compute each document's offset in its source's stream and the number of words sampled."""
    lanes = doc_sizes.groupBy("source", "lane").agg(F.sum("size").alias("size"))
    lanes = lanes.withColumn(
        "lane_offset", _exclusive_running_sum(F.col("size"), ["source"], ["lane"])
    )
    lanes = _join_sources(lanes, sources).drop("source", "size")

    epoch_words = F.greatest("source_size", F.lit(1))
    full_epochs = F.call_function("div", F.col("used"), epoch_words)
    partial_epoch_words = F.greatest(
        F.col("used") % epoch_words - F.col("offset"), F.lit(0)
    )
    return (
        _with_offsets(doc_sizes, lanes, hot_keys)
        .withColumn(
            "taken", full_epochs * F.col("size") + F.least(partial_epoch_words, "size")
        )
        .select(
            "key.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "offset",
            "taken",
            "key",
        )
    )


def _with_offsets(
    doc_sizes: DataFrame, lanes: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join each document to its lane and add its ``offset``.

    To avoid skew, each hot key is collapsed to one row for the running sum, then expanded again.
    """

    def add_offset(rows: DataFrame, n_words: Column) -> DataFrame:
        offset = F.col("lane_offset") + _exclusive_running_sum(
            n_words, ["lane"], ["draw", "key"]
        )
        return rows.join(lanes, "lane").withColumn("offset", offset)

    size = F.col("size")
    if not hot_keys:
        return add_offset(doc_sizes, size)
    is_hot = F.xxhash64(_planning_key()).isin(*hot_keys)
    hot_counts = doc_sizes.filter(is_hot).groupBy(*doc_sizes.columns).count()
    rows = (
        doc_sizes.filter(~is_hot).withColumn("count", F.lit(1)).unionByName(hot_counts)
    )
    copies = repeat_rows(
        add_offset(rows, F.col("count") * size), "count", number="copy"
    )
    return copies.withColumn("offset", F.col("offset") + F.col("copy") * size)


def _planning_key() -> Column:
    return F.struct("key", "source").alias("planned")


def _exclusive_running_sum(
    amount: Column, partition_by: list[str], order_by: list[str]
) -> Column:
    return F.coalesce(
        F.sum(amount).over(_preceding_rows_window(partition_by, order_by)), F.lit(0)
    )


def _join_sources(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on ``source`` using null-safe equality."""
    right = right.withColumnRenamed("source", "same_source")
    join_condition = F.col("source").eqNullSafe(F.col("same_source"))
    return left.join(right, join_condition, "left").drop("same_source")


def _preceding_rows_window(partition_by: list, order_by: list):
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
