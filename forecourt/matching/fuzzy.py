"""Fuzzy matching to score probable duplicate customers whose attributes differ slightly.

Names are close if they differ by one typo or one added word, birth dates by one digit or a swapped
day and month, and street lines by one added or replaced word. Every street in a customer's address
history is considered. With the weights below, a pair scores 0.5 or more in exactly these cases:

==================  ==============================================================
same birth date     a same or close name
same name           a close birth date
same street line    a same or close name, and a close or unknown birth date
same name           a close street line, and an unknown birth date
==================  ==============================================================

Each case is a blocking rule, keyed by signatures of all the attributes it depends on. Within a
block, whether two members match depends only on their ``kind`` bitmasks. Each member is therefore
paired with the minimum id of every compatible kind, which gives the same connected components as
generating all matching pairs. A person with ``n`` registrations produces about ``n`` pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import fold
from forecourt.matching.identity import PLACEHOLDER_BIRTH_DATE
from forecourt.operators.frames import union_all
from forecourt.operators.signatures import deletion_signatures, word_signatures
from forecourt.operators.skew import find_hot_keys, lookup, with_group_totals
from forecourt.plans.addresses import get_current_addresses
from forecourt.plans.customers import deduplicate_customers
from forecourt.session import materialize

SAME = "same"
CLOSE = "close"
DIFFERENT = "different"
UNKNOWN = "unknown"

# Log-odds that a candidate pair is the same person: a prior, plus a weight for each attribute's
# match level. People move, so a different street is weak evidence. Relatives share a street and
# most of a name, and twins a birth date, so a different name or birth date is strong evidence.
# Three close matches without any exact match are not enough.
PRIOR = -7.0
WEIGHTS = {
    "name_match": {SAME: 5.5, CLOSE: 2.25, DIFFERENT: -4.5, UNKNOWN: 0.0},
    "birth_date_match": {SAME: 5.5, CLOSE: 2.25, DIFFERENT: -4.5, UNKNOWN: 0.0},
    "street_match": {SAME: 5.5, CLOSE: 2.25, DIFFERENT: -0.5, UNKNOWN: 0.0},
}

# Bit flags for a block member's ``kind``. Two members match if their bitwise OR sets both bits.
# This rules out names that share a signature only after both drop a word, and two known birth
# dates in a block that does not compare them.
NAME_SETTLED, DATE_SETTLED, SETTLED = 1, 2, 3
MIN_NAME_WORDS, MIN_STREET_WORDS = 2, 3


def find_probable_duplicates(
    customers: DataFrame, addresses: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Return pairs of a customer and a lower ``match_id``, with match levels and a 0 to 1 score.

    Candidates are generated for a threshold of 0.5; a higher ``min_score`` only filters them.
    """
    streets = addresses.select(
        "customer_id", "id", _normalize_text(F.col("address")).alias("street")
    )
    profiles = deduplicate_customers(customers).select(
        F.col("id").alias("customer_id"),
        _normalize_text(F.col("name")).alias("name"),
        F.nullif("dob", F.lit(PLACEHOLDER_BIRTH_DATE)).alias("dob"),
    )
    profiles = profiles.join(
        get_current_addresses(streets, "street"), "customer_id", "left"
    )
    profiles = materialize(profiles, "people").dropna(subset="name")
    pairs = materialize(_candidate_pairs(profiles, streets.drop("id")), "candidates")

    attributes = profiles.select("customer_id", F.struct("name", "dob", "street"))
    enriched = pairs
    for key, side in (("customer_id", "one"), ("match_id", "other")):
        enriched = lookup(
            enriched, attributes.toDF(key, side), [key], hot=find_hot_keys(pairs, [key])
        )
    match_levels = {
        "name_match": _match_level("name", _names_are_close),
        "birth_date_match": _match_level("dob", _dates_are_close),
        "street_match": F.coalesce(
            "street_match", _match_level("street", _streets_are_close)
        ),
    }
    log_odds = PRIOR + sum(
        F.coalesce(
            *[
                F.when(F.col(column) == level, weight)
                for level, weight in weights.items()
            ]
        )
        for column, weights in WEIGHTS.items()
    )
    return (
        enriched.withColumns(match_levels)
        .select(
            "customer_id",
            "match_id",
            *match_levels,
            (1 / (1 + F.exp(-log_odds))).alias("score"),
        )
        .filter(F.col("score") >= min_score)
    )


def _candidate_pairs(profiles: DataFrame, streets: DataFrame) -> DataFrame:
    """Generate candidate ``customer_id`` and ``match_id`` pairs by blocking.

    ``street_match`` is set only for pairs found through their address history.
    """
    names = profiles.select("customer_id", "name", "dob")
    with_dob = names.dropna(subset="dob")
    with_street = materialize(lookup(streets, names, ["customer_id"]), "homes").dropna(
        subset="street"
    )
    name, dob = F.col("name"), F.col("dob")
    # Only name signatures shared within a street are combined with the birth date signatures.
    same_street = materialize(
        _filter_shared_values(with_street, "street"), "neighbours"
    )
    same_street = same_street.withColumn("near", F.explode(_name_signatures(name)))
    same_street = _filter_shared_values(
        same_street.withColumn("met", F.xxhash64("street", "near.hash")), "met"
    )

    any_date = F.array(
        _signature(F.lit(0), F.when(dob.isNull(), DATE_SETTLED).otherwise(0))
    )
    known_date = F.array(_signature(F.lit(0), F.lit(DATE_SETTLED)))
    close_date = F.transform(
        _date_signatures(dob), lambda s: _signature(s, F.lit(DATE_SETTLED))
    )
    close_or_any_date = F.when(dob.isNull(), any_date).otherwise(
        F.concat(close_date, any_date)
    )
    same_name = F.array(_signature(F.lit(0), F.lit(NAME_SETTLED)))
    close_street = F.transform(
        _street_signatures(F.col("street")),
        lambda s: _signature(s, F.lit(NAME_SETTLED)),
    )

    def build_blocks(
        df: DataFrame,
        exact_key: str,
        one: Column,
        two: Column,
        street_match: str | None,
    ) -> DataFrame:
        block_key = F.xxhash64(
            F.lit(f"{exact_key} {street_match}"), exact_key, "one.hash", "two.hash"
        )
        return (
            df.withColumn("twos", two)
            .withColumn("one", F.explode(one))
            .withColumn("two", F.explode_outer("twos"))
            .select(
                "customer_id",
                block_key,
                F.col("one.bits") + F.col("two.bits"),
                F.lit(street_match),
            )
            .toDF("customer_id", "block", "kind", "via")
        )

    block_members = union_all(
        [
            build_blocks(
                _filter_shared_values(with_dob, "dob"),
                "dob",
                _name_signatures(name),
                known_date,
                None,
            ),
            build_blocks(
                _filter_shared_values(with_dob, "name"),
                "name",
                same_name,
                close_date,
                None,
            ),
            build_blocks(
                same_street, "street", F.array("near"), close_or_any_date, SAME
            ),
            build_blocks(
                _filter_shared_values(with_street, "name"),
                "name",
                close_street,
                any_date,
                CLOSE,
            ),
        ]
    )
    kind = F.col("kind")
    customer_id = F.col("customer_id")
    min_ids = {
        f"least_{k}": F.min(F.when(kind == k, customer_id)) for k in range(SETTLED + 1)
    }
    match_ids = [
        F.when(kind.bitwiseOR(k) == SETTLED, F.col(n)) for k, n in enumerate(min_ids)
    ]
    return (
        with_group_totals(materialize(block_members, "blocks"), ["block"], min_ids)
        .withColumn("partner", F.explode(F.array(*match_ids)))
        .filter(customer_id != F.col("partner"))
        .groupBy(F.greatest(customer_id, "partner"), F.least(customer_id, "partner"))
        .agg(F.max_by("via", F.col("via") == SAME))
        .toDF("customer_id", "match_id", "street_match")
    )


def _signature(hash_value: Column, bits: Column) -> Column:
    return F.struct(hash_value.cast("bigint").alias("hash"), bits.alias("bits"))


def _name_signatures(name: Column) -> Column:
    word_hashes = F.reverse(word_signatures(F.split(name, " "), MIN_NAME_WORDS))
    return F.concat(
        F.transform(
            deletion_signatures(name), lambda s: _signature(s, F.lit(NAME_SETTLED))
        ),
        F.transform(
            word_hashes, lambda s, i: _signature(s, (i == 0).cast("int") * NAME_SETTLED)
        ),
    )


def _date_signatures(dob: Column) -> Column:
    """Return hashes of the date with each digit masked, and with day and month in either order."""
    digits = F.replace(dob.cast("string"), F.lit("-"))
    swap_invariant = F.struct(
        F.year(dob), F.sort_array(F.array(F.month(dob), F.day(dob)))
    )
    masked = [F.overlay(digits, F.lit("?"), position) for position in range(1, 9)]
    return F.array(*map(F.xxhash64, (*masked, swap_invariant)))


def _street_signatures(street: Column) -> Column:
    return word_signatures(F.split(street, " "), MIN_STREET_WORDS)


def _filter_shared_values(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose value in ``column`` is shared by at least two customers."""
    id_bounds = {"least": F.min("customer_id"), "greatest": F.max("customer_id")}
    with_bounds = with_group_totals(df, [column], id_bounds)
    return with_bounds.filter(F.col("least") != F.col("greatest")).drop(*id_bounds)


def _normalize_text(text: Column) -> Column:
    """Fold case and accents and strip punctuation. Return null if no letters or digits remain."""
    folded = F.replace(fold(text), F.lit("'"))
    return F.nullif(
        F.trim(F.regexp_replace(folded, r"[^\p{L}\p{M}\p{N}]+", " ")), F.lit("")
    )


def _match_level(
    attribute: str, are_close: Callable[[Column, Column], Column]
) -> Column:
    one = F.col("one")[attribute]
    other = F.col("other")[attribute]
    return (
        F.when(one.isNull() | other.isNull(), UNKNOWN)
        .when(one == other, SAME)
        .when(are_close(one, other), CLOSE)
        .otherwise(DIFFERENT)
    )


def _names_are_close(one: Column, other: Column) -> Column:
    # A replaced word counts as close only if it is a typo, since twins' names also differ by a word.
    def signatures_match(name: Column, candidate: Column) -> Column:
        flagged_signatures = F.filter(
            _name_signatures(name), lambda s: s["bits"] == NAME_SETTLED
        )
        return F.arrays_overlap(
            flagged_signatures["hash"], _name_signatures(candidate)["hash"]
        )

    return signatures_match(one, other) | signatures_match(other, one)


def _dates_are_close(one: Column, other: Column) -> Column:
    return F.arrays_overlap(_date_signatures(one), _date_signatures(other))


def _streets_are_close(one: Column, other: Column) -> Column:
    return F.arrays_overlap(_street_signatures(one), _street_signatures(other))
