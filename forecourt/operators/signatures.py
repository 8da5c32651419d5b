"""Blocking keys shared by similar strings, so that fuzzy matching can use equi-joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_edit_patterns(df: DataFrame, column: str, max_edits: int) -> DataFrame:
    """Return one row per hashed ``pattern`` of the string with ``max_edits`` wildcards.

    A wildcard matches zero or one character. Two strings share a pattern if and only if their
    Levenshtein distance is at most ``max_edits``, so there are no false positives to filter out.
    A string of ``n`` characters has about ``(2n)^max_edits / max_edits!`` patterns.
    """
    text, input_cols = F.col(column), df.columns
    # Position 2i is the gap before character i, and position 2i + 1 is the character itself.
    next_position, substrings = F.lit(0), []
    for edit_index in range(max_edits):
        position = F.col(f"_place_{edit_index}")
        positions = F.sequence(next_position, 2 * F.length(text))
        df = df.withColumn(f"_place_{edit_index}", F.explode(positions))
        start = F.shiftright(next_position, 1)
        substrings.append(F.substr(text, start + 1, F.shiftright(position, 1) - start))
        next_position = position + position.bitwiseAND(1)
    suffix = F.substr(text, F.shiftright(next_position, 1) + 1)
    pattern = F.xxhash64(*map(F.length, substrings), *substrings, suffix)
    return df.select(*input_cols, pattern.alias("pattern"))


def explode_segments(df: DataFrame, max_edits: int, probe: bool = False) -> DataFrame:
    """Explode ``rest`` into ``max_edits + 1`` segments, moving each into the ``pattern`` hash.

    ``max_edits`` edits leave at least one segment intact, shifted by at most the number of
    segments on either side (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). With ``probe``, emit
    the candidate segments of any string within that distance. Similar strings thus share a
    pattern whose remainders are within the same distance, so the step can be applied recursively.
    """
    text = F.col("rest")
    segment = F.col("_segment")
    length_delta = F.col("_longer_by")
    offsets = F.explode(F.lit(list(range(-max_edits, max_edits + 1)) if probe else [0]))
    length = F.length(text) + length_delta
    shift = F.col("_shift")
    start, end = (
        F.floor(n * length / (max_edits + 1)).cast("int") + shift
        for n in (segment, segment + 1)
    )
    updated_cols = {
        "pattern": F.xxhash64(
            "pattern", length, segment, F.substr(text, start + 1, end - start)
        ),
        "rest": F.concat(F.left(text, start), F.substr(text, end + 1)),
    }
    return (
        df.withColumn("_segment", F.explode(F.lit(list(range(max_edits + 1)))))
        .withColumn("_longer_by", offsets)
        .withColumn("_shift", offsets)
        .filter(
            (F.abs(shift) <= segment)
            & (F.abs(shift + length_delta) <= max_edits - segment)
        )
        .filter((start >= 0) & (end <= F.length(text)))
        .withColumns(updated_cols)
        .select(*df.columns)
    )


def explode_masks(df: DataFrame, column: str) -> DataFrame:
    """Return one row per ``mask``: a hash of a position and the string without that character.

    Equal-length strings that differ in one character share a mask. Other distinct strings share
    one only through a hash collision.
    """
    text, position = F.col(column), F.col("_position")
    masked_text = F.concat(F.left(text, position - 1), F.substr(text, position + 1))
    return (
        df.filter(text != "")
        .withColumn("_position", F.explode(F.sequence(F.lit(1), F.length(text))))
        .select(*df.columns, F.xxhash64(position, masked_text).alias("mask"))
    )


def deletion_signatures(text: Column) -> Column:
    """Return hashes of the string and of each of its single-character deletions.

    Strings one edit or adjacent transposition apart share a hash; those over two edits apart do not.
    """

    def hash_without_char(position: Column) -> Column:
        return F.xxhash64(
            F.concat(F.left(text, position), F.substr(text, position + 2))
        )

    return F.transform(F.sequence(F.lit(0), F.length(text)), hash_without_char)


def word_signatures(words: Column, min_words: int) -> Column:
    """Hash each leave-one-out subset of at least ``min_words`` words, followed by the full set.

    Sets share a hash if they differ by one added or replaced word, regardless of word order.
    """
    hashes = F.transform(F.array_distinct(words), lambda word: F.xxhash64(word))
    removable_hashes = F.when(F.array_size(hashes) > min_words, hashes).otherwise(
        F.array()
    )
    return F.aggregate(
        hashes,
        F.lit(0).cast("bigint"),
        lambda acc, h: acc.bitwiseXOR(h),
        lambda acc: F.array_append(
            F.transform(removable_hashes, lambda h: acc.bitwiseXOR(h)), acc
        ),
    )
