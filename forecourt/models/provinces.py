"""Predict the province from a city string, including spellings not seen in training.

Each string is split into features (the ``clue`` column): the full text, word bigrams, words and
character n-grams. Training stores each feature's most frequent province with a reliability score.
Prediction takes a weighted vote over the features, which makes it robust to typos and extra words
such as titles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import fold, is_non_empty
from forecourt.operators.keyed import max_row_per_key
from forecourt.operators.skew import lookup
from forecourt.schemas import Field, Table

PROVINCE_MODEL = Table(
    "province_model",
    (
        Field("clue", "string"),
        Field("province", "string"),
        Field("reliability", "double"),
    ),
    key=("clue",),
    exact_key=True,
)

CHAR_NGRAM_LENGTHS = (4, 7)
# Vote weight per feature type: a specific feature outweighs all the shorter features it contains.
# Every string has the "any" feature, which provides a fallback to the most common province.
FEATURE_TYPE_WEIGHTS = {
    "any": 0.001,
    "run": 1.0,
    "word": 5.0,
    "pair": 40.0,
    "text": 100.0,
}
# Reliability is raised to this power to down-weight features shared by several provinces.
SHARPENING_EXPONENT = 4
# In a slash-separated string, the first part is usually where the customer lives. Features from
# later parts get this weight in both training and prediction.
LATER_PART_WEIGHT = 0.1


def fit_provinces(addresses: DataFrame) -> DataFrame:
    """Fit the :data:`PROVINCE_MODEL` rows on addresses that have both a city and a province."""
    city_province_counts = (
        addresses.filter(is_non_empty(F.col("city")) & is_non_empty(F.col("province")))
        .groupBy("city", "province")
        .count()
    )
    weighted_count = F.sum(F.col("count") * F.col("weight")).alias("rows")
    votes = (
        _explode_city_features(city_province_counts)
        .groupBy("clue", "province")
        .agg(weighted_count)
    )
    top_provinces = max_row_per_key(
        votes, ["clue"], ["rows", "province"], F.sum("rows").alias("seen")
    )
    reliability = F.col("rows") / (F.col("seen") + 1)
    return top_provinces.select("clue", "province", reliability.alias("reliability"))


def predict_provinces(cities: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_province`` and a 0 to 1 ``confidence`` to distinct rows with a ``city``."""
    type_weight = F.coalesce(
        *[
            F.when(F.col("clue").startswith(k), v)
            for k, v in FEATURE_TYPE_WEIGHTS.items()
        ]
    )
    vote = type_weight * F.col("weight") * F.col("reliability") ** SHARPENING_EXPONENT
    province_scores = (
        lookup(_explode_city_features(cities), model, ["clue"], "left")
        .groupBy(*cities.columns, "province")
        .agg(F.sum(vote).alias("votes"), F.max("reliability").alias("best_clue"))
    )
    order_by = ["votes", "province", "best_clue"]
    top_provinces = max_row_per_key(
        province_scores, cities.columns, order_by, F.sum("votes").alias("all_votes")
    )
    return top_provinces.select(
        *cities.columns,
        F.col("province").alias("predicted_province"),
        (F.col("best_clue") * F.col("votes") / F.col("all_votes")).alias("confidence"),
    )


def _explode_city_features(df: DataFrame) -> DataFrame:
    """Return one row per feature (``clue``) of each part of ``city``, with the part's ``weight``."""
    words = F.regexp_extract_all(
        fold(F.col("_part")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)
    )

    def add_type_prefix(feature_type: str, values: Column) -> Column:
        return F.transform(
            values, lambda value: F.concat(F.lit(f"{feature_type}:"), value)
        )

    def extract_ngrams(word: Column, length: int) -> Column:
        padded = F.concat(F.lit("<"), word, F.lit(">"))
        return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{length}}}))"), F.lit(1))

    def extract_all_ngrams(word: Column) -> Column:
        return F.concat(
            *[extract_ngrams(word, length) for length in CHAR_NGRAM_LENGTHS]
        )

    def concat_sorted(tokens: Column) -> Column:
        return F.array_join(F.sort_array(tokens), " ")

    def build_bigram(word: Column, position: Column) -> Column:
        next_word = F.get("_words", position + 1)
        return F.when(next_word.isNotNull(), concat_sorted(F.array(word, next_word)))

    features = F.concat(
        F.array(F.lit("any")),
        add_type_prefix("text", F.array(concat_sorted(F.col("_words")))),
        add_type_prefix("pair", F.array_compact(F.transform("_words", build_bigram))),
        add_type_prefix("word", F.col("_words")),
        add_type_prefix("run", F.flatten(F.transform("_words", extract_all_ngrams))),
    )
    parts = df.select("*", F.posexplode(F.split("city", "/")).alias("_number", "_part"))
    weight = (
        F.when(F.col("_number") == 0, 1.0).otherwise(LATER_PART_WEIGHT).alias("weight")
    )
    tokenized = parts.withColumn("_words", words)
    return tokenized.select(
        *df.columns, weight, F.explode(F.array_distinct(features)).alias("clue")
    )
