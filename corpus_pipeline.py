"""Pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
returns the documents for the next stage. The last stage adds ``size``, ``shard`` and ``slot``.

Edge cases are handled by the underlying operators: stage one drops null and empty texts, stage two
deduplicates identical rows, null ids sort last, a null source forms its own group, extra columns
pass through regardless of name, and empty input produces empty output.

``spark-submit corpus_pipeline.py SOURCE OUTPUT`` writes one directory per shard under ``OUTPUT``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.documents import read_documents
from forecourt.llm.mixing import cyclic_weights, plan_mix
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.quality_rules import clean_documents
from forecourt.llm.sharding import assign_shards, write_shards
from forecourt.session import build_session, materialize
from forecourt.sources.tables import Tables

SHARDS = 16


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop short, repetitive or heavily trimmed documents."""
    return _update_char_count(clean_documents(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster (similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram, or an entire shorter item, with a benchmark."""
    return drop_contaminated(docs, Tables(spark, sf_dir).read("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same word budget with source weights 1, 2, 3, 1, ...

    Each document is used at most 3 times.
    """
    return _update_char_count(
        plan_mix(docs, cyclic_weights(docs), shards=SHARDS).documents(docs)
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a slot in one of 16 shards of roughly equal byte size."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, since the text may have been trimmed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into training shards.")
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session(), options.source), options.output)
