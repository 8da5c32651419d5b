"""Queries that run the corpus operators with production settings on a directory of tables.

Texts are reported as digests to keep results small enough to store and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import find_contamination
from forecourt.llm.documents import read_documents
from forecourt.llm.expressions import WHITESPACE_PATTERN, null_to_empty
from forecourt.llm.line_dedup import remove_repeated_lines
from forecourt.llm.mixing import cyclic_weights, plan_mix
from forecourt.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from forecourt.llm.quality_rules import evaluate_document_quality
from forecourt.llm.sharding import assign_shards
from forecourt.llm.substring_dedup import remove_repeated_passages
from forecourt.llm.suffix_dedup import remove_repeated_bytes
from forecourt.llm.warc.archives import archive_pages, restore_pages
from forecourt.session import new_scratch_path
from forecourt.sources.tables import Tables

SHARDS = 16
_IRREGULAR_SPACE = rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]"


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings seen in an earlier document."""
    return remove_repeated_bytes(Tables(spark, source).read("documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each document after removing 50-word windows seen in an earlier document."""
    normalized_text = F.trim(
        F.regexp_replace(null_to_empty(F.col("text")), _IRREGULAR_SPACE, " ")
    )
    return remove_repeated_passages(Tables(spark, source).read("documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics, rejected line counts by rule and ``kept`` flag."""
    return evaluate_document_quality(_read_texts(spark, source)).drop(
        "text", "clean_text"
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's matched word count and benchmark items, using 10-gram overlap."""
    contamination = find_contamination(
        _read_texts(spark, source), Tables(spark, source).read("benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a slot in one of 16 contiguous shards of nearly equal byte size."""
    texts = _read_texts(spark, source).withColumn(
        "text_crc32", F.crc32(null_to_empty(F.col("text")))
    )
    return assign_shards(texts, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count the words sampled from each document in a mix with source weights 1, 2, 3, 1, ..."""
    docs = read_documents(spark, source)
    usage = plan_mix(docs, cyclic_weights(docs), shards=SHARDS).usage
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each document after removing previously seen three-line windows."""
    return remove_repeated_lines(_read_texts(spark, source)).select(
        "doc_id",
        "n_lines",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2(null_to_empty(F.col("text")), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the earliest in its near-duplicate group (Jaccard threshold 0.85)."""
    return group_near_duplicates(
        read_documents(spark, source), SimilarityConfig(threshold=0.85)
    )


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write the pages to new WARC archives and read back each page's record."""
    archive_dir = new_scratch_path(spark, "archives")
    archive_pages(Tables(spark, source).read("pages"), archive_dir)
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return restore_pages(spark, archive_dir).select(*columns)


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_documents(spark, source).select("doc_id", "text")
