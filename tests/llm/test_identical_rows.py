"""Skew tests: identical rows (including the ID) that dominate a table are spread across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt import settings
from forecourt.llm.decontamination import drop_contaminated, find_contamination
from forecourt.llm.line_dedup import remove_repeated_lines
from forecourt.llm.mixing import cyclic_weights, plan_mix
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.sharding import assign_shards
from forecourt.llm.substring_dedup import remove_repeated_passages
from forecourt.llm.suffix_dedup import remove_repeated_bytes
from forecourt.llm.warc.archives import archive_pages, read_warc
from forecourt.operators import skew
from forecourt.session import configured, create_small_df
from tests.helpers import collect_sorted
from tests.llm.corpora import documents, generate_text, result_multiset

CROWD_ID, COPIES = 20, 600
PASSAGE = "\n".join(generate_text(f"line {number}", 20) for number in range(4))
FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


def make_benchmark(docs, text):
    return create_small_df(docs.sparkSession, [(1, text)], "item_id long, text string")


def make_mix_plan(docs):
    return plan_mix(docs, cyclic_weights(docs), budget_share=1.3)


OPERATORS = {
    "bytes": (remove_repeated_bytes, "kept"),
    "passages": (remove_repeated_passages, "text"),
    "lines": (remove_repeated_lines, "text"),
    "leaks": (
        lambda docs: find_contamination(docs, make_benchmark(docs, PASSAGE)),
        "hit_spans",
    ),
    "unleaked": (
        lambda docs: drop_contaminated(
            docs, make_benchmark(docs, generate_text(3, 60))
        ),
        "text",
    ),
    "usage": (lambda docs: make_mix_plan(docs).usage, "struct(offset, taken)"),
    "mixed": (lambda docs: make_mix_plan(docs).documents(docs), "text"),
    "shards": (lambda docs: assign_shards(docs, 4), "struct(text, shard, slot)"),
}


@pytest.fixture
def docs(spark, monkeypatch):
    monkeypatch.setattr(skew, "COPIES_PER_CHUNK", 20)
    rows = [(n, generate_text(n, 60)) for n in range(30)] + [
        (-1, PASSAGE),
        (40, generate_text("own", 60)),
    ]
    rows += [(CROWD_ID, f"{PASSAGE}\n{generate_text('own', 60)}")] * COPIES
    extra_columns = {
        "source": F.lit("web"),
        "tags": F.create_map(F.lit("kind"), F.lit("test")),
    }
    return documents(spark, rows).repartition(12).withColumns(extra_columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_skew_handling_distributes_duplicates_without_changing_results(
    spark, docs, name
):
    operator, output_expr = OPERATORS[name]
    with configured(spark, FIXED_PARTITIONS_CONF):
        actual = result_multiset(
            operator(docs), "doc_id", F.expr(output_expr), F.spark_partition_id()
        )
    partition_counts = Counter(
        partition_id
        for doc_id, _, partition_id in actual.elements()
        if doc_id == CROWD_ID
    )
    assert (
        partition_counts.total() >= COPIES
        and max(partition_counts.values()) < 0.6 * partition_counts.total()
    )

    with configured(spark, {settings.HOT_KEY_MIN_ROWS: "1000000"}):
        baseline = result_multiset(operator(docs), "doc_id", F.expr(output_expr))
    assert Counter(row[:2] for row in actual.elements()) == baseline


def test_identical_pages_are_archived_across_multiple_tasks(spark, docs, tmp_path):
    pages = docs.selectExpr(
        "doc_id AS page_id", "'https://example.org/' AS url", "text AS html"
    )
    original_page = (
        pages.filter(f"page_id = {CROWD_ID}")
        .distinct()
        .withColumn("page_id", F.lit(-5))
    )
    with configured(spark, FIXED_PARTITIONS_CONF):
        archive_pages(pages.unionByName(original_page), str(tmp_path))
    revisits = read_warc(
        spark, str(tmp_path), "record_type = 'revisit'", payloads=False
    )
    records_per_file = result_multiset(revisits, "file")
    assert (
        records_per_file.total() == COPIES + 1
        and max(records_per_file.values()) < 0.6 * COPIES
    )


def test_near_duplicate_removal_keeps_one_copy(docs):
    assert collect_sorted(drop_near_duplicates(docs), "doc_id") == sorted(
        [*range(-1, 30), 40, CROWD_ID]
    )
