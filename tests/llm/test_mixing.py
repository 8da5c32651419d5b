from collections import Counter
from fractions import Fraction

import pytest

from forecourt.llm.mixing import apportion, cyclic_weights, plan_mix
from forecourt.session import configured, create_small_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    result_multiset,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize("seats, shards", [(3, 5), (1000, 7)])
def test_quotas_match_sequential_sainte_lague_allocation(spark, seats, shards):
    votes = {"a": 5300, "b": 2400, "c": 800, "d": 800, "e": 1, "f": 0} | dict.fromkeys(
        "ghij", 7
    )
    allocated, expected = Counter(), Counter()
    for shard in range(shards):
        while allocated.total() < seats * (shard + 1) // shards:
            next_source = max(
                votes,
                key=lambda source: Fraction(votes[source], 2 * allocated[source] + 1),
            )
            allocated[next_source] += 1
            expected[shard, next_source] += 1
    votes_df = create_small_df(spark, votes.items(), "source string, votes long")
    quotas = apportion(votes_df, seats, shards).collect()
    assert (
        Counter({(shard, source): blocks for shard, source, blocks in quotas})
        == expected
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    # With 1,000 words and weights 1, 2, 3, 1, 2, "c" is capped first and "b" after redistribution.
    sizes = {"a": 500, "b": 100, "c": 10, "empty": 0, None: 390}
    rows = [
        (n, generate_text(n, 10), source)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    docs = documents(spark, [*rows, (0, None, "empty")], SCHEMA)
    usage = plan_mix(docs, cyclic_weights(docs)).usage
    totals = usage.groupBy("source", "source_size", "target").sum("taken").collect()
    targets = {"a": 670 / 3, "b": 300, "c": 30, "empty": 0, None: 1340 / 3}
    for source, size, target, sampled_words in totals:
        assert (size, target) == (sizes[source], pytest.approx(targets[source]))
        assert abs(sampled_words - target) < 1
    assert len(totals) == len(sizes)


def test_small_source_quota_is_not_rounded_to_zero(spark):
    rows = [(n, "word " * 5000, "large") for n in range(100)] + [
        (100, "two words", "tiny")
    ]
    docs = documents(spark, rows, SCHEMA)
    assert (100, 6) in result_multiset(
        plan_mix(docs, cyclic_weights(docs)).usage, "doc_id", "taken"
    )


def test_usage_passages_and_documents_are_consistent(spark):
    rows = [
        (n, generate_text(n, 20 + n % 400), "hot" if n % 3 else f"s{n % 4}")
        for n in range(900)
    ]
    rows += [(*row, None) for row in edge_case_rows()] + [
        (1, "never used", "unweighted")
    ]
    docs = documents(spark, rows, SCHEMA)
    weights = cyclic_weights(docs).filter("source IS DISTINCT FROM 'unweighted'")
    mix = plan_mix(docs, weights, shards=4)

    usage = result_multiset(mix.usage, "doc_id", "source", "size", "taken")
    sampled_words = Counter()
    for doc_id, source, size, n_words in usage.elements():
        assert 0 <= n_words <= 3 * size
        sampled_words[doc_id, source] += n_words
    assert not sampled_words[1, "unweighted"] and mix.block_words > 1

    document_words = Counter()
    passage_words = Counter()
    shard_words = Counter()
    for doc_id, source, text in result_multiset(
        mix.documents(docs), "doc_id", "source", "text"
    ).elements():
        document_words[doc_id, source] += len(split_words(text))
    for passage in mix.passages().collect():
        passage_words[passage.doc_id, passage.source] += passage.n_words
        shard_words[passage.shard] += passage.n_words
    assert document_words == passage_words == sampled_words
    budget = sum(len(split_words(text)) for _, text, _ in rows)
    assert list(shard_words.values()) == pytest.approx([budget / 4] * 4, rel=0.002)

    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_usage = plan_mix(docs.repartition(5), weights, shards=4).usage
        assert (
            result_multiset(repartitioned_usage, "doc_id", "source", "size", "taken")
            == usage
        )


def test_empty_table(spark):
    docs = documents(spark, [], SCHEMA)
    assert plan_mix(docs, cyclic_weights(docs)).documents(docs).collect() == []
