import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from forecourt.llm import neighbourhoods
from forecourt.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpora import (
    ascii_lower,
    documents,
    edge_case_rows,
    generate_text,
    rank,
    result_multiset,
    split_words,
)


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = split_words(text)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_clusters() -> list[tuple]:
    """Build star clusters, an edit chain, variants of an absent text, and texts sharing a passage."""
    rng, texts = random.Random(2), []
    for n_words in (30, 70, 140, 900):
        original = generate_text(n_words, n_words)
        texts += [original, original.upper(), original.replace(" ", "\n ")]
        texts += [
            apply_random_edits(original, rng, rng.randint(1, 2 + n_words // 40))
            for _ in range(15)
        ]
    chain_text = generate_text("chain", 200)
    texts += [chain_text := apply_random_edits(chain_text, rng, 2) for _ in range(30)]
    texts += [
        apply_random_edits(generate_text("lost", 150), rng, rng.randint(1, 3))
        for _ in range(40)
    ]
    texts += [
        f"{generate_text('passage', 104)} {generate_text(n, 6 + n % 30)}"
        for n in range(60)
    ]
    texts += ["a b c", "A B C", "a b", "a b c d e", "a b c d e a"]
    rng.shuffle(texts)
    return list(enumerate(texts)) + edge_case_rows()


def brute_force_clusters(rows, threshold: str) -> list[tuple[int, int]]:
    """Return each row's shingle count and the index of the minimum-rank row in its cluster."""
    shingle_sets = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in (split_words(ascii_lower(text)) for _, text in rows)
    ]
    clusters = [{row_index} for row_index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return [
        (len(s), min(cluster, key=lambda r: rank(rows[r][0])))
        for s, cluster in zip(shingle_sets, clusters)
    ]


@pytest.mark.parametrize("threshold, chunk_weight", [("0.85", 2**18), ("0.8", 5000)])
def test_clusters_match_brute_force(spark, monkeypatch, threshold, chunk_weight):
    monkeypatch.setattr(neighbourhoods, "CHUNK_WEIGHT", chunk_weight)
    # Boundary case: sharing 17 of 20 shingles gives a Jaccard similarity of exactly 0.85.
    rows = make_near_duplicate_clusters() + [
        (8000, generate_text("edge", 24)),
        (8001, " ".join(split_words(generate_text("edge", 24))[:21])),
    ]
    expected = Counter(
        (
            doc_id,
            n_shingles,
            rows[canonical_index][0],
            doc_id == rows[canonical_index][0],
        )
        for (doc_id, _), (n_shingles, canonical_index) in zip(
            rows, brute_force_clusters(rows, threshold)
        )
    )
    assert (8001, 17, 8000, False) in expected
    result_df = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(float(threshold))
    )
    assert (
        result_multiset(result_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = edge_case_rows()
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    canonical_indices = {index for _, index in brute_force_clusters(rows, "0.8")}
    assert deduped_df.columns == docs.columns
    assert result_multiset(deduped_df, "doc_id", "key") == Counter(
        (rows[index][0], "key") for index in canonical_indices
    )


def test_large_candidate_groups_avoid_pairwise_comparison(spark, monkeypatch):
    tiled_dfs, original = [], neighbourhoods._tiled
    monkeypatch.setattr(
        neighbourhoods,
        "_tiled",
        lambda *args: tiled_dfs.append(original(*args)) or tiled_dfs[0],
    )
    rng = random.Random(3)
    base_text = generate_text("copied", 90)
    texts = [base_text] * 100 + [
        apply_random_edits(base_text, rng, 1) for _ in range(400)
    ]
    texts += [
        f"{generate_text('passage', 104)} {generate_text(n, 12 + n % 30)}"
        for n in range(500)
    ]

    result_df = group_near_duplicates(
        documents(spark, list(enumerate(texts))), SimilarityConfig(0.85)
    )
    assert result_multiset(result_df, "component_id") == {(0,): 500} | {
        (n,): 1 for n in range(500, 1000)
    }
    assert tiled_dfs[0].count() < 50


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(threshold=0.3, sketch_size=16)
