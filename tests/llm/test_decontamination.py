import random
import re
from collections import Counter, defaultdict

import pytest

from forecourt.llm import decontamination
from forecourt.llm.decontamination import drop_contaminated, find_contamination
from forecourt.operators.skew import lookup
from tests.llm.corpora import (
    ascii_lower,
    documents,
    edge_case_rows,
    generate_text,
    result_multiset,
    positions_to_spans,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text) -> tuple:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_overlap(rows, items) -> Counter:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - 9, 1) if tokens else 0):
            ngram_index[tokens[start : start + 10]].add(item_id)
    expected = Counter()
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ngram_index:
                    hit_positions |= set(range(start, start + length))
                    item_ids |= ngram_index[tokens[start : start + length]] - {None}
        expected[
            doc_id,
            len(tokens),
            len(hit_positions),
            positions_to_spans(hit_positions),
            tuple(sorted(item_ids)),
            bool(hit_positions),
        ] += 1
    return expected


@pytest.mark.parametrize(
    "lengths, broadcast", [((10, 11, 40), 10**6), ((1, 3, 4, 7, 9, 30), 0)]
)
def test_contamination_matches_brute_force(spark, monkeypatch, lengths, broadcast):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_EXTENSIONS", broadcast)
    rng = random.Random(4)
    texts = [generate_text(f"item {n}", length) for n, length in enumerate(lengths * 3)]
    texts += [generate_text("two words", 60, vocabulary=2), "ha " * 12, "é€😀 " * 10]
    items = [
        *enumerate(texts),
        (100, texts[-1]),
        (100, texts[-1]),
        (None, generate_text("twice", 12)),
    ]
    items += [(101, None), (102, "?!")]

    doc_texts = []
    for number in range(120):
        excerpt = tokenize(rng.choice(texts))[rng.choice([0, 0, 1, 6]) :]
        excerpt = rng.choice([" ", "-", ",\n"]).join(
            excerpt[: rng.choice([9, 10, 11, 99])]
        )
        doc_texts.append(
            f"{generate_text(number, number % 8)} {excerpt.upper()} {generate_text(-number, number % 3)}"
        )
    rows = [
        *enumerate(doc_texts),
        (500, generate_text(5, 400, vocabulary=2)),
        *edge_case_rows(),
    ]

    docs = documents(spark, rows)
    benchmark = documents(spark, items, ITEM_SCHEMA)
    columns = "doc_id", "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"
    expected = brute_force_overlap(rows, items)
    assert result_multiset(find_contamination(docs, benchmark), *columns) == expected

    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert result_multiset(clean_df, "doc_id") == Counter(
        r[:1] for r in expected.elements() if not r[-1]
    )


def test_shared_instruction_does_not_cause_join_explosion(spark, monkeypatch):
    join_row_counts = []

    def lookup_spy(*args):
        joined_df = lookup(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(decontamination, "lookup", lookup_spy)
    instruction = generate_text("instruction", 49)
    n_windows = 40
    items = [
        (n, f"{instruction} {generate_text(f'question {n}', 3)}") for n in range(50)
    ]
    rows = [(n, f"{generate_text(n, 5)} {instruction}") for n in range(60)]
    docs = documents(spark, rows)
    benchmark = documents(spark, items, ITEM_SCHEMA)

    result_df = find_contamination(docs, benchmark)
    assert result_multiset(result_df, "n_hit", "item_ids") == {
        (49, tuple(range(50))): 60
    }
    assert max(join_row_counts) <= len(rows) * len(items)

    join_row_counts.clear()
    assert drop_contaminated(docs, benchmark).isEmpty()
    assert max(join_row_counts) <= len(rows) * n_windows


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b")])
    benchmark = documents(spark, [(1, "a")], ITEM_SCHEMA)
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert result_multiset(
        find_contamination(docs, benchmark.limit(0)), "n_words", "n_hit"
    ) == {(2, 0): 1}
