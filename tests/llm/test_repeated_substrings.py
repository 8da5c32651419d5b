import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.arrays import mix64
from forecourt.llm.recompression import parse_windows
from forecourt.llm.substring_dedup import remove_repeated_passages
from forecourt.llm.suffix_array import lcp_array, suffix_array
from forecourt.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    find_duplicate_positions,
    documents,
    edge_case_rows,
    generate_text,
    result_multiset,
    positions_to_spans,
    split_words,
)


def make_overlapping_documents() -> list[tuple]:
    """Build documents containing excerpts of one passage, periodic texts and exact duplicates."""
    rng = random.Random(1)
    passage = split_words(generate_text("passage", 160))
    texts = []
    for number in range(60):
        start = rng.randrange(90)
        length = rng.choice([5, 9, 10, 49, 50, 51, 70])
        excerpt = rng.choice([" ", "\n", " \t"]).join(passage[start : start + length])
        texts.append(
            f"{generate_text(number, number % 7)} {excerpt} {generate_text(-number, number % 5 * 20)}"
        )
    texts += [" ".join(rng.choices("ab", weights=[30, 1], k=300)) for _ in range(10)]
    texts += ["x y " * n for n in (24, 25, 26, 90)] + [
        "z" * n for n in (49, 49, 50, 50, 300)
    ]
    texts += texts[:6] * 3
    rng.shuffle(texts)
    return list(enumerate(texts)) + edge_case_rows()


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1).map(bytes), st.integers(1, 70)
)
def test_suffix_and_lcp_arrays_match_naive_sort(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    suffixes = [text[start:].ljust(depth, b"\x00")[:depth] for start in order]
    assert sorted(order) == list(range(len(text))) and suffixes == sorted(suffixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert lcp_array(data, order, depth).tolist() == [0, *expected_lcp]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(1, 6))), st.integers(2, 50))
def test_signatures_match_iff_windows_are_equal(runs, length):
    tokens = [token for token, run_length in runs for _ in range(run_length)] * 2
    top_symbols, signatures = parse_windows(mix64(np.array(tokens, np.uint64)), length)
    windows = [tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)]
    parses = set(zip(windows, top_symbols, signatures))
    assert (
        len(parses) == len(set(windows)) == len({signature for *_, signature in parses})
    )


@pytest.mark.parametrize("length, hot", [(50, 2**14), (50, 3), (7, 40), (200, 2**14)])
def test_byte_dedup_matches_brute_force(spark, length, hot):
    rows = make_overlapping_documents()
    contents = [(text or "").encode() for _, text in rows]
    expected = Counter(
        (
            doc_id,
            len(content),
            len(removed_positions),
            positions_to_spans(removed_positions),
            text is None,
        )
        + (bytes(byte for i, byte in enumerate(content) if i not in removed_positions),)
        for (doc_id, text), content, removed_positions in zip(
            rows, contents, find_duplicate_positions(rows, contents, length)
        )
    )
    result_df = remove_repeated_bytes(documents(spark, rows), length, hot)
    columns = (
        "doc_id",
        "n_bytes",
        "n_removed",
        "removed_spans",
        result_df.text.isNull(),
        "kept",
    )
    assert result_multiset(result_df, *columns) == expected


@pytest.mark.parametrize("length", [50, 3])
def test_passage_dedup_matches_brute_force(spark, length):
    rows = make_overlapping_documents()
    sequences = [tuple(split_words(text)) for _, text in rows]
    expected = Counter(
        (
            doc_id,
            len(sequence),
            len(removed_positions),
            positions_to_spans(removed_positions),
        )
        + (
            (
                None
                if text is None
                else tuple(
                    w for i, w in enumerate(sequence) if i not in removed_positions
                )
            ),
        )
        for (doc_id, text), sequence, removed_positions in zip(
            rows, sequences, find_duplicate_positions(rows, sequences, length)
        )
    )
    actual = remove_repeated_passages(documents(spark, rows), length)
    actual = result_multiset(
        actual, "doc_id", "n_words", "n_removed", "removed_spans", "text"
    )
    assert expected == Counter(
        (*row, None if text is None else tuple(split_words(text)))
        for *row, text in actual.elements()
    )


def test_preserves_formatting_of_remaining_text(spark):
    docs = documents(
        spark, [(1, "b c d"), (2, "a\n\nb  c\td e\nf "), (3, "xé"), (4, "xè!")]
    )
    assert (2, "a\n\ne\nf ") in result_multiset(
        remove_repeated_passages(docs, 3), "doc_id", "text"
    )
    assert (4, "�!") in result_multiset(
        remove_repeated_bytes(docs, 2), "doc_id", "text"
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_table_and_null_text(spark, remove):
    assert remove(documents(spark, [])).collect() == []
    assert result_multiset(
        remove(documents(spark, [(1, None)])), "text", "n_removed"
    ) == {(None, 0): 1}
