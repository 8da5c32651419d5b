from collections import Counter

from forecourt.llm.quality_rules import (
    clean_documents,
    evaluate_document_quality,
    line_fault,
)
from tests.helpers import assert_maps
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    result_multiset,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_metrics(text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_brute_force(spark):
    texts = [generate_text(n, 40 + 5 * n, vocabulary=2 + n // 2) for n in range(30)]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        "a\n\n \n \na\na\r\n#*$%&|<>!",
    ]
    texts += ["a b c " * 10 + generate_text(2, 30)]
    rows = list(enumerate(texts)) + edge_case_rows()
    expected = Counter((doc_id, *expected_metrics(text)) for doc_id, text in rows)
    assert (
        result_multiset(
            evaluate_document_quality(documents(spark, rows)), "doc_id", *METRIC_COLUMNS
        )
        == expected
    )


def test_line_rules(spark):
    cases = {
        "A plain sentence.": None,
        'She said "stop."\r': None,
        "A sentence that ends before its link. example.org": None,
        "これは文です。": None,
        "  ": None,
        "Either a long first clause of prose | or a long second one | or even a third.": None,
        f"{generate_text(1, 60)} See the privacy policy.": None,
        "Home | News | About us | Contact.": "navigation",
        "» Read more": "navigation",
        "© 2026 Example. All Rights Reserved.": "boilerplate",
        "A heading without an end": "punctuation",
        "BUY!! THIS!! NOW!!": "punctuation",
        "cheap$$$ offers### today.": "punctuation",
    }
    assert_maps(spark, line_fault, cases)


def test_removes_low_quality_lines_and_drops_documents_over_removal_limit(spark):
    body = generate_text(1, 60)
    menu = "Home | News | Contact"
    rows = [
        (1, f"{menu}\n{body}\n\nAll rights reserved.\nThe end."),
        (2, body + "".join(f"\nHome {n} | News {n} | Page {n}" for n in range(15))),
        (3, generate_text(3, 49)),
        (4, None),
        (None, body),
        (None, body),
    ]
    docs = documents(spark, rows)
    cleaned_df = clean_documents(docs)
    assert cleaned_df.columns == docs.columns
    assert result_multiset(cleaned_df, "doc_id", "text") == {
        (1, f"{body}\n\nThe end."): 1,
        (None, body): 2,
    }
    quality_results = result_multiset(
        evaluate_document_quality(docs),
        "doc_id",
        "base_failed",
        "kept",
        "n_navigation_lines",
    )
    assert {
        (1, False, True, 1),
        (2, False, False, 15),
        (4, True, False, 0),
    } <= quality_results.keys()


def test_quality_filter_agrees_with_labels(spark, data_root):
    docs, labels = (
        spark.read.parquet(str(data_root / "sf0.01" / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    evaluated_df = evaluate_document_quality(docs.join(labels, "doc_id")).filter(
        "NOT base_failed"
    )
    counts = result_multiset(evaluated_df, "quality", "kept")
    assert (
        counts[1, False] <= 0.01 * counts[1, True]
        and counts[0, True] <= 0.2 * counts[0, False]
    )


def test_empty_table(spark):
    assert clean_documents(documents(spark, [])).collect() == []
