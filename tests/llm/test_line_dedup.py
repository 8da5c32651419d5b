import random
from collections import Counter

from forecourt.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    rank,
    result_multiset,
    positions_to_spans,
    split_words,
)


def brute_force_line_dedup(rows) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank(row[0])):
        lines, removed_positions = [] if text is None else text.split("\n"), set()
        for start, window in enumerate(zip(lines, lines[1:], lines[2:])):
            if window in seen and split_words("".join(window)):
                removed_positions |= {start, start + 1, start + 2}
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_positions
        )
        results[doc_id, text] = (
            None if text is None else deduped_text,
            len(lines),
            positions_to_spans(removed_positions),
        )
    return Counter((row[0], *results[row]) for row in rows)


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(7)
    lines = ["", " ", "a", "a\r", "A", "é", "b", "c"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(120)]
    texts += ["same\n" * 20_000, *["x\ny\nz"] * 30]
    rows = [
        *enumerate(texts),
        *[(500, "p\nq\nr")] * 2,
        (None, "p\nq\nr\ns"),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows)
    result_df = remove_repeated_lines(docs)
    assert result_df.columns == [*docs.columns, "n_lines", "n_removed", "removed_spans"]
    assert result_multiset(
        result_df, "doc_id", "text", "n_lines", "removed_spans"
    ) == brute_force_line_dedup(rows)


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
