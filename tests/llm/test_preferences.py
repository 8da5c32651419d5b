"""Tests for preference pair formatting. All conversation turns are synthetic."""

from forecourt.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpora import documents, result_multiset

SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("<", ":", ">", trained_role="a", missing_role="?")


def format_pairs(spark, chosen, rejected, **options):
    input_dfs = [documents(spark, rows, SCHEMA) for rows in (chosen, rejected)]
    return format_preferences(*input_dfs, MINIMAL_TEMPLATE, **options)


def make_conversation(conv_id, *texts):
    """Build rows of alternating user and assistant turns."""
    return [(conv_id, turn, "ua"[turn % 2], text) for turn, text in enumerate(texts)]


def test_prompt_ends_at_first_differing_turn_and_masks_cover_responses(spark):
    chosen = make_conversation(1, "hi", "hello", "sum?", "4 😀", "sure?", "yes>")
    rejected = make_conversation(1, "hi", "hello", "sum?", "5", "sure?")
    (pair,) = format_pairs(spark, chosen, rejected).collect()
    assert (pair.status, pair.fork_turn, pair.prompt) == (
        "ok",
        3,
        "<u:hi><a:hello><u:sum?>",
    )
    assert (pair.chosen, pair.rejected) == (
        "<a:4 😀><u:sure?><a:yes>>",
        "<a:5><u:sure?>",
    )
    assert [pair.chosen[start:end] for start, end in pair.chosen_mask] == [
        "4 😀>",
        "yes>>",
    ]
    assert [pair.rejected[start:end] for start, end in pair.rejected_mask] == ["5>"]


def test_edge_case_pairs(spark):
    long_text = "x" * 300_000
    shared_turns = [
        *make_conversation(1, "q", "r"),
        *make_conversation(3, "q", "r"),
        (5, 0, None, None),
        *make_conversation(None, long_text) * 2,
    ]
    chosen = [
        *shared_turns,
        *make_conversation(2, "q", "r"),
        (3, 2, "a", "more"),
        *make_conversation(4, "p", "r"),
    ]
    chosen += [(5, 1, "a", "y"), (5, 1, "a", "x"), (None, None, "a", "good")]
    rejected = [
        *shared_turns,
        *make_conversation(4, "q", "r"),
        (5, 1, "a", "x"),
        (None, None, "a", "bad"),
    ]
    columns = "conv_id", "status", "prompt", "chosen", "rejected"
    assert result_multiset(format_pairs(spark, chosen, rejected), *columns) == {
        (1, "identical", "<u:q><a:r>", "", ""): 1,
        (2, "no_response", "", "<u:q><a:r>", ""): 1,
        (3, "no_response", "<u:q><a:r>", "<a:more>", ""): 1,
        (4, "ok", "", "<u:p><a:r>", "<u:q><a:r>"): 1,
        (5, "ok", "<?:>", "<a:x><a:y>", "<a:x>"): 1,
        (None, "ok", f"<u:{long_text}>", "<a:good>", "<a:bad>"): 1,
    }


def test_long_conversation_is_split_across_rows(spark):
    chosen = make_conversation(1, *map(str, range(100)))
    rejected = [*chosen[:45], (1, 45, "a", "no"), *chosen[46:]]
    (unsplit_pair,) = format_pairs(spark, chosen, rejected).collect()
    parts = (
        format_pairs(spark, chosen, rejected, turns_per_row=10)
        .orderBy("part")
        .collect()
    )
    assert [(part.part, part.fork_turn) for part in parts] == [
        ([n], 45) for n in range(10)
    ]
    for column in ("prompt", "chosen", "rejected"):
        assert "".join(part[column] for part in parts) == unsplit_pair[column]


def test_skewed_turn_number_is_split_across_rows_without_data_loss(spark):
    skewed_turns = [(1, 1, "a", f"{number:04}") for number in range(1000)]
    parts = format_pairs(
        spark,
        [*make_conversation(1, "q"), *skewed_turns],
        make_conversation(1, "q", "r"),
        turns_per_row=10,
    )
    parts = parts.orderBy("part").collect()
    assert (
        max(len(part.chosen_mask) for part in parts) < 50 and parts[0].prompt == "<u:q>"
    )
    responses = [
        part.chosen[start:end] for part in parts for start, end in part.chosen_mask
    ]
    assert sorted(responses) == [f"{number:04}>" for number in range(1000)]


def test_empty_tables(spark):
    assert format_pairs(spark, [], []).collect() == []
