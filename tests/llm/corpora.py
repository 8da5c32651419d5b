"""Helpers for building small test corpora. All words, turns and addresses are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from forecourt.session import create_small_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "key row rank size block digest first start spans set_id values lane a.b".split()
)


def generate_text(seed, n_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]
    return " ".join(
        w + "." * (i % 9 == 8 or i == n_words - 1) for i, w in enumerate(words)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, blank, non-ASCII and very long texts, duplicate rows, and duplicate or null IDs."""
    duplicate_text = generate_text("twice", 70)
    shared_text = generate_text("shared", 70)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "\x00" * 120,
        "ha " * 200,
        "é€😀 " * 80,
    ]
    texts += [
        "É€😀 " * 80,
        "a b c " * 60,
        generate_text("long", 30_000),
        duplicate_text,
    ]
    rows = list(enumerate(texts, first_id))
    rows += [
        rows[-1],
        (first_id + 50, shared_text),
        (first_id + 50, f"{shared_text} and more"),
    ]
    return rows + [
        (None, shared_text),
        (None, None),
        (-(2**63), duplicate_text[:200]),
        (2**62, "ha " * 90),
    ]


def documents(spark, rows, schema: str = "doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    docs = create_small_df(spark, rows, schema).repartition(3)
    return docs.select(
        "*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES]
    )


def rank(doc_id) -> int:
    return 2**63 - 1 if doc_id is None else doc_id


def split_words(text) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def ascii_lower(text) -> str:
    return (text or "").encode().lower().decode()


def positions_to_spans(positions) -> tuple:
    """Merge consecutive positions into half-open (start, end) spans."""
    starts = sorted(p for p in positions if p - 1 not in positions)
    return tuple(
        zip(starts, sorted(p + 1 for p in positions if p + 1 not in positions))
    )


def find_duplicate_positions(rows, sequences, window_size: int) -> list[set]:
    """Find, by brute force, each row's positions in windows also seen in a row of smaller rank."""
    min_ranks = {}
    for (doc_id, _), tokens in sorted(
        zip(rows, sequences), key=lambda pair: rank(pair[0][0])
    ):
        for start in range(len(tokens) - window_size + 1):
            min_ranks.setdefault(tokens[start : start + window_size], rank(doc_id))
    return [
        {
            position
            for start in range(len(tokens) - window_size + 1)
            if min_ranks[tokens[start : start + window_size]] < rank(doc_id)
            for position in range(start, start + window_size)
        }
        for (doc_id, _), tokens in zip(rows, sequences)
    ]


def result_multiset(df, *columns) -> Counter:
    """Collect the rows as a multiset, converting arrays and structs to tuples."""

    def to_hashable(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(to_hashable, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return Counter(map(to_hashable, df.select(*columns).collect()))
