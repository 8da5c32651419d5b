from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecourt.llm import blocks
from forecourt.llm.blocks import Blocks, KeyAggregator, block_bytes
from forecourt.session import create_small_df


def test_block_size_scales_within_bounds_to_maintain_message_size():
    assert block_bytes(0) == blocks.SMALLEST_BLOCK_BYTES
    assert block_bytes(10**14) == blocks.LARGEST_BLOCK_BYTES
    for total_bytes in (2**30, 2**32, 2**34):
        n_buckets = total_bytes // block_bytes(total_bytes)
        assert block_bytes(total_bytes) // n_buckets == blocks.BYTES_PER_MESSAGE


@pytest.mark.parametrize("total_bytes", [0, 3_000_000])
def test_totals_are_independent_of_block_count(spark, total_bytes):
    keys = [number**2 % 97 if number % 3 else 7 for number in range(500)]
    df = create_small_df(spark, enumerate(keys), "number long, key long")
    corpus = Blocks.of(df, F.xxhash64("number"), total_bytes)
    aggregator = KeyAggregator(np.add, corpus.count)

    def extract_entries(block):
        block_keys = np.sort(block["key"].to_numpy())
        return block_keys.view(np.uint64), np.ones_like(block_keys)

    def build_requests(block):
        return aggregator.ask(block["block"][0].as_py(), *extract_entries(block))

    def read_totals(block, counted):
        block_keys, ones = extract_entries(block)
        return pa.table(
            {
                "key": block_keys.view(np.int64),
                "total": aggregator.totals(counted, block_keys, ones),
            }
        )

    replies = aggregator.replies(corpus.map(build_requests, aggregator.schema))
    totals = corpus.map(read_totals, "key long, total long", counted=replies).collect()
    assert set(map(tuple, totals)) == set(Counter(keys).items())
