from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecourt.llm.sharding import assign_shards, write_shards
from forecourt.session import configured
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    rank,
    result_multiset,
)


@pytest.mark.parametrize("shards", [1, 16, 1000])
def test_shards_are_contiguous_gapless_and_balanced(spark, shards):
    rows = [(n * n, generate_text(n, n % 300)) for n in range(600)] + edge_case_rows(
        first_id=-9000
    )
    sharded_df = assign_shards(documents(spark, rows), shards)
    assert "SinglePartition" not in get_physical_plan(sharded_df)

    assignments = sorted(
        result_multiset(
            sharded_df, "shard", "slot", "doc_id", "text", "size"
        ).elements()
    )
    assert Counter(row[2:4] for row in assignments) == Counter(rows)
    assert [rank(row[2]) for row in assignments] == sorted(
        rank(doc_id) for doc_id, _ in rows
    )
    next_slots, shard_sizes = Counter(), Counter()
    for shard, slot, _, text, size in assignments:
        assert (slot, size) == (next_slots[shard], len((text or "").encode()) + 1)
        next_slots[shard] += 1
        shard_sizes[shard] += size
    max_doc_size = max(row[4] for row in assignments)
    assert shard_sizes.keys() <= set(range(shards))
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / shards) < max_doc_size
        for shard in range(shards)
    )


def test_rows_with_same_id_are_distributed_across_partitions(spark):
    docs = documents(spark, [(None, str(number)) for number in range(2000)])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assignments = result_multiset(
            assign_shards(docs, 1), "slot", F.spark_partition_id()
        )
    assert sorted(slot for slot, _ in assignments) == list(range(2000))
    assert max(Counter(partition_id for _, partition_id in assignments).values()) < 700


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    docs = documents(spark, [(n, "x") for n in range(100)]).select("doc_id", "text")
    write_shards(assign_shards(docs, 4), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert doc_ids == list(range(25, 50))


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 16).collect() == []
