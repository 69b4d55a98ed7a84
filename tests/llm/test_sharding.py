import zlib
from collections import Counter

import numpy as np
import pytest

from tablewright.llm.sharding import document_shards, assign_shards, write_shards
from tests.llm.corpus import (
    assert_rows_preserved,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    read_input_rows,
    collect_values,
)


def assert_shards_balanced(sharded_df, n_shards: int) -> None:
    assignments = sorted(collect_rows(sharded_df.select("shard", "slot")))
    shard_sizes = map(len, np.array_split(assignments, n_shards))
    assert assignments == [
        (shard, slot) for shard, n in enumerate(shard_sizes) for slot in range(n)
    ]


def shuffled_ids(docs, **options) -> list:
    sharded_df = assign_shards(docs, 7, bucket_bytes=20_000, **options)
    return collect_values(sharded_df.orderBy("shard", "slot"), "doc_id")


def test_written_shards_preserve_all_documents(spark, typical_dir, tmp_path):
    manifest_df = document_shards(spark, typical_dir, str(tmp_path))
    rows = read_input_rows(typical_dir, "documents")
    contents = {row["doc_id"]: row["text"].encode() for row in rows}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in contents.items()
    ]
    assert_same_rows(manifest_df.drop("shard", "slot"), expected)
    assert_shards_balanced(manifest_df, 16)
    assert len(list(tmp_path.glob("shards/*/shard=*"))) == 16


def test_order_is_random_and_depends_only_on_content_and_seed(spark):
    docs = documents(spark, ["text"] * 2_000)
    order = shuffled_ids(docs)
    assert sorted(order) == list(range(2_000))
    assert abs(np.corrcoef(order, range(2_000))[0, 1]) < 0.08
    assert 0.46 < np.mean(np.diff(order) > 0) < 0.54
    assert shuffled_ids(docs.repartition(5)) == order
    assert shuffled_ids(docs, seed=1) != order


def test_duplicate_rows_are_distributed_across_all_shards(spark):
    docs = documents(spark, [(-1, "same")] * 700 + [(n, "other") for n in range(1_400)])
    sharded_df = assign_shards(docs, 7, bucket_bytes=10_000)
    shard_counts = Counter(collect_values(sharded_df.where("doc_id = -1"), "shard"))
    assert len(shard_counts) == 7 and all(70 <= n <= 130 for n in shard_counts.values())


@pytest.mark.parametrize("n_shards", [1, 4, 20])
def test_edge_case_rows(spark, n_shards):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    sharded_df = assign_shards(docs, n_shards, bucket_bytes=5_000)
    assert_rows_preserved(docs, sharded_df)
    assert_shards_balanced(sharded_df, n_shards)


def test_empty_table(spark, tmp_path):
    written_df = write_shards(documents(spark, []), str(tmp_path), 3)
    assert set(written_df.columns) >= {"shard", "slot"}
    assert written_df.collect() == []
