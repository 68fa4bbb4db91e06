"""Test that sharding assigns each row once, co-locates groups and balances bytes, tokens and rows."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from medroster.llm.queries import document_shards
from medroster.llm.sharding import assign_shards, with_load_metrics, write_shards
from tests.llm import corpus

ITEM_SCHEMA = "doc_id bigint, size bigint, n_tokens bigint, group_key bigint"


def relative_loads(rows, num_shards):
    """Assert slots are contiguous; return per-shard bytes, tokens and rows relative to the mean."""
    loads = np.zeros((num_shards, 3))
    for row in rows:
        loads[row.shard] += row["size"] or 0, row.n_tokens or 0, 1
    expected_slots = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(int(loads[shard, 2]))
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    return loads / loads.mean(axis=0)


def make_skewed_items(count):
    """Generate items with sizes spanning three orders of magnitude and varied token-to-byte ratios."""
    rng = random.Random(6)
    sizes = [int(10 ** rng.uniform(1, 4)) for _ in range(count)]
    return [(i, size, size // rng.choice([1, 8]), i) for i, size in enumerate(sizes)]


def test_sharding_handles_edge_cases(cluster):
    rows = corpus.make_edge_case_documents()
    docs = corpus.with_colliding_columns(corpus.documents(cluster, rows))
    actual = assign_shards(
        with_load_metrics(docs.withColumn("shard", lit("old"))), 4
    ).collect()
    expected = [
        (i, t, len((t or "").encode()) + 1, len(corpus.split_words(t))) for i, t in rows
    ]
    assert corpus.to_multiset(actual, "doc_id", "text", "size", "n_tokens") == Counter(
        expected
    )
    assert len({(row.text or "", row.shard) for row in actual}) == len(
        {t or "" for _, t in rows}
    )
    assert relative_loads(actual, 4).any() and corpus.preserves_colliding_columns(
        actual
    )


@pytest.mark.parametrize("lane_groups", [30, 1000], ids=["many lanes", "one lane"])
def test_all_loads_are_balanced_with_skewed_groups(spark, lane_groups):
    items = make_skewed_items(3_000) + [(-i, 400_000, 50_000, -i) for i in (1, 2, 3)]
    items += [(None, None, None, None)] * 2 + [
        (5_000 + i, 20, 20, 5_000) for i in range(200)
    ]
    actual = assign_shards(
        corpus.documents(spark, items, ITEM_SCHEMA), 5, lane_groups
    ).collect()
    assert len(actual) == len(items)
    assert len(corpus.to_multiset(actual, "group_key", "shard")) == len(
        corpus.to_multiset(actual, "group_key")
    )
    assert (
        np.abs(relative_loads(actual, 5) - 1).max(axis=0) < [0.002, 0.05, 0.1]
    ).all()


def test_bytes_are_balanced_when_one_group_has_a_third_of_the_rows(spark):
    items = make_skewed_items(2_000) + [(5_000 + i, 1, 0, -1) for i in range(1_000)]
    actual = assign_shards(corpus.documents(spark, items, ITEM_SCHEMA), 8).collect()
    assert np.abs(relative_loads(actual, 8)[:, 0] - 1).max() < 0.002


def test_sharding_is_independent_of_partitioning_and_writes_in_slot_order(
    spark, cluster, tmp_path
):
    items = [(i, 10, 3, i) for i in range(300)]
    baseline_df = assign_shards(corpus.documents(spark, items, ITEM_SCHEMA), 3)
    repartitioned_df = assign_shards(
        corpus.documents(cluster, items[::-1], ITEM_SCHEMA).repartition(7), 3
    )
    assert sorted(baseline_df.collect()) == sorted(repartitioned_df.collect())
    write_shards(baseline_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    assert [slot for f in files for slot in pq.read_table(f)["slot"].to_pylist()] == [
        *range(100)
    ]


def test_full_table_shards_are_complete_and_balanced(spark, generated_dir):
    actual = document_shards(spark, generated_dir).collect()
    texts = corpus.read_table(generated_dir, "documents", "doc_id", "text")
    expected = [
        (i, len(t.encode()) + 1, zlib.crc32(t.encode()), "bytes", None)
        for i, t in texts
    ]
    columns = "doc_id", "size", "text_crc32", "law", "grown_shard"
    assert corpus.to_multiset(actual, *columns) == Counter(expected)
    assert (
        np.abs(relative_loads(actual, 8) - 1).max(axis=0) < [0.002, 0.05, 0.1]
    ).all()


def test_empty_table(spark):
    assert (
        assign_shards(with_load_metrics(corpus.documents(spark, [])), 8)
        .select("slot")
        .collect()
        == []
    )
