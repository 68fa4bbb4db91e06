"""Partition a corpus into shards balanced by bytes, tokens and rows.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011): largest first, each
group is assigned to the shard whose remaining capacity has the highest dot product with its load.
Later passes remove and reassign each group to correct early greedy choices.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from medroster.functions.aggregates import total
from medroster.llm.rows import (
    salted_lookup_join,
    count_words,
    with_shuffled_row_number,
    sha256,
    store,
    store_with_metrics,
    sanitize_text,
)

LOAD_METRICS = ("bytes", "tokens", "rows")

# Dot-product weights of LOAD_METRICS per pass. Bytes take priority if not all can be balanced.
LOAD_WEIGHTS = (*[(2_000, 1_000, 1)] * 3, (20_000, 1_000, 1))

# Approximate number of groups per shard in a lane. A lane is a hash bucket of groups that one task
# packs into its share of every shard's capacity.
LANE_GROUPS_PER_SHARD = 500

# Groups that exceed this fraction of a shard's per-lane capacity are assigned first.
HEAVY_GROUP_FRACTION = 0.25


def with_load_metrics(docs: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Add the `size`, `n_tokens` and `group_key` columns required by `assign_shards`.

    Identical texts share a group, and null text is treated as empty. `size` is the UTF-8 byte
    length plus one for a separator. `n_tokens` is `tokens` if given (e.g. the output of
    `with_token_counts`), otherwise the word count.
    """
    text = sanitize_text()
    return docs.withColumns(
        {
            "size": octet_length(text).cast("bigint") + 1,
            "n_tokens": (count_words(text) if tokens is None else tokens).cast(
                "bigint"
            ),
            "group_key": sha256(text),
        }
    )


def assign_shards(
    rows: DataFrame, num_shards: int, lane_groups_per_shard: int = LANE_GROUPS_PER_SHARD
) -> DataFrame:
    """Add `shard` and `slot` to rows with `doc_id`, `size`, `n_tokens` and `group_key`.

    All rows of a group, including duplicates, go to one shard even if they exceed its target size;
    the remaining load is balanced across the other shards. Null keys form one group, and null
    loads count as 0. Ties are broken by group key. `slot` is the zero-based row number within a
    shard, in pseudorandom order.
    """
    if num_shards < 1 or lane_groups_per_shard * HEAVY_GROUP_FRACTION <= 2 * len(
        LOAD_METRICS
    ):
        raise ValueError(
            "It takes a shard, and lanes with more groups than can be heavy"
        )
    rows = store(rows)
    group_key = struct(col("group_key").alias("key"))
    groups = rows.groupBy(group_key.alias("group")).agg(
        total("size").alias("bytes"),
        total("n_tokens").alias("tokens"),
        count("*").alias("rows"),
    )
    assignments = _place(groups, num_shards, lane_groups_per_shard * num_shards).select(
        "group", "shard"
    )
    sharded = store(salted_lookup_join(rows, group_key, assignments))
    return with_shuffled_row_number(sharded, "shard", ["doc_id", "group_key"], "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with rows sorted by `slot`."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _place(groups: DataFrame, num_shards: int, groups_per_lane: int) -> DataFrame:
    """Assign a `shard` to each group and materialize the result.

    Heavy groups, at most half of all groups, are assigned first by a recursive call.
    """
    groups, totals = store_with_metrics(
        groups, groups=count("*"), **{metric: total(metric) for metric in LOAD_METRICS}
    )
    if not totals["groups"]:
        return groups.withColumn("shard", lit(0))
    num_lanes = math.ceil(totals["groups"] / groups_per_lane)
    total_loads = np.array([max(totals[metric], 1) for metric in LOAD_METRICS], float)
    shard_loads = np.zeros((num_shards, len(LOAD_METRICS)))
    heavy_groups = None
    if num_lanes > 1:
        max_share = greatest(
            *[
                col(metric) / float(sum_)
                for metric, sum_ in zip(LOAD_METRICS, total_loads)
            ]
        )
        is_heavy = max_share * num_lanes * num_shards > HEAVY_GROUP_FRACTION
        heavy_groups = _place(groups.filter(is_heavy), num_shards, groups_per_lane)
        groups = groups.filter(~is_heavy)
        for shard, *loads in heavy_groups.groupBy("shard").sum(*LOAD_METRICS).collect():
            shard_loads[shard] = loads

    shares = np.column_stack(
        [_allocate_remaining_load(column) for column in (shard_loads / total_loads).T]
    )
    schema = groups.withColumn("shard", lit(0)).schema
    by_lane = groups.withColumn(
        "lane", pmod(xxhash64("group"), lit(num_lanes))
    ).groupBy("lane")
    assignments = store(
        by_lane.applyInArrow(lambda lane: _pack_lane(lane, shares, total_loads), schema)
    )
    return (
        assignments if heavy_groups is None else assignments.unionByName(heavy_groups)
    )


def _allocate_remaining_load(assigned: np.ndarray) -> np.ndarray:
    """Compute each shard's share of the remaining load by water-filling, least loaded first.

    `assigned` is the fraction of the total load that each shard already holds.
    """
    remaining = 1 - assigned.sum()
    level = (
        (np.cumsum(np.sort(assigned)) + remaining) / np.arange(1, len(assigned) + 1)
    ).min()
    free = np.maximum(level - assigned, 0)
    return (
        free / free.sum() if free.any() else np.full(len(assigned), 1 / len(assigned))
    )


def _pack_lane(lane: pa.Table, shares: np.ndarray, total_loads: np.ndarray) -> pa.Table:
    lane = lane.sort_by("group")
    loads = (
        np.column_stack([lane[metric].to_numpy() for metric in LOAD_METRICS])
        / total_loads
    )
    # Cap row and token loads, so a shard saturated on either can still accept other groups' bytes.
    loads[:, 1:] = np.minimum(loads[:, 1:], np.maximum(loads[:, :1], 0.5 / len(shares)))
    # Rotate the tie-breaking order per lane, so small imbalances do not accumulate in one shard.
    shard_order = np.roll(np.arange(len(shares)), lane["lane"][0].as_py())
    capacity = shares[shard_order] * loads.sum(axis=0)
    assignments = np.full(len(loads), -1)
    largest_first = np.argsort(-loads.sum(axis=1), kind="stable")
    for weighted, index in product(
        [loads * weights for weights in LOAD_WEIGHTS], largest_first
    ):
        if assignments[index] >= 0:
            capacity[assignments[index]] += loads[index]
        assignments[index] = (capacity @ weighted[index]).argmax()
        capacity[assignments[index]] -= loads[index]
    shard_ids = pa.array(shard_order[assignments], pa.int32())
    return lane.drop_columns("lane").append_column("shard", shard_ids)
