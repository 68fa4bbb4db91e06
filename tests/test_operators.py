"""Tests for the general-purpose operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    lit,
    spark_partition_id,
    when,
)

from medroster.operators.communities import find_communities
from medroster.operators.components import connected_components
from medroster.operators.edit_join import (
    select_unique_best_match,
    edit_distance_join,
    nearest_text_join,
)
from medroster.operators.hot_keys import TASK_BYTES_SETTING, estimate_salt_buckets
from medroster.operators.joins import skew_join
from medroster.operators.pagerank import pagerank
from medroster.operators.sequence import with_previous
from medroster.operators.set_join import find_similar_pairs
from medroster.operators.stable_ids import carry_over_ids
from medroster.session import create_small_df


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(cluster, how):
    keys = (
        ["hot"] * 300 + [None] * 200 + ["stray"] * 100 + [f"k{i}" for i in range(2000)]
    )
    facts_df = create_small_df(
        cluster, [(key, i % 3) for i, key in enumerate(keys)], "key string, n int"
    )
    lookup_rows = [("hot", 0), ("hot", 1), (None, 0), ("k1", 0), ("unused", 0)]
    lookup_df = create_small_df(cluster, lookup_rows, "key string, floor int")
    condition = col("n") >= col("floor")
    expected_df = facts_df.join(
        lookup_df.toDF("other", "floor"), (col("key") == col("other")) & condition, how
    )
    assert rows(skew_join(facts_df, lookup_df, "key", how, where=condition)) == rows(
        expected_df.drop("other")
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_spreads_identical_hot_key_rows_across_partitions(cluster, hot_key):
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    cluster.conf.set("spark.sql.shuffle.partitions", "16")
    key = when(col("id") % 3 == 0, lit(hot_key).cast("bigint")).otherwise(col("id"))
    facts_df = cluster.range(0, 60_000, numPartitions=96).select(key.alias("key"))
    joined_df = skew_join(facts_df, facts_df.groupBy("key").count(), "key", "left")
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*"), F.max("count")
    )
    partition_sizes = [row[1] for row in partition_stats_df.collect()]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 6


def test_large_key_is_salted_despite_low_relative_frequency(cluster):
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    cluster.conf.set(TASK_BYTES_SETTING, "1k")
    key = when(col("id") % 2_000 == 0, 0).otherwise(col("id"))
    facts_df = cluster.range(0, 2_000_000, numPartitions=16).select(key.alias("key"))
    joined_df = skew_join(facts_df, cluster.range(1).toDF("key"), "key")
    assert joined_df.count() == 1_000
    assert joined_df.select(spark_partition_id()).distinct().count() > 2


def test_salt_buckets_are_sized_by_pair_count_in_paired_mode(cluster):
    cluster.conf.set(TASK_BYTES_SETTING, "80000")
    keys_df = cluster.range(3_000).selectExpr("greatest(id, 799) AS id")
    assert estimate_salt_buckets(keys_df, ["id"]) is None
    bucket_counts_df = keys_df.select(
        estimate_salt_buckets(keys_df, ["id"], paired=True)
    )
    assert rows(bucket_counts_df)[(1,)] == 2_200 and max(rows(bucket_counts_df)) >= (
        64,
    )


def test_only_skewed_shuffle_joins_are_salted(cluster):
    def is_salted(facts_df):
        joined_df = skew_join(
            facts_df, cluster.range(10).withColumn("n", col("id")), "id"
        )
        return "_salt" in joined_df._jdf.queryExecution().analyzed().toString()

    uniform_df = cluster.range(5_000)
    skewed_df = cluster.range(5_000).selectExpr("least(id, 7) AS id")
    assert is_salted(skewed_df) and not is_salted(uniform_df)
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "1MB")
    assert not is_salted(skewed_df)


def test_salted_join_rejects_join_types_that_would_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_components_of_chains_stars_cycles_and_random_edges(spark):
    rng = random.Random(2)
    edges = [*pairwise(range(1500)), *[(2999, leaf) for leaf in range(2000, 2400)]]
    edges += [
        (3000, 3001),
        (3001, 3002),
        (3002, 3000),
        (3001, 3000),
        (3500, 3500),
        (3600, None),
    ]
    edges += [
        (rng.randrange(4000, 4600), rng.randrange(4000, 4600)) for _ in range(330)
    ]

    components = {}
    for a, b in edges:
        if a != b and b is not None:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(create_small_df(spark, edges, "a int, b int"))
    assert rows(result_df) == Counter(
        (node, min(component)) for node, component in components.items()
    )


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize(
    ("edits", "direct_limit"), [(2, 1000), (2, 10), (1, 0), (3, 0)]
)
def test_edit_distance_join_matches_brute_force(spark, edits, direct_limit):
    rng = random.Random(3)
    alphabet = "ABÉ𝒜 "

    def mutate(text):
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(text) + 1)
            text = text[:i] + rng.choice(["", *alphabet]) + text[i + rng.randrange(2) :]
        return text

    base_strings = [
        "".join(rng.choices(alphabet, k=length))
        for length in (0, 1, 2, 4, 6, 7, 11, 19, 40)
    ]
    left, right = [
        sorted(
            {("crowded", mutate(base)) for base in base_strings * 14}
            | {("quiet", mutate(base)) for base in base_strings}
        )
        for _ in range(2)
    ]
    result_df = edit_distance_join(
        create_small_df(spark, left, "block string, a string"),
        create_small_df(spark, right, "block string, b string"),
        ["block"],
        ("a", "b"),
        edits,
        direct_limit,
    )
    scored_pairs = [
        (x, a, b, levenshtein(a, b)) for x, a in left for y, b in right if x == y
    ]
    assert rows(result_df) == Counter(
        pair for pair in scored_pairs if pair[-1] <= edits
    )


@pytest.mark.parametrize("direct_limit", [1000, 10])
def test_nearest_text_join_is_exact_at_any_distance(spark, direct_limit):
    rng = random.Random(10)
    alphabet = "ABCDEFGHIKLMNOPRSTÉ𝒜 \n"

    def make_random_text(length):
        return "".join(rng.choices(alphabet, k=length))

    def mutate(text, edits):
        for _ in range(edits):
            i = rng.randrange(len(text) + 1)
            text = (
                text[:i]
                + make_random_text(rng.randrange(2))
                + text[i + rng.randrange(2) :]
            )
        return text

    base_strings = [make_random_text(rng.randrange(8, 24)) for _ in range(30)]
    right = {("crowded", mutate(base, 2)) for base in base_strings * 2} | {
        ("quiet", "A"),
        ("quiet", "B"),
    }
    left = {
        ("crowded", mutate(base, edits))
        for base in base_strings
        for edits in (1, 5, 9, 14)
    }
    left |= {
        ("crowded", ""),
        ("crowded", make_random_text(90)),
        ("quiet", "C"),
        ("unlisted", "A"),
    }
    result_df = nearest_text_join(
        create_small_df(spark, sorted(left), "block string, a string"),
        create_small_df(spark, sorted(right), "block string, b string"),
        ["block"],
        ("a", "b"),
        direct_limit,
    )
    expected = [
        (
            block,
            a,
            *min(
                (levenshtein(a, b), b)
                for right_block, b in right
                if right_block == block
            ),
        )
        for block, a in left
        if block != "unlisted"
    ]
    assert {row[2] for row in expected} >= set(range(1, 10))
    assert rows(result_df) == Counter(expected)


def test_select_unique_best_match_drops_ties_between_different_candidates(spark):
    pairs = [
        ("won", "x", 1),
        ("won", "y", 2),
        ("tie", "x", 1),
        ("tie", "y", 1),
        ("tie", "z", 2),
    ]
    pairs += [("twice", "x", 0), ("twice", "x", 0)]
    pairs_df = create_small_df(
        spark, pairs, "key string, candidate string, distance int"
    )
    result_df = select_unique_best_match(pairs_df, ["key"], "candidate")
    assert set(rows(result_df)) == {("won", "x", 1), ("twice", "x", 0)}


@pytest.mark.parametrize("threshold", [0.5, 0.6, 0.8])
def test_find_similar_pairs_has_high_recall_at_threshold(spark, threshold):
    overlap_size = round(100 * threshold)
    sets = [
        (2 * pair + side, [1000 * pair + item for item in items])
        for pair in range(200)
        for side, items in enumerate([range(overlap_size + 10), range(10, 100)])
    ]
    actual = find_similar_pairs(
        create_small_df(spark, sets, "id int, items array<int>"), threshold
    ).collect()
    assert set(actual) <= {(2 * pair, 2 * pair + 1, threshold) for pair in range(200)}
    assert len(actual) >= 0.95 * 200


@pytest.mark.parametrize("direct_limit", [1000, 1])
def test_find_similar_pairs_has_high_recall_and_no_false_positives(spark, direct_limit):
    rng = random.Random(4)
    common_items = set(range(22))
    base_sets = [common_items | set(rng.sample(range(100, 900), 14)) for _ in range(50)]
    sets = [
        set(rng.sample(sorted(base), 36 - rng.randrange(7))) for base in base_sets * 5
    ]
    sets += [{5000}, {5000}, set()]
    sets_df = create_small_df(
        spark, enumerate(map(sorted, sets)), "id int, items array<int>"
    )
    expected = {
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) / len(a | b) >= 0.8
    }
    actual = rows(find_similar_pairs(sets_df, 0.8, direct_limit=direct_limit))
    assert len(expected) > 200
    assert set(actual) <= expected and max(actual.values()) == 1
    assert len(actual) >= 0.98 * len(expected)


def test_pagerank_with_dangling_nodes_and_partitioned_hub(spark):
    rng = random.Random(5)
    weights = np.zeros((30, 30), dtype=int)
    weights[0, 1:] = 1
    for _ in range(60):
        weights[rng.randrange(20), rng.randrange(30)] += rng.randrange(1, 5)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 30
    )
    expected_scores = np.ones(30)
    for _ in range(4):
        expected_scores = 0.15 + 0.85 * expected_scores @ transition_matrix

    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    edges_df = create_small_df(spark, edges, "src int, dst int, weight int")
    actual = (
        pagerank(edges_df, iterations=4, edges_per_piece=4).orderBy("node").collect()
    )
    assert [row.score for row in actual] == pytest.approx(expected_scores)
    assert [row.weight_in for row in actual] == weights.sum(axis=0).tolist()


def test_planted_communities_are_found_despite_a_hub_and_noise(spark):
    rng = random.Random(6)
    groups = [range(start, start + 25) for start in range(0, 150, 25)]
    edges = [
        (a, b, 2)
        for group in groups
        for a, b in combinations(group, 2)
        if rng.random() < 0.4
    ]
    edges += [(rng.randrange(150), rng.randrange(150), 1) for _ in range(100)]
    edges += [(999, node, 3) for node in range(150)]
    labels = dict(
        find_communities(
            create_small_df(spark, edges, "a int, b int, weight int")
        ).collect()
    )
    labels_per_group = [{labels[node] for node in group} for group in groups]
    assert all(len(group_labels) == 1 for group_labels in labels_per_group)
    assert len(set.union(*labels_per_group)) == len(groups)


def test_community_detection_iterates_until_convergence(spark, caplog):
    caplog.set_level("INFO", "medroster.operators.communities")
    rng = random.Random(18)
    groups = [range(start, start + 60) for start in range(0, 180, 60)]
    edges = [
        (a, b, 1)
        for group in groups
        for a, b in combinations(group, 2)
        if rng.random() < 0.2
    ]
    edges += [(rng.randrange(180), rng.randrange(180), 1) for _ in range(120)]
    labels = dict(
        find_communities(
            create_small_df(spark, edges, "a int, b int, weight int")
        ).collect()
    )
    assert (
        max(record.args[0] for record in caplog.records if "settled" in record.msg) > 6
    )
    assert [len({labels[node] for node in group}) for group in groups] == [1, 1, 1]
    assert len(set(labels.values())) == 3


@pytest.mark.parametrize("task_bytes", ["1m", "1k", "1"], ids=["none", "one", "two"])
def test_previous_row_is_found_across_periods_regardless_of_hot_keys(
    cluster, task_bytes
):
    cluster.conf.set(TASK_BYTES_SETTING, task_bytes)
    rng = random.Random(7)
    times_by_key = {
        "busy": sorted(rng.sample(range(500), 200)),
        "sparse": [3, 250, 499],
        "once": [7],
    }
    events = [(k, t) for k, times in times_by_key.items() for t in times]
    events_df = create_small_df(cluster, events, "key string, t int")
    result_df = with_previous(events_df, "key", ["t"], floor(col("t") / 10))
    expected = [
        (k, t, prev_t)
        for k, times in times_by_key.items()
        for prev_t, t in pairwise([None, *times])
    ]
    assert rows(result_df.select("key", "t", "previous.t")) == Counter(expected)


def test_ids_are_stable_across_merges_and_splits(spark):
    previous_ids = {"a1": "A", "a2": "A", "b": "B", "c1": "C", "c2": "C", "d": "D"}
    members = [
        ("a1", "ab", 3),
        ("a2", "ab", 3),
        ("b", "ab", 5),
        ("c1", "c", 9),
        ("c2", "off", 1),
    ]
    members += [("d", "d", 1), ("e", "d", 50), ("f", "f", 1)]
    result_df = carry_over_ids(
        create_small_df(
            spark, members, "record_key string, cluster string, record_count int"
        ),
        create_small_df(
            spark, previous_ids.items(), "record_key string, entity_id string"
        ),
        concat(lit("new "), "cluster"),
    )
    assert {
        row.record_key: (row.entity_id, row.change) for row in result_df.collect()
    } == {
        "a1": ("A", "kept"),
        "a2": ("A", "kept"),
        "b": ("A", "merged"),
        "c1": ("C", "kept"),
        "c2": ("new off", "split"),
        "d": ("D", "kept"),
        "e": ("D", "new"),
        "f": ("new f", "new"),
    }
