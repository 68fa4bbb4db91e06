"""Test link counts and connected components against a brute-force cosine similarity matrix."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from medroster.llm import cover_tree, embedding_dedup
from medroster.llm.embedding_dedup import link_embeddings
from medroster.llm.queries import embedding_groups
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force(rows, threshold=0.98):
    ids, vectors, labels = zip(*rows)
    unit_vectors = units(np.array(vectors, float))
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & np.equal.outer(
        labels, labels
    )
    component_ids = corpus.compute_component_ids(
        list(ids), np.argwhere(adjacency).tolist()
    )
    is_representative = np.equal(ids, component_ids)
    return Counter(
        zip(
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            component_ids,
            is_representative.tolist(),
        )
    )


def build_cover_tree(vectors):
    order, first_level = cover_tree.compute_tree_order(vectors)
    return cover_tree.build_tree(vectors[order], first_level)


def test_handles_edge_case_rows(cluster):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors, 100)]
    rows += [(120, [1.0, 0.0], None), (121, [1.0, 0.0], None), (122, [1.0, 0.0], 2)]
    rows += [(123, [1.0, 0.0, 0.0], 1), (124, [-1.0, 0.0], 1), (125, [1.0] * 5_000, 1)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (None, [1e-320, 0.0], 1),
        (7, [1e300, 1.0], 1),
    ]
    rows += [(8, [1.7e308, 1.7e308], 3), (9, [1.0, 1.0], 3)]
    expected_linked = [
        (5, 3, 5, True),
        (5, 3, 5, True),
        (None, 3, 5, False),
        (7, 3, 5, False),
    ]
    expected_linked += [(8, 1, 8, True), (9, 1, 8, False)]
    vectors = corpus.with_colliding_columns(
        corpus.documents(cluster, rows, VECTOR_SCHEMA)
    )
    actual = link_embeddings(vectors.withColumn("n_links", lit("old"))).collect()
    assert corpus.to_multiset(actual, *RESULT_COLUMNS) == Counter(
        expected_singletons + expected_linked
    )
    assert corpus.preserves_colliding_columns(actual)


@pytest.mark.parametrize(("dimensions", "threshold"), [(3, 0.995), (24, 0.98)])
def test_links_across_cells_with_dense_cluster_and_scaled_duplicates(
    spark, dimensions, threshold
):
    rng = np.random.default_rng(dimensions)
    base_vectors = units(rng.normal(size=(500, dimensions)))
    noise = units(rng.normal(size=(400, dimensions))) * rng.uniform(0, 0.25, (400, 1))
    scaled = base_vectors[1] * 2.0 ** np.arange(-70, 70)[:, None]
    vectors = np.concatenate(
        [base_vectors, base_vectors[0] + noise, scaled, base_vectors[:40]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(i, vector, int(i % 7 == 0)) for i, vector in zip(ids, vectors.tolist())]
    result = link_embeddings(
        corpus.documents(spark, rows, VECTOR_SCHEMA), threshold, cell_points=100
    )
    assert corpus.to_multiset(result.collect(), *RESULT_COLUMNS) == brute_force(
        rows, threshold
    )


def test_distant_cells_are_not_paired(spark):
    angles = np.linspace(0, 6, 1_000)
    rows = [
        (0, i, 1, [math.cos(a), math.sin(a)]) for i, a in enumerate(angles.tolist())
    ]
    schema = "cell bigint, point bigint, weight bigint, unit array<double>"
    points, pairs = embedding_dedup._split_cells(
        corpus.documents(spark, rows, schema), 0.999, 100
    )
    sizes = [row["count"] for row in points.groupBy("cell").count().collect()]
    assert max(sizes) <= 100 and sum(sizes) == 1_000 and pairs.count() < 4 * len(sizes)


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    tree = build_cover_tree(units(np.random.default_rng(12).normal(size=(600, 3))))
    for radius, level, child_level in zip(
        cover_tree.RADII, tree.levels, tree.levels[1:]
    ):
        centres = tree.vectors[level.starts]
        distances = np.linalg.norm(tree.vectors[:, None] - centres, axis=2)
        assert set(level.starts) <= set(child_level.starts)
        assert distances.min(axis=1).max() <= radius and level.reach.max() <= 2 * radius
        assert (distances[level.starts] <= radius).sum() == len(centres)


def test_traversal_yields_each_similar_pair_once_and_prunes_comparisons(monkeypatch):
    rng = np.random.default_rng(13)
    comparison_counts = []
    original_cosines = cover_tree._cosines
    monkeypatch.setattr(cover_tree, "STEP_SIZE", 1_000)
    monkeypatch.setattr(
        cover_tree,
        "_cosines",
        lambda *args: comparison_counts.append(len(args[1])) or original_cosines(*args),
    )
    left, right = [
        build_cover_tree(units(rng.normal(size=(size, 3)))) for size in (700, 900)
    ]
    match_counts = np.zeros((700, 900), int)
    for left_ranges, right_ranges in cover_tree.find_similar_ranges(left, right, 0.995):
        for left_start, left_end, right_start, right_end in zip(
            *left_ranges, *right_ranges
        ):
            match_counts[left_start:left_end, right_start:right_end] += 1
    assert (
        match_counts == (left.vectors @ right.vectors.T >= 0.995)
    ).all() and match_counts.any()
    assert sum(comparison_counts) < match_counts.size / 5


def test_matches_brute_force_on_generated_data(spark, generated_dir):
    rows = corpus.read_table(
        generated_dir, "embeddings", "vec_id", "embedding", "label"
    )
    actual = embedding_groups(spark, generated_dir).collect()
    assert corpus.to_multiset(actual, *RESULT_COLUMNS) == brute_force(rows)


def test_empty_table(spark):
    assert (
        link_embeddings(corpus.documents(spark, [], VECTOR_SCHEMA))
        .select(*RESULT_COLUMNS)
        .collect()
        == []
    )
