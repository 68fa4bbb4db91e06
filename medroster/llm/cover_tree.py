"""Task-local cover trees over unit vectors (Beygelzimer et al., 2006), with dual-tree traversal."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# At each level, centres are more than the radius apart and every point is within the radius of a
# centre. Below the last of these levels, every point is a leaf.
RADII = (2.0, 1.0, 0.5, 0.25, 0.125, 0.0625, 0.03125)
LEAF_LEVEL = len(RADII)

# Widen bounds well beyond their rounding error, so borderline pairs are decided only at the leaves.
TOLERANCE = 1e-5

# Maximum number of node pairs, or of their vector components, held in memory at once.
STEP_SIZE = 1 << 18


class Level(NamedTuple):
    """A node is a range of points that starts with its centre; `reach` is its covering radius."""

    starts: np.ndarray
    ends: np.ndarray
    reach: np.ndarray


class Tree(NamedTuple):
    """Vectors in depth-first order, with the nodes of each level."""

    vectors: np.ndarray
    levels: list[Level]


class Ranges(NamedTuple):
    """Half-open index ranges of a tree's points."""

    starts: np.ndarray
    ends: np.ndarray


def compute_tree_order(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth-first order and, in that order, each point's first level as a centre.

    Levels are nested: each adds centres by farthest-first traversal until all points are covered.
    """
    size = len(vectors)
    first_level = np.full(size, LEAF_LEVEL)
    parent = np.zeros(size, int)
    nearest = np.zeros(size, int)
    first_level[0], max_similarity = 0, vectors @ vectors[0]
    for level, radius in enumerate(RADII[1:], start=1):
        prev_nearest = nearest.copy()
        while max_similarity[centre := max_similarity.argmin()] < 1 - radius**2 / 2:
            first_level[centre], parent[centre] = level, prev_nearest[centre]
            cosines = vectors @ vectors[centre]
            nearest[cosines > max_similarity] = centre
            np.maximum(max_similarity, cosines, out=max_similarity)
    parent = np.where(first_level == LEAF_LEVEL, nearest, parent)

    ancestor, sort_keys = np.arange(size), []
    for level in range(LEAF_LEVEL, 0, -1):
        sort_keys.append(first_level[ancestor] * size + ancestor)
        ancestor = np.where(first_level[ancestor] == level, parent[ancestor], ancestor)
    order = np.lexsort(sort_keys)
    return order, first_level[order]


def build_tree(vectors: np.ndarray, first_level: np.ndarray) -> Tree:
    """Build a cover tree from vectors in the order returned by `compute_tree_order`."""
    levels = []
    for level in range(LEAF_LEVEL + 1):
        starts = np.flatnonzero(first_level <= level)
        ends = np.append(starts[1:], len(vectors))
        offsets = vectors - np.repeat(vectors[starts], ends - starts, axis=0)
        radii = np.maximum.reduceat(
            np.sqrt(np.einsum("ij,ij->i", offsets, offsets)), starts
        )
        levels.append(Level(starts, ends, radii))
    return Tree(vectors, levels)


def find_similar_ranges(
    left: Tree, right: Tree, threshold: float
) -> Iterator[tuple[Ranges, Ranges]]:
    """Yield range pairs covering each point pair with cosine similarity >= `threshold` exactly once.

    A node pair is pruned if its centres are further apart than the distance threshold plus both
    covering radii, and accepted in full if they are closer than that threshold minus both radii.
    """
    max_distance = np.sqrt(2 - 2 * threshold)
    frontier = [(0, np.zeros(1, int), np.zeros(1, int))]
    while frontier:
        level, parents_a, parents_b = frontier.pop()
        level_a = left.levels[level + 1]
        level_b = right.levels[level + 1]
        (first_a, count_a), (first_b, count_b) = (
            _child_ranges(left, level, parents_a),
            _child_ranges(right, level, parents_b),
        )
        for pair_idx, children_a in _expand_ranges(first_a, count_a):
            for child_idx, nodes_b in _expand_ranges(
                first_b[pair_idx], count_b[pair_idx]
            ):
                nodes_a = children_a[child_idx]
                cosines = _cosines(
                    left.vectors,
                    level_a.starts[nodes_a],
                    right.vectors,
                    level_b.starts[nodes_b],
                )
                if level + 1 == LEAF_LEVEL:
                    accepted = cosines >= threshold
                else:
                    excess = np.sqrt(np.maximum(2 - 2 * cosines, 0)) - max_distance
                    margin = level_a.reach[nodes_a] + level_b.reach[nodes_b] + TOLERANCE
                    accepted = excess < -margin
                    undecided = np.abs(excess) <= margin
                    frontier.append((level + 1, nodes_a[undecided], nodes_b[undecided]))
                yield (
                    Ranges(
                        level_a.starts[nodes_a[accepted]],
                        level_a.ends[nodes_a[accepted]],
                    ),
                    Ranges(
                        level_b.starts[nodes_b[accepted]],
                        level_b.ends[nodes_b[accepted]],
                    ),
                )


def _child_ranges(
    tree: Tree, level: int, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's first child index and child count."""
    parents = tree.levels[level]
    children = tree.levels[level + 1]
    first = np.searchsorted(children.starts, parents.starts)
    end = np.searchsorted(children.starts, parents.ends)
    return first[nodes], (end - first)[nodes]


def _expand_ranges(
    first: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into (range index, value) arrays, in batches of at most `STEP_SIZE`."""
    ends = np.cumsum(counts)
    for start in range(0, int(counts.sum()), STEP_SIZE):
        positions = np.arange(start, min(start + STEP_SIZE, ends[-1]))
        range_idx = np.searchsorted(ends, positions, side="right")
        yield range_idx, positions + (first + counts - ends)[range_idx]


def _cosines(
    left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute row-wise `left[a] . right[b]`, using one matrix product if it adds few extra pairs."""
    row_mask = np.bincount(a) > 0
    column_mask = np.bincount(b) > 0
    if row_mask.sum() * column_mask.sum() <= 16 * len(a):
        products = left[np.flatnonzero(row_mask)] @ right[np.flatnonzero(column_mask)].T
        return products[np.cumsum(row_mask)[a] - 1, np.cumsum(column_mask)[b] - 1]
    batches = np.array_split(np.arange(len(a)), 1 + len(a) * left.shape[1] // STEP_SIZE)
    return np.concatenate(
        [np.einsum("ij,ij->i", left[a[idx]], right[b[idx]]) for idx in batches]
    )
