"""Find near-duplicate groups of embeddings by exact dual-tree search over cover trees.

Identical vectors are deduplicated into one weighted point. Each label's points are recursively
partitioned around pivots until every cell fits in a task. Candidate cell pairs are refined at each
level and pruned once their covering radii rule out a link. Each cell is then indexed as a cover
tree, and each remaining cell pair is traversed in one task. Tasks return link counts and a spanning
forest rather than the matching pairs.

Pruning relies on structure in the data. If vectors are spread uniformly over many dimensions, any
exact method must compare most pairs within a label; that work is split into tasks of bounded size.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    exists,
    expr,
    first,
    forall,
    greatest,
    hypot,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from medroster.functions.aggregates import first_by
from medroster.llm.cover_tree import (
    TOLERANCE,
    Ranges,
    Tree,
    compute_tree_order,
    find_similar_ranges,
    build_tree,
)
from medroster.llm.graph import link_components, union_find, with_component_id
from medroster.llm.rows import salted_lookup_join, store, store_with_metrics
from medroster.operators.joins import skew_join
from medroster.sources.storage import release

THRESHOLD = 0.98
MAX_CELL_POINTS = 2_048
FANOUT = 16

_POINT_COLUMNS = ("point", "weight", "unit")


def link_embeddings(
    vectors: DataFrame, threshold: float = THRESHOLD, cell_points: int = MAX_CELL_POINTS
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to rows with `vec_id`, `embedding` and `label`.

    Two rows are linked if their labels are equal and their double-precision cosine similarity is at
    least `threshold`. `n_links` counts the other directly linked rows, including duplicates.
    `component_id` is the smallest non-null ID in the connected component, and the row with that ID
    is marked `kept`. Vectors of different lengths are never linked. A row has no links if its label
    is null, or if its vector is null, empty, zero or has a null or non-finite component.
    """
    if not 0 < threshold < 1 - TOLERANCE**2 or cell_points < 2:
        raise ValueError(
            "It takes a threshold between 0 and 1, and cells of two points or more"
        )
    vector = col("embedding").cast("array<double>")
    dedup_key = when(
        isnotnull("label") & _is_finite_nonzero(vector),
        struct(col("label"), xxhash64(vector), xxhash64(lit(1), vector)),
    )
    points = store(
        vectors.select(dedup_key.alias("key"), "vec_id", vector.alias("vector"))
        .filter(isnotnull("key"))
        .groupBy("key")
        .agg(
            first("vector").alias("vector"),
            count("*").alias("weight"),
            F.min("vec_id").alias("own_id"),
        )
        .withColumns(
            {
                "point": monotonically_increasing_id(),
                "unit": _l2_normalize(col("vector")),
            }
        )
        .drop("vector")
    )
    root_cells = points.select(
        xxhash64("key.label", size("unit")).alias("cell"), *_POINT_COLUMNS
    )
    cells, pairs = _split_cells(root_cells, threshold, cell_points)
    edges, metrics = store_with_metrics(
        _link_cell_pairs(cells, pairs, threshold), edges=count("*")
    )

    components = link_components(
        edges.select("point", "root").toDF("a", "b"), metrics["edges"]
    )
    degrees = edges.groupBy(col("point").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes = points.select("key", col("point").alias("node"), "weight", "own_id")
    results = (
        with_component_id(nodes, components)
        .join(degrees, "node", "left")
        .select(
            "key",
            expr("coalesce(links, 0) + weight - 1").alias("n_links"),
            "component_id",
        )
    )
    component_id = coalesce("component_id", "vec_id")
    return salted_lookup_join(vectors, dedup_key, store(results)).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": component_id,
            "kept": equal_null("vec_id", component_id),
        }
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return is_finite & exists(vector, lambda x: x != 0)


def _l2_normalize(vector: Column) -> Column:
    """Normalize to unit length, applying max-abs scaling first to avoid overflow and underflow."""

    def divide_by_norm(
        values: Column, merge_fn: Callable[[Column, Column], Column]
    ) -> Column:
        return aggregate(
            values,
            lit(0.0),
            merge_fn,
            lambda norm: transform(values, lambda x: x / norm),
        )

    scaled = divide_by_norm(vector, lambda acc, x: greatest(acc, F.abs(x)))
    return divide_by_norm(scaled, lambda acc, x: hypot(acc, x))


def _distance(a: Column, b: Column) -> Column:
    cosine = aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
    return sqrt(greatest(2 - 2 * cosine, lit(0.0)))


def _split_cells(
    points: DataFrame, threshold: float, max_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points in cells of at most `max_points`, and the candidate cell pairs `a`, `b`."""
    size_metric = {"size": coalesce(F.max("size"), lit(0))}
    root_cells = points.groupBy("cell").agg(
        count("*").alias("size"), lit(False).alias("stalled")
    )
    cells, metrics = store_with_metrics(root_cells, **size_metric)
    pairs = cells.select(col("cell").alias("a"), col("cell").alias("b"))
    cells = cells.withColumns(
        {"centre": lit(None).cast("array<double>"), "radius": lit(2.0)}
    )
    to_release = []
    while metrics["size"] > max_points:
        oversized_cells = cells.filter(col("size") > max_points)
        pivots = store(_choose_pivots(points, oversized_cells, max_points))
        points = store(_assign_to_pivots(points, pivots))
        children = (
            points.filter(isnotnull("distance"))
            .groupBy("cell")
            .agg(count("*").alias("size"), F.max("distance").alias("radius"))
            .join(pivots.drop("stalled"), "cell")
            .withColumn("stalled", col("size") > 0.9 * col("parent_size"))
            .drop("parent_size")
        )
        unsplit = cells.filter(col("size") <= max_points).withColumn(
            "parent", col("cell")
        )
        cells, metrics = store_with_metrics(
            children.unionByName(unsplit), **size_metric
        )
        pairs = store(_refine_cell_pairs(pairs, cells, threshold))
        release(*to_release)
        to_release = [points]
    return points.select("cell", *_POINT_COLUMNS), pairs


def _choose_pivots(
    points: DataFrame, oversized_cells: DataFrame, max_points: int
) -> DataFrame:
    """Sample up to `FANOUT` points per oversized cell by hash, as the centres of its children."""
    point_hash = xxhash64("cell", "point")
    fanout = least(ceil(1.5 * col("size") / max_points), lit(FANOUT))
    return (
        skew_join(points, oversized_cells.select("cell", "size", "stalled"), "cell")
        .groupBy("cell", "size", "stalled", pmod(point_hash, fanout).alias("number"))
        .agg(first_by(point_hash, "unit").unit.alias("centre"))
        .withColumnsRenamed({"cell": "parent", "size": "parent_size"})
        .withColumn("cell", xxhash64("parent", "number"))
        .drop("number")
    )


def _assign_to_pivots(points: DataFrame, pivots: DataFrame) -> DataFrame:
    """Assign each point in an oversized cell to its nearest pivot's cell and add the `distance`.

    In a dense cluster, one pivot can be nearest to every point. Such `stalled` cells are hash
    partitioned instead. The result is still exact because radii are computed after assignment.
    """
    pivots_by_cell = pivots.groupBy(col("parent").alias("cell")).agg(
        collect_list(struct("cell", "centre", "stalled")).alias("pivots")
    )

    def score_pivot(pivot: Column) -> Column:
        point_hash = when(pivot.stalled, xxhash64(pivot.cell, "point"))
        distance = _distance(col("unit"), pivot.centre)
        return struct(point_hash, distance.alias("distance"), pivot.cell.alias("cell"))

    return (
        skew_join(points, pivots_by_cell, "cell", "left", spread_by=["point"])
        .withColumn("best", array_min(transform("pivots", score_pivot)))
        .select(
            coalesce("best.cell", "cell").alias("cell"),
            *_POINT_COLUMNS,
            "best.distance",
        )
    )


def _refine_cell_pairs(
    pairs: DataFrame, cells: DataFrame, threshold: float
) -> DataFrame:
    """Expand cell pairs into pairs of their children, pruning those too far apart to link."""
    for side in "ab":
        child = struct("cell", "centre", "radius").alias(f"child_{side}")
        pairs = pairs.join(cells.select(col("parent").alias(side), child), side)
    a, b = col("child_a"), col("child_b")
    min_distance = _distance(a.centre, b.centre) - a.radius - b.radius
    return (
        pairs.filter((col("a") != col("b")) | (a.cell <= b.cell))
        .filter(min_distance <= math.sqrt(2 - 2 * threshold) + TOLERANCE)
        .select(a.cell.alias("a"), b.cell.alias("b"))
    )


def _link_cell_pairs(
    points: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """For each cell pair, return every linked `point` with its `links` count and local `root`."""
    schema = points.withColumns({"position": lit(0), "first_level": lit(0)}).schema
    trees = store(points.groupBy("cell").applyInArrow(_build_cell_tree, schema))
    left, right = [
        pairs.join(trees.withColumnRenamed("cell", side), side) for side in "ab"
    ]
    # Both sides share the same lineage, so re-alias one to avoid ambiguous column references.
    cogrouped = left.groupBy("a", "b").cogroup(
        right.toDF(*right.columns).groupBy("a", "b")
    )

    def link_pair(key: tuple, left_cell: pa.Table, right_cell: pa.Table) -> pa.Table:
        return _link_cells(
            left_cell, None if key[0] == key[1] else right_cell, threshold
        )

    return cogrouped.applyInArrow(link_pair, "point bigint, links bigint, root bigint")


def _build_cell_tree(cell: pa.Table) -> pa.Table:
    order, first_level = compute_tree_order(_to_matrix(cell))
    ordered = cell.take(order).append_column(
        "position", pa.array(range(len(order)), pa.int32())
    )
    return ordered.append_column("first_level", pa.array(first_level, pa.int32()))


def _link_cells(
    left_cell: pa.Table, right_cell: pa.Table | None, threshold: float
) -> pa.Table:
    """Find links between two cells, or within `left_cell` if `right_cell` is None.

    The right cell's points are indexed after the left cell's.
    """
    cells = [
        cell.sort_by("position") for cell in (left_cell, right_cell) if cell is not None
    ]
    trees: list[Tree] = [
        build_tree(_to_matrix(cell), cell["first_level"].to_numpy()) for cell in cells
    ]
    ids, weights = [
        np.concatenate([c[name].to_numpy() for c in cells])
        for name in _POINT_COLUMNS[:2]
    ]
    cumulative_weights = np.append(0, np.cumsum(weights))
    offset = len(ids) - len(cells[-1])

    # Both are difference arrays, so a range update only touches two entries.
    links, chain_deltas = np.zeros((2, len(ids) + 1), np.int64)
    roots = np.arange(len(ids))
    for a, b in find_similar_ranges(trees[0], trees[-1], threshold):
        b = Ranges(b.starts + offset, b.ends + offset)
        for src, dst in [(a, b), (b, a)][: len(cells)]:
            dst_weights = cumulative_weights[dst.ends] - cumulative_weights[dst.starts]
            np.add.at(links, src.starts, dst_weights)
            np.add.at(links, src.ends, -dst_weights)
            np.add.at(chain_deltas, src.starts + 1, 1)
            np.add.at(chain_deltas, src.ends, -1)
        roots = union_find(roots, a.starts, b.starts)
    chained_idx = np.flatnonzero(np.cumsum(chain_deltas))
    roots = union_find(roots, chained_idx, chained_idx - 1)

    links = np.cumsum(links[:-1]) - (weights if right_cell is None else 0)
    return pa.table({"point": ids, "links": links, "root": ids[roots]}).filter(
        links > 0
    )


def _to_matrix(cell: pa.Table) -> np.ndarray:
    return cell["unit"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
