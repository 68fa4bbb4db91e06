"""Group linked near duplicates into connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from medroster.llm.rows import store
from medroster.operators.components import connected_components
from medroster.operators.joins import skew_join

# Distributed contraction stops once the graph is down to this many edges (a few megabytes).
LAST_STEP_EDGES = 200_000


def link_components(edges: DataFrame, num_edges: int) -> DataFrame:
    """Compute connected components of materialized edges, with the final iterations in one task."""

    def finish_in_one_task(remaining_edges: DataFrame) -> DataFrame:
        return (
            remaining_edges.select("a", "b")
            .coalesce(1)
            .mapInArrow(_find_roots, "node bigint, into bigint")
        )

    if num_edges <= LAST_STEP_EDGES:
        return store(finish_in_one_task(edges).toDF("node", "component"))
    return store(connected_components(edges, finish_in_one_task, LAST_STEP_EDGES))


def with_component_id(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `own_id` in each component, to materialized `node` rows."""
    members = components.join(nodes.select("node", "own_id"), "node")
    min_ids = members.groupBy("component").agg(F.min("own_id").alias("component_id"))
    labels = skew_join(components, min_ids, "component").drop("component")
    return nodes.join(labels, "node", "left").withColumn(
        "component_id", coalesce("component_id", "own_id")
    )


def union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union nodes `a` and `b` pairwise and return the smallest member of each node's component."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (edge_batches := list(batches)):
        return
    edges = pa.Table.from_batches(edge_batches)
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = union_find(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "into": nodes[roots]})
