"""Connected components by iterative graph contraction."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from medroster.functions.aggregates import first_by
from medroster.operators.joins import skew_join
from medroster.sources.storage import materialize, materialize_with_metrics, release


def build_star_edges(
    memberships: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Build edges `a`, `b` from each member to its group's minimum, avoiding all-pairs edges."""
    anchors = memberships.groupBy(*group_cols).agg(F.min(member_col).alias("b"))
    return skew_join(memberships, anchors, group_cols).select(
        col(member_col).alias("a"), "b"
    )


def connected_components(
    edges: DataFrame,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    finish_edges: int = 0,
) -> DataFrame:
    """Label each `node` in the undirected edges `a`, `b` with the minimum ID in its `component`.

    Nodes with no edge to another node are omitted. Each iteration merges every node into a nearby
    representative, chosen by a reseeded hash order, and relabels the edges. The graph shrinks by a
    constant factor regardless of topology, so a chain of n nodes takes about log n iterations and
    the total cost is a small multiple of the first. No task has to hold an entire component.

    If provided, `finish` is called on the remaining edges once at most `finish_edges` are left. It
    must map each of their nodes to the minimum node of its component, in the `into` column.
    """
    edges, edge_count = _materialize_edges(edges)
    mappings = []
    while edge_count > (finish_edges if finish else 0):
        mappings.append(_choose_representatives(edges, seed=len(mappings)))
        contracted, edge_count = _materialize_edges(
            _relabel_endpoints(edges, mappings[-1])
        )
        release(edges)
        edges = contracted
    final_mapping = materialize(finish(edges)) if edge_count else edges
    if not mappings:
        return final_mapping.toDF("node", "component")
    if edge_count:
        mappings.append(final_mapping)

    roots = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        root_lookup = roots.select(col("node").alias("into"), col("into").alias("root"))
        roots = skew_join(mapping, root_lookup, "into", "left").select(
            "node", coalesce("root", "into").alias("into")
        )
    if len(mappings) > 1:
        roots = materialize(roots)
        release(*mappings)
    release(edges)
    component_ids = roots.groupBy("into").agg(F.min("node").alias("component"))
    return skew_join(roots, component_ids, "into").drop("into")


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the minimum ID in each node's component (its own ID if isolated)."""
    components = connected_components(edges).select(
        col("node").alias(node_col), "component"
    )
    labeled = skew_join(df, components, node_col, "left")
    return labeled.select(
        *df.columns, coalesce("component", node_col).alias(output_col)
    )


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical = edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    materialized, metrics = materialize_with_metrics(
        canonical.distinct(), edges=count("*")
    )
    return materialized, metrics["edges"]


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node `into` its parent or grandparent, whichever has the lower hash rank.

    A node's parent is its lowest-ranked neighbor. The second hop resolves pairs that chose each
    other and collapses a star of any size in one iteration.
    """

    def hash_rank(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    directed = edges.unionByName(edges.select(col("b").alias("a"), col("a").alias("b")))
    parents = materialize(
        directed.groupBy(col("a").alias("node")).agg(
            first_by(hash_rank("b"), "b")["b"].alias("near")
        )
    )
    grandparents = parents.select(col("node").alias("near"), col("near").alias("far"))
    parent, grandparent = [
        struct(hash_rank(c).alias("rank"), col(c).alias("id")) for c in ("near", "far")
    ]
    mapping = materialize(
        skew_join(parents, grandparents, "near").select(
            "node", least(parent, grandparent)["id"].alias("into")
        )
    )
    release(parents)
    return mapping


def _relabel_endpoints(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabeled = edges
    for endpoint in ("a", "b"):
        lookup = mapping.select(
            col("node").alias(endpoint), col("into").alias(f"new_{endpoint}")
        )
        relabeled = skew_join(relabeled, lookup, endpoint, keys_like=edges)
    return relabeled.select(col("new_a").alias("a"), col("new_b").alias("b"))
