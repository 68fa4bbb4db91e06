"""Modularity-based community detection following the Louvain method (Blondel et al., 2008)."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from medroster.operators.joins import skew_join
from medroster.sources.storage import (
    materialize,
    materialize_all,
    materialize_with_metrics,
    release,
)

logger = logging.getLogger(__name__)

# Convergence threshold on the total gain of all candidate moves. Modularity is at most 1.
MIN_GAIN = 0.002
ROUNDING_ERROR = 1e-9

# Percentage of nodes eligible to move, resampled on each sweep.
MOVING_PERCENT = 70


def find_communities(edges: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Assign a `community` label to each `node` in the undirected edge list `a`, `b`, `weight`.

    Nodes move to the neighboring community with the highest modularity gain. Each community is then
    contracted to a single node, and the process repeats on the smaller graph. Modularity corrects
    for node degree, so hubs do not absorb their neighbors as they would in label propagation.
    Sweeps and levels continue until the available gain falls below `min_gain`.
    """
    forward = edges.select(col("a").alias("node"), col("b").alias("other"), "weight")
    backward = edges.select(col("b").alias("node"), col("a").alias("other"), "weight")
    graph = materialize(_sum_parallel_edges(forward.unionByName(backward)))
    members = materialize(
        graph.select("node", col("node").alias("community")).distinct()
    )
    while (labels := _move_nodes(graph, min_gain)) is not None:
        mapping = labels.select(
            col("node").alias("community"), col("community").alias("to")
        )
        superseded = members, graph, labels
        members, graph = materialize_all(
            skew_join(members, mapping, "community").selectExpr(
                "node", "to AS community"
            ),
            _contract(graph, labels.select("node", "community")),
        )
        release(*superseded)
    release(graph)
    return members


def _move_nodes(graph: DataFrame, min_gain: float) -> DataFrame | None:
    """Run the local moving phase and return materialized labels, or None if no node moved.

    Simultaneous moves by neighbors can cancel each other's gain. A sweep that does not improve
    modularity is rolled back and retried at half the sampling rate, down to the single highest-gain
    node, whose move always improves it. Every accepted sweep therefore increases modularity, which
    guarantees termination.
    """
    nodes, totals = materialize_with_metrics(
        graph.groupBy("node").agg(F.sum("weight").alias("strength")),
        weight=F.sum("strength"),
    )
    if not totals["weight"]:
        return None
    neighbors = materialize(
        skew_join(graph.filter(col("node") != col("other")), nodes, "node")
    )

    def evaluate_state(state: DataFrame) -> tuple[DataFrame, dict]:
        """Return the best moves and metrics, omitting the constant self-loop term of modularity."""
        return materialize_with_metrics(
            _best_communities(neighbors, state, totals["weight"]),
            modularity=F.sum("score") / totals["weight"],
            gain=2 * F.sum("gain") / totals["weight"],
            keenest=F.max(struct("gain", "node"))["node"],
        )

    current, metrics = evaluate_state(nodes.withColumn("community", col("node")))
    sweep = 0
    sample_pct = MOVING_PERCENT
    moved = False
    while metrics["gain"] > max(min_gain, ROUNDING_ERROR):
        sweep += 1
        is_sampled = pmod(xxhash64("node", lit(sweep)), lit(100)) < sample_pct
        should_move = is_sampled | (col("node") == metrics["keenest"])
        community = when(should_move, col("best")).otherwise(col("community"))
        trial, trial_metrics = evaluate_state(
            current.select("node", "strength", community.alias("community"))
        )
        if (
            trial_metrics["modularity"] > metrics["modularity"] + ROUNDING_ERROR
            or not sample_pct
        ):
            release(current)
            current = trial
            metrics = trial_metrics
            moved = True
            sample_pct = min(2 * sample_pct + 1, MOVING_PERCENT)
        else:
            release(trial)
            sample_pct //= 2
    logger.info("A level of the community search settled after %d sweeps", sweep)
    release(nodes, neighbors, *([] if moved else [current]))
    return current if moved else None


def _best_communities(
    neighbors: DataFrame, state: DataFrame, total_weight: float
) -> DataFrame:
    """Return each node's `community` and `score`, its `best` community and the `gain` of moving."""
    sizes = state.groupBy("community").agg(F.sum("strength").alias("size"))
    # Join community sizes to the nodes first, since there are far fewer nodes than edges.
    with_sizes = skew_join(state, sizes, "community")
    neighbor_labels = with_sizes.select(col("node").alias("other"), "community", "size")
    neighbor_edges = (
        skew_join(neighbors, neighbor_labels, "other")
        .drop("other")
        .withColumn("is_own", lit(False))
    )
    current_labels = with_sizes.withColumns({"weight": lit(0), "is_own": lit(True)})
    candidates = (
        neighbor_edges.unionByName(current_labels)
        .groupBy("node", "strength", "community")
        .agg(
            F.sum("weight").alias("weight"),
            F.max("size").cast("double").alias("size"),
            F.max("is_own").alias("is_own"),
        )
    )
    size_without_node = col("size") - when(col("is_own"), col("strength")).otherwise(0)
    score = col("weight") - col("strength") * size_without_node / total_weight
    current_score = F.max(when(col("is_own"), score))
    return candidates.groupBy("node", "strength").agg(
        F.max(when(col("is_own"), col("community"))).alias("community"),
        F.min(struct(-score, ~col("is_own"), "community"))["community"].alias("best"),
        current_score.alias("score"),
        (F.max(score) - current_score).alias("gain"),
    )


def _contract(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract each community to a single node, turning its internal edges into a self-loop."""
    relabeled = graph
    for endpoint in ("node", "other"):
        lookup = labels.withColumnsRenamed(
            {"node": endpoint, "community": f"{endpoint}_community"}
        )
        relabeled = skew_join(relabeled, lookup, endpoint, keys_like=graph)
    return _sum_parallel_edges(
        relabeled.select(
            col("node_community").alias("node"),
            col("other_community").alias("other"),
            "weight",
        )
    )


def _sum_parallel_edges(graph: DataFrame) -> DataFrame:
    return graph.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
