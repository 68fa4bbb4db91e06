"""Weighted PageRank."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from medroster.functions.aggregates import total
from medroster.operators.joins import skew_join
from medroster.sources.storage import materialize_with_metrics, release

EDGES_PER_SALT_BUCKET = 100_000


def pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_piece: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute the PageRank `score`, `weight_in` and `weight_out` of each `node`.

    `edges` must be materialized and have the columns `src`, `dst` and `weight`. Scores start at 1
    and always sum to the node count, because the score of a sink (a node with no outgoing edges) is
    redistributed to all nodes. Edges are partitioned once, with high-degree sources salted, and
    only scores are shuffled afterwards. Each iteration is materialized, so losing an executor
    costs at most one iteration.
    """
    endpoints = edges.select(
        col("src").alias("node"), "weight", lit(True).alias("out")
    ).unionByName(
        edges.select(col("dst").alias("node"), "weight", lit(False).alias("out"))
    )
    nodes = endpoints.groupBy("node").agg(
        total("weight", ~col("out")).alias("weight_in"),
        total("weight", col("out")).alias("weight_out"),
        ceil(count_if("out") / edges_per_piece).cast("int").alias("pieces"),
    )
    is_sink = col("pieces") == 0
    scores, metrics = materialize_with_metrics(
        nodes.withColumn("score", lit(1.0)),
        nodes=count("*"),
        in_sinks=total(lit(1), is_sink),
    )
    node_count = metrics["nodes"]
    if not node_count:
        return scores.drop("pieces")

    source_nodes = scores.select(col("node").alias("src"), "weight_out", "pieces")
    transitions = (
        skew_join(edges, source_nodes, "src")
        .select(
            col("src").alias("node"),
            pmod(F.hash("dst"), "pieces").alias("piece"),
            "dst",
            (col("weight") / col("weight_out")).alias("share"),
        )
        .repartition("node", "piece")
        .sortWithinPartitions("node", "piece")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    static_cols = ("weight_in", "weight_out", "pieces")
    try:
        for iteration in range(iterations):
            base_score = 1 - damping + damping * (metrics["in_sinks"] or 0) / node_count
            replicated_scores = scores.filter(~is_sink).select(
                "node",
                "score",
                explode(sequence(lit(0), col("pieces") - 1)).alias("piece"),
            )
            contributions = transitions.join(
                replicated_scores, ["node", "piece"]
            ).select(
                col("dst").alias("node"),
                (col("score") * col("share")).alias("received"),
            )
            updated_scores = (
                scores.select("node", *static_cols, lit(0.0).alias("received"))
                .unionByName(contributions, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    *[F.max(name).alias(name) for name in static_cols],
                    (base_score + damping * F.sum("received")).alias("score"),
                )
            )
            previous_scores = scores
            scores, metrics = materialize_with_metrics(
                updated_scores, in_sinks=F.sum(when(is_sink, col("score")))
            )
            # Keep the initial scores: lost partitions of `transitions` are recomputed from them.
            if iteration:
                release(previous_scores)
    finally:
        transitions.unpersist()
    return scores.drop("pieces")
