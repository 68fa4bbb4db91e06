"""Helpers for controlling expression evaluation and partitioning."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct

from medroster.sources.storage import estimated_bytes

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but avoid re-evaluating expensive expressions.

    Predicate pushdown inlines a derived column's expression into the filter and moves it to the
    scan, even past an aggregate meant to reduce the data first. A single-row generator acts as a
    pushdown barrier for the new columns. It must be an outer generator, or Spark would infer and
    push down a filter of its own.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    row = struct(*[column.alias(name) for name, column in columns.items()])
    computed = df.select(*passthrough_cols, array(row).alias("_computed"))
    return computed.select("*", inline_outer("_computed")).drop("_computed")


def repartition_across_cores(df: DataFrame, *keys: str, tasks: int = 1) -> DataFrame:
    """Hash-partition rows across all cores before a compute-intensive step.

    Spark sizes tasks by input bytes, so expensive work on a small input gets little parallelism.
    `tasks` sets a minimum partition count for workloads too large for one task per core.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(tasks, shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def repartition_if_small(table: DataFrame, *keys: str) -> DataFrame:
    """Repartition a stored table across all cores if it is too small for its scan to use them."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(table) < cores * MIN_SPLIT_BYTES
    return table.repartition(cores, *keys) if is_small else table


def rebalance_by(df: DataFrame, key: Column) -> DataFrame:
    """Co-locate rows with the same `key` before a write. Spark splits oversized partitions."""
    return (
        df.withColumn("_gathered", key).hint("rebalance", "_gathered").drop("_gathered")
    )
