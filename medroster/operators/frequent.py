"""Single-pass detection of frequent keys, without shuffling the keys."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
)

# Sketches are pre-aggregated into this many groups before the final single-task merge.
MERGE_GROUPS = 64


def find_frequent_keys(
    df: DataFrame, keys: Mapping[str, Column], one_in: int
) -> DataFrame:
    """Return non-null keys found in at least 1/`one_in` of the rows, up to `2 * one_in` per type.

    The result has `key_type`, `key_value`, `count_estimate` and that count's `share` of the rows.
    Only frequent-item sketches are shuffled. They never underestimate a count, and are sized to
    overestimate by at most a third of the threshold.
    """
    # The error of a sketch that tracks n items is at most 3.5 * 0.75 / n of the row count.
    max_items_tracked = lit(math.ceil(3.5 * 0.75 * 3 * one_in))
    sketches = [
        call_function(
            "approx_top_k_accumulate", col(key_type), max_items_tracked
        ).alias(key_type)
        for key_type in keys
    ]
    merged = (
        df.select(*[key.alias(key_type) for key_type, key in keys.items()])
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(count("*").alias("rows"), *sketches)
        .unpivot("rows", list(keys), "key_type", "sketch")
        .groupBy("key_type")
        .agg(
            F.sum("rows").alias("rows"),
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch"),
        )
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    return (
        merged.select("key_type", "rows", inline(top_k))
        .filter(isnotnull("item") & (col("count") * one_in >= col("rows")))
        .select(
            "key_type",
            col("item").alias("key_value"),
            col("count").alias("count_estimate"),
            (col("count") / col("rows")).alias("share"),
        )
    )
