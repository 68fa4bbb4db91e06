"""Mergeable quantile sketches with bounded relative error, based on DDSketch (Masson et al., 2019).

A sketch is a set of rows that count values in buckets of geometrically growing width. Merging sums
the counts, so it is exact, runs map-side, and does not depend on order or partitioning.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnotnull, log, when

RELATIVE_ERROR = 0.005

# Smaller values share the lowest bucket and are reported as zero.
SMALLEST_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(SMALLEST_VALUE, _BUCKET_GROWTH_FACTOR))


def sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the `count` per group and `bucket`. Expects non-negative values and ignores nulls."""
    bucket = when(col(value_col) < SMALLEST_VALUE, _ZERO_BUCKET).otherwise(
        ceil(log(_BUCKET_GROWTH_FACTOR, value_col))
    )
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple loads into one sketch per group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's value `count` and one column per named quantile in `probabilities`."""
    group_window = Window.partitionBy(*group_cols)
    cdf = merge(sketches, group_cols).withColumn(
        "share",
        F.sum("count").over(group_window.orderBy("bucket"))
        / F.sum("count").over(group_window),
    )
    bucket_estimate = when(col("bucket") == _ZERO_BUCKET, 0.0).otherwise(
        F.pow(_BUCKET_GROWTH_FACTOR, "bucket") * (1 - RELATIVE_ERROR)
    )
    return cdf.groupBy(*group_cols).agg(
        F.sum("count").alias("count"),
        *[
            F.min(when(col("share") >= q, bucket_estimate)).alias(name)
            for name, q in probabilities.items()
        ],
    )
