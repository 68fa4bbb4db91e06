"""Ordered window operations for keys with too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from medroster.operators.hot_keys import estimate_salt_buckets


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    period: Column,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add `previous`: the `order_by` columns of the key's preceding row, or null for its first row.

    `order_by` must be unique within a key. `period`, such as the hour, must be non-null and
    non-decreasing in that order. Hot keys are sub-partitioned by period and sorted in parallel. The
    first row of each period then gets its predecessor from a second window over boundary rows,
    which holds at most two rows per period. Hot keys are detected as in `skew_join`.
    """
    order_struct = struct(*order_by)
    key_window = Window.partitionBy(key).orderBy(*order_by)
    num_buckets = estimate_salt_buckets(df if keys_like is None else keys_like, [key])
    if num_buckets is None:
        return df.withColumn("previous", lag(order_struct).over(key_window))

    period_window = Window.partitionBy(key, "_period").orderBy(*order_by)
    is_hot_key = isnotnull("_period")
    lagged = df.withColumn("_period", when(num_buckets > 1, period)).select(
        *df.columns,
        lag(order_struct).over(period_window).alias("previous"),
        (is_hot_key & lag("_period").over(period_window).isNull()).alias("_first"),
        (is_hot_key & lead("_period").over(period_window).isNull()).alias("_last"),
    )
    period_starts = (
        lagged.filter(col("_first") | col("_last"))
        .withColumn(
            "previous", coalesce("previous", lag(order_struct).over(key_window))
        )
        .filter("_first")
    )
    return (
        lagged.filter(~col("_first")).unionByName(period_starts).drop("_first", "_last")
    )


def with_row_index(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    bucket_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, a zero-based row index within each key, ordered by `order_by`.

    `bucket_col` must be non-decreasing in that order, and neither it nor the key may be null. Each
    bucket is numbered independently, then offset by the total row count of the preceding buckets.
    `df` is read twice.
    """
    offset_col = f"{bucket_col}_start"
    preceding_count = F.sum("count").over(
        Window.partitionBy(key).orderBy(bucket_col)
    ) - col("count")
    offsets = (
        df.groupBy(key, bucket_col)
        .count()
        .select(key, bucket_col, preceding_count.alias(offset_col))
    )
    local_index = (
        row_number().over(Window.partitionBy(key, bucket_col).orderBy(*order_by)) - 1
    )
    return (
        df.join(offsets, [key, bucket_col])
        .withColumn(output_col, col(offset_col) + local_index)
        .drop(offset_col)
    )
