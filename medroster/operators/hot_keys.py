"""Detection of hot keys, which have too many rows for a single task."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr

from medroster.sources.storage import estimated_bytes

TASK_BYTES_SETTING = "spark.medroster.hotKey.taskBytes"
ADVISORY_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Approximate ratio of in-memory size to on-disk size.
FILE_COMPRESSION_RATIO = 4

# Expected number of sampled rows for a key that exactly fills one task.
SAMPLES_PER_TASK = 64

# Up to this many of the largest keys are inlined as plan literals; the rest are joined unsalted.
MAX_HOT_KEYS = 100_000


def task_bytes(spark: SparkSession) -> int:
    """Return the target bytes per task, defaulting to the AQE advisory partition size."""
    size = spark.conf.get(TASK_BYTES_SETTING, None) or spark.conf.get(
        ADVISORY_BYTES_SETTING
    )
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)


def estimate_salt_buckets(
    rows: DataFrame, keys: Sequence[str], paired: bool = False
) -> Column | None:
    """Return an expression for the number of salt buckets per key, or None if no key is hot.

    A key is hot if its rows exceed `task_bytes`, regardless of its share of the table, and it gets
    enough buckets to keep each below that size. With `paired`, the other join side is assumed to
    have about as many rows per key, and pairs are counted instead of rows. Null is treated as a
    regular key. Sizes are estimated from a small sample of the `keys` columns, so sampling error
    affects only load balancing, never results.
    """
    target_bytes = task_bytes(rows.sparkSession)
    row_bytes = rows._jdf.schema().defaultSize()
    limit = max(
        1,
        math.isqrt(target_bytes // row_bytes) if paired else target_bytes // row_bytes,
    )
    if estimated_bytes(rows) * FILE_COMPRESSION_RATIO <= limit * row_bytes:
        return None
    return _compute_salt_buckets(rows, tuple(keys), limit, 2 if paired else 1)


def repartition_unless_skewed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition `rows` by `key` before a finer-grained aggregation, unless `key` is skewed.

    Co-located rows compress much better, both in the shuffle and in the output files.
    Skew detection rereads `rows`, so pass a scan or a materialized table.
    """
    return rows.repartition(key) if estimate_salt_buckets(rows, [key]) is None else rows


@lru_cache(maxsize=16)
def _compute_salt_buckets(
    rows: DataFrame, keys: tuple[str, ...], limit: int, power: int
) -> Column | None:
    """Compute bucket counts, cached per DataFrame as iterative jobs rejoin a materialized table."""
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    fraction = min(1.0, SAMPLES_PER_TASK / limit)
    key_sizes = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(expr(key_hash))
        .agg((count("*") / fraction).alias("size"))
    )
    hot_keys = (
        key_sizes.filter(col("size") > limit).orderBy(desc("size")).take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    # Round bucket counts up to powers of two so that each row needs only a few set lookups.
    hashes_by_bucket_count = defaultdict(list)
    for hash_value, size in hot_keys:
        hashes_by_bucket_count[
            2 ** math.ceil(math.log2(min(size, (size / limit) ** power)))
        ].append(f"{hash_value}L")
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_bucket_count.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END")
