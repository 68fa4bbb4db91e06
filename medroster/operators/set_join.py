"""Set similarity join that uses MinHash LSH to avoid comparing all pairs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from medroster.operators.columns import compute_once, repartition_across_cores
from medroster.operators.joins import skew_join
from medroster.sources.storage import materialize, materialize_with_metrics

# For a pair exactly at the threshold: the minimum probability of colliding in a given band, and the
# maximum probability of colliding in none. A threshold of 0.8 requires 28 bands of 8 hashes.
BAND_PROBABILITY = 0.16
MISS_PROBABILITY = 0.006

MAX_HASHES_PER_BAND = 32

# Members of a bucket up to this size are compared directly.
DIRECT_JOIN_LIMIT = 32


def choose_bands(threshold: float) -> tuple[int, int]:
    """Return the band count and hashes per band that find nearly all pairs meeting `threshold`."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    band_sizes = range(1, MAX_HASHES_PER_BAND + 1)
    hashes_per_band = max(
        (n for n in band_sizes if threshold**n >= BAND_PROBABILITY), default=1
    )
    num_bands = (
        math.log(MISS_PROBABILITY, 1 - threshold**hashes_per_band)
        if threshold < 1
        else 1
    )
    return math.ceil(num_bands), hashes_per_band


def find_similar_pairs(
    sets: DataFrame, threshold: float, direct_limit: int = DIRECT_JOIN_LIMIT
) -> DataFrame:
    """Return pairs `id_a` < `id_b` of sets (`id`, `items`) with Jaccard `similarity` >= `threshold`.

    MinHash banding generates candidates, which are verified by exact similarity, so there are no
    false positives and few false negatives. Heavily overlapping sets, such as addresses in the same
    town, can still produce large buckets. Those are split further by lossless prefix filtering.
    """
    # 64-bit hashes are several times cheaper to shuffle and intersect than strings.
    hashed_items = transform("items", lambda item: xxhash64(item))
    sets = materialize(sets.withColumn("items", hashed_items))
    members = materialize(_assign_band_buckets(sets, *choose_bands(threshold)))
    bucket_sizes = members.groupBy("bucket").count()
    large_buckets, metrics = materialize_with_metrics(
        bucket_sizes.filter(col("count") > direct_limit).select("bucket"),
        buckets=count("*"),
    )
    if metrics["buckets"]:
        large_bucket_members = skew_join(members, large_buckets, "bucket", "left_semi")
        members = skew_join(members, large_buckets, "bucket", "left_anti").unionByName(
            _split_by_rare_items(large_bucket_members, sets, threshold)
        )
        members = materialize(members)

    left, right = [members.withColumnRenamed("id", name) for name in ("id_a", "id_b")]
    candidates = materialize(
        skew_join(left, right, "bucket", where=col("id_a") < col("id_b"), paired=True)
        .select("id_a", "id_b")
        .distinct()
    )
    pairs = candidates
    for side in ("a", "b"):
        items = sets.select(
            col("id").alias(f"id_{side}"), col("items").alias(f"items_{side}")
        )
        pairs = skew_join(pairs, items, f"id_{side}", keys_like=candidates)
    overlaps = compute_once(
        pairs, {"shared": F.size(array_intersect("items_a", "items_b"))}
    )
    similarity = col("shared") / (F.size("items_a") + F.size("items_b") - col("shared"))
    scored_pairs = overlaps.select("id_a", "id_b", similarity.alias("similarity"))
    return scored_pairs.filter(col("similarity") >= threshold)


def _assign_band_buckets(
    sets: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Assign each set to one LSH bucket per band.

    Hashing dominates the cost, so the sets are first repartitioned across all cores. Each set's
    rows then stay in one partition, and the aggregation needs no additional shuffle.
    """
    items = (
        repartition_across_cores(sets, "id")
        .withColumn("band", explode(lit(list(range(num_bands)))))
        .select("id", "band", explode("items").alias("item"))
        .withColumn("item", xxhash64("item", "band"))
    )
    minhashes = [F.min(xxhash64(lit(i), "item")) for i in range(hashes_per_band)]
    buckets = items.groupBy("id", "band").agg(
        xxhash64("band", *minhashes).alias("bucket")
    )
    return buckets.select("bucket", "id")


def _split_by_rare_items(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Split buckets by prefix filtering, with a sub-bucket for each of a set's rarest items.

    A set of n items shares at least `threshold` * n of them with any match. With items sorted by
    their frequency within the bucket, two matching sets must share an item in their prefixes.
    """
    items = materialize(
        members.join(sets, "id").select("bucket", "id", explode("items").alias("item"))
    )
    items_with_counts = skew_join(
        items, items.groupBy("bucket", "item").count(), ["bucket", "item"]
    )
    sorted_sets = items_with_counts.groupBy("bucket", "id").agg(
        sort_array(collect_list(struct("count", "item"))).alias("items")
    )
    size = F.size("items")
    prefix = F.slice("items", 1, (size - floor(size * threshold) + 1).cast("int"))
    return (
        sorted_sets.select("bucket", "id", inline(prefix))
        .filter(col("count") > 1)
        .select(xxhash64("bucket", "item").alias("bucket"), "id")
    )
