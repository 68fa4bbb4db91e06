"""Exact edit-distance joins that scale to large blocks."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    call_function,
    ceil,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    levenshtein,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from medroster.functions.aggregates import first_by
from medroster.functions.text import find_all
from medroster.operators.columns import repartition_across_cores
from medroster.operators.joins import skew_join
from medroster.session import run_concurrently
from medroster.sources.storage import (
    materialize,
    materialize_all,
    materialize_with_metrics,
)

# A probe has 195 signatures at distance 2, so direct comparison is cheaper up to this block size.
DIRECT_JOIN_LIMIT = 200
MIN_SEGMENTS = 6
NEARBY_EDITS = 2
# Approximate maximum number of signatures sorted per task; larger inputs get more tasks.
SIGNATURES_PER_TASK = 500_000

# Without an index match, `nearest_text_join` bounds the distance using this many rarest n-grams.
NUM_RARE_NGRAMS = 6
NGRAM_LENGTHS = (3, 6)
# It then splits a block's left rows into groups of this size and replicates the right rows to each.
PROBES_PER_GROUP = 1_000


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    texts: tuple[str, str],
    max_distance: int = NEARBY_EDITS,
    direct_limit: int = DIRECT_JOIN_LIMIT,
) -> DataFrame:
    """Return all row pairs in the same block within `max_distance` edits, with their `distance`.

    `texts` names the left and right text columns. Both inputs must be deduplicated, share only the
    `block` columns, and be cheap to read more than once.

    Blocks with few right rows are compared directly. In larger blocks, each right text is split
    into segments. Since k edits affect at most k segments, a match must agree on all the others, so
    texts are joined on signatures: hashes of what remains after dropping k segments. This has no
    false negatives and compares only texts that already share most of their characters.
    """
    large_blocks = _find_large_blocks(right, block, direct_limit)
    if large_blocks is None:
        return _filter_by_edit_distance(
            skew_join(left, right, block), texts, max_distance
        )
    direct_matches = _filter_by_edit_distance(
        _join_small_blocks(left, right, large_blocks), texts, max_distance
    )
    return direct_matches.unionByName(
        _join_large_blocks(left, right, large_blocks, texts, max_distance)
    )


def nearest_text_join(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    texts: tuple[str, str],
    direct_limit: int = DIRECT_JOIN_LIMIT,
) -> DataFrame:
    """Join each left row to the nearest right text in its block, with no limit on `distance`.

    Ties resolve to the text that sorts first. Input requirements match `edit_distance_join`, whose
    signature index resolves the rows of a large block that have a close match. Each remaining row
    gets an upper bound on its distance from a few texts that share its rarest n-grams. A single
    pass then prunes candidates by length and character bitmask before computing exact distances.
    """

    def select_nearest(pairs: DataFrame) -> DataFrame:
        best = pairs.groupBy(*left.columns).agg(
            first_by("distance", texts[1]).alias("_best")
        )
        return best.select(*left.columns, "_best.*")

    def brute_force_nearest(pairs: DataFrame) -> DataFrame:
        return select_nearest(pairs.withColumn("distance", levenshtein(*texts)))

    large_blocks = _find_large_blocks(right, block, direct_limit)
    if large_blocks is None:
        return brute_force_nearest(skew_join(left, right, block))

    close_matches = materialize(
        select_nearest(
            _join_large_blocks(left, right, large_blocks, texts, NEARBY_EDITS)
        )
    )
    left_large, right_large = [
        skew_join(df, large_blocks, block, "left_semi") for df in (left, right)
    ]
    probes, targets = materialize_all(
        left_large.join(close_matches, [*block, texts[0]], "left_anti"), right_large
    )
    bounded_probes = materialize(_with_distance_bounds(probes, targets, block, texts))
    distant_matches = select_nearest(
        _find_pairs_within_bounds(bounded_probes, targets, block, texts)
    )
    return close_matches.unionByName(distant_matches).unionByName(
        brute_force_nearest(_join_small_blocks(left, right, large_blocks))
    )


def select_unique_best_match(
    pairs: DataFrame, by: Sequence[str], candidate_col: str
) -> DataFrame:
    """Return the closest candidate and its `distance` per `by` group, dropping groups with ties."""
    nearest = pairs.groupBy(*by).agg(
        F.min(struct("distance", candidate_col)).alias("_lowest"),
        F.max(struct(-col("distance"), candidate_col))[candidate_col].alias("_highest"),
    )
    unique = nearest.filter(col("_lowest")[candidate_col] == col("_highest"))
    return unique.select(
        *by, col("_lowest")[candidate_col].alias(candidate_col), "_lowest.distance"
    )


def _find_large_blocks(
    right: DataFrame, block: Sequence[str], limit: int
) -> DataFrame | None:
    """Return the materialized keys of blocks with over `limit` rows, or None if there are none."""
    block_sizes = right.groupBy(*block).count()
    large_blocks, metrics = materialize_with_metrics(
        block_sizes.filter(col("count") > limit).select(*block), blocks=count("*")
    )
    return large_blocks if metrics["blocks"] else None


def _join_small_blocks(
    left: DataFrame, right: DataFrame, large_blocks: DataFrame
) -> DataFrame:
    """Join both sides on the blocking key, excluding the large blocks."""
    block = large_blocks.columns
    return skew_join(left, skew_join(right, large_blocks, block, "left_anti"), block)


def _join_large_blocks(
    left: DataFrame,
    right: DataFrame,
    large_blocks: DataFrame,
    texts: tuple[str, str],
    max_distance: int,
) -> DataFrame:
    """Return the pairs within `max_distance` in the large blocks, indexing only distinct texts."""
    block = large_blocks.columns

    def materialize_distinct_texts(
        side: DataFrame, text: str
    ) -> tuple[DataFrame, dict]:
        large_block_texts = skew_join(
            side.select(*block, text), large_blocks, block, "left_semi"
        )
        return materialize_with_metrics(large_block_texts.distinct(), texts=count("*"))

    (left_texts, left_metrics), (right_texts, right_metrics) = run_concurrently(
        left.sparkSession,
        [
            partial(materialize_distinct_texts, *side)
            for side in zip((left, right), texts)
        ],
    )
    # A probe has far more signatures than an indexed text, so probe with the smaller side.
    left_is_probe = left_metrics["texts"] <= right_metrics["texts"]
    plans = [
        _build_signature_plans(max_distance, is_probe)
        for is_probe in (left_is_probe, not left_is_probe)
    ]
    num_signatures = left_metrics["texts"] * len(plans[0]) + right_metrics[
        "texts"
    ] * len(plans[1])
    tasks = 1 + num_signatures // SIGNATURES_PER_TASK
    sides = [
        _with_signatures(left_texts, texts[0], plans[0], tasks),
        _with_signatures(right_texts, texts[1], plans[1], tasks),
    ]
    probes, indexed = sides if left_is_probe else sides[::-1]
    indexed = materialize(indexed)
    # Spark estimates the probe side from its size before the explode and would broadcast it.
    join_keys = [*block, "_signature"]
    candidates = skew_join(
        probes, indexed, join_keys, keys_like=indexed, paired=True, tasks=tasks
    )
    matches = materialize(
        _filter_by_edit_distance(
            candidates.drop("_signature"), texts, max_distance
        ).distinct()
    )
    left_matches = skew_join(left, matches, [*block, texts[0]])
    right_large = skew_join(right, large_blocks, block, "left_semi")
    return skew_join(right_large, left_matches, [*block, texts[1]], keys_like=right)


def _with_distance_bounds(
    probes: DataFrame, targets: DataFrame, block: Sequence[str], texts: tuple[str, str]
) -> DataFrame:
    """Add `_bound`, an upper bound on the nearest distance. The empty n-gram ensures one exists."""

    def explode_ngrams(df: DataFrame, text: str) -> DataFrame:
        ngrams = [
            regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))."), 1)
            for n in NGRAM_LENGTHS
        ]
        return df.withColumn("_gram", explode(concat(array(lit("")), *ngrams)))

    ngram_examples = (
        explode_ngrams(targets, texts[1])
        .groupBy(*block, "_gram")
        .agg(struct(count("*"), F.min(texts[1]).alias("text")).alias("_example"))
    )
    rarest = F.slice(sort_array(collect_set("_example")), 1, NUM_RARE_NGRAMS)
    bound = array_min(
        transform("_rarest", lambda example: levenshtein(texts[0], example.text))
    )
    return (
        skew_join(explode_ngrams(probes, texts[0]), ngram_examples, [*block, "_gram"])
        .groupBy(*probes.columns)
        .agg(rarest.alias("_rarest"))
        .select(*probes.columns, bound.alias("_bound"))
    )


def _find_pairs_within_bounds(
    probes: DataFrame, targets: DataFrame, block: Sequence[str], texts: tuple[str, str]
) -> DataFrame:
    """Join materialized `probes` to targets within `_bound`, splitting large blocks across tasks.

    Each character present in only one of the texts requires an edit. This lower bound costs a few
    machine instructions inside the join and avoids the Levenshtein computation for most pairs.
    """
    group_counts = probes.groupBy(*block).agg(
        ceil(count("*") / PROBES_PER_GROUP).alias("_groups")
    )
    length = F.length(texts[0])
    bound = col("_bound")
    salted = (
        skew_join(probes, group_counts, block)
        .withColumn("_group", pmod(xxhash64(texts[0]), "_groups"))
        .withColumn("_left", _char_bitmask(texts[0]))
        .withColumn("_length", explode(sequence(length - bound, length + bound)))
    )
    replicated = (
        skew_join(targets, group_counts, block)
        .withColumns({"_right": _char_bitmask(texts[1]), "_length": F.length(texts[1])})
        .withColumn("_group", explode(sequence(lit(0), col("_groups") - 1)))
    )
    join_keys = [*block, "_group", "_length"]
    salted, replicated = [
        repartition_across_cores(side.drop("_groups"), *join_keys)
        for side in (salted, replicated)
    ]
    lower_bound = expr(
        "greatest(bit_count(_left & ~_right), bit_count(_right & ~_left))"
    )
    bounded_distance = call_function("levenshtein", *map(col, texts), bound)
    distance = when(lower_bound <= bound, bounded_distance)
    pairs = replicated.join(salted.hint("shuffle_hash"), join_keys)
    return pairs.withColumn("distance", distance).filter("distance >= 0")


def _char_bitmask(text: str) -> Column:
    """Build a bitmask marking which of 32 character classes occur at least once and at least twice."""

    def add_char(mask: Column, char: Column) -> Column:
        bit = call_function("shiftleft", lit(1).cast("bigint"), F.ascii(char) % 32)
        return mask.bitwiseOR(bit).bitwiseOR(shiftleft(mask.bitwiseAND(bit), 32))

    return aggregate(find_all(text, "(?s)."), lit(0).cast("bigint"), add_char)


def _filter_by_edit_distance(
    pairs: DataFrame, texts: tuple[str, str], max_distance: int
) -> DataFrame:
    return pairs.withColumn("distance", levenshtein(*texts, max_distance)).filter(
        col("distance") >= 0
    )


def _build_signature_plans(max_distance: int, is_probe: bool) -> list[list[int]]:
    """List each combination of `max_distance` segments to drop, followed by their length deltas.

    The change in each dropped segment's length is unknown, so the probe side enumerates every
    combination of deltas that `max_distance` allows.
    """
    length_deltas = product(
        range(-max_distance, max_distance + 1) if is_probe else [0], repeat=max_distance
    )
    length_deltas = [
        deltas for deltas in length_deltas if sum(map(abs, deltas)) <= max_distance
    ]
    segment_combinations = combinations(
        range(_segment_count(max_distance)), max_distance
    )
    return [
        [*dropped, *deltas]
        for dropped in segment_combinations
        for deltas in length_deltas
    ]


def _segment_count(max_distance: int) -> int:
    return max(MIN_SEGMENTS, max_distance + 1)


def _with_signatures(
    df: DataFrame, text: str, plans: list[list[int]], tasks: int
) -> DataFrame:
    """Explode to one row per plan, with a hash of the text excluding the dropped segments."""
    max_distance = len(plans[0]) // 2
    num_segments = _segment_count(max_distance)
    plans_sql = ", ".join(f"array({', '.join(map(str, plan))})" for plan in plans)
    exploded_plans = explode(expr(f"array({plans_sql})"))
    with_plans = repartition_across_cores(df, *df.columns, tasks=tasks).withColumn(
        "_plan", exploded_plans
    )

    dropped = [col("_plan")[i] for i in range(max_distance)]
    deltas = [col("_plan")[max_distance + i] for i in range(max_distance)]
    length = F.length(text) - sum(deltas)
    substrings, start, offset = [], lit(0), lit(0)
    for segment, delta in zip(dropped, deltas):
        end = floor(length * segment / num_segments).cast("int")
        substrings.append(substr(text, start + offset + 1, end - start))
        start = floor(length * (segment + 1) / num_segments).cast("int")
        offset = offset + delta
    substrings.append(substr(text, start + offset + 1))
    signature = xxhash64(length, *dropped, *substrings).alias("_signature")
    return with_plans.filter(length >= 0).select(*df.columns, signature)
