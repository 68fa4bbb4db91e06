"""An exact Jaccard self-join on word shingles by vertical partitioning (Rong et al., 2017).

The global shingle order is partitioned into load-balanced fragments, and each set is split into
one segment per fragment. A pair's overlap is computed per fragment and then summed.

Candidate pairs come from prefix and position filters, which have no false negatives. Identical
sets are deduplicated before the join. A large cluster of near duplicates would still produce a
quadratic number of pairs, so `components` first links each set to a few likely cluster centres
and then compares only sets that are not yet connected.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from medroster.functions.aggregates import first_by
from medroster.llm.blocks import BLOCK_BYTES
from medroster.llm.graph import link_components, with_component_id
from medroster.llm.rows import (
    document_key,
    store,
    store_with_metrics,
    unique_column_name,
)
from medroster.llm.shingles import shingle_profiles
from medroster.operators.joins import skew_join
from medroster.sources.storage import release

SHINGLE_WORDS = 5
THRESHOLD = 0.75
FRAGMENTS = 8

# Up to this many pending comparisons per posting, running them all is cheaper than another round
# of linking to centres.
COMPARISONS_PER_POSTING = 256


@dataclass(frozen=True)
class ShingleIndex:
    """The materialized tables used by the similarity join.

    `members` has a row per document: `document`, `n_shingles` and the `digest` of its set.
    `classes` has a row per distinct set: `digest`, `node`, `size`, its first document as `own_id`,
    and its `ranks` if it may match another set.
    `pivots` are the ranks at which the fragments start.
    """

    threshold: Fraction
    members: DataFrame
    classes: DataFrame
    pivots: list[int]

    @property
    def sets(self) -> DataFrame:
        """The distinct shingle sets that may match another set."""
        return self.classes.filter(isnotnull("ranks"))

    @cached_property
    def postings(self) -> DataFrame:
        """The initial prefix postings, with each set in its own component."""
        return _build_prefix_postings(
            self, self.sets.withColumn("component", col("node"))
        )


def index_shingles(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    words: int = SHINGLE_WORDS,
    num_fragments: int = FRAGMENTS,
    block_bytes: int = BLOCK_BYTES,
) -> ShingleIndex:
    """Index the full texts for finding pairs with a Jaccard similarity of at least `threshold`.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text's set holds its distinct
    shingles of `words` words, compared by hash; a shorter text is a single shingle. A null or
    blank text has an empty set and matches nothing. The threshold check uses integer arithmetic,
    so a pair exactly at the threshold matches.
    """
    if not 0 < threshold <= 1 or words < 1 or num_fragments < 1:
        raise ValueError(
            "It takes a threshold in (0, 1], a word per shingle and a fragment"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    profiles = store(shingle_profiles(docs, words, exact_threshold, block_bytes))
    # Pivots only affect load balancing, so sampling one rank per set is enough.
    sampled_rank = get("ranks", pmod(F.hash("digest"), size("ranks")))
    quantiles = percentile_approx(
        sampled_rank, [n / num_fragments for n in range(num_fragments)], 100
    )
    classes, boundaries = store_with_metrics(
        profiles.filter(isnotnull("digest"))
        .groupBy("digest", col("n_shingles").alias("size"))
        .agg(
            F.min("document").alias("own_id"),
            first("ranks", ignorenulls=True).alias("ranks"),
        )
        .withColumn("node", monotonically_increasing_id()),
        **{f"cut_{n}": quantiles[n] for n in range(num_fragments)},
    )
    pivots = sorted(
        {0, *(boundaries[f"cut_{n}"] or 0 for n in range(1, num_fragments))}
    )
    return ShingleIndex(exact_threshold, profiles.drop("ranks"), classes, pivots)


def components(index: ShingleIndex) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `class_id` for each input row.

    `component_id` is the smallest id in the connected component, and `class_id` the smallest with
    an identical set. Null ids are ignored, and an unmatched document has its own id in both.
    """
    return _label_members(index).select(
        "document.doc_id",
        "n_shingles",
        col("first_in_component.doc_id").alias("component_id"),
        col("first_in_class.doc_id").alias("class_id"),
    )


def find_similar_pairs(index: ShingleIndex) -> DataFrame:
    """Return all matching pairs of distinct sets: `class_a` <= `class_b`, `overlap`, `similarity`.

    Class ids are as in `components`. Unlike that result, this one is quadratic in cluster size.
    """
    postings, _ = _find_unresolved_postings(index, index.postings)
    edges, _ = _verify(index, _all_candidate_pairs(index, postings))
    classes = index.sets.select("node", "own_id.doc_id")
    for side in "ab":
        edges = skew_join(edges, classes.toDF(side, f"class_{side}"), side)
    return edges.select(
        least("class_a", "class_b").alias("class_a"),
        greatest("class_a", "class_b").alias("class_b"),
        "overlap",
        (col("overlap") / (col("sizes") - col("overlap"))).alias("similarity"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep one row for the first document of each component, even if that row is duplicated."""
    members = _label_members(index_shingles(docs, threshold))
    join_key = unique_column_name(docs, "_document")
    representatives = members.filter(
        col("document") == col("first_in_component")
    ).select("document")
    deduplicated = docs.withColumn(join_key, document_key()).dropDuplicates([join_key])
    return deduplicated.join(
        representatives.distinct().toDF(join_key), join_key, "left_semi"
    ).drop(join_key)


def _label_members(index: ShingleIndex) -> DataFrame:
    labelled_classes = with_component_id(index.classes, _compute_node_components(index))
    labels = labelled_classes.select("digest", "own_id", "component_id")
    return index.members.join(labels, "digest", "left").select(
        "document",
        "n_shingles",
        coalesce("own_id", "document").alias("first_in_class"),
        coalesce("component_id", "own_id", "document").alias("first_in_component"),
    )


def _compute_node_components(index: ShingleIndex) -> DataFrame:
    """Return the `component` of each `node` that has at least one edge.

    Linking to centres repeats while many comparisons are pending and each round halves them. All
    remaining candidate pairs across components are then compared, which makes the result exact.
    """
    edges, edge_count = _verify(index, _pairs_with_centres(index, index.postings))
    previous_comparisons = float("inf")
    while True:
        labels = link_components(edges, edge_count)
        labelled_sets = index.sets.join(labels, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        postings, pending = _find_unresolved_postings(
            index, _build_prefix_postings(index, labelled_sets)
        )
        if not pending["comparisons"]:
            return labels
        comparison_limit = COMPARISONS_PER_POSTING * pending["postings"]
        is_last_round = (
            not comparison_limit < pending["comparisons"] <= previous_comparisons / 2
        )
        generate_candidates = (
            _all_candidate_pairs if is_last_round else _pairs_with_centres
        )
        new_edges, new_edge_count = _verify(index, generate_candidates(index, postings))
        release(postings)
        edges = edges.union(new_edges)
        edge_count = edge_count + new_edge_count
        previous_comparisons = pending["comparisons"]
        if is_last_round:
            return link_components(edges, edge_count) if new_edge_count else labels


def _build_prefix_postings(index: ShingleIndex, sets: DataFrame) -> DataFrame:
    """Return a row per `rank` in each set's prefix, with the suffix length from there as `rest`.

    Two matching sets have their first common rank in both prefixes, and the smaller `rest` at that
    rank is an upper bound on their overlap.
    """
    t, shared_count = index.threshold, size("ranks")
    min_overlap = expr(
        f"(size * {t.numerator} + {t.denominator - 1}) div {t.denominator}"
    )
    prefix = F.slice("ranks", 1, (shared_count - min_overlap + 1).cast("int"))
    suffix_length = (col("shared") - col("position")).alias("rest")
    return (
        sets.select(
            "node",
            "component",
            "size",
            shared_count.alias("shared"),
            prefix.alias("prefix"),
        )
        .select("*", posexplode("prefix").alias("position", "rank"))
        .select(
            "rank",
            "node",
            "component",
            "size",
            suffix_length,
            lit(True).alias("outsider"),
        )
    )


def _find_unresolved_postings(
    index: ShingleIndex, postings: DataFrame
) -> tuple[DataFrame, dict]:
    """Materialize the postings that may still merge components, and count the comparisons needed.

    `outsider` flags postings outside their rank's largest component. Ranks shared by exactly the
    same sets would generate the same candidate pairs, so only the lowest is kept.
    """
    unresolved_ranks = (
        postings.groupBy("rank", "component")
        .agg(
            count("*").alias("holders"),
            F.min("size").alias("smallest"),
            bit_xor(xxhash64("node")).alias("signature"),
        )
        .groupBy("rank")
        .agg(
            F.max(struct("holders", "component")).alias("largest"),
            F.sum("holders").alias("holders"),
            F.min("smallest").alias("smallest"),
            bit_xor("signature").alias("signature"),
        )
        .filter(col("holders") > col("largest.holders"))
        .groupBy("largest", "holders", "smallest", "signature")
        .agg(F.min("rank").alias("rank"))
    )
    can_meet_threshold = _meets_threshold(
        index, col("rest"), col("size") + col("smallest")
    )
    return store_with_metrics(
        skew_join(
            postings,
            unresolved_ranks,
            "rank",
            where=can_meet_threshold,
            keys_like=index.postings,
        )
        .withColumn("outsider", col("component") != col("largest.component"))
        .select(*postings.columns, "holders"),
        postings=count("*"),
        comparisons=F.sum(when(col("outsider"), col("holders").cast("double"))),
    )


def _pairs_with_centres(index: ShingleIndex, postings: DataFrame) -> DataFrame:
    """Pair each set `a` with the centres `b` of its rarest and its most frequent rank.

    A rank's centre is the `outsider` with the fewest rarer shingles, which is typical of the
    original document in a cluster of near duplicates.
    """
    sort_keys = (col("size") - col("rest"), "size", "node", "rest", "component")
    centres = (
        postings.groupBy("rank")
        .agg(
            first_by(*sort_keys, where=col("outsider")).alias("other"),
            count("*").alias("crowd"),
        )
        .filter(col("crowd") > 1)
    )
    centre_node = col("other.node").alias("b")
    centre_nodes = array(
        first_by("rank", centre_node).b, first_by(-col("crowd"), "rank", centre_node).b
    )
    return (
        skew_join(postings, centres, "rank", where=_is_candidate_pair(index))
        .groupBy(col("node").alias("a"))
        .agg(array_distinct(centre_nodes).alias("partners"))
        .select("a", explode("partners").alias("b"))
    )


def _all_candidate_pairs(index: ShingleIndex, postings: DataFrame) -> DataFrame:
    """Return the cross-component pairs `a`, `b` that pass the prefix and position filters."""
    other = struct("node", "size", "rest", "component").alias("other")
    outsider_postings = postings.filter("outsider").select("rank", other)
    is_canonical_order = ~col("outsider") | (col("node") < col("other.node"))
    endpoints = [func("node", "other.node") for func in (greatest, least)]
    pairs = skew_join(
        postings,
        outsider_postings,
        "rank",
        where=_is_candidate_pair(index) & is_canonical_order,
        paired=True,
    )
    return pairs.select(endpoints).toDF("a", "b").distinct()


def _is_candidate_pair(index: ShingleIndex) -> Column:
    max_overlap = least("rest", "other.rest")
    components_differ = col("component") != col("other.component")
    return components_differ & _meets_threshold(
        index, max_overlap, col("size") + col("other.size")
    )


def _meets_threshold(
    index: ShingleIndex, overlap: Column, total_size: Column
) -> Column:
    """Check whether `overlap` meets the threshold for two sets whose sizes sum to `total_size`."""
    t = index.threshold
    return (
        overlap.cast("bigint") * (t.numerator + t.denominator)
        >= total_size * t.numerator
    )


def _verify(index: ShingleIndex, pairs: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the pairs that meet the threshold, each with its total overlap.

    The segments of `a` are joined to those of `b`. Both sides of that join come directly from a
    shuffle, so adaptive query execution splits the skewed partitions of a centre with many pairs.
    """
    sets = index.sets.select("node", "size", "ranks")
    segments_a = _split_into_segments(
        pairs.join(sets.toDF("a", "size_a", "ranks"), "a"), index.pivots, "of_a"
    )
    segments_b = _split_into_segments(
        sets.toDF("b", "size_b", "ranks"), index.pivots, "of_b"
    )
    overlaps = (
        segments_a.join(segments_b, ["b", "fragment"])
        .groupBy("a", "b", (col("size_a") + col("size_b")).alias("sizes"))
        .agg(F.sum(size(array_intersect("of_a", "of_b"))).alias("overlap"))
    )
    edges, metrics = store_with_metrics(
        overlaps.filter(_meets_threshold(index, col("overlap"), col("sizes"))),
        links=count("*"),
    )
    return edges, metrics["links"]


def _split_into_segments(sets: DataFrame, pivots: list[int], name: str) -> DataFrame:
    """Explode `ranks` into a row per non-empty `fragment`, with its ranks in the column `name`."""

    def ranks_in_range(low: int, high: int) -> Column:
        return F.filter("ranks", lambda rank: rank.between(low, high - 1))

    segment_arrays = array(
        *[ranks_in_range(low, high) for low, high in pairwise([*pivots, 2**63])]
    )
    segments = sets.select(
        *sets.drop("ranks").columns, posexplode(segment_arrays).alias("fragment", name)
    )
    return segments.filter(size(name) > 0)
