"""Transitive clustering of pairwise matches using connected components."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    max_by,
    struct,
)

from medroster.functions.address import EMPTY_SITE_ID, address_columns, site_id_of
from medroster.functions.aggregates import most_frequent
from medroster.functions.names import name_key_of
from medroster.functions.npi import is_valid_npi
from medroster.mastering.keys import NPI, SITE, STD_SITE, standardize
from medroster.matching.sites import (
    build_near_duplicate_edges,
    get_standardized_addresses,
)
from medroster.operators.columns import compute_once
from medroster.operators.components import build_star_edges, with_component
from medroster.operators.joins import skew_join
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder, materialize, overwrite


def cluster_sites(addresses: DataFrame) -> DataFrame:
    """Cluster near-duplicate sites, choosing the site with the most records as the survivor.

    `addresses` should be standardized and materialized.
    """
    sites = addresses.groupBy(STD_SITE).agg(F.sum("record_count").alias("record_count"))
    edges = build_near_duplicate_edges(addresses)
    members = materialize(with_component(sites, STD_SITE, edges, "cluster_id"))
    clusters = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        most_frequent(STD_SITE, "record_count").alias("survivor_site_id"),
    )
    return skew_join(members, clusters, "cluster_id").select(
        STD_SITE, "cluster_id", "cluster_size", "record_count", "survivor_site_id"
    )


def get_latest_review_decisions(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `is_match` decision for each pair of non-blank sites `a` < `b`."""
    decided_reviews = reviews.dropna(subset="is_match").withColumns(
        {
            **address_columns("left_address", "left_"),
            **address_columns("right_address", "right_"),
        }
    )
    pairs = compute_once(
        decided_reviews, {side: site_id_of(f"{side}_") for side in ("left", "right")}
    )
    left, right = col("left"), col("right")
    return (
        pairs.filter(
            (left != right) & (left != EMPTY_SITE_ID) & (right != EMPTY_SITE_ID)
        )
        .groupBy(least(left, right).alias("a"), greatest(left, right).alias("b"))
        .agg(max_by("is_match", struct("queued_ts", "review_id")).alias("is_match"))
    )


def apply_review_decisions(decisions: DataFrame) -> DataFrame:
    """Group sites by approved matches and count the rejected matches within each group.

    `decisions` should be materialized.
    """
    sites = decisions.select(explode(array("a", "b")).alias(SITE)).distinct()
    members = materialize(
        with_component(sites, SITE, decisions.filter("is_match"), "merged_site_id")
    )
    rejected = labeled = decisions.filter(~col("is_match"))
    for side in ("a", "b"):
        labeled = skew_join(
            labeled, members.toDF(side, f"group_{side}"), side, keys_like=rejected
        )
    contradictions = labeled.filter(col("group_a") == col("group_b")).select(
        col("group_a").alias("merged_site_id")
    )
    groups = (
        members.unionByName(contradictions, allowMissingColumns=True)
        .groupBy("merged_site_id")
        .agg(
            count(SITE).alias("group_size"),
            count_if(isnull(SITE)).alias("contradictions"),
        )
    )
    return skew_join(members, groups, "merged_site_id")


def cluster_identities(
    registry: DataFrame, abbreviations: Mapping[str, str]
) -> DataFrame:
    """Cluster valid registry NPIs linked by a shared name key and standardized address."""
    group_cols = [col("npi").alias(NPI), name_key_of().alias("name_key")]
    listings = materialize(
        standardize(registry.filter(is_valid_npi()), abbreviations, group_cols)
        .select(NPI, "name_key", STD_SITE)
        .distinct()
    )
    matchable = listings.filter(
        isnotnull("name_key") & (col(STD_SITE) != EMPTY_SITE_ID)
    )
    edges = build_star_edges(matchable, ["name_key", STD_SITE], NPI)
    members = materialize(
        with_component(listings.select(NPI).distinct(), NPI, edges, "cluster_id")
    )
    sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return skew_join(members, sizes, "cluster_id")


def site_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster near-duplicate sites and write the site-to-survivor mapping."""
    inputs = Inputs(spark, data_dir)
    addresses = materialize(
        get_standardized_addresses(inputs.records(), inputs.abbreviations())
    )
    return overwrite(
        cluster_sites(addresses), f"{job_folder(spark, out_dir)}/site_clusters"
    )


def steward_site_merges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write steward-approved site merges, flagging groups with conflicting decisions."""
    decisions = materialize(
        get_latest_review_decisions(Inputs(spark, data_dir).table("site_match_reviews"))
    )
    return overwrite(
        apply_review_decisions(decisions), f"{job_folder(spark, out_dir)}/site_merges"
    )


def provider_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registry NPIs that may be duplicate enrollments of one person, for steward review."""
    inputs = Inputs(spark, data_dir)
    return cluster_identities(inputs.registry(), inputs.abbreviations())
