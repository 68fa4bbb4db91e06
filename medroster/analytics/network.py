"""Provider graphs built from patient transitions and shared sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    unix_micros,
)

from medroster.functions.aggregates import total
from medroster.functions.dates import MICROS_PER_HOUR, micros_between
from medroster.functions.npi import is_valid_npi
from medroster.mastering.keys import NPI, SITE, filter_valid_keys
from medroster.operators.communities import find_communities
from medroster.operators.components import build_star_edges, with_component
from medroster.operators.joins import skew_join
from medroster.operators.pagerank import pagerank
from medroster.operators.sequence import with_previous
from medroster.sources.inputs import Inputs
from medroster.sources.storage import materialize

MAX_HANDOFF_HOURS = 720


def provider_transitions(encounters: DataFrame) -> DataFrame:
    """Return each provider change between a patient's consecutive visits, with the time gap."""
    visits = (
        encounters.filter(is_valid_npi())
        .select("patient_id", "encounter_ts", "npi")
        .dropna()
        .distinct()
    )
    hour = floor(unix_micros("encounter_ts") / MICROS_PER_HOUR)
    pairs = with_previous(
        visits, "patient_id", ["encounter_ts", "npi"], hour, keys_like=encounters
    )
    return pairs.filter(col("previous.npi") != col("npi")).select(
        "patient_id",
        col("previous.npi").alias("from_npi"),
        col("npi").alias("to_npi"),
        micros_between("previous.encounter_ts", "encounter_ts").alias("gap_micros"),
    )


def handoff_graph(
    encounters: DataFrame, max_hours: int = MAX_HANDOFF_HOURS
) -> DataFrame:
    """Aggregate transitions within `max_hours` into directed edges between providers."""
    gap = col("gap_micros")
    return (
        provider_transitions(encounters)
        .filter(gap <= max_hours * MICROS_PER_HOUR)
        .groupBy("from_npi", "to_npi")
        .agg(
            count("*").alias("handoff_count"),
            count_distinct("patient_id").alias("patient_count"),
            (avg(gap) / MICROS_PER_HOUR).alias("mean_gap_hours"),
        )
    )


def rank_providers(handoffs: DataFrame) -> DataFrame:
    """Run PageRank on the handoff graph, weighted by handoff count."""
    edges = handoffs.select("from_npi", "to_npi", "handoff_count").toDF(
        "src", "dst", "weight"
    )
    return pagerank(materialize(edges)).select(
        col("node").alias(NPI),
        col("score").alias("influence"),
        col("weight_in").alias("handoffs_in"),
        col("weight_out").alias("handoffs_out"),
    )


def detect_communities(encounters: DataFrame) -> DataFrame:
    """Assign every provider with a valid NPI to a patient-sharing community.

    An edge's weight is the number of patients who saw its two providers consecutively, with any
    time gap. This keeps the graph size linear in the number of visits, unlike connecting every pair
    of a patient's providers. `community_id` is the community's smallest NPI, `tie_weight` is the
    provider's weighted degree, and `internal_share` is the fraction of that weight within the
    community (null for isolated providers).
    """
    pair = [
        least("from_npi", "to_npi").alias("a"),
        greatest("from_npi", "to_npi").alias("b"),
    ]
    # Cast NPIs to bigint so community detection uses hash aggregation and shuffles less data.
    edges = materialize(
        provider_transitions(encounters)
        .groupBy(*pair)
        .agg(count_distinct("patient_id").alias("weight"))
        .select(col("a").cast("bigint"), col("b").cast("bigint"), "weight")
    )
    labels = find_communities(edges)

    labelled_edges = edges
    for end in ("a", "b"):
        lookup = labels.select(
            col("node").alias(end), col("community").alias(f"community_{end}")
        )
        labelled_edges = skew_join(labelled_edges, lookup, end, keys_like=edges)
    is_internal = col("community_a") == col("community_b")
    weights = (
        labelled_edges.withColumns(
            {"node": explode(array("a", "b")), "inner": is_internal}
        )
        .groupBy("node")
        .agg(
            total("weight").alias("tie_weight"),
            total("weight", col("inner")).alias("inner"),
        )
    )
    providers = (
        encounters.select(col("npi").alias(NPI)).distinct().filter(is_valid_npi(NPI))
    )
    members = materialize(
        providers.withColumn("node", col(NPI).try_cast("bigint"))
        .join(labels.join(weights, "node"), "node", "left")
        .withColumn("community", coalesce("community", "node"))
    )
    communities = members.groupBy("community").agg(
        F.min(NPI).alias("community_id"), count("*").alias("community_size")
    )
    return skew_join(members, communities, "community").select(
        NPI,
        "community_id",
        "community_size",
        coalesce("tie_weight", lit(0)).alias("tie_weight"),
        (col("inner") / col("tie_weight")).alias("internal_share"),
    )


def build_practice_networks(encounters: DataFrame, min_patients: int) -> DataFrame:
    """Group provider-site links with at least `min_patients` patients into connected components."""
    links = materialize(
        filter_valid_keys(encounters)
        .groupBy(NPI, SITE)
        .agg(count_distinct("patient_id").alias("patients"))
        .filter(col("patients") >= min_patients)
        .drop("patients")
    )
    members = materialize(
        with_component(links, NPI, build_star_edges(links, [SITE], NPI), "network_id")
    )
    networks = members.groupBy("network_id").agg(
        count_distinct(NPI).alias("provider_count"),
        count_distinct(SITE).alias("site_count"),
    )
    return skew_join(members, networks, "network_id")


def patient_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the provider handoff graph from closely spaced consecutive patient visits."""
    return handoff_graph(Inputs(spark, data_dir).encounters())


def provider_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's PageRank centrality in the patient handoff graph."""
    return rank_providers(handoff_graph(Inputs(spark, data_dir).encounters()))


def care_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect patient-sharing provider communities for defining service areas."""
    return detect_communities(Inputs(spark, data_dir).encounters())


def practice_networks(
    spark: SparkSession, data_dir: str, min_patients: int = 5
) -> DataFrame:
    """Find networks of providers and sites connected by links that meet a minimum patient count."""
    return build_practice_networks(Inputs(spark, data_dir).encounters(), min_patients)
