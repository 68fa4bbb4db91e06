"""Link providers to the sites where they work.

Canonical links use an encounter's NPI as entered. The stricter rule accepts only valid NPIs and
otherwise falls back to the unique registry provider with the same site and name key.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from medroster.functions.address import site_id_of
from medroster.functions.aggregates import total
from medroster.functions.dates import utc_month
from medroster.functions.names import name_key_of
from medroster.functions.npi import is_valid_npi
from medroster.mastering.keys import NPI, SITE, with_keys, filter_valid_keys
from medroster.operators.columns import rebalance_by
from medroster.operators.joins import skew_join
from medroster.sources.feeds import ENCOUNTER_SOURCE, source_label
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder, materialize, overwrite

# Relationship types: seen in an encounter, or listed in the registry.
PROVIDER_AT = "provider_at"
AFFILIATED = "affiliated"

# Link methods.
BY_NPI = "npi"
BY_ADDRESS = "address"
UNLINKED = "none"


def select_link_records(records: DataFrame) -> DataFrame:
    """Select encounters with a non-null NPI and add their keys."""
    return with_keys(records.filter(~col("from_registry") & isnotnull("npi")))


def to_silver_links(pairs: DataFrame) -> DataFrame:
    """Project distinct key pairs to the silver link schema."""
    return pairs.select(
        NPI,
        SITE,
        lit(PROVIDER_AT).alias("relationship_type"),
        lit(ENCOUNTER_SOURCE).alias("last_seen_source"),
    )


def master_links(records: DataFrame, lineage: bool = False) -> DataFrame:
    """Build the silver links: one row per provider-site pair with at least one encounter."""
    links = to_silver_links(select_link_records(records).select(NPI, SITE).distinct())
    return (
        links.withColumn("first_seen_source", col("last_seen_source"))
        if lineage
        else links
    )


def fallback_index(registry: DataFrame) -> DataFrame:
    """Build a registry lookup from site and name key to `candidate_npi` (null if ambiguous)."""
    valid_records = (
        filter_valid_keys(registry)
        .withColumn("name_key", name_key_of())
        .dropna(subset="name_key")
    )
    unique_npi = when(F.min(NPI) == F.max(NPI), F.min(NPI))
    return valid_records.groupBy(SITE, "name_key").agg(
        unique_npi.alias("candidate_npi")
    )


def filter_missing_valid_npi(encounters: DataFrame) -> DataFrame:
    """Keep encounters without a valid NPI and add the fallback join keys: site id and name key."""
    return encounters.filter(~is_valid_npi()).withColumns(
        {SITE: site_id_of(), "name_key": name_key_of()}
    )


def count_links(encounters: DataFrame, npi_lookup: DataFrame) -> DataFrame:
    """Return encounter counts by method and the earliest ingest time for each provider-site link.

    Encounters are pre-aggregated by site and match key (a valid NPI, or else the name key). This
    takes a single scan and leaves one row per join key, so hot keys cannot skew the lookup join.
    """

    def prefix_name_key(name_key: Column | str) -> Column:
        return concat(lit("name:"), name_key)

    match_key = when(is_valid_npi(), col("npi")).otherwise(
        prefix_name_key(name_key_of())
    )
    encounter_counts = encounters.groupBy(
        site_id_of().alias(SITE), match_key.alias("claim")
    ).agg(count("*").alias("encounters"), F.min("ingest_ts").alias("ingest_ts"))
    candidates = npi_lookup.select(
        SITE, prefix_name_key("name_key").alias("claim"), "candidate_npi"
    )
    has_valid_npi = is_valid_npi("claim")
    return (
        encounter_counts.join(candidates, [SITE, "claim"], "left")
        .filter(has_valid_npi | isnotnull("candidate_npi"))
        .groupBy(coalesce("candidate_npi", "claim").alias(NPI), SITE)
        .agg(
            total("encounters", isnull("candidate_npi")).alias("npi_encounters"),
            total("encounters", isnotnull("candidate_npi")).alias("address_encounters"),
            F.min("ingest_ts").alias("first_linked_ts"),
        )
    )


def link_method() -> Column:
    """Return the link method of a `count_links` row; any valid NPI overrides the fallback."""
    return (
        when(col("npi_encounters") > 0, BY_NPI)
        .otherwise(BY_ADDRESS)
        .alias("link_method")
    )


def link_with_fallback(registry: DataFrame, encounters: DataFrame) -> DataFrame:
    """Link by valid NPI, or else by address and name, and record the method. Needs no `ingest_ts`."""
    undated_encounters = encounters.withColumn("ingest_ts", lit(None).cast("timestamp"))
    return count_links(undated_encounters, fallback_index(registry)).select(
        NPI, SITE, link_method()
    )


def resolve_canonical_keys(encounters: DataFrame, npi_lookup: DataFrame) -> DataFrame:
    """Resolve canonical keys for every encounter. Only rows without a valid NPI are shuffled."""
    encounter_columns = [
        col("patient_id").alias("internal_patient_id"),
        "encounter_ts",
        col("npi").alias("treating_provider_npi"),
    ]
    npi_matches = with_keys(encounters.filter(is_valid_npi())).select(
        *encounter_columns, NPI, SITE, lit(BY_NPI).alias("link_method")
    )
    unresolved = materialize(
        filter_missing_valid_npi(encounters).select(
            *encounter_columns, SITE, "name_key"
        )
    )
    fallback_results = skew_join(
        unresolved, npi_lookup, [SITE, "name_key"], "left"
    ).withColumns(
        {
            NPI: col("candidate_npi"),
            "link_method": when(isnull("candidate_npi"), UNLINKED).otherwise(
                BY_ADDRESS
            ),
        }
    )
    # The join mixes months across partitions; rebalance so each task doesn't write a file per month.
    rebalanced = rebalance_by(
        fallback_results.select(*npi_matches.columns), utc_month("encounter_ts")
    )
    return npi_matches.unionByName(rebalanced)


def classify_relationships(records: DataFrame) -> DataFrame:
    """Classify provider-site pairs as registered or observed, flagging those in both sources."""
    source_stats = (
        filter_valid_keys(records)
        .groupBy(NPI, SITE, "from_registry")
        .agg(
            count("*").alias("record_count"), F.max("ingest_ts").alias("last_ingest_ts")
        )
    )
    return source_stats.select(
        NPI,
        SITE,
        when(col("from_registry"), AFFILIATED)
        .otherwise(PROVIDER_AT)
        .alias("relationship_type"),
        source_label().alias("source_system"),
        "record_count",
        "last_ingest_ts",
        (count("*").over(Window.partitionBy(NPI, SITE)) == 2).alias("confirmed"),
    )


def link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider and site keys of every linkable encounter, before deduplication."""
    return select_link_records(Inputs(spark, data_dir).encounters()).select(NPI, SITE)


def xref_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider-site links, including fallback matches for missing or malformed NPIs."""
    return link_with_fallback(*Inputs(spark, data_dir).feeds())


def xref_relationship_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider-site relationships from both sources, labeled as registered or observed."""
    return classify_relationships(Inputs(spark, data_dir).records())


def resolve_encounters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the encounter fact table with canonical keys, partitioned by month."""
    registry, encounters = Inputs(spark, data_dir).feeds()
    facts = resolve_canonical_keys(encounters, fallback_index(registry))
    return overwrite(
        facts.withColumn("encounter_month", utc_month("encounter_ts")),
        f"{job_folder(spark, out_dir)}/encounter_facts",
        partition_by=["encounter_month"],
    )
