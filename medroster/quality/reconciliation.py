"""Reconciliation of the registry against the patient system."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from medroster.functions.address import (
    ADDRESS_FIELDS,
    EMPTY_SITE_ID,
    has_address,
    site_id_of,
)
from medroster.functions.aggregates import first_by, most_frequent, total
from medroster.functions.dates import utc_midnight
from medroster.functions.names import name_key_of
from medroster.functions.npi import is_valid_npi
from medroster.mastering.keys import NPI, SITE, STD_SITE, standardize
from medroster.operators.columns import compute_once
from medroster.operators.edit_join import nearest_text_join
from medroster.operators.joins import skew_join
from medroster.sources.inputs import Inputs
from medroster.sources.storage import materialize, materialize_all


def compute_coverage_by_source(records: DataFrame) -> DataFrame:
    """Count the valid providers, sites and pairs found in each source alone and in both."""
    pairs = records.groupBy(
        when(is_valid_npi(), col("npi")).alias(NPI),
        when(has_address(), site_id_of()).alias(SITE),
    ).agg(
        count_if("from_registry").alias("in_registry"),
        count_if(~col("from_registry")).alias("in_encounters"),
    )
    entity_keys = {"provider": col(NPI), "site": col(SITE), "pair": concat(NPI, SITE)}
    entities = (
        pairs.unpivot(
            ["in_registry", "in_encounters"],
            [key.alias(entity_type) for entity_type, key in entity_keys.items()],
            "entity_type",
            "key",
        )
        .dropna(subset="key")
        .groupBy("entity_type", "key")
        .agg(*[F.sum(name).alias(name) for name in ("in_registry", "in_encounters")])
    )
    in_registry = col("in_registry") > 0
    in_encounters = col("in_encounters") > 0
    presence_conditions = {
        "registry_only": ~in_encounters,
        "encounters_only": ~in_registry,
        "both": in_registry & in_encounters,
    }

    def build_coverage_row(entity_type: str, presence: str) -> Column:
        in_group = (col("entity_type") == entity_type) & presence_conditions[presence]
        return struct(
            lit(entity_type).alias("entity_type"),
            lit(presence).alias("presence"),
            count_if(in_group).alias("entity_count"),
            total("in_registry", in_group).alias("registry_rows"),
            total("in_encounters", in_group).alias("encounter_rows"),
        )

    coverage_rows = [
        build_coverage_row(entity_type, presence)
        for entity_type in entity_keys
        for presence in presence_conditions
    ]
    return entities.agg(array(*coverage_rows).alias("cells")).select(inline("cells"))


def find_unregistered(registry: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return valid encounter NPIs missing from every registry delivery, with activity metrics."""
    # Most NPIs are registered, so anti-join on the NPI column alone to find the few relevant
    # encounters before shuffling any wide rows.
    encounter_npis = encounters.select("npi").distinct().filter(is_valid_npi())
    unregistered_npis = materialize(
        encounter_npis.join(registry.select("npi").distinct(), "npi", "left_anti")
    )
    projected = encounters.select(
        "npi", "provider_name", "patient_id", *ADDRESS_FIELDS, "encounter_ts"
    )
    unregistered_encounters = skew_join(
        projected, unregistered_npis, "npi", "left_semi"
    )
    facets = {
        "name": col("provider_name"),
        "patient": col("patient_id"),
        "site": when(has_address(), site_id_of()),
    }
    value_counts = (
        unregistered_encounters.unpivot(
            ["npi", "encounter_ts"],
            [expr.alias(facet) for facet, expr in facets.items()],
            "facet",
            "value",
        )
        .groupBy(col("npi").alias(NPI), "facet", "value")
        .agg(count("*").alias("count"), F.max("encounter_ts").alias("last_ts"))
    )
    is_name, is_patient, is_site = [col("facet") == facet for facet in facets]
    return value_counts.groupBy(NPI).agg(
        most_frequent("value", "count", is_name).alias("common_name"),
        total("count", is_name).alias("encounter_count"),
        count_if(is_patient & isnotnull("value")).alias("patient_count"),
        count_if(is_site & isnotnull("value")).alias("site_count"),
        F.max("last_ts").alias("last_encounter_ts"),
    )


def find_name_conflicts(registry: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return encounter name keys that match none of the NPI's registry keys, with the nearest one.

    Both sides are deduplicated, and edit distance is computed only for keys with no exact match.
    """

    def count_name_keys(records: DataFrame, key_column: str) -> DataFrame:
        keyed = compute_once(
            records.filter(is_valid_npi()), {key_column: name_key_of()}
        )
        return (
            keyed.dropna(subset=key_column)
            .groupBy(col("npi").alias(NPI), key_column)
            .count()
        )

    observed, registered = materialize_all(
        count_name_keys(encounters, "observed_key"),
        count_name_keys(registry, "nearest_key").drop("count"),
    )
    join_keys = [NPI, "observed_key"]
    unmatched = observed.join(registered.toDF(*join_keys), join_keys, "left_anti")
    conflicts = nearest_text_join(
        unmatched, registered, [NPI], ("observed_key", "nearest_key")
    )
    npi_totals = observed.groupBy(NPI).agg(F.sum("count").alias("npi_count"))
    return skew_join(conflicts, npi_totals, NPI, keys_like=observed).select(
        *join_keys,
        "nearest_key",
        "distance",
        col("count").alias("encounter_count"),
        (col("count") / col("npi_count")).alias("encounter_share"),
    )


def check_registered_addresses(
    registry: DataFrame, recent_encounters: DataFrame, abbreviations: Mapping[str, str]
) -> DataFrame:
    """Check whether `recent_encounters` confirm each registered provider's latest address."""
    npi = col("npi").alias(NPI)
    has_site = col(STD_SITE) != EMPTY_SITE_ID
    latest_site = first_by(-unix_micros("ingest_ts"), STD_SITE, where=has_site)[
        STD_SITE
    ]
    registered_sites = (
        standardize(
            registry.filter(is_valid_npi()), abbreviations, by=[npi, "ingest_ts"]
        )
        .groupBy(NPI)
        .agg(latest_site.alias(STD_SITE))
        .withColumns({"record_count": lit(0), "is_listed": lit(True)})
    )
    encounter_sites = (
        standardize(recent_encounters.filter(is_valid_npi()), abbreviations, by=[npi])
        .filter(has_site)
        .select(NPI, STD_SITE, "record_count", lit(False).alias("is_listed"))
    )
    # Union instead of joining, so that a provider with many sites does not become a hot key.
    sites = (
        registered_sites.unionByName(encounter_sites)
        .groupBy(NPI, STD_SITE)
        .agg(
            F.sum("record_count").alias("visits"), F.max("is_listed").alias("is_listed")
        )
    )
    providers = sites.groupBy(NPI).agg(
        F.max(when(col("is_listed"), col(STD_SITE))).alias("registered_site_id"),
        most_frequent(STD_SITE, "visits", col("visits") > 0).alias("busiest_site_id"),
        total("visits").alias("recent_count"),
        total("visits", col("is_listed")).alias("matching_count"),
        F.max("is_listed").alias("is_registered"),
    )
    status = (
        when(isnull("registered_site_id"), "no_address")
        .when(col("recent_count") == 0, "inactive")
        .when(col("matching_count") > 0, "confirmed")
        .otherwise("elsewhere")
    )
    registered_providers = providers.filter("is_registered").drop("is_registered")
    return registered_providers.withColumn("address_status", status)


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap of the two sources in providers, sites and provider-site pairs."""
    return compute_coverage_by_source(Inputs(spark, data_dir).records())


def unregistered_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid NPIs that appear in encounters but not in the registry."""
    return find_unregistered(*Inputs(spark, data_dir).feeds())


def provider_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report encounter names that conflict with the registry: typos, new surnames or wrong NPIs."""
    return find_name_conflicts(*Inputs(spark, data_dir).feeds())


def registry_address_check(
    spark: SparkSession, data_dir: str, since: str = "2025-10-01"
) -> DataFrame:
    """Report whether providers had encounters at their registered address on or after `since`."""
    inputs = Inputs(spark, data_dir)
    recent_encounters = inputs.encounters().filter(
        col("encounter_ts") >= lit(utc_midnight(since))
    )
    return check_registered_addresses(
        inputs.registry(), recent_encounters, inputs.abbreviations()
    )
