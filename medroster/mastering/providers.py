"""Provider mastering: one row per provider, with registry values taking precedence.

Survivorship picks the minimum of conflicting values. Unlike taking the first value, this is
independent of row order, supports map-side aggregation, and can be applied incrementally.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from medroster.functions.aggregates import preferred_min
from medroster.mastering.keys import NPI
from medroster.mastering.lineage import first_seen
from medroster.sources.feeds import ENCOUNTER_SOURCE, REGISTRY_SOURCE, source_label
from medroster.sources.inputs import Inputs

SURVIVING_COLUMNS = ("provider_name_npi", "provider_name_internal", "specialty_npi")


def select_provider_candidates(records: DataFrame) -> DataFrame:
    """Select each record's candidate provider values into source-specific columns."""
    from_registry = col("from_registry")
    return records.select(
        col("npi").alias(NPI),
        when(from_registry, col("provider_name")).alias("provider_name_npi"),
        when(~from_registry, col("provider_name")).alias("provider_name_internal"),
        when(from_registry, col("specialty")).alias("specialty_npi"),
        source_label().alias("last_seen_source"),
    )


def provider_survivorship_aggs() -> list[Column]:
    """Return the aggregates that merge candidates, or previous results, into one row per provider.

    The registry label sorts last, so `last_seen_source` shows whether the NPI is in the registry.
    """
    value_aggs = [F.min(name).alias(name) for name in SURVIVING_COLUMNS]
    return [*value_aggs, F.max("last_seen_source").alias("last_seen_source")]


def with_canonical_columns(providers: DataFrame) -> DataFrame:
    """Add the published canonical name and primary specialty columns."""
    return providers.withColumns(
        {
            "canonical_provider_name": coalesce(
                "provider_name_npi", "provider_name_internal"
            ),
            "primary_specialty": col("specialty_npi"),
        }
    )


def master_providers(records: DataFrame, lineage: bool = False) -> DataFrame:
    """Build the silver providers. NPIs are used as entered, and null NPIs collapse into one row."""
    aggregates = [*provider_survivorship_aggs(), *first_seen(lineage)]
    return with_canonical_columns(
        select_provider_candidates(records).groupBy(NPI).agg(*aggregates)
    )


def build_providers_with_fallback(records: DataFrame) -> DataFrame:
    """Return the registry name and specialty per non-null NPI, each falling back to encounters."""
    from_registry = col("from_registry")
    specialty_from_registry = F.max(when(isnotnull("specialty"), from_registry))
    return (
        records.filter(isnotnull("npi"))
        .groupBy(col("npi").alias(NPI))
        .agg(
            preferred_min("provider_name", from_registry).alias(
                "canonical_provider_name"
            ),
            preferred_min("specialty", from_registry).alias("primary_specialty"),
            source_label(specialty_from_registry).alias("specialty_source"),
        )
    )


def specialty_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's specialty and its source, preferring the registry over encounters."""
    records = Inputs(spark, data_dir).records().withColumn("provider_name", lit(""))
    return build_providers_with_fallback(records).drop("canonical_provider_name")


def conform_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate rows for provider mastering, one per source record."""
    return select_provider_candidates(Inputs(spark, data_dir).records())


def survive_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surviving values per provider and source, before source precedence is applied."""
    return master_providers(Inputs(spark, data_dir).records()).select(
        NPI, *SURVIVING_COLUMNS
    )


def canonical_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's canonical name and its source."""
    name_source = when(isnotnull("provider_name_npi"), REGISTRY_SOURCE).when(
        isnotnull("provider_name_internal"), ENCOUNTER_SOURCE
    )
    return master_providers(Inputs(spark, data_dir).records()).select(
        NPI, "canonical_provider_name", name_source.alias("name_source")
    )
