"""Gold provider, site and link tables, and the denormalized view over them.

Lineage columns are included when the silver tables were built with lineage.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, equal_null, isnull, struct, when

from medroster.functions.npi import is_valid_npi
from medroster.mastering.keys import NPI, SITE, standardize
from medroster.mastering.lineage import SEEN_COLUMNS
from medroster.mastering.links import link_with_fallback
from medroster.mastering.providers import build_providers_with_fallback
from medroster.mastering.sites import SITE_COLUMNS, apply_site_survivorship
from medroster.operators.joins import skew_join
from medroster.sources.storage import materialize_all

PROVIDER_COLUMNS = ("canonical_provider_name", "primary_specialty")
VIEW_COLUMNS = (NPI, *PROVIDER_COLUMNS, SITE, *SITE_COLUMNS, "source_system")


def publish_providers(silver_providers: DataFrame) -> DataFrame:
    """Project silver providers to the gold schema."""
    return _select_published_columns(silver_providers, NPI, *PROVIDER_COLUMNS)


def publish_sites(silver_sites: DataFrame) -> DataFrame:
    """Project silver sites to the gold schema."""
    return _select_published_columns(silver_sites, SITE, *SITE_COLUMNS)


def publish_links(silver_links: DataFrame) -> DataFrame:
    """Project silver links to the gold schema."""
    return _select_published_columns(silver_links, NPI, SITE, "relationship_type")


def join_providers(links: DataFrame, providers: DataFrame) -> DataFrame:
    """Left-join the published provider columns onto links, keeping unmatched links."""
    provider_attributes = providers.select(
        NPI, *PROVIDER_COLUMNS, *_lineage_columns(providers, "provider_")
    )
    return skew_join(links, provider_attributes, NPI, "left")


def enrich_links(links: DataFrame, providers: DataFrame, sites: DataFrame) -> DataFrame:
    """Join provider and site columns onto links, placing the remaining columns last.

    Providers and sites both grow with the data, so neither gets a broadcast hint. A hospital's
    shared NPI and the empty site can both be hot keys, so both joins are salted.
    """
    enriched = skew_join(
        join_providers(links, providers),
        sites.select(SITE, *SITE_COLUMNS, *_lineage_columns(sites, "site_")),
        SITE,
        "left",
        keys_like=links,
    )
    leading_columns = (NPI, *PROVIDER_COLUMNS, SITE, *SITE_COLUMNS)
    return enriched.select(
        *leading_columns,
        *[name for name in enriched.columns if name not in leading_columns]
    )


def flat_view(links: DataFrame, providers: DataFrame, sites: DataFrame) -> DataFrame:
    """Denormalize the three silver tables into the gold view, with one row per link."""
    return enrich_links(
        _select_published_columns(links, NPI, SITE).drop(*SEEN_COLUMNS),
        providers,
        sites,
    )


def standardized_view(
    records: DataFrame, abbreviations: Mapping[str, str]
) -> DataFrame:
    """Build the flat view with standardized addresses, valid NPIs and address/specialty fallbacks."""
    from_registry = col("from_registry")
    # Only fallback matching needs the name, so other encounters collapse to one row per NPI and address.
    fallback_name = when(from_registry | ~is_valid_npi(), col("provider_name"))
    standardized = standardize(
        records,
        abbreviations,
        by=["from_registry", "npi", fallback_name.alias("provider_name")],
    )
    links = link_with_fallback(
        standardized.filter(from_registry), standardized.filter(~from_registry)
    )
    sites = apply_site_survivorship(
        standardize(records, abbreviations, by=["from_registry", "site_name"])
    )
    return enrich_links(
        *materialize_all(links, build_providers_with_fallback(records), sites)
    )


def view_changes(old_view: DataFrame, new_view: DataFrame) -> DataFrame:
    """Return the keys of rows added or changed since `old_view`, with the changed column names."""
    compared_columns = sorted(set(new_view.columns) - {NPI, SITE})
    old_rows = old_view.select(NPI, SITE, struct(*compared_columns).alias("old"))
    changed_columns = [
        when(~equal_null(name, col("old")[name]), name) for name in compared_columns
    ]
    is_added = isnull("old")
    changes = new_view.join(old_rows, [NPI, SITE], "left").select(
        NPI,
        SITE,
        when(is_added, "added").otherwise("changed").alias("change_type"),
        when(~is_added, concat_ws(",", *changed_columns)).alias("changed_columns"),
    )
    return changes.filter(~col("changed_columns").eqNullSafe(""))


def _select_published_columns(silver: DataFrame, *columns: str) -> DataFrame:
    source = col("last_seen_source").alias("source_system")
    return silver.select(*columns, source, *_lineage_columns(silver))


def _lineage_columns(silver: DataFrame, prefix: str = "") -> list[Column]:
    has_lineage = set(SEEN_COLUMNS) <= set(silver.columns)
    return [col(name).alias(prefix + name) for name in SEEN_COLUMNS if has_lineage]
