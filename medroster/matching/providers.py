"""Fuzzy provider matching for mistyped NPIs and misspelled names.

Both jobs propose a provider only when there is a unique best match.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from medroster.functions.address import ADDRESS_FIELDS, EMPTY_SITE_ID, site_id_of
from medroster.functions.names import normalize_name_key, name_key_of
from medroster.functions.npi import has_valid_check_digit, is_valid_npi, npi_digits
from medroster.mastering.keys import NPI, SITE, STD_SITE, standardize
from medroster.mastering.links import fallback_index
from medroster.operators.columns import compute_once
from medroster.operators.edit_join import select_unique_best_match, edit_distance_join
from medroster.sources.inputs import Inputs
from medroster.sources.storage import materialize_all


def repair_npis(registry: DataFrame, encounters: DataFrame) -> DataFrame:
    """Match NPIs that fail the checksum to the closest valid registry NPI with the same name."""
    name_key = name_key_of().alias("name_key")
    passes_checksum = has_valid_check_digit()
    invalid_npis, valid_npis = materialize_all(
        encounters.filter(isnotnull("npi") & ~passes_checksum)
        .groupBy(col("npi").alias("raw_npi"), name_key)
        .agg(count("*").alias("encounter_count"))
        .dropna(subset="name_key")
        .withColumn("digits", npi_digits("raw_npi")),
        registry.filter(passes_checksum)
        .select(name_key, col("npi").alias("repaired_npi"))
        .dropna()
        .distinct(),
    )
    pairs = edit_distance_join(
        invalid_npis, valid_npis, ["name_key"], ("digits", "repaired_npi")
    )
    repairs = select_unique_best_match(
        pairs, ["raw_npi", "name_key", "encounter_count"], "repaired_npi"
    )
    return repairs.select(
        "raw_npi", "name_key", "repaired_npi", "distance", "encounter_count"
    )


def link_by_similar_name(
    registry: DataFrame, encounters: DataFrame, abbreviations: Mapping[str, str]
) -> DataFrame:
    """Match unlinked encounters to the closest provider name at the same standardized address."""

    def with_normalized_name(df: DataFrame, output_col: str) -> DataFrame:
        normalized = compute_once(df, {output_col: normalize_name_key("name_key")})
        return normalized.filter(
            isnotnull(output_col) & (col(STD_SITE) != EMPTY_SITE_ID)
        )

    name_key = name_key_of().alias("name_key")
    linkable = fallback_index(registry).dropna(subset="candidate_npi")
    unlinked = (
        standardize(encounters.filter(~is_valid_npi()), abbreviations, by=[name_key])
        .withColumn(SITE, site_id_of("raw_"))
        .drop(*ADDRESS_FIELDS)
        .join(linkable, [SITE, "name_key"], "left_anti")
    )
    listings = standardize(
        registry.filter(is_valid_npi()),
        abbreviations,
        by=[col("npi").alias(NPI), name_key],
    )
    observed, candidates = materialize_all(
        with_normalized_name(unlinked, "loose_name")
        .groupBy(STD_SITE, "loose_name")
        .agg(F.sum("record_count").alias("encounter_count")),
        with_normalized_name(listings, "listed_name")
        .select(STD_SITE, "listed_name", NPI)
        .distinct(),
    )
    pairs = edit_distance_join(
        observed, candidates, [STD_SITE], ("loose_name", "listed_name")
    )
    links = select_unique_best_match(
        pairs, [STD_SITE, "loose_name", "encounter_count"], NPI
    )
    return links.select(STD_SITE, "loose_name", NPI, "distance", "encounter_count")


def npi_typo_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose registry NPIs for mistyped or malformed encounter NPIs."""
    return repair_npis(*Inputs(spark, data_dir).feeds())


def fuzzy_name_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unlinked encounters to providers by name, tolerating titles and misspellings."""
    inputs = Inputs(spark, data_dir)
    return link_by_similar_name(*inputs.feeds(), inputs.abbreviations())
