"""Audits of the mastered sites and their site ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    substring,
    when,
)

from medroster.functions.address import (
    ADDRESS_FIELDS,
    SITE_KEY_SEPARATOR,
    hash_site_key,
    site_key_parts,
)
from medroster.functions.aggregates import first_by, preferred_min
from medroster.mastering.keys import SITE
from medroster.mastering.sites import (
    SITE_COLUMNS,
    master_sites,
    select_site_candidates,
    get_distinct_site_variants,
)
from medroster.operators.joins import skew_join
from medroster.sources.feeds import REGISTRY_SOURCE, source_label
from medroster.sources.inputs import Inputs
from medroster.sources.storage import materialize


def explain_site_values(records: DataFrame) -> DataFrame:
    """Return the chosen value, its source and the candidate value counts per site and column."""
    from_registry = col("last_seen_source") == REGISTRY_SOURCE
    candidate_values = (
        select_site_candidates(get_distinct_site_variants(records))
        .unpivot([SITE, "last_seen_source"], list(SITE_COLUMNS), "field_name", "value")
        .groupBy(SITE, "field_name", "value")
        .agg(
            F.max(from_registry).alias("in_registry"),
            F.max(~from_registry).alias("in_encounters"),
        )
    )
    has_value = isnotnull("value")
    return candidate_values.groupBy(SITE, "field_name").agg(
        preferred_min("value", col("in_registry")).alias("chosen_value"),
        source_label(F.max(when(has_value, col("in_registry")))).alias("chosen_source"),
        count_if(has_value & col("in_registry")).alias("registry_values"),
        count_if(has_value & col("in_encounters")).alias("encounter_values"),
        (count("value") > 1).alias("is_disputed"),
    )


def find_id_collisions(records: DataFrame) -> DataFrame:
    """Return site ids shared by multiple distinct normalized addresses, with the cause.

    The separator is not escaped in a site key, so moving a `|` between adjacent fields produces
    the same key. Different keys share an id only if the truncated hash collides.
    """
    addresses = (
        records.groupBy(*ADDRESS_FIELDS)
        .count()
        .groupBy(array(*site_key_parts()).alias("parts"))
        .agg(F.sum("count").alias("count"))
        .withColumn("key", array_join("parts", SITE_KEY_SEPARATOR))
    )
    site_id_stats = addresses.groupBy(hash_site_key("key").alias(SITE)).agg(
        count("*").alias("address_count"),
        F.sum("count").alias("record_count"),
        F.min("key").alias("joined_text"),
        when(F.min("key") == F.max("key"), "separator")
        .otherwise("hash")
        .alias("cause"),
    )
    return site_id_stats.filter(col("address_count") > 1)


def find_postal_conflicts(sites: DataFrame) -> DataFrame:
    """Return the materialized sites whose city and state are not their postal area's most common."""
    city = col("practice_city")
    state = col("practice_state")
    sites_with_postal = sites.filter(
        col("practice_postal").rlike(r"\A[0-9]{5}")
    ).select(SITE, substring("practice_postal", 1, 5).alias("postal_area"), city, state)
    city_state_counts = (
        sites_with_postal.filter((city != "") & (state != ""))
        .groupBy("postal_area", city, state)
        .count()
    )
    expected = (
        city_state_counts.groupBy("postal_area")
        .agg(first_by(-col("count"), city, state, "count").alias("winner"))
        .select(
            "postal_area",
            col("winner.practice_city").alias("expected_city"),
            col("winner.practice_state").alias("expected_state"),
            col("winner.count").alias("supporting_sites"),
        )
    )
    matches_expected = city.eqNullSafe(col("expected_city")) & state.eqNullSafe(
        col("expected_state")
    )
    return skew_join(
        sites_with_postal, expected, "postal_area", where=~matches_expected
    )


def site_field_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source of each mastered site field and whether it had conflicting values."""
    return explain_site_values(Inputs(spark, data_dir).records())


def site_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct addresses that were merged into one site because their ids collide."""
    return find_id_collisions(Inputs(spark, data_dir).records())


def postal_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sites whose city or state is missing or inconsistent with their postal area."""
    sites = master_sites(
        Inputs(spark, data_dir).records().withColumn("site_name", lit(""))
    )
    return find_postal_conflicts(
        materialize(
            sites.select(SITE, "practice_city", "practice_state", "practice_postal")
        )
    )
