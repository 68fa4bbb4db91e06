"""Encounter-to-provider linkage metrics and review queues for data stewards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    isnotnull,
    isnull,
    least,
    lit,
    right,
    row_number,
    sha2,
    when,
)

from medroster.functions.address import EMPTY_SITE_ID, site_id_of
from medroster.functions.aggregates import total
from medroster.functions.dates import utc_month
from medroster.functions.names import name_key_of
from medroster.functions.npi import is_valid_npi
from medroster.functions.text import empty_to_null, trim_upper
from medroster.mastering.keys import NPI, SITE
from medroster.mastering.links import (
    fallback_index,
    filter_missing_valid_npi,
    link_with_fallback,
)
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder, materialize, overwrite


def compute_link_rates(encounters: DataFrame, index: DataFrame) -> DataFrame:
    """Count encounters by link method and compute the link rate, per month and state."""
    needs_fallback = ~is_valid_npi()
    # Encounters with a valid NPI get a null site id, so they aggregate to one row per month and state.
    counts = encounters.groupBy(
        utc_month("encounter_ts").alias("encounter_month"),
        empty_to_null(trim_upper("state")).alias("state"),
        when(needs_fallback, site_id_of()).alias(SITE),
        when(needs_fallback, name_key_of()).alias("name_key"),
    ).count()
    linked_by_npi = isnull(SITE)
    linked_by_address = isnotnull("candidate_npi")
    return (
        counts.join(index, [SITE, "name_key"], "left")
        .groupBy("encounter_month", "state")
        .agg(
            total("count").alias("encounter_count"),
            total("count", linked_by_npi).alias("npi_count"),
            total("count", linked_by_address).alias("address_count"),
            total("count", ~linked_by_npi & ~linked_by_address).alias("unlinked_count"),
            (total("count", linked_by_npi | linked_by_address) / total("count")).alias(
                "link_rate"
            ),
        )
    )


def summarize_unlinked_encounters(encounters: DataFrame, index: DataFrame) -> DataFrame:
    """Aggregate unlinked encounters by site and name key, with the reason linking failed."""
    groups = (
        filter_missing_valid_npi(encounters)
        .groupBy(SITE, "name_key")
        .agg(
            count("*").alias("encounter_count"),
            count_distinct("patient_id").alias("patient_count"),
            F.max("encounter_ts").alias("last_encounter_ts"),
        )
    )
    reason = (
        when(col(SITE) == EMPTY_SITE_ID, "no_address")
        .when(isnull("name_key"), "no_name")
        .when(col("is_listed"), "ambiguous")
        .otherwise("no_candidate")
    )
    return (
        groups.join(
            index.withColumn("is_listed", lit(True)), [SITE, "name_key"], "left"
        )
        .filter(isnull("candidate_npi"))
        .select(SITE, "name_key", reason.alias("reason"), *groups.columns[2:])
    )


def sample_links(links: DataFrame, per_method: int, seed: str) -> DataFrame:
    """Sample the materialized `links`, stratified by link method, and add sampling weights.

    Each stratum keeps the lowest hashes of link key and seed, so the sample is deterministic.
    """
    hashed = links.withColumn("ticket", sha2(concat_ws("|", lit(seed), NPI, SITE), 256))

    def keep_lowest_hashes(df: DataFrame, *partition_columns: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_columns).orderBy("ticket")
        )
        return df.withColumn("sample_rank", rank).filter(
            col("sample_rank") <= per_method
        )

    # Take the top N within 256 shards first to bound the rows per method in the final ranking.
    sharded = hashed.withColumn("shard", right("ticket", lit(2)))
    sampled = keep_lowest_hashes(
        keep_lowest_hashes(sharded, "link_method", "shard"), "link_method"
    )
    strata = links.groupBy("link_method").agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(per_method))
    return sampled.join(strata, "link_method").select(
        NPI,
        SITE,
        "link_method",
        "sample_rank",
        "stratum_size",
        weight.alias("sample_weight"),
    )


def link_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report encounters linked by NPI, linked by address and unlinked, per month and state."""
    registry, encounters = Inputs(spark, data_dir).feeds()
    return compute_link_rates(encounters, fallback_index(registry))


def unlinked_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the stewards' review queue of encounters that cannot be linked by NPI or address."""
    registry, encounters = Inputs(spark, data_dir).feeds()
    queue = summarize_unlinked_encounters(encounters, fallback_index(registry))
    return overwrite(queue, f"{job_folder(spark, out_dir)}/unlinked_queue")


def link_review_sample(
    spark: SparkSession, data_dir: str, per_method: int = 200, seed: str = "audit1"
) -> DataFrame:
    """Return a deterministic sample of links per method, for stewards to measure precision."""
    links = materialize(link_with_fallback(*Inputs(spark, data_dir).feeds()))
    return sample_links(links, per_method, seed)
