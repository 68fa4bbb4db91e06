"""Approximate metrics from mergeable sketches, where exact results would shuffle every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from medroster.functions.address import has_address, site_id_of
from medroster.functions.dates import MICROS_PER_HOUR, micros_between, utc_month
from medroster.functions.names import name_key_of
from medroster.functions.npi import is_valid_npi
from medroster.mastering.keys import SITE
from medroster.operators.frequent import find_frequent_keys
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder, overwrite

OVERALL_LABEL = "all"

# HyperLogLog with 2^13 registers: at most 8 KB per sketch and a standard error near 1%.
HLL_PRECISION = 13

LAG_QUANTILES = {"lag_p50": 0.5, "lag_p90": 0.9, "lag_p99": 0.99}
# The relative rank error of a quantile estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def build_monthly_patient_sketches(encounters: DataFrame) -> DataFrame:
    """Build HLL sketches of patients by ingest month: per provider, per site and overall."""
    entity_ids = {
        "provider": when(is_valid_npi(), col("npi")),
        "site": when(has_address(), site_id_of()),
        "total": lit(OVERALL_LABEL),
    }
    patient_encounters = encounters.filter(isnotnull("patient_id")).select(
        utc_month("ingest_ts").alias("ingest_month"),
        # Hash the id so that empty strings are counted; the sketch would otherwise skip them.
        xxhash64("patient_id").alias("patient"),
        *[
            entity_id.alias(entity_type)
            for entity_type, entity_id in entity_ids.items()
        ],
    )
    return (
        patient_encounters.unpivot(
            ["ingest_month", "patient"], list(entity_ids), "entity_type", "entity_id"
        )
        .dropna(subset="entity_id")
        .groupBy("entity_type", "entity_id", "ingest_month")
        .agg(
            count("*").alias("encounter_count"),
            hll_sketch_agg("patient", HLL_PRECISION).alias("patients"),
        )
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate each entity's distinct patient count across all months in `sketches`."""
    return sketches.groupBy("entity_type", "entity_id").agg(
        F.sum("encounter_count").alias("encounter_count"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("patient_estimate"),
    )


def estimate_arrival_lag_quantiles(encounters: DataFrame) -> DataFrame:
    """Estimate quantiles of the hours from encounter to ingestion, per site and overall."""
    lag_hours = micros_between("encounter_ts", "ingest_ts") / MICROS_PER_HOUR
    quantiles = percentile_approx(
        lag_hours, list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    dated_encounters = encounters.filter(isnotnull("encounter_ts"))

    def summarize_lag(group_key: Column) -> DataFrame:
        return dated_encounters.groupBy(group_key.alias(SITE)).agg(
            count("*").alias("encounter_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(LAG_QUANTILES)],
        )

    return summarize_lag(site_id_of()).unionByName(summarize_lag(lit(OVERALL_LABEL)))


def approx_patient_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly patient sketches and estimate distinct patients per provider and site."""
    sketches = build_monthly_patient_sketches(Inputs(spark, data_dir).encounters())
    path = f"{job_folder(spark, out_dir)}/patient_summaries"
    return estimate_distinct_patients(
        overwrite(sketches, path, partition_by=["ingest_month"])
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag per site, to set late-data thresholds and find slow senders."""
    return estimate_arrival_lag_quantiles(Inputs(spark, data_dir).encounters())


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, one_in: int = 2_000
) -> DataFrame:
    """Find heavy-hitter NPIs, sites and names, which are probably shared and unsafe to match on."""
    keys = {"npi": col("npi"), "site": site_id_of(), "name": name_key_of()}
    return find_frequent_keys(Inputs(spark, data_dir).encounters(), keys, one_in).drop(
        "share"
    )
