"""Building-level rollups, using the analyst-facing `site_id` SQL function without line2."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from medroster.functions.address import EMPTY_SITE_ID, register_site_id
from medroster.functions.npi import is_valid_npi
from medroster.mastering.keys import NPI, SITE
from medroster.operators.joins import skew_join
from medroster.plans.canonical import build_gold
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder

_SITE_TO_BUILDING_SQL = f"""
    SELECT practice_site_id,
           site_id(practice_line1, practice_city, practice_state, practice_postal) AS building_id
    FROM {{sites}}
    WHERE practice_site_id <> '{EMPTY_SITE_ID}'
"""


def roll_up_buildings(sites: DataFrame, links: DataFrame) -> DataFrame:
    """Count sites, units, valid links and distinct providers per building."""
    register_site_id(sites.sparkSession)
    buildings = sites.sparkSession.sql(_SITE_TO_BUILDING_SQL, sites=sites)
    site_counts = buildings.groupBy("building_id").agg(
        count("*").alias("site_count"),
        count_if(col(SITE) != col("building_id")).alias("unit_count"),
    )
    link_counts = (
        skew_join(links.filter(is_valid_npi(NPI)).select(NPI, SITE), buildings, SITE)
        .groupBy("building_id")
        .agg(
            count("*").alias("link_count"), count_distinct(NPI).alias("provider_count")
        )
    )
    return site_counts.join(link_counts, "building_id", "left").fillna(0)


def sql_building_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll up published sites to buildings by calling `site_id` from SQL without line2."""
    records = Inputs(spark, data_dir).records()
    job_dir = job_folder(spark, out_dir)
    return roll_up_buildings(
        *build_gold(records, job_dir, ["gold_sites", "gold_xref"]).values()
    )
