"""Network coverage: provider counts by location and specialty."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, grouping, lit, when

from medroster.functions.address import EMPTY_SITE_ID
from medroster.functions.npi import is_valid_npi
from medroster.mastering.keys import NPI, SITE
from medroster.plans.canonical import derive_gold, write_silver
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder

# Rollup columns mapped to their summary level names, from coarsest to finest.
LEVELS = {
    "practice_state": "state",
    "practice_city": "city",
    "primary_specialty": "specialty",
}


def coverage_rollup(view: DataFrame) -> DataFrame:
    """Count links and distinct providers and sites by state, city and specialty, with subtotals."""
    level = lit("total")
    for column, name in LEVELS.items():
        level = when(grouping(column) == 0, name).otherwise(level)
    counts = (
        view.filter(is_valid_npi(NPI) & (col(SITE) != EMPTY_SITE_ID))
        .rollup(*LEVELS)
        .agg(
            level.alias("summary_level"),
            count_distinct(NPI).alias("provider_count"),
            count_distinct(SITE).alias("site_count"),
            count("*").alias("link_count"),
        )
    )
    return counts.select(
        "summary_level", *LEVELS, "provider_count", "site_count", "link_count"
    )


def specialty_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the specialty coverage report from the denormalized gold view."""
    silver = write_silver(Inputs(spark, data_dir).records(), job_folder(spark, out_dir))
    return coverage_rollup(derive_gold(silver, "gold_view"))
