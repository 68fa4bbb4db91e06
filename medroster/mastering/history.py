"""Provider change history across registry deliveries.

Rows are aggregated to one per provider and delivery before any window function runs, so window
partition size is bounded by the number of deliveries, however many rows an NPI has.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, equal_null, isnull, lag, struct, when

from medroster.functions.address import EMPTY_SITE_ID
from medroster.functions.npi import is_valid_npi
from medroster.mastering.gold import PROVIDER_COLUMNS
from medroster.mastering.keys import NPI, STD_SITE, standardize
from medroster.operators.joins import skew_join
from medroster.sources.inputs import Inputs

START_TS = "record_start_ts"
END_TS = "record_end_ts"


def extract_registry_values(registry: DataFrame) -> DataFrame:
    """Select the name, specialty and delivery time of each registry record with a valid NPI."""
    return registry.filter(is_valid_npi()).select(
        col("npi").alias(NPI),
        col("provider_name").alias("canonical_provider_name"),
        col("specialty").alias("primary_specialty"),
        col("ingest_ts").alias(START_TS),
    )


def mark_versions(registry_values: DataFrame) -> DataFrame:
    """Return one snapshot per provider and delivery, with a new-version flag and version end time."""
    snapshots = registry_values.groupBy(NPI, START_TS).agg(
        *[F.min(c).alias(c) for c in PROVIDER_COLUMNS]
    )
    attributes = struct(*PROVIDER_COLUMNS)
    provider_window = Window.partitionBy(NPI)
    later_rows_window = provider_window.orderBy(desc(START_TS)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = snapshots.withColumn(
        "opens_version",
        ~equal_null(
            attributes, lag(attributes).over(provider_window.orderBy(START_TS))
        ),
    )
    return flagged.withColumn(
        END_TS, F.min(when(col("opens_version"), col(START_TS))).over(later_rows_window)
    )


def build_scd2_history(snapshots: DataFrame) -> DataFrame:
    """Build contiguous SCD Type 2 versions from `mark_versions` output; the latest is open-ended."""
    return snapshots.filter("opens_version").select(
        NPI, *PROVIDER_COLUMNS, START_TS, END_TS, isnull(END_TS).alias("is_current")
    )


def join_version_as_of(encounters: DataFrame, history: DataFrame) -> DataFrame:
    """Left-join each encounter to the provider version in effect at the encounter time."""
    visits = encounters.select(
        col("patient_id").alias("internal_patient_id"),
        col("npi").alias("treating_provider_npi"),
        "encounter_ts",
    )
    versions = history.select(
        col(NPI).alias("treating_provider_npi"), *PROVIDER_COLUMNS, START_TS, END_TS
    )
    encounter_ts = col("encounter_ts")
    is_effective = (col(START_TS) <= encounter_ts) & (
        isnull(END_TS) | (encounter_ts < col(END_TS))
    )
    return skew_join(
        visits, versions, "treating_provider_npi", "left", where=is_effective
    ).drop(END_TS)


def address_changes(registry: DataFrame, abbreviations: Mapping[str, str]) -> DataFrame:
    """Return the deliveries in which a provider's standardized address changed."""
    addresses = standardize(
        registry.filter(is_valid_npi()),
        abbreviations,
        by=[col("npi").alias(NPI), "ingest_ts"],
    )
    sites = (
        addresses.filter(col(STD_SITE) != EMPTY_SITE_ID)
        .groupBy(NPI, col("ingest_ts").alias("moved_ts"))
        .agg(F.min(STD_SITE).alias("to_site_id"))
    )
    provider_window = Window.partitionBy(NPI).orderBy("moved_ts")
    first_seen_ts = F.min("moved_ts").over(Window.partitionBy(NPI, "to_site_id"))
    transitions = sites.select(
        NPI,
        "moved_ts",
        lag("moved_ts").over(provider_window).alias("previous_ts"),
        lag("to_site_id").over(provider_window).alias("from_site_id"),
        "to_site_id",
        (first_seen_ts < col("moved_ts")).alias("is_return"),
    )
    return transitions.filter(col("from_site_id") != col("to_site_id"))


def encounters_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters with the provider's registry name and specialty as of the encounter time."""
    registry, encounters = Inputs(spark, data_dir).feeds()
    return join_version_as_of(
        encounters, build_scd2_history(mark_versions(extract_registry_values(registry)))
    )


def provider_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered address changes, ignoring differences in case, spacing or abbreviation."""
    inputs = Inputs(spark, data_dir)
    return address_changes(inputs.registry(), inputs.abbreviations())
