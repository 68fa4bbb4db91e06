"""Strength and duration of provider-site affiliations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    struct,
    substring,
    unix_micros,
    when,
)

from medroster.functions.address import ADDRESS_FIELDS
from medroster.functions.aggregates import first_by, most_frequent
from medroster.functions.dates import utc_date, utc_month
from medroster.functions.npi import has_valid_check_digit, is_valid_npi
from medroster.mastering.keys import NPI, SITE, standardize, filter_valid_keys
from medroster.operators.joins import skew_join
from medroster.sources.inputs import Inputs
from medroster.sources.storage import materialize


def compute_link_metrics(encounters: DataFrame) -> DataFrame:
    """Compute each link's visit, patient and active-day counts, visit share and primary flag.

    Duplicate visits count once. A provider's primary site is the one with the most visits, with
    ties broken by latest visit, then smallest site ID.
    """
    visits = (
        filter_valid_keys(encounters)
        .select(NPI, SITE, "patient_id", "encounter_ts")
        .distinct()
    )
    links = materialize(
        visits.groupBy(NPI, SITE).agg(
            count("*").alias("visit_count"),
            count_distinct("patient_id").alias("patient_count"),
            count_distinct(utc_date("encounter_ts")).alias("active_days"),
            F.max("encounter_ts").alias("last_encounter_ts"),
        )
    )
    latest_first = [isnull("last_encounter_ts"), -unix_micros("last_encounter_ts")]
    providers = links.groupBy(NPI).agg(
        F.sum("visit_count").alias("all_visits"),
        first_by(-col("visit_count"), *latest_first, SITE)[SITE].alias("primary_site"),
    )
    return skew_join(links, providers, NPI).select(
        *links.columns,
        (col("visit_count") / col("all_visits")).alias("visit_share"),
        (col(SITE) == col("primary_site")).alias("is_primary"),
    )


def sessionize_work_periods(encounters: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionize each provider's activity at a site, splitting on gaps over `max_gap_days`.

    The window runs over distinct days, so partition size is bounded by the date range regardless
    of encounter volume.
    """
    timestamped = filter_valid_keys(encounters.filter(isnotnull("encounter_ts")))
    days = timestamped.select(
        NPI, SITE, utc_date("encounter_ts").alias("day")
    ).distinct()
    link_window = Window.partitionBy(NPI, SITE).orderBy("day")
    within_max_gap = datediff("day", lag("day").over(link_window)) <= max_gap_days
    return (
        days.withColumn("starts_period", when(within_max_gap, 0).otherwise(1))
        .withColumn(
            "period_number", F.sum("starts_period").over(link_window).cast("int")
        )
        .groupBy(NPI, SITE, "period_number")
        .agg(
            F.min("day").alias("period_start"),
            F.max("day").alias("period_end"),
            count("*").alias("active_days"),
        )
    )


def roster_changes(encounters: DataFrame) -> DataFrame:
    """Count the providers who were active, joined or left, per site and month."""
    timestamped = filter_valid_keys(encounters.filter(isnotnull("encounter_ts")))
    active = timestamped.select(
        SITE, NPI, utc_month("encounter_ts").alias("month")
    ).distinct()
    # Also emit the month after each active month, to detect whether the provider stayed or left.
    months = active.select(
        SITE,
        NPI,
        posexplode(array("month", add_months("month", 1))).alias("ago", "roster_month"),
    )
    activity_flags = months.groupBy(SITE, "roster_month", NPI).agg(
        (F.min("ago") == 0).alias("now"), (F.max("ago") == 1).alias("before")
    )
    return activity_flags.groupBy(SITE, "roster_month").agg(
        count_if("now").alias("active_providers"),
        count_if(~col("before")).alias("joined_providers"),
        count_if(~col("now")).alias("left_providers"),
    )


def group_by_workplace(
    encounters: DataFrame, abbreviations: Mapping[str, str], min_patients: int
) -> DataFrame:
    """Group providers with a valid NPI check digit into practices by primary `workplace`.

    A workplace is a standardized street line and unit plus the ZIP code, or the city if the ZIP is
    missing. It qualifies if the provider saw at least `min_patients` there, and the one with the
    most patients is primary. This keeps typos and occasional visits from splitting a practice, and
    a shared NPI from merging practices. A provider with no qualifying workplace forms a solo
    practice. `practice_id` is the practice's smallest NPI.
    """
    address_variants = materialize(
        encounters.filter(is_valid_npi())
        .select(
            col("npi").alias(NPI),
            "patient_id",
            struct(*ADDRESS_FIELDS).alias("address"),
        )
        .distinct()
    )
    area = coalesce(substring("postal_code", 1, 5), "city")
    workplace = concat_ws(", ", concat_ws(" ", "line1", "line2"), area)
    workplace_lookup = standardize(
        address_variants.select("address.*"), abbreviations
    ).select(
        struct(*[col(f"raw_{name}").alias(name) for name in ADDRESS_FIELDS]).alias(
            "address"
        ),
        when(isnotnull("line1"), workplace).alias("workplace"),
    )
    is_eligible = isnotnull("workplace") & (col("patients") >= min_patients)
    providers = materialize(
        skew_join(address_variants, materialize(workplace_lookup), "address")
        .groupBy(NPI, "workplace")
        .agg(count_distinct("patient_id").alias("patients"))
        .groupBy(NPI)
        .agg(
            most_frequent("workplace", "patients", is_eligible).alias("workplace"),
            count_if(is_eligible).alias("site_count"),
        )
        .withColumn("practice", coalesce(concat(lit("at "), "workplace"), NPI))
    ).filter(has_valid_check_digit(NPI))
    practices = providers.groupBy("practice").agg(
        F.min(NPI).alias("practice_id"), count("*").alias("provider_count")
    )
    return skew_join(providers, practices, "practice").select(
        NPI, "practice_id", "provider_count", "site_count", "workplace"
    )


def affiliation_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity metrics for each provider-site link and flag primary sites."""
    return compute_link_metrics(Inputs(spark, data_dir).encounters())


def affiliation_periods(
    spark: SparkSession, data_dir: str, max_gap_days: int = 90
) -> DataFrame:
    """Return the date ranges during which each provider worked at each site."""
    return sessionize_work_periods(Inputs(spark, data_dir).encounters(), max_gap_days)


def site_monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly provider turnover for each site."""
    return roster_changes(Inputs(spark, data_dir).encounters())


def shared_practices(
    spark: SparkSession, data_dir: str, min_patients: int = 2
) -> DataFrame:
    """Group providers into practices by the standardized site where they see the most patients."""
    inputs = Inputs(spark, data_dir)
    return group_by_workplace(inputs.encounters(), inputs.abbreviations(), min_patients)
