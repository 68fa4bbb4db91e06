"""Declarative data quality checks. Each counts its failed rows without stopping other checks."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from medroster.functions.aggregates import total
from medroster.functions.npi import is_valid_npi
from medroster.mastering.keys import NPI, SITE
from medroster.plans.canonical import Tables, build_gold
from medroster.sources.feeds import (
    ENCOUNTER_SOURCE,
    ENCOUNTERS,
    FEEDS,
    REGISTRY,
    conform_both_feeds,
)
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder, overwrite


def check_rows(df: DataFrame, fail_conditions: Mapping[str, Column]) -> DataFrame:
    """Run row-level checks in one scan; `fail_conditions` maps check names to failure predicates."""
    results = [
        _build_check_result(name, count("*"), count_if(condition))
        for name, condition in fail_conditions.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


def check_unique(
    df: DataFrame,
    check_name: str,
    key_columns: Sequence[str],
    **fail_conditions: Column,
) -> DataFrame:
    """Check uniqueness, failing every row with a duplicate key. Keys containing a null are skipped.

    Row-level `fail_conditions` (see `check_rows`) are evaluated in the same scan.
    """
    is_duplicate = reduce(and_, map(isnotnull, key_columns)) & (col("count") > 1)
    return _summarize_group_checks(
        _count_groups(df, key_columns, fail_conditions),
        check_name,
        is_duplicate,
        fail_conditions,
    )


def check_exists(
    df: DataFrame,
    check_name: str,
    column: str,
    reference: DataFrame,
    **fail_conditions: Column,
) -> DataFrame:
    """Check a foreign key: each non-null `column` value must be in the single-column `reference`.

    Rows are pre-aggregated by value, so a hot key reaches the join only once. Row-level
    `fail_conditions` are evaluated in the same scan.
    """
    reference_keys = reference.toDF(column).distinct().withColumn("is_known", lit(True))
    counts = _count_groups(df, [column], fail_conditions).join(
        reference_keys, column, "left"
    )
    return _summarize_group_checks(
        counts, check_name, isnotnull(column) & isnull("is_known"), fail_conditions
    )


def count_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count nulls in `columns` (default: all) in one scan. A column passes if it has none."""
    checks = check_rows(df, {name: isnull(name) for name in columns or df.columns})
    return checks.select(
        col("check_name").alias("column_name"),
        col("failed_rows").alias("null_count"),
        "passed",
    )


def run_standard_checks(
    registry: DataFrame, encounters: DataFrame, gold: Tables
) -> DataFrame:
    """Run the post-build completeness, format, uniqueness and foreign key checks."""
    providers = gold["gold_providers"]
    sites = gold["gold_sites"]
    links = gold["gold_xref"]
    checks = [
        check_unique(
            registry,
            "registry_delivery_unique",
            ["npi", "ingest_ts"],
            registry_npi_valid=~is_valid_npi(),
        ),
        check_exists(
            encounters,
            "encounter_npi_registered",
            "treating_provider_npi",
            registry.select("npi"),
            encounter_patient_present=isnull("internal_patient_id"),
            encounter_source_constant=~col("source_system").eqNullSafe(
                ENCOUNTER_SOURCE
            ),
        ),
        check_unique(
            providers, "provider_key_unique", [NPI], provider_key_present=isnull(NPI)
        ),
        check_unique(sites, "site_key_unique", [SITE]),
        check_exists(links, "link_provider_exists", NPI, providers.select(NPI)),
        check_exists(links, "link_site_exists", SITE, sites.select(SITE)),
    ]
    return reduce(DataFrame.unionByName, checks)


def expect_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nulls in each column of both bronze tables, and whether the column is free of them."""
    inputs = Inputs(spark, data_dir)
    reports = [
        count_nulls(inputs.bronze(feed)).select(lit(feed.name).alias("table_name"), "*")
        for feed in FEEDS
    ]
    return reduce(DataFrame.unionByName, reports)


def expectations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the gold tables, run the standard checks over bronze and gold, and write the report."""
    inputs = Inputs(spark, data_dir)
    job_dir = job_folder(spark, out_dir)
    registry = inputs.bronze(REGISTRY)
    encounters = inputs.bronze(ENCOUNTERS)
    gold = build_gold(
        conform_both_feeds(registry, encounters),
        job_dir,
        ["gold_providers", "gold_sites", "gold_xref"],
    )
    return overwrite(
        run_standard_checks(registry, encounters, gold), f"{job_dir}/validation_report"
    )


def _count_groups(
    df: DataFrame, key_columns: Sequence[str], fail_conditions: Mapping[str, Column]
) -> DataFrame:
    failed_counts = [
        count_if(condition).alias(name) for name, condition in fail_conditions.items()
    ]
    return df.groupBy(*key_columns).agg(count("*").alias("count"), *failed_counts)


def _summarize_group_checks(
    groups: DataFrame,
    check_name: str,
    fail_condition: Column,
    row_checks: Iterable[str],
) -> DataFrame:
    """Summarize the group-level check `check_name` and the pre-aggregated `row_checks`."""
    failed_counts = {
        check_name: total("count", fail_condition),
        **{name: total(name) for name in row_checks},
    }
    results = [
        _build_check_result(name, total("count"), failed_count)
        for name, failed_count in failed_counts.items()
    ]
    return groups.agg(array(*results).alias("results")).select(inline("results"))


def _build_check_result(
    check_name: str, checked_count: Column, failed_count: Column
) -> Column:
    return struct(
        lit(check_name).alias("check_name"),
        checked_count.alias("checked_rows"),
        failed_count.alias("failed_rows"),
        (failed_count == 0).alias("passed"),
    )
