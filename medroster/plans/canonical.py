"""Build the silver and gold tables from bronze.

Each job writes its table under `out_dir` and returns the stored result. Gold is always built from
stored silver, so a gold table is always consistent with its upstream silver tables.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from medroster.functions.dates import utc_midnight
from medroster.mastering import gold
from medroster.mastering.keys import NPI, SITE
from medroster.mastering.lineage import with_audit_columns
from medroster.mastering.links import master_links
from medroster.mastering.providers import master_providers
from medroster.mastering.sites import master_sites
from medroster.session import run_concurrently
from medroster.sources.feeds import REGISTRY_SOURCE
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder, overwrite

Tables = Mapping[str, DataFrame]

SILVER_TABLES = {
    "silver_providers": master_providers,
    "silver_sites": master_sites,
    "silver_xref": master_links,
}

# Each gold table's transform and its silver input tables.
GOLD_TABLES = {
    "gold_providers": (gold.publish_providers, ["silver_providers"]),
    "gold_sites": (gold.publish_sites, ["silver_sites"]),
    "gold_xref": (gold.publish_links, ["silver_xref"]),
    "gold_view": (gold.flat_view, ["silver_xref", "silver_providers", "silver_sites"]),
}

# Default ingest date at which to split records in jobs that compare two snapshots.
DEFAULT_CUTOFF = "2025-10-01"


def split_loads(records: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split records into those ingested before the UTC date `cutoff` and those on or after it."""
    is_before_cutoff = col("ingest_ts") < lit(utc_midnight(cutoff))
    return records.filter(is_before_cutoff), records.filter(~is_before_cutoff)


def write_tables(spark: SparkSession, tables: Tables, folder: str) -> Tables:
    """Overwrite independent tables concurrently and return the stored tables."""
    writes = [partial(overwrite, df, f"{folder}/{name}") for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, writes)))


def write_silver(
    records: DataFrame, folder: str, names: Sequence[str] = tuple(SILVER_TABLES)
) -> Tables:
    """Build and write the named silver tables from the source records."""
    tables = {name: SILVER_TABLES[name](records) for name in names}
    return write_tables(records.sparkSession, tables, folder)


def derive_gold(silver: Tables, name: str) -> DataFrame:
    """Derive a gold table from its silver inputs without writing it."""
    transform, dependencies = GOLD_TABLES[name]
    return transform(*[silver[table] for table in dependencies])


def write_gold(
    silver: Tables, folder: str, names: Sequence[str] = tuple(GOLD_TABLES)
) -> Tables:
    """Build and write the named gold tables from the stored silver tables."""
    spark = next(iter(silver.values())).sparkSession
    return write_tables(
        spark, {name: derive_gold(silver, name) for name in names}, folder
    )


def build_gold(
    records: DataFrame, folder: str, names: Sequence[str] = tuple(GOLD_TABLES)
) -> Tables:
    """Build the named gold tables and only the silver tables they depend on."""
    dependencies = sorted({table for name in names for table in GOLD_TABLES[name][1]})
    return write_gold(write_silver(records, folder, dependencies), folder, names)


def count_tables(tables: Tables) -> DataFrame:
    """Return total, null-key and registry-sourced row counts for each canonical table."""

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        has_null_key = reduce(
            or_, [isnull(key) for key in (NPI, SITE) if key in df.columns]
        )
        source_col = (
            "source_system" if "source_system" in df.columns else "last_seen_source"
        )
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(has_null_key).alias("null_key_rows"),
            count_if(col(source_col) == REGISTRY_SOURCE).alias("registry_rows"),
        )

    return reduce(
        DataFrame.unionByName, [count_rows(*entry) for entry in tables.items()]
    )


def build_canonical(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all seven silver and gold tables from bronze and return their row counts."""
    folder = job_folder(spark, out_dir)
    silver = write_silver(Inputs(spark, data_dir).records(), folder)
    return count_tables({**silver, **write_gold(silver, folder)})


def silver_providers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one row per NPI from either source, with per-source and canonical provider names."""
    return _build_silver_table(
        "silver_providers", Inputs(spark, data_dir).records(), out_dir
    )


def silver_sites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one row per practice site from either source."""
    return _build_silver_table(
        "silver_sites", Inputs(spark, data_dir).records(), out_dir
    )


def silver_xref(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one row per provider-site pair found in the encounters."""
    return _build_silver_table(
        "silver_xref", Inputs(spark, data_dir).encounters(), out_dir
    )


def gold_providers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the gold provider table."""
    return _build_gold_table(
        "gold_providers", Inputs(spark, data_dir).records(), out_dir
    )


def gold_sites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the gold practice site table."""
    return _build_gold_table("gold_sites", Inputs(spark, data_dir).records(), out_dir)


def gold_xref(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the gold provider-site relationship table."""
    return _build_gold_table("gold_xref", Inputs(spark, data_dir).encounters(), out_dir)


def gold_view(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the denormalized provider-site view for BI tools and applications."""
    return _build_gold_table("gold_view", Inputs(spark, data_dir).records(), out_dir)


def view_join_providers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join links to providers only, for consumers that maintain their own site table."""
    silver = write_silver(
        Inputs(spark, data_dir).records(),
        job_folder(spark, out_dir),
        ["silver_xref", "silver_providers"],
    )
    return gold.join_providers(
        derive_gold(silver, "gold_xref"), silver["silver_providers"]
    )


def gold_view_audited(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ingest_date: str = "2026-04-01",
    build_id: str = "local-demo-001",
) -> DataFrame:
    """Build the flat view with ingest date and build id audit columns."""
    folder = job_folder(spark, out_dir)
    view = derive_gold(
        write_silver(Inputs(spark, data_dir).records(), folder), "gold_view"
    )
    return overwrite(
        with_audit_columns(view, ingest_date, build_id), f"{folder}/gold_view_audited"
    )


def gold_view_standardized(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the standardized flat view, which has fewer duplicate sites and no malformed NPIs."""
    inputs = Inputs(spark, data_dir)
    view = gold.standardized_view(inputs.records(), inputs.abbreviations())
    return overwrite(view, f"{job_folder(spark, out_dir)}/gold_view_standardized")


def gold_view_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build a change feed of view rows inserted or updated since the snapshot as of `cutoff`."""
    folder = job_folder(spark, out_dir)
    records = Inputs(spark, data_dir).records()
    baseline_records, _ = split_loads(records, cutoff)
    builds = [partial(write_silver, baseline_records, f"{folder}/previous")]
    builds += [partial(write_silver, records, folder)]
    before, after = [
        derive_gold(silver, "gold_view") for silver in run_concurrently(spark, builds)
    ]
    return overwrite(gold.view_changes(before, after), f"{folder}/gold_view_changes")


def _build_silver_table(
    name: str, records: DataFrame, out_dir: str | None
) -> DataFrame:
    return write_silver(records, job_folder(records.sparkSession, out_dir), [name])[
        name
    ]


def _build_gold_table(name: str, records: DataFrame, out_dir: str | None) -> DataFrame:
    return build_gold(records, job_folder(records.sparkSession, out_dir), [name])[name]
