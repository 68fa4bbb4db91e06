"""Source and date lineage for records and entities. Nothing here depends on the system clock."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    inline,
    isnotnull,
    lit,
    shiftright,
    struct,
    unix_date,
)

from medroster.functions.dates import utc_date
from medroster.mastering.keys import NPI, SITE, with_keys
from medroster.sources.feeds import source_label
from medroster.sources.inputs import Inputs

ENTITY_KEY = ("entity_type", NPI, SITE)
SEEN_COLUMNS = ("first_seen_source", "last_seen_source")


def first_seen(enabled: bool) -> list[Column]:
    """Return the `first_seen_source` aggregate for one day's candidates, or `[]` if disabled.

    Within a day the patient system is treated as earlier, and its label sorts first.
    """
    return [F.min("last_seen_source").alias("first_seen_source")] if enabled else []


def with_lineage_columns(records: DataFrame) -> DataFrame:
    """Add record-level lineage columns: the record's source and ingest date."""
    return records.withColumns(
        {
            "first_seen_source": source_label(),
            "last_seen_source": source_label(),
            "ingest_date": utc_date("ingest_ts").cast("string"),
        }
    )


def with_audit_columns(
    df: DataFrame, ingest_date: str | None, build_id: str
) -> DataFrame:
    """Add audit columns identifying the run that wrote each row."""
    date_literal = lit(ingest_date).cast("string")
    return df.withColumns({"ingest_date": date_literal, "build_id": lit(build_id)})


def entity_lineage(records: DataFrame) -> DataFrame:
    """Compute the first-seen and last-seen source and date for each provider, site and link.

    Within a day, the patient system is treated as earlier than the registry.
    """
    # Pack date and source into one integer so both aggregations stay hash-based, not sort-based.
    packed_date_source = unix_date(utc_date("ingest_ts")) * 2 + col(
        "from_registry"
    ).cast("int")
    pairs = (
        with_keys(records)
        .groupBy(NPI, SITE, "from_registry")
        .agg(
            F.min(packed_date_source).alias("first"),
            F.max(packed_date_source).alias("last"),
        )
    )
    entities = _explode_entities(pairs, "first", "last").groupBy(*ENTITY_KEY)

    def unpack(bound: str) -> list[Column]:
        source_bit = col(bound).bitwiseAND(1)
        return [
            source_label(source_bit == 1).alias(f"{bound}_seen_source"),
            date_from_unix_date(shiftright(bound, 1)).alias(f"{bound}_seen_date"),
        ]

    entity_bounds = entities.agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return entity_bounds.select(*ENTITY_KEY, *unpack("first"), *unpack("last"))


def with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider and lineage columns of every source record."""
    return with_lineage_columns(Inputs(spark, data_dir).records()).select(
        col("npi").alias(NPI),
        "provider_name",
        "first_seen_source",
        "last_seen_source",
        "ingest_date",
    )


def lineage_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first-seen and last-seen source and date for each provider, site and link."""
    return entity_lineage(Inputs(spark, data_dir).records())


def last_seen_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's source as recorded in the canonical tables, preferring the registry."""
    pairs = with_keys(Inputs(spark, data_dir).records()).select(
        NPI, SITE, "from_registry"
    )
    return (
        _explode_entities(pairs.distinct(), "from_registry")
        .groupBy(*ENTITY_KEY)
        .agg(source_label(F.max("from_registry")).alias("last_seen_source"))
    )


def _explode_entities(pairs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each provider-site pair into a row for each provider, site and link it identifies."""
    null_key = lit(None).cast("string")
    has_npi = isnotnull(NPI)

    def build_entity(
        entity_type: str, npi: Column, site: Column, is_present: Column
    ) -> Column:
        key_columns = [
            lit(entity_type).alias("entity_type"),
            npi.alias(NPI),
            site.alias(SITE),
        ]
        return struct(*key_columns, is_present.alias("sighted"))

    entities = array(
        build_entity("provider", col(NPI), null_key, has_npi),
        build_entity("site", null_key, col(SITE), lit(True)),
        build_entity("link", col(NPI), col(SITE), has_npi & ~col("from_registry")),
    )
    return pairs.select(inline(entities), *passthrough_columns).filter("sighted")
