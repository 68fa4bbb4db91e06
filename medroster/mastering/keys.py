"""Keys of the canonical model, and reports showing how they are derived from raw values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from medroster.functions.address import (
    ADDRESS_FIELDS,
    display_address,
    has_address,
    site_id_of,
    standard_address,
)
from medroster.functions.names import name_key_of
from medroster.functions.npi import has_valid_check_digit, is_valid_npi
from medroster.operators.columns import compute_once
from medroster.operators.joins import skew_join
from medroster.sources.feeds import source_label
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder, materialize, overwrite

NPI = "provider_npi"
SITE = "practice_site_id"
STD_SITE = "std_site_id"


def with_keys(records: DataFrame) -> DataFrame:
    """Add provider and site keys to each record without validating them."""
    return records.withColumns({NPI: col("npi"), SITE: site_id_of()})


def filter_valid_keys(records: DataFrame) -> DataFrame:
    """Keep records with a valid NPI and an address, and add their keys."""
    return with_keys(records.filter(is_valid_npi() & has_address()))


def standardize(
    records: DataFrame,
    abbreviations: Mapping[str, str],
    by: Sequence[Column | str] = (),
    count_first: bool = True,
) -> DataFrame:
    """Standardize addresses, returning one row with `record_count` per raw address and `by` group.

    The five address columns hold the standardized address and `std_site_id` holds its id. Raw
    fields are kept with a `raw_` prefix. Pre-aggregating runs the expensive cleaning once per
    address variant instead of once per record. With `count_first=False`, each record keeps its own
    row and there is no shuffle, which suits callers that then sum counts by standardized address.
    """
    raw_columns = [col(field).alias(f"raw_{field}") for field in ADDRESS_FIELDS]
    if count_first:
        variants = records.groupBy(*by, *raw_columns).agg(
            count("*").alias("record_count")
        )
    else:
        variants = records.select(
            *by, *raw_columns, lit(1).cast("bigint").alias("record_count")
        )
    standardized = compute_once(
        variants, standard_address(abbreviations, prefix="raw_")
    )
    return standardized.withColumn(STD_SITE, site_id_of())


def site_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw address with its stable practice site id."""
    addresses = Inputs(spark, data_dir).records().select(*ADDRESS_FIELDS).distinct()
    return addresses.withColumn(SITE, site_id_of())


def normalize_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw address with the trimmed, uppercase form used in mastered sites."""
    addresses = Inputs(spark, data_dir).records().select(*ADDRESS_FIELDS).distinct()
    return addresses.withColumns(
        {f"{f}_norm": normalized for f, normalized in display_address().items()}
    )


def normalize_address_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw address with its standardized form and the id its variants share."""
    inputs = Inputs(spark, data_dir)
    return standardize(inputs.records(), inputs.abbreviations()).select(
        *[col(f"raw_{field}").alias(field) for field in ADDRESS_FIELDS],
        *[
            col(field).alias(f"std_{field.removesuffix('_code')}")
            for field in ADDRESS_FIELDS
        ],
        STD_SITE,
    )


def map_site_ids(records: DataFrame, abbreviations: Mapping[str, str]) -> DataFrame:
    """Map published site ids to standardized ids, with the number of ids merged into each."""
    id_pairs = materialize(
        standardize(records, abbreviations)
        .groupBy(site_id_of("raw_").alias(SITE), STD_SITE)
        .agg(F.sum("record_count").alias("record_count"))
    )
    merged_counts = id_pairs.groupBy(STD_SITE).agg(count("*").alias("merged_id_count"))
    return skew_join(id_pairs, merged_counts, STD_SITE).withColumn(
        "id_changed", col(SITE) != col(STD_SITE)
    )


def site_id_crosswalk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the crosswalk that consumers use to migrate from published to standardized site ids."""
    inputs = Inputs(spark, data_dir)
    crosswalk = map_site_ids(inputs.records(), inputs.abbreviations())
    return overwrite(crosswalk, f"{job_folder(spark, out_dir)}/site_id_crosswalk")


def valid_npi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NPI values per source, flagging missing or malformed values and bad check digits."""
    npi_counts = (
        Inputs(spark, data_dir).records().groupBy("from_registry", "npi").count()
    )
    return npi_counts.select(
        source_label().alias("source"),
        "npi",
        col("count").alias("record_count"),
        is_valid_npi().alias("is_valid"),
        has_valid_check_digit().alias("check_digit_ok"),
    )


def name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct provider name with its match key."""
    names = (
        Inputs(spark, data_dir).records().select("provider_name").dropna().distinct()
    )
    return names.withColumn("name_key", name_key_of())
