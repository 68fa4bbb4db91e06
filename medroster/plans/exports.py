"""Export the gold tables as CSV and JSON for tools that do not read Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    left,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from medroster.functions.address import EMPTY_SITE_ID
from medroster.functions.npi import is_valid_npi
from medroster.mastering.gold import PROVIDER_COLUMNS
from medroster.mastering.keys import NPI, SITE
from medroster.mastering.sites import SITE_COLUMNS
from medroster.operators.hot_keys import estimate_salt_buckets
from medroster.operators.joins import skew_join
from medroster.operators.sequence import with_row_index
from medroster.plans.canonical import derive_gold, write_silver
from medroster.sources.csv_files import read_csv, write_csv
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder, materialize

# Length of the site id prefix used to bucket a skewed provider's sites for row numbering.
BUCKET_PREFIX_LENGTH = 3


def build_directory_documents(
    providers: DataFrame, sites: DataFrame, links: DataFrame
) -> DataFrame:
    """Return one row per provider with a valid NPI, listing non-placeholder sites sorted by id.

    Each document contains distinct sites, so its size does not depend on the provider's encounter
    count. Use `build_directory_pages` instead if an NPI is linked to a very large number of sites.
    """
    site_lists = _collect_site_lists(_filter_valid_links(links), sites)
    site_array = coalesce("sites", array())
    return (
        providers.filter(is_valid_npi(NPI))
        .join(site_lists, NPI, "left")
        .select(
            NPI,
            *PROVIDER_COLUMNS,
            size(site_array).alias("site_count"),
            site_array.alias("sites"),
        )
    )


def build_directory_pages(
    providers: DataFrame, sites: DataFrame, links: DataFrame, page_size: int
) -> DataFrame:
    """Return the `build_directory_documents` rows as numbered pages of at most `page_size` sites.

    A provider's pages cover the full site list in order, without collecting it in a single task.
    A provider with no sites gets one empty page.
    """
    links = _filter_valid_links(links)
    salt_buckets = estimate_salt_buckets(links, [NPI])
    prefix_len = (
        lit(0)
        if salt_buckets is None
        else when(salt_buckets > 1, BUCKET_PREFIX_LENGTH).otherwise(0)
    )
    bucketed_links = links.withColumn("lane", left(SITE, prefix_len))
    page = (floor(col("position") / page_size) + 1).cast("int").alias("page")
    indexed_links = with_row_index(bucketed_links, NPI, [SITE], "lane", "position")
    paginated_links = materialize(indexed_links.select(NPI, page, SITE))

    site_count = coalesce("count", lit(0)).cast("int")
    page_count = greatest(ceil(site_count / page_size), lit(1)).cast("int")
    return (
        providers.filter(is_valid_npi(NPI))
        .join(links.groupBy(NPI).count(), NPI, "left")
        .withColumns({"site_count": site_count, "page_count": page_count})
        .withColumn("page", explode(sequence(lit(1), "page_count")))
        .join(_collect_site_lists(paginated_links, sites), [NPI, "page"], "left")
        .withColumn("sites", coalesce("sites", array()))
        .select(NPI, *PROVIDER_COLUMNS, "site_count", "page", "page_count", "sites")
    )


def export_view_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the flat view as CSV for BI tools and return the data read back from the files."""
    folder = job_folder(spark, out_dir)
    view = derive_gold(
        write_silver(Inputs(spark, data_dir).records(), folder), "gold_view"
    )
    write_csv(view, f"{folder}/gold_view_csv")
    return read_csv(spark, f"{folder}/gold_view_csv", view.columns)


def provider_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export and return one nested JSON document per provider for directory applications."""
    folder = job_folder(spark, out_dir)
    documents = build_directory_documents(
        *_build_gold_entities(Inputs(spark, data_dir), folder)
    )
    return _export_json(documents, f"{folder}/provider_directory")


def provider_directory_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, page_size: int = 100
) -> DataFrame:
    """Export the complete provider directory as JSON pages of at most `page_size` sites."""
    folder = job_folder(spark, out_dir)
    pages = build_directory_pages(
        *_build_gold_entities(Inputs(spark, data_dir), folder), page_size
    )
    return _export_json(pages, f"{folder}/provider_directory_pages")


def _filter_valid_links(links: DataFrame) -> DataFrame:
    return links.filter(is_valid_npi(NPI) & (col(SITE) != EMPTY_SITE_ID)).select(
        NPI, SITE
    )


def _collect_site_lists(links: DataFrame, sites: DataFrame) -> DataFrame:
    """Collect a sorted `sites` array, grouping by every link column except the site id."""
    return (
        skew_join(links, sites.select(SITE, *SITE_COLUMNS), SITE)
        .groupBy(*links.drop(SITE).columns)
        .agg(sort_array(collect_list(struct(SITE, *SITE_COLUMNS))).alias("sites"))
    )


def _build_gold_entities(inputs: Inputs, folder: str) -> list[DataFrame]:
    silver = write_silver(inputs.records(), folder)
    return [
        derive_gold(silver, name)
        for name in ("gold_providers", "gold_sites", "gold_xref")
    ]


def _export_json(documents: DataFrame, path: str) -> DataFrame:
    documents.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    reader = documents.sparkSession.read.schema(documents.schema)
    return reader.option("mode", "FAILFAST").json(path)
