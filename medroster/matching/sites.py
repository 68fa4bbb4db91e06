"""Detect near-duplicate sites: different site IDs that refer to the same location."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    greatest,
    least,
    lit,
    regexp_extract_all,
    substring,
    substring_index,
)

from medroster.functions.address import ADDRESS_FIELDS, EMPTY_SITE_ID, site_key
from medroster.mastering.keys import STD_SITE, standardize
from medroster.operators.columns import compute_once
from medroster.operators.components import build_star_edges
from medroster.operators.edit_join import edit_distance_join
from medroster.operators.joins import skew_join
from medroster.operators.set_join import find_similar_pairs
from medroster.sources.inputs import Inputs
from medroster.sources.storage import materialize

# Street lines are compared only when postal area, house number and unit all match.
BLOCKING_KEY = ("postal_area", "house_number", "unit")


def get_standardized_addresses(
    records: DataFrame, abbreviations: Mapping[str, str]
) -> DataFrame:
    """Return each distinct non-blank standardized address with its site ID and `record_count`."""
    return (
        standardize(records, abbreviations)
        .groupBy(STD_SITE, *ADDRESS_FIELDS)
        .agg(F.sum("record_count").alias("record_count"))
        .filter(col(STD_SITE) != EMPTY_SITE_ID)
    )


def find_near_duplicate_pairs(addresses: DataFrame) -> DataFrame:
    """Return pairs of sites with the same blocking key and similar street lines.

    `addresses` should be standardized and materialized.
    """
    keyed = _extract_blocking_keys(addresses)
    street_matches = _find_similar_street_lines(keyed)
    left, right = [
        keyed.withColumnsRenamed({"line1": f"line1_{side}", STD_SITE: side})
        for side in ("a", "b")
    ]
    with_left = skew_join(left, street_matches, [*BLOCKING_KEY, "line1_a"])
    pairs = skew_join(
        with_left, right, [*BLOCKING_KEY, "line1_b"], keys_like=right, paired=True
    )
    return (
        pairs.filter(col("a") != col("b"))
        .groupBy(
            least("a", "b").alias("site_id_a"), greatest("a", "b").alias("site_id_b")
        )
        .agg(F.min("distance").alias("distance"))
    )


def build_near_duplicate_edges(addresses: DataFrame) -> DataFrame:
    """Build a sparse edge list `a`, `b` with the same connectivity as `find_near_duplicate_pairs`.

    Within a block, sites with identical street lines form a star. Only its center is linked to
    similar street lines, which greatly reduces the edge count.
    """
    keyed = _extract_blocking_keys(addresses)
    fuzzy_edges = (
        _find_similar_street_lines(keyed).select("anchor_a", "anchor_b").toDF("a", "b")
    )
    return build_star_edges(keyed, [*BLOCKING_KEY, "line1"], STD_SITE).unionByName(
        fuzzy_edges
    )


def find_similar_address_pairs(addresses: DataFrame, threshold: float) -> DataFrame:
    """Match pairs of standardized addresses by trigram similarity across all fields."""
    texts = (
        addresses.dropna(subset="line1")
        .select(STD_SITE, site_key().alias("text"))
        .distinct()
    )
    trigram_sets = compute_once(texts, {"items": trigrams(col("text"))})
    pairs = find_similar_pairs(
        trigram_sets.select(col(STD_SITE).alias("id"), "items"), threshold
    )
    return pairs.toDF("site_id_a", "site_id_b", "similarity")


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams in `text`."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(.{3}))."), 1))


def fuzzy_site_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate site pairs caused by a typo, a ZIP+4 extension or an incorrect city."""
    inputs = Inputs(spark, data_dir)
    addresses = get_standardized_addresses(inputs.records(), inputs.abbreviations())
    return find_near_duplicate_pairs(materialize(addresses))


def approx_similar_sites(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find near-duplicate sites even when the house number or postal code is wrong or missing."""
    inputs = Inputs(spark, data_dir)
    addresses = standardize(inputs.records(), inputs.abbreviations())
    return find_similar_address_pairs(addresses, threshold)


def _extract_blocking_keys(addresses: DataFrame) -> DataFrame:
    return addresses.dropna(subset=["line1", "postal_code"]).select(
        substring("postal_code", 1, 5).alias("postal_area"),
        substring_index("line1", " ", 1).alias("house_number"),
        coalesce("line2", lit("")).alias("unit"),
        "line1",
        STD_SITE,
    )


def _find_similar_street_lines(keyed_sites: DataFrame) -> DataFrame:
    """Return street line pairs within edit distance 2 in each block, including self-pairs.

    Each street line carries its minimum site ID as its anchor.
    """
    spellings = materialize(
        keyed_sites.groupBy(*BLOCKING_KEY, "line1").agg(F.min(STD_SITE).alias("anchor"))
    )
    left, right = [
        spellings.withColumnsRenamed(
            {"line1": f"line1_{side}", "anchor": f"anchor_{side}"}
        )
        for side in ("a", "b")
    ]
    pairs = edit_distance_join(left, right, BLOCKING_KEY, ("line1_a", "line1_b"))
    return pairs.filter(col("line1_a") <= col("line1_b"))
