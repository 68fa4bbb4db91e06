"""Site mastering: one row per practice site, with registry values taking precedence."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)

from medroster.functions.address import (
    ADDRESS_FIELDS,
    display_address,
    has_address,
    site_id_of,
)
from medroster.functions.aggregates import most_frequent, preferred_min, total
from medroster.functions.text import empty_to_null
from medroster.mastering.keys import SITE
from medroster.mastering.lineage import first_seen
from medroster.sources.feeds import ENCOUNTER_SOURCE, REGISTRY_SOURCE, source_label
from medroster.sources.inputs import Inputs

# Maps each published site column to its source record column.
SITE_COLUMNS = {
    "canonical_practice_name": "site_name",
    "practice_line1": "line1",
    "practice_line2": "line2",
    "practice_city": "city",
    "practice_state": "state",
    "practice_postal": "postal_code",
}


def get_distinct_site_variants(records: DataFrame) -> DataFrame:
    """Deduplicate site name and address variants per source so that each is hashed only once."""
    return records.select("from_registry", "site_name", *ADDRESS_FIELDS).distinct()


def select_site_candidates(records: DataFrame) -> DataFrame:
    """Select each record's candidate site values: the raw name and the display-format address."""
    candidate_values = {"site_name": col("site_name"), **display_address()}
    return records.select(
        site_id_of().alias(SITE),
        *[candidate_values[field].alias(name) for name, field in SITE_COLUMNS.items()],
        source_label().alias("last_seen_source"),
    )


def with_source_flags(candidates: DataFrame) -> DataFrame:
    """Flag values that came from the registry so that they keep precedence in later merges."""
    from_registry = col("last_seen_source") == REGISTRY_SOURCE
    return candidates.withColumns(
        {_origin(c): from_registry & isnotnull(c) for c in SITE_COLUMNS}
    )


@cache
def site_survivors() -> tuple[Column, ...]:
    """Return aggregates that merge flagged candidates, or previous results, into one row per site.

    Each column is resolved independently: the minimum registry value, or else the overall minimum.
    """
    return (
        *[preferred_min(name, col(_origin(name))).alias(name) for name in SITE_COLUMNS],
        F.max("last_seen_source").alias("last_seen_source"),
        *[F.max(_origin(name)).alias(_origin(name)) for name in SITE_COLUMNS],
    )


def apply_site_survivorship(variants: DataFrame, lineage: bool = False) -> DataFrame:
    """Merge site variants into one row per site id."""
    candidates = with_source_flags(select_site_candidates(variants))
    sites = candidates.groupBy(SITE).agg(*site_survivors(), *first_seen(lineage))
    return sites.drop(*map(_origin, SITE_COLUMNS))


def master_sites(records: DataFrame, lineage: bool = False) -> DataFrame:
    """Build the silver sites. All records without an address map to the empty site."""
    return apply_site_survivorship(get_distinct_site_variants(records), lineage)


def get_most_frequent_site_names(records: DataFrame) -> DataFrame:
    """Return the most frequent name for each site with an address.

    Encounter names are used only when the registry has no name for the site.
    """
    name_counts = (
        records.filter(has_address())
        .groupBy(
            site_id_of().alias(SITE),
            "from_registry",
            empty_to_null(trim("site_name")).alias("name"),
        )
        .agg(count("*").alias("votes"))
    )

    def get_top_name(condition: Column, source: str) -> Column:
        condition &= isnotnull("name")
        result = struct(
            most_frequent("name", "votes", condition).alias("canonical_practice_name"),
            lit(source).alias("name_source"),
            F.max(when(condition, col("votes"))).alias("winning_votes"),
            total("votes", condition).alias("total_votes"),
        )
        return when(bool_or(condition), result)

    top_name = coalesce(
        get_top_name(col("from_registry"), REGISTRY_SOURCE),
        get_top_name(~col("from_registry"), ENCOUNTER_SOURCE),
    )
    sites = (
        name_counts.groupBy(SITE).agg(top_name.alias("winner")).select(SITE, "winner.*")
    )
    return sites.fillna(0, ["winning_votes", "total_votes"])


def site_name_by_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose display names by frequency, so a rare misspelling is not picked for sorting first."""
    return get_most_frequent_site_names(Inputs(spark, data_dir).records())


def conform_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate rows for site mastering, one per source record."""
    return select_site_candidates(Inputs(spark, data_dir).records())


def _origin(column: str) -> str:
    return f"{column}_from_registry"
