"""Declared schemas of the registry and encounter feeds, and their common record schema."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from medroster.functions.address import ADDRESS_FIELDS

ADDRESS_TYPE = StructType([StructField(name, StringType()) for name in ADDRESS_FIELDS])

# Source system labels used in all lineage columns.
REGISTRY_SOURCE = "NPI Registry"
ENCOUNTER_SOURCE = "InternalPatientSystem"


class FeedError(ValueError):
    """Raised when input files or a bronze table do not match the feed definition."""


@dataclass(frozen=True)
class Feed:
    """A source of provider records.

    `fields` lists the fields of an input line in order. `roles` maps each conformed column to its
    source field. Fields listed in `optional` may be missing from a table.
    """

    name: str
    source: str
    lines_table: str
    fields: tuple[str, ...]
    roles: dict[str, str] = field(compare=False)
    optional: tuple[str, ...] = ()

    @property
    def bronze_table(self) -> str:
        """The name of the bronze table that stores the feed's valid records."""
        return f"bronze_{self.name}"

    @property
    def address(self) -> str:
        """The name of the address struct field."""
        return self.roles["address"]

    @property
    def schema(self) -> StructType:
        """The declared schema: all strings except the address and the encounter timestamp."""
        types = {
            self.address: ADDRESS_TYPE,
            self.roles.get("encounter_ts"): TimestampType(),
        }
        return StructType(
            [StructField(n, types.get(n, StringType())) for n in self.fields]
        )


REGISTRY = Feed(
    name="registry",
    source=REGISTRY_SOURCE,
    lines_table="registry_lines",
    fields=(
        "npi",
        "provider_name",
        "primary_specialty",
        "practice_name",
        "practice_address",
        "source_system",
    ),
    roles={
        "npi": "npi",
        "provider_name": "provider_name",
        "specialty": "primary_specialty",
        "site_name": "practice_name",
        "address": "practice_address",
    },
)

ENCOUNTERS = Feed(
    name="encounters",
    source=ENCOUNTER_SOURCE,
    lines_table="encounter_lines",
    fields=(
        "internal_patient_id",
        "treating_provider_npi",
        "treating_provider_name",
        "encounter_location_name",
        "encounter_location_address",
        "encounter_ts",
        "source_system",
        "treating_provider_specialty",
    ),
    roles={
        "npi": "treating_provider_npi",
        "provider_name": "treating_provider_name",
        "specialty": "treating_provider_specialty",
        "site_name": "encounter_location_name",
        "address": "encounter_location_address",
        "patient_id": "internal_patient_id",
        "encounter_ts": "encounter_ts",
    },
    optional=("treating_provider_specialty",),
)

FEEDS = (REGISTRY, ENCOUNTERS)


def require_columns(bronze_df: DataFrame, feed: Feed) -> None:
    """Raise `FeedError` listing every required column that is missing from the table, if any."""
    missing = [
        name for name in feed.fields if name not in (*bronze_df.columns, *feed.optional)
    ]
    if feed.address in bronze_df.columns:
        present = getattr(bronze_df.schema[feed.address].dataType, "names", ())
        missing += [
            f"{feed.address}.{name}" for name in ADDRESS_FIELDS if name not in present
        ]
    if missing:
        raise FeedError(
            f"The {feed.name} table lacks required columns: {', '.join(missing)}"
        )


def conform(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Conform a feed's bronze rows to the common record schema used by all mastering rules.

    A record has `from_registry`, `npi`, `provider_name`, `specialty`, `site_name`, the five address
    fields, `patient_id` and `encounter_ts`. Values are unchanged, and fields that the feed lacks
    are null. Spark prunes the columns that a rule does not use.

    `ingest_ts` is included only if the table has it. A rule that depends on ingestion time
    therefore fails when the column is missing, instead of silently skipping every row as null.
    """
    require_columns(bronze_df, feed)

    def build_expr(name: str, data_type: str = "string") -> str:
        source = feed.roles.get(name, name)
        return f"cast({source if source in bronze_df.columns else 'null'} AS {data_type}) AS {name}"

    return bronze_df.selectExpr(
        f"{feed == REGISTRY} AS from_registry",
        *[
            build_expr(name)
            for name in ("npi", "provider_name", "specialty", "site_name")
        ],
        *[
            f"cast({feed.address}.{name} AS string) AS {name}"
            for name in ADDRESS_FIELDS
        ],
        build_expr("patient_id"),
        build_expr("encounter_ts", "timestamp"),
        *(
            [build_expr("ingest_ts", "timestamp")]
            if "ingest_ts" in bronze_df.columns
            else []
        ),
    )


def conform_both_feeds(registry_df: DataFrame, encounters_df: DataFrame) -> DataFrame:
    """The records of both bronze tables, with `ingest_ts` if both have it."""
    if any("ingest_ts" not in df.columns for df in (registry_df, encounters_df)):
        registry_df, encounters_df = registry_df.drop("ingest_ts"), encounters_df.drop(
            "ingest_ts"
        )
    return conform(registry_df, REGISTRY).unionByName(
        conform(encounters_df, ENCOUNTERS)
    )


def source_label(from_registry: Column | str = "from_registry") -> Column:
    """Map the `from_registry` flag to the lineage label of the registry or the patient system."""
    flag = coalesce(from_registry)
    return when(flag, REGISTRY_SOURCE).when(~flag, ENCOUNTER_SOURCE)


def flatten_address(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Select the feed's declared fields, flattening the address struct into five columns."""
    return bronze_df.select(
        *[f"{n}.*" if n == feed.address else n for n in feed.fields]
    )
