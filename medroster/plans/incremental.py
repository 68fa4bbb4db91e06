"""Update the canonical tables incrementally by merging new records instead of rebuilding.

Each store processes one batch at a time, identified by a batch id. Earlier source rows are never
reread, and replaying a batch is a no-op. The streaming jobs use the same stores.
"""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnull, lit, struct, trunc, when

from medroster.functions.address import ADDRESS_FIELDS, site_id_of
from medroster.functions.dates import utc_date
from medroster.mastering import history
from medroster.mastering.gold import publish_providers, publish_sites
from medroster.mastering.keys import NPI, SITE
from medroster.mastering.links import select_link_records
from medroster.mastering.providers import (
    select_provider_candidates,
    provider_survivorship_aggs,
    with_canonical_columns,
)
from medroster.mastering.sites import (
    select_site_candidates,
    get_distinct_site_variants,
    site_survivors,
    with_source_flags,
)
from medroster.operators.joins import null_safe_join
from medroster.plans.canonical import DEFAULT_CUTOFF, split_loads
from medroster.sources.commits import BatchId
from medroster.sources.inputs import Inputs
from medroster.sources.loads import LoadLog
from medroster.sources.storage import job_folder
from medroster.sources.tables import KeyedTable, UpsertTable


class ProviderStore:
    """Stores mastered providers, keeping each source's provider name so either can be updated."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 0):
        self.table = UpsertTable(spark, path, [NPI], NPI if buckets else None, buckets)

    def merge(self, batch_id: BatchId, records: DataFrame) -> None:
        """Upsert a batch of records from either feed."""
        self.table.merge(
            batch_id, select_provider_candidates(records), provider_survivorship_aggs()
        )

    def gold(self, as_of: BatchId | None = None) -> DataFrame:
        """Return the gold providers as of batch `as_of`, defaulting to the latest."""
        return publish_providers(with_canonical_columns(self.table.read(as_of)))


class SiteStore:
    """Stores mastered sites, tracking each value's source so the registry keeps precedence."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 0):
        self.table = UpsertTable(
            spark, path, [SITE], SITE if buckets else None, buckets
        )

    def merge(self, batch_id: BatchId, records: DataFrame) -> None:
        """Upsert a batch of records from either feed."""
        candidates = with_source_flags(
            select_site_candidates(get_distinct_site_variants(records))
        )
        self.table.merge(batch_id, candidates, site_survivors())

    def gold(self, as_of: BatchId | None = None) -> DataFrame:
        """Return the gold sites as of batch `as_of`, defaulting to the latest."""
        return publish_sites(self.table.read(as_of))


class LinkStore:
    """Stores links with running encounter counts and first/last encounter times and batch dates."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, [NPI, SITE])

    def merge(
        self, batch_id: BatchId, encounters: DataFrame, is_recount: bool = False
    ) -> None:
        """Merge a batch idempotently. A recount is a full refresh including all prior encounters."""
        partial_aggs = select_link_records(encounters).select(
            NPI,
            SITE,
            lit(1).cast("bigint").alias("encounter_count"),
            col("encounter_ts").alias("first_encounter_ts"),
            col("encounter_ts").alias("last_encounter_ts"),
            _load_quarter().alias("first_batch"),
            _load_quarter().alias("last_batch"),
        )
        merge_aggs = [
            F.sum("encounter_count").alias("encounter_count"),
            F.min("first_encounter_ts").alias("first_encounter_ts"),
            F.max("last_encounter_ts").alias("last_encounter_ts"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        ]
        self.table.merge(batch_id, partial_aggs, merge_aggs, replace=is_recount)


class SiteKeyMap:
    """Maps each site to a stable surrogate key, a random UUID that does not reveal the address."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, [SITE])

    def load(self, load_number: int, records: DataFrame) -> None:
        """Assign a UUID to each new site, even if `load_number` has already been processed."""
        sites = (
            records.select(*ADDRESS_FIELDS).distinct().select(site_id_of().alias(SITE))
        )
        site_keys = sites.distinct().withColumns(
            {"site_uuid": F.uuid(), "first_load": lit(load_number)}
        )
        batch_id = uuid.uuid4().hex if self.table.has(load_number) else load_number
        self.table.insert_unseen(batch_id, site_keys)


class ProviderHistory:
    """Stores the SCD Type 2 history of provider names and specialties.

    Unchanged records are stored too, so a late-arriving record can split a version or merge two
    versions without deleting any rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, [NPI, history.START_TS])

    def merge(self, batch_id: BatchId, registry: DataFrame) -> None:
        """Merge a batch of registry records, closing and opening provider versions as needed."""
        values = history.extract_registry_values(registry)
        if self.table.has(batch_id) or not self.table.exists():
            self.table.upsert(batch_id, history.mark_versions(values))
            return
        with self.table.beside(values, on=[NPI]) as (incoming, existing):
            versioned = history.mark_versions(
                existing.select(*values.columns).unionByName(incoming)
            )
            self.table.upsert(batch_id, versioned.subtract(existing))

    def read(self) -> DataFrame:
        """Return one row per provider version."""
        return history.build_scd2_history(self.table.read())


def with_merge_action(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each row of `after` as inserted, updated or unchanged relative to `before`."""
    values = struct(*[name for name in after.columns if name not in keys])
    joined = null_safe_join(
        after, before.select(*keys, values.alias("_before")), keys, "left"
    )
    action = (
        when(isnull("_before"), "inserted")
        .when(equal_null("_before", values), "unchanged")
        .otherwise("updated")
    )
    return joined.select(*after.columns, action.alias("merge_action"))


def merge_providers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load providers as of `cutoff`, upsert later records, and return rows with `merge_action`."""
    store = ProviderStore(spark, f"{job_folder(spark, out_dir)}/provider_store")
    base_batch_id = _merge_base_and_increment(
        store, Inputs(spark, data_dir).records(), cutoff
    )
    return with_merge_action(store.gold(as_of=base_batch_id), store.gold(), [NPI])


def merge_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load sites as of `cutoff`, upsert later records, and return rows with `merge_action`."""
    store = SiteStore(spark, f"{job_folder(spark, out_dir)}/site_store")
    base_batch_id = _merge_base_and_increment(
        store, Inputs(spark, data_dir).records(), cutoff
    )
    return with_merge_action(store.gold(as_of=base_batch_id), store.gold(), [SITE])


def merge_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge encounters into the link table, batched by ingest quarter.

    The last batch is replayed to simulate a scheduler retry and is not double-counted. A rerun with
    the same output directory merges newly arrived records, even within the same quarter.
    """
    encounters = Inputs(spark, data_dir).encounters()
    folder = job_folder(spark, out_dir)
    store = LinkStore(spark, f"{folder}/link_store")
    for batch in LoadLog(spark, f"{folder}/link_loads").batches(
        encounters, _load_quarter()
    ):
        merge_batch = partial(
            store.merge, batch.number, encounters.filter(batch.holds), batch.is_recount
        )
        merge_batch()
    merge_batch()
    return store.table.read()


def site_surrogate_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Assign site UUIDs in two loads split at `cutoff`, returning current and first-load UUIDs.

    A rerun with the same output directory preserves all UUIDs and adds new sites to the second load.
    """
    key_map = SiteKeyMap(spark, f"{job_folder(spark, out_dir)}/site_key_map")
    records = Inputs(spark, data_dir).records()
    if not key_map.table.has(1):
        base_records, records = split_loads(records, cutoff)
        key_map.load(1, base_records)
    key_map.load(2, records)
    previous = key_map.table.read(as_of=1).select(
        SITE, col("site_uuid").alias("previous_uuid")
    )
    return key_map.table.read().join(previous, SITE, "left")


def scd2_providers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2025-07-01",
) -> DataFrame:
    """Build the SCD Type 2 provider history up to `cutoff`, then merge in the later records."""
    store = ProviderHistory(spark, f"{job_folder(spark, out_dir)}/provider_history")
    _merge_base_and_increment(store, Inputs(spark, data_dir).registry(), cutoff)
    return store.read()


def _merge_base_and_increment(
    store: ProviderStore | SiteStore | ProviderHistory, records: DataFrame, cutoff: str
) -> BatchId:
    """Load the records before `cutoff` once, merge the rest, and return the base batch id.

    These stores are idempotent per record, so a rerun with the same output directory merges all
    records as its increment. This picks up new arrivals regardless of their timestamps.
    """
    base_batch_id = f"before {cutoff}"
    if not store.table.has(base_batch_id):
        base_records, records = split_loads(records, cutoff)
        store.merge(base_batch_id, base_records)
    store.merge(uuid.uuid4().hex, records)
    return base_batch_id


def _load_quarter() -> Column:
    return trunc(utc_date("ingest_ts"), "quarter")
