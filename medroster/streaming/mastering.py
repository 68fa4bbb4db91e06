"""Streaming jobs that incrementally update providers, provider-site links and the flat view."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from medroster.functions.address import ADDRESS_FIELDS, has_address, site_id_of
from medroster.functions.aggregates import first_by
from medroster.functions.npi import is_valid_npi
from medroster.mastering.gold import flat_view
from medroster.mastering.keys import NPI, SITE
from medroster.mastering.links import (
    to_silver_links,
    count_links,
    fallback_index,
    link_method,
    select_link_records,
)
from medroster.mastering.providers import with_canonical_columns
from medroster.plans.incremental import ProviderStore, SiteStore
from medroster.session import run_concurrently
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder, overwrite
from medroster.sources.tables import KeyedTable, UpsertTable, staged_for
from medroster.streaming.job import LARGE_STATE_SETTINGS, StreamJob, upsert_updates
from medroster.streaming.replay import replay

BUCKETS = 8


class CurrentRegistry(StreamJob):
    """Maintains the latest registry record per provider, even if records arrive out of order."""

    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.providers = UpsertTable(spark, f"{job_dir}/current_registry", [NPI])

    def writer(self, registry: DataFrame) -> DataStreamWriter:
        attributes = {
            "provider_name": col("provider_name"),
            "primary_specialty": col("specialty"),
            "practice_name": col("site_name"),
            SITE: when(has_address(), site_id_of()),
        }
        candidates = registry.filter(is_valid_npi()).withColumns(attributes)

        def get_latest_value(name: str) -> Column:
            # Order by ingest time first, so an older value cannot fill a null in a newer load.
            return first_by(-unix_micros("ingest_ts"), isnull(name), name)[name].alias(
                name
            )

        latest_records = candidates.groupBy(col("npi").alias(NPI)).agg(
            *map(get_latest_value, attributes),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
        return upsert_updates(latest_records, self.providers)

    def result(self) -> DataFrame:
        return self.providers.read()


class LiveView(StreamJob):
    """Incrementally maintains the flat view to match a full build over all records so far.

    Each micro-batch rewrites only the view rows for new links and changed providers or sites, and
    reads only the hash buckets for those keys. Links are bucketed by provider and the view by site
    to support lookups by either key. `buckets` cannot change once `job_dir` is in use; choose it so
    that each view bucket holds roughly one task's worth of data.
    """

    def __init__(self, spark: SparkSession, job_dir: str, buckets: int = BUCKETS):
        super().__init__(spark, job_dir)
        self.providers = ProviderStore(spark, f"{job_dir}/provider_store", buckets)
        self.sites = SiteStore(spark, f"{job_dir}/site_store", buckets)
        self.links = KeyedTable(
            spark, f"{job_dir}/link_store", [NPI, SITE], NPI, buckets
        )
        self.view = UpsertTable(
            spark, f"{job_dir}/gold_view", [NPI, SITE], SITE, buckets
        )

    def writer(self, registry: DataFrame, encounters: DataFrame) -> DataStreamWriter:
        return registry.unionByName(encounters).writeStream.foreachBatch(self.store)

    def result(self) -> DataFrame:
        return self.view.read()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of records from both feeds. Idempotent."""
        link_keys = select_link_records(batch_df).select(NPI, SITE).distinct()
        merge_tasks = [
            partial(store.merge, batch_id, batch_df)
            for store in (self.providers, self.sites)
        ]
        run_concurrently(
            self.spark,
            [*merge_tasks, partial(self.links.insert_unseen, batch_id, link_keys)],
        )

        providers = self.providers.table
        sites = self.sites.table
        new_links = self.links.batch(batch_id)
        if not self.view.exists():
            self._show(batch_id, new_links, providers.read(), sites.read())
            return
        # Links share the provider table's bucketing, and the view shares the site table's.
        provider_links = self.links.lookup(
            providers.batch(batch_id), providers.buckets_of(batch_id)
        )
        site_rows = self.view.lookup(sites.batch(batch_id), sites.buckets_of(batch_id))
        affected_links = (
            new_links.unionByName(provider_links)
            .unionByName(site_rows.select(NPI, SITE))
            .distinct()
        )
        with staged_for(affected_links, providers, sites) as (
            links,
            [provider_buckets, site_buckets],
        ):
            self._show(
                batch_id,
                links,
                providers.covering(links.select(NPI), provider_buckets),
                sites.covering(links.select(SITE), site_buckets),
            )

    def _show(
        self, batch_id: int, links: DataFrame, providers: DataFrame, sites: DataFrame
    ) -> None:
        view_rows = flat_view(
            to_silver_links(links), with_canonical_columns(providers), sites
        )
        self.view.upsert(batch_id, view_rows)


class FallbackLinker(StreamJob):
    """Links encounters by NPI, falling back to address and name matching on a static registry."""

    def __init__(self, spark: SparkSession, job_dir: str, registry: DataFrame):
        super().__init__(spark, job_dir)
        self.index = overwrite(fallback_index(registry), f"{job_dir}/fallback_index")
        self.links = UpsertTable(spark, f"{job_dir}/links", [NPI, SITE])

    def writer(self, encounters: DataFrame) -> DataStreamWriter:
        return encounters.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        links = self.links.read()
        return links.select(NPI, SITE, link_method(), *links.columns[2:])

    def _store(self, encounters: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            F.sum("npi_encounters").alias("npi_encounters"),
            F.sum("address_encounters").alias("address_encounters"),
            F.min("first_linked_ts").alias("first_linked_ts"),
        ]
        self.links.merge(batch_id, count_links(encounters, self.index), agg_exprs)


def stream_registry_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the registry feed and return the latest record for each provider."""
    job = CurrentRegistry(spark, job_folder(spark, out_dir))
    return replay(job, Inputs(spark, data_dir).registry())


def stream_gold_view(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream both feeds and return the incrementally maintained flat view."""
    feeds = [
        feed.drop("patient_id", "encounter_ts")
        for feed in Inputs(spark, data_dir).feeds()
    ]
    return replay(LiveView(spark, job_folder(spark, out_dir)), *feeds)


def stream_fallback_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream encounters and return provider-site links with match method and encounter counts."""
    inputs = Inputs(spark, data_dir)
    return replay(
        FallbackLinker(spark, job_folder(spark, out_dir), inputs.registry()),
        inputs.encounters().select(
            "npi", "provider_name", *ADDRESS_FIELDS, "ingest_ts"
        ),
    )
