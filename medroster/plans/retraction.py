"""Retract faulty loads from the gold tables without rereading the source rows."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from medroster.functions.address import ADDRESS_FIELDS, site_id_of
from medroster.functions.dates import utc_midnight, utc_month
from medroster.mastering import gold
from medroster.mastering.keys import NPI, SITE, with_keys
from medroster.mastering.links import to_silver_links, select_link_records
from medroster.mastering.providers import master_providers
from medroster.mastering.sites import master_sites
from medroster.operators.columns import rebalance_by
from medroster.operators.joins import null_safe_join
from medroster.plans.canonical import Tables
from medroster.plans.release import GoldReleases
from medroster.session import run_concurrently
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder, materialize, overwrite, write_table

_PROVIDER_SOURCE_COLUMNS = ("from_registry", "npi", "provider_name", "specialty")
_SITE_SOURCE_COLUMNS = ("from_registry", "site_name", *ADDRESS_FIELDS)


class _EntitySpec(NamedTuple):
    """A gold table's key, its claim extraction function, and its mastering rule."""

    key: tuple[str, ...]
    claims: Callable[[DataFrame], DataFrame]
    rule: Callable[[DataFrame], DataFrame]


_ENTITY_SPECS = {
    "gold_providers": _EntitySpec(
        (NPI,),
        lambda journal: _aggregate_load_spans(
            with_keys(journal), NPI, *_PROVIDER_SOURCE_COLUMNS
        ),
        lambda claims: gold.publish_providers(master_providers(claims)),
    ),
    "gold_sites": _EntitySpec(
        (SITE,),
        lambda journal: _aggregate_load_spans(
            journal, *_SITE_SOURCE_COLUMNS
        ).withColumn(SITE, site_id_of()),
        lambda claims: gold.publish_sites(master_sites(claims)),
    ),
    "gold_xref": _EntitySpec(
        (NPI, SITE),
        lambda journal: _aggregate_load_spans(select_link_records(journal), NPI, SITE),
        lambda pairs: gold.publish_links(to_silver_links(pairs)),
    ),
}


class RetractableGold:
    """The four gold tables, stored with the load-level lineage needed to retract loads.

    A claim is a distinct combination of source values for an entity. Each is stored once with its
    first and last load, and remains valid while either is not retracted. A journal of every load's
    source values covers the cases that these two loads cannot resolve.

    A retraction recomputes only the keys that may have lost a claim. Each state is published as a
    release, so an interrupted run leaves the previous one readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.releases = GoldReleases(spark, path)

    def store(self, records: DataFrame) -> None:
        """Fully rebuild the gold tables and their lineage from `records`."""
        lineage_dir = self.releases.staging_path("evidence")
        observation = Observation()
        # Store load times as integers: Spark's default Parquet timestamps prevent data skipping.
        load_micros = unix_micros("ingest_ts").alias("load")
        source_values = records.select(
            *sorted({*_PROVIDER_SOURCE_COLUMNS, *_SITE_SOURCE_COLUMNS}), load_micros
        )
        undated_count = count_if(isnull("load")).alias("undated")
        journal = overwrite(
            source_values.observe(observation, undated_count), f"{lineage_dir}/journal"
        )

        def build_table(name: str, spec: _EntitySpec) -> DataFrame:
            claims = spec.claims(journal).withColumn(
                "last_ts", timestamp_micros("last_load")
            )
            # Cluster files by month so that a retraction can skip files by their statistics.
            by_month = rebalance_by(claims, utc_month("last_ts")).drop("last_ts")
            return spec.rule(overwrite(by_month, f"{lineage_dir}/{name}"))

        self._release(
            build_table,
            evidence=lineage_dir,
            undated=observation.get["undated"],
            withdrawn=[],
        )

    def withdraw(self, start: datetime, end: datetime) -> None:
        """Retract the loads from `start` (inclusive) to `end` (exclusive). Idempotent."""
        manifest = self.releases.manifest()
        load_range = [start.isoformat(), end.isoformat()]
        if load_range in manifest["withdrawn"]:
            return
        lineage_dir = manifest["evidence"]
        undated_count = manifest["undated"]
        live_tables = self.releases.live()
        retracted_ranges = [*manifest["withdrawn"], load_range]
        endpoints_retracted = _is_in_ranges(
            retracted_ranges, "first_load"
        ) & _is_in_ranges(retracted_ranges, "last_load")

        def apply_retraction(name: str, spec: _EntitySpec) -> DataFrame:
            def read_journal_claims(condition: Column) -> DataFrame:
                return spec.claims(
                    self.spark.read.parquet(f"{lineage_dir}/journal").filter(condition)
                )

            claims = self.spark.read.parquet(f"{lineage_dir}/{name}")
            # A record without a load time contributes only until a retracted load contains its key.
            affected_claims = (
                read_journal_claims(_is_in_ranges([load_range]))
                if undated_count
                else claims.filter(endpoints_retracted)
            )
            affected_keys = materialize(affected_claims.select(*spec.key).distinct())
            remaining = claims.filter(~endpoints_retracted)
            if len(retracted_ranges) > 1:
                # A claim can lose its first and last load but keep one between retracted ranges.
                gap_claims = read_journal_claims(_is_between_ranges(retracted_ranges))
                remaining = (
                    remaining.unionByName(gap_claims)
                    .drop("first_load", "last_load")
                    .distinct()
                )
            recomputed = spec.rule(
                null_safe_join(remaining, affected_keys, spec.key, "left_semi")
            )
            return null_safe_join(
                live_tables[name], affected_keys, spec.key, "left_anti"
            ).union(recomputed)

        self._release(
            apply_retraction,
            evidence=lineage_dir,
            undated=undated_count,
            withdrawn=retracted_ranges,
        )

    def tables(self) -> Tables:
        """Return the current gold tables."""
        return self.releases.live()

    def _release(
        self, derive_table: Callable[[str, _EntitySpec], DataFrame], **metadata: object
    ) -> None:
        def stage_table(name: str) -> DataFrame:
            return overwrite(
                derive_table(name, _ENTITY_SPECS[name]),
                self.releases.staging_path(name),
            )

        providers, sites, links = run_concurrently(
            self.spark, [partial(stage_table, name) for name in _ENTITY_SPECS]
        )
        view = gold.enrich_links(links.drop("relationship_type"), providers, sites)
        write_table(view, self.releases.staging_path("gold_view"))
        self.releases.publish(checked=(), **metadata)


def with_retract_action(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of `before` as deleted, updated or unchanged, with its latest values."""
    value_columns = [name for name in before.columns if name not in (NPI, SITE)]
    old, new = col("old"), col("new")
    joined = before.select(NPI, SITE, struct(value_columns).alias("old")).join(
        after.select(NPI, SITE, struct(value_columns).alias("new")), [NPI, SITE], "left"
    )
    action = (
        when(new.isNull(), "deleted").when(old == new, "unchanged").otherwise("updated")
    )
    latest_values = {name: coalesce(new, old)[name] for name in value_columns}
    return joined.withColumns(latest_values).select(
        *before.columns, action.alias("retract_action")
    )


def retract_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = "2025-06-01",
    end: str = "2025-07-01",
) -> DataFrame:
    """Write the gold tables, retract the loads in [`start`, `end`), and report the changes."""
    gold_store = RetractableGold(
        spark, f"{job_folder(spark, out_dir)}/retractable_gold"
    )
    gold_store.store(Inputs(spark, data_dir).records())
    before = gold_store.tables()["gold_view"]
    gold_store.withdraw(utc_midnight(start), utc_midnight(end))
    return with_retract_action(before, gold_store.tables()["gold_view"])


def _aggregate_load_spans(journal: DataFrame, *columns: str) -> DataFrame:
    """Return the first and last load for each distinct combination of `columns`."""
    load_bounds = F.min("load").alias("first_load"), F.max("load").alias("last_load")
    return journal.groupBy(*columns).agg(*load_bounds)


def _is_in_ranges(ranges: Sequence[Sequence[str]], column: str = "load") -> Column:
    load_micros = col(column)
    return reduce(
        or_,
        [
            (load_micros >= _to_epoch_micros(start))
            & (load_micros < _to_epoch_micros(end))
            for start, end in ranges
        ],
    )


def _is_between_ranges(ranges: Sequence[Sequence[str]]) -> Column:
    """Return whether a load falls in a gap between `ranges`."""
    bounds = [_to_epoch_micros(bound) for load_range in ranges for bound in load_range]
    return col("load").between(least(*bounds), greatest(*bounds)) & ~_is_in_ranges(
        ranges
    )


def _to_epoch_micros(iso_timestamp: str) -> Column:
    return unix_micros(lit(datetime.fromisoformat(iso_timestamp)))
