"""End-to-end pipeline from JSON-lines files to the flat view, resumable between stages."""

import json
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct

from medroster.functions.aggregates import total
from medroster.mastering.lineage import with_audit_columns
from medroster.plans.canonical import GOLD_TABLES, SILVER_TABLES, derive_gold
from medroster.plans.ingest import ParsedFeedCache, land_feed, load_feed
from medroster.plans.release import KEYED_TABLES, GoldReleases
from medroster.session import run_concurrently
from medroster.sources.feeds import (
    ENCOUNTERS,
    FEEDS,
    REGISTRY,
    Feed,
    conform_both_feeds,
)
from medroster.sources.inputs import Inputs
from medroster.sources.json_lines import land_lines, read_lines
from medroster.sources.storage import (
    job_folder,
    materialize_all,
    save_schema,
    read_text_file,
    read_table,
    write_text_file,
    write_table,
)

logger = logging.getLogger(__name__)

# Stages in execution order, mapped to their output tables.
STAGES = {
    "bronze": tuple(feed.bronze_table for feed in FEEDS),
    "silver": tuple(SILVER_TABLES),
    "gold": tuple(GOLD_TABLES),
}

# Direct upstream dependencies of each table.
TABLE_DEPENDENCIES = {
    **dict.fromkeys(STAGES["bronze"], ()),
    **dict.fromkeys(STAGES["silver"], STAGES["bronze"]),
    "silver_xref": (ENCOUNTERS.bronze_table,),
    **{name: tuple(dependencies) for name, (_, dependencies) in GOLD_TABLES.items()},
}


class StageNotReady(RuntimeError):
    """Raised when a stage's upstream tables are missing, incomplete or stale."""


class ReleaseRejected(RuntimeError):
    """Raised when the gold tables fail validation. The previous release stays live."""


@dataclass(frozen=True)
class Build:
    """A single pipeline run, identified by `build_id`.

    When a stage finishes, each output table gets a manifest recording the write ids of its upstream
    tables. The manifest is stored in the table's directory, so it is deleted as soon as an
    overwrite starts. A table is *current* if its manifest chain is consistent back to bronze.

    Each feed is loaded once per build id, and skipped if its path is None. `ingest_date` sets the
    bronze ingest timestamp, and `table_paths` overrides individual table locations. `lineage` adds
    each entity's first-seen and last-seen source, plus date and build id audit columns on the view.
    Builds in the same run that share `parsed_feeds` parse the same files only once.
    """

    spark: SparkSession
    registry_files: str | None
    encounter_files: str | None
    work_dir: str
    output_dir: str
    build_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    ingest_date: str | None = None
    table_paths: Mapping[str, str] = field(default_factory=dict)
    lineage: bool = False
    parsed_feeds: ParsedFeedCache | None = None

    def __post_init__(self) -> None:
        if unknown := sorted(self.table_paths.keys() - TABLE_DEPENDENCIES.keys()):
            raise ValueError(f"A build has no table {', '.join(unknown)}")

    def run(self) -> list[str]:
        """Load the feeds, rebuild missing or stale tables, and return the reused table names."""
        reused = []
        for stage, tables in STAGES.items():
            pending = self._due(stage)
            reused += [table for table in tables if table not in pending]
            if pending:
                self._write(stage, pending)
        return reused

    def run_stage(self, stage: str) -> None:
        """Run a single stage on the stored output of the previous stage."""
        self._write(stage, list(self._files()) if stage == "bronze" else STAGES[stage])

    def report(self, reused: Collection[str] = ()) -> DataFrame:
        """Return each table's row count and whether `run` reused it."""
        counts = [
            self.table(name).agg(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                lit(name in reused).alias("reused"),
            )
            for name in TABLE_DEPENDENCIES
        ]
        return reduce(DataFrame.unionByName, counts)

    def path(self, table: str) -> str:
        """Return a table's path, by default under `output_dir` for gold, otherwise `work_dir`."""
        folder = self.output_dir if table in GOLD_TABLES else self.work_dir
        return self.table_paths.get(table, f"{folder}/{table}")

    def table(self, name: str) -> DataFrame:
        """Read a table from storage."""
        return read_table(self.spark, self.path(name))

    def write_bronze(self, tables: Sequence[str]) -> None:
        """Load the given bronze tables from their feeds."""

        def load_bronze_table(feed: Feed, lines: DataFrame) -> None:
            path = self.path(feed.bronze_table)
            result = load_feed(
                lines, feed, self.work_dir, self.ingest_date, path, self.parsed_feeds
            )
            save_schema(result.bronze, path)

        loads = [
            partial(
                load_bronze_table,
                feed,
                read_lines(self.spark, self._files()[feed.bronze_table]),
            )
            for feed in FEEDS
            if feed.bronze_table in tables
        ]
        run_concurrently(self.spark, loads)

    def write_silver(self, tables: Sequence[str]) -> None:
        """Master the stored bronze tables."""
        records = conform_both_feeds(*map(self.table, STAGES["bronze"]))
        self._store(
            {name: SILVER_TABLES[name](records, self.lineage) for name in tables}
        )

    def write_gold(self, tables: Sequence[str]) -> None:
        """Build and write the given gold tables from the stored silver tables."""
        silver = {name: self.table(name) for name in STAGES["silver"]}
        gold = {name: derive_gold(silver, name) for name in tables}
        if self.lineage and "gold_view" in gold:
            gold["gold_view"] = with_audit_columns(
                gold["gold_view"], self.ingest_date, self.build_id
            )
        self._store(gold)

    def _store(self, tables: Mapping[str, DataFrame]) -> None:
        writes = [
            partial(write_table, df, self.path(name)) for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)
        for name, df in tables.items():
            save_schema(df, self.path(name))

    def _write(self, stage: str, tables: Sequence[str]) -> None:
        logger.info("Build %s writes %s", self.build_id, ", ".join(tables))
        upstream_stages = list(STAGES)[: list(STAGES).index(stage)]
        manifests = (
            self._require_current(upstream_stages[-1]) if upstream_stages else {}
        )
        writers = {
            "bronze": self.write_bronze,
            "silver": self.write_silver,
            "gold": self.write_gold,
        }
        writers[stage](tables)
        for table in tables:
            manifest = {
                "build_id": self.build_id,
                "write_id": uuid.uuid4().hex,
                "built_from": self._origin(table, manifests),
            }
            write_text_file(
                self.spark, self._note(table), json.dumps(manifest), replace=True
            )

    def _due(self, stage: str) -> list[str]:
        manifests = self._current_notes()
        if stage == "bronze":
            return [
                t
                for t in self._files()
                if manifests.get(t, {}).get("build_id") != self.build_id
            ]
        return [table for table in STAGES[stage] if table not in manifests]

    def _require_current(self, stage: str) -> dict[str, dict]:
        manifests = self._current_notes()
        if stale := [table for table in STAGES[stage] if table not in manifests]:
            raise StageNotReady(
                f"These {stage} tables are missing, incomplete or out of date: {', '.join(stale)}"
            )
        return manifests

    def _current_notes(self) -> dict[str, dict]:
        manifests: dict[str, dict] = {}
        for table, dependencies in TABLE_DEPENDENCIES.items():
            if manifests.keys() >= set(dependencies):
                manifest = json.loads(
                    read_text_file(self.spark, self._note(table)) or "{}"
                )
                if manifest.get("built_from") == self._origin(table, manifests):
                    manifests[table] = manifest
        return manifests

    def _origin(self, table: str, manifests: Mapping[str, dict]) -> dict:
        write_ids = {
            name: manifests[name]["write_id"] for name in TABLE_DEPENDENCIES[table]
        }
        return write_ids and {**write_ids, "lineage": self.lineage}

    def _files(self) -> dict[str, str]:
        input_paths = zip(STAGES["bronze"], (self.registry_files, self.encounter_files))
        return {table: path for table, path in input_paths if path}

    def _note(self, table: str) -> str:
        return f"{self.path(table)}/_BUILD.json"


class ReleaseBuild(Build):
    """A build that publishes all four gold tables atomically (write-audit-publish).

    New tables are staged alongside the live ones. Consumers read them through `GoldReleases` on
    `output_dir`.
    """

    @property
    def releases(self) -> GoldReleases:
        """The gold releases in `output_dir`."""
        return GoldReleases(self.spark, self.output_dir, self.table_paths)

    def run(self, publish: bool = True) -> list[str]:
        """Build the next release, optionally publish it, and return the reused table names."""
        reused = super().run()
        if publish:
            self.publish()
        return reused

    def publish(self) -> None:
        """Publish the staged gold tables, raising if a site, link or view row is missing its key."""
        self._require_current("gold")
        if not self.releases.publish(KEYED_TABLES, build_id=self.build_id).published:
            raise ReleaseRejected(f"Build {self.build_id} has rows without a key")

    def path(self, table: str) -> str:
        """Return a table's write path. Gold uses a staging path not yet visible to readers."""
        return (
            self.releases.staging_path(table)
            if table in GOLD_TABLES
            else super().path(table)
        )

    def table(self, name: str) -> DataFrame:
        """Read a table, using the live release for gold tables."""
        return (
            self.releases.live()[name] if name in GOLD_TABLES else super().table(name)
        )


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the rows in two table snapshots and the rows added and removed, including duplicates."""
    snapshots = [
        df.select(struct("*").alias("row"), lit(df is after).alias("is_after"))
        for df in (before, after)
    ]
    old_count, new_count = col("old"), col("new")
    return (
        DataFrame.union(*snapshots)
        .groupBy("row")
        .agg(count_if(~col("is_after")).alias("old"), count_if("is_after").alias("new"))
        .agg(
            total(old_count).alias("rows_before"),
            total(new_count).alias("rows_after"),
            total(new_count - old_count, new_count > old_count).alias("added_rows"),
            total(old_count - new_count, old_count > new_count).alias("removed_rows"),
        )
    )


def land_feeds(inputs: Inputs, folder: str) -> list[str]:
    """Write both raw feeds to the landing zone and return the registry and encounter paths."""
    return run_concurrently(
        inputs.spark, [partial(land_feed, inputs, feed, folder) for feed in FEEDS]
    )


def full_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on both raw feeds and return the stored flat view."""
    folder = job_folder(spark, out_dir)
    landing_paths = land_feeds(Inputs(spark, data_dir), folder)
    build = Build(
        spark, *landing_paths, work_dir=f"{folder}/work", output_dir=f"{folder}/output"
    )
    build.run()
    return build.table("gold_view")


def release_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ingest_date: str = "2026-04-01",
    build_id: str = "local-demo-001",
    next_build_id: str = "local-demo-002",
) -> DataFrame:
    """Build and publish a release with lineage, then stage the next day's release.

    The second build is fully written but not published. Returns the live flat view.
    """
    folder = job_folder(spark, out_dir)
    paths = (
        *land_feeds(Inputs(spark, data_dir), folder),
        f"{folder}/work",
        f"{folder}/output",
    )
    with ParsedFeedCache() as cache:
        build = ReleaseBuild(
            spark, *paths, build_id, ingest_date, lineage=True, parsed_feeds=cache
        )
        build.run()
        next_day = date.fromisoformat(ingest_date) + timedelta(days=1)
        replace(build, build_id=next_build_id, ingest_date=next_day.isoformat()).run(
            publish=False
        )
    return build.table("gold_view")


def refresh_one_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_new_file: str = "registry_2025-10",
) -> DataFrame:
    """Reload only the registry, rebuild its downstream tables, and count the changes per table.

    The baseline build uses the registry files whose names sort before `first_new_file`.
    """
    inputs = Inputs(spark, data_dir)
    folder = job_folder(spark, out_dir)
    registry_files, encounter_files = land_feeds(inputs, folder)
    baseline_files = f"{registry_files}_earlier"
    land_lines(
        inputs.lines(REGISTRY).filter(col("file_name") < first_new_file), baseline_files
    )
    folders = (f"{folder}/work", f"{folder}/output")
    baseline_build = Build(spark, baseline_files, encounter_files, *folders)
    baseline_build.run()

    before = {name: baseline_build.table(name) for name in TABLE_DEPENDENCIES}
    affected = _get_downstream_tables(REGISTRY.bronze_table)
    before.update(zip(affected, materialize_all(*[before[name] for name in affected])))
    refresh_build = Build(spark, registry_files, None, *folders)
    reused = refresh_build.run()

    def summarize_changes(name: str) -> DataFrame:
        after = refresh_build.table(name)
        zero = lit(0).cast("bigint")
        if name in reused:
            counts = after.agg(count("*"), count("*"), zero, zero)
        else:
            counts = count_changes(before[name], after)
        return counts.select(lit(name), "*", lit(name in reused))

    columns = (
        "table_name",
        "rows_before",
        "rows_after",
        "added_rows",
        "removed_rows",
        "reused",
    )
    return reduce(DataFrame.union, map(summarize_changes, TABLE_DEPENDENCIES)).toDF(
        *columns
    )


def _get_downstream_tables(table: str) -> list[str]:
    """Return the given table and all of its transitive dependents."""
    downstream = [table]
    for name, dependencies in TABLE_DEPENDENCIES.items():
        downstream += [name] if set(dependencies) & set(downstream) else []
    return downstream
