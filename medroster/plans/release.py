"""Publish the four gold tables as one atomic release, so that readers never see a mixed build."""

import json
from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from medroster.plans.canonical import (
    DEFAULT_CUTOFF,
    GOLD_TABLES,
    Tables,
    count_tables,
    derive_gold,
    split_loads,
    write_silver,
)
from medroster.session import run_concurrently, create_small_df
from medroster.sources.commits import CommitLog
from medroster.sources.inputs import Inputs
from medroster.sources.storage import (
    job_folder,
    read_text_file,
    read_table,
    write_text_file,
    write_table,
)

# Excludes gold_providers, where one null-key row represents all records without an NPI.
KEYED_TABLES = ("gold_sites", "gold_xref", "gold_view")


class ReleaseResult(NamedTuple):
    """Whether a release was published, and the counts of its staged tables by name."""

    published: bool
    staged: dict[str, Row]


class GoldReleases:
    """Versioned, immutable releases of the gold tables, each staged in its own directory.

    Publishing creates a single commit marker, and readers follow the latest marker. The four
    tables therefore change atomically, and a rejected or interrupted release is never visible.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_paths: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.table_paths = table_paths or {}
        self.log = CommitLog(spark, path)

    def staging_path(self, table_name: str) -> str:
        """Return the staging path of a table in the next release."""
        table_dir = self.table_paths.get(table_name, f"{self.path}/{table_name}")
        return f"{table_dir}/release-{self.log.last_version() + 1}"

    def offer(
        self, records: DataFrame, checked: Collection[str] = tuple(GOLD_TABLES)
    ) -> ReleaseResult:
        """Build and stage the gold tables from `records`, then call `publish`."""
        silver = write_silver(records, self.staging_path("silver"))
        writes = [
            partial(write_table, derive_gold(silver, name), self.staging_path(name))
            for name in GOLD_TABLES
        ]
        run_concurrently(self.spark, writes)
        return self.publish(checked, counted=GOLD_TABLES)

    def publish(
        self,
        checked: Collection[str],
        counted: Collection[str] = (),
        **metadata: object,
    ) -> ReleaseResult:
        """Publish the staged tables, unless a table in `checked` has a null key.

        Only the tables in `checked` or `counted` are scanned, and the result includes their counts.
        """
        manifest = {
            "tables": {name: self.staging_path(name) for name in GOLD_TABLES},
            **metadata,
        }
        tables = self._read(manifest)
        tables_to_scan = {
            name: tables[name] for name in tables if name in (*checked, *counted)
        }
        staged_counts = collect_table_counts(tables_to_scan) if tables_to_scan else {}
        checks_passed = all(staged_counts[name].null_key_rows == 0 for name in checked)
        if checks_passed:
            version = self.log.last_version() + 1
            write_text_file(
                self.spark,
                self._manifest_path(version),
                json.dumps(manifest),
                replace=True,
            )
            self.log.add(version, version, since=1)
        return ReleaseResult(checks_passed, staged_counts)

    def manifest(self) -> dict:
        """Return the live release's manifest: its paths under `tables`, plus its metadata."""
        version = self.log.last_version()
        return (
            json.loads(read_text_file(self.spark, self._manifest_path(version)))
            if version
            else {}
        )

    def live(self) -> Tables:
        """Return the four tables of the latest published release, or an empty dict if none."""
        return self._read(self.manifest())

    def _read(self, manifest: dict) -> Tables:
        paths = manifest.get("tables", {})
        return {name: read_table(self.spark, path) for name, path in paths.items()}

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_releases/{version}.json"


def collect_table_counts(tables: Tables) -> dict[str, Row]:
    """Collect the result of `count_tables` to the driver, keyed by table name."""
    return {row.table_name: row for row in count_tables(tables).collect()}


def publish_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Attempt two releases in sequence and report the staged and live row counts after each.

    The first contains the loads before `cutoff` and allows the null-key provider row for records
    without an NPI. The second contains all loads and allows no null keys.
    """
    records = Inputs(spark, data_dir).records()
    releases = GoldReleases(spark, f"{job_folder(spark, out_dir)}/releases")
    candidates = [
        (split_loads(records, cutoff)[0], KEYED_TABLES),
        (records, set(GOLD_TABLES)),
    ]
    report = []
    for release_number, (release_records, checked) in enumerate(candidates, start=1):
        published, staged_counts = releases.offer(release_records, checked)
        live_counts = collect_table_counts(releases.live())
        report += [
            (
                release_number,
                name,
                row.row_count,
                row.null_key_rows,
                published,
                live_counts[name].row_count,
            )
            for name, row in staged_counts.items()
        ]
    return create_small_df(
        spark,
        report,
        "release_number int, table_name string, staged_rows bigint, null_key_rows bigint,"
        " published boolean, live_rows bigint",
    )
