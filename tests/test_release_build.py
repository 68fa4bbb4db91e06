"""Tests for reads and writes across two builds of the same files. All input data is synthetic."""

import json
from pathlib import Path

import pytest

from medroster.plans.build import (
    TABLE_DEPENDENCIES,
    STAGES,
    ReleaseBuild,
    release_build,
)
from medroster.plans.ingest import ParsedFeedCache, load_feed
from medroster.sources.feeds import ENCOUNTERS
from medroster.sources.json_lines import read_lines
from tests.comparison import diff_results, collect_spark_result
from tests.samples import (
    NPIS,
    address,
    at,
    make_registry_row,
    make_encounter_row,
    write_tables,
)
from tests.work import counting_work

ELM = address("1 Elm St")
DUPLICATE_LINE = json.dumps(make_encounter_row(NPIS[0], "Ana Velk", ELM), default=str)
INVALID_LINES = [
    json.dumps(make_encounter_row(None), default=str),
    "{}",
    "",
    '{"cut off',
    '{"cut off',
]
ENCOUNTER_LINES = [*[DUPLICATE_LINE] * 500, *INVALID_LINES]


@pytest.fixture(scope="module")
def released(spark, tmp_path_factory):
    def make_line_rows(raw_lines):
        return [
            {"line_id": n, "file_name": "a", "raw_line": line}
            for n, line in enumerate(raw_lines)
        ]

    base_dir = tmp_path_factory.mktemp("release")
    registry_lines = make_line_rows(
        [json.dumps(make_registry_row(NPIS[0], "VELK, ANA", ELM), default=str)]
    )
    data_dir = write_tables(
        base_dir,
        registry_lines=registry_lines,
        encounter_lines=make_line_rows(ENCOUNTER_LINES),
    )
    with counting_work(spark) as metrics:
        release_build(spark, data_dir, str(base_dir))
    return (
        ReleaseBuild(spark, None, None, f"{base_dir}/work", f"{base_dir}/output"),
        metrics,
    )


def test_second_build_does_not_reparse_or_recount_lines(released):
    _, metrics = released
    # One scan each for landing, parsing, quarantine and the report, plus one per build for
    # bronze and each of the three silver tables.
    assert metrics.rows_read // len(ENCOUNTER_LINES) == 4 + 2 * 4


def test_opening_built_tables_triggers_no_spark_job(spark, released):
    build, _ = released
    with counting_work(spark) as metrics:
        tables = [build.table(name) for name in TABLE_DEPENDENCIES]
    assert metrics.stages == 0
    assert all(
        table.schema == spark.read.parquet(*table.inputFiles()).schema
        for table in tables
    )


def test_second_build_writes_all_tables_and_accounts_for_invalid_lines(spark, released):
    build, _ = released
    for name in TABLE_DEPENDENCIES:
        build_metadata = json.loads(Path(build.path(name), "_BUILD.json").read_text())
        assert build_metadata["build_id"] == "local-demo-002"
    bronze_df = build.table("bronze_encounters")
    assert bronze_df.filter(bronze_df.ingest_ts == at("2026-04-02")).count() == 502
    assert build.table("load_report_encounters").drop("source").collect() == [
        ("a", 505, 502, 1, 2)
    ]
    assert [
        row.raw_line for row in build.table("quarantine_encounters").collect()
    ] == INVALID_LINES[-2:]
    assert [row.build_id for row in build.table("gold_view").collect()] == [
        "local-demo-001"
    ]
    for name in STAGES["gold"]:
        gold_dfs = [build.table(name), spark.read.parquet(build.path(name))]
        assert (
            diff_results(
                *[
                    collect_spark_result(df.drop("ingest_date", "build_id"))
                    for df in gold_dfs
                ]
            )
            == ""
        )


def test_feed_cache_parses_new_files_and_cleans_up_on_exit(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    with ParsedFeedCache() as cache:
        for file_count in (1, 2):
            (input_dir / f"{file_count}.jsonl").write_text(DUPLICATE_LINE)
            lines_df = read_lines(spark, str(input_dir))
            load_result = load_feed(
                lines_df, ENCOUNTERS, str(tmp_path / "work"), parsed_feeds=cache
            )
            assert (
                load_result.bronze.count() == load_result.report.count() == file_count
            )
        [staged_file] = [
            parsed.records.inputFiles()[0] for parsed in cache.latest.values()
        ]
    assert not cache.latest and not Path(staged_file.removeprefix("file:")).exists()
