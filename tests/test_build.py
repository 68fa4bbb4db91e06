"""Tests for ingestion, builds, restarts, releases and exports. All input data is synthetic."""

import csv
import gzip
import json
import os
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, expr

from medroster.cli import main
from medroster.mastering.links import xref_linked
from medroster.plans.build import (
    STAGES,
    Build,
    ReleaseBuild,
    ReleaseRejected,
    StageNotReady,
    refresh_one_feed,
)
from medroster.plans.canonical import build_canonical, build_gold
from medroster.plans.exports import provider_directory, provider_directory_pages
from medroster.plans.incremental import merge_providers
from medroster.plans.release import GoldReleases
from medroster.plans.retraction import RetractableGold
from medroster.session import create_small_df
from medroster.sources.csv_files import read_csv, write_csv
from medroster.sources.feeds import ENCOUNTERS, FeedError, conform
from medroster.sources.inputs import Inputs
from medroster.specs import expand_ctes
from tests.comparison import (
    connect,
    diff_results,
    collect_duckdb_result,
    collect_spark_result,
)
from tests.samples import (
    NPIS,
    address,
    at,
    make_registry_row,
    make_encounter_row,
    write_tables,
)

ELM = address("1 Elm St")
OAK = address("2 Oak St")


def to_json_lines(*records: dict) -> str:
    return "".join(json.dumps(record, default=str) + "\n" for record in records)


@pytest.fixture
def build(spark, tmp_path):
    (tmp_path / "registry.jsonl").write_text(
        to_json_lines(
            make_registry_row(
                NPIS[0], "VELK, ANA", ELM, specialty="Cardiology", site="Elm Clinic"
            )
        )
    )
    (tmp_path / "encounters").mkdir()
    first_jsonl = (
        to_json_lines(
            make_encounter_row(NPIS[0], "Ana Velk", ELM),
            make_encounter_row(None, "Staff", OAK),
        )
        + '\n{"cut off\n'
    )
    (tmp_path / "encounters" / "a.jsonl").write_bytes(
        first_jsonl.replace("\n", "\r\n").encode()
    )
    second_jsonl = to_json_lines(make_encounter_row(NPIS[1], "Bo Marn", OAK))
    (tmp_path / "encounters" / "b.jsonl.gz").write_bytes(
        gzip.compress(second_jsonl.encode())
    )
    paths = [
        str(tmp_path / name)
        for name in ("registry.jsonl", "encounters", "work", "output")
    ]
    return Build(spark, *paths, build_id="nightly")


def collect_view_rows(build):
    view_df = build.table("gold_view")
    return sorted(view_df.select("canonical_provider_name", "practice_line1").collect())


def test_build_from_raw_files_accounts_for_every_line(build):
    assert build.run() == []
    assert collect_view_rows(build) == [
        ("Bo Marn", "2 OAK ST"),
        ("VELK, ANA", "1 ELM ST"),
    ]
    assert sorted(build.table("load_report_encounters").drop("source").collect()) == [
        ("a.jsonl", 4, 2, 1, 1),
        ("b.jsonl.gz", 1, 1, 0, 0),
    ]
    quarantine_df = build.table("quarantine_encounters").select(
        "file_name", "raw_line", "reason"
    )
    assert quarantine_df.collect() == [("a.jsonl", '{"cut off', "malformed_json")]
    assert sorted(path.name for path in Path(build.output_dir).iterdir()) == sorted(
        STAGES["gold"]
    )


def test_restart_skips_completed_stages_and_overwrites_partial_output(spark, build):
    build.run_stage("bronze")
    spark.range(5).write.parquet(build.path("silver_providers"))
    with pytest.raises(StageNotReady):
        build.run_stage("gold")
    assert not Path(build.output_dir).exists()

    Path(build.registry_files).write_text("a finished stage must not read this again")
    assert build.run() == list(STAGES["bronze"])
    assert collect_view_rows(build) == [
        ("Bo Marn", "2 OAK ST"),
        ("VELK, ANA", "1 ELM ST"),
    ]
    assert build.table("silver_providers").count() == 3
    assert build.table("quarantine_encounters").count() == 1
    assert len(build.run()) == 9

    assert replace(build, build_id="next night").run() == []
    assert collect_view_rows(build) == [
        ("Ana Velk", "1 ELM ST"),
        ("Bo Marn", "2 OAK ST"),
    ]


def test_gold_stage_fails_when_silver_is_stale(build):
    build.run()
    Path(build.registry_files).write_text(
        to_json_lines(make_registry_row(NPIS[1], "MARN, BO"))
    )
    next_build = replace(build, build_id="later", encounter_files=None)
    next_build.run_stage("bronze")
    with pytest.raises(
        StageNotReady, match="out of date: silver_providers, silver_sites$"
    ):
        next_build.run_stage("gold")
    assert next_build.run() == [
        "bronze_registry",
        "bronze_encounters",
        "silver_xref",
        "gold_xref",
    ]
    assert collect_view_rows(next_build) == [
        ("Ana Velk", "1 ELM ST"),
        ("MARN, BO", "2 OAK ST"),
    ]


def test_live_release_stays_readable_after_gold_crash_or_failed_validation(
    spark, build, tmp_path
):
    class CrashingBuild(ReleaseBuild):
        def write_gold(self, tables):
            super().write_gold(tables[:2])
            raise OSError("staged for the test")

    class NullKeyBuild(ReleaseBuild):
        def write_gold(self, tables):
            super().write_gold(tables)
            null_key_df = self.table("gold_sites").withColumn(
                "practice_site_id", expr("string(null)")
            )
            null_key_df.write.mode("append").parquet(self.path("gold_sites"))

    def summarize_live_release():
        tables = GoldReleases(spark, build.output_dir).live()
        lineage_prefixes = (
            "provider_first",
            "provider_last",
            "site_first",
            "site_last",
        )
        row = tables["gold_view"].filter(col("provider_npi") == NPIS[0]).first()
        source_initials = [
            row[f"{prefix}_seen_source"][0] for prefix in lineage_prefixes
        ]
        return row.build_id, source_initials, tables["gold_sites"].count()

    input_args = [
        "--registry",
        build.registry_files,
        "--encounters",
        build.encounter_files,
    ]
    table_args = [
        f"--table={name}={tmp_path}/{name}" for name in ("bronze_registry", "gold_view")
    ]
    options = [
        "--work",
        build.work_dir,
        "--output",
        build.output_dir,
        "--release",
        "--lineage",
    ]
    options += table_args
    assert main(["build", *input_args, *options, "--build-id", "first"]) == 0
    assert summarize_live_release() == ("first", ["I", "N", "I", "N"], 2)
    assert list(tmp_path.glob("bronze_registry/*.parquet")) and list(
        tmp_path.glob("gold_view/*")
    )

    Path(build.registry_files).write_text(
        to_json_lines(make_registry_row(NPIS[5], place=address("3 Ash St")))
    )
    table_paths = dict(arg.removeprefix("--table=").split("=") for arg in table_args)
    settings = {
        **vars(build),
        "build_id": "second",
        "table_paths": table_paths,
        "lineage": True,
    }
    for build_cls, expected_error in (
        (CrashingBuild, OSError),
        (NullKeyBuild, ReleaseRejected),
    ):
        with pytest.raises(expected_error):
            build_cls(**settings).run()
        assert summarize_live_release() == ("first", ["I", "N", "I", "N"], 2)
    for stage in ("gold", "publish"):
        assert main(["build", *options, "--build-id", "second", "--stage", stage]) == 0
    assert summarize_live_release() == ("second", ["I", "I", "I", "I"], 3)


def test_single_feed_refresh_report_matches_diff_of_full_builds(spark, generated_dir):
    def collect_expected_rows(table, registry_filter):
        connection = connect(generated_dir)
        lines_sql = (
            f"FROM '{generated_dir}/registry_lines.parquet' WHERE {registry_filter}"
        )
        connection.execute(f"CREATE OR REPLACE VIEW registry_lines AS {lines_sql}")
        table = table.replace("bronze", "ingest")
        uses_header = f"-- uses: loaded_registry as registry, loaded_encounters as encounters, {table}"
        return Counter(
            collect_duckdb_result(
                connection, expand_ctes(f"{uses_header}\nFROM {table}")
            ).rows
        )

    report = refresh_one_feed(spark, generated_dir).collect()
    for name, *counts, reused in report:
        old = collect_expected_rows(name, "file_name < 'registry_2025-10'")
        new = collect_expected_rows(name, "true")
        assert counts == [
            old.total(),
            new.total(),
            (new - old).total(),
            (old - new).total(),
        ]
        assert reused == (name in ("bronze_encounters", "silver_xref", "gold_xref"))
    assert len(report) == 9 and any(row.removed_rows for row in report)


def test_retraction_matches_rebuild_from_remaining_loads(spark, awkward_dir, tmp_path):
    records_df = Inputs(spark, awkward_dir).records()
    gold = RetractableGold(spark, str(tmp_path))
    gold.store(records_df)
    original_view_df = gold.tables()["gold_view"]
    for start, end in [
        ("2025-02-01", "2025-07-01"),
        *[("2025-09-01", "2026-01-01")] * 2,
    ]:
        gold.withdraw(at(start), at(end))
        records_df = records_df.filter(
            (col("ingest_ts") < at(start)) | (col("ingest_ts") >= at(end))
        )
    for name, rebuilt_df in build_gold(records_df, str(tmp_path / "rebuilt")).items():
        assert (
            diff_results(
                collect_spark_result(gold.tables()[name]),
                collect_spark_result(rebuilt_df),
            )
            == ""
        )
    assert (
        gold.releases.log.last_version() == 3
        and original_view_df.count() > rebuilt_df.count()
    )


def test_paginated_directory_matches_full_site_lists(cluster, awkward_dir):
    pages = sorted(
        provider_directory_pages(cluster, awkward_dir, page_size=3).collect()
    )
    for document in provider_directory(cluster, awkward_dir).collect():
        provider_pages = [
            page for page in pages if page.provider_npi == document.provider_npi
        ]
        assert [
            site for page in provider_pages for site in page.sites
        ] == document.sites
        assert [page.page for page in provider_pages] == list(
            range(1, provider_pages[0].page_count + 1)
        )
    assert (
        max(len(page.sites) for page in pages)
        == 3
        < max(page.site_count for page in pages)
    )


def test_missing_source_system_fails_without_modifying_bronze(build):
    build.run_stage("bronze")
    Path(build.registry_files).write_text(to_json_lines({"npi": NPIS[5]}))
    with pytest.raises(FeedError, match="source_system"):
        build.run_stage("bronze")
    assert [row.npi for row in build.table("bronze_registry").collect()] == [NPIS[0]]


def test_missing_bronze_columns_fail_before_writing_output(
    spark, awkward_dir, tmp_path
):
    encounters_df = Inputs(spark, awkward_dir).bronze(ENCOUNTERS)
    conform(encounters_df.drop("treating_provider_specialty", "ingest_ts"), ENCOUNTERS)

    data_dir = write_tables(tmp_path / "data")
    invalid_df = encounters_df.drop("source_system").withColumn(
        ENCOUNTERS.address, encounters_df[ENCOUNTERS.address].dropFields("city")
    )
    invalid_df.write.mode("overwrite").parquet(f"{data_dir}/encounters.parquet")
    with pytest.raises(
        FeedError, match="source_system, encounter_location_address.city"
    ):
        build_canonical(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_release_updates_all_live_tables_or_none_if_rejected(spark, tmp_path):
    def make_records(name, *npis):
        encounters = [
            make_encounter_row(npi, place=address(f"{n} Elm St"))
            for n, npi in enumerate(npis)
        ]
        return Inputs(
            spark, write_tables(tmp_path / name, encounters=encounters)
        ).records()

    releases = GoldReleases(spark, str(tmp_path / "gold"))
    assert releases.live() == {}
    outcomes = []
    for name, npis in {
        "first": NPIS[:1],
        "faulty": [*NPIS[:4], None],
        "third": NPIS[:3],
    }.items():
        published = releases.offer(make_records(name, *npis)).published
        outcomes.append((published, [df.count() for df in releases.live().values()]))
    assert outcomes == [(True, [1] * 4), (False, [1] * 4), (True, [3] * 4)]


def test_csv_round_trips_strings_with_spark_and_python_readers(spark, tmp_path):
    values = [
        "",
        " a ",
        "a\rb",
        "a\r\nb",
        "\n",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "#x",
        "\t",
        "007",
    ]
    values += ["é𝒜", "\\N", "null", "x" * 50_000]
    rows = [(value, value) for value in values]
    df = create_small_df(spark, [*rows, (None, "a"), ("a", None)], "a string, b string")
    write_csv(df.coalesce(1), str(tmp_path))
    assert read_csv(spark, str(tmp_path), ["a", "b"]).collect() == [
        *rows,
        (None, "a"),
        ("a", None),
    ]
    with next(tmp_path.glob("*.csv")).open(newline="", encoding="utf-8") as file:
        assert list(map(tuple, csv.reader(file)))[:-2] == [("a", "b"), *rows]


def test_directory_documents_preserve_nulls_and_empty_lists(spark, tmp_path):
    provider_directory(
        spark,
        write_tables(tmp_path, registry=[make_registry_row(NPIS[0])]),
        str(tmp_path),
    )
    text = "".join(
        file.read_text() for file in tmp_path.glob("provider_directory/*.json")
    )
    assert json.loads(text) == {
        "provider_npi": NPIS[0],
        "canonical_provider_name": None,
        "primary_specialty": None,
        "site_count": 0,
        "sites": [],
    }


def test_cli_runs_stages_from_args_file(build, tmp_path, capsys):
    args_file = tmp_path / "build.args"
    args_file.write_text(
        f"--registry={build.registry_files}\n--encounters={build.encounter_files}\n"
        f"--work={build.work_dir}\n--output={build.output_dir}\n"
    )
    with pytest.raises(SystemExit, match="1"):
        main(["build", f"@{args_file}", "--stage", "silver"])
    assert "bronze tables" in capsys.readouterr().err
    for stage in STAGES:
        assert main(["build", f"@{args_file}", "--stage", stage]) == 0
    assert len(collect_view_rows(build)) == 2


def test_standalone_jobs_run_on_bronze_build_output(spark, build, tmp_path):
    def run_job(job, *columns):
        assert (
            main(["run", job, "--data", build.work_dir, "--save", str(tmp_path / job)])
            == 0
        )
        return set(spark.read.parquet(str(tmp_path / job)).select(*columns).collect())

    input_args = [
        "--registry",
        build.registry_files,
        "--encounters",
        build.encounter_files,
    ]
    output_args = ["--work", build.work_dir, "--output", build.output_dir]
    assert (
        main(
            [
                "build",
                *input_args,
                *output_args,
                "--stage=bronze",
                "--ingest-date=2026-04-01",
            ]
        )
        == 0
    )
    assert run_job("with_lineage", "ingest_date") == {("2026-04-01",)}
    assert run_job("gold_view_standardized", "practice_line1") == {
        ("1 ELM ST",),
        ("2 OAK ST",),
    }


def test_missing_ingest_ts_fails_only_jobs_that_require_it(spark, build):
    build.run_stage("bronze")
    assert xref_linked(spark, build.work_dir).count() == 2
    with pytest.raises(AnalysisException, match="ingest_ts"):
        merge_providers(spark, build.work_dir)


def test_follow_ingests_new_files_regardless_of_modification_time(
    spark, build, tmp_path
):
    landing_dir = tmp_path / "registry"
    landing_dir.mkdir()

    def run_follow():
        input_args = [
            "--registry",
            str(landing_dir),
            "--encounters",
            build.encounter_files,
        ]
        output_args = ["--work", build.work_dir, "--save", build.path("gold_view")]
        assert main(["follow", *input_args, *output_args]) == 0
        return collect_view_rows(build)

    (landing_dir / "first.jsonl").write_text(
        to_json_lines(make_registry_row(NPIS[1], "MARN, BO"))
    )
    assert run_follow() == [("Ana Velk", "1 ELM ST"), ("MARN, BO", "2 OAK ST")]
    (landing_dir / "delayed.jsonl").write_text(Path(build.registry_files).read_text())
    os.utime(landing_dir / "delayed.jsonl", (1e9, 1e9))
    assert run_follow() == [("MARN, BO", "2 OAK ST"), ("VELK, ANA", "1 ELM ST")]


def test_cli_passes_options_to_job(spark, awkward_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "link_review_sample" in capsys.readouterr().out
    args = ["--data", awkward_dir, "--save", str(tmp_path), "--per-method", "2"]
    assert main(["run", "link_review_sample", *args]) == 0
    assert spark.read.parquet(str(tmp_path)).count() == 4
