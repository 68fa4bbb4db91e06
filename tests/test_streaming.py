"""Tests for streaming jobs: out-of-order data, crash recovery and long-running queries."""

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from medroster.mastering.keys import NPI, SITE, with_keys
from medroster.session import create_small_df
from medroster.sources.feeds import ENCOUNTERS, FEEDS, FeedError
from medroster.sources.inputs import Inputs
from medroster.sources.json_lines import stream_lines
from medroster.specs import spec_sql
from medroster.streaming.activity import SiteDailyCounts
from medroster.streaming.build import LiveBuild
from medroster.streaming.ingest import BronzeLoader, QualityMonitor, VisitDeduplicator
from medroster.streaming.mastering import CurrentRegistry, FallbackLinker, LiveView
from medroster.streaming.registration import RecheckList, RegistrationCases
from medroster.streaming.replay import delivery_number, replay
from tests.comparison import (
    connect,
    diff_results,
    collect_duckdb_result,
    collect_spark_result,
)
from tests.samples import address, make_valid_npi, make_encounter_row, write_tables


def process_next_batch(job, *batch_dfs):
    """Append one batch to each input stream and process all available data."""
    streams = []
    for index, batch_df in enumerate(batch_dfs):
        batch_df.write.mode("append").parquet(f"{job.folder}/in{index}")
        streams.append(
            job.spark.readStream.schema(batch_df.schema).parquet(
                f"{job.folder}/in{index}"
            )
        )
    job.start(*streams).awaitTermination()


def remove_last_commit(job):
    """Delete the last checkpoint commit to simulate a crash right after the sink write."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def assert_matches_spec(job, spec_name, data_dir):
    expected = collect_duckdb_result(connect(data_dir), spec_sql(spec_name))
    assert diff_results(collect_spark_result(job.result()), expected) == ""


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def split_into_batches(df, order_col, num_batches):
    batch_index = delivery_number(df, order_col, num_batches)
    return [df.filter(batch_index == i) for i in range(num_batches)]


def split_in_half(records, newest_first):
    batch_dfs = split_into_batches(records, "ingest_ts", 2)
    return batch_dfs[::-1] if newest_first else batch_dfs


@pytest.mark.parametrize(
    ("job_type", "name", "feeds", "newest_first"),
    [
        (CurrentRegistry, "stream_registry_upsert", ["registry"], True),
        (QualityMonitor, "stream_quality_monitor", ["encounters"], True),
        (SiteDailyCounts, "stream_site_daily", ["encounters"], True),
        (
            RegistrationCases,
            "stream_late_registration",
            ["registry", "encounters"],
            True,
        ),
        (VisitDeduplicator, "stream_dedup_encounters", ["encounters"], False),
        (RecheckList, "stream_recheck_encounters", ["registry", "encounters"], False),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    inputs, tmp_path, job_type, name, feeds, newest_first
):
    job = job_type(inputs.spark, str(tmp_path))
    first_batch, second_batch = zip(
        *[split_in_half(getattr(inputs, feed)(), newest_first) for feed in feeds]
    )
    process_next_batch(job, *first_batch)
    remove_last_commit(job)
    process_next_batch(job, *second_batch)
    assert_matches_spec(job, name, inputs.data_dir)


def test_fallback_links_are_not_double_counted_after_crash(inputs, tmp_path):
    job = FallbackLinker(inputs.spark, str(tmp_path), inputs.registry())
    for batch_df in split_in_half(inputs.encounters(), newest_first=True):
        process_next_batch(job, batch_df)
        remove_last_commit(job)
    assert_matches_spec(job, "stream_fallback_links", inputs.data_dir)


@pytest.mark.parametrize("ahead", ["registry", "encounters"])
@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (RecheckList, "stream_recheck_encounters"),
        (RegistrationCases, "stream_late_registration"),
    ],
)
def test_result_is_independent_of_stream_arrival_order(
    inputs, tmp_path, job_type, name, ahead
):
    job = job_type(inputs.spark, str(tmp_path))
    feeds = {"registry": inputs.registry(), "encounters": inputs.encounters()}
    for is_leading in (True, False):
        process_next_batch(
            job,
            *[
                df.filter(lit((feed == ahead) == is_leading))
                for feed, df in feeds.items()
            ],
        )
    assert_matches_spec(job, name, inputs.data_dir)


def test_full_build_loads_each_line_exactly_once_after_crash(inputs, tmp_path):
    job = LiveBuild(inputs.spark, str(tmp_path))
    first_batch, second_batch = zip(
        *[split_into_batches(inputs.lines(feed), "line_id", 2) for feed in FEEDS]
    )
    process_next_batch(job, *first_batch)
    remove_last_commit(job)
    restarted_job = LiveBuild(inputs.spark, str(tmp_path))
    process_next_batch(restarted_job, *second_batch)
    assert_matches_spec(restarted_job, "stream_full_build", inputs.data_dir)

    quarantined_df = DataFrame.unionByName(
        *[loader.quarantine.read() for loader in restarted_job.loaders]
    )
    expected = collect_duckdb_result(
        connect(inputs.data_dir), spec_sql("ingest_quarantine")
    )
    assert diff_results(collect_spark_result(quarantined_df), expected) == ""


def test_running_loader_ingests_new_files(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    job = BronzeLoader(spark, str(tmp_path / "job"), ENCOUNTERS)
    query = job.start(stream_lines(spark, str(landing_dir)), every="200 milliseconds")
    try:
        for name in ("a", "b"):
            # Write one valid JSON line and one deliberately truncated line.
            valid_line = json.dumps(
                {"internal_patient_id": name, "source_system": ENCOUNTERS.source}
            )
            (tmp_path / name).write_text(f'{valid_line}\n{{"cut\n')
            (tmp_path / name).rename(landing_dir / f"{name}.jsonl")
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.internal_patient_id for row in job.result().collect()) == [
        "a",
        "b",
    ]
    quarantined_rows = job.quarantine.read().collect()
    assert sorted(Path(row.file_name).name for row in quarantined_rows) == [
        "a.jsonl",
        "b.jsonl",
    ]


def test_replay_into_same_folder_is_idempotent(inputs, tmp_path):
    original_conf = inputs.spark.conf.getAll
    for _ in range(2):
        job = QualityMonitor(inputs.spark, str(tmp_path))
        replay(job, inputs.encounters(), deliveries=2)
    assert_matches_spec(job, "stream_quality_monitor", inputs.data_dir)
    assert inputs.spark.conf.getAll == original_conf


def test_downstream_jobs_read_only_committed_timestamped_rows_from_expected_feed(
    spark, tmp_path
):
    def make_lines_df(*raw_lines):
        rows = [("a.jsonl", line) for line in raw_lines]
        return create_small_df(spark, rows, "file_name string, raw_line string")

    loader = BronzeLoader(spark, str(tmp_path), ENCOUNTERS)
    line_with_source = '{"source_system": "x"}'
    with pytest.raises(FeedError, match="None of 6 good"):
        loader.store(make_lines_df(*['{"x":1}'] * 6), 0)
    assert not loader.bronze.exists()

    for batch_id in (0, 1):
        loader.store(make_lines_df(line_with_source), batch_id)
    Path(loader.bronze.log.path, "0000000002").unlink()
    [row] = Inputs(spark, str(tmp_path)).encounters().collect()
    assert row.ingest_ts is not None


def test_small_batch_reads_only_affected_view_buckets(cluster, awkward_dir, tmp_path):
    job = LiveView(cluster, str(tmp_path / "job"))
    records = Inputs(cluster, awkward_dir).records()
    job.store(records, 0)
    new_encounter = make_encounter_row(
        make_valid_npi(99), "New Comer", address("99 New St")
    )
    batch_df = Inputs(
        cluster, write_tables(tmp_path, encounters=[new_encounter])
    ).records()
    affected_buckets = (
        with_keys(batch_df)
        .select(*[pmod(F.hash(key), lit(8)) for key in (NPI, SITE)])
        .first()
    )
    bucket_files = list(tmp_path.rglob("bucket_of_8=*/*.parquet"))
    for file in bucket_files:
        if int(file.parent.name[-1]) not in tuple(affected_buckets):
            file.write_text("made unreadable for the test")
    job.store(batch_df, 1)
    assert (
        bucket_files
        and job.view.batch(1).first().canonical_provider_name == "New Comer"
    )
