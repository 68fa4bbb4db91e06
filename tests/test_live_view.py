"""Tests for the live view's per-batch reads and edge cases. All records are synthetic."""

from medroster.mastering.keys import NPI
from medroster.operators.hot_keys import TASK_BYTES_SETTING
from medroster.plans.canonical import build_gold
from medroster.sources.inputs import Inputs
from medroster.sources.tables import KeyedTable, staged_for
from medroster.streaming.mastering import LiveView
from tests.comparison import diff_results, collect_spark_result
from tests.samples import (
    NPIS,
    address,
    make_registry_row,
    make_valid_npi,
    make_encounter_row,
    write_tables,
)
from tests.work import counting_work


def build_input_records(spark, data_dir, **tables):
    return Inputs(spark, write_tables(data_dir, **tables)).records()


def test_batch_does_not_rescan_links_for_key_lookups(cluster, tmp_path):
    cluster.conf.unset(TASK_BYTES_SETTING)
    job = LiveView(cluster, str(tmp_path / "job"), buckets=2)
    for batch_id, indices, max_scans in [(0, range(50), 6), (1, range(50, 1050), 14)]:
        encounters = [
            make_encounter_row(make_valid_npi(n), "Ana Velk", address(f"{n} Elm St"))
            for n in indices
        ]
        records_df = build_input_records(
            cluster, tmp_path / str(batch_id), encounters=encounters
        )
        with counting_work(cluster) as metrics:
            job.store(records_df, batch_id)
        assert len(encounters) <= metrics.rows_read <= max_scans * len(encounters)
    assert job.result().count() == 1050


def test_buckets_are_resolved_without_a_scan(cluster, tmp_path):
    table = KeyedTable(cluster, str(tmp_path), [NPI], NPI, buckets=16)
    keys_df = cluster.range(3).selectExpr(f"string(nullif(id, 0)) AS {NPI}")
    for batch_id, batch_df in enumerate([keys_df, keys_df.filter("false")]):
        table.insert_unseen(batch_id, batch_df)
        with staged_for(batch_df, table) as (staged_df, [buckets]):
            with counting_work(cluster) as metrics:
                assert table.buckets_of(batch_id) == sorted(buckets)
                result_df = table.lookup(staged_df, buckets)
            assert metrics.stages == 0 and set(result_df.collect()) == set(
                batch_df.collect()
            )


def test_view_matches_full_build_with_nulls_duplicates_and_empty_batches(
    cluster, tmp_path
):
    elm = address("1 Elm St")
    encounters = [
        make_encounter_row(NPIS[0], None, elm),
        make_encounter_row(None, "Staff", elm),
        make_encounter_row(NPIS[1]),
        make_encounter_row(""),
    ] * 2
    registry = [
        make_registry_row(NPIS[1], "MARN, BO"),
        make_registry_row(None, None, elm, site="Elm Clinic"),
    ]
    job = LiveView(cluster, str(tmp_path / "job"), buckets=2)
    batches = [
        {},
        {"encounters": encounters},
        {"encounters": encounters, "registry": registry},
    ]
    for batch_id, tables in enumerate(batches):
        records_df = build_input_records(cluster, tmp_path / str(batch_id), **tables)
        job.store(records_df, batch_id)
    job.store(records_df.filter("false"), len(batches))
    expected_df = build_gold(records_df, str(tmp_path / "rebuilt"), ["gold_view"])[
        "gold_view"
    ]
    assert (
        diff_results(
            collect_spark_result(job.result()), collect_spark_result(expected_df)
        )
        == ""
    )
