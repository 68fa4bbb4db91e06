"""Tests for stored tables and incremental stores: atomicity, replays, late data and compaction."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from medroster.mastering import history
from medroster.plans.incremental import (
    ProviderHistory,
    SiteKeyMap,
    SiteStore,
    merge_providers,
    site_surrogate_ids,
)
from medroster.session import create_small_df
from medroster.sources import storage
from medroster.sources.inputs import Inputs
from medroster.sources.storage import new_folder, shared_folder, temporary_table
from medroster.sources.tables import KeyedTable, UpsertTable
from medroster.specs import expand_ctes
from tests.comparison import connect, diff_results, collect_spark_result
from tests.samples import (
    NPIS,
    address,
    make_registry_row,
    make_encounter_row,
    write_tables,
)

UUID_PATTERN = r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def make_counts_df(spark, *rows):
    return create_small_df(spark, rows, "key string, n bigint")


def add(table, batch_id, *rows):
    table.merge(batch_id, make_counts_df(table.spark, *rows), [F.sum("n").alias("n")])


@pytest.fixture(params=["spark", "cluster"])
def session(request):
    """Return a session that either reads small stored tables in full or uses key lookups."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(session, tmp_path):
    return UpsertTable(session, str(tmp_path / "table"), ["key"])


def test_merge_writes_only_changed_rows_and_ignores_replayed_batch(table):
    add(table, "first-load 1/2", ("a", 1), (None, 1), ("b", 1), ("b", 1))
    add(table, 2, (None, 2), ("b", 0), ("c", 1))
    add(table, 2, (None, 2), ("b", 0), ("c", 1))
    assert dict(table.read().collect()) == {"a": 1, None: 3, "b": 2, "c": 1}
    assert dict(table.batch(2).collect()) == {None: 3, "c": 1}
    assert dict(table.read(as_of="first-load 1/2").collect()) == {
        "a": 1,
        None: 1,
        "b": 2,
    }


def test_failed_batch_leaves_table_unchanged(spark, table):
    add(table, 1, ("a", 1))
    failing_df = spark.range(1).selectExpr(
        "'a' AS key", "bigint(raise_error('lost')) AS n"
    )
    with pytest.raises(PySparkException):
        table.upsert(2, failing_df)
    make_counts_df(spark, ("half written", 9)).write.mode("append").parquet(
        f"{table.path}/version=2"
    )
    assert dict(table.read().collect()) == {"a": 1}
    add(table, 2, ("a", 1))
    assert dict(table.read().collect()) == {"a": 2}


def test_compaction_preserves_rows_history_and_batch_ids(table):
    table.max_folders = 2
    for batch_id in range(4):
        add(table, batch_id, ("all", 1), (f"k{batch_id}", 1))
    add(table, 0, ("all", 1))
    assert sum(commit.is_compaction for commit in table.log.read()) == 1
    assert dict(table.read().collect()) == {
        "all": 4,
        "k0": 1,
        "k1": 1,
        "k2": 1,
        "k3": 1,
    }
    assert dict(table.read(as_of=1).collect()) == {"all": 2, "k0": 1, "k1": 1}
    assert dict(table.batch(2).collect()) == {"all": 3, "k2": 1}


def test_compacting_small_batches_does_not_rewrite_large_initial_load(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.max_folders = 2
    table.upsert("load", spark.range(20_000).selectExpr("string(id) AS key", "id AS n"))
    for batch_id in range(3):
        add(table, batch_id, ("7", 1), (f"k{batch_id}", 1))
    assert [commit.since for commit in table.log.read() if commit.is_compaction] == [
        2,
        2,
    ]
    initial_counts = {str(i): i for i in range(20_000)}
    reopened = UpsertTable(spark, table.path, ["key"])
    assert dict(reopened.read().collect()) == {
        **initial_counts,
        "7": 10,
        "k0": 1,
        "k1": 1,
        "k2": 1,
    }
    assert reopened.lookup(make_counts_df(spark, ("7", 0))).collect() == [("7", 10)]


def test_data_and_metadata_file_reads_per_batch_stay_bounded(
    spark, tmp_path, monkeypatch
):
    resolve_calls = []
    original_resolve = storage._resolve
    table = KeyedTable(spark, str(tmp_path), ["key", "n"], "n")
    table.max_folders = 6
    monkeypatch.setattr(
        storage,
        "_resolve",
        lambda *args: resolve_calls.append(args) or original_resolve(*args),
    )
    call_counts = []
    for batch_id in range(50):
        resolve_calls.clear()
        table.insert_unseen(
            batch_id,
            make_counts_df(spark, ("always", 0), (f"k{batch_id}", batch_id % 2)),
        )
        call_counts.append(len(resolve_calls))
        assert len(table.read().inputFiles()) <= 2 * table.max_folders
    assert max(call_counts[25:]) <= max(call_counts[:25])
    table.insert_unseen(3, make_counts_df(spark, ("replayed", 0)))
    assert table.read().count() == 51


def test_release_deletes_materialized_files(spark):
    materialized_df = storage.materialize(spark.range(3))
    folder = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
    storage.release(materialized_df)
    assert not folder.exists()


def test_lookup_prunes_partitions(cluster, tmp_path):
    table = KeyedTable(cluster, str(tmp_path), ["key", "month"], "month")
    march, april = date(2025, 3, 1), date(2025, 4, 1)

    def make_keys_df(*rows):
        return create_small_df(cluster, rows, "key string, month date")

    table.insert_unseen(1, make_keys_df(("a", march), ("a", april), ("a", None)))
    for file in tmp_path.glob("version=1/month=2025-03-01/*.parquet"):
        file.write_text("made unreadable for the test")
    table.insert_unseen(
        2, make_keys_df(("a", april), ("b", april), ("a", None), ("b", None))
    )
    assert set(table.batch(2).collect()) == {("b", april), ("b", None)}


def test_read_before_first_commit_raises_file_not_found(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_intermediate_results_use_shared_folder_and_temporary_tables_are_removed(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "someone else's").write_text("kept")
    assert shared_folder(session) == str(tmp_path)
    assert Path(new_folder(session, "step")).is_relative_to(tmp_path)
    with temporary_table(session.range(3)) as temp_df:
        assert temp_df.count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert [file.name for file in tmp_path.rglob("*") if file.is_file()] == [
        "someone else's"
    ]


def test_registry_value_takes_precedence_over_encounter_value_that_sorts_first(
    spark, tmp_path
):
    site_address = address("1 Elm St")
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path,
            registry=[
                make_registry_row(NPIS[0], place=site_address, site="Zed Clinic")
            ],
            encounters=[
                make_encounter_row(NPIS[0], place=site_address, site="Abe Clinic")
            ],
        ),
    )
    store = SiteStore(spark, str(tmp_path / "sites"))
    names = []
    for batch_id, records in enumerate(
        [inputs.encounters(), inputs.registry(), inputs.encounters()]
    ):
        store.merge(batch_id, records)
        names.append(store.gold().first().canonical_practice_name)
    assert names == ["Abe Clinic", "Zed Clinic", "Zed Clinic"]


def test_merge_providers_is_idempotent_and_inserts_new_records(spark, tmp_path):
    def run_merge(*encounters):
        data_dir = write_tables(
            tmp_path / f"{len(encounters)} visits", encounters=list(encounters)
        )
        merged_df = merge_providers(spark, data_dir, str(tmp_path / "out"))
        return dict(merged_df.select("provider_npi", "merge_action").collect())

    initial_rows = [
        make_encounter_row(NPIS[0], ingest="2025-03-01"),
        make_encounter_row(NPIS[1], ingest="2025-11-01"),
    ]
    expected_actions = {NPIS[0]: "unchanged", NPIS[1]: "inserted"}
    assert run_merge(*initial_rows) == run_merge(*initial_rows) == expected_actions
    assert run_merge(
        *initial_rows, make_encounter_row(NPIS[2], ingest="2025-12-01")
    ) == {**expected_actions, NPIS[2]: "inserted"}


def test_history_handles_out_of_order_and_duplicate_batches(
    session, awkward_dir, tmp_path
):
    registry = Inputs(session, awkward_dir).registry()
    store = ProviderHistory(session, str(tmp_path))
    shard = pmod(F.hash("ingest_ts", "provider_name"), lit(3))
    for batch_id, shard_id in enumerate([2, 0, 1, 0]):
        store.merge(batch_id, registry.filter(shard == shard_id))
    expected_df = history.build_scd2_history(
        history.mark_versions(history.extract_registry_values(registry))
    )
    assert (
        diff_results(
            collect_spark_result(store.read()), collect_spark_result(expected_df)
        )
        == ""
    )
    assert store.table.batch(3).isEmpty()


def test_surrogate_ids_are_unique_and_stable(spark, generated_dir, tmp_path):
    initial_rows = site_surrogate_ids(spark, generated_dir, str(tmp_path)).collect()
    uuids = {row.practice_site_id: row.site_uuid for row in initial_rows}
    assert len(initial_rows) == len(uuids) == len(set(uuids.values()))
    assert all(re.fullmatch(UUID_PATTERN, uuid) for uuid in uuids.values())
    assert all(
        r.previous_uuid == (r.site_uuid if r.first_load == 1 else None)
        for r in initial_rows
    )

    sql = """-- uses: records
        SELECT practice_site_id, if(bool_or(is_early), 1, 2) FROM records GROUP BY 1"""
    expected_first_loads = dict(connect(generated_dir).sql(expand_ctes(sql)).fetchall())
    assert {
        row.practice_site_id: row.first_load for row in initial_rows
    } == expected_first_loads

    key_map = SiteKeyMap(spark, str(tmp_path / "site_key_map"))
    key_map.load(3, Inputs(spark, generated_dir).records())
    assert (
        dict(key_map.table.read().select("practice_site_id", "site_uuid").collect())
        == uuids
    )
