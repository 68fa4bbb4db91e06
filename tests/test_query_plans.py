"""Tests for the query plan properties that the jobs rely on to scale."""

import re

import pytest

from medroster.mastering.keys import standardize, filter_valid_keys
from medroster.mastering.links import link_with_fallback, master_links
from medroster.mastering.providers import master_providers
from medroster.mastering.sites import master_sites
from medroster.plans.canonical import derive_gold, split_loads, write_silver
from medroster.sources.feeds import ENCOUNTERS
from medroster.sources.inputs import Inputs
from medroster.sources.json_lines import select_valid_records, parse_and_validate_lines
from tests.samples import ABBREVIATIONS


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def inputs(cluster, awkward_dir):
    cluster.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return Inputs(cluster, awkward_dir)


def test_mastering_uses_no_python_udfs(inputs):
    for transform in (master_providers, master_sites, master_links):
        assert not re.search(
            "Python|Pandas|Arrow", get_executed_plan(transform(inputs.records()))
        )


def test_links_use_one_pruned_scan_one_hash_and_one_shuffle_without_sort_aggregate(
    inputs,
):
    plan = get_executed_plan(master_links(inputs.records()))
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan)
    assert re.sub("<line1.*?>", "", read_schema) == (
        "struct<treating_provider_npi:string,encounter_location_address:struct>"
    )
    assert "PushedFilters: [IsNotNull(treating_provider_npi)]" in plan
    assert (
        plan.count("sha1("),
        plan.count("Exchange"),
        plan.count("SortAggregate"),
    ) == (1, 1, 0)


def test_providers_prune_address_and_partially_aggregate_before_single_shuffle(inputs):
    plan = get_executed_plan(master_providers(inputs.records()))
    assert "address" not in plan
    assert (
        plan.count("Exchange") == 1 and "partial_min" in plan.partition("Exchange")[2]
    )


def test_incremental_load_pushes_down_ingest_ts_filter(inputs):
    _, incremental_df = split_loads(inputs.records(), "2025-10-01")
    pushed_filters = re.findall(
        r"PushedFilters: \[.*GreaterThanOrEqual\(ingest_ts",
        get_executed_plan(incremental_df),
    )
    assert len(pushed_filters) == 2


def test_fallback_linking_scans_encounters_once(inputs):
    plan = get_executed_plan(link_with_fallback(inputs.registry(), inputs.encounters()))
    assert plan.count("encounters.parquet") == 1


def test_filters_do_not_duplicate_expensive_expressions(inputs):
    assert get_executed_plan(filter_valid_keys(inputs.encounters())).count("sha1(") == 1
    bronze_df = select_valid_records(
        parse_and_validate_lines(inputs.lines(ENCOUNTERS), ENCOUNTERS)
    )
    assert get_executed_plan(bronze_df).count("from_json(") == 1
    # Use the optimized plan because the physical plan omits an aggregate's output expressions.
    standardized_df = standardize(inputs.encounters(), ABBREVIATIONS).where(
        "line1 = '1 ELM ST'"
    )
    assert (
        standardized_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_replace(")
        == 5
    )


def test_standardization_runs_per_distinct_address_not_per_record(inputs):
    plan = get_executed_plan(standardize(inputs.encounters(), ABBREVIATIONS))
    assert "regexp_replace(" not in plan.partition("Exchange")[2]


def test_gold_view_salts_both_joins_without_forcing_broadcast(inputs, tmp_path):
    plan = get_executed_plan(
        derive_gold(write_silver(inputs.records(), str(tmp_path)), "gold_view")
    )
    assert len(re.findall(r"SortMergeJoin \[.*_salt", plan)) == 2
    assert not re.search("Broadcast|CartesianProduct|NestedLoop", plan)
