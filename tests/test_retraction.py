"""Tests for retraction read volume and edge cases. All records are synthetic."""

import pytest
from pyspark.sql.functions import col

from medroster.plans.canonical import build_gold
from medroster.plans.retraction import RetractableGold, retract_loads
from medroster.sources.inputs import Inputs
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

ELM, OAK, ASH = map(address, ("1 Elm St", "2 Oak St", "3 Ash St"))


def test_retraction_reads_distinct_values_instead_of_all_records(spark, tmp_path):
    days = [
        f"2025-{month:02}-{day:02}" for month in range(1, 13) for day in range(1, 29)
    ]
    encounters = [make_encounter_row(NPIS[0], "Ana Velk", ELM, day) for day in days]
    encounters.append(make_encounter_row(NPIS[0], "Abe Velk", OAK, "2025-06-15"))
    records = Inputs(
        spark, write_tables(tmp_path / "data", encounters=encounters)
    ).records()
    gold = RetractableGold(spark, str(tmp_path / "gold"))
    with counting_work(spark) as store_metrics:
        gold.store(records)
    with counting_work(spark) as retraction_metrics:
        gold.withdraw(at("2025-06-01"), at("2025-07-01"))
    view = gold.tables()["gold_view"].select(
        "canonical_provider_name", "practice_line1"
    )
    assert view.collect() == [("Ana Velk", "1 ELM ST")]
    assert 0 < retraction_metrics.rows_read < len(encounters) / 4
    assert store_metrics.rows_read < 5 * len(encounters)


def test_load_between_two_retracted_ranges_keeps_its_values(spark, tmp_path):
    encounters = [
        make_encounter_row(npi, name, site_address, day)
        for npi, name, site_address, days in [
            (NPIS[0], "Ana Velk", ELM, ["2025-02-01", "2025-03-01", "2025-06-30"]),
            (NPIS[0], "Abe Velk", OAK, ["2025-02-01", "2025-06-30"]),
            (NPIS[1], None, None, ["2025-01-31", "2025-04-01", "2025-06-01"]),
            (None, "Desk", ASH, ["2025-06-02"]),
            (None, "Staff", None, ["2025-02-02", "2025-05-31", "2025-06-02"]),
        ]
        for day in days * 2
    ]
    registry = [
        make_registry_row(NPIS[0], "VELK, ANA", ELM, "2025-06-10", site="Elm Clinic")
    ]
    data_dir = write_tables(tmp_path / "data", registry=registry, encounters=encounters)
    records = Inputs(spark, data_dir).records()
    gold = RetractableGold(spark, str(tmp_path))
    gold.store(records)
    for start, end in [("2025-06-01", "2025-07-01"), ("2025-02-01", "2025-03-01")]:
        gold.withdraw(at(start), at(end))
        records = records.filter(
            (col("ingest_ts") < at(start)) | (col("ingest_ts") >= at(end))
        )
        tables = gold.tables()
        for name, rebuilt_df in build_gold(records, str(tmp_path / start)).items():
            assert (
                diff_results(
                    collect_spark_result(tables[name]), collect_spark_result(rebuilt_df)
                )
                == ""
            )
    assert rebuilt_df.count() == 2


@pytest.mark.parametrize(
    ("day", "action"), [("2025-05-15", "unchanged"), ("2025-06-15", "updated")]
)
def test_record_with_null_ingest_ts_is_kept_until_retraction_affects_its_key(
    spark, tmp_path, day, action
):
    encounters = [
        make_encounter_row(NPIS[0], "Ana Velk", ELM, ingest_date)
        for ingest_date in ("2025-01-01", day, "2025-12-01")
    ]
    encounters.append(
        {**make_encounter_row(NPIS[0], "Abe Velk", ELM), "ingest_ts": None}
    )
    [row] = retract_loads(
        spark, write_tables(tmp_path, encounters=encounters)
    ).collect()
    assert row.retract_action == action
