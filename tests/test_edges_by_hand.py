"""Tests for ties, nulls and time boundaries, with manually computed expected results."""

from datetime import date

from medroster.analytics.affiliations import (
    affiliation_periods,
    affiliation_strength,
    site_monthly_turnover,
)
from medroster.analytics.buildings import sql_building_rollup
from medroster.analytics.network import patient_handoffs
from medroster.functions.address import ADDRESS_FIELDS, register_site_id, site_id_of
from medroster.mastering.sites import site_name_by_vote
from medroster.sources.inputs import Inputs
from medroster.streaming.activity import stream_site_daily
from medroster.streaming.registration import stream_recheck_encounters
from tests.samples import (
    NPIS,
    address,
    make_registry_row,
    make_encounter_row,
    write_tables,
)

ELM = address("1 Elm St")
OAK = address("2 Oak St")
A, B, C = NPIS[:3]


def run(job, spark, data_dir, *columns, **tables):
    return sorted(
        job(spark, write_tables(data_dir, **tables)).select(*columns).collect()
    )


def test_affiliation_period_splits_only_when_gap_exceeds_90_days(spark, tmp_path):
    timestamps = ["2025-01-01", "2025-04-01 23:59", "2025-04-01 08:00", "2025-07-01"]
    encounters = [make_encounter_row(A, place=ELM, ts=ts) for ts in timestamps]
    encounters.append({**encounters[0], "encounter_ts": None})
    columns = "period_number", "period_start", "period_end", "active_days"
    assert run(
        affiliation_periods, spark, tmp_path, *columns, encounters=encounters
    ) == [
        (1, date(2025, 1, 1), date(2025, 4, 1), 2),
        (2, date(2025, 7, 1), date(2025, 7, 1), 1),
    ]


def test_encounter_is_late_only_when_lag_exceeds_168_hours(spark, tmp_path):
    ts_by_npi = {
        A: "2025-03-01 12:00",
        B: "2025-03-01 11:59:59.999999",
        None: "2025-03-01 13:00",
    }
    encounters = [
        make_encounter_row(npi, place=ELM, ingest="2025-03-08 12:00", ts=ts)
        for npi, ts in ts_by_npi.items()
    ]
    columns = "encounter_count", "provider_count", "late_count"
    assert run(stream_site_daily, spark, tmp_path, *columns, encounters=encounters) == [
        (2, 1, 1)
    ]


def test_registry_336_hour_lookback_includes_start_and_excludes_end(spark, tmp_path):
    ingest_ts_by_case = {
        "too early": "2025-02-28 23:59:59.999999",
        "first": "2025-03-01",
        "last": "2025-03-14 23:59:59.999999",
        "same instant": "2025-03-15",
    }
    tables = {
        "encounters": [
            make_encounter_row(A, ingest=ts, patient=name)
            for name, ts in ingest_ts_by_case.items()
        ],
        "registry": [make_registry_row(A, ingest="2025-03-15")] * 2,
    }
    actual = run(
        stream_recheck_encounters, spark, tmp_path, "internal_patient_id", **tables
    )
    assert actual == [("first",), ("last",)]


def test_handoffs_allow_up_to_720_hours_and_break_timestamp_ties_by_npi(
    spark, tmp_path
):
    visits_by_patient = {
        "on the limit": [(A, "2025-01-01"), (B, "2025-01-31")],
        "beyond it": [(A, "2025-01-01"), (C, "2025-01-31 00:00:00.000001")],
        "tied": [(B, "2025-02-01"), (A, "2025-02-01")],
        None: [(B, "2025-01-01"), (C, "2025-01-02")],
    }
    encounters = [
        make_encounter_row(npi, patient=patient, ts=ts)
        for patient, visits in visits_by_patient.items()
        for npi, ts in visits
    ]
    assert run(patient_handoffs, spark, tmp_path, "*", encounters=encounters) == [
        (A, B, 2, 2, 360.0)
    ]


def test_most_recent_site_is_primary_when_visit_counts_tie(spark, tmp_path):
    encounters = [make_encounter_row(A, place=ELM, ts="2025-01-01")] * 3
    encounters.append(make_encounter_row(A, place=OAK, ts="2025-01-02", patient=None))
    columns = "patient_count", "visit_count", "visit_share", "is_primary"
    actual = run(affiliation_strength, spark, tmp_path, *columns, encounters=encounters)
    assert actual == [(0, 1, 0.5, True), (1, 1, 0.5, False)]


def test_turnover_counts_inactive_month_as_leaving_and_rejoining(spark, tmp_path):
    visits = [
        (A, "2025-01-31 23:59"),
        (A, "2025-03-01"),
        (B, "2025-01-01"),
        (B, "2025-02-01"),
    ]
    encounters = [make_encounter_row(npi, place=ELM, ts=ts) for npi, ts in visits]
    columns = "roster_month", "active_providers", "joined_providers", "left_providers"
    actual = run(
        site_monthly_turnover, spark, tmp_path, *columns, encounters=encounters
    )
    assert [row[1:] for row in actual] == [(2, 2, 0), (1, 0, 1), (1, 1, 1), (0, 0, 1)]


def test_site_name_vote_prefers_registry_and_breaks_ties_lexicographically(
    spark, tmp_path
):
    sites = [
        (ELM, "Zed"),
        (ELM, " Abe "),
        (ELM, " "),
        (ELM, None),
        (OAK, "Seen"),
        (OAK, "Seen"),
    ]
    tables = {
        "encounters": [
            make_encounter_row(A, place=addr, site=name) for addr, name in sites
        ],
        "registry": [
            make_registry_row(A, place=OAK, site="Listed"),
            make_registry_row(A, place=ELM),
        ],
    }
    columns = "canonical_practice_name", "winning_votes", "total_votes"
    actual = run(site_name_by_vote, spark, tmp_path, *columns, **tables)
    assert actual == [("Abe", 1, 2), ("Listed", 1, 1)]


def test_suites_roll_up_to_one_building_unless_unit_is_in_line1(spark, tmp_path):
    suites = [address("1 ELM ST", f"Suite {number}") for number in (1, 2)]
    encounters = [
        make_encounter_row(A, place=addr)
        for addr in (*suites, address("1 Elm St Suite 1"), None)
    ]
    tables = {
        "encounters": [*encounters, make_encounter_row("123", place=ELM)],
        "registry": [make_registry_row(B, place=OAK)],
    }
    columns = "site_count", "unit_count", "link_count", "provider_count"
    actual = run(sql_building_rollup, spark, tmp_path, *columns, **tables)
    assert actual == [(1, 0, 0, 0), (1, 0, 1, 1), (3, 2, 2, 1)]


def test_sql_site_id_function_matches_published_site_id(spark, awkward_dir):
    register_site_id(spark)
    records_df = (
        Inputs(spark, awkward_dir)
        .records()
        .select(*ADDRESS_FIELDS, site_id_of().alias("id"))
    )
    mismatched_df = records_df.filter(
        "id IS DISTINCT FROM site_id(line1, city, state, postal_code, line2)"
    )
    assert mismatched_df.isEmpty()
    actual = spark.sql(
        "SELECT site_id('100 Main St ', 'Austin', 'tx', '78701')"
    ).first()
    assert actual == ("57bf5aa6441ddac4",)
