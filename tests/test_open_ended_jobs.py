"""Tests for shared practices and care communities, using known cases and quality metrics."""

from collections import defaultdict

from medroster.analytics.affiliations import shared_practices
from medroster.analytics.network import care_communities
from tests.samples import NPIS, address, make_encounter_row, write_tables


def test_practices_tolerate_typos_and_one_off_visits_and_isolate_shared_npis(
    spark, tmp_path
):
    elm = address("1 Elm Street", "Suite 2")
    oak = address("2 Oak St")
    elm_variant = address("1 ELM ST. STE 2", postal_code="01234-5678")
    patient_counts_by_npi = {
        NPIS[0]: [(elm, 6), (address("1 Eln Street", "Suite 2"), 2), (oak, 1)],
        NPIS[1]: [(elm_variant, 4), (None, 9)],
        NPIS[2]: [(oak, 5), (elm, 1)],
        NPIS[3]: [(address("2 oak street"), 3)],
        NPIS[4]: [(address("1 Elm Street", "Suite 3"), 3)],
        NPIS[5]: [(oak, 1)],
        NPIS[6]: [(address("9 Hospital Way"), 40), (elm, 20), (oak, 20)],
    }
    encounters = [
        make_encounter_row(npi, place=site_address, patient=f"P{patient_id}")
        for npi, site_counts in patient_counts_by_npi.items()
        for site_address, count in site_counts
        for patient_id in range(count)
    ]
    actual = shared_practices(
        spark, write_tables(tmp_path, encounters=encounters)
    ).collect()
    assert sorted(actual) == [
        (NPIS[0], NPIS[0], 2, 2, "1 ELM ST STE 2, 01234"),
        (NPIS[1], NPIS[0], 2, 1, "1 ELM ST STE 2, 01234"),
        (NPIS[2], NPIS[2], 2, 1, "2 OAK ST, 01234"),
        (NPIS[3], NPIS[2], 2, 1, "2 OAK ST, 01234"),
        (NPIS[4], NPIS[4], 1, 1, "1 ELM ST STE 3, 01234"),
        (NPIS[5], NPIS[5], 1, 0, None),
        (NPIS[6], NPIS[6], 1, 3, "9 HOSPITAL WAY, 01234"),
    ]


def test_providers_who_share_patients_form_a_community(spark, tmp_path):
    care_paths = (
        [NPIS[:3]] * 4 + [NPIS[3:6]] * 4 + [NPIS[2:4], NPIS[6:7], [None, "UNKNOWN"]]
    )
    encounters = [
        make_encounter_row(npi, patient=f"P{patient_id}", ts=f"2025-0{month}-01")
        for patient_id, care_path in enumerate(care_paths)
        for month, npi in enumerate(care_path, start=1)
    ]
    actual = care_communities(
        spark, write_tables(tmp_path, encounters=encounters)
    ).collect()
    assert sorted(actual) == [
        (NPIS[0], NPIS[0], 3, 4, 1.0),
        (NPIS[1], NPIS[0], 3, 8, 1.0),
        (NPIS[2], NPIS[0], 3, 5, 0.8),
        (NPIS[3], NPIS[3], 3, 5, 0.8),
        (NPIS[4], NPIS[3], 3, 8, 1.0),
        (NPIS[5], NPIS[3], 3, 4, 1.0),
        (NPIS[6], NPIS[6], 1, 0, None),
    ]


def test_community_modularity_exceeds_threshold(spark, generated_dir):
    memberships = care_communities(spark, generated_dir).collect()
    community_strengths = defaultdict(int)
    for row in memberships:
        community_strengths[row.community_id] += row.tie_weight
    total_weight = sum(community_strengths.values())
    internal_share = (
        sum(row.tie_weight * (row.internal_share or 0) for row in memberships)
        / total_weight
    )
    null_model_share = sum(
        (strength / total_weight) ** 2 for strength in community_strengths.values()
    )
    assert internal_share - null_model_share > 0.3
