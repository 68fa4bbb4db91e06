"""Tests for postal grading on known cases. All addresses and their errors are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from medroster.matching.postal import postal_grade_addresses
from tests.samples import address, make_encounter_row, write_tables

LAST_LINE = "VELDEN QX 01234"


def grade_addresses(spark, base_dir, addresses, street_ranges=()):
    """Map each raw address to its delivery line, last line, corrections and grade."""
    data_dir = write_tables(
        base_dir,
        encounters=[
            make_encounter_row(None, place=raw_address) for raw_address in addresses
        ],
    )
    if street_ranges:
        defaults = {
            "direction": None,
            "city": "VELDEN",
            "state": "QX",
            "postal_code": "01234",
        }
        columns = ("from_number", "to_number", "street_name", "suffix")
        streets = pa.Table.from_pylist(
            [{**defaults, **dict(zip(columns, row))} for row in street_ranges]
        )
        streets = streets.set_column(
            0, "direction", streets["direction"].cast(pa.string())
        )
        pq.write_table(streets, base_dir / "postal_streets.parquet")
    graded_rows = postal_grade_addresses(spark, data_dir).collect()
    assert sum(row.record_count for row in graded_rows) == len(addresses)
    return {
        r[:5]: (r.delivery_line, r.last_line, r.corrections, r.grade)
        for r in graded_rows
    }


def index_expected_by_address(cases):
    return {
        tuple(raw_address.values()): tuple(expected) for raw_address, *expected in cases
    }


def test_corrects_rare_spellings_and_preserves_distinct_addresses(spark, tmp_path):
    elmwood = address("12 North Elmwood Street", "Suite 4")
    main = address("12 Main St")
    harbor = address("900 Harbor Rd", None, "Marnow", "QY", "99999")
    bldg2_line = "12 MAIN ST BLDG 2 STE 4"
    bldg3_line = "12 MAIN ST BLDG 3 STE 4"
    elmwood_line = "12 N ELMWOOD ST STE 4"
    marnow_last_line = "MARNOW QY 99999"
    cases = [
        (elmwood, elmwood_line, LAST_LINE, None, "deliverable"),
        (
            address("12 n. elmwood st., suite 4"),
            elmwood_line,
            LAST_LINE,
            None,
            "deliverable",
        ),
        (
            address("12 North Elmwood Street|Suite #4"),
            elmwood_line,
            LAST_LINE,
            None,
            "deliverable",
        ),
        (
            address("12 N Elmwood St Ste 4", "Suite 4, ring twice"),
            elmwood_line,
            LAST_LINE,
            None,
            "deliverable",
        ),
        (
            {**elmwood, "postal_code": "012345678"},
            elmwood_line,
            f"{LAST_LINE}-5678",
            None,
            "deliverable",
        ),
        (
            {**elmwood, "line1": "12 N Elmwod St"},
            elmwood_line,
            LAST_LINE,
            "street_name",
            "corrected",
        ),
        (
            address("12 N Elmwood Sy", "Ste 4"),
            elmwood_line,
            LAST_LINE,
            "street_name,street_suffix",
            "corrected",
        ),
        (
            {**elmwood, "postal_code": "1234"},
            elmwood_line,
            LAST_LINE,
            "zip5",
            "corrected",
        ),
        (
            {**elmwood, "city": "Marnow", "state": None},
            elmwood_line,
            LAST_LINE,
            "city,state",
            "corrected",
        ),
        (main, "12 MAIN ST", LAST_LINE, None, "deliverable"),
        (
            address("12 Main St Bldg 2", "Suite 4"),
            bldg2_line,
            LAST_LINE,
            None,
            "deliverable",
        ),
        (
            address("12 Main St Bldg 3", "Suite 4"),
            bldg3_line,
            LAST_LINE,
            None,
            "deliverable",
        ),
        (
            address("12 Main St Bldg 2 Ste 4"),
            bldg2_line,
            LAST_LINE,
            None,
            "deliverable",
        ),
        (
            address("12 Main St", "Bldg 2 Ste 4"),
            bldg2_line,
            LAST_LINE,
            None,
            "deliverable",
        ),
        (
            address("12 Main Street|Rear", "Fl 2"),
            "12 MAIN ST REAR FL 2",
            LAST_LINE,
            None,
            "deliverable",
        ),
        (
            {**main, "city": "Rear|Velden"},
            "12 MAIN ST REAR",
            LAST_LINE,
            None,
            "deliverable",
        ),
        (harbor, "900 HARBOR RD", marnow_last_line, None, "deliverable"),
        (
            {**harbor, "postal_code": "01234"},
            "900 HARBOR RD",
            marnow_last_line,
            "zip5",
            "corrected",
        ),
        (address("12 S Elmwood St"), "12 S ELMWOOD ST", LAST_LINE, None, "unverified"),
        (address("12 N Elmwood Ct"), "12 N ELMWOOD CT", LAST_LINE, None, "unverified"),
        (address("14 N Elmwod St"), "14 N ELMWOD ST", LAST_LINE, None, "unverified"),
        (address("PO Box 7"), "PO BOX 7", LAST_LINE, None, "unverified"),
        (
            address("1 asdf", None, "nowhere", "ZZZZ", "00000"),
            *("1 ASDF", "NOWHERE ZZZZ 00000", None, "unverified"),
        ),
        (address("Elmwood St"), "ELMWOOD ST", LAST_LINE, None, "incomplete"),
        (
            address("3 Oak St", postal_code=None),
            "3 OAK ST",
            "VELDEN QX",
            None,
            "incomplete",
        ),
        (address(" ", None, "", None, None), None, None, None, "blank"),
    ]
    addresses = [elmwood, main, harbor] * 8 + [case[0] for case in cases]
    assert grade_addresses(spark, tmp_path, addresses) == index_expected_by_address(
        cases
    )


def test_postal_reference_validates_and_corrects_without_penalizing_coverage_gaps(
    spark, tmp_path
):
    street_ranges = [
        (100, 199, "BIRCHWOOD", "ST"),
        (1, 99, "LARKSPUR", "RD"),
        (1, 9, "BIRCHWOOL", "ST"),
    ]
    street_ranges += [(1, 99, "LARKSPAR", "RD")]
    unlisted_address = address("5 Birchwood St")
    frequent_address = address("7 Larkspur Rd")
    cases = [
        (
            address("100 Birchwood St"),
            "100 BIRCHWOOD ST",
            LAST_LINE,
            None,
            "deliverable",
        ),
        (
            address("199 Birchwod St"),
            "199 BIRCHWOOD ST",
            LAST_LINE,
            "street_name",
            "corrected",
        ),
        (
            address("200 Birchwood St"),
            "200 BIRCHWOOD ST",
            LAST_LINE,
            None,
            "unverified",
        ),
        (
            address("3 Larkspur Rd", postal_code=None),
            "3 LARKSPUR RD",
            LAST_LINE,
            "zip5",
            "corrected",
        ),
        (
            address("4 Larkspur Rd", city="Marnow"),
            "4 LARKSPUR RD",
            LAST_LINE,
            "city",
            "corrected",
        ),
        (address("7 Larkspar Rd"), "7 LARKSPAR RD", LAST_LINE, None, "deliverable"),
        (frequent_address, "7 LARKSPUR RD", LAST_LINE, None, "deliverable"),
        (unlisted_address, "5 BIRCHWOOD ST", LAST_LINE, None, "deliverable"),
    ]
    addresses = (
        [unlisted_address] * 2 + [frequent_address] * 30 + [case[0] for case in cases]
    )
    assert grade_addresses(
        spark, tmp_path, addresses, street_ranges
    ) == index_expected_by_address(cases)


def test_corrects_corrupted_addresses_and_preserves_valid_ones(
    spark, generated_dir, tmp_path
):
    rng, valid, corrupted = random.Random(17), {}, {}
    for street in pq.read_table(f"{generated_dir}/postal_streets.parquet").to_pylist():
        parts = [
            street[part]
            for part in ("from_number", "direction", "street_name", "suffix")
        ]
        locality = [street[part] for part in ("city", "state", "postal_code")]
        line, street_name = (
            " ".join(str(part) for part in parts if part is not None),
            parts[2],
        )
        valid[(line, None, *locality)] = expected = (line, " ".join(locality))
        typo_index = rng.randrange(1, len(street_name))
        typo_line = line.replace(
            street_name,
            street_name[:typo_index]
            + rng.choice(["", "X"])
            + street_name[typo_index + 1 :],
        )
        variants = [
            (typo_line, None, *locality),
            (line, None, "ELSEWHERE", *locality[1:]),
        ]
        variants += [
            (line, None, *locality[:2], postal_code)
            for postal_code in (None, locality[2][:4], "00001")
        ]
        corrupted[rng.choice(variants)] = expected
    actual = grade_addresses(
        spark, tmp_path, [address(*fields) for fields in [*valid] * 5 + [*corrupted]]
    )
    assert sum(
        actual[raw][:2] == expected for raw, expected in corrupted.items()
    ) >= 0.97 * len(corrupted)
    assert sum(
        actual[raw][:2] != expected for raw, expected in valid.items()
    ) <= 0.001 * len(valid)
