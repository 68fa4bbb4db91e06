"""Test column expressions against Python reference implementations and known values."""

import hashlib
import random
from datetime import date

import pytest
from pyspark.sql.functions import array, col, struct, unix_micros

from medroster.functions.address import (
    EMPTY_SITE_ID,
    has_address,
    site_id_of,
    standard_address,
)
from medroster.functions.dates import parse_iso_timestamp, utc_date, utc_month
from medroster.functions.names import normalize_name_key, name_key_of, name_words
from medroster.functions.npi import has_valid_check_digit, is_valid_npi
from medroster.functions.text import WHITESPACE, WHITESPACE_CLASS, find_all
from medroster.matching.street import with_postal_parts
from medroster.session import create_small_df
from tests.samples import ABBREVIATIONS, ADDRESS_FIELDS, at, make_valid_npi

ADDRESS_DDL = ", ".join(f"{field} string" for field in ADDRESS_FIELDS)


def evaluate(spark, column, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column).collect()]


def compute_site_ids(spark, addresses):
    df = create_small_df(spark, addresses, ADDRESS_DDL)
    return [row[0] for row in df.select(site_id_of()).collect()]


def test_whitespace_constant_matches_python_isspace():
    assert WHITESPACE == "".join(
        chr(code) for code in range(0x10000) if chr(code).isspace()
    )


def test_whitespace_regex_class_matches_whitespace_constant(spark):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000)]))
    matches = evaluate(spark, find_all("value", f"[{WHITESPACE_CLASS}]"), [all_chars])
    assert matches == [list(WHITESPACE)]


def test_known_site_ids(spark):
    assert compute_site_ids(
        spark,
        [
            ("100 Main St", None, "Austin", "TX", "78701"),
            ("\t100  MAIN ST\xa0", "", "austin", "tx", " 78701"),
            (None,) * 5,
            (" ", "", "\r\n", None, "　"),
        ],
    ) == ["57bf5aa6441ddac4", "57bf5aa6441ddac4", EMPTY_SITE_ID, EMPTY_SITE_ID]


def test_site_id_matches_python_on_random_text(spark):
    rng = random.Random(1)
    alphabet = [*"aZ9|ßéŉǆﬁ𝒜​﻿\x00", *WHITESPACE, *" " * 20]

    def make_random_field(characters):
        return (
            None
            if rng.random() < 0.3
            else "".join(rng.choices(characters, k=rng.randrange(7)))
        )

    def compute_expected_id(line1, line2, city, state, postal_code):
        parts = [
            (text or "").strip().upper()
            for text in (line1, city, state, postal_code, line2)
        ]
        return hashlib.sha1("|".join(parts).replace("  ", " ").encode()).hexdigest()[
            :16
        ]

    addresses = [
        tuple(make_random_field(characters) for _ in ADDRESS_FIELDS)
        for characters in [alphabet, "aZ9-aZ9~| "] * 3000
    ]
    site_ids = compute_site_ids(spark, addresses)
    assert site_ids == [compute_expected_id(*address) for address in addresses]
    flags = (
        create_small_df(spark, addresses, ADDRESS_DDL).select(has_address()).collect()
    )
    assert [flag for (flag,) in flags] == [
        site_id != EMPTY_SITE_ID for site_id in site_ids
    ]


def test_standard_address_abbreviates_whole_words_in_street_lines_once(spark):
    address = (" 1\xa0north,Streetly  Street.", " . ", "North", "q.x", "")
    raw_df = create_small_df(spark, [address], ADDRESS_DDL)
    chained_abbreviations = {**ABBREVIATIONS, "ST": "SAINT"}
    assert raw_df.withColumns(standard_address(chained_abbreviations)).first() == (
        "1 N STREETLY ST",
        None,
        "NORTH",
        "Q X",
        None,
    )


def test_npi_format_and_check_digit_validation(spark):
    valid_npi = make_valid_npi(5)
    mistyped = [
        valid_npi[:i] + str((int(valid_npi[i]) + 1) % 10) + valid_npi[i + 1 :]
        for i in range(10)
    ]
    malformed = [
        None,
        "",
        f"{valid_npi}\n",
        f" {valid_npi}",
        valid_npi[1:],
        f"{valid_npi}0",
        "４" * 10,
    ]
    values = ["1234567893", valid_npi, *mistyped, *malformed]
    assert evaluate(spark, is_valid_npi("value"), values) == [True] * 12 + [False] * 7
    assert (
        evaluate(spark, has_valid_check_digit("value"), values)
        == [True] * 2 + [False] * 17
    )


@pytest.mark.parametrize(
    ("name", "key", "loose", "parts"),
    [
        ("Velk, Ana", "ANA VELK", "ANA VELK", ["ANA", "VELK"]),
        (" ana velk", "ANA VELK", "ANA VELK", ["ANA", "VELK"]),
        ("Dr. Zoé  O'Marn, PhD", "PHD DR. ZOÉ  O'MARN", "ZOÉ O'MARN", ["ZOE", "OMARN"]),
        ("Velk, Ana, Jr", "ANA, JR VELK", "ANA JR VELK", ["ANA", "JR", "VELK"]),
        ("Dr.", "DR.", None, []),
        (" , ", None, None, []),
        (None, None, None, []),
    ],
)
def test_name_normalization_and_tokenization(spark, name, key, loose, parts):
    name_forms = struct(
        name_key_of("value"),
        normalize_name_key(name_key_of("value")),
        name_words("value"),
    )
    assert evaluate(spark, name_forms, [name]) == [(key, loose, parts)]


def test_timestamp_parsing_ignores_session_time_zone(cluster):
    cases = {
        "2025-03-09T02:30:00": "2025-03-09 02:30",
        "2025-03-01 10:00:00.25Z": "2025-03-01 10:00:00.250",
        "2025-03-01T23:00:00-08:00": "2025-03-02 07:00",
        **dict.fromkeys(
            ("2025-02-30T10:00:00", "0000-00-00 00:00:00", "2025-03-01", "now")
        ),
        **dict.fromkeys((" 2025-03-01T10:00:00", "2025-03-01T10:00:00Z\n", "", None)),
    }
    micros = evaluate(cluster, unix_micros(parse_iso_timestamp(col("value"))), cases)
    assert micros == [
        utc and round(at(utc).timestamp() * 1e6) for utc in cases.values()
    ]


def test_utc_date_and_month_ignore_session_time_zone(cluster):
    timestamps = [
        at("2025-03-01"),
        at("2025-02-28 23:59:59.999999"),
        at("1969-12-31 23:59:59"),
        None,
    ]
    day_and_month = array(utc_date("value"), utc_month("value"))
    assert evaluate(cluster, day_and_month, timestamps, "timestamp") == [
        [date(2025, 3, 1), date(2025, 3, 1)],
        [date(2025, 2, 28), date(2025, 2, 1)],
        [date(1969, 12, 31), date(1969, 12, 1)],
        [None, None],
    ]


ELM_STREET = ("12", None, "ELM", "ST", None)
# Every case below has a misplaced unit ("REAR") prefixed to the city, which is also preserved.
REAR_ONLY_UNIT = ("REAR", "REAR", None, None)


@pytest.mark.parametrize(
    ("line1", "line2", "street", "units_and_note"),
    [
        ("12 N ELM ST", None, ("12", "N", "ELM", "ST", None), REAR_ONLY_UNIT),
        (
            "12 E ST",
            "STE 4B",
            ("12", None, "E", "ST", None),
            ("REAR STE 4B", "STE", "4B", None),
        ),
        (
            "12B OLD MILL RD SW FL 3",
            None,
            ("12B", None, "OLD MILL", "RD", "SW"),
            ("FL 3 REAR", "FL", "3", None),
        ),
        ("12 ELM ST#7", "RING TWICE", ELM_STREET, ("# 7 REAR", "#", "7", "RING TWICE")),
        (
            "12 ELM ST BLDG 2 STE 4",
            None,
            ELM_STREET,
            ("BLDG 2 STE 4 REAR", "STE", "4", None),
        ),
        (
            "12 ELM ST",
            "BLDG 2 RM 4 KNOCK",
            ELM_STREET,
            ("REAR BLDG 2 RM 4", "RM", "4", "KNOCK"),
        ),
        ("12 ELM ST|REAR", None, ELM_STREET, REAR_ONLY_UNIT),
        ("BROADWAY", None, (None, None, "BROADWAY", None, None), REAR_ONLY_UNIT),
        (None, None, (None,) * 5, REAR_ONLY_UNIT),
    ],
)
def test_parses_street_lines_into_postal_components(
    spark, line1, line2, street, units_and_note
):
    standardized_df = create_small_df(
        spark, [(line1, line2, "REAR|VELDEN", "QX", "01234-5678")], ADDRESS_DDL
    )
    parsed_df = with_postal_parts(standardized_df).drop(
        "line1", "line2", "state", "postal_code"
    )
    assert parsed_df.first() == (*street, *units_and_note, "VELDEN", "01234", "5678")
