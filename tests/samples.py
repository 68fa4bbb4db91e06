"""Small input tables for tests. All names, addresses, IDs and malformed lines are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
ADDRESS_FIELDS = ("line1", "line2", "city", "state", "postal_code")
ADDRESS_TYPE = pa.struct([(name, TEXT) for name in ADDRESS_FIELDS])
RAW_LINE_SCHEMA = {"line_id": pa.int64(), "file_name": TEXT, "raw_line": TEXT}
REVIEW_SCHEMA = {"review_id": pa.int64(), "queued_ts": TIME, "is_match": pa.bool_()}

SCHEMAS = {
    "registry": {
        **dict.fromkeys(
            ("npi", "provider_name", "primary_specialty", "practice_name"), TEXT
        ),
        "practice_address": ADDRESS_TYPE,
        "source_system": TEXT,
        "ingest_ts": TIME,
    },
    "encounters": {
        **dict.fromkeys(("internal_patient_id", "treating_provider_npi"), TEXT),
        **dict.fromkeys(("treating_provider_name", "encounter_location_name"), TEXT),
        "encounter_location_address": ADDRESS_TYPE,
        "encounter_ts": TIME,
        **dict.fromkeys(("source_system", "treating_provider_specialty"), TEXT),
        "ingest_ts": TIME,
    },
    "registry_lines": RAW_LINE_SCHEMA,
    "encounter_lines": RAW_LINE_SCHEMA,
    "provider_match_reviews": {
        **REVIEW_SCHEMA,
        **dict.fromkeys(("observed_name", "observed_specialty", "candidate_npi"), TEXT),
        **dict.fromkeys(("candidate_name", "candidate_specialty"), TEXT),
        **dict.fromkeys(("observed_address", "candidate_address"), ADDRESS_TYPE),
    },
    "site_match_reviews": {
        **REVIEW_SCHEMA,
        **dict.fromkeys(("left_name", "right_name"), TEXT),
        **dict.fromkeys(("left_address", "right_address"), ADDRESS_TYPE),
    },
    "address_abbreviations": {"word": TEXT, "abbreviation": TEXT},
}

ABBREVIATIONS = {"STREET": "ST", "AVENUE": "AVE", "NORTH": "N", "SUITE": "STE"}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def address(
    line1=None, line2=None, city="Velden", state="QX", postal_code="01234"
) -> dict:
    return dict(zip(ADDRESS_FIELDS, (line1, line2, city, state, postal_code)))


def make_valid_npi(number: int) -> str:
    """Return an NPI with a valid Luhn check digit."""
    base_npi = f"4{number:08}"
    digits = [int(digit) for digit in reversed(f"80840{base_npi}")]
    checksum = sum(
        sum(divmod(d * 2, 10)) if i % 2 == 0 else d for i, d in enumerate(digits)
    )
    return f"{base_npi}{-checksum % 10}"


def make_registry_row(
    npi, name=None, place=None, ingest="2025-01-06", specialty=None, site=None
) -> dict:
    values = (npi, name, specialty, site, place, "NPI Registry", at(ingest))
    return dict(zip(SCHEMAS["registry"], values))


def make_encounter_row(
    npi, name=None, place=None, ingest="2025-03-01", patient="P1", site=None, ts=None
) -> dict:
    encounter_ts = at(ts or ingest)
    values = (
        patient,
        npi,
        name,
        site,
        place,
        encounter_ts,
        "InternalPatientSystem",
        None,
        at(ingest),
    )
    return dict(zip(SCHEMAS["encounters"], values))


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except the abbreviations."""
    data_dir.mkdir(exist_ok=True)
    lookup_rows = [
        {"word": word, "abbreviation": abbr} for word, abbr in ABBREVIATIONS.items()
    ]
    for name, columns in SCHEMAS.items():
        table_rows = {"address_abbreviations": lookup_rows, **rows_by_table}.get(
            name, []
        )
        table = pa.Table.from_pylist(table_rows, pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


NPIS = [make_valid_npi(number) for number in range(1, 9)]
EDGE_CASE_NPIS = [
    *(
        None,
        "",
        "UNKNOWN",
        "0000000000",
        f"{NPIS[0]}\n",
        f" {NPIS[1]}",
        f"NPI{NPIS[2]}",
    ),
    *(NPIS[3][:-1], NPIS[4][:-1] + "x", "4000000019", "４" * 10, "name:ANA VELK"),
]
PROVIDER_NAMES = [
    *(
        "Ana Velk",
        "VELK, ANA",
        " ana velk ",
        "Dr. Ana Velk",
        "Ana Velk, MD",
        "Ana Vlek",
    ),
    *("Ana  Velk", "Ana Velk\t", "Bo Straße", "BO STRASSE", "Zoé Marn", "Zoé Marn"),
    *(
        "Zoe Marn",
        "Marn, Zoe, Jr",
        "\U0001d49cna Velk",
        "Ａna Velk",
        ",",
        "Dr.",
        "",
        " ",
        None,
    ),
]
SITE_NAMES = [
    *(
        "Elm Clinic",
        "elm clinic",
        " Elm Clinic ",
        'The "Elm",\r\nback\\door',
        "#1 Care",
        "\\N",
    ),
    *("Elm Cardiology", "x" * 5000, "", "  ", None, None),
]
ADDRESSES = [
    None,
    address(city=None, state=None, postal_code=None),
    address(" ", "", "\t", "\xa0", ""),
    address(",", ".", None, None, None),
    address("1 Elm Street"),
    address(" 1 ELM STREET\r\n", "", "velden ", "qx", " 01234"),
    address("\xa01  Elm Street"),
    address("1   Elm    Street"),
    address("1 Elm St."),
    address("1 Elm St", postal_code="01234-5678"),
    address("1 Elm St", city="Marnow"),
    address("1 Elm St", state=None),
    address("1 Eln St"),
    address("1 Élnn St"),
    address("1 Élnnow St"),
    address("1 Elm Street", "Suite 2"),
    address("1 Elm Street Suite 2"),
    address("1 Elm St|Rear"),
    address("1 Elm St", city="Rear|Velden"),
    address("7 North Große Avenue", "ring twice, " * 150, "Marnow", "QY", "99999"),
    address("7 N GROSSE AVE", None, "Marnow", "QY", "99999"),
    address("9 Streetly Way", None, "", "QY", "9999"),
    address(None, "Suite 2"),
]
SPECIALTIES = ["Cardiology", "Surgery, General", "cardiology", "", None, None]
# Timestamps at and around day, month and quarter boundaries, cutoffs and the hour thresholds.
INGEST_TIMESTAMPS = [
    *map(
        at,
        (
            "2024-12-30 06:00",
            "2025-01-31 23:59:59.999999",
            "2025-02-01",
            "2025-03-31 23:00",
        ),
    ),
    *map(
        at, ("2025-06-17", "2025-06-30 23:00", "2025-07-01", "2025-09-17", "2025-10-01")
    ),
    *map(
        at,
        ("2025-09-30 23:59:59.999999", "2025-10-01 05:00", "2025-12-29", "2026-01-01"),
    ),
]
INGEST_LAGS = [
    timedelta(hours=hours) for hours in (-30, 0, 1, 168, 168.001, 720, 721, 2160, 2184)
]

EDGE_CASE_LINES = [
    *(
        "",
        "   ",
        "\t",
        "ERROR timed out",
        "null",
        "12",
        '"text"',
        "{",
        "{}",
        '{"a":1} x',
    ),
    *(
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"a":"\t"}',
        '{"a:"b"}',
        ' {"a":1} ',
    ),
    '{"a":"x:","b" : "\\":\\\\","c":[1,"d"],"e":{"f":true},"g":1.5,"h":false,"NPI":null}',
    *(
        f'{{"{field}":{value}}}'
        for field in ("practice_address", "encounter_location_address")
        for value in (
            '"1 Elm St"',
            '""',
            '"{}"',
            "7",
            "[]",
            "null",
            "{}",
            '{"postal_code":1234}',
        )
    ),
    '{"npi":4000000012,"treating_provider_npi":4000000012,"provider_name":"Zo\\u00e9"}',
    *(
        f'{{"encounter_ts":"{text}"}}'
        for text in (
            *(
                "2025-03-09T02:30:00",
                "2025-03-01 10:00:00.5-08:00",
                "1970-01-01T00:30:00+01:00",
            ),
            *(
                "2025-02-30T10:00:00Z",
                "2025-03-01T25:00:00Z",
                "03/01/2025 10:00",
                "",
                "unknown",
            ),
        )
    ),
]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write random combinations of the edge-case values to produce collisions, ties and duplicates."""
    choice = random.Random(7).choice

    def make_random_encounter_row() -> dict:
        ingest_ts = choice(INGEST_TIMESTAMPS)
        encounter_ts = choice(
            [None, at("1969-12-31 23:30"), *[ingest_ts - lag for lag in INGEST_LAGS]]
        )
        values = (
            choice(
                [None, "", "P0", "P0", "P0", *[f"P{number}" for number in range(1, 9)]]
            ),
            choice([NPIS[0]] * 8 + NPIS * 2 + EDGE_CASE_NPIS),
            *map(choice, (PROVIDER_NAMES, SITE_NAMES, [ADDRESSES[4]] * 8 + ADDRESSES)),
            encounter_ts,
            choice(["InternalPatientSystem"] * 9 + [None, "other"]),
            choice(SPECIALTIES),
            ingest_ts,
        )
        return dict(zip(SCHEMAS["encounters"], values))

    def make_random_registry_row() -> dict:
        values = (
            choice(NPIS[:6] * 4 + EDGE_CASE_NPIS[:5]),
            *map(choice, (PROVIDER_NAMES, SPECIALTIES, SITE_NAMES, ADDRESSES[:16])),
            "NPI Registry",
            choice(INGEST_TIMESTAMPS[2:]),
        )
        return dict(zip(SCHEMAS["registry"], values))

    def make_raw_line_rows(records: list[dict]) -> list[dict]:
        valid_lines = [
            json.dumps({**r, "ingest_ts": None}, default=datetime.isoformat)
            for r in records
        ]
        return [
            {
                "line_id": n,
                "file_name": choice(["a.jsonl", "007", "b c/d=%.jsonl"]),
                "raw_line": line,
            }
            for n, line in enumerate(
                [*valid_lines, *EDGE_CASE_LINES, *EDGE_CASE_LINES[:6]]
            )
        ]

    def make_review_rows(table: str, **values_by_column: list) -> list[dict]:
        options = {
            "queued_ts": INGEST_TIMESTAMPS,
            "is_match": [True, False, False, None],
            **values_by_column,
        }
        return [
            {
                "review_id": n,
                **{name: choice(options[name]) for name in list(SCHEMAS[table])[1:]},
            }
            for n in range(40)
        ]

    encounters = [make_random_encounter_row() for _ in range(700)]
    registry = [make_random_registry_row() for _ in range(90)]
    return write_tables(
        data_dir,
        encounters=encounters + encounters[:40],
        registry=registry + registry[:10],
        encounter_lines=make_raw_line_rows(encounters[:100]),
        registry_lines=make_raw_line_rows(registry[:40]),
        site_match_reviews=make_review_rows(
            "site_match_reviews",
            left_name=SITE_NAMES,
            right_name=SITE_NAMES,
            left_address=ADDRESSES,
            right_address=ADDRESSES,
        ),
        provider_match_reviews=make_review_rows(
            "provider_match_reviews",
            observed_name=PROVIDER_NAMES,
            observed_specialty=SPECIALTIES,
            observed_address=ADDRESSES,
            candidate_npi=NPIS,
            candidate_name=PROVIDER_NAMES,
            candidate_specialty=SPECIALTIES,
            candidate_address=ADDRESSES,
        ),
    )
