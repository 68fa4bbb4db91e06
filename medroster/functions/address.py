"""Address normalization and site ID generation.

The functions expect an address as five top-level columns named as in `ADDRESS_FIELDS`.
"""

from collections.abc import Mapping
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    regexp_replace,
    replace,
    sha1,
    split,
    substring,
    transform,
    trim,
    upper,
)

from medroster.functions.text import (
    WHITESPACE,
    WHITESPACE_CLASS,
    empty_to_null,
    strip,
    trim_upper,
)

ADDRESS_FIELDS = ("line1", "line2", "city", "state", "postal_code")
STREET_FIELDS = ("line1", "line2")

# A site ID is the truncated SHA-1 hex digest of these fields, joined in order by the separator.
# Changing any of these three constants changes published IDs.
SITE_KEY_FIELDS = ("line1", "city", "state", "postal_code", "line2")
SITE_KEY_SEPARATOR = "|"
SITE_ID_LENGTH = 16

# Site ID of a blank address, shared by all records without an address.
EMPTY_SITE_ID = "500fdcc0491c0a59"

# USPS abbreviations for directionals, common street suffixes and unit designators.
POSTAL_ABBREVIATIONS = {
    "NORTH": "N",
    "NORTHEAST": "NE",
    "EAST": "E",
    "SOUTHEAST": "SE",
    "SOUTH": "S",
    "SOUTHWEST": "SW",
    "WEST": "W",
    "NORTHWEST": "NW",
    "ALLEY": "ALY",
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "CIRCLE": "CIR",
    "COURT": "CT",
    "DRIVE": "DR",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "PARKWAY": "PKWY",
    "PLACE": "PL",
    "PLAZA": "PLZ",
    "ROAD": "RD",
    "SQUARE": "SQ",
    "STREET": "ST",
    "TERRACE": "TER",
    "TRAIL": "TRL",
    "APARTMENT": "APT",
    "BUILDING": "BLDG",
    "DEPARTMENT": "DEPT",
    "FLOOR": "FL",
    "ROOM": "RM",
    "SUITE": "STE",
}


def address_columns(struct_col: str, prefix: str = "") -> dict[str, Column]:
    """Flatten an address struct into top-level columns. A null struct yields five nulls."""
    return {prefix + field: col(struct_col)[field] for field in ADDRESS_FIELDS}


def site_key_parts(prefix: str = "") -> list[Column]:
    """Return the site key fields, stripped and uppercased, with nulls as empty strings.

    Double spaces are replaced in a single pass, so three or four spaces become two. Collapsing them
    fully would change published IDs; `standard_address` does so and produces separate IDs.
    """
    return [_normalize_case_and_spaces(field) for field in _strip_key_fields(prefix)]


def site_key(prefix: str = "") -> Column:
    """Build the site ID hash input. Equivalent to joining `site_key_parts`, but normalizes once."""
    return _normalize_case_and_spaces(
        concat_ws(SITE_KEY_SEPARATOR, *_strip_key_fields(prefix))
    )


def hash_site_key(key: Column | str) -> Column:
    """Hash a site key into a site ID."""
    return substring(sha1(key), 1, SITE_ID_LENGTH)


@cache
def site_id_of(prefix: str = "") -> Column:
    """Compute a stable, non-null site ID from the address columns (`<prefix>line1`, etc.)."""
    return hash_site_key(site_key(prefix))


def register_site_id(spark: SparkSession, name: str = "site_id") -> None:
    """Register `site_id(line1, city, state, postal_code[, line2])` as a temporary SQL function.

    It is a SQL UDF, so Spark inlines it and no rows are serialized to Python.
    """
    parameters = ", ".join(f"{field} STRING" for field in SITE_KEY_FIELDS)
    trim_chars = f"string(X'{WHITESPACE.encode().hex()}')"
    parts = ", ".join(
        f"coalesce(btrim({field}, {trim_chars}), '')" for field in SITE_KEY_FIELDS
    )
    key = f"replace(upper(concat_ws('{SITE_KEY_SEPARATOR}', {parts})), '  ', ' ')"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters} DEFAULT NULL) RETURNS STRING"
        f" RETURN substring(sha1({key}), 1, {SITE_ID_LENGTH})"
    )


@cache
def has_address() -> Column:
    """Check whether any address field is non-blank.

    Prefer this to filtering on the site ID: Spark would push that predicate below the projection
    and hash every row twice, whereas this usually short-circuits on the first field.
    """
    return reduce(or_, [field != "" for field in _strip_key_fields("")])


def display_address() -> dict[str, Column]:
    """Trim and uppercase the address fields for display in mastered sites, preserving nulls."""
    return {field: trim_upper(field) for field in ADDRESS_FIELDS}


def standard_address(
    abbreviations: Mapping[str, str], prefix: str = ""
) -> dict[str, Column]:
    """Standardize an address to its canonical form.

    Fields are uppercased; runs of whitespace, periods and commas collapse to one space; blank
    fields become null. In the two street lines, whole words are then abbreviated.
    """

    def standardize(field: str) -> Column:
        text = trim(
            regexp_replace(upper(prefix + field), f"[.,{WHITESPACE_CLASS}]+", " ")
        )
        return empty_to_null(
            abbreviate(text, abbreviations) if field in STREET_FIELDS else text
        )

    return {field: standardize(field) for field in ADDRESS_FIELDS}


def abbreviate(text: Column, abbreviations: Mapping[str, str]) -> Column:
    """Replace words with their abbreviations. Words must be separated by single spaces."""
    if not abbreviations:
        return text
    lookup = create_map(
        *[lit(word) for entry in abbreviations.items() for word in entry]
    )
    abbreviated = transform(split(text, " "), lambda word: coalesce(lookup[word], word))
    return array_join(abbreviated, " ")


@cache
def _strip_key_fields(prefix: str) -> tuple[Column, ...]:
    return tuple(
        coalesce(strip(col(prefix + field)), lit("")) for field in SITE_KEY_FIELDS
    )


def _normalize_case_and_spaces(text: Column) -> Column:
    return replace(upper(text), lit("  "), lit(" "))
