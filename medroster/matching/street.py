"""Parse standardized addresses into postal components."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    substr,
    substring,
    substring_index,
    trim,
    try_element_at,
    when,
)

from medroster.functions.address import POSTAL_ABBREVIATIONS, abbreviate
from medroster.functions.text import empty_to_null, find_all
from medroster.operators.columns import compute_once

# Postal abbreviations for directionals, street suffixes, and numbered and unnumbered unit types.
DIRECTIONS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
SUFFIXES = tuple(
    "ALY AVE BLVD CIR CT DR HWY LN LOOP PKWY PL PLZ RD SQ ST TER TRL WAY".split()
)
UNIT_TYPES = ("#", "APT", "BLDG", "DEPT", "FL", "RM", "STE", "UNIT")
UNNUMBERED_UNIT_TYPES = ("BSMT", "FRNT", "LBBY", "LOWR", "REAR", "UPPR")

STREET_PARTS = (
    "house_number",
    "predirection",
    "street_name",
    "street_suffix",
    "postdirection",
)
UNIT_PARTS = ("units", "unit_type", "unit_number")

_DIRECTION, _SUFFIX, _UNIT_TYPE, _BARE_UNIT = map(
    "|".join, (DIRECTIONS, SUFFIXES, UNIT_TYPES, UNNUMBERED_UNIT_TYPES)
)
_UNIT = rf"(?:(?:{_UNIT_TYPE}) (?:[A-Z]|\S*[0-9]\S*)|{_BARE_UNIT})(?!\S)"
# A directional immediately before the suffix is parsed as the street name, as in "12 E ST".
_STREET_LINE = (
    rf"\A(?:([0-9]+[A-Z]?(?:-[0-9]+)?(?: 1/2)?) )?"
    rf"(?:({_DIRECTION}) (?!(?:{_SUFFIX})(?: {_UNIT})*+\z))?"
    rf"(.+?)(?: ({_SUFFIX}))?(?: ({_DIRECTION}))?((?: {_UNIT})*+)\z"
)


def with_postal_parts(
    addresses: DataFrame, abbreviations: Mapping[str, str] = POSTAL_ABBREVIATIONS
) -> DataFrame:
    """Add postal components parsed from the five standardized address columns (null if absent).

    `units` collects all units from the end of line 1, the start of line 2 and the start of the city
    field. `unit_type` and `unit_number` come from the last numbered unit, falling back to the last
    unit. The rest of line 2 becomes `delivery_note`. `zip5` and `zip4` are extracted only from
    five- or nine-digit postal codes.

    The regexes run in separate steps because a single expression would generate a method too large
    for the JVM to compile.
    """
    cleaned_cols = {
        "_line1": _normalize_separators("line1", abbreviations),
        "_line2": _normalize_separators("line2", abbreviations),
        "_digits": regexp_replace("postal_code", "[ -]", ""),
    }
    group_refs = "|".join(f"${number}" for number in range(1, 7))
    extracted_cols = {
        "_parts": split(regexp_replace("_line1", _STREET_LINE, group_refs), r"\|"),
        "_line2_units": regexp_extract("_line2", rf"\A(?:{_UNIT} ?)*+", 0),
        "_city_unit": regexp_extract("city", rf"\A({_BARE_UNIT}) ?\|", 1),
        "_zip": regexp_extract("_digits", r"\A[0-9]{5}(?:[0-9]{4})?\z", 0),
    }
    *street_parts, line1_units = [empty_to_null(get("_parts", i)) for i in range(6)]
    all_units = concat_ws(" ", line1_units, "_city_unit", "_line2_units")
    unit_cols = {"_units": array_distinct(find_all(all_units, _UNIT))}
    numbered_units = F.filter("_units", lambda unit: unit.contains(" "))
    main_unit = try_element_at(concat("_units", numbered_units), lit(-1))
    output_cols = {
        **dict(zip(STREET_PARTS, street_parts)),
        "units": empty_to_null(array_join("_units", " ")),
        "unit_type": substring_index(main_unit, " ", 1),
        "unit_number": substring_index(
            try_element_at(numbered_units, lit(-1)), " ", -1
        ),
        "delivery_note": empty_to_null(substr("_line2", length("_line2_units") + 1)),
        "city": empty_to_null(trim(substring_index("city", "|", -1))),
        "zip5": empty_to_null(substring("_zip", 1, 5)),
        "zip4": empty_to_null(substring("_zip", 6, 4)),
    }
    steps = (cleaned_cols, extracted_cols, unit_cols, output_cols)
    return reduce(compute_once, steps, addresses).drop(
        *cleaned_cols, *extracted_cols, *unit_cols
    )


def unit_numbers() -> Column:
    """Extract the numbers from `units` so that units can be compared regardless of unit type."""
    numbers = regexp_extract_all("units", lit(rf"(?<!\S)(?:{_UNIT_TYPE}) (\S+)"), 1)
    return empty_to_null(array_join(numbers, " "))


def _normalize_separators(field: str, abbreviations: Mapping[str, str]) -> Column:
    """Replace stray separators with spaces and tokenize `#`, dropping it after a unit type.

    Abbreviations are reapplied to cover the newly separated tokens.
    """
    spaced = trim(regexp_replace(replace(field, lit("#"), lit(" # ")), "[ |]+", " "))
    cleaned = regexp_replace(
        abbreviate(spaced, abbreviations), rf"(?<!\S)({_UNIT_TYPE}) # ", "$1 "
    )
    return when(rlike(field, lit("[#|]")), empty_to_null(cleaned)).otherwise(col(field))
