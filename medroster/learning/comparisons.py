"""Pairwise comparison features for providers and sites.

Each record is first reduced to a *profile*, a struct of normalized fields. Comparing two profiles
yields one agreement level per feature, or null where data is missing. Comparisons are symmetric.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    equal_null,
    get,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    regexp_extract,
    size,
    struct,
    substring,
    substring_index,
    try_element_at,
    when,
)

from medroster.functions.names import name_words
from medroster.functions.text import empty_to_null, words
from medroster.matching.street import STREET_PARTS, unit_numbers, with_postal_parts
from medroster.operators.columns import compute_once

# Agreement levels for each comparison, from most to least similar.
PROVIDER_LEVELS = {
    "given_name": ("same", "close", "initial", "different"),
    "surname": ("same", "close", "different"),
    "specialty": ("same", "different"),
    "place": ("door", "building", "town", "elsewhere"),
}
SITE_COMPARISONS = ("house", "street", "unit", "town", "name")


@cache
def place_profile(prefix: str = "") -> Column:
    """Extract the house number, unit, ZIP code and city, which are stable across formats."""
    line1, line2, city, postal_code = [
        col(prefix + field) for field in ("line1", "line2", "city", "postal_code")
    ]

    def extract(text: Column, pattern: str) -> Column:
        return empty_to_null(regexp_extract(text, pattern, 1))

    return struct(
        extract(line1, r"\A\W*([0-9]+)").alias("house"),
        coalesce(
            extract(line2, r"\A\W*\p{L}*\W*([0-9]+)\W*\z"),
            extract(line1, r"\p{L}\W+([0-9]+)\W*\z"),
        ).alias("unit"),
        extract(postal_code, r"\A\W*([0-9]{5})").alias("area"),
        _join_words(words(substring_index(city, "|", -1))).alias("city"),
    )


def with_person_profile(
    df: DataFrame, name_col: str, output_col: str = "person"
) -> DataFrame:
    """Add a struct of the first and last words of `name_col`. A one-word name is a surname."""
    profile = struct(
        when(size(output_col) > 1, get(output_col, 0)).alias("given"),
        try_element_at(output_col, lit(-1)).alias("surname"),
    )
    return compute_once(
        compute_once(df, {output_col: name_words(name_col)}), {output_col: profile}
    )


def specialty_profile(specialty: Column | str) -> Column:
    """Uppercase a specialty and remove accents and punctuation."""
    return _join_words(words(specialty))


def with_site_profile(
    addresses: DataFrame, name_col: str, output_col: str = "profile"
) -> DataFrame:
    """Add a site profile built from the standardized address and `name_col`."""
    profile = struct(
        col("house_number").alias("house"),
        _join_words(words(concat_ws(" ", *STREET_PARTS[1:]))).alias("street"),
        unit_numbers().alias("unit"),
        col("zip5").alias("area"),
        _join_words(words("city")).alias("city"),
        _join_words(words(name_col)).alias("name"),
    )
    return compute_once(with_postal_parts(addresses), {output_col: profile})


def compare_providers(left: str, right: str) -> dict[str, Column]:
    """Compare two providers on `<side>_person`, `<side>_specialty` and `<side>_place`."""

    def get_pair(field: str) -> tuple[Column, Column]:
        return col(f"{left}_{field}"), col(f"{right}_{field}")

    given_a, given_b = get_pair("person.given")
    has_initial = least(length(given_a), length(given_b)) == 1
    same_initial = substring(given_a, 1, 1) == substring(given_b, 1, 1)
    initial_level = when(same_initial, "initial").when(~same_initial, "different")

    same_house, same_zip, same_city = [
        col(f"{left}_place.{field}") == col(f"{right}_place.{field}")
        for field in ("house", "area", "city")
    ]
    same_town = same_zip | same_city
    place_level = (
        when(same_town & same_house & equal_null(*get_pair("place.unit")), "door")
        .when(same_town & same_house, "building")
        .when(same_town, "town")
        .when(~same_zip | ~same_city, "elsewhere")
    )
    return {
        "given_name": when(has_initial, initial_level).otherwise(
            _compare_fuzzy(given_a, given_b)
        ),
        "surname": _compare_fuzzy(*get_pair("person.surname")),
        "specialty": _compare_exact(*get_pair("specialty")),
        "place": place_level,
    }


def compare_sites(left: str, right: str) -> dict[str, Column]:
    """Compare two site profile columns."""

    def get_pair(field: str) -> tuple[Column, Column]:
        return col(left)[field], col(right)[field]

    unit_a, unit_b = get_pair("unit")
    unit_level = (
        when(unit_a.isNull() & unit_b.isNull(), "neither")
        .when(unit_a.isNull() | unit_b.isNull(), "one side")
        .otherwise(_compare_exact(unit_a, unit_b))
    )
    town_level = concat_ws(
        ", ",
        *[
            concat(_compare_exact(*get_pair(field)), lit(f" {field}"))
            for field in ("area", "city")
        ],
    )
    name_a, name_b = get_pair("name")
    fuzzy_level = _compare_fuzzy(name_a, name_b)
    same_first_word = substring_index(name_a, " ", 1) == substring_index(name_b, " ", 1)
    name_level = (
        when(fuzzy_level != "different", fuzzy_level)
        .when(name_a.startswith(name_b) | name_b.startswith(name_a), "extended")
        .when(same_first_word, "same first word")
        .otherwise(fuzzy_level)
    )
    return {
        "house": _compare_exact(*get_pair("house")),
        "street": _compare_fuzzy(*get_pair("street")),
        "unit": unit_level,
        "town": empty_to_null(town_level),
        "name": name_level,
    }


def _compare_exact(a: Column, b: Column) -> Column:
    return when(a == b, "same").when(a != b, "different")


def _compare_fuzzy(a: Column, b: Column) -> Column:
    """Compare by Levenshtein distance: "close" is 1, or 2 if either string has 8+ characters."""
    distance = levenshtein(a, b, 2)
    is_close = (distance == 1) | (
        (distance == 2) & (greatest(length(a), length(b)) >= 8)
    )
    return when(a == b, "same").when(is_close, "close").when(a != b, "different")


def _join_words(tokens: Column) -> Column:
    return empty_to_null(array_join(tokens, " "))
