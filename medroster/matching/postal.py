"""Correct free-form addresses to postal format and grade their deliverability.

Corrections use weighted voting per building: each record is one vote for its spelling, and an
optional postal reference adds votes for the addresses it lists. A spelling is replaced only by one
with far more votes, so a frequently used address is preserved even if the reference omits it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    equal_null,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    regexp_extract,
    struct,
    when,
)

from medroster.functions.address import ADDRESS_FIELDS, EMPTY_SITE_ID
from medroster.functions.aggregates import first_by
from medroster.functions.text import empty_to_null
from medroster.mastering.keys import STD_SITE, standardize
from medroster.matching.street import STREET_PARTS, UNIT_PARTS, with_postal_parts
from medroster.operators.edit_join import edit_distance_join
from medroster.operators.joins import skew_join
from medroster.sources.inputs import Inputs
from medroster.sources.storage import materialize

# A spelling is replaced only by one with at least this many times its votes.
DOMINANCE_RATIO = 3

# Minimum votes for a building to count as verified.
MIN_VOTES = 3

# Vote weight of a postal reference entry: enough to override a typo that occurs twice.
REFERENCE_VOTES = 6

CORRECTED_PARTS = ("street_name", "street_suffix", "city", "state", "zip5")
BUILDING = (*STREET_PARTS, "city", "state", "zip5")
_BUILDING_KEY = ("house_number", "street")


def grade_addresses(
    records: DataFrame,
    abbreviations: Mapping[str, str],
    streets: DataFrame | None = None,
) -> DataFrame:
    """Return each distinct raw address with corrected components, two mailing lines and a grade.

    `streets` is a postal reference with one row per house number range. `corrections` lists the
    components that were changed or filled in. `grade` is `deliverable`, `corrected` (deliverable
    after corrections), `unverified` (complete, but with too few votes), `incomplete` or `blank`.
    """
    parsed = with_postal_parts(standardize(records, abbreviations), abbreviations)
    addresses = materialize(
        parsed.withColumn("given", struct(*BUILDING)).drop(*BUILDING)
    )
    buildings = materialize(
        addresses.groupBy("given")
        .agg(F.sum("record_count").alias("votes"))
        .select("*", "given.*")
    )
    if streets is not None:
        reference_matches = _match_reference_buildings(buildings, streets)
        buildings = materialize(
            buildings.unionByName(reference_matches, allowMissingColumns=True)
        )
    for apply_correction in (
        _correct_streets,
        _correct_postal_codes,
        _correct_city_and_state,
    ):
        buildings = materialize(apply_correction(buildings))
    corrected = buildings.select("given", "votes", struct(*BUILDING).alias("building"))
    support = corrected.groupBy("building").agg(F.sum("votes").alias("support"))
    resolved = skew_join(corrected, support, "building").select(
        "given", "support", "building.*"
    )

    changed_parts = [when(~equal_null(p, col("given")[p]), p) for p in CORRECTED_PARTS]
    corrections = _concat_or_null(",", *changed_parts)
    required = ("house_number", "street_name", "city", "state", "zip5")
    is_po_box = col("street_name").rlike(r"\AP ?O BOX \S+\z")
    is_complete = concat(*required[1:]).isNotNull() & (
        isnotnull(required[0]) | is_po_box
    )
    grade = (
        when(col(STD_SITE) == EMPTY_SITE_ID, "blank")
        .when(~is_complete, "incomplete")
        .when(col("support") < MIN_VOTES, "unverified")
        .when(corrections.isNotNull(), "corrected")
        .otherwise("deliverable")
    )
    graded = skew_join(addresses, resolved, "given").select(
        *[col(f"raw_{field}").alias(field) for field in ADDRESS_FIELDS],
        *STREET_PARTS,
        *UNIT_PARTS,
        col("city").alias("postal_city"),
        col("state").alias("postal_state"),
        "zip5",
        # The ZIP+4 extension is only valid with the original ZIP code.
        when(col("zip5") == col("given.zip5"), col("zip4")).alias("zip4"),
        "delivery_note",
        _concat_or_null(" ", *STREET_PARTS, "units").alias("delivery_line"),
        corrections.alias("corrections"),
        grade.alias("grade"),
        "record_count",
    )
    last_line = _concat_or_null(
        " ", "postal_city", "postal_state", _concat_or_null("-", "zip5", "zip4")
    )
    return graded.withColumn("last_line", last_line)


def postal_grade_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, correct and grade every address in both feeds.

    Uses the `postal_streets` table as the postal reference if it exists in `data_dir`.
    """
    inputs = Inputs(spark, data_dir)
    streets = inputs.table("postal_streets") if inputs.has("postal_streets") else None
    return grade_addresses(inputs.records(), inputs.abbreviations(), streets)


def _match_reference_buildings(buildings: DataFrame, streets: DataFrame) -> DataFrame:
    """Return reference buildings matched on locality, house number range and fuzzy street name."""
    ranges = streets.withColumnsRenamed(
        {"direction": "predirection", "suffix": "street_suffix", "postal_code": "zip5"}
    ).withColumn("postdirection", lit(None).cast("string"))
    ranges, observed = _explode_locality_keys(ranges), _explode_locality_keys(buildings)
    street_names = [
        materialize(df.select("town", col("street").alias(name)).distinct())
        for df, name in ((observed, "spelling"), (ranges, "street"))
    ]
    street_matches = edit_distance_join(*street_names, ["town"], ("spelling", "street"))
    house_numbers = observed.select(
        "town", col("street").alias("spelling"), "house_number"
    )
    number = regexp_extract("house_number", r"\A[0-9]{1,9}", 0).try_cast("bigint")
    matched = skew_join(
        materialize(
            skew_join(house_numbers, materialize(street_matches), ["town", "spelling"])
        ),
        ranges,
        ["town", "street"],
        where=number.between(col("from_number"), col("to_number")),
    )
    return (
        matched.select(*BUILDING).distinct().withColumn("votes", lit(REFERENCE_VOTES))
    )


def _correct_streets(buildings: DataFrame) -> DataFrame:
    """Replace street typos with the dominant similar spelling for that locality and house number.

    Different directionals, different known suffixes and numbered streets indicate distinct streets
    and are never treated as typos. Neither is a street that the reference lists for that location.
    """
    block_keys = ["town", "house_number"]
    keyed = _explode_locality_keys(buildings).dropna(subset="house_number")
    spellings = materialize(
        keyed.filter(~col("street_name").rlike(r"(\A| )[0-9]"))
        .groupBy(*block_keys, "street")
        .agg(
            F.sum("votes").alias("uses"),
            F.max(struct("street_suffix", "street_name")).alias("parts"),
            bool_or(isnull("given")).alias("is_listed"),
        )
    )
    candidates = spellings.drop("is_listed").toDF(
        *block_keys, "other", "other_uses", "other_parts"
    )
    suffix = col("parts.street_suffix")
    candidate_suffix = col("other_parts.street_suffix")
    best_matches = materialize(
        edit_distance_join(
            spellings.filter("NOT is_listed"),
            candidates,
            block_keys,
            ("street", "other"),
        )
        .filter(col("other_uses") >= DOMINANCE_RATIO * col("uses"))
        .filter(suffix.isNull() | (suffix == candidate_suffix))
        .filter(col("distance") * 4 <= length("other"))
        .groupBy(*block_keys, "street")
        .agg(first_by(-col("other_uses"), "distance", "other_parts").alias("best"))
    )
    matches_by_building = skew_join(
        keyed, best_matches, [*block_keys, "street"]
    ).groupBy("given")
    corrections = matches_by_building.agg(F.min("best")["other_parts"].alias("usual"))
    parts = {p: coalesce(f"usual.{p}", p) for p in ("street_name", "street_suffix")}
    return (
        skew_join(buildings, corrections, "given", "left")
        .withColumns(parts)
        .drop("usual")
    )


def _correct_postal_codes(buildings: DataFrame) -> DataFrame:
    """Replace missing or low-support ZIP codes with the building's majority ZIP in its city."""
    city_keys, zip_keys = [[*_BUILDING_KEY, part] for part in ("city", "zip5")]
    keyed = buildings.withColumn("street", _full_street())
    zip_votes = keyed.groupBy(*zip_keys).agg(F.sum("votes").alias("own_votes"))
    with_majority = skew_join(
        keyed, _get_majority_values(keyed, city_keys, ["zip5"]), city_keys, "left"
    )
    should_replace = col("usual_votes") >= DOMINANCE_RATIO * coalesce(
        "own_votes", lit(0)
    )
    return (
        skew_join(with_majority, zip_votes, zip_keys, "left", keys_like=keyed)
        .withColumn(
            "zip5", when(should_replace, col("usual.zip5")).otherwise(col("zip5"))
        )
        .select(buildings.columns)
    )


def _correct_city_and_state(buildings: DataFrame) -> DataFrame:
    """Set city and state to the building's majority values.

    Falls back to the ZIP code's majority if the building has none with at least `MIN_VOTES`.
    """
    locality_cols = ["city", "state"]
    zip_keys = [*_BUILDING_KEY, "zip5"]
    keyed = buildings.withColumn("street", _full_street())
    building_majority = _get_majority_values(keyed, zip_keys, locality_cols).filter(
        col("usual_votes") >= MIN_VOTES
    )
    zip_majority = _get_majority_values(keyed, ["zip5"], locality_cols).select(
        "zip5", col("usual").alias("of_area")
    )
    with_majority = skew_join(keyed, building_majority, zip_keys, "left")
    return (
        skew_join(with_majority, zip_majority, "zip5", "left", keys_like=keyed)
        .withColumns(
            {p: coalesce(f"usual.{p}", f"of_area.{p}", p) for p in locality_cols}
        )
        .select(buildings.columns)
    )


def _explode_locality_keys(addresses: DataFrame) -> DataFrame:
    """Key each `street` once by ZIP code and once by city, since either may be wrong or missing."""
    directions = concat_ws(" ", "predirection", lit("/"), "postdirection")
    keys = [
        concat(lit(f"{part} "), part, lit("|"), directions) for part in ("zip5", "city")
    ]
    keyed = addresses.withColumn(
        "street", _concat_or_null(" ", "street_name", "street_suffix")
    )
    return keyed.withColumn("town", explode(array(keys))).dropna(
        subset=["town", "street"]
    )


def _get_majority_values(
    buildings: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each group's strict-majority values as the struct `usual`, with their vote count."""
    votes = (
        buildings.dropna(subset=[*group_cols, *value_cols])
        .groupBy(*group_cols, struct(*value_cols).alias("usual"))
        .agg(F.sum("votes").alias("votes"))
    )
    top_values = votes.groupBy(*group_cols).agg(
        max_by("usual", "votes").alias("usual"),
        F.max("votes").alias("usual_votes"),
        (F.max("votes") * 2 > F.sum("votes")).alias("has_majority"),
    )
    return top_values.filter("has_majority").drop("has_majority")


def _full_street() -> Column:
    return _concat_or_null(" ", *STREET_PARTS[1:])


def _concat_or_null(separator: str, *parts: Column | str) -> Column:
    return empty_to_null(concat_ws(separator, *parts))
