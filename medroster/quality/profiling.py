"""Column profiling and schema drift detection for the feeds."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnotnull,
    length,
    lit,
    map_entries,
    posexplode,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    trim,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, StructType

from medroster.functions.address import ADDRESS_FIELDS
from medroster.functions.aggregates import most_frequent, total
from medroster.operators.columns import compute_once, repartition_if_small
from medroster.session import create_small_df
from medroster.sources.feeds import FEEDS, Feed
from medroster.sources.inputs import Inputs
from medroster.sources.json_lines import parse_json_variant

# Maps variant types to JSON type names; all other variant types are numbers.
JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}

# Matches a well-formed JSON string. Group 1 captures a whole key, group 2 a value's opening quote.
_STRING_REST = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_KEY_OR_TEXT_VALUE = rf'("{_STRING_REST}\s*+:)|("){_STRING_REST}'


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile the nulls, blanks, cardinality, maximum length and mode of each string column.

    Nested fields are included. All metrics are derived from value counts computed in one scan.
    """
    field_paths = _get_string_field_paths(df.schema)
    unpivoted = df.select(posexplode(array(*field_paths)).alias("column", "value"))
    # Zero-count rows keep every column in the profile even when the table is empty.
    placeholders = create_small_df(
        df.sparkSession,
        [(column_index, None, 0) for column_index in range(len(field_paths))],
        "column int, value string, count bigint",
    )
    has_value = isnotnull("value")
    metrics = (
        unpivoted.groupBy("column", "value")
        .count()
        .unionByName(placeholders)
        .groupBy("column")
        .agg(
            total("count").alias("row_count"),
            total("count", ~has_value).alias("null_count"),
            total("count", trim("value") == "").alias("blank_count"),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
            most_frequent("value", "count").alias("top_value"),
            F.max(when(has_value, col("count")).otherwise(0)).alias("top_count"),
        )
    )
    return metrics.select(
        lit(field_paths)[col("column")].alias("column_name"), *metrics.columns[1:]
    )


def profile_json_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count lines per file, field and JSON type, and flag whether each matches the feed's schema.

    Most lines in a file are identical once their string values are blanked, so lines are grouped
    by that shape first and only the distinct shapes are parsed and exploded.
    """
    shape = regexp_replace("raw_line", _KEY_OR_TEXT_VALUE, "$1$2$2")
    shape_counts = (
        repartition_if_small(lines, "raw_line")
        .groupBy("file_name", shape.alias("shape"))
        .count()
    )

    def extract_field_types(json_path: str, prefix: str) -> Column:
        entries = map_entries(
            try_variant_get("json", json_path, "map<string, variant>")
        )
        field_types = transform(
            entries,
            lambda entry: struct(
                concat(lit(prefix), entry["key"]).alias("field_path"),
                substring_index(schema_of_variant(entry["value"]), "<", 1).alias(
                    "type"
                ),
            ),
        )
        return coalesce(field_types, array())

    observed_fields = array_union(
        extract_field_types("$", ""),
        extract_field_types(f"$.{feed.address}", f"{feed.address}."),
    )
    variant_type = coalesce("type", lit("VOID"))
    json_type = coalesce(
        *[
            when(variant_type == variant_name, json_name)
            for variant_name, json_name in JSON_TYPES.items()
        ],
        lit("number"),
    )
    counts = (
        compute_once(shape_counts, {"json": parse_json_variant("shape")})
        .select("file_name", "count", inline(observed_fields))
        .groupBy("file_name", "field_path", json_type.alias("json_type"))
        .agg(F.sum("count").alias("line_count"))
    )
    declared_fields = [
        *feed.fields,
        *[f"{feed.address}.{name}" for name in ADDRESS_FIELDS],
    ]
    declared_type = when(col("field_path") == feed.address, "object").otherwise(
        "string"
    )
    is_expected = col("field_path").isin(declared_fields) & (
        (col("json_type") == "null") | (col("json_type") == declared_type)
    )
    return counts.select(
        lit(feed.source).alias("source"), "*", is_expected.alias("is_expected")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile of every text field of both bronze tables."""
    inputs = Inputs(spark, data_dir)
    profiles = [
        profile_text_columns(inputs.bronze(feed)).select(
            lit(feed.name).alias("table_name"), "*"
        )
        for feed in FEEDS
    ]
    return reduce(DataFrame.unionByName, profiles)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in each input file, to catch upstream changes early."""
    inputs = Inputs(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        [profile_json_fields(inputs.lines(feed), feed) for feed in FEEDS],
    )


def _get_string_field_paths(schema: StructType, prefix: str = "") -> list[str]:
    paths = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            paths += _get_string_field_paths(field.dataType, f"{prefix}{field.name}.")
        elif isinstance(field.dataType, StringType):
            paths.append(prefix + field.name)
    return paths
