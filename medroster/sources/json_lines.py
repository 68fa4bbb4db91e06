"""Land, read, parse and validate JSON Lines files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    struct,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from medroster.functions.dates import parse_iso_timestamp
from medroster.operators.columns import compute_once
from medroster.sources.feeds import Feed, FeedError

# Validation statuses for the `verdict` column. The last two are quarantine reasons.
GOOD = "good"
BLANK = "blank"
MALFORMED_JSON = "malformed_json"
BAD_ADDRESS = "bad_address"

_END_SENTINEL = "_medroster_end_of_line"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failed_text",
}


def land_lines(lines: DataFrame, path: str) -> None:
    """Write raw lines as JSON Lines files, partitioned by `file_name`.

    Tasks write to each partition in parallel, so a very large file is not limited to one writer.
    """
    writer = lines.select("raw_line", "file_name").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "static").partitionBy("file_name").text(
        path
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `file_name` and `raw_line` from a file, a folder, a glob or `land_lines` output."""
    text_df = spark.read.text(path)
    if "file_name" in text_df.columns:
        text_df = spark.read.schema("value string, file_name string").text(path)
        file_name = coalesce("file_name", lit(""))
    else:
        file_name = col("_metadata.file_name")
    return text_df.select(file_name.alias("file_name"), col("value").alias("raw_line"))


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from files under `path`, recursively. `file_name` holds the full path.

    `maxFileAge` is raised because Spark would skip late files over a week older than the newest.
    """
    text_df = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d"
    ).text(path)
    return text_df.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("raw_line")
    )


def parse_json_variant(line: Column | str) -> Column:
    """Parse a line as a schemaless variant, or null unless it is exactly one JSON value."""
    pair = try_parse_json(_wrap_with_sentinel(line))
    has_sentinel = try_variant_get(pair, f"$[1].{_END_SENTINEL}", "boolean")
    return when(has_sentinel, try_variant_get(pair, "$[0]", "variant"))


def parse_and_validate_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each line into a `record` with the feed's schema and add a validation `verdict`.

    A line is valid if it is a single JSON object whose address is an object, null or missing.
    Missing fields become null, unknown fields are ignored and numbers are read as strings. An
    unparseable timestamp becomes null and does not reject the line. `raw_line` is set to null for
    valid lines, so the result can be stored without duplicating the data.
    """
    raw_fields = [
        StructField(f.name, StringType()) if _is_timestamp(f) else f
        for f in feed.schema
    ]
    pair_type = ArrayType(StructType(raw_fields).add(_END_SENTINEL, BooleanType()))
    envelope = from_json(
        concat(lit('{"pair":'), _wrap_with_sentinel("raw_line"), lit("}")),
        StructType().add("pair", pair_type).add("failed_text", StringType()),
        _STRICT_JSON,
    )
    parsed_df = compute_once(lines, {"envelope": envelope})
    record, sentinel = [get("envelope.pair", i) for i in (0, 1)]
    is_valid = (
        isnull("envelope.failed_text") & record.isNotNull() & sentinel[_END_SENTINEL]
    )
    # Any value can be read as a string, so a well-formed object can only fail on its address.
    is_object = try_variant_get(
        parse_json_variant("raw_line"), "$", "map<string, variant>"
    ).isNotNull()
    status = (
        when(is_valid, GOOD)
        .when(trim("raw_line") == "", BLANK)
        .when(is_object, BAD_ADDRESS)
        .otherwise(MALFORMED_JSON)
    )
    typed = struct(
        *[_convert_field_value(record[f.name], f).alias(f.name) for f in feed.schema]
    )
    raw_line = when(is_valid, None).otherwise(col("raw_line"))
    validated_df = parsed_df.withColumns(
        {"raw_line": raw_line, "verdict": status, "record": typed}
    )
    return validated_df.drop("envelope")


def select_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the parsed records of valid lines as bronze rows."""
    return validated_df.filter(col("verdict") == GOOD).select("record.*")


def require_source_system(
    feed: Feed, valid_count: int, source_system_count: int
) -> None:
    """Raise `FeedError` if valid lines all lack `source_system`, as they are not from this feed."""
    if valid_count and not source_system_count:
        raise FeedError(
            f"None of {valid_count} good {feed.name} lines has source_system"
        )


def select_rejected_lines(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return rejected lines as quarantine rows. `line_id` is null for lines read from files."""
    line_id = col("line_id") if "line_id" in validated_df.columns else lit(None)
    return validated_df.filter(~col("verdict").isin(GOOD, BLANK)).select(
        lit(feed.source).alias("source"),
        line_id.cast("bigint").alias("line_id"),
        "file_name",
        "raw_line",
        col("verdict").alias("reason"),
    )


def _wrap_with_sentinel(line: Column | str) -> Column:
    """Build a JSON array containing the line followed by a sentinel object.

    Spark's parsers ignore anything after the first value, so they would accept two concatenated
    records. A line is exactly one value only if the sentinel is parsed as the second element.
    """
    return concat(lit("["), line, lit(f',{{"{_END_SENTINEL}":true}}]'))


def _is_timestamp(field: StructField) -> bool:
    return isinstance(field.dataType, TimestampType)


def _convert_field_value(value: Column, field: StructField) -> Column:
    return parse_iso_timestamp(value) if _is_timestamp(field) else value
