"""CSV reader and writer that round-trip string values losslessly."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Quotes are doubled per RFC 4180. An explicit lineSep stops Spark rewriting line breaks in values.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV, writing nulls as empty fields and empty strings as `""`."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read `write_csv` output with all columns as strings, failing on malformed rows."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    # Spark reads any value equal to `nullValue` as null, by default even a quoted empty string.
    options = {"nullValue": uuid.uuid4().hex, "multiLine": True, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**CSV_OPTIONS, **options).csv(path)
