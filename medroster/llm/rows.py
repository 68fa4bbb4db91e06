"""Helpers to materialize, join and number corpus rows while preserving any extra columns."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
)

from medroster.operators.joins import skew_join
from medroster.operators.sequence import with_row_index
from medroster.sources.storage import (
    estimated_bytes,
    materialize,
    materialize_with_metrics,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

STORED_BYTES_PER_TASK = 16 * 1024 * 1024

_STEP_SETTINGS = {
    # Delete shuffle files once a step is materialized, so the largest step bounds disk usage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small because Python workers hold several copies of each batch of texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def sanitize_text(column: str = "text") -> Column:
    """Return the text as all operators read it: valid UTF-8, with nulls as empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def count_words(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN))


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as 32 raw bytes."""
    return unhex(sha2(content, 256))


def document_key() -> Column:
    """Build a compact, sortable key that identifies a document even without a unique id."""
    return struct(
        isnull("doc_id").alias("anonymous"),
        col("doc_id").alias("doc_id"),
        xxhash64(sanitize_text()).alias("content"),
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage, so the result survives executor loss."""
    with _use_step_settings(rows.sparkSession):
        return materialize(rows)


def store_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` like `store`, and also return aggregates collected during the write."""
    with _use_step_settings(rows.sparkSession):
        return materialize_with_metrics(rows, **aggregates)


def task_count(stored_df: DataFrame) -> int:
    """Return the number of partitions to use when processing a materialized DataFrame."""
    shuffle_partitions = int(
        stored_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        shuffle_partitions,
        math.ceil(estimated_bytes(stored_df) / STORED_BYTES_PER_TASK),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that is not a substring of any column name in `rows`."""
    while any(name in column.lower() for column in rows.columns):
        name += "_"
    return name


def nest_row(docs: DataFrame, as_given: bool = False) -> DataFrame:
    """Nest all columns except `text` in a `row` struct.

    `text` is passed through `sanitize_text` unless `as_given` is set.
    """
    other_cols = [
        col(f"`{name.replace('`', '``')}`") for name in docs.drop("text").columns
    ]
    text = col("text") if as_given else sanitize_text()
    return docs.select(struct(*other_cols).alias("row"), text.alias("text"))


def flatten_row(rows: DataFrame) -> DataFrame:
    """Select the fields of `row`, then the other columns, which replace same-named fields."""
    other_cols = rows.drop("row").columns
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in other_cols
    ]
    return rows.select(*[col("row")[name].alias(name) for name in fields], *other_cols)


def salted_lookup_join(
    rows: DataFrame, key: Column, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `key` to the first column of `lookup` and add its remaining columns to `rows`.

    Hot keys are salted. Fields of a struct key are compared with null-safe equality.
    """
    lookup_key, *value_cols = lookup.columns
    join_key = unique_column_name(rows, "_key")
    keyed = rows.withColumn(join_key, key).drop(*value_cols)
    joined = skew_join(
        keyed,
        lookup.withColumnRenamed(lookup_key, join_key),
        join_key,
        how,
        spread_by=(),
    )
    return joined.drop(join_key)


def with_shuffled_row_number(
    stored_df: DataFrame, group_col: str, hash_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each `group_col` value, ordered by a hash of `hash_cols`.

    The hash range is split into buckets that are numbered independently and then offset by the
    sizes of the preceding buckets, so even a heavily skewed group is spread across all tasks.
    """
    bucket_col = unique_column_name(stored_df, "_lane")
    row_hash = xxhash64(*hash_cols)
    bucketed = stored_df.withColumn(
        bucket_col, shiftright(row_hash, 63 - task_count(stored_df).bit_length())
    )
    return with_row_index(
        bucketed, group_col, [row_hash, *hash_cols], bucket_col, output_col
    ).drop(bucket_col)


@contextmanager
def _use_step_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _STEP_SETTINGS}
    try:
        for key, value in _STEP_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
