"""Compute and cache token counts once per distinct text and tokenizer."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from medroster.llm.rows import (
    salted_lookup_join,
    sha256,
    store_with_metrics,
    sanitize_text,
)
from medroster.llm.tokenizer import Tokenizer
from medroster.session import create_small_df
from medroster.sources.storage import exists, job_folder, release

_CACHE_SCHEMA = "content binary, n_tokens bigint"


def with_token_counts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str | None = None,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text, and cache the counts in `cache_dir`.

    The cache is keyed by two SHA-256 digests: one of the tokenizer version, which names a
    subdirectory, and one of the normalized text. Only distinct cache misses are encoded and
    appended, so duplicate texts and rows are encoded once and a rerun encodes nothing. If
    `cache_dir` is omitted, a new cache is created in shared storage.

    Null text is treated as empty (zero tokens), and invalid UTF-8 is repaired. Pass `normalize` to
    apply further steps before counting, such as normalizing line endings.
    """
    spark = docs.sparkSession
    cache_path = f"{job_folder(spark, cache_dir)}/tokenizer={tokenizer.version()}"
    text = normalize(sanitize_text()) if normalize else sanitize_text()
    hashed_texts = docs.select(sha256(text).alias("content"), text.alias("text"))

    cache_keys = hashed_texts.select("content").distinct()
    missing_keys, metrics = store_with_metrics(
        cache_keys.join(_read_cache(spark, cache_path), "content", "left_anti"),
        texts=count("*"),
    )
    if metrics["texts"]:
        # With few cache misses, Spark filters the scan by their keys and shuffles only those texts.
        misses = hashed_texts.dropDuplicates(["content"]).join(
            missing_keys, "content", "left_semi"
        )
        _compute_cache_entries(misses, tokenizer).write.parquet(
            f"{cache_path}/batch={uuid.uuid4().hex}"
        )
    release(missing_keys)

    # Deduplicate the cache, since concurrent runs may append the same entry.
    counts = (
        _read_cache(spark, cache_path)
        .groupBy("content")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    return salted_lookup_join(docs, sha256(text), counts)


def _read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    if not exists(spark, cache_path):
        return create_small_df(spark, [], _CACHE_SCHEMA)
    return spark.read.schema(_CACHE_SCHEMA).parquet(
        cache_path, recursiveFileLookup=True
    )


def _compute_cache_entries(misses: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in batches:
            counts = pa.array(
                [len(encode(text.as_py())) for text in batch["text"]], pa.int64()
            )
            yield pa.record_batch({"content": batch["content"], "n_tokens": counts})

    return misses.mapInArrow(count_tokens, _CACHE_SCHEMA)
