"""Queries that apply each corpus operator to a full input table with production parameters.

Tokenizer files are loaded from the directory specified by TOKENIZER_DIR.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, octet_length, sha2, size

from medroster.llm import sentence_pieces
from medroster.llm.embedding_dedup import link_embeddings
from medroster.llm.jaccard_join import components, index_shingles
from medroster.llm.line_dedup import remove_repeated_runs
from medroster.llm.packing import chunk_documents, pack_pieces
from medroster.llm.quality import evaluate_rules, with_counts
from medroster.llm.rows import store, sanitize_text
from medroster.llm.sharding import assign_shards, with_load_metrics
from medroster.llm.token_counts import with_token_counts
from medroster.llm.tokenizer import Tokenizer
from medroster.llm.url_filter import apply_url_rules
from medroster.llm.warc import read_archives, resolve_revisits, write_archives
from medroster.session import create_small_df
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
CONTEXT_TOKENS = 4096
SHARDS = 8

# Placeholder, because the pages table has no crawl timestamp.
CAPTURE_DATE = "1970-01-01T00:00:00Z"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality results, with thresholds by language and source."""
    docs = (
        Inputs(spark, data_dir)
        .table("documents")
        .select("doc_id", "text", "lang", "source")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = evaluate_rules(with_counts(docs).drop("text"))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = Inputs(spark, data_dir).table("documents")
    docs_with_size = docs.withColumn(
        "n_bytes", octet_length(sanitize_text()).cast("bigint")
    )
    counts_df = with_token_counts(
        docs_with_size, Tokenizer.read(PIECE_MODEL), cache_dir
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    results = apply_url_rules(Inputs(spark, data_dir).table("pages"), rules)
    return results.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packing_manifest` for the documents table."""
    return packing_manifest(Inputs(spark, data_dir).table("documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document chunk's training sequence, offset and token id checksum."""
    chunks = chunk_documents(
        docs.select("doc_id", "text"), Tokenizer.read(BYTE_BPE), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and cluster; the first per cluster is `kept`."""
    clusters = link_embeddings(Inputs(spark, data_dir).table("embeddings"))
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    return components(index_shingles(Inputs(spark, data_dir).table("documents")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and co-locating identical texts."""
    load_metrics = with_load_metrics(Inputs(spark, data_dir).table("documents"))
    checksum = crc32(sanitize_text()).alias("text_crc32")
    metadata = load_metrics.select("doc_id", "size", "n_tokens", "group_key", checksum)
    return assign_shards(metadata, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to `out_dir`/warc, then read back their record metadata."""
    warc_dir = f"{job_folder(spark, out_dir)}/warc"
    write_archives(Inputs(spark, data_dir).table("pages"), warc_dir, CAPTURE_DATE)
    records = resolve_revisits(
        read_archives(spark, warc_dir).drop("payload", "header", "url")
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without duplicate runs of lines, along with the removed line numbers."""
    deduplicated_docs = remove_repeated_runs(Inputs(spark, data_dir).table("documents"))
    removed_count = size("removed_lines").cast("bigint").alias("n_removed_lines")
    return deduplicated_docs.select("doc_id", "text", removed_count, "removed_lines")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its SentencePiece ids and decoded text."""
    model = Tokenizer.read(PIECE_MODEL)
    docs = Inputs(spark, data_dir).table("documents").select("doc_id", "text")
    decoded = sentence_pieces.decode(sentence_pieces.encode(docs, model), model)
    return store(
        decoded.select(
            "doc_id",
            size("ids").cast("bigint").alias("n_tokens"),
            sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias(
                "ids_sha256"
            ),
            sha2("text", 256).alias("decoded_sha256"),
        )
    )
