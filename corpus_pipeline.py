"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the columns of `docs`. Null text is treated as empty and filtered
out in the first stage. Other nulls and extra columns pass through, and empty input produces empty
output. Duplicate rows are processed identically until the third stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from medroster.llm.jaccard_join import drop_near_duplicates
from medroster.llm.line_dedup import remove_repeated_runs
from medroster.llm.quality import apply_quality_rules
from medroster.llm.queries import packing_manifest
from medroster.llm.rows import WORD_PATTERN, nest_row, store
from medroster.sources.inputs import Inputs
from medroster.sources.storage import release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the thresholds for their language and source."""
    evaluated = apply_quality_rules(
        nest_row(docs).select("*", "row.lang", "row.source")
    )
    return _restore_columns(docs, evaluated.filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines and drop documents that lose all their words."""
    cleaned = remove_repeated_runs(
        nest_row(docs, as_given=True).select("*", "row.doc_id")
    )
    is_unchanged = size("removed_lines") == 0
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
        cleaned = cleaned.withColumn("row", col("row").withField("n_chars", n_chars))
    return _restore_columns(
        docs, cleaned.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of up to 2048 tokens."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = Inputs(spark, sf_dir).table("documents")
    superseded = []
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
        release(*superseded)
        superseded = [docs]
    return docs


def _restore_columns(docs: DataFrame, nested_df: DataFrame) -> DataFrame:
    """Reverse `nest_row`, dropping any columns added by an operator."""
    return nested_df.select(
        *[
            name if name == "text" else col("row")[name].alias(name)
            for name in docs.columns
        ]
    )
