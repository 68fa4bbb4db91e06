"""Pack documents into training sequences with little padding and no unnecessary splits.

`chunk_documents` tokenizes and chunks, `pack_pieces` assigns each chunk a sequence and offset, and
`build_sequences` assembles the sequences. Token ids are stored as little-endian unsigned 32-bit
integers in a binary column.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from medroster.llm.packing_plan import Pattern, plan_patterns
from medroster.llm.rows import (
    with_shuffled_row_number,
    nest_row,
    store,
    flatten_row,
    unique_column_name,
)
from medroster.llm.tokenizer import Tokenizer
from medroster.session import create_small_df

WINDOW_TOKENS = 2048
ID_TYPE = "<u4"

# Lengths are rounded up into this many size buckets, which keeps the planning problem small.
SIZE_BUCKETS = 256

# Maximum number of chunks per pattern considered by the least squares solver.
MAX_PATTERN_DEPTH = 3

_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, ids binary"


def chunk_documents(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, max_length: int = WINDOW_TOKENS
) -> DataFrame:
    """Tokenize documents into chunks, replacing text with `start`, `length`, `doc_tokens`, `ids`.

    `eos_id` is appended to every document, so a null or empty text yields one chunk with only that
    id. Only documents longer than `max_length` are split, into full chunks and a remainder.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        eos = np.array([eos_id], ID_TYPE)
        for batch in batches:
            chunks = []
            for index, text in enumerate(batch["text"]):
                ids = np.concatenate([encode(text.as_py()), eos], dtype=ID_TYPE)
                for start in range(0, len(ids), max_length):
                    chunk = ids[start : start + max_length]
                    chunks.append((index, start, len(chunk), len(ids), chunk.tobytes()))
            indexes, *columns = map(pa.array, zip(*chunks))
            yield pa.record_batch([batch["row"].take(indexes), *columns], schema.names)

    nested_docs = nest_row(docs)
    schema = StructType([nested_docs.schema["row"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return flatten_row(nested_docs.mapInArrow(chunk_batches, schema))


def pack_pieces(
    chunks: DataFrame,
    max_length: int = WINDOW_TOKENS,
    max_depth: int = MAX_PATTERN_DEPTH,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `start` and `length`.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Only the length histogram
    is collected to the driver; `plan_patterns` turns it into slot ranges for each size, and each
    chunk is assigned a slot by its rank within its size bucket. Ranks follow a hash of id and
    start, so results do not depend on partitioning. Duplicate rows each get their own slot.
    Raises `ValueError` if a length is null or not between 1 and `max_length`.
    """
    num_buckets = min(SIZE_BUCKETS, max_length)
    size_col, rank_col, placement_col = [
        unique_column_name(chunks, name) for name in ("_size", "_rank", "_place")
    ]
    size_bucket = expr(
        f"(bigint(length) * {num_buckets} + {max_length - 1}) div {max_length}"
    )
    bucketed_chunks = store(
        chunks.withColumn(
            size_col, when(col("length").between(1, max_length), size_bucket)
        )
    )
    histogram = dict(bucketed_chunks.groupBy(size_col).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have between 1 and {max_length} tokens")

    placements = _build_placements(
        chunks.sparkSession, plan_patterns(histogram, num_buckets, max_depth)
    ).toDF(placement_col)
    placement = col(placement_col)
    rank_offset = col(rank_col) - col(placement_col).first_rank
    join_condition = (col(size_col) == placement.size) & rank_offset.between(
        0, placement.pieces - 1
    )
    sequence_id = placement.first_sequence + call_function(
        "div", rank_offset, placement.per_sequence
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc(size_col), rank_col
    )
    return (
        with_shuffled_row_number(
            bucketed_chunks, size_col, ["doc_id", "start", "length"], rank_col
        )
        .join(broadcast(placements), join_condition)
        .withColumn("sequence_id", sequence_id)
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .drop(size_col, rank_col, placement_col)
    )


def build_sequences(
    packed_chunks: DataFrame, max_length: int = WINDOW_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with `n_tokens`, the ordered `pieces` and the padded `ids`.

    A sequence is padded to `max_length`, unless its length is a power of two.
    """
    chunk = struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(chunk)).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        max_length
    )
    pad_bytes = np.array([pad_id], ID_TYPE).tobytes()
    return sequences.withColumns(
        {
            "pieces": transform("pieces", lambda chunk: chunk.dropFields("ids")),
            "ids": rpad(
                ids, (padded_length * len(pad_bytes)).cast("int"), lit(pad_bytes)
            ),
        }
    )


def _build_placements(spark: SparkSession, plan: dict[Pattern, int]) -> DataFrame:
    """Map rank ranges to sequences per pattern and size, in under SIZE_BUCKETS ** 2 * 5 rows."""
    rows = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(pattern).items():
            rows.append(
                (
                    size,
                    next_rank[size],
                    repeats * per_sequence,
                    per_sequence,
                    next_sequence_id,
                )
            )
            next_rank[size] += repeats * per_sequence
        next_sequence_id += repeats
    column_names = ("size", "first_rank", "pieces", "per_sequence", "first_sequence")
    placements = create_small_df(
        spark, rows, ", ".join(f"{name} bigint" for name in column_names)
    )
    return placements.select(struct(*column_names))
