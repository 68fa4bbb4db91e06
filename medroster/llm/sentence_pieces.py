"""SentencePiece encoding and decoding. Encoding uses a lookup table of distinct words.

Normalization replaces spaces with the word boundary marker (U+2581). If no piece has a marker after
another character, no piece spans a word boundary, and a text's token ids are the concatenated ids
of its words. Each distinct word in the corpus is therefore segmented once, in its shard of the
table, and its ids are joined back to every position where it occurs.
"""

import re
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from medroster.llm.blocks import (
    BLOCK_BYTES,
    hash_strings,
    join_by_block,
    lengths_to_offsets,
    pack_arrays,
    shard_ranges,
    unpack_arrays,
    unpack_and_concat,
)
from medroster.llm.rows import nest_row, flatten_row
from medroster.llm.tokenizer import Tokenizer

WORD_BOUNDARY_MARKER = "▁"

# A serialized normalizer_spec with no character map, dummy prefix or whitespace removal. Appending
# it to a model overrides the model's normalizer, so already normalized words are left unchanged.
_NO_NORMALIZER = bytes.fromhex("1a 06 12 00 18 00 20 00")


def encode(
    docs: DataFrame, tokenizer: Tokenizer, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace `text` with `ids`, exactly as SentencePiece encodes the full text, without BOS/EOS.

    Null or empty text produces no ids, and duplicate rows are preserved. Raises `ValueError` if
    the model's pieces can span word boundaries.
    """
    model = _get_model_bytes(tokenizer)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(len(processor))))
    cross_word_re = re.compile(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}")
    if WORD_BOUNDARY_MARKER not in pieces or any(map(cross_word_re.search, pieces)):
        raise ValueError(
            "The model's pieces cross words, so words cannot be segmented alone"
        )

    rows = nest_row(docs)
    schema = StructType([rows.schema["row"], *StructType.fromDDL("ids array<int>")])
    steps = partial(_split_words, model), partial(_segment_words, model), _gather_ids
    return flatten_row(join_by_block(rows, *steps, schema, block_bytes))


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `ids` into `text`. Null ids are skipped, and a null list gives an empty string."""
    model = _get_model_bytes(tokenizer)

    @arrow_udf("string")
    def decode_batch(batch: pa.Array) -> pa.Array:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        id_lists = (
            x.values.drop_null().to_numpy().tolist() if x.is_valid else []
            for x in batch
        )
        return pa.array(
            [processor.decode(ids) if ids else "" for ids in id_lists], pa.string()
        )

    return encoded.withColumn("text", decode_batch("ids"))


def _get_model_bytes(tokenizer: Tokenizer) -> bytes:
    if tokenizer.library != "sentencepiece":
        raise ValueError("This takes a SentencePiece model")
    return tokenizer.content


def _split_words(
    model: bytes, block: pa.Table, shards: int
) -> tuple[pa.Table, dict[int, bytes]]:
    """Split the block's texts into words and build per-shard requests for the distinct ones.

    The returned table's schema metadata maps each word position to its distinct word.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    normalized = [processor.normalize(text.as_py()).encode() for text in block["text"]]
    data = np.frombuffer(b"".join(normalized), np.uint8)
    text_starts = lengths_to_offsets(list(map(len, normalized)))
    word_starts = _word_starts(data, text_starts)
    words = _to_binary_array(data, word_starts).dictionary_encode()

    shard_ids = hash_strings(words.dictionary) % np.uint64(shards)
    order = np.argsort(shard_ids, kind="stable")
    distinct_words = words.dictionary.take(order).to_numpy(zero_copy_only=False)
    lengths = np.fromiter(map(len, distinct_words), np.uint32, len(distinct_words))
    requests = {
        shard: pack_arrays(
            lengths[span], np.frombuffer(b"".join(distinct_words[span]), np.uint8)
        )
        for shard, span in shard_ranges(shard_ids[order])
    }
    word_indices = np.argsort(order).astype(np.uint32)[words.indices.to_numpy()]
    positions = pack_arrays(word_indices, np.searchsorted(word_starts, text_starts))
    return (
        block.select(["row"]).replace_schema_metadata({"positions": positions}),
        requests,
    )


def _word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the start offset of each word, followed by the end offset of the last word.

    A word starts at the beginning of a text or of a run of boundary markers.
    """
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    markers = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[markers] = True
    is_start[markers + len(WORD_BOUNDARY_MARKER.encode())] = False
    is_start[text_starts] = True
    return np.flatnonzero(is_start)


def _segment_words(model: bytes, requests: list[bytes]) -> list[bytes]:
    """Segment each distinct word in a shard once and return the token ids for each request."""
    bounds, lengths, data = unpack_and_concat(requests, np.uint32, np.uint8)
    words = _to_binary_array(data, lengths_to_offsets(lengths)).dictionary_encode()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model + _NO_NORMALIZER)
    distinct_words = words.dictionary.cast(pa.large_string()).to_pylist()
    lookup = pa.array(
        processor.encode(distinct_words, num_threads=1), pa.list_(pa.int32())
    )
    results = (
        lookup.take(words.indices[start:end])
        for start, end in pairwise(bounds.tolist())
    )
    return [
        pack_arrays(ids.value_lengths().to_numpy(), ids.flatten().to_numpy())
        for ids in results
    ]


def _gather_ids(kept: pa.Table, replies: list[bytes]) -> pa.Table:
    _, lengths, ids = unpack_and_concat(replies, np.int32, np.int32)
    word_indices, text_offsets = unpack_arrays(
        kept.schema.metadata[b"positions"], np.uint32, np.int64
    )
    by_position = pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids).take(
        word_indices
    )
    by_text = pa.ListArray.from_arrays(
        by_position.offsets.take(text_offsets), by_position.values
    )
    return pa.table({"row": kept["row"].combine_chunks(), "ids": by_text})


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
