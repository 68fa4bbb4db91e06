"""Build per-document shingle sets, sorted in a global order with the rarest shingles first."""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from medroster.llm.blocks import (
    hash_strings,
    join_by_block,
    lengths_to_offsets,
    pack_arrays,
    shard_ranges,
    unpack_and_concat,
)
from medroster.llm.rows import document_key, sanitize_text

# Number of low bits of a rank taken from the shingle's hash. The high bits hold log2(frequency).
HASH_BITS = 58
_MAX_FREQUENCY_CLASS = 2 ** (63 - HASH_BITS) - 1

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_PROFILE_SCHEMA = "n_shingles bigint, digest binary, ranks array<bigint>"


def shingle_profiles(
    docs: DataFrame, words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return the `document` key, `n_shingles`, set `digest` and `ranks` for each row of `docs`.

    `ranks` holds the ascending global ranks of the shingles shared with at least one other row.
    It is null if too few are shared to reach `threshold`, as is the case for most documents, and
    it may be null if another row has an identical set. `digest` is null for an empty set.
    """
    rows = docs.select(document_key().alias("document"), sanitize_text().alias("text"))
    schema = StructType([rows.schema["document"], *StructType.fromDDL(_PROFILE_SCHEMA)])
    steps = (
        partial(_count_in_block, words),
        _count_in_corpus,
        partial(_rank, words, threshold),
    )
    return join_by_block(rows, *steps, schema, block_bytes)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(trimmed)
    vocabulary = word_lists.flatten().dictionary_encode()
    lengths = word_lists.value_lengths().to_numpy()

    # Zero-pad each text, so a text shorter than the shingle size still yields one shingle.
    starts = lengths_to_offsets(lengths + words - 1)
    padded = np.zeros(starts[-1], np.uint64)
    shifts = np.repeat(np.arange(len(lengths)) * (words - 1), lengths)
    hashes = hash_strings(vocabulary.dictionary)[vocabulary.indices.to_numpy()]
    padded[np.arange(len(hashes)) + shifts] = hashes
    shingles = np.zeros(len(padded) - words + 1, np.uint64)
    for offset in range(words):
        shingles += padded[offset : offset + len(shingles)]
        shingles *= _GOLDEN_RATIO
        shingles ^= shingles >> np.uint64(32)

    counts = np.maximum(lengths - words + 1, 1) * (
        pc.binary_length(trimmed).to_numpy() > 0
    )
    return [
        _deduplicate_sorted(shingles[s : s + n])
        for s, n in zip(starts.tolist(), counts.tolist())
    ]


def _count_in_block(
    words: int, block: pa.Table, shards: int
) -> tuple[pa.Table, dict[int, bytes]]:
    """Count each shingle's document frequency in the block and partition the counts by shard.

    The high 32 bits of a hash select the shard, and only the low 32 bits are sent. Collisions
    overestimate a shingle's frequency, which adds work but never causes a missed match.
    """
    sets = shingle_sets(block["text"].combine_chunks(), words)
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    shard_ids = (shingles >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    low_bits, counts = shingles.astype(np.uint32), counts.astype(np.uint32)
    return block, {
        shard: pack_arrays(low_bits[span], counts[span])
        for shard, span in shard_ranges(shard_ids)
    }


def _count_in_corpus(requests: list[bytes]) -> list[bytes]:
    """Return each shingle's frequency class: 0 for one row, 1 for two, 2 for up to four, etc."""
    bounds, shingles, counts = unpack_and_concat(requests, np.uint32, np.uint32)
    _, inverse = np.unique(shingles, return_inverse=True)
    classes = (
        np.ceil(np.log2(np.bincount(inverse, counts)))
        .clip(max=_MAX_FREQUENCY_CLASS)
        .astype(np.uint8)
    )
    return [pack_arrays(classes[inverse[start:end]]) for start, end in pairwise(bounds)]


def _rank(
    words: int, threshold: Fraction, block: pa.Table, replies: list[bytes]
) -> pa.Table:
    sets = shingle_sets(block["text"].combine_chunks(), words)
    shingles = np.concatenate(sets)
    classes = unpack_and_concat(replies, np.uint8)[1][
        np.unique(shingles, return_inverse=True)[1]
    ]
    ranks = classes.astype(np.int64) << HASH_BITS | (shingles >> 64 - HASH_BITS).astype(
        np.int64
    )

    sizes = list(map(len, sets))
    digests = [
        xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets
    ]
    profiles, seen = [], {None}
    for digest, (start, end) in zip(
        digests, pairwise(lengths_to_offsets(sizes).tolist())
    ):
        shared_ranks = ranks[start:end][classes[start:end] > 0]
        is_candidate = digest not in seen and len(shared_ranks) >= threshold * (
            end - start
        )
        profiles.append(np.sort(shared_ranks) if is_candidate else None)
        seen.add(digest)
    return pa.table(
        {
            "document": block["document"].combine_chunks(),
            "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "ranks": pa.array(profiles, pa.list_(pa.int64())),
        }
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
