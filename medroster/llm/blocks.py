"""Join every word or shingle of a corpus with a sharded lookup table.

Exploding to one row per word would take several times the size of the text. Instead, documents are
batched into blocks of a few megabytes. Each block sends one compressed request per shard with its
distinct keys, and matches responses to keys by position. Even a hot key therefore reaches its
shard only once per block, and neither document IDs nor positions are shuffled with the keys.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from medroster.llm.rows import store, task_count
from medroster.sources.storage import estimated_bytes

BLOCK_BYTES = 8 * 1024 * 1024

# A small corpus uses smaller blocks, down to this size, so that every task has work.
MIN_BLOCK_BYTES = 128 * 1024

# Per-row overhead added to the text size, so that empty texts also count toward the block size.
ROW_BYTES = 64

_MESSAGE_SCHEMA = "address bigint, sender bigint, awaited bigint, body binary"

SplitFn = Callable[[pa.Table, int], tuple[pa.Table, dict[int, bytes]]]
RespondFn = Callable[[list[bytes]], list[bytes]]
MergeFn = Callable[[pa.Table, list[bytes]], pa.Table]


def join_by_block(
    df: DataFrame,
    split_fn: SplitFn,
    respond_fn: RespondFn,
    merge_fn: MergeFn,
    schema: StructType,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run a three-step block join on rows with a non-null `text`.

    `split_fn(block, num_shards)` returns the block's state and its request to each shard.
    `respond_fn(requests)` takes all requests to one shard and returns one response per request.
    `merge_fn(state, responses)` takes a block's responses in shard order and returns `schema` rows.
    """
    df = _ensure_file_scan(df)
    schema = schema.toNullable()
    num_shards = task_count(df)
    arrow_schema = to_arrow_schema(schema)
    block_bytes = min(
        block_bytes, max(MIN_BLOCK_BYTES, estimated_bytes(df) // num_shards)
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(_iter_blocks(batches, block_bytes)):
            state, requests = split_fn(block, num_shards)
            # Block addresses are negative. They are hashed from the requests, so a block cannot
            # receive responses meant for a block with different boundaries.
            seed = TaskContext.get().partitionId() << 32 | block_index
            address = ~(
                xxhash.xxh3_64_intdigest(b"".join(requests.values()), seed) >> 1
            )
            yield _build_message_batch(
                [address], address, [_serialize(state)], awaited=len(requests)
            )
            yield _build_message_batch(list(requests), address, list(requests.values()))

    def handle_requests(key: tuple, messages: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        if shard < 0:
            return messages.slice(0, 0)
        responses = respond_fn(messages["body"].to_pylist())
        return pa.table(
            _build_message_batch(messages["sender"].to_pylist(), shard, responses)
        )

    def merge_responses(
        key: tuple, state_message: pa.Table, messages: pa.Table
    ) -> pa.Table:
        if key[0].as_py() >= 0:
            return pa.table({})
        if state_message["awaited"].to_pylist() != [messages.num_rows]:
            raise RuntimeError("The input changed while it was being read")
        state = pa.ipc.open_stream(state_message["body"][0].as_py()).read_all()
        return merge_fn(state, messages.sort_by("sender")["body"].to_pylist()).cast(
            arrow_schema
        )

    # Both consumers read the full exchange, so that Spark computes it once and reuses it.
    grouped_messages = (
        df.mapInArrow(emit_requests, _MESSAGE_SCHEMA)
        .repartition("address")
        .groupBy("address")
    )
    responses = grouped_messages.applyInArrow(handle_requests, _MESSAGE_SCHEMA).groupBy(
        "address"
    )
    return grouped_messages.cogroup(responses).applyInArrow(merge_responses, schema)


def shard_ranges(shard_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct shard in the sorted `shard_ids` with the slice of its keys."""
    shards, starts, counts = np.unique(shard_ids, return_index=True, return_counts=True)
    for shard, start, count in zip(shards.tolist(), starts.tolist(), counts.tolist()):
        yield shard, slice(start, start + count)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress numeric arrays, byte-shuffling first because high-order bytes tend to be similar."""
    lengths = np.array([len(array) for array in arrays], "<u4")
    planes = [
        array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes() for array in arrays
    ]
    return zstandard.compress(b"".join([lengths.tobytes(), *planes]))


def unpack_arrays(payload: bytes, *dtypes: type) -> list[np.ndarray]:
    """Decode the arrays in a payload produced by `pack_arrays`."""
    data = np.frombuffer(zstandard.decompress(payload), np.uint8)
    arrays, offset = [], 4 * len(dtypes)
    for length, dtype in zip(data[:offset].view("<u4").tolist(), map(np.dtype, dtypes)):
        planes = data[offset : offset + length * dtype.itemsize].reshape(
            dtype.itemsize, length
        )
        arrays.append(planes.T.ravel().view(dtype))
        offset += planes.size
    return arrays


def unpack_and_concat(
    payloads: Sequence[bytes], *dtypes: type
) -> tuple[np.ndarray, ...]:
    """Return the payloads' offsets into the first array, followed by the concatenated arrays."""
    parts = [unpack_arrays(payload, *dtypes) for payload in payloads]
    concatenated = [
        np.concatenate([np.empty(0, dtype), *(part[i] for part in parts)])
        for i, dtype in enumerate(dtypes)
    ]
    return lengths_to_offsets([len(part[0]) for part in parts]), *concatenated


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def _ensure_file_scan(df: DataFrame) -> DataFrame:
    """Return `df` as a deterministic file scan, so that task retries produce identical blocks."""
    plan = source = df._jdf.queryExecution().optimizedPlan()
    while source.nodeName() in ("Project", "Filter"):
        source = source.child()
    is_scan = source.nodeName() == "LogicalRelation" and df.inputFiles()
    return df if is_scan and plan.deterministic() else store(df)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Yield blocks of rows in input order, ending each block once it reaches `block_bytes`."""
    parts, remaining_bytes = [], block_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
            )
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            parts.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(parts)
                parts, remaining_bytes = [], block_bytes
    if parts:
        yield pa.Table.from_batches(parts)


def _build_message_batch(
    recipients: list[int], sender: int, payloads: list[bytes], awaited: int = 0
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "address": pa.array(recipients, pa.int64()),
            "sender": np.full(len(recipients), sender, np.int64),
            "awaited": np.full(len(recipients), awaited, np.int64),
            "body": pa.array(payloads, pa.binary()),
        }
    )


def _serialize(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
