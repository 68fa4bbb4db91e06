"""Test that sequence packing preserves every document's token IDs and adds little padding."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from medroster.llm.packing import build_sequences, chunk_documents, pack_pieces
from medroster.llm.packing_plan import (
    best_fit_decreasing,
    exact_patterns,
    plan_patterns,
    solve_non_negative,
)
from medroster.llm.queries import BYTE_BPE, packed_pieces
from medroster.llm.tokenizer import Tokenizer
from medroster.session import create_small_df
from tests.llm import corpus
from tests.llm.test_token_counts import load_reference_encoder

CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint"


def expected_chunks(rows, window):
    encode = load_reference_encoder(BYTE_BPE)
    for doc_id, text in rows:
        ids = np.array([*encode(text or ""), 1], "<u4")
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids), ids[start : start + window].tobytes()


def validate_sequence_lengths(chunks, window):
    """Assert sequences have no gaps, are numbered from 0 and fit the window; return their lengths."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= window
        )
    return [sum(length for _, length in spans) for spans in sequences.values()]


@pytest.mark.parametrize("window", [100, 2048])
def test_packing_preserves_token_ids_for_edge_cases(cluster, window):
    rows = corpus.make_edge_case_documents()
    docs = corpus.with_colliding_columns(corpus.documents(cluster, rows))
    packed_df = pack_pieces(
        chunk_documents(docs, Tokenizer.read(BYTE_BPE), 1, window), window
    )
    chunks = packed_df.collect()
    expected = list(expected_chunks(rows, window))
    assert corpus.to_multiset(
        chunks, "doc_id", "start", "doc_tokens", "ids"
    ) == Counter(expected)
    assert validate_sequence_lengths(
        chunks, window
    ) and corpus.preserves_colliding_columns(chunks)

    recovered = Counter()
    for sequence in build_sequences(packed_df, window, pad_id=7).collect():
        ids, num_tokens = np.frombuffer(sequence.ids, "<u4"), sequence.n_tokens
        assert (
            len(ids) == (num_tokens if num_tokens.bit_count() == 1 else window)
            and (ids[num_tokens:] == 7).all()
        )
        for chunk in sequence.pieces:
            recovered[
                chunk.doc_id, chunk.start, ids[chunk.offset :][: chunk.length].tobytes()
            ] += 1
    assert recovered == Counter(
        (doc_id, start, ids) for doc_id, start, _, ids in expected
    )


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    chunks_df = chunk_documents(
        corpus.documents(spark, [(1, "a b c")]), Tokenizer.read(BYTE_BPE), 1
    )
    assert len(build_sequences(pack_pieces(chunks_df)).first().ids) == 4 * 4


def test_full_table_has_low_padding_overhead(spark, generated_dir):
    chunks = packed_pieces(spark, generated_dir).collect()
    rows = corpus.read_table(generated_dir, "documents", "doc_id", "text")
    expected = Counter(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_chunks(rows, 2048)
    )
    assert (
        corpus.to_multiset(chunks, "doc_id", "start", "doc_tokens", "ids_crc32")
        == expected
    )
    assert np.mean(validate_sequence_lengths(chunks, 2048)) > 0.99 * 2048


def test_packing_is_independent_of_partitioning(spark, cluster):
    rows = [(i, 0, 700 if i % 3 == 0 else 1 + i * 37 % 2048) for i in range(600)]
    cluster.conf.set("spark.sql.shuffle.partitions", "3")
    baseline_df = pack_pieces(create_small_df(spark, rows, CHUNK_SCHEMA))
    repartitioned_df = pack_pieces(
        create_small_df(cluster, rows[::-1], CHUNK_SCHEMA).repartition(5)
    )
    assert sorted(baseline_df.collect()) == sorted(repartitioned_df.collect())


@pytest.mark.parametrize("length", [None, 0, -3, 2049])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 2048"):
        pack_pieces(create_small_df(spark, [(1, 0, 5), (2, 0, length)], CHUNK_SCHEMA))


def test_empty_table(spark):
    chunks_df = chunk_documents(
        corpus.documents(spark, []), Tokenizer.read(BYTE_BPE), 1
    )
    assert build_sequences(pack_pieces(chunks_df)).collect() == []


def test_exact_patterns_enumerates_all_exact_fits_up_to_max_depth():
    expected = {(6,), (5, 1), (4, 2), (4, 1, 1), (3, 3), (3, 2, 1), (2, 2, 2)}
    assert sorted(exact_patterns(6, 3, 6)) == sorted(expected)


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((20, 60))
    target = rng.normal(size=20) + 1
    solution = solve_non_negative(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        (solution >= 0).all()
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[solution > 0]).max() < 1e-6
    )


@pytest.mark.parametrize("scale", [1, 40, 10**10])
def test_plan_assigns_each_chunk_exactly_once(scale):
    rng = np.random.default_rng(scale)
    sizes = rng.choice(64, 40, replace=False) + 1
    histogram = {size: int(rng.integers(scale) + 1) for size in sizes.tolist()}
    assigned_counts = Counter()
    for pattern, repeats in plan_patterns(histogram, 64, 3).items():
        assert sum(pattern) <= 64 and repeats > 0
        for size in pattern:
            assigned_counts[size] += repeats
    assert assigned_counts == histogram


def test_least_squares_finds_exact_fit_missed_by_best_fit_decreasing():
    histogram = {40: 600, 30: 1200}
    assert plan_patterns(histogram, 100, 3) == {(40, 30, 30): 600}
    assert best_fit_decreasing(histogram, 100).total() == 700
