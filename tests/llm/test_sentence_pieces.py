"""Test that token IDs reassembled from per-word encoding match SentencePiece on the full text."""

import hashlib
import random
from collections import Counter
from dataclasses import replace

import pytest
import sentencepiece
from pyspark.sql.functions import lit, size

from medroster.llm.queries import BYTE_BPE, PIECE_MODEL, piece_round_trip
from medroster.llm.sentence_pieces import decode, encode
from medroster.llm.tokenizer import Tokenizer
from medroster.session import create_small_df
from tests.llm import corpus

# Protocol buffer fields that are appended to the model: one sets remove_extra_whitespaces, and the
# other adds a piece that spans two words.
COLLAPSE_SPACES = bytes.fromhex("1a 02 20 01")
CROSS_WORD_PIECE = b"\x0a\x07\x0a\x05" + "a▁b".encode()


def model(extra_fields=b""):
    tokenizer = Tokenizer.read(PIECE_MODEL)
    patched_tokenizer = replace(tokenizer, content=tokenizer.content + extra_fields)
    return patched_tokenizer, sentencepiece.SentencePieceProcessor(
        model_proto=patched_tokenizer.content
    )


@pytest.mark.parametrize(
    ("extra", "block_bytes"), [(b"", 1), (b"", 10**6), (COLLAPSE_SPACES, 900)]
)
def test_edge_cases_match_reference_across_block_sizes(cluster, extra, block_bytes):
    (tokenizer, reference), rng = model(extra), random.Random(9)
    parts = [" ", " ", "    ", "▁", "\n", "\t", "the", "a", "ing", "é", "😀", "1"]
    mixed_texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(60)]
    rows = [*corpus.make_edge_case_documents(), *enumerate(mixed_texts, 100)]
    docs = corpus.with_colliding_columns(corpus.documents(cluster, rows))
    encoded_df = encode(docs.withColumn("IDS", lit(0)), tokenizer, block_bytes)
    actual = decode(encoded_df, tokenizer).collect()
    reference_encodings = [
        (doc_id, reference.encode(text or "")) for doc_id, text in rows
    ]
    expected = Counter(
        (doc_id, tuple(ids), reference.decode(ids))
        for doc_id, ids in reference_encodings
    )
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in actual) == expected
    assert corpus.preserves_colliding_columns(actual)


def test_full_table_matches_reference(spark, generated_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    reference, expected = model()[1], []
    for doc_id, text in corpus.read_table(generated_dir, "documents", "doc_id", "text"):
        ids = reference.encode(text)
        digests = digest(",".join(map(str, ids))), digest(reference.decode(ids))
        expected.append((doc_id, len(ids), *digests))
    assert sorted(piece_round_trip(spark, generated_dir).collect()) == sorted(expected)


def test_input_is_scanned_and_split_only_once(spark, generated_dir):
    encoded_df = encode(
        spark.read.parquet(f"{generated_dir}/documents.parquet"), model()[0]
    )
    sizes_df = encoded_df.select(size("ids"))
    sizes_df.collect()
    final_plan = (
        sizes_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


def test_decode_handles_nulls_control_ids_and_invalid_utf8(spark):
    tokenizer, reference = model()
    id_lists = [
        None,
        [],
        [None, 272],
        [1, 272, 0, 2],
        [reference.piece_to_id("<0xE2>"), 272],
    ]
    encoded_df = create_small_df(
        spark, enumerate(id_lists), "doc_id int, ids array<int>"
    )
    texts = [
        row.text for row in decode(encoded_df, tokenizer).orderBy("doc_id").collect()
    ]
    assert texts == ["", "", "the", *map(reference.decode, id_lists[3:])]


def test_rejects_models_incompatible_with_per_word_encoding(spark):
    for tokenizer in (model(CROSS_WORD_PIECE)[0], Tokenizer.read(BYTE_BPE)):
        with pytest.raises(ValueError):
            encode(corpus.documents(spark, []), tokenizer)


def test_empty_table(spark):
    tokenizer = model()[0]
    assert (
        decode(encode(corpus.documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )
