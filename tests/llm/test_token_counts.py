"""Test that token counts match the reference tokenizers and each distinct text is cached once."""

import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import isnotnull, lit, lower

from medroster.llm.queries import BYTE_BPE, PIECE_MODEL, token_counts
from medroster.llm.token_counts import with_token_counts
from medroster.llm.tokenizer import Tokenizer
from tests.llm import corpus


def load_reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=corpus.tokenizer_file(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(corpus.tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [PIECE_MODEL, BYTE_BPE, "word_bpe_49k.json"])
def test_edge_case_counts_match_reference(cluster, name):
    rows = corpus.make_edge_case_documents()
    encode = load_reference_encoder(name)
    docs = corpus.with_colliding_columns(corpus.documents(cluster, rows))
    docs = docs.withColumn("n_tokens", lit(-1))
    actual = with_token_counts(docs, Tokenizer.read(name)).collect()
    expected = Counter((doc_id, text, len(encode(text or ""))) for doc_id, text in rows)
    assert corpus.to_multiset(actual, "doc_id", "text", "n_tokens") == expected
    assert corpus.preserves_colliding_columns(actual)


def test_cache_appends_only_distinct_misses_per_tokenizer(spark, tmp_path):
    def run_and_get_cache_stats(texts, name=PIECE_MODEL, **options):
        docs = corpus.documents(spark, enumerate(texts))
        counts_df = with_token_counts(
            docs, Tokenizer.read(name), str(tmp_path), **options
        )
        assert counts_df.filter(isnotnull("n_tokens")).count() == len(texts)
        return spark.read.parquet(str(tmp_path)).count(), len(
            list(tmp_path.glob("*/batch=*"))
        )

    assert run_and_get_cache_stats(["a b", "a b", None, ""]) == (2, 1)
    assert run_and_get_cache_stats(["a b", "c"]) == (3, 2)
    assert run_and_get_cache_stats(["A B", "C"], normalize=lower) == (3, 2)
    assert run_and_get_cache_stats(["a b"], BYTE_BPE) == (4, 3)


def test_byte_rank_encoder_matches_reference_on_unicode_and_mixed_texts():
    tokenizer = Tokenizer.read(BYTE_BPE)
    rng = random.Random(4)
    assert tokenizer.byte_ranks and not Tokenizer.read("word_bpe_49k.json").byte_ranks
    # An apostrophe starts a contraction only after a letter, a digit or whitespace.
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE01F0)]
    texts = [
        "'s".join(map(chr, code_points[i : i + 500])) + "'s"
        for i in range(0, len(code_points), 500)
    ]
    parts = [*"abes tdlm'\n\t1-.é漢\u00a0\u0085\u2003\x1c\u180e"]
    parts += ["  ", "ing", "the", "<|endoftext|>", "<|unused|>"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3_000)]
    fast_encode = tokenizer.encoder()
    reference_encode = load_reference_encoder(BYTE_BPE)
    assert [
        text for text in texts if fast_encode(text).tolist() != reference_encode(text)
    ] == []
    assert len(fast_encode(" " * 1_100_000 + "a")) == 1_100_000


def test_full_table_matches_reference(spark, generated_dir):
    encode = load_reference_encoder(PIECE_MODEL)
    expected = []
    for doc_id, text in corpus.read_table(generated_dir, "documents", "doc_id", "text"):
        count = len(encode(text))
        expected.append((doc_id, len(text.encode()), count, count > 4096))
    assert sorted(token_counts(spark, generated_dir).collect()) == sorted(expected)


def test_empty_table(spark):
    counts_df = with_token_counts(
        corpus.documents(spark, []), Tokenizer.read(PIECE_MODEL)
    )
    assert counts_df.select("n_tokens").collect() == []
