"""Test metrics against brute force, sketches against exact quantiles and filtering against labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from medroster.llm import quantiles
from medroster.llm.quality import (
    apply_quality_rules,
    evaluate_rules,
    build_signal_sketches,
    with_counts,
)
from medroster.llm.queries import document_quality
from medroster.session import create_small_df
from tests.llm import corpus

GROUPED_SCHEMA = f"{corpus.DOCUMENT_SCHEMA}, lang string, source string"
BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        for k in range(3)
        if trigram_counts[trigram] > 1
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(count - 1 for count in Counter(lines).values()),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_for_edge_cases_and_base_rule_boundaries(cluster):
    distinct_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        distinct_words,
        distinct_words[:49],
        distinct_words[:30] + ["a"] * 30,
        distinct_words[:29] + ["a"] * 30,
    ]
    texts = [
        *map(" ".join, boundary_cases),
        "a a a",
        "a a a a",
        "a b c x a b c d y b c d",
    ]
    rows = [*corpus.make_edge_case_documents(), *enumerate(texts, 100)]
    grouped_rows = [
        (*row, [None, "en"][i % 2], [None, "web"][i % 3 > 0])
        for i, row in enumerate(rows)
    ]
    docs = corpus.with_colliding_columns(
        corpus.documents(cluster, grouped_rows, GROUPED_SCHEMA)
    )
    actual = apply_quality_rules(docs.withColumn("Kept", lit("stale"))).collect()
    assert corpus.to_multiset(actual, "doc_id", *BASE_METRIC_COLUMNS) == Counter(
        (i, *compute_base_metrics(t)) for i, t in rows
    )
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in actual
    )
    assert corpus.preserves_colliding_columns(actual)


def test_invalid_bytes_count_as_one_character_each(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(lit(b"ab\xff cd").cast("string").alias("text"))
    assert with_counts(docs).select("n_words", "word_chars").first() == (2, 5)


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(spark):
    rng = random.Random(2)

    def make_symbol_text(interval):
        words = corpus.generate_random_text(rng, 120).split()
        return " ".join(
            word + "#" * (i % interval == 0) for i, word in enumerate(words, 1)
        )

    rows = [(0, make_symbol_text(999), "en", "news") for _ in range(500)]
    rows += [(1, make_symbol_text(2), "en", "code") for _ in range(110)]
    rows += [(2, make_symbol_text(2), "xx", "code") for _ in range(110)]
    rows += [
        (3, make_symbol_text(2), "en", "news"),
        (4, make_symbol_text(2), "en", None),
        (5, make_symbol_text(2), "xx", "tiny"),
    ]
    actual = apply_quality_rules(
        corpus.documents(spark, rows, GROUPED_SCHEMA)
    ).collect()
    assert {row.doc_id for row in actual if not row.kept} == {3, 4}
    assert all("symbols" in row.failed_rules for row in actual if not row.kept)


def test_merged_sketches_give_same_filter_results_as_single_batch(spark, generated_dir):
    metrics_df = with_counts(spark.read.parquet(f"{generated_dir}/documents.parquet"))
    even_sketches, odd_sketches = [
        build_signal_sketches(metrics_df.filter(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    ]
    result_dfs = [
        evaluate_rules(metrics_df, even_sketches.union(odd_sketches)),
        evaluate_rules(metrics_df),
    ]
    merged, single_batch = [
        dict(df.select("doc_id", "kept").collect()) for df in result_dfs
    ]
    assert merged == single_batch


def test_quantiles_are_within_relative_error_bound(spark):
    values = np.append(np.random.default_rng(3).lognormal(0, 3, 4_000), np.zeros(1_000))
    values_df = create_small_df(
        spark, [("a", x) for x in [*values.tolist(), None]], "key string, x double"
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    actual = quantiles.quantiles(
        quantiles.sketch(values_df, ["key"], "x"), ["key"], probabilities
    ).first()
    assert actual["count"] == len(values)
    for name, probability in probabilities.items():
        exact = np.quantile(values, probability, method="inverted_cdf")
        assert actual[name] == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR)


def test_filter_results_agree_with_held_out_labels(spark, generated_dir):
    actual = document_quality(spark, generated_dir).collect()
    texts = corpus.read_table(generated_dir, "documents", "doc_id", "text")
    assert corpus.to_multiset(actual, "doc_id", *BASE_METRIC_COLUMNS) == Counter(
        (i, *compute_base_metrics(t)) for i, t in texts
    )
    labels = dict(corpus.read_table(generated_dir, "labels", "doc_id", "quality"))
    low_quality_kept, high_quality_kept = [
        [
            row.kept
            for row in actual
            if labels.get(row.doc_id) == label and not row.base_failed
        ]
        for label in (0, 1)
    ]
    assert np.mean(high_quality_kept) >= 0.99 and np.mean(low_quality_kept) <= 0.05


def test_empty_table(spark):
    result_df = apply_quality_rules(corpus.documents(spark, [], GROUPED_SCHEMA))
    assert result_df.select(*BASE_METRIC_COLUMNS, "kept").collect() == []
