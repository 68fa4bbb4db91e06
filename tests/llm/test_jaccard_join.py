"""Test similar pairs and connected components against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from medroster.llm import jaccard_join
from medroster.llm.jaccard_join import (
    components,
    drop_near_duplicates,
    index_shingles,
    find_similar_pairs,
)
from medroster.llm.queries import shingle_groups
from tests.llm import corpus

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def shingles(text, shingle_size=5):
    tokens = corpus.split_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    return frozenset(" ".join(tokens[i : i + shingle_size]) for i in starts)


def brute_force_links(shingle_sets, threshold_pct=75):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            overlap = len(a & b)
            if 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
                yield i, j


def brute_force(rows, threshold_pct=75, shingle_size=5):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], shingle_size) for row in rows]
    return Counter(
        zip(
            ids,
            map(len, shingle_sets),
            corpus.compute_component_ids(
                ids, brute_force_links(shingle_sets, threshold_pct)
            ),
        )
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = corpus.generate_random_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def test_components_handle_edge_cases_short_texts_chains_and_threshold_pairs(cluster):
    def make_word_range(prefix, start, end):
        return " ".join(f"{prefix}{i}" for i in range(start, end))

    texts = [
        "ONE\n",
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
        "q q q q q",
        "q q q q q q q",
        "q q q q",
    ]
    texts += [
        make_word_range("on", 0, 44),
        make_word_range("on", 0, 34),
        make_word_range("below", 0, 45),
        make_word_range("below", 0, 34),
    ]
    texts += [
        make_word_range("chain", 10 * step, 100 + 10 * step)
        for step in (3, 0, 5, 1, 4, 2)
    ]
    rows = [*corpus.make_edge_case_documents(), *enumerate(texts, 100)]
    rows.append((200, rows[15][1][2_000:]))
    docs = corpus.with_colliding_columns(corpus.documents(cluster, rows))
    actual = components(index_shingles(docs, block_bytes=500)).collect()
    assert corpus.to_multiset(actual, *RESULT_COLUMNS) == brute_force(rows)
    component_ids = {row.doc_id: row.component_id for row in actual}
    assert [component_ids[i] for i in (110, 112, 118, 200)] == [109, 112, 113, 15]


@pytest.mark.parametrize(
    ("percent", "words", "fragments"), [(75, 5, 8), (50, 2, 3), (90, 1, 1)]
)
def test_finds_all_similar_pairs_near_threshold(
    spark, monkeypatch, percent, words, fragments
):
    # For the cases with few fragments, also force repeated rounds of linking to cluster centres.
    monkeypatch.setattr(
        jaccard_join, "COMPARISONS_PER_POSTING", 256 if fragments > 3 else 0
    )
    rng = random.Random(percent)
    passages = [corpus.generate_random_text(rng, 25) for _ in range(7)]
    base_texts = [" ".join(rng.sample(passages, rng.randint(1, 4))) for _ in range(25)]
    rows = [
        (i, apply_random_edits(rng, rng.choice(base_texts), rng.randrange(7)))
        for i in range(250)
    ]
    index = index_shingles(
        corpus.documents(spark, rows), percent / 100, words, fragments, 9_000
    )
    actual = components(index).collect()
    assert corpus.to_multiset(actual, *RESULT_COLUMNS) == brute_force(
        rows, percent, words
    )
    assert len(index.pivots) == fragments

    shingle_sets = [shingles(text, words) for _, text in rows]
    assert all(
        row.class_id == shingle_sets.index(shingle_sets[row.doc_id]) for row in actual
    )
    class_ids = {row.class_id for row in actual}
    expected = [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j]),
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in brute_force_links(shingle_sets, percent)
        if {i, j} <= class_ids
    ]
    assert (
        sorted(find_similar_pairs(index).collect()) == expected and len(expected) > 100
    )


def test_comparison_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard_join._verify
    monkeypatch.setattr(
        jaccard_join,
        "_verify",
        lambda index, pairs: pair_counts.append(pairs.count())
        or original_verify(index, pairs),
    )
    rng = random.Random(10)
    base_text = corpus.generate_random_text(rng, 400)
    rows = [(i, apply_random_edits(rng, base_text, 1 + i % 5)) for i in range(1_500)]
    components_df = components(index_shingles(corpus.documents(spark, rows)))
    assert {row.component_id for row in components_df.collect()} == {0}
    assert sum(pair_counts) < 5 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = corpus.generate_random_text(random.Random(11), 200)
    rows = [
        (None, text),
        (4, text),
        (3, text + " more"),
        (3, text + " more"),
        (3, "other"),
    ]
    rows += [(5, None), (6, None), (None, "alone")]
    docs = corpus.with_colliding_columns(corpus.documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    actual = deduplicated_df.collect()
    assert corpus.to_multiset(actual, "doc_id", "text") == Counter(rows[3:])
    assert (
        deduplicated_df.columns == docs.columns
        and corpus.preserves_colliding_columns(actual)
    )


def test_full_table_matches_brute_force(spark, generated_dir):
    rows = corpus.read_table(generated_dir, "documents", "doc_id", "text")
    assert corpus.to_multiset(
        shingle_groups(spark, generated_dir).collect(), *RESULT_COLUMNS
    ) == brute_force(rows)


def test_empty_table(spark):
    index = index_shingles(corpus.documents(spark, []))
    assert components(index).collect() == find_similar_pairs(index).collect() == []
