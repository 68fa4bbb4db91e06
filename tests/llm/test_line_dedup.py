"""Test line deduplication against a brute-force lookup of every run of lines in every document."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from medroster.llm import line_dedup
from medroster.llm.line_dedup import remove_repeated_runs
from medroster.llm.queries import deduplicated_lines
from tests.llm import corpus

MAX_RUN_LENGTH = 12


def brute_force(rows, min_lines=3, min_words=50):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: corpus.in_document_order(row[0])
    ):
        lines = (text or "").split("\n")
        word_counts = [len(corpus.split_words(line)) for line in lines]
        nonblank_indices, removed = [
            i for i, count in enumerate(word_counts) if count
        ], set()
        bounds = [*nonblank_indices, len(lines)]
        for start in range(len(nonblank_indices)):
            for end in range(
                start + 1, min(start + MAX_RUN_LENGTH, len(nonblank_indices)) + 1
            ):
                run = tuple(lines[i] for i in nonblank_indices[start:end])
                if (
                    len(run) >= min_lines
                    or sum(word_counts[i] for i in nonblank_indices[start:end])
                    >= min_words
                ):
                    removed.update(
                        range(bounds[start], bounds[end]) if run in seen else ()
                    )
                    seen.add(run)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated_text if removed else text,
            tuple(sorted(removed)),
        )
    return Counter(results[row] for row in rows)


def count_result_rows(rows):
    return Counter((row.doc_id, row.text, tuple(row.removed_lines)) for row in rows)


def test_removes_repeated_runs_from_known_examples(spark):
    passage = corpus.generate_random_text(random.Random(7), 50)
    short_passage = passage.partition(" ")[2]
    expected_by_input = {
        "a\nb\nc\nd": "a\nb\nc\nd",
        "x\nb\n\nc\nd\n \ny": "x\ny",
        "a\nb\nz\nc\nd": "a\nb\nz\nc\nd",
        f"{passage}\np\n{short_passage}": f"{passage}\np\n{short_passage}",
        f"q\n{passage}\nr\ns\n{short_passage}": f"q\nr\ns\n{short_passage}",
        f"t\n{passage}\nr\nu": "t\nu",
        "e\ne\ne\ne\ne": "e",
    }
    result_df = remove_repeated_runs(
        corpus.documents(spark, enumerate(expected_by_input))
    ).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == list(expected_by_input.values())


def test_edge_cases_match_brute_force(cluster):
    rows = corpus.make_edge_case_documents()
    docs = corpus.with_colliding_columns(corpus.documents(cluster, rows))
    actual = remove_repeated_runs(
        docs.withColumn("removed_lines", lit("old"))
    ).collect()
    assert count_result_rows(actual) == brute_force(
        rows
    ) and corpus.preserves_colliding_columns(actual)


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 50), (5, 20)])
def test_finds_all_repeated_runs_with_low_cardinality_lines(
    cluster, min_lines, min_words
):
    rng = random.Random(8)
    lines = [
        "",
        " ",
        *(
            corpus.generate_random_text(rng, num_words)
            for num_words in (1, 1, 2, 3, 5, 9, 12, 26, 30, 55)
        ),
    ]
    rows = [
        (i, "\n".join(rng.choices(lines, k=rng.randrange(MAX_RUN_LENGTH))))
        for i in range(200)
    ]
    result_df = remove_repeated_runs(
        corpus.documents(cluster, rows), min_lines, min_words
    )
    assert count_result_rows(result_df.collect()) == brute_force(
        rows, min_lines, min_words
    )


def test_full_table_matches_brute_force_with_jvm_only_plans(
    spark, generated_dir, monkeypatch
):
    stored_dfs, original_store = [], line_dedup.store
    monkeypatch.setattr(
        line_dedup, "store", lambda df: stored_dfs.append(df) or original_store(df)
    )
    result_df = deduplicated_lines(spark, generated_dir)
    rows = corpus.read_table(generated_dir, "documents", "doc_id", "text")
    assert count_result_rows(result_df.collect()) == brute_force(rows)
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (*stored_dfs, result_df)
    ]
    assert stored_dfs and not re.search("Python|Pandas|Arrow|RDD", "".join(plans))


def test_empty_table(spark):
    assert (
        remove_repeated_runs(corpus.documents(spark, []))
        .select("removed_lines")
        .collect()
        == []
    )
