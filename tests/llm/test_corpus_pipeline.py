"""End-to-end tests that each corpus pipeline stage's output feeds into the next stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from medroster.llm.rows import store
from tests.llm import corpus
from tests.llm.test_packing import expected_chunks, validate_sequence_lengths

INPUT_SCHEMA = f"{corpus.DOCUMENT_SCHEMA}, lang string, source string, n_chars bigint"


def test_removes_low_quality_and_duplicate_text_and_keeps_clean_documents(
    spark, tmp_path
):
    rng = random.Random(16)
    clean_docs = {
        i: f"{corpus.generate_random_text(rng, 150)}\n{corpus.generate_random_text(rng, 150)}"
        for i in range(20)
    }
    unique_line = corpus.generate_random_text(rng, 80)
    dirty_docs = {
        20: "too short",
        21: corpus.generate_random_text(rng, 100).replace(" ", "### "),
        22: clean_docs[0],
        23: "added " + clean_docs[1].replace("\n", " "),
        24: f"{unique_line}\n{clean_docs[2].splitlines()[0]}",
        25: None,
    }
    rows = [
        {
            "doc_id": i,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": len(text or ""),
        }
        for i, text in (clean_docs | dirty_docs).items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = [
        chunk[:3]
        for chunk in expected_chunks([*clean_docs.items(), (24, unique_line)], 2048)
    ]
    assert (
        sorted(corpus.to_multiset(chunks, "doc_id", "start", "doc_tokens").elements())
        == expected
    )
    assert validate_sequence_lengths(chunks, 2048)


def test_each_stage_handles_edge_cases_and_preserves_input_columns(spark):
    rows = [
        (i, text, None, None, text and len(text) or None)
        for i, text in corpus.make_edge_case_documents()
    ]
    docs = corpus.with_colliding_columns(corpus.documents(spark, rows, INPUT_SCHEMA))
    docs = store(docs.withColumns({"kept": lit("mine"), "removed_lines": lit("mine")}))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "")
        actual = result.collect()
        assert (
            result.dtypes == docs.dtypes
            and actual
            and corpus.preserves_colliding_columns(actual)
        )
        assert all((row.n_chars or 0) == len(row.text or "") for row in actual)
        assert all(row.kept == row.removed_lines == "mine" for row in actual)
    assert corpus_pipeline.pack(spark, docs, "").filter("start = 0").count() == len(
        rows
    )


def test_empty_table(spark, tmp_path):
    corpus.documents(spark, [], INPUT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
