"""Tests that a rerun into the same output directory ingests exactly the newly added rows."""

import json

import pytest
from pyspark.sql.functions import lit

from medroster.catalog import find_jobs
from medroster.sources.inputs import Inputs
from medroster.sources.loads import LoadLog
from medroster.specs import has_spec, spec_sql
from tests.comparison import connect, collect_spark_result
from tests.conftest import run_selected
from tests.samples import (
    NPIS,
    address,
    make_registry_row,
    make_encounter_row,
    write_tables,
)

JOBS = find_jobs()
STREAMING_JOB_NAMES = [name for name in JOBS if name.startswith("stream_")]
STREAMING_JOB_NAMES += ["merge_links", "site_surrogate_ids", "probabilistic_mastering"]

ELM, OAK, ASH, YEW = map(address, ("1 Elm St", "2 Oak St", "3 Ash St", "4 Yew St"))
INITIAL_ENCOUNTERS = [make_encounter_row(NPIS[0], "Ana Velk", ELM, "2025-11-03")]
# Relative to the last load: one later in the same quarter, one at the same time, one backdated.
NEW_ENCOUNTERS = [
    make_encounter_row(NPIS[1], "Bo Marn", OAK, "2025-11-04"),
    make_encounter_row(NPIS[0], "Ana Velk", ASH, "2025-11-03", patient="P2"),
    make_encounter_row(NPIS[0], "Ana Velk", ELM, "2025-10-30"),
]
REGISTRY = [make_registry_row(NPIS[0], "VELK, ANA", YEW, "2025-11-03")]


def tables(data_dir, encounters):
    def make_line_rows(records):
        raw_lines = [
            json.dumps(record, default=lambda ts: ts.isoformat()) for record in records
        ]
        return [
            {"line_id": n, "file_name": "a", "raw_line": line}
            for n, line in enumerate(raw_lines)
        ]

    raw_tables = {
        "registry_lines": make_line_rows(REGISTRY),
        "encounter_lines": make_line_rows(encounters),
    }
    return write_tables(
        data_dir, registry=REGISTRY, encounters=encounters, **raw_tables
    )


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return [
        tables(tmp_path_factory.mktemp("data"), rows)
        for rows in (INITIAL_ENCOUNTERS, INITIAL_ENCOUNTERS + NEW_ENCOUNTERS)
    ]


@pytest.fixture(scope="module")
def runs(request, spark, folders, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("out")

    def run_job(name):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        return [
            collect_spark_result(
                JOBS[name](session, folders[i], str(output_dir / name))
            )
            for i in (0, 1, 1)
        ]

    yield from run_selected(request, run_job)


def test_interrupted_batch_is_replayed_with_same_rows(spark, folders, tmp_path):
    def iter_batch_summaries(data_dir):
        encounters_df = Inputs(spark, data_dir).encounters()
        for batch in LoadLog(spark, str(tmp_path)).batches(encounters_df, lit(0)):
            yield batch.number, encounters_df.filter(
                batch.holds
            ).count(), batch.is_recount

    assert next(iter_batch_summaries(folders[0])) == (1, 1, False)
    updated_dir = tables(tmp_path / "later", [*INITIAL_ENCOUNTERS, NEW_ENCOUNTERS[0]])
    assert list(iter_batch_summaries(updated_dir)) == [(1, 1, False), (2, 1, False)]
    assert list(iter_batch_summaries(folders[1])) == [(2, 1, False), (3, 4, True)]
