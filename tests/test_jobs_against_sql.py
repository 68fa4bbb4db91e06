"""Compare each job's output with its SQL spec, and smoke-test jobs that have no spec.

Jobs run on generated tables (if they have a spec), on edge-case rows with cluster-like query
plans, and on empty tables. Small jobs mostly wait, so the selected cases run concurrently.
"""

import pytest

from medroster.catalog import find_jobs
from medroster.specs import has_spec, spec_sql
from tests.comparison import (
    QueryResult,
    connect,
    diff_results,
    collect_duckdb_result,
    collect_spark_result,
)
from tests.conftest import cluster_like_session, run_selected

JOBS = find_jobs()
CASES = [
    (name, tables)
    for tables in ("generated", "awkward", "empty")
    for name in JOBS
    if has_spec(name) or tables != "generated"
]


@pytest.fixture(scope="module")
def folders(generated_dir, awkward_dir, empty_dir):
    return {"generated": generated_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_job(name: str, tables: str) -> QueryResult:
        session = (
            cluster_like_session(spark) if tables == "awkward" else spark.newSession()
        )
        return collect_spark_result(JOBS[name](session, folders[tables]))

    yield from run_selected(request, run_job)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job(results, folders, name, tables):
    actual = results[name, tables].result()
    if has_spec(name):
        assert (
            diff_results(
                actual, collect_duckdb_result(connect(folders[tables]), spec_sql(name))
            )
            == ""
        )
    assert actual.rows or tables == "empty"
