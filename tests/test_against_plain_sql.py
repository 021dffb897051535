"""Test that every job with a reference SQL statement returns exactly the same result as that statement."""

from functools import partial

import pytest

from patientfold import plain_sql
from patientfold.catalog import JOBS
from tests.support import to_multiset, run_in_parallel, spark_activity, run_duckdb_query

JOBS_WITH_SQL = [name for name in JOBS if plain_sql.has_statement(name)]

# The sample tables use single-node settings; the edge-case tables run with every join shuffled and salted.
SETUPS = {"sample": ("spark", "sample_dir"), "awkward": ("cluster_like", "awkward_dir")}


def _run_job(name, spark, data_dir):
    result_df = JOBS[name](spark, data_dir)
    return result_df.columns, result_df.collect()


@pytest.fixture(scope="module", params=SETUPS)
def results(request):
    spark, data_dir = map(request.getfixturevalue, SETUPS[request.param])
    selected_jobs = [
        item.callspec.params.get("name")
        for item in request.session.items
        if item.module is request.module
    ]
    with spark_activity(spark) as activity:
        futures = run_in_parallel(
            {
                name: partial(_run_job, name, spark, data_dir)
                for name in selected_jobs
                if name
            }
        )
    return data_dir, futures, activity.plans


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, name):
    data_dir, futures, _ = results
    columns, rows = futures[name].result()
    expected_columns, expected_rows = run_duckdb_query(
        data_dir, plain_sql.build_statement(name)
    )

    assert expected_rows, "the tables should exercise the job"
    assert columns == expected_columns
    assert (
        to_multiset(rows) - to_multiset(expected_rows),
        to_multiset(expected_rows) - to_multiset(rows),
    ) == ({}, {})


def test_plans_have_no_python_udfs_cartesian_products_or_nested_loop_joins(results):
    plans = results[2]
    assert len(plans) >= len(results[1])
    assert [
        plan
        for plan in plans
        if any(
            node in plan
            for node in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
        )
    ] == []
