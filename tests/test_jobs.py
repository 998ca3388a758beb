"""Compare job results with their reference SQL on sample data, edge-case rows and empty tables."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import CLUSTER_PLAN_CONF, assert_matches_sql, get_physical_plan
from tieweave.cli import JOBS
from tieweave.jobs import sql
from tieweave.session import overridden


def requires_only_dataset(job):
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


def check_sample_data(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, sql.load_statement(name))


def check_odd_rows_under_the_plans_of_a_cluster(spark, data_dir, name):
    with overridden(spark, CLUSTER_PLAN_CONF):
        result = JOBS[name](spark, data_dir)
        assert_matches_sql(result, data_dir, sql.load_statement(name))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
    )


def check_empty_tables(spark, data_dir, name):
    result = JOBS[name](spark, data_dir)
    if name in sql.list_sql_jobs():
        assert_matches_sql(result, data_dir, sql.load_statement(name))
    elif name == "approx_distance_distribution":
        assert result.collect() == [(hops, 0, 0) for hops in range(1, 9)]
    else:
        assert result.collect() == []


CHECKS = {
    "small_data": check_sample_data,
    "odd_data": check_odd_rows_under_the_plans_of_a_cluster,
    "empty_data": check_empty_tables,
}

CASES = [
    *(("small_data", name) for name in sql.list_sql_jobs()),
    # test_streaming.py covers edge-case rows for streaming jobs, using multiple batches and injected failures.
    *(
        ("odd_data", name)
        for name in sql.list_sql_jobs()
        if "feed" not in inspect.signature(JOBS[name]).parameters
    ),
    *(("empty_data", name) for name, job in JOBS.items() if requires_only_dataset(job)),
]


@pytest.fixture(scope="module")
def running_checks(request, spark):
    """Run the selected cases concurrently in separate sessions, since a single small job leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job
    ]
    pool = ThreadPoolExecutor(4)

    def submit_check(dataset, name):
        return pool.submit(
            CHECKS[dataset], spark.newSession(), request.getfixturevalue(dataset), name
        )

    yield {
        (case["dataset"], case["name"]): submit_check(**case) for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset, name", CASES)
def test_job(running_checks, dataset, name):
    running_checks[dataset, name].result()
