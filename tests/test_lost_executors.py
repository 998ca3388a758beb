"""Test that results stay correct when an executor's shuffle files and cached blocks are lost mid-job."""

import pytest

from tests.support import assert_matches_sql
from tieweave.cli import JOBS
from tieweave.jobs import sql


@pytest.mark.parametrize(
    "name", ["neighbour_profile", "label_communities", "stream_trending_users"]
)
def test_jobs_recover_from_executor_loss(
    spark, cluster_plans, small_data, losing_executor, name
):
    assert_matches_sql(
        JOBS[name](spark, small_data), small_data, sql.load_statement(name)
    )
