"""Test that every job with reference SQL matches the result of running that SQL in DuckDB."""

from contextlib import nullcontext

import pytest

from riskweave.catalog import discover_jobs, get_reference_sql
from tests.support import (
    assert_matches_sql,
    large_input_plans,
    run_selected_jobs,
    write_tables,
)

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def one_account_dir(tmp_path_factory):
    """Write a dataset with one risky account that has a minimal event in each of two logs."""
    events = [{"uid": 2**63 - 1, "time": "10:00:00"}]
    return write_tables(
        tmp_path_factory.mktemp("one_account"),
        operation_train=events,
        transaction_test=events,
        tag_train=[events[0] | {"tag": 1}],
        scoring_users=events,
        prior_scores=[events[0] | {"model": "", "score": 0.5}],
        prior_event_scores=[events[0] | {"log_name": "operation", "score": 1.0}],
    )


@pytest.fixture(
    scope="module", params=["medium_dir", "awkward_dir", "one_account_dir", "empty_dir"]
)
def comparisons(request, spark):
    data_dir = request.getfixturevalue(request.param)
    with large_input_plans(spark) if request.param == "awkward_dir" else nullcontext():
        return run_selected_jobs(
            request, lambda job: assert_matches_sql(job(spark, data_dir), job, data_dir)
        )


@pytest.mark.parametrize("job", JOBS_WITH_SQL.values(), ids=JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
