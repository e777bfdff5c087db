"""Check that every job with a reference SQL query returns exactly the same rows as that query."""

import pytest

from hourloom.plans.catalog import get_all_jobs, get_job_sql
from tests.comparison import assert_matches_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(spark, sample_dir, name):
    assert (
        assert_matches_sql(
            JOBS[name](spark, sample_dir), get_job_sql(JOBS[name]), sample_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_cluster_settings(
    cluster_like, awkward_dir, name
):
    assert (
        assert_matches_sql(
            JOBS[name](cluster_like, awkward_dir), get_job_sql(JOBS[name]), awkward_dir
        )
        > 0
    )
