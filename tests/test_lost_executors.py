"""Tests that jobs return the same result after losing an executor's shuffle files and cached blocks."""

import pytest

from spokehouse.plans.directory import discover_jobs, get_reference_sql
from tests.support import assert_matches_sql

JOBS = [
    "trip_versions",
    "staged_bad_lines",
    "role_closure",
    "fact_apply_changes",
    "stream_usage_alerts",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_executor_loss(
    spark, many_tasks, awkward_data, repeated_losses, name
):
    job = discover_jobs()[name]
    assert_matches_sql(job(spark, awkward_data), get_reference_sql(job), awkward_data)
