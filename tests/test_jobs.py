"""Test each job against its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokehouse.plans.directory import discover_jobs, get_reference_sql
from tests.support import assert_matches_sql, get_physical_plan

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


def compare_with_sql(spark, name, data_dir):
    result_df = JOBS[name](spark.newSession(), data_dir)
    assert_matches_sql(result_df, get_reference_sql(JOBS[name]), data_dir)
    assert "CartesianProduct" not in get_physical_plan(result_df)
    assert "NestedLoopJoin" not in get_physical_plan(result_df)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (tables, name): pool.submit(
            compare_with_sql, spark, name, request.getfixturevalue(tables)
        )
        for tables, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["small_data", "awkward_data", "empty_data"])
def test_job_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_data, name
):
    assert JOBS[name](spark, empty_data).collect() == []
