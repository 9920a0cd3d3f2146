"""Test the text jobs against their reference SQL and through the CLI."""

import pytest

from spokehouse.llm import jobs
from spokehouse.llm.__main__ import main
from spokehouse.plans.directory import get_reference_sql
from tests.support import assert_matches_sql, to_multiset


@pytest.mark.parametrize("job", [job for job in jobs.JOBS if get_reference_sql(job)])
def test_job_matches_reference_sql(spark, medium_data, job):
    assert_matches_sql(
        job(spark, medium_data),
        get_reference_sql(job),
        medium_data,
        tables=["documents"],
    )


def test_cli_writes_job_output(spark, small_data, tmp_path):
    output_path = str(tmp_path / "texts")
    main(["page_texts", "--data", small_data, "--output", output_path])
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(
        jobs.page_texts(spark, small_data)
    )
