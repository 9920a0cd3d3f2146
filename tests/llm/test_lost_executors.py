"""Test that multi-stage jobs return the same result when an executor's shuffle files are lost."""

import pytest

from spokehouse.llm.jobs import chat_transcripts, repeated_passage_report
from tests.support import to_multiset


@pytest.mark.parametrize("job", [chat_transcripts, repeated_passage_report])
def test_job_recovers_from_shuffle_file_loss(spark, small_data, request, job):
    baseline = to_multiset(job(spark, small_data))
    request.getfixturevalue("repeated_losses")
    assert to_multiset(job(spark, small_data)) == baseline != {}
