"""Tests that corpus jobs return the same rows when stages are recomputed after shuffle loss."""

import pytest

import corpus_pipeline
from gradewatch.llm import queries
from tests.comparison import assert_same_rows
from tests.failures import losing_shuffles

# The pipeline covers the other five operators.
JOBS = [
    corpus_pipeline.run,
    queries.license_report,
    queries.exact_copies,
    queries.nearest_vectors,
    queries.token_totals,
    queries.secret_report,
]


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_after_shuffle_loss(spark, small_dir, job):
    with losing_shuffles(spark):
        recovered_result = job(spark, small_dir).toArrow()
    assert recovered_result.num_rows
    assert_same_rows(job(spark, small_dir), recovered_result)
