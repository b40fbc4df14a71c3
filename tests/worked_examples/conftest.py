"""Fixture for running a job on inline test data."""

import pytest

from gradewatch.jobs import JOBS
from tests import odd_tables


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a job on input tables and returns tuples sorted by ``str``."""

    def run_job(job_name: str, **tables: list[dict]) -> list[tuple]:
        result_df = JOBS[job_name](
            spark, odd_tables.write(tmp_path_factory.mktemp(job_name), **tables)
        )
        return sorted(
            (tuple(row.values()) for row in result_df.toArrow().to_pylist()), key=str
        )

    return run_job
