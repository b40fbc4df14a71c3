"""Collect Spark stage metrics for a block of code."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counted_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the rows ``read`` from files and ``shuffled`` by jobs in the block.

    The counter is populated only after the block exits.
    """
    row_counts, tag = Counter(), uuid.uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        yield row_counts
    finally:
        spark.sparkContext.removeJobTag(tag)
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds()}:
        # Spark quickly evicts skipped stages from the status store.
        if tracker.getStageInfo(stage_id).isDefined():
            attempt = context.statusStore().lastStageAttempt(stage_id)
            row_counts.update(
                read=attempt.inputRecords(), shuffled=attempt.shuffleWriteRecords()
            )
