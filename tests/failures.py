"""Fault injection that simulates executor loss in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffles(spark: SparkSession, every_jobs: int = 3) -> Iterator[None]:
    """Repeatedly unregister all shuffle output, forcing Spark to recompute completed stages.

    Losses are triggered by job count, not elapsed time, so a slow machine still makes progress.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    scheduler = jvm_context.dagScheduler()
    map_output_tracker = jvm_context.env().mapOutputTracker()

    def inject_shuffle_loss() -> int:
        loss_count = 0
        last_job_count = scheduler.numTotalJobs()
        while not stop_event.wait(0.01):
            if (job_count := scheduler.numTotalJobs()) >= last_job_count + every_jobs:
                map_output_tracker.removeOutputsOnExecutor(
                    jvm_context.env().executorId()
                )
                loss_count = loss_count + 1
                last_job_count = job_count
        return loss_count

    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    assert loss_count_future.result(), "the block ended before any output was lost"
