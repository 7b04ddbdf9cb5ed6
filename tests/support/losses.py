"""Fault injection that simulates the loss of executor data during a job."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Simulate worker loss once per Spark job, forcing all existing shuffle output to be recomputed.

    Raises ``AssertionError`` on exit unless a simulated loss caused at least one stage retry.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    seen_job_ids = set()
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    scheduler = jvm_sc.dagScheduler()
    host = jvm_sc.env().blockManager().blockManagerId().host()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.002):
            if new_job_ids := set(tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids.update(new_job_ids)
                scheduler.workerRemoved("worker", host, "a loss made up for the test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    affected_jobs = filter(None, map(tracker.getJobInfo, seen_job_ids))
    stages = (
        tracker.getStageInfo(stage_id)
        for job in affected_jobs
        for stage_id in job.stageIds
    )
    assert any(
        stage.currentAttemptId > 0 for stage in filter(None, stages)
    ), "no loss hit a running stage"
