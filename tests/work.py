"""Collect Spark execution metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Number of stages executed and rows read from files."""

    stages: int = 0
    rows_read: int = 0


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Track Spark jobs run inside the block. The yielded metrics are populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    job_tag = uuid4().hex
    metrics = ExecutionMetrics()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(job_tag)
    ]
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds()}:
        # In a long-running session, Spark immediately evicts skipped stages from the status store.
        if tracker.getStageInfo(stage_id).isDefined():
            stage = sc.statusStore().lastStageAttempt(stage_id)
            metrics.stages += stage.numCompleteTasks() > 0
            metrics.rows_read += stage.inputRecords()
