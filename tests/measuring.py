"""Collect execution metrics across all Spark jobs run in a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    read_rows: int = 0
    shuffled_rows: int = 0
    written_rows: int = 0
    # Peak execution memory (used for sorts and aggregations), summed over stages that read input.
    scan_memory_bytes: int = 0
    plans: list[str] = field(default_factory=list)


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield execution metrics that are populated when the `with` block exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = ExecutionMetrics()
    sc.setJobGroup(job_group, job_group)
    try:
        yield metrics
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()

    tracker = sc.statusTracker()
    jobs = (
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    )
    for stage_id in filter(
        tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.read_rows += stage.inputRecords()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.written_rows += stage.outputRecords()
        if stage.inputRecords():
            metrics.scan_memory_bytes += stage.peakExecutionMemory()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .reverseIterator()
    )
    while (
        executions.hasNext()
        and (execution := executions.next()).description() == job_group
    ):
        metrics.plans.append(execution.physicalPlanDescription())
