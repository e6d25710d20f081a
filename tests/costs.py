"""Collect input, shuffle and output metrics for the Spark jobs in a code block from the in-memory status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class ExecutionMetrics:
    """Row counts. ``most_received`` and ``most_written`` are the per-task maximums for shuffle reads and output."""

    read: int = 0
    shuffled: int = 0
    written: int = 0
    most_received: int = 0
    most_written: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = store.taskList(stage, 0, 10_000)
        for metrics_option in (
            tasks.apply(i).taskMetrics() for i in range(tasks.size())
        ):
            if metrics_option.isDefined():
                task_metrics = metrics_option.get()
                metrics.read += task_metrics.inputMetrics().recordsRead()
                metrics.shuffled += task_metrics.shuffleWriteMetrics().recordsWritten()
                metrics.written += task_metrics.outputMetrics().recordsWritten()
                metrics.most_received = max(
                    metrics.most_received,
                    task_metrics.shuffleReadMetrics().recordsRead(),
                )
                metrics.most_written = max(
                    metrics.most_written, task_metrics.outputMetrics().recordsWritten()
                )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
