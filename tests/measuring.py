"""Collect execution metrics for a block of code from Spark's status stores."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Record counts and physical plans, populated when the `measured` block exits."""

    read: int = 0
    shuffled: int = 0
    most_shuffled_by_a_task: int = 0
    most_fetched_by_a_task: int = 0
    most_written_by_a_stage: int = 0
    plans: str = ""


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    jvm_context = spark.sparkContext._jsc.sc()
    sql_status_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> tuple[int, int]:
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        last_job = jvm_context.statusStore().jobsList(None).head()
        return (
            last_job.stageIds().head(),
            sql_status_store.executionsList().last().executionId(),
        )

    def iter_task_metrics(stage) -> Iterator:
        tasks = jvm_context.statusStore().taskList(stage.stageId(), 0, stage.numTasks())
        return (tasks.apply(index).taskMetrics().get() for index in range(tasks.size()))

    metrics, (start_stage_id, start_execution_id) = (
        ExecutionMetrics(),
        run_marker_query(),
    )
    yield metrics
    end_stage_id, end_execution_id = run_marker_query()

    for stage_id in range(start_stage_id + 1, end_stage_id):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id) is None:
            continue
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.read += stage.inputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
        metrics.most_written_by_a_stage = max(
            metrics.most_written_by_a_stage, stage.outputRecords()
        )
        if stage.shuffleWriteRecords() > metrics.most_shuffled_by_a_task:
            record_counts = (
                task.shuffleWriteMetrics().recordsWritten()
                for task in iter_task_metrics(stage)
            )
            metrics.most_shuffled_by_a_task = max(
                metrics.most_shuffled_by_a_task, *record_counts
            )
        if stage.shuffleReadRecords() > metrics.most_fetched_by_a_task:
            record_counts = (
                task.shuffleReadMetrics().recordsRead()
                for task in iter_task_metrics(stage)
            )
            metrics.most_fetched_by_a_task = max(
                metrics.most_fetched_by_a_task, *record_counts
            )
    executions = (
        sql_status_store.execution(execution_id)
        for execution_id in range(start_execution_id + 1, end_execution_id)
    )
    metrics.plans = "\n".join(
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )
