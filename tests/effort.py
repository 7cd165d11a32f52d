"""Measure the resource usage of a Spark action from the session's task metrics."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ResourceUsage:
    shuffled_rows: int
    shuffled_bytes: int
    stage_memory: int


def measure_resource_usage(
    spark: SparkSession, action: Callable[[], object]
) -> ResourceUsage:
    """Run an action and return its shuffle writes and highest per-stage peak memory in bytes."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    tracked_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = list(map(store.lastStageAttempt, tracked_stage_ids))
    return ResourceUsage(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
        max(stage.peakExecutionMemory() for stage in stages),
    )
