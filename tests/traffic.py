"""Measure the shuffle records and bytes written by a Spark workload."""

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class ShuffleMetrics(NamedTuple):
    rows: int
    bytes: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    sc, job_tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(job_tag),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages = [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]
    assert stages
    records_written = sum(stage.shuffleWriteRecords() for stage in stages)
    return ShuffleMetrics(
        records_written, sum(stage.shuffleWriteBytes() for stage in stages)
    )
