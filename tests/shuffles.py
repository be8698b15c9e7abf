"""Helpers for measuring the shuffle write size of Spark jobs."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

# SQL expression for a 256-byte string derived from ``id``, hashed so that shuffle compression can't shrink it.
WIDE_TEXT = "sha2(string(id), 512) || sha2(string(-id - 1), 512)"


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the total shuffle bytes written by its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteBytes() for stage_id in stage_ids
    )
