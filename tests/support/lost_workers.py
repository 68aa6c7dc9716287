"""Fault injection that simulates worker loss by repeatedly invalidating shuffle output."""

from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support.comparison import assert_same_rows
from tests.support.results import CONCURRENT_QUERIES

Query = Callable[[SparkSession, str], DataFrame]

SECONDS_BETWEEN_LOSSES = 0.2
# Spark aborts a stage after four consecutive failed attempts.
LOSSES_PER_JOB = 1


def assert_recovers_from_worker_loss(
    spark: SparkSession, data_dir: str, queries: Sequence[Query]
) -> None:
    """Assert that worker loss triggers a stage retry and each query still matches its baseline."""
    sc, losses_by_job = spark.sparkContext, Counter()
    tracker = sc.statusTracker()

    def run_query(query: Query) -> pa.Table:
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        baseline_results = list(pool.map(run_query, queries))
        futures = [pool.submit(run_query, query) for query in queries]
        while wait(futures, SECONDS_BETWEEN_LOSSES).not_done:
            active_job_ids = tracker.getActiveJobsIds()
            if all(losses_by_job[job_id] < LOSSES_PER_JOB for job_id in active_job_ids):
                losses_by_job.update(active_job_ids)
                _simulate_worker_loss(spark)

    for future, expected in zip(futures, baseline_results, strict=True):
        assert_same_rows(future.result(), expected)
    jobs = filter(None, map(tracker.getJobInfo, losses_by_job))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert any(stage.currentAttemptId > 0 for stage in stages)


def _simulate_worker_loss(spark: SparkSession) -> None:
    """Report this host's worker as removed so the scheduler unregisters all shuffle output."""
    jvm_context = spark.sparkContext._jsc.sc()
    host = jvm_context.env().blockManager().blockManagerId().host()
    jvm_context.dagScheduler().workerRemoved("worker", host, "lost on purpose")
