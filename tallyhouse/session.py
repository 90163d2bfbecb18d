"""Spark session configuration, concurrent job execution and job timeouts."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event, Thread
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8

# After a timeout, cancellation repeats at this interval (in seconds) to catch jobs that start later.
_CANCEL_INTERVAL = 0.05


def session_builder(app_name: str = "tallyhouse") -> SparkSession.Builder:
    """Return a session builder with the settings the jobs are tuned for. The settings don't affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


class JobPool(ThreadPoolExecutor):
    """A thread pool whose Spark jobs inherit the submitting thread's job group and are cancelled with it."""

    def __init__(self, spark: SparkSession):
        super().__init__(CONCURRENT_JOBS)
        self.spark = spark

    def submit(self, job, /, *args, **kwargs) -> Future:
        return super().submit(
            inheritable_thread_target(self.spark)(job), *args, **kwargs
        )


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the jobs concurrently and return their results in order. A failure is raised only after all jobs finish."""
    with JobPool(spark) as pool:
        futures = [pool.submit(job) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel the block's Spark jobs, including those in job pools, after `seconds`, resulting in `TimeoutError`."""
    sc = spark.sparkContext
    tag = f"limited-{uuid4().hex}"
    finished = Event()
    timed_out = Event()

    def cancel_on_timeout() -> None:
        while not finished.wait(_CANCEL_INTERVAL if timed_out.is_set() else seconds):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as exc:
        if timed_out.is_set():
            raise TimeoutError(f"cancelled after {seconds:g} s") from exc
        raise
    finally:
        finished.set()
        sc.removeJobTag(tag)
