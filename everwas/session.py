"""SparkSession setup with recommended settings, and helpers to label jobs and run them concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results, so a session without them also works.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Force bucketed scans so closed versions are copied bucket by bucket and a load writes one file per bucket.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Let AQE use a shuffled hash join, which avoids sorting the history, when all build-side partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Reduce planning and codegen overhead: a load builds and compiles the same large plans for every table and batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("everwas").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the config of `spark` overridden by `settings`, without affecting other threads."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **(settings or {})}.items():
        if inherited_conf.get(name) != value and (
            name not in inherited_conf or session.conf.isModifiable(name)
        ):
            session.conf.set(name, value)
    return session


@contextmanager
def described(spark: SparkSession, description: str) -> Iterator[None]:
    """Set the description of Spark jobs started inside the block to identify each step in the event log."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(description)
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)


def run_concurrently(spark: SparkSession, *actions: Callable, at_once: int = 8) -> list:
    """Run independent Spark actions concurrently and return their results in submission order.

    Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
