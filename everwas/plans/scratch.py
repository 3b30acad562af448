"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from everwas.plans.sizes import is_small
from everwas.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_work_area: ContextVar[str | None] = ContextVar("work_area", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="everwas-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/everwas-{purpose}-{uuid4().hex}"


@contextmanager
def work_area(spark: SparkSession) -> Iterator[None]:
    """Write Parquet checkpoints created in this context to a scratch directory that is deleted on exit.

    Intended for jobs that write their results to tables. Do not use DataFrames backed by these checkpoints after exit.
    """
    scratch_dir = new_scratch_path(spark, "work")
    reset_token = _work_area.set(scratch_dir)
    try:
        yield
    finally:
        _work_area.reset(reset_token)
        fs, path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize `df` to a reliable checkpoint, which Spark's ContextCleaner can remove later."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` as Parquet under the checkpoint directory and read it back.

    Unlike a native checkpoint, this supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    scratch_dir = _work_area.get()
    path = (
        f"{scratch_dir}/{uuid4().hex}"
        if scratch_dir
        else new_scratch_path(spark, "rows")
    )
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_if_large(df: DataFrame) -> DataFrame:
    """Checkpoint a derived DataFrame to Parquet for reuse, unless it is cheap to recompute."""
    return df if is_small(df) else checkpoint_to_parquet(df)
