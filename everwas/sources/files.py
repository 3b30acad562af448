"""Helpers to read, list and move folders on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader


def create_recursive_reader(
    spark: SparkSession, streaming: bool
) -> DataFrameReader | DataStreamReader:
    """Create a recursive file reader. Files and folders whose names start with a dot or underscore are skipped."""
    # Raise maxFileAge because, by default, a stream ignores files over a week older than the latest one it has seen.
    reader = (
        spark.readStream.option("maxFileAge", "36500d") if streaming else spark.read
    )
    return reader.option("recursiveFileLookup", True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark reports it for input files."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a fully written file or folder to `target`, which must not exist."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def adding_to(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging folder next to `target` and move its data files into `target` on success. The folder is always deleted."""
    staging_folder = f"{target}-adding-{uuid4().hex}"
    fs, staging_path = resolve_hadoop_path(spark, staging_folder)
    try:
        yield staging_folder
        for status in fs.listStatus(staging_path):
            if not (name := status.getPath().getName()).startswith(("_", ".")):
                move_path(spark, f"{staging_folder}/{name}", f"{target}/{name}")
    finally:
        fs.delete(staging_path, True)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
