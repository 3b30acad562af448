"""Heuristics that use the optimizer's size estimates to choose between equivalent plans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_BYTES_CONF = "spark.everwas.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 4 * 2**20

# Spark's minimum file split is _MIN_SPLIT_BYTES, but rewriting _MIN_BYTES_PER_TASK already keeps a core busy.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 2**19
# A broadcast key prefilter must be able to reduce the row count by at least this factor.
_MIN_PREFILTER_SIZE_RATIO = 8
# Assumed ratio of full row size to key size.
_ROW_TO_KEY_SIZE_RATIO = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jconf.numShufflePartitions()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split across all cores. Larger inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimated_bytes(df)
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if 2 * len(df.inputFiles()) < num_tasks
        and size_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def is_small(df: DataFrame) -> bool:
    """Return whether `df` is estimated to be small enough to recompute cheaply. Triggers no Spark job."""
    return _estimated_bytes(df) <= _get_small_input_bytes(df.sparkSession)


def fits_one_task(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether `df` is too small for skew to matter, based on its key columns' size. Triggers no Spark job."""
    return _estimated_bytes(
        df.select(*keys)
    ) * _ROW_TO_KEY_SIZE_RATIO <= _get_small_input_bytes(df.sparkSession)


def will_broadcast(df: DataFrame) -> bool:
    """Return whether the size estimate is within Spark's auto broadcast join threshold. Triggers no Spark job."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def should_prefilter(
    table: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether broadcasting the keys of `filter_df` is estimated to be much cheaper than shuffling `table`."""
    filter_keys = filter_df.select(*keys)
    table_keys = table.select(*keys)
    is_selective = _estimated_bytes(
        filter_keys
    ) * _MIN_PREFILTER_SIZE_RATIO <= _estimated_bytes(table_keys)
    return is_selective and will_broadcast(filter_keys) and not is_small(table)


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_small_input_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_INPUT_BYTES_CONF, str(DEFAULT_SMALL_INPUT_BYTES)))
