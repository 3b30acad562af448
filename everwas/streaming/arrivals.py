"""Streaming jobs that ingest, filter, aggregate and enrich incoming rows without modifying history tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from everwas import columns as c
from everwas.jobs.landing import create_landing, land_extracts
from everwas.jobs.storage import all_versions
from everwas.operators.arrivals import upsert_latest
from everwas.operators.changes import (
    MAX_FILE_TIME_COLUMN,
    mark_stale,
    get_latest_file_times,
)
from everwas.operators.lookups import VersionLookup
from everwas.plans.scratch import checkpoint_to_parquet
from everwas.plans.skew import HotKeys
from everwas.session import run_concurrently
from everwas.sources.extracts import ExtractFormat, read_extracts
from everwas.sources.tables import TableSource
from everwas.sources.warehouse import Warehouse
from everwas.spec import HistorySpec, Layout
from everwas.streaming.job import BatchPartitionedTable, StreamingJob
from everwas.streaming.memory import KeyedStateTable

KEY_SLICE = "sys_key_slice"
_NUM_HASH_SLICES = 64


def stream_extract_files(
    root: str,
    warehouse: Warehouse,
    extract_format: ExtractFormat,
    run_prefix: str,
    checkpoint: str,
) -> StreamingJob:
    """Ingest extracts as they appear under `root`. Batch n gets the extract run ID `<run_prefix>-<n>`."""
    extracts_df = read_extracts(warehouse.spark, root, extract_format, streaming=True)
    create_landing(warehouse, extract_format, extracts_df)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        land_extracts(
            warehouse, extract_format, batch_df, f"{run_prefix}-{batch_id:08d}"
        )

    return StreamingJob(extracts_df, ingest_batch, checkpoint)


def stream_latest_per_key(
    stream_df: DataFrame,
    spec: HistorySpec,
    warehouse: Warehouse,
    table: str,
    checkpoint: str,
    partition_expr: Column | None = None,
) -> StreamingJob:
    """Upsert the latest row per key into a table. The upsert is idempotent and independent of batch order.

    The table is partitioned by `sys_key_slice`, and a batch reads and rewrites only the partitions holding its keys.
    `partition_expr` derives the partition number from the key and defaults to a hash. If keys are assigned
    sequentially and old records rarely change, partitioning by key range rewrites far fewer partitions.
    """
    partition_expr = (
        F.pmod(F.xxhash64(*spec.key), F.lit(_NUM_HASH_SLICES))
        if partition_expr is None
        else partition_expr
    )
    partitioned_df = stream_df.withColumn(
        KEY_SLICE, F.coalesce(partition_expr.cast("long"), F.lit(0))
    )
    warehouse.recover(table)
    warehouse.ensure(table, partitioned_df.schema, Layout(partition_by=[KEY_SLICE]))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.recover(table)
        affected_partitions = [
            partition
            for (partition,) in batch_df.select(KEY_SLICE).distinct().collect()
        ]
        existing_df = warehouse.read(table).filter(
            F.col(KEY_SLICE).isin(affected_partitions)
        )
        warehouse.replace_partitions(table, upsert_latest(existing_df, batch_df, spec))

    return StreamingJob(partitioned_df, upsert_batch, checkpoint)


def stream_unseen_versions(
    stream_df: DataFrame,
    tables: TableSource,
    spec: HistorySpec,
    sink: BatchPartitionedTable,
    checkpoint: str,
) -> StreamingJob:
    """Append each (key, token) pair to `sink` once, skipping pairs already in the history when the stream began.

    All seen versions are stored in `<sink>_known`. A state store would also have to retain them indefinitely, and
    would receive every duplicate of a resent row. Rows with a null key or token identify no version and are dropped.
    """
    version_cols = [*spec.key, spec.token]
    state = KeyedStateTable(sink.warehouse, f"{sink.table}_known", version_cols)
    sink.ensure(stream_df.select(*version_cols).schema)

    def append_unseen_versions(batch_df: DataFrame, batch_id: int) -> None:
        state.prepare(
            batch_id, lambda: all_versions(tables, spec).select(*version_cols)
        )
        unseen_df = checkpoint_to_parquet(
            batch_df.distinct().join(
                state.about(batch_df, batch_id), version_cols, "left_anti"
            )
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: sink.write(unseen_df, batch_id),
            lambda: state.add(unseen_df, batch_id),
        )

    return StreamingJob(
        stream_df.select(*version_cols).dropna(), append_unseen_versions, checkpoint
    )


def stream_stale_arrivals(
    stream_df: DataFrame,
    tables: TableSource,
    spec: HistorySpec,
    sink: BatchPartitionedTable,
    checkpoint: str,
) -> StreamingJob:
    """Report rows whose file time is no later than the latest for their key in the history or an earlier batch.

    The latest file time per key is stored in `<sink>_known`. The history is read once, to initialize that state.
    """

    def get_latest_per_key(df: DataFrame) -> DataFrame:
        return get_latest_file_times(df, spec).withColumnRenamed(
            MAX_FILE_TIME_COLUMN, c.FILE_TIME
        )

    state = KeyedStateTable(
        sink.warehouse, f"{sink.table}_known", spec.key, fold=get_latest_per_key
    )
    sink.ensure(stream_df.withColumn(MAX_FILE_TIME_COLUMN, F.col(c.FILE_TIME)).schema)

    def report_stale_rows(batch_df: DataFrame, batch_id: int) -> None:
        state.prepare(batch_id, lambda: get_latest_per_key(all_versions(tables, spec)))
        flagged_df = mark_stale(
            batch_df,
            state.about(batch_df, batch_id),
            spec,
            HotKeys.find(batch_df, spec.key),
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: sink.write(
                flagged_df.filter("is_stale").drop("is_stale"), batch_id
            ),
            lambda: state.add(get_latest_per_key(batch_df), batch_id),
        )

    return StreamingJob(stream_df, report_stale_rows, checkpoint)


def stream_landing_counts(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    checkpoint: str,
    window_duration: str = "12 hours",
) -> StreamingJob:
    """Maintain a table of landed row counts per environment and file-time window.

    A late file updates its window no matter how old the window is. The state holds one row per output row.
    """
    counts_df = (
        stream_df.groupBy(
            F.window(c.FILE_TIME, window_duration).alias("_window"), c.ENVIRONMENT
        )
        .agg(
            F.count("*").alias("landed_rows"),
            F.max(c.FILE_TIME).alias("newest_file_dt"),
            F.max(c.EXTRACT_RUN).alias("last_extract_run_id"),
        )
        .select(F.col("_window.start").alias("window_start"), "*")
        .drop("_window")
    )
    warehouse.recover(table)
    warehouse.ensure(table, counts_df.schema)

    def overwrite_counts(batch_df: DataFrame, _: int) -> None:
        warehouse.replace(table, batch_df)

    return StreamingJob(
        counts_df, overwrite_counts, checkpoint, mode="complete", state_partitions=4
    )


def stream_point_in_time(
    facts_df: DataFrame,
    time_col: str,
    lookup: VersionLookup,
    sink: BatchPartitionedTable,
    checkpoint: str,
) -> StreamingJob:
    """Join each fact to the record version valid as of its `time_col` and append the result to `sink`.

    The history is snapshotted when the job is built and stored in `<sink>_versions`, bucketed by key. Versions of
    hot keys are stored unbucketed in `<sink>_hot_versions`, since a single task would otherwise have to scan them.
    """
    warehouse = sink.warehouse
    key_cols = lookup.spec.key
    hot_keys = HotKeys.find(lookup.marks, key_cols)
    regular_df, skewed_df = (
        hot_keys.split(lookup.marks) if hot_keys else (lookup.marks, None)
    )
    versions_table = KeyedStateTable(warehouse, f"{sink.table}_versions", key_cols)
    versions_table.start_with(regular_df)
    hot_versions_df = (
        warehouse.replace(f"{sink.table}_hot_versions", skewed_df) if hot_keys else None
    )
    sink.ensure(StructType([*facts_df.schema, *lookup.added_fields]))

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions_df = checkpoint_to_parquet(versions_table.about(batch_df, batch_id))
        if hot_keys:
            _, batch_hot_keys_df = hot_keys.split(batch_df.select(*key_cols).distinct())
            versions_df = versions_df.unionByName(
                hot_versions_df.join(
                    F.broadcast(batch_hot_keys_df), key_cols, "left_semi"
                )
            )
        sink.write(
            replace(lookup, marks=versions_df).attach(batch_df, time_col), batch_id
        )

    return StreamingJob(facts_df, enrich_batch, checkpoint)
