"""Backfill pending extracts after an outage, preserving intermediate versions."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.errors import CheckFailedError
from everwas.jobs.load import (
    PUBLISHED,
    Load,
    LoadResult,
    consume_batch,
    publish_history,
)
from everwas.plans.scratch import checkpoint_to_parquet, work_area
from everwas.spec import HistorySpec, Layout, Run

# Number of backlog loads published to a history table. Progress rows up to this load number are committed.
PUBLISHED_LOADS_PROPERTY = "everwas.backlog.loads"
_LOAD_NUMBER = "load_number"


@dataclass(frozen=True)
class ExtractRun:
    """The landed rows of one extract run. `digest` changes if the run is re-ingested with different rows."""

    rows: DataFrame
    landed_rows: int
    digest: str


def extract_runs(batch_df: DataFrame, spec: HistorySpec) -> Iterator[ExtractRun]:
    """Yield extract runs in ascending ID order. The batch is checkpointed once by run to allow partition pruning."""
    partitioned_df = checkpoint_to_parquet(
        batch_df.withColumn("_folder", F.xxhash64(c.EXTRACT_RUN)),
        partition_by="_folder",
    )
    checksum = F.sum(
        F.xxhash64(*spec.key, spec.token, c.FILE_TIME, c.EXTRACT_RUN).cast(
            "decimal(38,0)"
        )
    )
    runs_df = (
        partitioned_df.groupBy(c.EXTRACT_RUN, "_folder")
        .agg(F.count("*"), checksum.cast("string"))
        .orderBy(c.EXTRACT_RUN)
    )
    for extract_run_id, partition, row_count, digest in runs_df.toLocalIterator():
        extract_df = partitioned_df.filter(
            (F.col("_folder") == partition)
            & F.col(c.EXTRACT_RUN).eqNullSafe(extract_run_id)
        )
        yield ExtractRun(extract_df.drop("_folder"), row_count, digest)


def progress_table(spec: HistorySpec) -> str:
    """Return the name of the table that tracks the extract runs loaded by an unfinished backlog job."""
    return f"{spec.table}_backlog"


def load_backlog(
    load: Load, run_factory: Callable[[int], Run] = lambda _: Run()
) -> list[LoadResult]:
    """Load the landed rows one extract run at a time, ordered by extract run ID.

    A load keeps one version per key, so loading several days of extracts at once would drop intermediate versions.
    `run_factory` returns the `Run` for a zero-based extract index. The first validation failure stops the job
    and is returned as the last result. The landing table is cleared only after every extract is loaded.

    Each extract is recorded in a progress table with the number of the load that publishes it, so a restart
    skips only published extracts and still loads any that were re-ingested with different rows.
    """
    warehouse = load.warehouse
    spec = load.spec
    progress_table_name = progress_table(load.spec)
    load.start()
    snapshot = load.landed()
    load_number = int(
        warehouse.notes(spec.history_table).get(PUBLISHED_LOADS_PROPERTY, 0)
    )
    results = []
    with work_area(warehouse.spark):
        is_resuming = warehouse.exists(progress_table_name)
        committed_df = (
            checkpoint_to_parquet(
                warehouse.read(progress_table_name).filter(
                    F.col(_LOAD_NUMBER) <= load_number
                )
            )
            if is_resuming
            else None
        )
        for index, extract in enumerate(extract_runs(snapshot.rows, spec)):
            if (
                is_resuming
                and not committed_df.filter(F.col("digest") == extract.digest).isEmpty()
            ):
                continue
            run, load_number = run_factory(index), load_number + 1
            try:
                load.prepare(
                    extract.rows,
                    run,
                    notes={PUBLISHED_LOADS_PROPERTY: str(load_number)},
                )
            except CheckFailedError as error:
                return [
                    *results,
                    LoadResult(spec, run, error.outcome, extract.landed_rows, error),
                ]
            progress_df = warehouse.spark.sql(
                f"SELECT ? AS digest, {load_number} AS {_LOAD_NUMBER}",
                args=[extract.digest],
            )
            warehouse.ensure(
                progress_table_name,
                progress_df.schema,
                Layout(partition_by=[_LOAD_NUMBER]),
            )
            warehouse.write_partition(
                progress_table_name, _LOAD_NUMBER, load_number, progress_df
            )
            publish_history(warehouse, spec)
            results.append(LoadResult(spec, run, PUBLISHED, extract.landed_rows))
    consume_batch(warehouse, snapshot)
    warehouse.drop(progress_table_name)
    return results
