"""Streaming jobs that keep a history table up to date. The stored history is their only state."""

import json
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from uuid import UUID, uuid5

from pyspark.sql import DataFrame

from everwas import columns as c
from everwas.jobs.backlog import extract_runs
from everwas.jobs.load import Load, publish_history
from everwas.jobs.maintenance import apply_pending_deletes
from everwas.operators.deletes import DeleteLogs, deleted_keys
from everwas.operators.rewrites import is_modified_after
from everwas.sources.warehouse import Warehouse
from everwas.spec import HistorySpec, Run
from everwas.streaming.job import StreamingJob

# Position of the stream's last published load: query ID, batch ID, extract run index in the batch, and load number.
POSITION_PROPERTY = "everwas.stream.position"


@dataclass
class BatchLoader:
    """Runs one audited load per extract run in a micro-batch, exactly once and in extract run ID order.

    Runs are loaded separately, so a backlog after an outage loses no intermediate versions. Load IDs are derived
    from the checkpoint and stream position, so they are stable when a batch is retried after a restart.
    Loads up to the position recorded on the history table are skipped. The next is merged again and logs only the
    missing counts. It reuses its logged timestamp unless another writer has updated the history since.
    """

    load: Load
    new_run: Callable[[int], Run]
    fresh_deletes: Callable[[], DataFrame] | None = None
    _last_done: int | None = field(default=None, init=False)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        load = (
            replace(self.load, deletes=self.fresh_deletes())
            if self.fresh_deletes
            else self.load
        )
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load.start()
        saved_position = load.warehouse.notes(load.spec.history_table).get(
            POSITION_PROPERTY
        )
        saved_query_id, *published_offset, load_number = (
            json.loads(saved_position) if saved_position else (None, -1)
        )
        # Only the first load after startup can be a retry of an interrupted load.
        may_be_retry = self._last_done != batch_id - 1
        for extract_index, extract in enumerate(extract_runs(batch, load.spec)):
            if (
                saved_query_id == query_id
                and [batch_id, extract_index] <= published_offset
            ):
                continue
            load_number += 1
            run = replace(
                self.new_run(load_number),
                batch_id=str(uuid5(UUID(query_id), f"{batch_id}/{extract_index}")),
            )
            log_entry = (
                load.logged(run).first()
                if may_be_retry and load.warehouse.exists(load.log_table)
                else None
            )
            if (
                log_entry
                and load.start()
                .filter(is_modified_after(log_entry[c.INSERTED_AT]))
                .isEmpty()
            ):
                run = replace(run, time=log_entry[c.INSERTED_AT])
            position = json.dumps([query_id, batch_id, extract_index, load_number])
            self._last_done, may_be_retry = None, False
            load.prepare(
                extract.rows,
                run,
                notes={POSITION_PROPERTY: position},
                repeated=log_entry is not None,
            )
            self.publish(load_number)
        self._last_done = batch_id

    def publish(self, load_number: int) -> None:
        """Publish the validated candidate table of the given load."""
        publish_history(self.load.warehouse, self.load.spec)


def stream_history(
    stream_df: DataFrame,
    load: Load,
    checkpoint: str,
    run_factory: Callable[[int], Run] = lambda _: Run(),
    fresh_deletes: Callable[[], DataFrame] | None = None,
) -> StreamingJob:
    """Merge a stream of landed rows into the history. `run_factory` maps a zero-based load number to its run.

    A load that fails validation is logged and stops the stream, leaving the history as of the previous load.
    If the delete logs grow while the stream runs, pass `fresh_deletes` to reload the deleted keys for every
    batch. Set the spec's `archive_closed`, otherwise every load rewrites all closed versions.
    """
    return StreamingJob(
        stream_df, BatchLoader(load, run_factory, fresh_deletes), checkpoint
    )


def stream_deletes(
    logs: DeleteLogs,
    warehouse: Warehouse,
    spec: HistorySpec,
    checkpoint: str,
    run_factory: Callable[[int], Run] = lambda _: Run(),
) -> StreamingJob:
    """Close records as their deletes arrive. Both logs are streams, while `logs.table_ids` is a static table.

    Closed versions are never modified again, so reprocessing a batch is idempotent.
    """

    def apply_batch_deletes(deletes_df: DataFrame, batch_id: int) -> None:
        apply_pending_deletes(warehouse, spec, deletes_df, run_factory(batch_id))

    return StreamingJob(deleted_keys(logs, spec), apply_batch_deletes, checkpoint)
