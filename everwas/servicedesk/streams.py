"""Replay stored rows through the streaming jobs, restarting from checkpoints between micro-batches."""

from contextlib import suppress
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.values import total
from everwas.jobs.landing import rejected_lines_table
from everwas.jobs.load import Load
from everwas.operators.deletes import DeleteLogs
from everwas.operators.lookups import VersionLookup
from everwas.servicedesk.tables import (
    CHARGE,
    EXTRACT_RUN,
    TICKET,
    TICKET_EXTRACT_FORMAT,
    ServiceDesk,
    hourly_run,
    with_frequent_load_settings,
    read_formatted_history,
    unless_checks_fail,
)
from everwas.session import run_concurrently
from everwas.sources.extracts import PATH_COLUMN
from everwas.sources.warehouse import Warehouse
from everwas.spec import Run
from everwas.streaming import arrivals, history
from everwas.streaming.job import BatchPartitionedTable, StreamingJob
from everwas.streaming.replay import DeliveryQueue, replay

# Number of micro-batches to split the input into when arrival order doesn't matter.
_BATCHES = 3
# Ticket keys are assigned in creation order, so key ranges become inactive together and their slices aren't rewritten.
_TICKETS_PER_SLICE, _SLICES = 8192, 256


def stream_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load one extract run per micro-batch, with run times an hour apart, and return the ticket history."""
    load, queue = _prepare_ticket_stream(ServiceDesk(spark, folder))
    with unless_checks_fail():
        replay(
            history.stream_history(queue.stream(), load, queue.checkpoint, hourly_run),
            queue,
        )
    return read_formatted_history(load.warehouse, TICKET)


def stream_history_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Fail the ticket stream before its second publish, restart it on the full backlog and return the logged counts."""
    load, queue = _prepare_ticket_stream(ServiceDesk(spark, folder))
    run_id = f"drill-{uuid4()}"

    def create_run(batch_number: int) -> Run:
        return replace(hourly_run(batch_number), run_id=run_id)

    with unless_checks_fail():
        with suppress(_SimulatedFailure):
            replay(
                StreamingJob(
                    queue.stream(),
                    _FailingBatchLoader(load, create_run),
                    queue.checkpoint,
                ),
                queue,
            )
        while queue.deliver_next():
            pass
        history.stream_history(
            queue.stream(), load, queue.checkpoint, create_run
        ).catch_up()
    return (
        load.warehouse.read(c.LOAD_LOG_TABLE)
        .filter(F.col(c.INSERTED_BY) == run_id)
        .groupBy(F.col(c.INSERTED_AT).alias("run_dt"), "dest_file_name", c.COUNT_LABEL)
        .agg(F.sum("total_rows").alias("total_rows"))
    )


def stream_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both delete logs, close the current versions of deleted tickets and return the history."""
    desk = ServiceDesk(spark, folder)
    warehouse, id_log_queue, sync_log_queue = run_concurrently(
        spark,
        lambda: desk.working_copy(TICKET.history_table),
        lambda: _build_out_of_order_deliveries(desk.read("id_log")),
        lambda: _build_out_of_order_deliveries(desk.read("sync_log")),
    )
    logs = DeleteLogs(
        id_log_queue.stream(), desk.read("table_ids"), sync_log_queue.stream()
    )
    job = history.stream_deletes(
        logs,
        warehouse,
        with_frequent_load_settings(TICKET),
        id_log_queue.checkpoint,
        lambda _: hourly_run(),
    )
    replay(job, id_log_queue, sync_log_queue)
    return read_formatted_history(warehouse, TICKET)


def stream_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ticket extract files and return landed and rejected row counts per file."""
    queue = DeliveryQueue.of_lines(
        ServiceDesk(spark, folder).read("ticket_files"), TICKET_EXTRACT_FORMAT, _BATCHES
    )
    warehouse = Warehouse.scratch(spark)
    job = arrivals.stream_extract_files(
        queue.inbox, warehouse, TICKET_EXTRACT_FORMAT, EXTRACT_RUN, queue.checkpoint
    )
    replay(job, queue)
    landed = warehouse.read(TICKET.landing_table).select(
        F.col(c.FILE_NAME).alias(PATH_COLUMN), F.lit(1).alias("_landed")
    )
    rejected = warehouse.read(rejected_lines_table(TICKET)).select(
        PATH_COLUMN, F.lit(1).alias("_rejected")
    )
    lines = landed.unionByName(rejected, allowMissingColumns=True)
    return lines.groupBy(PATH_COLUMN).agg(
        total("_landed").alias("landed_rows"), total("_rejected").alias("rejected_rows")
    )


def stream_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain and return the latest row per ticket from a stream of out-of-order files."""
    queue = _build_out_of_order_deliveries(ServiceDesk(spark, folder).landing(TICKET))
    warehouse = Warehouse.scratch(spark)
    slice_expr = F.pmod(F.expr(f"ticket_key DIV {_TICKETS_PER_SLICE}"), F.lit(_SLICES))
    job = arrivals.stream_latest_per_key(
        queue.stream(), TICKET, warehouse, "ticket_latest", queue.checkpoint, slice_expr
    )
    replay(job, queue)
    return warehouse.read("ticket_latest").drop(arrivals.KEY_SLICE)


def stream_unseen_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ticket rows and return a deduplicated feed of the versions not yet in the history."""
    desk = ServiceDesk(spark, folder)
    queue = _build_out_of_order_deliveries(desk.landing(TICKET))
    feed = BatchPartitionedTable(Warehouse.scratch(spark), "ticket_unseen")
    job = arrivals.stream_unseen_versions(
        queue.stream(), desk, TICKET, feed, queue.checkpoint
    )
    replay(job, queue)
    return feed.read()


def stream_stale_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream one extract run at a time and report rows no newer than their ticket's latest known file time."""
    desk = ServiceDesk(spark, folder)
    warehouse = Warehouse.scratch(spark)
    queue = DeliveryQueue.of_rows(desk.landing(TICKET), F.col(c.EXTRACT_RUN))
    rows = queue.stream().select(
        *TICKET.key, TICKET.token, c.FILE_NAME, c.FILE_TIME, c.EXTRACT_RUN
    )
    report = BatchPartitionedTable(warehouse, "ticket_stale")
    replay(
        arrivals.stream_stale_arrivals(rows, desk, TICKET, report, queue.checkpoint),
        queue,
    )
    return report.read()


def stream_landing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return running counts of landed ticket rows per environment and 12-hour window of file time."""
    queue = _build_out_of_order_deliveries(ServiceDesk(spark, folder).landing(TICKET))
    warehouse = Warehouse.scratch(spark)
    job = arrivals.stream_landing_counts(
        queue.stream(), warehouse, "ticket_landing_counts", queue.checkpoint
    )
    replay(job, queue)
    return warehouse.read("ticket_landing_counts")


def stream_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each streamed charge row with its ticket's status and technician as of the booking time."""
    desk = ServiceDesk(spark, folder)
    queue = _build_out_of_order_deliveries(desk.landing(CHARGE))
    charges = queue.stream().select(
        *CHARGE.key, CHARGE.token, "amount_cents", "booked_dt"
    )
    ticket_lookup = VersionLookup.of(
        desk.history(TICKET), TICKET, ["status", "technician"]
    )
    enriched_table = BatchPartitionedTable(Warehouse.scratch(spark), "charge_enriched")
    job = arrivals.stream_point_in_time(
        charges, "booked_dt", ticket_lookup, enriched_table, queue.checkpoint
    )
    replay(job, queue)
    return enriched_table.read()


class _SimulatedFailure(Exception):
    """Raised to stop a stream deliberately and exercise checkpoint recovery."""


class _FailingBatchLoader(history.BatchLoader):
    def publish(self, batch_number: int) -> None:
        if batch_number == 1:
            raise _SimulatedFailure(
                "restart drill: stopping before the second batch is published"
            )
        super().publish(batch_number)


def _prepare_ticket_stream(desk: ServiceDesk) -> tuple[Load, DeliveryQueue]:
    load, queue = run_concurrently(
        desk.spark,
        lambda: desk.load(with_frequent_load_settings(TICKET), with_landing=False),
        lambda: DeliveryQueue.of_rows(desk.landing(TICKET), F.col(c.EXTRACT_RUN)),
    )
    return (
        replace(
            load,
            deletes=load.warehouse.materialize(
                "ticket_deleted", load.deletes.distinct()
            ),
        ),
        queue,
    )


def _build_out_of_order_deliveries(rows: DataFrame) -> DeliveryQueue:
    """Split rows into deliveries by a hash of file time, so that each mixes old and new files."""
    return DeliveryQueue.of_rows(rows, F.pmod(F.xxhash64(c.FILE_TIME), F.lit(_BATCHES)))
