"""End-to-end audited loads, plus recovery scenarios that interrupt a load and rerun it.

Failed validation is treated as a load outcome rather than an error: the job returns the tables as the load left them.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.errors import MissingHistoryError
from everwas.jobs import backlog, maintenance, quarantine
from everwas.jobs import load as loads
from everwas.jobs.full_extract import FullExtractLoad
from everwas.operators.arrivals import latest_per_key
from everwas.operators.deletes import collect_deletes_by_table
from everwas.plans.scratch import checkpoint, work_area
from everwas.plans.sizes import get_shuffle_partitions
from everwas.servicedesk.tables import (
    ACCOUNT,
    CHARGE,
    LOAD_TIME,
    PARENT_RUN_ID,
    TICKET,
    ServiceDesk,
    with_session_buckets,
    hourly_run,
    with_frequent_load_settings,
    read_formatted_history,
    unless_checks_fail,
)
from everwas.session import run_concurrently, create_isolated_session
from everwas.sources.tables import read_delete_logs
from everwas.sources.warehouse import Warehouse
from everwas.spec import HistorySpec, Layout, Run

_NIGHTLY = (TICKET, ACCOUNT, CHARGE)


def materialize(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the latest landed row per ticket, bucketed by key so that joins on the key avoid a shuffle."""
    layout = replace(with_session_buckets(spark, TICKET).layout, order_by=TICKET.key)
    latest_df = latest_per_key(ServiceDesk(spark, folder).landing(TICKET), TICKET)
    return Warehouse.scratch(spark).materialize("ticket_latest", latest_df, layout)


def run_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly audited load and return the ticket history."""
    desk = ServiceDesk(spark, folder)
    return desk.load_tickets(
        desk.working_copy(TICKET.history_table, TICKET.landing_table, c.LOAD_LOG_TABLE)
    )


def load_bucketed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly load on a bucketed ticket history, which avoids shuffling the history during the merge."""
    desk = ServiceDesk(spark, folder)
    spec = with_session_buckets(spark, TICKET)
    warehouse = desk.working_copy(TICKET.landing_table, c.LOAD_LOG_TABLE)
    maintenance.materialize_history(warehouse, spec, desk.history(TICKET))
    return desk.load_tickets(warehouse, spec)


def load_after_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive closed ticket versions so the load rewrites only the active ones, then load and return all versions."""
    desk = ServiceDesk(spark, folder)
    warehouse = desk.working_copy(
        TICKET.history_table, TICKET.landing_table, c.LOAD_LOG_TABLE
    )
    maintenance.archive_closed_versions(warehouse, TICKET, LOAD_TIME)
    return desk.load_tickets(warehouse)


def load_keeping_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Load a ticket history whose custom layout is not in the spec, and return it with its layout after the load."""
    desk = ServiceDesk(spark, folder)
    warehouse = desk.working_copy(TICKET.landing_table, c.LOAD_LOG_TABLE)
    history_df = desk.history(TICKET)
    custom_layout = Layout(
        [c.IS_CURRENT],
        get_shuffle_partitions(spark),
        TICKET.primary_key,
        [c.VALID_FROM, *TICKET.primary_key],
    )
    maintenance.materialize_history(warehouse, TICKET, history_df, custom_layout)
    loaded_df = desk.load_tickets(warehouse)
    actual_layout = warehouse.layout(TICKET.history_table)
    return loaded_df.select(
        *history_df.columns,
        F.lit(",".join(actual_layout.partition_by)).alias("partitioned_by"),
        F.lit(",".join(actual_layout.distribute_by)).alias("distributed_by"),
        F.lit(",".join(actual_layout.order_by)).alias("ordered_by"),
    )


def load_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the text extracts into the landing table, load them and return the ticket history."""
    desk = ServiceDesk(spark, folder)
    warehouse = desk.working_copy(TICKET.history_table, c.LOAD_LOG_TABLE)
    desk.land_ticket_extracts(warehouse)
    return desk.load_tickets(warehouse)


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the charge history after its initial load, which fails until an empty history table is created."""
    load = loads.Load(
        ServiceDesk(spark, folder).working_copy(CHARGE.landing_table, c.LOAD_LOG_TABLE),
        CHARGE,
    )
    with unless_checks_fail():
        try:
            load.run(hourly_run())
        except MissingHistoryError:
            loads.create_history(load.warehouse, CHARGE)
            load.run(hourly_run())
    return read_formatted_history(load.warehouse, CHARGE)


def load_full_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Return the charge history after its initial load and, an hour later, a full extract that omits some charges."""
    desk = ServiceDesk(spark, folder)
    first_load = desk.load(CHARGE)
    first_load.attempt(hourly_run())
    first_load.warehouse.replace(CHARGE.landing_table, desk.read("charge_full"))
    FullExtractLoad(first_load.warehouse, CHARGE).attempt(hourly_run(1))
    return read_formatted_history(first_load.warehouse, CHARGE)


def publish_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the validated candidate as the ticket history and return it, without truncating the landing table."""
    load = ServiceDesk(spark, folder).load(TICKET)
    if _prepare_candidate(load, hourly_run()):
        loads.publish_history(load.warehouse, TICKET)
    return read_formatted_history(load.warehouse, TICKET)


def consume_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts per table after the initial charge load drops its work tables and empties the landing table."""
    load = ServiceDesk(spark, folder).load(CHARGE)
    load.attempt(hourly_run())
    table_names = [
        table.name
        for table in spark.catalog.listTables(load.warehouse.database)
        if not table.isTemporary
    ]
    return _union_all(
        [
            load.warehouse.read(name).agg(
                F.lit(name).alias("table_name"), F.count("*").alias("rows")
            )
            for name in table_names
        ]
    )


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load tickets, accounts and charges concurrently and return each table's outcome and row counts."""
    desk = ServiceDesk(spark, folder)
    warehouse = _setup_nightly_warehouse(desk)
    with work_area(spark):
        deletes_by_table = collect_deletes_by_table(read_delete_logs(desk), _NIGHTLY)
        nightly_loads = [
            loads.Load(
                warehouse, spec, deletes_by_table.get(spec.table), preflight=False
            )
            for spec in _NIGHTLY
        ]
        results = loads.load_tables(nightly_loads, hourly_run())
    return _union_all(
        [
            loads.build_load_report(load, result)
            for load, result in zip(nightly_loads, results)
        ]
    )


def load_from_separate_callers(spark: SparkSession, folder: str) -> DataFrame:
    """Run three loads in isolated sessions that share only the stored tables; return the audit log with outcomes."""
    warehouse = _setup_nightly_warehouse(ServiceDesk(spark, folder))

    def run_isolated_load(spec: HistorySpec) -> loads.LoadResult:
        session = create_isolated_session(spark)
        deletes_df = ServiceDesk(session, folder).deletes(spec)
        run = Run(LOAD_TIME, f"run-{spec.table}", PARENT_RUN_ID, f"batch-{spec.table}")
        return loads.Load(
            Warehouse(session, warehouse.database), spec, deletes_df, preflight=False
        ).attempt(run)

    results = run_concurrently(
        spark, *[partial(run_isolated_load, spec) for spec in _NIGHTLY]
    )
    outcomes = [
        F.when(F.col("batch_id") == result.run.batch_id, result.outcome)
        for result in results
    ]
    return warehouse.read(c.LOAD_LOG_TABLE).withColumn("outcome", F.coalesce(*outcomes))


def load_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Load the charge extract runs sequentially, an hour apart, and return the history."""
    load = ServiceDesk(spark, folder).load(with_frequent_load_settings(CHARGE))
    backlog.load_backlog(load, hourly_run)
    return read_formatted_history(load.warehouse, CHARGE)


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load accounts, quarantining the rows and keys that would fail validation, and return the history."""
    load = ServiceDesk(spark, folder).load(ACCOUNT)
    with unless_checks_fail():
        quarantine.load_with_quarantine(load, hourly_run())
    return read_formatted_history(load.warehouse, ACCOUNT)


def load_abort_and_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt the account load, retry an hour later without the incomplete rows, and return both outcomes."""
    load = ServiceDesk(spark, folder).load(ACCOUNT)

    def run_attempt(attempt_no: int) -> tuple[DataFrame, loads.LoadResult]:
        result = load.attempt(hourly_run(attempt_no - 1))
        return (
            loads.build_load_report(load, result)
            .select(F.lit(attempt_no).alias("attempt"), "*")
            .drop("table_name"),
            result,
        )

    first_report_df, result = run_attempt(1)
    # The report counts stored rows lazily, so checkpoint it before the tables change again.
    first_report_df = checkpoint(first_report_df)
    quarantine.quarantine_incomplete_rows(load.warehouse, ACCOUNT, result.run)
    retry_report_df, _ = run_attempt(2)
    return first_report_df.unionByName(retry_report_df)


def load_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a ticket load between the publish step's two renames, rerun it an hour later and return the history."""
    load = ServiceDesk(spark, folder).load(TICKET)
    if _prepare_candidate(load, hourly_run(0)):
        load.warehouse.set_aside(TICKET.history_table)
    load.attempt(hourly_run(1))
    return read_formatted_history(load.warehouse, TICKET)


def load_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay a ticket load that published without truncating its landing table; return audit counts for both runs."""
    load = ServiceDesk(spark, folder).load(TICKET)
    runs = hourly_run(0), hourly_run(1)
    if _prepare_candidate(load, runs[0]):
        loads.publish_history(load.warehouse, TICKET)
    load.attempt(runs[1])
    log_df = _union_all(
        [
            load.logged(run).withColumn("run_no", F.lit(run_no))
            for run_no, run in enumerate(runs, 1)
        ]
    )
    return log_df.groupBy("run_no", "dest_file_name", c.COUNT_LABEL).agg(
        F.sum("total_rows").alias("total_rows")
    )


def _setup_nightly_warehouse(desk: ServiceDesk) -> Warehouse:
    table_names = [
        TICKET.history_table,
        ACCOUNT.history_table,
        *[spec.landing_table for spec in _NIGHTLY],
    ]
    warehouse = desk.working_copy(c.LOAD_LOG_TABLE, *table_names)
    loads.create_history(warehouse, CHARGE)
    return warehouse


def _prepare_candidate(load: loads.Load, run: Run) -> bool:
    """Build and validate the candidate history. Return False if the batch is empty or validation fails."""
    load.start()
    batch = load.landed()
    if batch.count:
        with unless_checks_fail():
            load.prepare(batch.rows, run)
            return True
    return False


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
