"""Table specs, table access and nightly load settings shared by the service desk jobs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from everwas import columns as c
from everwas.errors import CheckFailedError
from everwas.functions.times import format_timestamp
from everwas.jobs.landing import land_extract_files
from everwas.jobs.load import Load, create_history, run_load
from everwas.jobs.storage import all_versions
from everwas.operators.arrivals import latest_per_key
from everwas.operators.deletes import deleted_keys
from everwas.plans.scratch import checkpoint_if_large, new_scratch_path
from everwas.plans.sizes import get_shuffle_partitions, repartition_if_small
from everwas.servicedesk.schemas import PAYLOAD_SCHEMAS, SCHEMAS
from everwas.session import run_concurrently
from everwas.sources.extracts import ExtractFormat, write_lines
from everwas.sources.tables import TableFolder, read_delete_logs
from everwas.sources.warehouse import Warehouse
from everwas.spec import HistorySpec, Run

logger = logging.getLogger(__name__)

TICKET = HistorySpec("ticket", "ticket_key")
ACCOUNT = HistorySpec("account", "account_key")
CHARGE = HistorySpec("charge", ("ticket_key", "line_no"))
ASSET = HistorySpec("asset", "asset_code")

TICKET_EXTRACT_FORMAT = ExtractFormat(
    TICKET,
    PAYLOAD_SCHEMAS["ticket"],
    source_system="servicedesk",
    extract_job="extract_ticket",
    line_end="\n",
)
EXTRACT_RUN = "extract-20240406"

LOAD_TIME = datetime(2024, 4, 7)
RUN_ID = "run-1"
PARENT_RUN_ID = "parent-1"

# Run metadata for the jobs that dry-run the nightly load.
SAMPLE_RUN = Run(LOAD_TIME, RUN_ID, PARENT_RUN_ID, batch_id="batch-1")


def hourly_run(number: int = 0) -> Run:
    """Create a run with a new batch ID, `number` hours after `LOAD_TIME`."""
    return Run(LOAD_TIME + timedelta(hours=number), RUN_ID, PARENT_RUN_ID)


def with_session_buckets(spark: SparkSession, spec: HistorySpec) -> HistorySpec:
    """Return the spec with one bucket per shuffle partition, since that setting is sized to the cluster."""
    return replace(spec, buckets=get_shuffle_partitions(spark))


def with_frequent_load_settings(spec: HistorySpec) -> HistorySpec:
    """Return the spec with archiving enabled, so streams and backlogs don't rewrite closed versions on every load."""
    return replace(spec, archive_closed=True)


def format_effective_to(df: DataFrame, end_column: str = c.VALID_TO) -> DataFrame:
    """Format the effective-to column as a string, since tools like pandas cannot represent the open-ended sentinel."""
    return df.withColumn(end_column, format_timestamp(end_column))


def read_formatted_history(warehouse: Warehouse, spec: HistorySpec) -> DataFrame:
    return format_effective_to(all_versions(warehouse, spec))


@contextmanager
def unless_checks_fail() -> Iterator[None]:
    """Suppress a `CheckFailedError` raised in the block and log it as a warning."""
    try:
        yield
    except CheckFailedError as error:
        logger.warning("not published: %s", error)


class ServiceDesk(TableFolder):
    """A folder containing the service desk tables."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, schemas=SCHEMAS)

    def history(self, spec: HistorySpec) -> DataFrame:
        return self.read(spec.history_table)

    def landing(self, spec: HistorySpec) -> DataFrame:
        return self.read(spec.landing_table)

    def log(self) -> DataFrame:
        return self.read(c.LOAD_LOG_TABLE)

    def deletes(self, spec: HistorySpec) -> DataFrame | None:
        """Return the table's deleted keys, or None for charges, which the delete logs cannot identify."""
        return (
            None
            if spec.table == CHARGE.table
            else deleted_keys(read_delete_logs(self), spec)
        )

    def merge_inputs(
        self, spec: HistorySpec
    ) -> tuple[DataFrame, DataFrame, DataFrame | None]:
        """Return the table's history, landed batch and deleted keys."""
        return self.history(spec), self.landing(spec), self.deletes(spec)

    def charges(self, *columns: str) -> DataFrame:
        """Return the key and the given columns from the latest row of each charge line."""
        order_columns = (c.FILE_TIME, CHARGE.token, c.FILE_NAME, c.EXTRACT_RUN)
        latest_charges = latest_per_key(
            self.landing(CHARGE).select(*CHARGE.key, *columns, *order_columns), CHARGE
        )
        return checkpoint_if_large(latest_charges.drop(*order_columns))

    def working_copy(self, *tables: str, **extra_tables: DataFrame) -> Warehouse:
        """Create a scratch warehouse with copies of `tables` and of the named DataFrames in `extra_tables`."""
        warehouse = Warehouse.scratch(self.spark)

        def copy_table(table: str) -> None:
            warehouse.materialize(
                table,
                repartition_if_small(
                    extra_tables[table] if table in extra_tables else self.read(table)
                ),
            )

        run_concurrently(
            self.spark,
            *[partial(copy_table, table) for table in (*tables, *extra_tables)]
        )
        return warehouse

    def load(self, spec: HistorySpec, with_landing: bool = True) -> Load:
        """Build a `Load` on copies of the spec's tables, creating an empty history table if none exists.

        Preflight checks are skipped because the nightly run starts with `load_preflight` for all tables.
        """
        tables = (
            [spec.history_table, spec.landing_table]
            if with_landing
            else [spec.history_table]
        )
        warehouse = self.working_copy(c.LOAD_LOG_TABLE, *filter(self.exists, tables))
        if not warehouse.exists(spec.history_table):
            create_history(warehouse, spec)
        return Load(warehouse, spec, self.deletes(spec), preflight=False)

    def land_ticket_extracts(self, warehouse: Warehouse) -> None:
        """Rebuild the extract files from the lines archived in `ticket_files` and load them into the landing table."""
        extracts_dir = new_scratch_path(self.spark, "extracts")
        write_lines(self.read("ticket_files"), extracts_dir, TICKET_EXTRACT_FORMAT)
        land_extract_files(warehouse, TICKET_EXTRACT_FORMAT, extracts_dir, EXTRACT_RUN)

    def load_tickets(
        self, warehouse: Warehouse, spec: HistorySpec = TICKET, **options
    ) -> DataFrame:
        """Run the nightly ticket load in a prepared warehouse and return the history."""
        deletes = self.deletes(spec)
        with unless_checks_fail():
            run_load(
                warehouse,
                spec,
                RUN_ID,
                PARENT_RUN_ID,
                LOAD_TIME,
                deletes=deletes,
                preflight=False,
                **options
            )
        return read_formatted_history(warehouse, spec)
