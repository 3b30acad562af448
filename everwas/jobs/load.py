"""Write-audit-publish load: merge landed rows into a history table and publish only if validation passes."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.errors import CountMismatchError, DuplicateKeyError, HistoryError
from everwas.functions.values import total
from everwas.functions.versions import is_current
from everwas.jobs.preflight import require_loadable
from everwas.jobs.storage import StoredHistory
from everwas.operators.arrivals import latest_per_key
from everwas.operators.audit import (
    count_load,
    duplicate_current_keys,
    drop_logged_counts,
    reconcile_counts,
)
from everwas.operators.collation import normalize_keys, restore_keys
from everwas.operators.merge import merge_current_versions
from everwas.operators.schema import validate_added_columns, create_empty_history
from everwas.plans.scratch import checkpoint_to_parquet, work_area
from everwas.session import run_concurrently, described
from everwas.sources.tables import select_batch_columns, read_history, read_landing
from everwas.sources.warehouse import TableProperties, Snapshot, Warehouse
from everwas.spec import HistorySpec, Layout, Run, utc_now

logger = logging.getLogger(__name__)

PUBLISHED = "published"
EMPTY = "empty"


@dataclass(frozen=True)
class LoadResult:
    """The result of a load attempt. `outcome` is `published`, `empty` or the outcome of its `error`."""

    spec: HistorySpec
    run: Run
    outcome: str
    landed_rows: int | None
    error: Exception | None = None


@dataclass(frozen=True)
class StagedMerge:
    """A staged candidate history and the immutable inputs used to merge and audit it."""

    batch: DataFrame
    winners: DataFrame
    deletes: DataFrame | None
    candidate: DataFrame


@dataclass(frozen=True)
class Load:
    """The load job for one table. `run` executes it end to end; the other methods are its individual steps.

    Attributes:
        warehouse: Warehouse containing the landing table, history table and audit log.
        spec: Specification of the table to load.
        deletes: Deleted keys, as returned by `deleted_keys`, or None if there are none.
        preflight: Fail if the history table does not pass preflight checks. Disabling this saves a scan
            of two columns, but is only safe if `run_preflight_checks` is run beforehand.
        add_columns: Evolve the history schema when the landing table has new columns.
        ignore_case: Treat string keys that differ only in case or trailing spaces as the same key.
        log_table: Name of the audit log table, which is created on first use.
    """

    warehouse: Warehouse
    spec: HistorySpec
    deletes: DataFrame | None = None
    preflight: bool = True
    add_columns: bool = False
    ignore_case: bool = False
    log_table: str = c.LOAD_LOG_TABLE

    def run(self, run: Run) -> LoadResult:
        """Load all landed rows. On any error, the rows in the history and landing tables are unchanged.

        Rows and deletes that arrive during the load are deferred to the next one. If the landing table is
        empty, this is a no-op even when deletes are pending; see `apply_pending_deletes`.
        """
        result = self.attempt(run)
        if result.error:
            raise result.error
        return result

    def attempt(self, run: Run) -> LoadResult:
        """Like `run`, but return precondition and validation failures in the result instead of raising them."""
        snapshot = None
        try:
            self.start()
            snapshot = self.landed()
            if not snapshot.count:
                self.history_for(snapshot.rows)
                return LoadResult(self.spec, run, EMPTY, 0)
            self.prepare(snapshot.rows, run)
        except HistoryError as error:
            logger.warning(
                "%s: batch %s was not published: %s",
                self.spec.table,
                run.batch_id,
                error,
            )
            if not snapshot and self.warehouse.exists(self.spec.landing_table):
                snapshot = self.warehouse.snapshot(self.spec.landing_table)
            return LoadResult(
                self.spec,
                run,
                error.outcome,
                snapshot.count if snapshot else None,
                error,
            )
        publish_history(self.warehouse, self.spec)
        consume_batch(self.warehouse, snapshot)
        logger.info(
            "%s: published %d landed rows as batch %s",
            self.spec.table,
            snapshot.count,
            run.batch_id,
        )
        return LoadResult(self.spec, run, PUBLISHED, snapshot.count)

    def start(self) -> DataFrame:
        """Recover from any interrupted run and return the last published history, which must exist."""
        self.warehouse.recover(self.spec.landing_table)
        return recover_history(self.warehouse, self.spec)

    def landed(self) -> Snapshot:
        """Return a snapshot of the landing table."""
        snapshot = self.warehouse.snapshot(self.spec.landing_table)
        return replace(snapshot, rows=select_batch_columns(snapshot.rows, self.spec))

    def history_for(
        self, batch_df: DataFrame, stored_history: StoredHistory | None = None
    ) -> DataFrame:
        """Read the history and validate its schema against the batch, adding new columns if `add_columns` is set."""
        warehouse, spec = self.warehouse, self.spec
        stored_history = stored_history or StoredHistory(warehouse, spec)
        history_df = stored_history.read()
        if added_columns := validate_added_columns(
            batch_df, history_df, spec, self.add_columns
        ):
            warehouse.add_columns(spec.history_table, added_columns)
            history_df = stored_history.read()
        return (
            history_df.select(*create_empty_history(batch_df, spec).columns)
            if self.add_columns
            else history_df
        )

    def deleted_keys(
        self, history_df: DataFrame, batch_df: DataFrame
    ) -> DataFrame | None:
        """Return the keys to soft-delete in this merge. Both inputs and the result are normalized by `matched`."""
        return (
            None
            if self.deletes is None
            else self.matched(self.deletes).select(*self.spec.key)
        )

    def archive(self) -> DataFrame | None:
        """Return the versions archived by `archive_closed_versions`, or None if there is no archive table."""
        table = self.spec.archive_table
        return self.warehouse.read(table) if self.warehouse.exists(table) else None

    def prepare(
        self,
        batch_df: DataFrame,
        run: Run,
        notes: TableProperties | None = None,
        repeated: bool = False,
    ) -> None:
        """Stage the merged history, log the row counts and validate both, without publishing.

        The batch must be immutable, like a `landed` snapshot or a streaming micro-batch. The deleted keys
        and the latest row per key are checkpointed first, so the merge and the audit read the same data.
        """
        spark = self.warehouse.spark
        spec = self.spec
        stored_history = StoredHistory(self.warehouse, self.spec)
        history_df = self.history_for(batch_df, stored_history)
        if self.preflight:
            require_loadable(history_df, spec, run)
        with work_area(spark):
            history_df, batch_df, archive_df = map(
                self.matched, (history_df, batch_df, self.archive())
            )
            with described(spark, f"merge into {spec.history_table}"):
                deleted_keys_df = self.deleted_keys(history_df, batch_df)
                latest_df, deletes_df = run_concurrently(
                    spark,
                    lambda: checkpoint_to_parquet(latest_per_key(batch_df, spec)),
                    lambda: (
                        None
                        if deleted_keys_df is None
                        else checkpoint_to_parquet(deleted_keys_df)
                    ),
                )
                merged_df = restore_keys(
                    merge_current_versions(
                        history_df,
                        batch_df,
                        deletes_df,
                        spec,
                        run,
                        archive_df,
                        latest_df,
                    )
                )
                candidate_df = self.matched(stored_history.stage_live(merged_df, notes))
            with described(spark, f"audit {spec.history_table}"):
                self.audit(
                    StagedMerge(batch_df, latest_df, deletes_df, candidate_df),
                    run,
                    repeated,
                )
        stored_history.retire_closed()

    def audit(self, staged: StagedMerge, run: Run, repeated: bool = False) -> None:
        """Log row counts, and fail on duplicate current keys or per-file counts that do not match the stored log.

        Counts are logged before any validation error is raised, so the log includes failed attempts. Set
        `repeated` when retrying a batch ID that may already have logged counts, to append only the missing ones.
        """

        def log_and_reconcile_counts() -> None:
            counts_df = count_load(
                staged.batch,
                staged.candidate,
                staged.deletes,
                self.spec,
                run,
                staged.winners,
            )
            append_load_log(
                self.warehouse,
                counts_df,
                self.log_table,
                run.batch_id if repeated else None,
            )
            if mismatches := reconcile_counts(staged.batch, self.logged(run), run).take(
                1
            ):
                table = self.spec.landing_table
                raise CountMismatchError(
                    f"rows of {table} are not accounted for, as in {mismatches[0]}"
                )

        run_concurrently(
            self.warehouse.spark,
            lambda: require_unique_keys(staged.candidate, self.spec),
            log_and_reconcile_counts,
        )

    def logged(self, run: Run) -> DataFrame:
        """Return the rows currently stored in the audit log for the run's batch ID."""
        return self.warehouse.scan(self.log_table).filter(
            F.col("batch_id") == run.batch_id
        )

    def matched(self, df: DataFrame | None) -> DataFrame | None:
        """Normalize the join keys if `ignore_case` is set; otherwise return `df` unchanged."""
        return (
            normalize_keys(df, self.spec) if self.ignore_case and df is not None else df
        )


def run_load(
    warehouse: Warehouse,
    spec: HistorySpec,
    run_id: str | None = None,
    parent_run_id: str | None = None,
    time: datetime | None = None,
    **options,
) -> LoadResult:
    """Load a table with a new batch ID at `time` (default: now). Options such as `deletes` are passed to `Load`."""
    return Load(warehouse, spec, **options).run(
        Run(time or utc_now(), run_id, parent_run_id)
    )


def load_tables(
    loads: Sequence[Load], run: Run, max_workers: int = 4
) -> list[LoadResult]:
    """Load tables concurrently with a shared run timestamp and a separate batch ID for each.

    A failure in one table is reported in its result and does not affect the others.
    """

    def try_load(load: Load) -> LoadResult:
        table_run = run.sibling(run.time)
        try:
            return load.attempt(table_run)
        except Exception as error:
            logger.exception(
                "%s: batch %s broke off", load.spec.table, table_run.batch_id
            )
            return LoadResult(load.spec, table_run, HistoryError.outcome, None, error)

    if not loads:
        return []
    return run_concurrently(
        loads[0].warehouse.spark,
        *[partial(try_load, load) for load in loads],
        at_once=max_workers,
    )


def build_load_report(load: Load, result: LoadResult) -> DataFrame:
    """Return a single-row report of an attempt's outcome, its logged row count and the current table row counts."""
    warehouse, spec = load.warehouse, load.spec
    metrics_by_table = {
        load.log_table: {
            "logged_rows": total("total_rows", F.col("batch_id") == result.run.batch_id)
        },
        spec.history_table: {
            "history_rows": F.count("*"),
            "current_rows": F.count_if(is_current()),
        },
        spec.landing_table: {"landing_rows_left": F.count("*")},
    }
    report_df = warehouse.spark.sql("SELECT 1").select(
        F.lit(spec.table).alias("table_name"),
        F.lit(result.outcome).alias("outcome"),
        F.lit(result.landed_rows).cast("long").alias("landed_rows"),
    )
    for table, metrics in metrics_by_table.items():
        df = warehouse.read(table) if warehouse.exists(table) else None
        for name, agg_expr in metrics.items():
            report_df = report_df.withColumn(
                name,
                F.lit(None).cast("long") if df is None else df.agg(agg_expr).scalar(),
            )
    return report_df


def create_history(
    warehouse: Warehouse, spec: HistorySpec, layout: Layout | None = None
) -> None:
    """Create an empty history table with `layout` (default: the spec's layout). Fail if it already exists."""
    warehouse.recover(spec.history_table)
    schema = create_empty_history(read_landing(warehouse, spec), spec).schema
    warehouse.create(spec.history_table, schema, layout or spec.layout)


def recover_history(warehouse: Warehouse, spec: HistorySpec) -> DataFrame:
    """Discard uncommitted output from any interrupted job and return the last published history."""
    warehouse.recover(spec.archive_table)
    warehouse.recover(spec.history_table)
    return read_history(warehouse, spec)


def require_unique_keys(candidate_df: DataFrame, spec: HistorySpec) -> None:
    """Raise `DuplicateKeyError` if any key in the candidate history has multiple current versions."""
    if duplicates := duplicate_current_keys(candidate_df, spec).take(1):
        raise DuplicateKeyError(
            f"{spec.history_table} would have duplicate current keys, such as {duplicates[0]}"
        )


def append_load_log(
    warehouse: Warehouse,
    counts_df: DataFrame,
    log_table: str = c.LOAD_LOG_TABLE,
    retry_batch_id: str | None = None,
) -> None:
    """Append `count_load` output to the shared audit log, skipping rows already logged for `retry_batch_id`."""
    if retry_batch_id is not None:
        counts_df = drop_logged_counts(
            counts_df,
            warehouse.scan(log_table).filter(F.col("batch_id") == retry_batch_id),
        )
    warehouse.append(log_table, counts_df)


def publish_history(warehouse: Warehouse, spec: HistorySpec) -> None:
    """Replace the history table with the staged candidate."""
    warehouse.publish(spec.history_table)


def consume_batch(warehouse: Warehouse, snapshot: Snapshot) -> None:
    """Remove a published batch from the landing table. Rows added after the snapshot remain for the next load."""
    warehouse.remove(snapshot)
