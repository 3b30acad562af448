"""Quarantine invalid rows so the rest of a batch can load. Left in the landing table, they would fail every retry."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas.jobs.load import (
    EMPTY,
    PUBLISHED,
    Load,
    LoadResult,
    consume_batch,
    publish_history,
)
from everwas.jobs.storage import append_missing_rows
from everwas.operators.arrivals import is_incomplete
from everwas.operators.audit import diagnose_blocked_keys
from everwas.operators.collation import restore_keys
from everwas.operators.merge import merge_history
from everwas.plans.scratch import checkpoint_to_parquet, work_area
from everwas.plans.skew import skew_join
from everwas.sources.tables import read_landing
from everwas.sources.warehouse import Warehouse
from everwas.spec import HistorySpec, Run

QUARANTINE_REASON = "sys_quarantine_reason"
QUARANTINE_BATCH_ID = "sys_quarantine_batch_id"
INCOMPLETE_ROW_REASON = "incomplete_row"


def quarantine_table(spec: HistorySpec) -> str:
    """Return the name of the table that stores rejected landing rows with their reason and rejecting batch ID."""
    return f"{spec.table}_quarantine"


def load_with_quarantine(load: Load, run: Run) -> LoadResult:
    """Load the valid rows and quarantine the rest. The result counts only the loaded rows.

    Incomplete rows are quarantined first. A dry-run merge of the rest finds the keys that would fail a check. All rows
    for those keys are quarantined with the cause from `diagnose_blocked_keys`, but deletes still apply to the keys.
    """
    warehouse, spec = load.warehouse, load.spec
    load.start()
    batch = load.landed()
    with work_area(warehouse.spark):
        if load.deletes is not None:
            load = replace(load, deletes=checkpoint_to_parquet(load.deletes))
        annotated_df = _add_quarantine_reasons(
            load, batch.rows, load.history_for(batch.rows), run
        )
        valid_df = annotated_df.filter(F.isnull(QUARANTINE_REASON)).drop(
            QUARANTINE_REASON
        )
        if loaded_count := valid_df.count():
            load.prepare(valid_df, run)
        _append_to_quarantine(
            warehouse, spec, annotated_df.dropna(subset=QUARANTINE_REASON), run
        )
    if loaded_count:
        publish_history(warehouse, spec)
    consume_batch(warehouse, batch)
    return LoadResult(spec, run, PUBLISHED if loaded_count else EMPTY, loaded_count)


def quarantine_incomplete_rows(
    warehouse: Warehouse, spec: HistorySpec, run: Run
) -> None:
    """Move rows missing a key, token or file time from the landing table to quarantine before a retry."""
    warehouse.recover(spec.landing_table)
    landing = read_landing(warehouse, spec)
    _append_to_quarantine(
        warehouse,
        spec,
        landing.filter(is_incomplete(spec)).withColumn(
            QUARANTINE_REASON, F.lit(INCOMPLETE_ROW_REASON)
        ),
        run,
    )
    warehouse.replace(
        spec.landing_table,
        landing.filter(~is_incomplete(spec)),
        warehouse.layout(spec.landing_table),
    )


def _add_quarantine_reasons(
    load: Load, landing: DataFrame, history: DataFrame, run: Run
) -> DataFrame:
    spec = load.spec
    landing, history, deletes, archive = map(
        load.matched, (landing, history, load.deletes, load.archive())
    )
    complete_df = landing.filter(~is_incomplete(spec))
    dry_run = merge_history(history, complete_df, deletes, spec, run, archive)
    blocked_keys = checkpoint_to_parquet(
        diagnose_blocked_keys(complete_df, history, dry_run, deletes, spec).select(
            *spec.key, "cause"
        )
    )
    reason = F.when(is_incomplete(spec), INCOMPLETE_ROW_REASON).otherwise(
        F.col(QUARANTINE_REASON)
    )
    annotated_df = skew_join(
        landing, blocked_keys.withColumnRenamed("cause", QUARANTINE_REASON), spec.key
    ).withColumn(QUARANTINE_REASON, reason)
    return checkpoint_to_parquet(restore_keys(annotated_df))


def _append_to_quarantine(
    warehouse: Warehouse, spec: HistorySpec, df: DataFrame, run: Run
) -> None:
    append_missing_rows(
        warehouse,
        quarantine_table(spec),
        df.withColumn(QUARANTINE_BATCH_ID, F.lit(run.batch_id)),
        [QUARANTINE_REASON, QUARANTINE_BATCH_ID],
    )
