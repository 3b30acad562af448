"""Maintenance jobs for history tables. Each job rewrites the table, publishes it and returns the stored result."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from everwas import columns as c
from everwas.errors import CountMismatchError
from everwas.functions.values import holds
from everwas.functions.versions import is_closed
from everwas.jobs.load import publish_history, recover_history, require_unique_keys
from everwas.jobs.quarantine import quarantine_table
from everwas.jobs.storage import (
    ARCHIVE_LAYOUT,
    StoredHistory,
    all_versions,
    append_missing_rows,
)
from everwas.operators import integrity, rewrites
from everwas.operators.collation import normalize_keys, restore_keys
from everwas.operators.merge import apply_deletes, close_deleted
from everwas.plans.scratch import checkpoint, checkpoint_to_parquet, work_area
from everwas.session import run_concurrently
from everwas.sources.warehouse import Warehouse
from everwas.spec import HistorySpec, Layout, Run


def dropped_rows_table(spec: HistorySpec) -> str:
    return f"{spec.history_table}_dropped"


def materialize_history(
    warehouse: Warehouse,
    spec: HistorySpec,
    versions: DataFrame,
    layout: Layout | None = None,
) -> DataFrame:
    """Overwrite the history with `versions`. `layout` defaults to the spec's and is preserved by later jobs."""
    return warehouse.replace(spec.history_table, versions, layout or spec.layout)


def apply_pending_deletes(
    warehouse: Warehouse,
    spec: HistorySpec,
    deletes: DataFrame,
    run: Run,
    ignore_case: bool = False,
) -> DataFrame:
    """Close deleted records without waiting for a batch. Skip the rewrite if no delete matches an open version."""
    stored = _recover_stored_history(warehouse, spec)
    live = stored.read().filter(~holds(is_closed()))
    if ignore_case:
        live = normalize_keys(live, spec)
        deletes = normalize_keys(deletes, spec)
    with work_area(warehouse.spark):
        # Delete logs mostly contain old entries. The few keys that are still open can usually be broadcast.
        keys_to_close = checkpoint_to_parquet(
            close_deleted(live, deletes, spec, run).select(*spec.key)
        )
        if keys_to_close.isEmpty():
            return warehouse.read(spec.history_table)
        stored.stage_live(restore_keys(apply_deletes(live, keys_to_close, spec, run)))
    stored.retire_closed()
    return _publish_staged_history(stored)


def rollback_history(
    warehouse: Warehouse, spec: HistorySpec, as_of: datetime
) -> DataFrame:
    """Roll back all loads after `as_of`. Raise `ValueError` if that would reopen an archived version.

    Other rewrites are not reverted: compacted versions keep their later token, and erased values stay erased.
    """
    stored = _recover_stored_history(warehouse, spec)
    archive_table = spec.archive_table
    if (
        warehouse.exists(archive_table)
        and not warehouse.read(archive_table)
        .filter(rewrites.is_modified_after(as_of))
        .isEmpty()
    ):
        raise ValueError(
            f"versions that closed after {as_of} have been moved to {archive_table}"
        )
    return warehouse.replace(
        spec.history_table,
        rewrites.roll_back_history(stored.read(), as_of),
        stored.layout,
    )


def compact_history(warehouse: Warehouse, spec: HistorySpec) -> DataFrame:
    """Merge consecutive versions where only the token changed. The result includes a `merged_versions` column."""
    stored = _recover_stored_history(warehouse, spec)
    compacted = checkpoint(rewrites.compact(stored.read(), spec))
    _rewrite_history(stored, compacted.drop("merged_versions"))
    return compacted


def erase_deleted_personal_data(
    warehouse: Warehouse,
    spec: HistorySpec,
    deletes: DataFrame | None,
    pii_columns: Sequence[str],
) -> DataFrame:
    """Set the PII columns of deleted records to null without retaining a backup.

    This covers the history and its archive, dropped-rows and quarantine tables. It does not
    cover pending rows in the landing table or downstream tables derived from the history.
    """
    stored = _recover_stored_history(warehouse, spec)
    with work_area(warehouse.spark):
        deleted_keys = checkpoint_to_parquet(
            rewrites.find_deleted_keys(all_versions(warehouse, spec), deletes, spec)
        )
        erased = rewrites.erase_personal_data(
            stored.read(), deleted_keys, spec, pii_columns
        )
        for table in (
            spec.archive_table,
            dropped_rows_table(spec),
            quarantine_table(spec),
        ):
            warehouse.recover(table)
            if warehouse.exists(table):
                df = warehouse.read(table)
                columns_to_erase = [name for name in pii_columns if name in df.columns]
                warehouse.replace(
                    table,
                    rewrites.erase_personal_data(
                        df, deleted_keys, spec, columns_to_erase
                    ),
                    warehouse.layout(table),
                )
        return _rewrite_history(stored, erased)


def repair_history(warehouse: Warehouse, spec: HistorySpec) -> DataFrame:
    """Rebuild validity intervals and flags. Dropped rows are appended to `<history>_dropped` before publishing."""
    stored = _recover_stored_history(warehouse, spec)
    with work_area(warehouse.spark):
        repaired, dropped = integrity.repair(stored.read(), spec)
        run_concurrently(
            warehouse.spark,
            lambda: require_unique_keys(stored.stage(repaired), spec),
            lambda: append_missing_rows(warehouse, dropped_rows_table(spec), dropped),
        )
    return _publish_staged_history(stored)


def archive_closed_versions(
    warehouse: Warehouse, spec: HistorySpec, cutoff: datetime
) -> DataFrame:
    """Move versions closed before `cutoff` to `<history>_archive`, which is partitioned by month.

    A load rewrites the history but only reads the archive's keys and tokens, so archiving makes loads
    cheaper without changing their results. Versions already archived by an interrupted run are
    skipped, and row counts are reconciled against the archive before any version is removed from the history.
    """
    stored = _recover_stored_history(warehouse, spec)
    history = stored.read()
    with work_area(warehouse.spark):
        retained, to_archive = rewrites.split_off_archive(history, spec, cutoff)
        total_count, live_count, archived_count = run_concurrently(
            warehouse.spark,
            history.count,
            lambda: stored.stage(retained).count(),
            lambda: _append_to_archive(warehouse, spec, to_archive),
        )
    if live_count + archived_count != total_count:
        raise CountMismatchError(
            f"{live_count} live and {archived_count} archived versions don't add up to {total_count}"
        )
    return _publish_staged_history(stored)


def _recover_stored_history(warehouse: Warehouse, spec: HistorySpec) -> StoredHistory:
    recover_history(warehouse, spec)
    return StoredHistory(warehouse, spec)


def _rewrite_history(stored: StoredHistory, versions: DataFrame) -> DataFrame:
    stored.stage(versions)
    return _publish_staged_history(stored)


def _publish_staged_history(stored: StoredHistory) -> DataFrame:
    publish_history(stored.warehouse, stored.spec)
    return stored.warehouse.read(stored.spec.history_table)


def _append_to_archive(
    warehouse: Warehouse, spec: HistorySpec, versions: DataFrame
) -> int:
    """Append versions missing from the archive and return how many of the input versions it now contains."""
    archive_table = spec.archive_table
    join_keys = [rewrites.ARCHIVE_MONTH_COLUMN, *spec.key, c.VALID_FROM]
    if not warehouse.exists(archive_table):
        return warehouse.replace(archive_table, versions, ARCHIVE_LAYOUT).count()
    warehouse.append(
        archive_table,
        versions.join(warehouse.read(archive_table), join_keys, "left_anti"),
        widen=True,
    )
    return versions.join(warehouse.read(archive_table), join_keys, "left_semi").count()
