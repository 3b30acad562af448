"""SCD Type 2 merge of a landed batch and deleted keys into the stored history.

- A current version is closed if its key is deleted or, failing that, if any incoming row changes it.
- The latest incoming row per key opens a version unless it is already seen, stale or deleted.
- All other current or closed versions are carried over unchanged.

Closing and opening are decided independently, so bad data can leave a key with two current versions or none.
That is checked in `everwas.operators.audit`, not here.

Closed versions, the bulk of a history, pass straight from scan to sink. Only their key, token and
file time take part in a join.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.times import timestamp_ntz_lit
from everwas.functions.versions import is_closed, is_current
from everwas.operators.arrivals import latest_per_key
from everwas.operators.changes import (
    drop_seen_or_stale,
    is_changed,
    summarize_incoming_keys,
    cast_keys_to_match,
    mark_deleted,
)
from everwas.plans.skew import HotKeys, prefilter_lookup, skew_join
from everwas.spec import HistorySpec, Run


def merge_history(
    history: DataFrame,
    batch: DataFrame,
    deletes: DataFrame | None,
    spec: HistorySpec,
    run: Run,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Return the full merged history, with the same columns as the stored history.

    Closed versions in `archive` are excluded from the result, but still used to detect seen or stale rows.
    """
    return carry_closed(history).unionByName(
        merge_current_versions(history, batch, deletes, spec, run, archive)
    )


def merge_current_versions(
    history: DataFrame,
    batch: DataFrame,
    deletes: DataFrame | None,
    spec: HistorySpec,
    run: Run,
    archive: DataFrame | None = None,
    latest_rows: DataFrame | None = None,
) -> DataFrame:
    """Return the merged history without previously closed versions. Pass the batch's `latest_rows` if materialized."""
    plan = _MergePlan(history, batch, deletes, spec, archive)
    return _close_versions(plan.judged, spec, run).unionByName(
        plan.opened(run, latest_rows)
    )


def merge_change_set(
    history: DataFrame,
    batch: DataFrame,
    deletes: DataFrame | None,
    spec: HistorySpec,
    run: Run,
) -> DataFrame:
    """Return only the versions that the merge opens or closes, to be upserted by key and start time."""
    plan = _MergePlan(history, batch, deletes, spec)
    return _close_versions(
        plan.judged.filter("_closed_by IS NOT NULL"), spec, run
    ).unionByName(plan.opened(run))


def carry_closed(history: DataFrame) -> DataFrame:
    """Return the previously closed versions, which a merge never modifies."""
    return history.filter(is_closed())


def carry_current(
    history: DataFrame, batch: DataFrame, deletes: DataFrame | None, spec: HistorySpec
) -> DataFrame:
    """Return the current versions that are neither changed nor deleted."""
    return (
        _MergePlan(history, batch, deletes, spec)
        .judged.filter("_closed_by IS NULL")
        .drop("_closed_by")
    )


def open_versions(
    history: DataFrame,
    batch: DataFrame,
    deletes: DataFrame | None,
    spec: HistorySpec,
    run: Run,
) -> DataFrame:
    """Return the new current versions for both inserted and updated records."""
    return _MergePlan(history, batch, deletes, spec).opened(run)


def close_updated(
    history: DataFrame,
    batch: DataFrame,
    deletes: DataFrame | None,
    spec: HistorySpec,
    run: Run,
) -> DataFrame:
    """Close and return the current versions of updated records."""
    flagged = _MergePlan(history, batch, deletes, spec).judged
    return _close_versions(
        flagged.filter(F.col("_closed_by") == c.UPDATE_OPERATION), spec, run
    )


def close_deleted(
    history: DataFrame, deletes: DataFrame, spec: HistorySpec, run: Run
) -> DataFrame:
    """Close and return the current versions of deleted records. No tombstone row is added."""
    deleted_keys = cast_keys_to_match(deletes, history, spec.key).distinct()
    versions_to_close = skew_join(
        history.filter(is_current()), deleted_keys, spec.key, "left_semi"
    )
    return _close_versions(
        versions_to_close.withColumn("_closed_by", F.lit(c.DELETE_OPERATION)), spec, run
    )


def apply_deletes(
    history: DataFrame, deletes: DataFrame, spec: HistorySpec, run: Run
) -> DataFrame:
    """Return the full history with the current versions of deleted keys closed and all other rows unchanged."""
    current = history.filter(is_current())
    marked = mark_deleted(current, deletes, HotKeys.find(current, spec.key), "_deleted")
    flagged = marked.select(
        *history.columns,
        F.when(F.col("_deleted"), c.DELETE_OPERATION).alias("_closed_by")
    )
    return history.filter(~F.col(c.IS_CURRENT).eqNullSafe(1)).unionByName(
        _close_versions(flagged, spec, run)
    )


def open_version_columns(opened_at: Column) -> dict[str, Column]:
    """Return the control column values for a version inserted at `opened_at` that is still current."""
    return {
        c.VALID_TO: timestamp_ntz_lit(c.OPEN_END),
        c.IS_CURRENT: F.lit(1),
        c.IS_DELETED: F.lit(0),
        c.UPDATED_AT: opened_at,
        c.UPDATED_BY: F.lit(c.INSERT_OPERATION),
    }


@dataclass(frozen=True)
class _MergePlan:
    """The parts of the query plan shared by the branches of a merge."""

    history: DataFrame
    batch: DataFrame
    deletes: DataFrame | None
    spec: HistorySpec
    archive: DataFrame | None = None

    @cached_property
    def tokens(self) -> DataFrame:
        """The key, token and file time of every version, including archived ones."""
        token_cols = [*self.spec.key, self.spec.token, c.FILE_TIME]
        history_tokens = self.history.select(*token_cols)
        return (
            history_tokens
            if self.archive is None
            else history_tokens.union(self.archive.select(*token_cols))
        )

    @cached_property
    def hot(self) -> HotKeys:
        return HotKeys.find(self.tokens, self.spec.key)

    @property
    def judged(self) -> DataFrame:
        """The current versions with the closing operation in `_closed_by`, or null if they stay open."""
        current = self.history.filter(is_current())
        # Recompute hot keys: even a heavily skewed key has only one current version, unless the history is corrupt.
        hot_keys = HotKeys.find(current, self.spec.key) if self.hot else self.hot
        joined = hot_keys.join(
            current, summarize_incoming_keys(self.batch, self.deletes, self.spec)
        )
        closed_by = F.when(F.col("_deleted"), c.DELETE_OPERATION).when(
            is_changed(self.spec), c.UPDATE_OPERATION
        )
        return joined.withColumn("_closed_by", closed_by).drop(
            *joined.columns[len(self.history.columns) :]
        )

    def opened(self, run: Run, latest_rows: DataFrame | None = None) -> DataFrame:
        join_key = self.spec.key
        latest_rows = (
            latest_per_key(self.batch, self.spec)
            if latest_rows is None
            else latest_rows
        )
        latest_rows = drop_seen_or_stale(
            latest_rows,
            prefilter_lookup(self.batch, self.tokens, join_key),
            self.spec,
            self.hot,
        )
        if self.deletes is not None:
            latest_rows = latest_rows.join(
                cast_keys_to_match(self.deletes, latest_rows, join_key).distinct(),
                join_key,
                "left_anti",
            )
        run_time = timestamp_ntz_lit(run.time)
        control_values = {
            c.VALID_FROM: run_time,
            c.INSERTED_AT: run_time,
            c.INSERTED_BY: F.col(c.EXTRACT_RUN).cast("string"),
        }
        return latest_rows.withColumns(
            control_values | open_version_columns(run_time)
        ).select(*self.history.columns)


def _close_versions(flagged: DataFrame, spec: HistorySpec, run: Run) -> DataFrame:
    closed_by = F.col("_closed_by")
    closed_values = {
        c.VALID_TO: timestamp_ntz_lit(run.time - spec.close_gap),
        c.IS_CURRENT: F.lit(0),
        c.IS_DELETED: (closed_by == c.DELETE_OPERATION).cast("int"),
        c.UPDATED_AT: timestamp_ntz_lit(run.time),
        c.UPDATED_BY: closed_by,
    }
    stays_open = closed_by.isNull()
    control_values = {
        name: F.when(stays_open, F.col(name)).otherwise(value)
        for name, value in closed_values.items()
    }
    return flagged.withColumns(control_values).drop("_closed_by")
