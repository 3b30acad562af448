"""Audit counts for incoming rows, and the two validation checks that a merged history must pass.

Labels are derived from the candidate history, independently of the merge logic, and there is no
default label. A row that the merge mishandled therefore gets either no label or two, which makes
row count reconciliation fail.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.times import timestamp_ntz_lit
from everwas.functions.values import any_null, holds, names_where, total
from everwas.functions.versions import is_current
from everwas.operators.arrivals import RANK_COLUMN, latest_per_key, rank_arrivals
from everwas.operators.changes import mark_deleted
from everwas.operators.collation import restore_keys
from everwas.plans.ordered import top_n_per_key
from everwas.plans.scratch import checkpoint_to_parquet, checkpoint_if_large
from everwas.plans.skew import HotKeys, join_null_safe
from everwas.spec import HistorySpec, Run

# Lineage columns used to group the counts, mapped to their names in the audit log.
_LOG_COLUMN_MAPPING = {
    c.FILE_NAME: "dest_file_name",
    c.ENVIRONMENT: "environment_name",
    c.SOURCE_TABLE: "table_name",
    c.SOURCE_SYSTEM: "source_system_name",
}


def classify_arrivals(
    batch: DataFrame,
    candidate: DataFrame,
    deletes: DataFrame | None,
    spec: HistorySpec,
    run: Run,
) -> DataFrame:
    """Return each incoming row with its `key_sequence_num`, once per applicable label (`count_desc`).

    The latest row per key is new if this run wrote the key's current version, unchanged if another
    run did, and deleted if the key is in `deletes`. All other rows are duplicates.
    """
    ranked = checkpoint_if_large(rank_arrivals(batch, spec))
    duplicates = ranked.filter(F.col(RANK_COLUMN) > 1).withColumn(
        c.COUNT_LABEL, F.lit(c.DUPLICATE)
    )
    latest_rows = _add_audit_labels(
        ranked.filter(F.col(RANK_COLUMN) == 1), candidate, deletes, spec, run
    )
    return latest_rows.select(
        *ranked.columns, F.explode("_labels").alias(c.COUNT_LABEL)
    ).unionByName(duplicates)


def count_load(
    batch: DataFrame,
    candidate: DataFrame,
    deletes: DataFrame | None,
    spec: HistorySpec,
    run: Run,
    latest_rows: DataFrame | None = None,
) -> DataFrame:
    """Build the run's audit log entries: incoming row counts per file and label.

    Equivalent to counting the output of `classify_arrivals`, but without ranking: a file's duplicate count
    is its total rows minus its latest-per-key rows. Pass `latest_rows` if those are already materialized.
    """
    latest_rows = _add_audit_labels(
        latest_per_key(batch, spec) if latest_rows is None else latest_rows,
        candidate,
        deletes,
        spec,
        run,
    )
    latest_counts = (
        restore_keys(latest_rows)
        .select(
            *_LOG_COLUMN_MAPPING,
            F.explode(F.array_append("_labels", c.DUPLICATE)).alias(c.COUNT_LABEL),
        )
        .withColumn(
            "_rows", F.when(F.col(c.COUNT_LABEL) == c.DUPLICATE, -1).otherwise(1)
        )
    )
    batch_counts = restore_keys(batch).select(
        *_LOG_COLUMN_MAPPING,
        F.lit(c.DUPLICATE).alias(c.COUNT_LABEL),
        F.lit(1).alias("_rows"),
    )
    counts = (
        latest_counts.unionByName(batch_counts)
        .groupBy(*_LOG_COLUMN_MAPPING, c.COUNT_LABEL)
        .agg(F.sum("_rows").alias("total_rows"))
    )
    return counts.filter("total_rows > 0").select(
        F.lit(run.batch_id).alias("batch_id"),
        *[
            F.col(name).alias(log_name)
            for name, log_name in _LOG_COLUMN_MAPPING.items()
        ],
        c.COUNT_LABEL,
        "total_rows",
        timestamp_ntz_lit(run.time).alias(c.INSERTED_AT),
        F.lit(run.run_id).cast("string").alias(c.INSERTED_BY),
        F.lit(run.parent_run_id).cast("string").alias("parent_pipeline_run_id"),
    )


def drop_logged_counts(counts: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Drop counts that are already in the audit log for the same batch, file and label."""
    join_keys = ["batch_id", *_LOG_COLUMN_MAPPING.values(), c.COUNT_LABEL]
    return join_null_safe(counts, audit_log.select(*join_keys), join_keys, "left_anti")


def duplicate_current_keys(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return keys with multiple current versions, and their counts. Empty if the check passes."""
    current_counts = (
        history.filter(is_current())
        .groupBy(*spec.key)
        .agg(F.count("*").alias("current_rows"))
    )
    return current_counts.filter("current_rows > 1")


def reconcile_counts(batch: DataFrame, audit_log: DataFrame, run: Run) -> DataFrame:
    """Return incoming files whose row count differs from this run's logged count. Empty if the check passes."""
    incoming_counts = batch.select(c.FILE_NAME, F.lit(1).alias("landed_rows"))
    logged_counts = audit_log.filter(F.col("batch_id") == run.batch_id).select(
        F.col("dest_file_name").alias(c.FILE_NAME),
        F.col("total_rows").alias("logged_rows"),
    )
    return (
        incoming_counts.unionByName(logged_counts, allowMissingColumns=True)
        .groupBy(c.FILE_NAME)
        .agg(
            total("landed_rows").alias("landed_rows"),
            total("logged_rows").alias("logged_rows"),
        )
        .filter("landed_rows > 0 AND landed_rows <> logged_rows")
    )


def diagnose_blocked_keys(
    batch: DataFrame,
    history: DataFrame,
    candidate: DataFrame,
    deletes: DataFrame | None,
    spec: HistorySpec,
) -> DataFrame:
    """Return the incoming keys that fail load validation, each with its latest token, file name and a `cause`.

    null_key              A key column is null, so the key never matches in a join.
    several_current       A version was inserted without closing the old one, or two were already current.
    only_closed_versions  The record is not deleted, but all its versions are closed and none was inserted.
    closed_by_loser       A superseded row closed the current version, whose token matches the latest row.
    old_version_returned  The current version was closed, but the latest row is already seen or stale.
    """
    key = spec.key
    latest_row = F.max(F.struct(c.FILE_TIME, spec.token, c.FILE_NAME)).alias("_winner")
    incoming = (
        batch.groupBy(*key)
        .agg(F.count("*").alias("landed_rows"), latest_row)
        .select(*key, "landed_rows", "_winner.*")
    )
    counts_after_merge = (
        candidate.filter(is_current())
        .groupBy(*key)
        .agg(F.count("*").alias("_current_after"))
    )
    current_before_merge = history.filter(is_current())
    blocked_keys = (
        mark_deleted(incoming, deletes, HotKeys(key), "_deleted")
        .join(counts_after_merge, key, "left")
        .filter("_current_after > 1 OR (_current_after IS NULL AND NOT _deleted)")
        .join(
            current_before_merge.select(
                *key, F.lit(True).alias("_had_current")
            ).distinct(),
            key,
            "left",
        )
        .join(
            current_before_merge.select(
                *key, spec.token, F.lit(True).alias("_was_current")
            ).distinct(),
            [*key, spec.token],
            "left",
        )
    )
    cause = (
        F.when(any_null(key), "null_key")
        .when(F.col("_current_after") > 1, "several_current")
        .when(~holds("_had_current"), "only_closed_versions")
        .when(F.col("_was_current"), "closed_by_loser")
        .otherwise("old_version_returned")
    )
    return blocked_keys.select(
        *key,
        cause.alias("cause"),
        "landed_rows",
        F.col(spec.token).alias(f"winner_{spec.token}"),
        F.col(c.FILE_NAME).alias("winner_file_name"),
    )


def audit_sample(
    classified: DataFrame, spec: HistorySpec, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `size` rows per file and label from `classify_arrivals`, to check against the source.

    Rows are selected by a hash of their key and rank, so identical rows are sampled independently
    and the same batch yields the same sample regardless of row order.
    """
    stratum_columns = [c.FILE_NAME, c.COUNT_LABEL]
    population = checkpoint_to_parquet(
        classified.select(*stratum_columns, *spec.key, spec.token, RANK_COLUMN)
    )
    sample_hash = F.xxhash64(F.lit(seed), *spec.key, RANK_COLUMN)
    sampled = top_n_per_key(
        population,
        stratum_columns,
        [sample_hash, *spec.key, RANK_COLUMN],
        size,
        "sample_no",
    )
    stratum_sizes = population.groupBy(*stratum_columns).agg(
        F.count("*").alias("stratum_rows")
    )
    return join_null_safe(sampled, stratum_sizes, stratum_columns, "inner").select(
        *stratum_columns, "sample_no", "stratum_rows", *spec.key, spec.token
    )


def _add_audit_labels(
    latest_rows: DataFrame,
    candidate: DataFrame,
    deletes: DataFrame | None,
    spec: HistorySpec,
    run: Run,
) -> DataFrame:
    updated_by_run = F.col(c.UPDATED_AT) == timestamp_ntz_lit(run.time)
    current_flags = (
        candidate.filter(is_current())
        .groupBy(*spec.key)
        .agg(
            F.bool_or(updated_by_run).alias("_new"),
            F.bool_or(~updated_by_run).alias("_unchanged"),
        )
    )
    labels = names_where(
        {
            c.NEW_ROW: F.col("_new"),
            c.NO_CHANGE: F.col("_unchanged"),
            c.DELETED_ROW: F.col("_deleted"),
        }
    )
    flagged = mark_deleted(
        latest_rows.join(current_flags, spec.key, "left"),
        deletes,
        HotKeys(spec.key),
        "_deleted",
    )
    return flagged.select(*latest_rows.columns, labels.alias("_labels"))
