"""Read-only preflight checks that determine whether a table can be loaded."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.errors import (
    BadFlagsError,
    MissingHistoryError,
    OldRunTimeError,
    SchemaMismatchError,
)
from everwas.functions.times import timestamp_ntz_lit
from everwas.functions.versions import has_invalid_current_flag
from everwas.operators.schema import detect_schema_drift
from everwas.sources.tables import TableSource
from everwas.spec import HistorySpec, Run

_DEFAULT_STATS_SQL = """
    SELECT 0L AS landed_rows, 0L AS landed_files, BIGINT(NULL) AS history_rows, BIGINT(NULL) AS bad_flag_rows,
           CAST(NULL AS TIMESTAMP_NTZ) AS last_update_dt
"""


def run_preflight_checks(
    tables: TableSource, specs: Sequence[HistorySpec], run_time: datetime
) -> DataFrame:
    """Return one row per table with its row and file counts and the `verdict` for a load at `run_time`.

    The verdict is the first match among `missing_history`, `schema_mismatch`, `bad_flags` and
    `old_run_time` (the load is rejected); `empty` (the load is skipped); and `ready`.
    """
    return reduce(
        DataFrame.unionByName, [_check_table(tables, spec, run_time) for spec in specs]
    )


def require_loadable(history: DataFrame, spec: HistorySpec, run: Run) -> None:
    """Raise if the history has invalid current flags or was updated at or after the run time.

    A merge drops versions that are neither current nor closed. A run's versions are identified by its
    timestamp, so a stale run time would mislabel rows and close versions before their start time.
    """
    stats = _compute_history_stats(history).first()
    if stats.bad_flag_rows:
        raise BadFlagsError(
            f"{stats.bad_flag_rows} versions of {spec.history_table} are neither current nor closed"
        )
    if stats.last_update_dt is not None and stats.last_update_dt >= run.time:
        raise OldRunTimeError(
            f"{spec.history_table} was updated at {stats.last_update_dt}, not before {run.time}"
        )


def _compute_history_stats(history: DataFrame) -> DataFrame:
    return history.agg(
        F.count("*").alias("history_rows"),
        F.count_if(has_invalid_current_flag()).alias("bad_flag_rows"),
        F.max(c.UPDATED_AT).alias("last_update_dt"),
    )


def _check_table(
    tables: TableSource, spec: HistorySpec, run_time: datetime
) -> DataFrame:
    batch = (
        tables.read(spec.landing_table) if tables.exists(spec.landing_table) else None
    )
    history = (
        tables.read(spec.history_table) if tables.exists(spec.history_table) else None
    )
    has_schema_drift = (
        batch is not None
        and history is not None
        and bool(detect_schema_drift(batch, history, spec))
    )

    stats = tables.spark.sql(_DEFAULT_STATS_SQL)
    if batch is not None and c.FILE_NAME in batch.columns:
        landing_stats = batch.agg(
            F.count("*").alias("landed_rows"),
            F.countDistinct(c.FILE_NAME).alias("landed_files"),
        )
        stats = stats.unionByName(landing_stats, allowMissingColumns=True)
    if history is not None and set(c.CONTROL_COLUMNS) <= set(history.columns):
        stats = stats.unionByName(
            _compute_history_stats(history), allowMissingColumns=True
        )

    verdict = (
        F.when(F.lit(history is None), MissingHistoryError.outcome)
        .when(
            F.lit(has_schema_drift) | F.isnull("history_rows"),
            SchemaMismatchError.outcome,
        )
        .when(F.col("bad_flag_rows") > 0, BadFlagsError.outcome)
        .when(
            F.col("last_update_dt") >= timestamp_ntz_lit(run_time),
            OldRunTimeError.outcome,
        )
        .when(F.col("landed_rows") == 0, "empty")
        .otherwise("ready")
    )
    merged_stats = stats.agg(*[F.max(name).alias(name) for name in stats.columns])
    return merged_stats.select(
        F.lit(spec.table).alias("table_name"), "*", verdict.alias("verdict")
    )
