"""Match string keys like a warehouse with a case-insensitive collation, where `East` equals `east `.

Operators compare keys exactly. `normalize_keys` replaces each string key column with its normalized
form and keeps the original value in a payload column; `restore_keys` restores it in the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from everwas import columns as c
from everwas.functions.text import fold_case
from everwas.operators.deletes import (
    SYNC_TABLE_COLUMN,
    TABLE_NAME_COLUMN,
    DeleteLogs,
    deleted_keys,
)
from everwas.operators.merge import merge_history
from everwas.spec import HistorySpec, Run

_ORIGINAL_KEY_PREFIX = "_spelt_"


def normalize_keys(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Normalize string key columns, keeping the original values in prefixed columns."""
    string_keys = [
        name for name in spec.key if isinstance(df.schema[name].dataType, StringType)
    ]
    renamed = df.withColumnsRenamed(
        {name: _ORIGINAL_KEY_PREFIX + name for name in string_keys}
    )
    return renamed.withColumns(
        {name: fold_case(_ORIGINAL_KEY_PREFIX + name) for name in string_keys}
    )


def restore_keys(df: DataFrame) -> DataFrame:
    """Restore the original key values saved by `normalize_keys`. No-op if the keys were not normalized."""
    column_mapping = {
        name: name.removeprefix(_ORIGINAL_KEY_PREFIX)
        for name in df.columns
        if name.startswith(_ORIGINAL_KEY_PREFIX)
    }
    return (
        df.drop(*column_mapping.values()).withColumnsRenamed(column_mapping)
        if column_mapping
        else df
    )


def collect_collated_deletes(logs: DeleteLogs, spec: HistorySpec) -> DataFrame:
    """Return one table's deletes, ignoring case and trailing spaces in table and environment names."""

    def normalize_log(log: DataFrame, *table_columns: str) -> DataFrame:
        target_table = fold_case(F.lit(spec.table))
        table_name_exprs = {
            name: F.when(fold_case(name) == target_table, spec.table)
            for name in table_columns
        }
        return log.withColumns(
            {c.ENVIRONMENT: fold_case(c.ENVIRONMENT), **table_name_exprs}
        )

    normalized_logs = DeleteLogs(
        normalize_log(logs.id_log),
        normalize_log(logs.table_ids, TABLE_NAME_COLUMN),
        normalize_log(logs.sync_log, SYNC_TABLE_COLUMN),
    )
    return deleted_keys(normalized_logs, spec)


def merge_collated(
    history: DataFrame,
    batch: DataFrame,
    deletes: DataFrame | None,
    spec: HistorySpec,
    run: Run,
) -> DataFrame:
    """Run `merge_history`, treating keys that are equal after normalization as the same record."""
    deletes = None if deletes is None else normalize_keys(deletes, spec)
    return restore_keys(
        merge_history(
            normalize_keys(history, spec),
            normalize_keys(batch, spec),
            deletes,
            spec,
            run,
        )
    )
