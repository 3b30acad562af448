"""Jobs that maintain the dimension, fact and summary tables derived from history tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas.errors import CountMismatchError
from everwas.operators.dimensions import assign_surrogate_keys
from everwas.operators.facts import advance_summary, summarize_as_of
from everwas.session import run_concurrently
from everwas.sources.warehouse import Warehouse
from everwas.spec import HistorySpec

KEY_OFFSET_PROPERTY = "everwas.dimension.numberedAbove"
SUMMARY_AS_OF_PROPERTY = "everwas.summary.standsFor"


def store_dimension(
    warehouse: Warehouse, table: str, df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Overwrite a dimension with `build_dimension_rows` output, keyed by `<source table>_sk`, and return it.

    Facts reference these surrogate keys, so a row with the same business key and start time keeps its
    surrogate key. Keys of removed rows (e.g. after a rollback) are never reused.
    """
    sk_column = f"{spec.table}_sk"
    warehouse.recover(table)
    existing_df, key_offset = None, 0
    if warehouse.exists(table):
        existing_df = warehouse.read(table)
        max_existing_key = existing_df.agg(F.max(sk_column)).first()[0] or 0
        key_offset = max(
            max_existing_key, int(warehouse.notes(table).get(KEY_OFFSET_PROPERTY, 0))
        )
    keyed_df = assign_surrogate_keys(
        df, [*spec.key, "valid_from_dt"], sk_column, existing_df, key_offset
    )
    return warehouse.replace(
        table, keyed_df, notes={KEY_OFFSET_PROPERTY: str(key_offset)}
    )


def store_fact(
    warehouse: Warehouse, table: str, facts: DataFrame, source: DataFrame, amount: str
) -> DataFrame:
    """Overwrite a fact table only if its row count and total `amount` reconcile with `source`."""
    warehouse.recover(table)
    totals = F.count("*").alias("rows"), F.sum(
        F.col(amount).cast("decimal(38,6)")
    ).alias("amount")
    expected, actual = run_concurrently(
        warehouse.spark,
        source.agg(*totals).first,
        lambda: warehouse.stage(table, facts).agg(*totals).first(),
    )
    if actual != expected:
        raise CountMismatchError(
            f"{table} would hold {actual}, but its source has {expected}"
        )
    warehouse.publish(table)
    return warehouse.read(table)


def refresh_summary(
    warehouse: Warehouse,
    table: str,
    history: DataFrame,
    group_by: Sequence[str],
    measures: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Refresh a summary table to `as_of` and return it. Subsequent loads must have a run time after `as_of`.

    The first call builds the full summary. Later calls are incremental, reading only versions that started or
    ended since the as-of time in the table properties. Repeating a call with the same `as_of` is a no-op.
    """
    warehouse.recover(table)
    if not warehouse.exists(table):
        summary = summarize_as_of(history, group_by, measures, as_of)
    elif (
        previous_as_of := datetime.fromisoformat(
            warehouse.notes(table)[SUMMARY_AS_OF_PROPERTY]
        )
    ) != as_of:
        summary = advance_summary(
            warehouse.read(table), history, group_by, measures, previous_as_of, as_of
        )
    else:
        return warehouse.read(table)
    return warehouse.replace(
        table, summary, notes={SUMMARY_AS_OF_PROPERTY: as_of.isoformat()}
    )
