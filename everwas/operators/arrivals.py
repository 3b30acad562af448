"""Rank and deduplicate incoming rows by key. A batch spans many files, so keys can repeat."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.values import any_null, to_orderable_columns
from everwas.operators.changes import mark_seen
from everwas.plans.ordered import OrderedWindow, first_non_null, first_per_key, position
from everwas.plans.scratch import checkpoint_if_large
from everwas.plans.sizes import should_prefilter
from everwas.plans.skew import join_null_safe
from everwas.spec import HistorySpec

RANK_COLUMN = "key_sequence_num"


def latest_first_order(df: DataFrame, spec: HistorySpec) -> list[Column]:
    """Return the sort order for ranking rows within a key: file time descending, nulls last.

    Ties are broken by token, file name, extract run and then all remaining columns, so the ranking is
    deterministic regardless of partitioning or task retries.
    """
    sort_columns = [
        name
        for name in (c.FILE_TIME, spec.token, c.FILE_NAME, c.EXTRACT_RUN)
        if name in df.columns
    ]
    remaining_columns = [
        name for name in df.columns if name not in (*sort_columns, *spec.key)
    ]
    return [
        F.desc(column)
        for column in to_orderable_columns(df, sort_columns + remaining_columns)
    ]


def rank_arrivals(batch: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add `key_sequence_num`, each incoming row's 1-based rank within its key, latest first."""
    ranked = (
        OrderedWindow.of(batch, spec.key, latest_first_order(batch, spec))
        .add(**{RANK_COLUMN: position()})
        .rows
    )
    return ranked.withColumn(RANK_COLUMN, F.col(RANK_COLUMN).cast("int"))


def latest_per_key(batch: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the latest incoming row per key. Only this row is eligible to become a new version."""
    return first_per_key(batch, spec.key, latest_first_order(batch, spec))


def upsert_latest(target: DataFrame, batch: DataFrame, spec: HistorySpec) -> DataFrame:
    """Upsert a batch into a latest-row-per-key table, ranking existing and incoming rows together.

    If the batch's keys can be broadcast, target rows with other keys pass through without a shuffle.
    """
    if not should_prefilter(target, batch, spec.key):
        return latest_per_key(target.unionByName(batch), spec)
    batch_keys = batch.select(*spec.key).distinct()
    candidates = join_null_safe(target, batch_keys, spec.key, "left_semi").unionByName(
        batch
    )
    return join_null_safe(target, batch_keys, spec.key, "left_anti").unionByName(
        latest_per_key(candidates, spec)
    )


def superseded_rows(
    batch: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the incoming rows dropped by deduplication, with the latest row's token and a `fate` column.

    `fate` is `same_as_winner`, `already_stored` or `lost`. A `lost` row is a version that existed in
    the source but will never reach the history, because a load keeps only one version per key.
    """
    latest_token_column = f"winner_{spec.token}"
    output_columns = [spec.token, c.FILE_NAME, c.FILE_TIME]
    incoming = batch.select(*spec.key, *output_columns)
    superseded = (
        OrderedWindow.of(incoming, spec.key, latest_first_order(incoming, spec))
        .add(
            **{
                RANK_COLUMN: position(),
                latest_token_column: first_non_null(F.struct(spec.token)),
            }
        )
        .rows.filter(F.col(RANK_COLUMN) > 1)
        .withColumn(latest_token_column, F.col(latest_token_column)[spec.token])
    )
    outcome = (
        F.when(F.col(spec.token) == F.col(latest_token_column), "same_as_winner")
        .when(F.col("is_seen"), "already_stored")
        .otherwise("lost")
    )
    return mark_seen(checkpoint_if_large(superseded), history, spec).select(
        *spec.key,
        F.col(RANK_COLUMN).cast("int"),
        *output_columns,
        latest_token_column,
        outcome.alias("fate"),
    )


def is_incomplete(spec: HistorySpec) -> Column:
    """Return a predicate for rows that cannot be compared because a key column, token or file time is null."""
    return any_null([*spec.key, spec.token, c.FILE_TIME])
