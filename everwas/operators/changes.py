"""The four change detection checks used by a merge. Each is evaluated per key, and nulls never match.

changed  A stored version is outdated: an incoming row has a different token and a later file time.
seen     An incoming row's token matches a stored version, current or closed.
stale    An incoming row's file time is at or before that of a stored version.
deleted  The key is in a delete log.

No check needs a many-to-many join of incoming rows to versions: one side always has one row per join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.values import holds
from everwas.functions.versions import is_current
from everwas.plans.ordered import top_n_per_key
from everwas.plans.skew import HotKeys, prefilter_lookup, skew_join
from everwas.spec import HistorySpec

MAX_FILE_TIME_COLUMN = "newest_known_dt"

# The latest two distinct tokens per key are enough. At most one can equal the stored token, so if any
# token in a later file differs from it, one of these two does.
_TOP_RANKS = (1, 2)


def cast_keys_to_match(
    df: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Select the key columns of `df`, cast to their types in `target`. A shared log uses one key type for all tables."""
    source_schema = df.schema
    target_schema = target.schema
    columns_to_cast = [
        name
        for name in keys
        if source_schema[name].dataType != target_schema[name].dataType
    ]
    return df.select(
        *[
            (
                F.col(name).try_cast(target_schema[name].dataType)
                if name in columns_to_cast
                else name
            )
            for name in keys
        ]
    )


def summarize_incoming_keys(
    batch: DataFrame, deletes: DataFrame | None, spec: HistorySpec
) -> DataFrame:
    """Return one row per incoming or deleted key, with only the columns needed for change detection.

    Each row has a `_deleted` flag and the key's latest two distinct tokens with their latest file
    times. The token columns are not meaningful for deleted keys.
    """
    column_names = [*spec.key, "_token", "_time", "_deleted"]
    observations = (
        batch.select(*spec.key, spec.token, c.FILE_TIME, F.lit(False))
        .toDF(*column_names)
        .filter("_token IS NOT NULL")
    )
    if deletes is not None:
        observations = observations.union(
            cast_keys_to_match(deletes, batch, spec.key).selectExpr(
                "*", "NULL", "NULL", "true"
            )
        )
    any_deleted = F.expr("bool_or(_deleted) AS _deleted")
    tokens = observations.groupBy(*spec.key, "_token").agg(
        F.expr("max(_time) AS _time"), any_deleted
    )
    sort_order = [F.desc("_deleted"), F.desc("_time"), F.desc("_token")]
    pivot_exprs = [
        f"max(IF(_place = {n}, {name}, NULL)) AS {name}_{n}"
        for n in _TOP_RANKS
        for name in ("_token", "_time")
    ]
    latest_tokens = top_n_per_key(
        tokens, spec.key, sort_order, len(_TOP_RANKS), "_place"
    )
    return latest_tokens.groupBy(*spec.key).agg(any_deleted, *map(F.expr, pivot_exprs))


def is_changed(spec: HistorySpec) -> Column:
    """Return a predicate for versions outdated by any incoming row, not just the latest.

    The versions must already be joined to the output of `summarize_incoming_keys`.
    """
    return F.expr(
        " OR ".join(
            f"_token_{n} <> `{spec.token}` AND _time_{n} > {c.FILE_TIME}"
            for n in _TOP_RANKS
        )
    )


def get_latest_file_times(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the latest file time per key as `newest_known_dt`."""
    return df.groupBy(*spec.key).agg(F.max(c.FILE_TIME).alias(MAX_FILE_TIME_COLUMN))


def detect_changes(
    history: DataFrame, batch: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the current versions that are outdated by the batch."""
    joined = skew_join(
        history.filter(is_current()),
        summarize_incoming_keys(batch, None, spec),
        spec.key,
        "inner",
    )
    return joined.filter(is_changed(spec)).select(*history.columns)


def mark_seen(df: DataFrame, history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add `is_seen`, which is true if the row's key and token already exist in the history."""
    version_key = [*spec.key, spec.token]
    return _flag_matching_keys(
        df,
        prefilter_lookup(df, history, version_key),
        HotKeys.find(df, version_key),
        "is_seen",
    )


def mark_stale(
    df: DataFrame, history: DataFrame, spec: HistorySpec, hot_keys: HotKeys
) -> DataFrame:
    """Add `is_stale` and `newest_known_dt`, the latest stored file time that the row was compared against."""
    joined = hot_keys.join(
        df, get_latest_file_times(prefilter_lookup(df, history, spec.key), spec)
    )
    return joined.withColumn(
        "is_stale", holds(F.col(c.FILE_TIME) <= F.col(MAX_FILE_TIME_COLUMN))
    )


def mark_deleted(
    df: DataFrame,
    deletes: DataFrame | None,
    hot_keys: HotKeys,
    flag_column: str = "is_deleted",
) -> DataFrame:
    """Flag rows whose key is in `deletes`. Pass None if the table has no deletes."""
    return (
        df.withColumn(flag_column, F.lit(False))
        if deletes is None
        else _flag_matching_keys(df, deletes, hot_keys, flag_column)
    )


def drop_seen_versions(
    df: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Drop incoming rows whose key and token already exist in the history."""
    return mark_seen(df, history, spec).filter("NOT is_seen").select(*df.columns)


def drop_stale_arrivals(
    df: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Drop incoming rows whose file time is at or before the latest stored file time for their key."""
    return (
        mark_stale(df, history, spec, HotKeys.find(df, spec.key))
        .filter("NOT is_stale")
        .select(*df.columns)
    )


def drop_seen_or_stale(
    latest_rows: DataFrame, history: DataFrame, spec: HistorySpec, hot_keys: HotKeys
) -> DataFrame:
    """Drop seen or stale rows from a DataFrame with one row per key.

    Both checks share one anti join, unless the history has `hot_keys` and must be aggregated first.
    """
    no_hot_keys = HotKeys(spec.key)
    version_key = [*spec.key, spec.token]
    if hot_keys:
        non_stale = (
            mark_stale(latest_rows, history, spec, no_hot_keys)
            .filter("NOT is_stale")
            .drop("is_stale", MAX_FILE_TIME_COLUMN)
        )
        return HotKeys(version_key).join(
            non_stale, history.select(*version_key).distinct(), "left_anti"
        )
    stored_versions = history.select(*version_key, c.FILE_TIME).toDF(
        *spec.key, "_token", "_time"
    )
    return no_hot_keys.join(
        latest_rows,
        stored_versions,
        "left_anti",
        F.expr(f"_token = `{spec.token}` OR _time >= {c.FILE_TIME}"),
    )


def drop_deleted_keys(
    df: DataFrame, deletes: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Drop rows whose key is in `deletes`."""
    return skew_join(
        df, cast_keys_to_match(deletes, df, spec.key).distinct(), spec.key, "left_anti"
    )


def screen_arrivals(
    batch: DataFrame, history: DataFrame, deletes: DataFrame | None, spec: HistorySpec
) -> DataFrame:
    """Add `is_seen`, `is_stale` and `is_deleted` to each incoming row, plus `passes` (true if all are false)."""
    hot_keys = HotKeys.find(batch, spec.key)
    with_seen_flag = mark_seen(batch, history, spec)
    flagged = mark_deleted(
        mark_stale(
            with_seen_flag, prefilter_lookup(batch, history, spec.key), spec, hot_keys
        ),
        deletes,
        hot_keys,
    )
    return flagged.drop(MAX_FILE_TIME_COLUMN).withColumn(
        "passes", F.expr("NOT (is_seen OR is_stale OR is_deleted)")
    )


def _flag_matching_keys(
    df: DataFrame, lookup: DataFrame, hot_keys: HotKeys, flag_column: str
) -> DataFrame:
    lookup_keys = (
        cast_keys_to_match(lookup, df, hot_keys.keys)
        .distinct()
        .withColumn(flag_column, F.lit(True))
    )
    return hot_keys.join(df, lookup_keys).withColumn(flag_column, holds(flag_column))
