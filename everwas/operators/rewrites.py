"""Full-history rewrites for maintenance. `everwas.jobs.maintenance` publishes the results."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.times import timestamp_ntz_lit, truncate_to_month
from everwas.functions.values import holds
from everwas.functions.versions import is_closed_by_delete, is_closed
from everwas.operators.changes import cast_keys_to_match, mark_deleted
from everwas.operators.merge import open_version_columns
from everwas.plans.ordered import collapse_consecutive_rows
from everwas.plans.scratch import checkpoint_to_parquet
from everwas.plans.skew import HotKeys, skew_join
from everwas.spec import HistorySpec

ARCHIVE_MONTH_COLUMN = "archive_month"


def is_modified_after(cutoff: datetime) -> Column:
    """Return whether the version was opened or closed by a load after `cutoff`."""
    return F.col(c.UPDATED_AT) > timestamp_ntz_lit(cutoff)


def roll_back_history(history: DataFrame, as_of: datetime) -> DataFrame:
    """Roll the history back to `as_of` without a shuffle, dropping later versions and reopening those closed later."""
    closed_later = is_modified_after(as_of)
    restored_values = {
        name: F.when(closed_later, value).otherwise(F.col(name))
        for name, value in open_version_columns(F.col(c.VALID_FROM)).items()
    }
    return history.filter(
        (F.col(c.VALID_FROM) <= timestamp_ntz_lit(as_of)) | F.isnull(c.VALID_FROM)
    ).withColumns(restored_values)


def compact(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Collapse consecutive versions with identical attributes into one, counting them in `merged_versions`.

    The last version's token and file time are kept, so redelivered files of collapsed versions are still stale.
    """
    collapsed = collapse_consecutive_rows(
        history,
        spec.key,
        c.VALID_FROM,
        spec.attributes(history.columns),
        is_closed_by_delete(),
    )
    return collapsed.withColumn(c.VALID_FROM, F.col("run_start")).select(
        *history.columns, F.col("run_length").alias("merged_versions")
    )


def split_off_archive(
    history: DataFrame, spec: HistorySpec, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the history into retained versions and those closed before `cutoff`, tagged with `archive_month`.

    Each key's latest version is always retained to preserve the record's final state. Only records deleted
    before the cutoff have a latest version that old, so those few are found first to minimize the shuffle.
    """
    is_expired = is_closed() & (F.col(c.VALID_TO) < timestamp_ntz_lit(cutoff))
    latest_starts = history.groupBy(*spec.key).agg(
        F.max(c.VALID_FROM).alias(c.VALID_FROM),
        F.max(F.when(is_expired, F.col(c.VALID_FROM))).alias("_last_old"),
    )
    version_key = [*spec.key, c.VALID_FROM]
    expired = history.filter(is_expired)
    retained_keys = checkpoint_to_parquet(
        latest_starts.filter(f"_last_old = {c.VALID_FROM}").select(*version_key)
    )
    return (
        history.filter(~holds(is_expired)).unionByName(
            skew_join(expired, retained_keys, version_key, "left_semi")
        ),
        skew_join(expired, retained_keys, version_key, "left_anti").withColumn(
            ARCHIVE_MONTH_COLUMN, truncate_to_month(c.VALID_TO)
        ),
    )


def find_deleted_keys(
    history: DataFrame, deletes: DataFrame | None, spec: HistorySpec
) -> DataFrame:
    """Return keys in the delete log and, since logs get purged, keys whose latest version was closed by a delete."""
    is_latest_deleted = F.max(c.VALID_FROM) == F.max(
        F.when(is_closed_by_delete(), F.col(c.VALID_FROM))
    )
    deleted_keys = (
        history.groupBy(*spec.key)
        .agg(is_latest_deleted.alias("_gone"))
        .filter("_gone")
        .select(*spec.key)
    )
    return (
        deleted_keys
        if deletes is None
        else deleted_keys.union(cast_keys_to_match(deletes, history, spec.key))
    )


def erase_personal_data(
    versions: DataFrame, keys: DataFrame, spec: HistorySpec, pii_cols: Sequence[str]
) -> DataFrame:
    """Set `pii_cols` to null in every version whose key is in `keys`."""
    if protected_cols := [
        name for name in pii_cols if name not in spec.attributes(versions.columns)
    ]:
        raise ValueError(
            f"only attributes can be erased, not {', '.join(protected_cols)}"
        )
    marked = mark_deleted(versions, keys, HotKeys.find(versions, spec.key), "_erased")
    return marked.withColumns(
        {name: F.when(~F.col("_erased"), F.col(name)) for name in pii_cols}
    ).drop("_erased")
