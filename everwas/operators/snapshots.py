"""Current and point-in-time snapshots of a source table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.values import to_orderable_columns
from everwas.functions.versions import is_current, is_valid_at
from everwas.plans.ordered import first_per_key
from everwas.spec import HistorySpec


def get_versions_as_of(
    history: DataFrame, spec: HistorySpec, as_of: datetime
) -> DataFrame:
    """Return each key's version valid at `as_of`. If versions overlap, keep the one with the latest start."""
    return first_per_key(
        history.filter(is_valid_at(as_of)), spec.key, [F.desc(c.VALID_FROM)]
    )


def snapshot_as_of(history: DataFrame, spec: HistorySpec, as_of: datetime) -> DataFrame:
    """Return the source table as recorded in the warehouse at `as_of`. Later loads never change the result."""
    payload_cols = spec.payload(history.columns)
    return get_versions_as_of(history, spec, as_of).select(
        *payload_cols, c.ENVIRONMENT, c.FILE_TIME, c.VALID_FROM
    )


def current_snapshot(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the current version of each active record, with its first load time and version count."""
    current = first_per_key(
        history.filter(is_current()), spec.key, [F.desc(c.VALID_FROM)]
    )
    version_stats = history.groupBy(*spec.key).agg(
        F.min(c.VALID_FROM).alias("first_loaded_dt"),
        F.count("*").alias("version_count"),
    )
    return current.join(version_stats, spec.key).select(
        *spec.payload(history.columns),
        c.ENVIRONMENT,
        c.VALID_FROM,
        "first_loaded_dt",
        "version_count",
    )


def snapshot_diff(
    history: DataFrame,
    spec: HistorySpec,
    old_time: datetime,
    new_time: datetime,
    shown: Sequence[str],
) -> DataFrame:
    """Return records `added`, `removed` or `changed` between two snapshots, with old and new values of `shown`.

    Only attributes are compared. Token-only changes and changes reverted between the snapshots are ignored.
    """
    attributes = F.struct(
        *to_orderable_columns(history, spec.attributes(history.columns))
    )

    def build_snapshot(prefix: str, as_of: datetime) -> DataFrame:
        value_cols = [F.col(column).alias(f"{prefix}_{column}") for column in shown]
        return get_versions_as_of(history, spec, as_of).select(
            *spec.key, attributes.alias(f"_{prefix}"), *value_cols
        )

    change_kind = (
        F.when(F.isnull("_old"), "added")
        .when(F.isnull("_new"), "removed")
        .otherwise("changed")
    )
    diff = (
        build_snapshot("old", old_time)
        .join(build_snapshot("new", new_time), spec.key, "full")
        .filter("NOT _old <=> _new")
    )
    return diff.select(
        *spec.key,
        change_kind.alias("change_kind"),
        *[f"{prefix}_{column}" for column in shown for prefix in ("old", "new")],
    )
