"""Derive change events and metrics from consecutive versions of a record."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.times import timestamp_ntz_lit, micros_between
from everwas.functions.values import holds
from everwas.functions.versions import is_closed_by_delete
from everwas.plans.ordered import OrderedWindow, collapse_consecutive_rows, previous
from everwas.plans.skew import HotKeys
from everwas.spec import HistorySpec


def last_change_time() -> Column:
    """Return the time of a version's last event: its delete time if deleted, otherwise its start time."""
    return F.greatest(c.VALID_FROM, F.when(is_closed_by_delete(), F.col(c.UPDATED_AT)))


def build_change_events(
    history: DataFrame, spec: HistorySpec, after: datetime
) -> DataFrame:
    """Return `insert`, `update` and `delete` events later than `after`, each with its version's payload.

    A record recreated after a delete produces a new insert. Updates include the previous token.
    """
    watermark = timestamp_ntz_lit(after)
    output_columns = [*spec.payload(history.columns), c.ENVIRONMENT, c.VALID_FROM]
    is_recent = F.col(c.VALID_FROM) > watermark
    # Older versions are only needed as predecessors, so prune their payload to avoid reading and shuffling it.
    older_versions = history.filter(~is_recent).select(
        *spec.key, spec.token, c.VALID_FROM, c.IS_DELETED
    )
    versions = (
        history.filter(is_recent)
        .select(*output_columns, c.IS_DELETED)
        .unionByName(older_versions, allowMissingColumns=True)
    )
    upserts = (
        OrderedWindow.of(versions, spec.key, [c.VALID_FROM])
        .add(_replaced=previous(F.when(~is_closed_by_delete(), F.struct(spec.token))))
        .rows.filter(is_recent)
        .select(
            *output_columns,
            F.when(F.isnull("_replaced"), "insert")
            .otherwise("update")
            .alias("operation"),
            F.col(c.VALID_FROM).alias("change_dt"),
            F.col("_replaced")[spec.token].alias(f"previous_{spec.token}"),
        )
    )
    deletes = history.filter(
        is_closed_by_delete() & (F.col(c.UPDATED_AT) > watermark)
    ).select(
        *output_columns,
        F.lit("delete").alias("operation"),
        F.col(c.UPDATED_AT).alias("change_dt"),
    )
    return upserts.unionByName(deletes, allowMissingColumns=True)


def get_column_changes(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one row per attribute changed between consecutive versions, with old and new values as strings."""
    attributes = spec.attributes(history.columns)
    string_values = F.array(*[F.col(name).cast("string") for name in attributes])
    versions = history.select(
        *spec.key, c.VALID_FROM, c.FILE_NAME, string_values.alias("new_value")
    )
    return (
        OrderedWindow.of(versions, spec.key, [c.VALID_FROM])
        .add(old_value=previous("new_value"))
        .rows.filter("old_value <> new_value")
        .withColumn("column_name", F.lit(attributes))
        .select(
            *spec.key,
            c.VALID_FROM,
            F.inline(F.arrays_zip("column_name", "old_value", "new_value")),
            c.FILE_NAME,
        )
        .filter("NOT old_value <=> new_value")
    )


def compute_time_in_state(
    history: DataFrame, spec: HistorySpec, attribute: str, until: datetime
) -> DataFrame:
    """Compute the duration up to `until`, entry count and first entry time per record and attribute value."""
    versions = history.select(
        *spec.key, attribute, c.VALID_FROM, c.VALID_TO, c.IS_DELETED
    )
    state = F.struct(attribute)
    duration_micros = F.greatest(
        micros_between(c.VALID_FROM, F.least(c.VALID_TO, timestamp_ntz_lit(until))),
        F.lit(0),
    )
    return (
        OrderedWindow.of(versions, spec.key, [c.VALID_FROM])
        .add(_came_from=previous(F.when(~is_closed_by_delete(), state)))
        .rows.groupBy(*spec.key, attribute)
        .agg(
            F.sum(duration_micros).alias("held_micros"),
            F.count_if(~holds(F.col("_came_from") == state)).alias("times_entered"),
            F.min(c.VALID_FROM).alias("first_entered_dt"),
        )
    )


def compute_history_churn(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count inserted, recreated, updated and deleted records per environment and day, with running totals."""
    event_types = ("inserted", "returned", "updated", "deleted")
    versions = history.select(*spec.key, c.VALID_FROM, c.UPDATED_AT, c.IS_DELETED)
    upsert_type = (
        F.when(F.isnull("_was_gone"), "inserted")
        .when(F.col("_was_gone"), "returned")
        .otherwise("updated")
    )
    upsert_event = F.struct(
        F.to_date(c.VALID_FROM).alias("load_date"), upsert_type.alias("_kind")
    )
    delete_event = F.struct(
        F.to_date(c.UPDATED_AT).alias("load_date"),
        F.when(is_closed_by_delete(), "deleted").alias("_kind"),
    )
    daily_counts = (
        OrderedWindow.of(versions, spec.key, [c.VALID_FROM])
        .add(_was_gone=previous(is_closed_by_delete()))
        .rows.select(c.ENVIRONMENT, F.inline(F.array(upsert_event, delete_event)))
        .dropna(subset="_kind")
        .groupBy(c.ENVIRONMENT, "load_date")
        .agg(
            *[
                F.count_if(F.col("_kind") == event_type).alias(event_type)
                for event_type in event_types
            ]
        )
    )
    # Window partitions are small: the data is already aggregated to one row per environment and day.
    running_window = Window.partitionBy(c.ENVIRONMENT).orderBy("load_date")
    return daily_counts.withColumns(
        {
            "live_keys": F.sum(F.expr("inserted + returned - deleted")).over(
                running_window
            ),
            "stored_versions": F.sum(F.expr("inserted + returned + updated")).over(
                running_window
            ),
        }
    )


def find_recurring_tokens(
    history: DataFrame, batch: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Find tokens that a record reverted to, with their occurrence count and first and last start times.

    A merge never reinserts a known token, so a source that reuses tokens needs a different token column.
    """
    return (
        build_source_time_history(
            history.dropna(subset=_observation_columns(spec)),
            batch.dropna(subset=_observation_columns(spec)),
            spec,
        )
        .groupBy(*spec.key, spec.token)
        .agg(
            F.count("*").alias("appearances"),
            F.min("source_from_dt").alias("first_from_dt"),
            F.max("source_from_dt").alias("last_from_dt"),
        )
        .filter("appearances > 1")
    )


def build_source_time_history(
    history: DataFrame, batch: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Build each record's token history in source time, from both stored and incoming rows.

    The stored history uses load time and omits the late-arriving and intermediate versions that loads
    discard. Here a version is valid from the first file with its token until the next file with a
    different one. If several tokens share a file time, the greatest is kept.
    """
    observations = history.select(*_observation_columns(spec)).unionByName(
        batch.select(*_observation_columns(spec))
    )
    tokens = observations.groupBy(*spec.key, c.FILE_TIME).agg(
        F.max(spec.token).alias(spec.token)
    )
    return collapse_consecutive_rows(
        tokens,
        spec.key,
        c.FILE_TIME,
        [spec.token],
        hot=HotKeys.find(observations, spec.key),
    ).select(
        *spec.key,
        F.col("run_no").alias("version_no"),
        spec.token,
        F.col("run_start").alias("source_from_dt"),
        F.col(c.FILE_TIME).alias("last_seen_dt"),
        F.col("next_run_start").alias("source_to_dt"),
    )


def _observation_columns(spec: HistorySpec) -> list[str]:
    return [*spec.key, c.FILE_TIME, spec.token]
