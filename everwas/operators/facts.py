"""Fact tables and summaries built from a history table."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.times import TICK
from everwas.functions.values import total
from everwas.functions.versions import is_closed_by_delete, is_valid_at
from everwas.plans.intervals import VISIBLE_FROM_COLUMN, build_version_timeline
from everwas.plans.ordered import OrderedWindow, lead_value
from everwas.spec import HistorySpec

RECORD_COUNT_COLUMN = "records"


def build_periodic_snapshot(
    history: DataFrame,
    spec: HistorySpec,
    group_by: Sequence[str],
    measures: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return record counts and summed measures per group as of the start of each day.

    To avoid exploding versions into one row per day, each version emits a positive delta on its first
    day and a negative delta on the day after its last. A running sum by date gives the daily totals.
    """
    versions = history.select(
        *dict.fromkeys([*spec.key, *group_by, *measures]), c.VALID_FROM, c.VALID_TO
    )
    timeline = build_version_timeline(versions, spec.key, (c.VALID_FROM, c.VALID_TO))
    intervals = (
        OrderedWindow.of(timeline, spec.key, [VISIBLE_FROM_COLUMN, c.VALID_TO])
        .add(_next=lead_value(VISIBLE_FROM_COLUMN))
        .rows.withColumns(
            {
                "_enters": F.greatest(
                    F.to_date(F.col(VISIBLE_FROM_COLUMN) - TICK) + 1, F.lit(start_date)
                ),
                "_leaves": F.least(
                    F.to_date(c.VALID_TO),
                    F.to_date(F.col("_next") - TICK),
                    F.lit(end_date),
                )
                + 1,
            }
        )
        .filter("_enters < _leaves")
    )
    deltas = intervals.selectExpr(
        "*", "stack(2, _enters, 1, _leaves, -1) AS (_day, _sign)"
    )
    daily_deltas = deltas.groupBy(*group_by, "_day").agg(*_signed_totals(measures))
    date_window = Window.partitionBy(*group_by).orderBy("_day")
    running_totals = daily_deltas.select(
        *group_by,
        "_day",
        (F.lead("_day").over(date_window) - 1).alias("_through"),
        *[
            F.sum(name).over(date_window).alias(name)
            for name in (RECORD_COUNT_COLUMN, *measures)
        ],
    )
    return (
        running_totals.filter(F.col(RECORD_COUNT_COLUMN) > 0)
        .withColumn(
            "_day", F.explode(F.sequence(F.unix_date("_day"), F.unix_date("_through")))
        )
        .select(
            F.date_from_unix_date("_day").alias("snapshot_date"),
            *group_by,
            RECORD_COUNT_COLUMN,
            *measures,
        )
    )


def build_accumulating_snapshot(
    history: DataFrame,
    spec: HistorySpec,
    attribute: str,
    stages: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per record with the times it was first loaded, first reached each stage, and was deleted.

    `stages` are values of `attribute`. `deleted_dt`, `latest_<attribute>` and `extra_columns` come from
    the record's latest version.
    """
    state = F.struct(
        F.when(is_closed_by_delete(), F.col(c.UPDATED_AT)).alias("deleted_dt"),
        F.col(attribute).alias(f"latest_{attribute}"),
        *extra_columns,
    )
    milestone_times = [
        F.min(F.when(F.col(attribute) == stage, F.col(c.VALID_FROM))).alias(
            f"{stage}_dt"
        )
        for stage in stages
    ]
    return (
        history.groupBy(*spec.key)
        .agg(
            F.min(c.VALID_FROM).alias("first_loaded_dt"),
            *milestone_times,
            F.max_by(state, c.VALID_FROM).alias("_last"),
        )
        .select("*", "_last.*")
        .drop("_last")
    )


def summarize_as_of(
    history: DataFrame,
    group_by: Sequence[str],
    measures: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Count the versions valid at `as_of` and sum their measures, per group."""
    return (
        history.filter(is_valid_at(as_of))
        .withColumn("_sign", F.lit(1))
        .groupBy(*group_by)
        .agg(*_signed_totals(measures))
    )


def advance_summary(
    summary: DataFrame,
    history: DataFrame,
    group_by: Sequence[str],
    measures: Sequence[str],
    previous_as_of: datetime,
    as_of: datetime,
) -> DataFrame:
    """Incrementally update a `summarize_as_of` result from `previous_as_of` to `as_of`.

    Only versions that started or ended between the two times are applied.
    """
    was_valid = is_valid_at(previous_as_of)
    is_valid = is_valid_at(as_of)
    sign = F.when(is_valid, 1).otherwise(-1)
    deltas = history.filter((was_valid & ~is_valid) | (is_valid & ~was_valid)).select(
        *group_by, sign, *[sign * F.col(name) for name in measures]
    )
    return (
        summary.select(*group_by, RECORD_COUNT_COLUMN, *measures)
        .union(deltas)
        .groupBy(*group_by)
        .agg(*[total(name).alias(name) for name in (RECORD_COUNT_COLUMN, *measures)])
        .filter(F.col(RECORD_COUNT_COLUMN) > 0)
    )


def _signed_totals(measures: Sequence[str]) -> list[Column]:
    return [
        F.sum("_sign").alias(RECORD_COUNT_COLUMN),
        *[total(F.col(name) * F.col("_sign")).alias(name) for name in measures],
    ]
