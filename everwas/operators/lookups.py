"""Point-in-time and temporal joins between a history and facts or other histories.

Both sides of a join must use the same column names for the history's key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from everwas import columns as c
from everwas.functions.values import holds
from everwas.plans.intervals import (
    VISIBLE_FROM_COLUMN,
    as_of_join,
    overlap_join,
    build_version_timeline,
)
from everwas.plans.ordered import OrderedWindow, running_max
from everwas.plans.skew import HotKeys
from everwas.spec import HistorySpec


def version_start_column(spec: HistorySpec) -> str:
    """Return the name of the output column that references a version of the table by its start time."""
    return f"{spec.table}_from_dt"


@dataclass(frozen=True)
class VersionLookup:
    """A history prepared for point-in-time version lookups."""

    spec: HistorySpec
    marks: DataFrame

    @classmethod
    def of(
        cls, history: DataFrame, spec: HistorySpec, attributes: Sequence[str]
    ) -> Self:
        versions = history.select(*spec.key, c.VALID_FROM, c.VALID_TO, *attributes)
        timeline = build_version_timeline(
            versions, spec.key, (c.VALID_FROM, c.VALID_TO)
        ).select(
            *spec.key,
            VISIBLE_FROM_COLUMN,
            F.col(c.VALID_TO).alias("_valid_to"),
            F.struct(
                F.col(c.VALID_FROM).alias(version_start_column(spec)), *attributes
            ).alias("_version"),
        )
        return cls(spec, timeline)

    @property
    def added_fields(self) -> StructType:
        """The columns that `attach` adds."""
        return self.marks.schema["_version"].dataType

    def attach(self, facts: DataFrame, time_col: str) -> DataFrame:
        """Return each fact once, with the start and attributes of the version valid at `time_col`, or nulls."""
        joined = as_of_join(
            facts, self.marks, self.spec.key, time_col, VISIBLE_FROM_COLUMN
        )
        valid_version = F.when(F.col(time_col) <= F.col("_valid_to"), F.col("_version"))
        return joined.withColumn("_version", valid_version).select(
            *facts.columns, "_version.*"
        )


def point_in_time_join(
    facts: DataFrame,
    time_col: str,
    history: DataFrame,
    spec: HistorySpec,
    attributes: Sequence[str],
) -> DataFrame:
    """Join each fact to the version of its record that was valid at the fact's event time.

    No version is valid before the first, after a delete, or in the close gap between two versions.
    """
    return VersionLookup.of(history, spec, attributes).attach(facts, time_col)


def join_nearest_version(
    facts: DataFrame, time_col: str, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Join each fact to a version even if none was valid, and record the match type in `<table>_match`.

    `as_of` matches the latest version starting at or before the fact's time, even if it has expired.
    `early` matches the first version when the fact predates it. `unknown` means a null time or no such record.
    """
    start_col = version_start_column(spec)
    match_col = f"{spec.table}_match"
    min_timestamp = F.expr("TIMESTAMP_NTZ '-290000-01-01 00:00:00'")
    version_starts = history.select(
        *spec.key, c.VALID_FROM, c.VALID_FROM, F.lit("as_of")
    )
    first_versions = history.groupBy(*spec.key).agg(
        min_timestamp, F.min(c.VALID_FROM), F.lit("early")
    )
    timeline = version_starts.union(first_versions).toDF(
        *spec.key, "_applies_from", start_col, match_col
    )
    hot_keys = HotKeys.find(
        facts.select(*spec.key).union(history.select(*spec.key)), spec.key
    )
    return as_of_join(
        facts, timeline, spec.key, time_col, "_applies_from", hot_keys
    ).fillna({match_col: "unknown"})


def temporal_join(
    child: DataFrame,
    child_spec: HistorySpec,
    child_attributes: Sequence[str],
    parent: DataFrame,
    parent_spec: HistorySpec,
    parent_attributes: Sequence[str],
) -> DataFrame:
    """Return one row per interval in which a child version and a version of its parent were both valid."""

    def select_join_columns(
        history: DataFrame, spec: HistorySpec, attributes: Sequence[str], end_col: str
    ) -> DataFrame:
        interval = F.col(c.VALID_FROM).alias(version_start_column(spec)), F.col(
            c.VALID_TO
        ).alias(end_col)
        return history.select(
            *dict.fromkeys([*spec.key, *parent_spec.key]), *interval, *attributes
        )

    start_cols = version_start_column(child_spec), version_start_column(parent_spec)
    joined = overlap_join(
        select_join_columns(child, child_spec, child_attributes, "_child_to"),
        select_join_columns(parent, parent_spec, parent_attributes, "_parent_to"),
        parent_spec.key,
        (start_cols[0], "_child_to"),
        (start_cols[1], "_parent_to"),
    )
    return joined.select(
        *child_spec.key,
        *start_cols,
        *[name for name in parent_spec.primary_key if name not in child_spec.key],
        F.greatest(*start_cols).alias("valid_from_dt"),
        F.least("_child_to", "_parent_to").alias("valid_to_dt"),
        *child_attributes,
        *parent_attributes,
    )


def find_orphan_references(
    child: DataFrame,
    child_spec: HistorySpec,
    parent: DataFrame,
    parent_spec: HistorySpec,
) -> DataFrame:
    """Return parent keys that had no valid version when a referencing child version started, by `reason`.

    The parent is `unknown` if it was never loaded, `early` if it was loaded only later, and `lapsed`
    if all its prior versions had expired. `orphan_records` counts the distinct children.
    """
    join_key = parent_spec.key
    parent_intervals = parent.select(
        *join_key, c.VALID_FROM, F.col(c.VALID_TO).alias("_end")
    )
    child_refs = child.dropna(subset=join_key).select(
        *join_key, c.VALID_FROM, F.struct(*child_spec.primary_key).alias("_child")
    )
    is_child = F.isnotnull("_child")
    orphans = (
        OrderedWindow.of(
            child_refs.unionByName(parent_intervals, allowMissingColumns=True),
            join_key,
            [c.VALID_FROM, is_child],
        )
        .add(_reach=running_max("_end"))
        .rows.filter(is_child & ~holds(F.col("_reach") >= F.col(c.VALID_FROM)))
        .groupBy(*join_key, F.isnotnull("_reach").alias("_lapsed"))
        .agg(
            F.count("*").alias("orphan_versions"),
            F.countDistinct("_child").alias("orphan_records"),
            F.min(c.VALID_FROM).alias("first_dt"),
            F.max(c.VALID_FROM).alias("last_dt"),
        )
    )
    parent_keys = parent.select(*join_key, F.lit(True).alias("_known")).distinct()
    reason = (
        F.when(F.col("_lapsed"), "lapsed")
        .when(F.col("_known"), "early")
        .otherwise("unknown")
    )
    return orphans.join(parent_keys, join_key, "left").select(
        *join_key,
        reason.alias("reason"),
        "orphan_versions",
        "orphan_records",
        "first_dt",
        "last_dt",
    )
