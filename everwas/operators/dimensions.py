"""Slowly changing dimensions (SCD) built from a history table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.values import holds
from everwas.functions.versions import is_closed_by_delete, is_current
from everwas.plans.ordered import collapse_consecutive_rows
from everwas.plans.scratch import checkpoint
from everwas.plans.skew import HotKeys
from everwas.spec import HistorySpec

# Surrogate keys are generated in this many interleaved sequences to avoid numbering all rows in one task.
_NUM_SEQUENCES = 65_536


def build_dimension_rows(
    history: DataFrame,
    spec: HistorySpec,
    tracked: Sequence[str],
    latest: Mapping[str, str] | None = None,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Build one row per continuous interval in which a record existed with the same tracked attributes.

    Args:
        tracked: Attributes whose changes start a new row (SCD Type 2). Other changes do not.
        latest: Maps output columns to attributes whose latest value is set on all of a record's rows (SCD Type 1).
        previous: Tracked attributes whose value in the preceding row is kept as `previous_<name>` (SCD Type 3).
    """
    versions = history.select(
        *spec.key, *tracked, c.VALID_FROM, c.VALID_TO, c.IS_CURRENT, c.IS_DELETED
    )
    hot_keys = HotKeys.find(versions, spec.key)
    intervals = collapse_consecutive_rows(
        versions, spec.key, c.VALID_FROM, tracked, is_closed_by_delete(), hot_keys
    )
    if latest:
        latest_value_aggs = [
            F.max_by(attribute, c.VALID_FROM).alias(name)
            for name, attribute in latest.items()
        ]
        intervals = hot_keys.join(
            intervals, history.groupBy(*spec.key).agg(*latest_value_aggs)
        )
    return intervals.select(
        *spec.key,
        F.col("run_no").alias("version_no"),
        *tracked,
        F.col("run_start").alias("valid_from_dt"),
        F.col(c.VALID_TO).alias("valid_to_dt"),
        holds(is_current()).alias("is_current"),
        *(latest or ()),
        *[F.col("previous_run")[name].alias(f"previous_{name}") for name in previous],
    )


def assign_surrogate_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    key_column: str,
    existing: DataFrame | None = None,
    offset: int = 0,
) -> DataFrame:
    """Prepend a unique, positive surrogate key as `key_column`. `natural_key` must uniquely identify each row.

    Rows found in `existing` keep their surrogate key. New rows get keys greater than `offset` that depend
    only on the set of new rows. Keys come from row numbering rather than hash values, so they cannot collide.
    """
    if existing is None:
        return _generate_surrogate_keys(df, natural_key, key_column, offset)
    joined = checkpoint(
        df.join(
            existing.select(*natural_key, key_column), list(natural_key), "left"
        ).select(key_column, *df.columns)
    )
    new_rows = _generate_surrogate_keys(
        joined.filter(F.isnull(key_column)).drop(key_column),
        natural_key,
        key_column,
        offset,
    )
    return joined.dropna(subset=key_column).unionByName(new_rows)


def _generate_surrogate_keys(
    df: DataFrame, natural_key: Sequence[str], key_column: str, offset: int
) -> DataFrame:
    sequence_id = F.pmod(F.xxhash64(*natural_key), F.lit(_NUM_SEQUENCES))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(sequence_id).orderBy(*natural_key))
        .cast("long")
        - 1
    )
    return df.select(
        (row_index * _NUM_SEQUENCES + sequence_id + offset + 1).alias(key_column), "*"
    )
