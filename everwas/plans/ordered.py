"""Skew-aware ordered window functions that avoid sending a hot key to a single task.

Non-skewed keys use a plain window. Hot-key rows are range-partitioned into slices. Each slice is
windowed independently, then corrected with a single boundary value from the other slices, such as
their row count, last row or running maximum.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from everwas.functions.values import as_column, to_orderable_columns, holds, row_hash
from everwas.plans.scratch import checkpoint
from everwas.plans.skew import HotKeys, join_null_safe


@dataclass(frozen=True)
class OffsetValue:
    """A lag (`offset` 1) or lead (`offset` -1) window expression."""

    value: Column
    offset: int

    def within(self, window: WindowSpec) -> Column:
        return F.lag(self.value, self.offset).over(window)

    def handed_over(self, local_value: Column) -> Column:
        return F.when(
            F.col("_ends_slice" if self.offset > 0 else "_starts_slice"), self.value
        )

    def received(
        self, boundary_value: Column, cross_slice_window: WindowSpec
    ) -> Column:
        return F.lag(boundary_value, self.offset).over(cross_slice_window)

    def corrected(self, local_value: Column, carry_in: Column) -> Column:
        return F.when(
            F.col("_starts_slice" if self.offset > 0 else "_ends_slice"), carry_in
        ).otherwise(local_value)


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate through the current row. `merge` combines an earlier and a later partial result."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def within(self, window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def handed_over(self, local_value: Column) -> Column:
        return F.when(F.col("_ends_slice"), local_value)

    def received(
        self, boundary_value: Column, cross_slice_window: WindowSpec
    ) -> Column:
        return self.aggregate(boundary_value).over(
            cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def corrected(self, local_value: Column, carry_in: Column) -> Column:
        return F.coalesce(self.merge(carry_in, local_value), local_value, carry_in)


WindowExpression = OffsetValue | RunningAggregate


def previous(value: Column | str) -> WindowExpression:
    return OffsetValue(as_column(value), 1)


def lead_value(value: Column | str) -> WindowExpression:
    return OffsetValue(as_column(value), -1)


def running_sum(value: Column | str) -> WindowExpression:
    return RunningAggregate(
        as_column(value), F.sum, lambda earlier, later: earlier + later
    )


def running_max(value: Column | str) -> WindowExpression:
    return RunningAggregate(as_column(value), F.max, F.greatest)


def first_non_null(value: Column | str) -> WindowExpression:
    """Return the key's first non-null value up to and including the current row."""
    return RunningAggregate(
        as_column(value),
        lambda col: F.first(col, ignorenulls=True),
        lambda earlier, _: earlier,
    )


def latest(value: Column | str) -> WindowExpression:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return RunningAggregate(
        as_column(value),
        lambda col: F.last(col, ignorenulls=True),
        lambda _, later: later,
    )


def position() -> WindowExpression:
    """Return the 1-based row number within the key."""
    return running_sum(F.lit(1))


@dataclass(frozen=True)
class OrderedWindow:
    """An ordered window partitioned by key. Chained `add` calls share one shuffle for non-skewed keys.

    Example:
        OrderedWindow.of(history, ["id"], ["start"]).add(n=position(), prev_status=previous("status")).rows
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    ordinary: DataFrame
    sliced: DataFrame | None = None
    slices: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        hot: HotKeys | None = None,
    ) -> Self:
        hot = HotKeys.find(df, keys) if hot is None else hot
        if not hot:
            return cls(keys, order_by, df)
        non_skewed_df, skewed_df = hot.split(df)
        # Break ordering ties, such as duplicate rows, with a unique ID. Sort first so that a retried
        # task assigns the same IDs regardless of its input order.
        sliced = (
            skewed_df.withColumn("_slice", row_hash(skewed_df, seed=0))
            .sortWithinPartitions("_slice")
            .withColumn("_slice", F.monotonically_increasing_id())
            .repartitionByRange(hot.pieces, *keys, *order_by, "_slice")
            .withColumn("_slice", F.spark_partition_id())
        )
        return cls(keys, order_by, non_skewed_df, sliced, hot.pieces)

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop("_slice"))
        )

    def add(self, **exprs: WindowExpression) -> Self:
        """Add one new column per window expression. Expressions may reference columns added by earlier calls."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        non_skewed_df = self.ordinary.withColumns(
            {name: expr.within(window) for name, expr in exprs.items()}
        )
        sliced = None if self.sliced is None else self._add_to_slices(exprs)
        return replace(self, ordinary=non_skewed_df, sliced=sliced)

    def _add_to_slices(self, exprs: Mapping[str, WindowExpression]) -> DataFrame:
        slice_key = [*self.keys, "_slice"]
        slice_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        cross_slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        # Range partition bounds are sampled, so checkpoint to give both consumers below the same slices.
        windowed = checkpoint(
            self.sliced.repartitionById(self.slices, "_slice").withColumns(
                {name: expr.within(slice_window) for name, expr in exprs.items()}
                | {
                    "_starts_slice": F.lag("_slice").over(slice_window).isNull(),
                    "_ends_slice": F.lead("_slice").over(slice_window).isNull(),
                }
            )
        )
        boundary_df = (
            windowed.filter("_starts_slice OR _ends_slice")
            .groupBy(*slice_key)
            .agg(
                *[
                    F.first(expr.handed_over(F.col(name)), True).alias(name)
                    for name, expr in exprs.items()
                ]
            )
        )
        carry_in_df = boundary_df.select(
            *slice_key,
            *[
                expr.received(F.col(name), cross_slice_window).alias(f"_in_{name}")
                for name, expr in exprs.items()
            ],
        )
        # Safe to broadcast: one row per hot key and slice, so at most twice `HotKeys.pieces` rows.
        return join_null_safe(
            windowed, F.broadcast(carry_in_df), slice_key, "left"
        ).select(
            *self.sliced.columns,
            *[
                expr.corrected(F.col(name), F.col(f"_in_{name}")).alias(name)
                for name, expr in exprs.items()
            ],
        )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, with their row number in `rank_col`.

    Spark pushes rank limits of up to 1000 below the shuffle, so a hot key shuffles at
    most `n` rows per input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def collapse_consecutive_rows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    compare_cols: Sequence[str],
    ends_run: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the last row of each run of consecutive rows with equal `compare_cols` (gaps and islands).

    The comparison is null-safe, and a row where `ends_run` is true always ends its run. `time_col` must be
    unique within a key. Adds `run_no` (1-based per key), `run_start`, `run_length`, `next_run_start`
    and `previous_run`, a struct of the previous run's values.
    """
    values = F.struct(*to_orderable_columns(df, compare_cols))
    is_forced_end = F.lit(False) if ends_run is None else ends_run
    is_run_start = ~holds(~F.col("_before.stop") & (F.col("_before.values") == values))
    is_run_end = is_forced_end | ~holds(F.col("_after") == values)
    run_start_info = F.struct(
        "_position",
        F.col(time_col).alias("start"),
        F.col("_before.values").alias("previous"),
    )
    windowed = (
        OrderedWindow.of(df, keys, [time_col], hot)
        .add(
            _position=position(),
            _before=previous(
                F.struct(values.alias("values"), is_forced_end.alias("stop"))
            ),
            _after=lead_value(values),
            next_run_start=lead_value(time_col),
        )
        .add(
            _run_no=running_sum(is_run_start.cast("int")),
            _head=latest(F.when(is_run_start, run_start_info)),
        )
    )
    return windowed.rows.filter(is_run_end).select(
        *df.columns,
        F.col("_run_no").cast("int").alias("run_no"),
        F.col("_head.start").alias("run_start"),
        (F.col("_position") - F.col("_head._position") + 1).alias("run_length"),
        "next_run_start",
        F.col("_head.previous").alias("previous_run"),
    )
