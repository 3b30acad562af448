"""Keyed temporal joins whose cost scales with input and output size rather than row pairs per key.

An interval is a (start, end) pair of column names. Both bounds are inclusive.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from everwas.functions.times import TICK, timestamp_ntz_lit, micros_between
from everwas.plans.ordered import OrderedWindow, lead_value, latest, running_max
from everwas.plans.scratch import checkpoint_to_parquet, checkpoint_if_large
from everwas.plans.skew import HotKeys, prefilter_lookup, skew_join

Interval = tuple[str, str]

PAGE_ROWS_CONF = "spark.everwas.intervalPageRows"
DEFAULT_PAGE_ROWS = 128
_PAGES_PER_CUT = 32

VISIBLE_FROM_COLUMN = "_visible_from"

# A 10,000-year timestamp range fits in 2**59 microseconds.
_NUM_CELL_LEVELS = 59


def as_of_join(
    events: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    lookup_time_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join each event to the value columns of its key's latest lookup row at or before the event time.

    Both inputs are sorted together and lookup values are forward-filled, so each event matches at most
    one lookup row. Null keys and timestamps never match.
    """
    value_cols = [
        name for name in lookup.columns if name not in (*keys, lookup_time_col)
    ]
    valid_lookup = prefilter_lookup(events, lookup, keys).dropna(
        subset=[*keys, lookup_time_col]
    )
    lookup = valid_lookup.select(
        *keys,
        F.col(lookup_time_col).alias(event_time_col),
        F.struct(*value_cols).alias("_mark"),
    )
    is_event = F.isnull("_mark")
    combined = events.unionByName(lookup, allowMissingColumns=True)
    filled = (
        OrderedWindow.of(combined, keys, [event_time_col, is_event], hot)
        .add(_found=latest("_mark"))
        .rows
    )
    return filled.filter(is_event).select(*events.columns, "_found.*")


def build_version_timeline(
    versions: DataFrame, keys: Sequence[str], interval: Interval
) -> DataFrame:
    """Return one row for each time (`VISIBLE_FROM_COLUMN`) at which a version takes effect for its key.

    Where versions overlap, the latest start takes precedence. Every version therefore appears at its own
    start, and appears again if it is still valid after a later version ends. Rows with a null key or an
    invalid interval are dropped.
    """
    start, end = interval
    versions = _drop_invalid_intervals(versions, keys, interval)
    version_starts = versions.withColumn(VISIBLE_FROM_COLUMN, F.col(start))
    intervals_df = versions.select(*keys, start, end)
    windowed = (
        OrderedWindow.of(intervals_df, keys, interval)
        .add(_reach=running_max(end), _next=lead_value(start))
        .rows
    )
    nested = windowed.filter(F.col("_reach") > F.col(end))
    if nested.isEmpty():
        return version_starts

    candidate_points = nested.select(
        *keys, (F.col(end) + TICK).alias(VISIBLE_FROM_COLUMN)
    ).distinct()
    resume_points = (
        as_of_join(
            checkpoint_if_large(candidate_points),
            intervals_df,
            keys,
            VISIBLE_FROM_COLUMN,
            start,
        )
        .filter(F.col(end) < F.col(VISIBLE_FROM_COLUMN))
        .drop(end)
    )
    overlapping = windowed.filter(F.col(end) >= F.col("_next")).select(
        *intervals_df.columns
    )
    resumed = checkpoint_to_parquet(
        _find_latest_covering_interval(resume_points, overlapping, keys, interval)
    )
    return version_starts.unionByName(
        skew_join(resumed, versions, [*keys, start, end], "inner")
    )


def _find_latest_covering_interval(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    interval: Interval,
) -> DataFrame:
    """Find the latest-starting interval that contains each point, at any nesting depth.

    Time is divided into dyadic cells of 1, 2, 4, ... microseconds. An interval decomposes into at most two
    cells per level and a point falls in one, so finding the latest interval per cell is a plain aggregation.
    """

    def to_micros(column: str) -> Column:
        return micros_between(timestamp_ntz_lit(datetime.min), column)

    start, end = interval
    levels = F.explode(F.sequence(F.lit(0), F.lit(_NUM_CELL_LEVELS))).alias("_level")
    latest_per_cell = (
        intervals_df.select(
            "*", to_micros(start).alias("_low"), (to_micros(end) + 1).alias("_high")
        )
        .select("*", levels)
        .selectExpr(
            "*",
            "-shiftright(-_low, _level) AS _first",
            "shiftright(_high, _level) - 1 AS _last",
        )
        .filter("_first <= _last")
        .selectExpr(
            "*",
            "explode(array(IF(_first % 2 = 1, _first, NULL), IF(_last % 2 = 0, _last, NULL))) AS _cell",
        )
        .dropna(subset="_cell")
        .groupBy(*keys, "_level", "_cell")
        .agg(F.max(F.struct(start, end)).alias("_span"))
    )
    return (
        points_df.withColumn("_at", to_micros(VISIBLE_FROM_COLUMN))
        .select("*", levels)
        .selectExpr("*", "shiftright(_at, _level) AS _cell")
        .transform(
            lambda cells: skew_join(
                checkpoint_to_parquet(cells),
                latest_per_cell,
                [*keys, "_level", "_cell"],
                "inner",
            )
        )
        .groupBy(*keys, VISIBLE_FROM_COLUMN)
        .agg(F.max("_span").alias("_span"))
        .select(*keys, VISIBLE_FROM_COLUMN, "_span.*")
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_interval: Interval,
    right_interval: Interval,
) -> DataFrame:
    """Inner join on equal keys and overlapping intervals. Only the join keys may share column names.

    Keys with few distinct right-side starts are joined directly. Other keys are binned, recursively if needed,
    into pages (time ranges with about the same number of starts), and rows are joined only within a shared page.
    """
    keys, page_cols = list(keys), []
    left = _drop_invalid_intervals(left, keys, left_interval).withColumn(
        "_left_begins", F.lit(True)
    )
    right = _drop_invalid_intervals(right, keys, right_interval).withColumn(
        "_right_begins", F.lit(True)
    )
    while (
        boundaries := _compute_page_boundaries(
            right.filter("_right_begins"), keys + page_cols, right_interval[0]
        )
    ) is not None:
        page_col = f"_page_{len(page_cols)}"
        left = _explode_to_pages(
            skew_join(left, boundaries, keys + page_cols),
            left_interval,
            page_col,
            "_left_begins",
        )
        right = _explode_to_pages(
            skew_join(right, boundaries, keys + page_cols),
            right_interval,
            page_col,
            "_right_begins",
        )
        page_cols.append(page_col)
    overlaps = F.greatest(left_interval[0], right_interval[0]) <= F.least(
        left_interval[1], right_interval[1]
    )
    # A pair can match on several pages. Deduplicate by keeping the page where the later interval starts.
    pairs = (
        skew_join(left, right, keys + page_cols, "inner")
        .filter(overlaps)
        .filter("_left_begins OR _right_begins")
    )
    return pairs.drop(*page_cols, "_left_begins", "_right_begins")


def _compute_page_boundaries(
    df: DataFrame, keys: Sequence[str], start_col: str
) -> DataFrame | None:
    """Return start-time quantiles for groups with too many distinct starts, or None if there are no such groups."""
    max_page_rows = max(
        2, int(df.sparkSession.conf.get(PAGE_ROWS_CONF, str(DEFAULT_PAGE_ROWS)))
    )
    starts = df.select(*keys, start_col).distinct()
    oversized_groups = (
        starts.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_page_rows)
        .select(*keys)
    )
    if oversized_groups.isEmpty():
        return None
    boundaries = F.percentile_approx(
        start_col, [i / _PAGES_PER_CUT for i in range(1, _PAGES_PER_CUT)], accuracy=1000
    )
    starts_to_split = skew_join(
        starts, checkpoint_to_parquet(oversized_groups), keys, "left_semi"
    )
    return checkpoint_to_parquet(
        starts_to_split.groupBy(*keys).agg(F.array_distinct(boundaries).alias("_cuts"))
    )


def _explode_to_pages(
    df: DataFrame, interval: Interval, page_col: str, start_flag_col: str
) -> DataFrame:
    """Explode each row into one row per page that its interval overlaps. Rows with null `_cuts` go to page 0."""

    def get_page_index(time_col: str) -> Column:
        return F.coalesce(
            F.array_size(
                F.filter("_cuts", lambda boundary: boundary <= F.col(time_col))
            ),
            F.lit(0),
        )

    exploded = df.select(
        "*",
        F.posexplode(F.sequence(*map(get_page_index, interval))).alias(
            "_step", page_col
        ),
    )
    return exploded.withColumn(
        start_flag_col, F.col(start_flag_col) & (F.col("_step") == 0)
    ).drop("_cuts", "_step")


def _drop_invalid_intervals(
    df: DataFrame, keys: Sequence[str], interval: Interval
) -> DataFrame:
    return df.dropna(subset=list(keys)).filter(F.col(interval[0]) <= F.col(interval[1]))
