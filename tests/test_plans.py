"""Compare skew-aware joins and windows with naive equivalents, and check the main physical plans."""

import random
import re
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from everwas import Warehouse, merge_history
from everwas import columns as c
from everwas.functions.times import TICK
from everwas.operators.arrivals import upsert_latest
from everwas.operators.changes import screen_arrivals
from everwas.plans import ordered
from everwas.plans.intervals import (
    VISIBLE_FROM_COLUMN,
    as_of_join,
    overlap_join,
    build_version_timeline,
)
from everwas.plans.sizes import SMALL_INPUT_BYTES_CONF
from everwas.plans.skew import HOT_KEY_ROWS_CONF, HotKeys, skew_join
from everwas.servicedesk import merging, reading
from tests.building import ITEM, batch, day, deleted, create_df, history, run_at
from tests.comparing import to_multiset, get_physical_plan, get_plan_ancestors


def random_skewed_key(rng: random.Random):
    return rng.choice([1, 1, 1, None, rng.randint(2, 30)])


def random_timestamp(rng: random.Random):
    return day(1) + timedelta(microseconds=rng.randint(0, 150))


def test_hot_key_is_detected_by_sampling_and_split_into_balanced_slices(strained):
    session = strained.newSession()
    session.conf.set(SMALL_INPUT_BYTES_CONF, 0)
    session.conf.set(HOT_KEY_ROWS_CONF, 2000)
    df = session.range(90_000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "0 AS tie"
    )
    hot_keys = HotKeys.find(df, ["key"])
    assert [row.key for row in hot_keys.table.collect()] == [0]
    slice_sizes = (
        ordered.OrderedWindow.of(df, ["key"], ["tie"], hot_keys)
        .sliced.groupBy("_slice")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in slice_sizes) == 30_000
    assert max(row["count"] for row in slice_sizes) <= 4000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_native_join(strained, how):
    rng = random.Random(1)
    df = create_df(
        strained,
        [(random_skewed_key(rng), rng.randint(0, 20)) for _ in range(300)],
        "key int, value int",
    )
    lookup_df = create_df(
        strained,
        [(key, "x") for key in (1, 1, None, 2, 3, 40)],
        "key int, label string",
    )
    assert HotKeys.find(df, ["key"])
    assert to_multiset(skew_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_sliced_windows_match_native_windows(strained):
    rng = random.Random(2)
    rows = [
        (random_skewed_key(rng), i, rng.randint(-9, 9) if rng.random() < 0.1 else None)
        for i in range(400)
    ]
    df = create_df(strained, rows, "key int, at int, value int")
    sliced_window = ordered.OrderedWindow.of(df, ["key"], [F.desc("at")]).add(
        n=ordered.position(),
        before=ordered.previous("value"),
        after=ordered.lead_value("at"),
        total=ordered.running_sum("value"),
        peak=ordered.running_max("value"),
        first=ordered.first_non_null("value"),
        last=ordered.latest("value"),
    )
    window = Window.partitionBy("key").orderBy(F.desc("at"))
    native_exprs = [
        F.row_number(),
        F.lag("value"),
        F.lead("at"),
        F.sum("value"),
        F.max("value"),
    ]
    native_exprs += [
        F.first("value", ignorenulls=True),
        F.last("value", ignorenulls=True),
    ]
    expected_df = df.select("*", *[expr.over(window) for expr in native_exprs]).toDF(
        *sliced_window.rows.columns
    )
    assert sliced_window.sliced is not None
    chained_df = sliced_window.add(earlier_total=ordered.previous("total")).rows
    assert to_multiset(chained_df) == to_multiset(
        expected_df.withColumn("earlier_total", F.lag("total").over(window))
    )


def test_as_of_join_selects_latest_start_among_nested_intervals(session):
    rng = random.Random(3)
    starts = dict.fromkeys(
        (random_skewed_key(rng), random_timestamp(rng)) for _ in range(150)
    )
    intervals = [
        (key, start, start + TICK * rng.choice([-1, 0, 0, 1, 3, 9, 40]))
        for key, start in starts
    ]
    points = [
        (key, day(1) + timedelta(microseconds=offset))
        for key in (None, 1, 2, 3, 4)
        for offset in range(-1, 200)
    ]
    timeline = build_version_timeline(
        create_df(session, intervals, "key int, s timestamp_ntz, e timestamp_ntz"),
        ["key"],
        ("s", "e"),
    )
    joined_df = as_of_join(
        create_df(session, points, "key int, at timestamp_ntz"),
        timeline,
        ["key"],
        "at",
        VISIBLE_FROM_COLUMN,
    )
    assert to_multiset(
        joined_df.selectExpr("key", "at", "IF(at <= e, s, NULL)")
    ) == Counter(
        (
            key,
            as_of,
            max(
                (
                    s
                    for other_key, s, e in intervals
                    if key and other_key == key and s <= as_of <= e
                ),
                default=None,
            ),
        )
        for key, as_of in points
    )


def test_overlap_join_returns_each_overlapping_pair_once(session):
    rng = random.Random(4)

    def generate_intervals(count):
        starts = [(random_skewed_key(rng), random_timestamp(rng)) for _ in range(count)]
        return [
            (key, start, start + timedelta(microseconds=rng.choice([-1, 0, 2, 5, 90])))
            for key, start in starts
        ]

    left = generate_intervals(120)
    right = generate_intervals(150)
    pairs_df = overlap_join(
        create_df(session, left, "key int, a timestamp_ntz, b timestamp_ntz"),
        create_df(session, right, "key int, x timestamp_ntz, y timestamp_ntz"),
        ["key"],
        ("a", "b"),
        ("x", "y"),
    )
    assert to_multiset(pairs_df) == Counter(
        (key, a, b, x, y)
        for key, a, b in left
        for other_key, x, y in right
        if key and key == other_key and max(a, x) <= min(b, y)
    )


def test_latest_per_key_applies_window_group_limit_before_shuffle(spark, small_tables):
    plan = get_physical_plan(merging.latest_per_key(spark, small_tables))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_snapshot_pushes_down_time_predicate(spark, small_tables):
    plan = get_physical_plan(reading.snapshot_as_of(spark, small_tables))
    assert re.search(r"PushedFilters: \[[^\n]*sys_effective", plan)


def test_merge_does_not_shuffle_bucketed_history(strained):
    spec = replace(ITEM, buckets=8)
    warehouse = Warehouse.scratch(strained)
    history_df = warehouse.materialize(
        "item_hist", history(strained, {1: "[1@1] 2@2"}), spec.layout
    )
    batch_df = warehouse.materialize("item_incr", batch(strained, {1: "3@4"}))
    merged_df = merge_history(
        history_df, batch_df, deleted(strained, 2), spec, run_at()
    )
    plan = get_physical_plan(merged_df.repartition(8, *spec.key))
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "item_hist" in line
    ]
    assert len(scans) == 3
    assert all("Bucketed: true" in scan for scan in scans)
    assert sum(c.UPDATED_BY in scan for scan in scans) == 2
    assert "REPARTITION_BY_NUM" not in plan
    assert not any(
        "Exchange" in node for scan in scans for node in get_plan_ancestors(plan, scan)
    )
    assert len(warehouse.replace("item_hist", merged_df, spec.layout).inputFiles()) == 1


def test_small_batch_prefilters_large_table_to_avoid_shuffle(spark):
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES_CONF, -1)
    batch_df = batch(session, {1: "1@4", 2: "3@1", None: "2@5"})
    unmatched_records = dict.fromkeys(range(3, 100), "1@1")
    screened_df = screen_arrivals(
        batch_df,
        history(session, {1: "1@1", 2: "2@2", **unmatched_records}),
        None,
        ITEM,
    )
    assert "LeftSemi" in get_physical_plan(screened_df)
    flags_df = screened_df.select("id", "is_seen", "is_stale")
    assert set(to_multiset(flags_df)) == {
        (1, True, False),
        (2, False, True),
        (None, False, False),
    }
    upserted_df = upsert_latest(
        batch(session, {1: "0@1", 2: "2@2", None: "1@1", **unmatched_records}),
        batch_df,
        ITEM,
    )
    assert "LeftAnti" in get_physical_plan(upserted_df)
    assert to_multiset(upserted_df.select("id", "ts")) == {
        (1, 1): 1,
        (2, 2): 1,
        (None, 2): 1,
        **{(key, 1): 1 for key in unmatched_records},
    }
