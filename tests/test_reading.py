"""Test history queries and validation against hand-computed results, mostly at interval boundaries."""

from datetime import date

from pyspark.sql import functions as F

from everwas import HistorySpec
from everwas import columns as c
from everwas.functions.times import TICK, format_timestamp
from everwas.operators import changelog, facts, integrity, lookups, snapshots
from tests.building import ITEM, batch, day, create_df, history
from tests.comparing import to_multiset

ORDER = HistorySpec("order", "number")


def build_order_history(spark, versions_by_key):
    """Build an order history in which the last digit of each order number is the referenced item ID."""
    return (
        history(spark, versions_by_key)
        .withColumn("number", F.col("id"))
        .withColumn("id", F.col("id") % 10)
    )


def test_close_gap_has_no_point_in_time_match_but_has_nearest_version(spark):
    history_df = history(spark, {1: "[1@2] [2@5]x"})
    end = day(5) - c.CLOSE_GAP
    expected = {
        None: (None, None, "unknown"),
        day(2) - TICK: (None, day(2), "early"),
        day(2): ("v1", day(2), "as_of"),
        end: ("v1", day(2), "as_of"),
        end + TICK: (None, day(2), "as_of"),
        day(5): ("v2", day(5), "as_of"),
        day(9): (None, day(5), "as_of"),
    }
    events_df = create_df(
        spark,
        [(1, "east", event_time) for event_time in expected],
        f"id bigint, {c.ENVIRONMENT} string, at timestamp_ntz",
    )
    joined_df = lookups.point_in_time_join(
        events_df, "at", history_df, ITEM, ["name"]
    ).drop("item_from_dt")
    assert {
        row.at: row[3:]
        for row in lookups.join_nearest_version(
            joined_df, "at", history_df, ITEM
        ).collect()
    } == expected


def test_orphan_references_are_classified_as_early_lapsed_or_unknown(spark):
    child_df = build_order_history(
        spark, {11: "[1@1] [2@2] [3@3] 4@9", 21: "1@1", 12: "1@3"}
    )
    orphans_df = lookups.find_orphan_references(
        child_df, ORDER, history(spark, {1: "[1@3]x"}), ITEM
    ).drop(c.ENVIRONMENT)
    assert set(to_multiset(orphans_df)) == {
        (1, "early", 3, 2, day(1), day(2)),
        (1, "lapsed", 1, 1, day(9), day(9)),
        (2, "unknown", 1, 1, day(3), day(3)),
    }


def test_temporal_join_splits_intervals_when_either_side_changes(spark):
    child_df = build_order_history(spark, {11: "[1@1] 2@4"})
    parent_df = history(spark, {1: "[7@2] 8@3"})
    joined_df = lookups.temporal_join(
        child_df, ORDER, ["ts"], parent_df, ITEM, ["name"]
    )
    assert set(
        to_multiset(joined_df.select("valid_from_dt", "valid_to_dt", "ts", "name"))
    ) == {
        (day(2), day(3) - c.CLOSE_GAP, 1, "v7"),
        (day(3), day(4) - c.CLOSE_GAP, 1, "v8"),
        (day(4), c.OPEN_END, 2, "v8"),
    }


def test_snapshot_diff_ignores_reverted_changes(spark):
    history_df = history(
        spark,
        {1: "[1@1] [2@3] 1@4", 2: "[1@1] 2@3", 3: "[1@2]x", 4: "1@4", 5: "[1@3]x"},
    )
    diff_df = snapshots.snapshot_diff(history_df, ITEM, day(2), day(5), ["name"]).drop(
        c.ENVIRONMENT
    )
    assert set(to_multiset(diff_df)) == {
        (2, "changed", "v1", "v2"),
        (3, "removed", "v1", None),
        (4, "added", None, "v1"),
    }


def test_periodic_snapshot_forward_fills_days_without_loads(spark):
    history_df = history(spark, {1: "[1@1] 2@4", 2: "[1@2]x"})
    daily_df = facts.build_periodic_snapshot(
        history_df, ITEM, ["name"], ["id"], date(2024, 1, 2), date(2024, 1, 5)
    )
    assert {(row.snapshot_date.day, *row[1:]) for row in daily_df.collect()} == {
        (2, "v1", 2, 3),
        (3, "v1", 1, 1),
        (4, "v2", 1, 1),
        (5, "v2", 1, 1),
    }


def test_record_recreated_after_delete_emits_insert_event(spark):
    history_df = history(spark, {1: "[1@1] [2@2]x 3@5"})
    events_df = changelog.build_change_events(history_df, ITEM, after=day(1)).select(
        "change_dt", "operation", "previous_ts"
    )
    assert set(to_multiset(events_df)) == {
        (day(2), "update", 1),
        (day(3), "delete", None),
        (day(5), "insert", None),
    }
    assert {
        (row.load_date.day, *row[2:])
        for row in changelog.compute_history_churn(history_df, ITEM).collect()
    } == {
        (1, 1, 0, 0, 0, 1, 1),
        (2, 0, 0, 1, 0, 1, 2),
        (3, 0, 0, 0, 1, 0, 2),
        (5, 0, 1, 0, 0, 1, 3),
    }


def test_source_time_history_includes_late_and_recurring_tokens(spark):
    history_df = history(spark, {1: "[1@1] 3@5"})
    batch_df = batch(spark, {1: "1@2 2@3 0@3 1@7"})
    source_time_df = changelog.build_source_time_history(
        history_df, batch_df, ITEM
    ).drop(*ITEM.key)
    assert set(to_multiset(source_time_df)) == {
        (1, 1, day(1), day(2), day(3)),
        (2, 2, day(3), day(3), day(5)),
        (3, 3, day(5), day(5), day(7)),
        (4, 1, day(7), day(7), None),
    }
    assert to_multiset(
        changelog.find_recurring_tokens(history_df, batch_df, ITEM).drop(*ITEM.key)
    ) == {(1, 2, day(1), day(7)): 1}


def test_validate_history_reports_each_violation_type(spark):
    version_pairs = dict.fromkeys(range(1, 7), "[1@1] 2@2")
    base_df = history(
        spark, {**version_pairs, 7: "1@1 2@2", 8: "[1@1] 1@2", 9: "[1@1]x 2@2"}
    )
    # Inject synthetic corruption. Record 1 stays valid, and record 9's gap is allowed because it follows a delete.
    valid_to_sql = f"""CASE WHEN ts = 2 THEN {c.VALID_TO}
                   WHEN id IN (2, 9) THEN {c.VALID_TO} - INTERVAL 1 MICROSECOND
                   WHEN id = 3 THEN {c.VALID_TO} + INTERVAL 4320 MICROSECONDS
                   WHEN id = 4 THEN NULL ELSE {c.VALID_TO} END"""
    is_current_sql = f"CASE WHEN id = 5 THEN 2 * (2 - INT(ts)) ELSE {c.IS_CURRENT} END"
    corrupted_df = base_df.withColumns(
        {c.VALID_TO: F.expr(valid_to_sql), c.IS_CURRENT: F.expr(is_current_sql)}
    ).union(base_df.filter("id = 6"))
    assert set(
        to_multiset(integrity.validate_history(corrupted_df, ITEM).drop(c.ENVIRONMENT))
    ) == {
        (2, "gap", 1),
        (3, "overlap", 2),
        (4, "bad_interval", 1),
        (5, "bad_flag", 1),
        (5, "flag_end_mismatch", 1),
        (6, "repeated_row", 2),
        (7, "several_current", 2),
        (7, "overlap", 2),
        (8, "repeated_token", 2),
    }


def test_format_timestamp_is_unaffected_by_dst_transition(strained):
    timestamps = [c.OPEN_END, day(70).replace(hour=2, minute=30, microsecond=5000)]
    formatted_df = create_df(
        strained, [(timestamp,) for timestamp in timestamps], "at timestamp_ntz"
    ).select(format_timestamp("at"))
    assert set(to_multiset(formatted_df)) == {
        ("9999-12-31 00:00:00.000000",),
        ("2024-03-10 02:30:00.005000",),
    }
