"""Test batch, history and audit log reports against hand-computed results."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from everwas import columns as c
from everwas.operators import (
    changelog,
    changes,
    facts,
    hierarchy,
    integrity,
    load_log,
    profiling,
    snapshots,
)
from everwas.operators.arrivals import superseded_rows
from everwas.operators.deletes import (
    FEED_COLUMN,
    ID_FEED,
    SYNC_FEED,
    audit_delete_feeds,
)
from everwas.servicedesk.schemas import SCHEMAS
from tests.building import ITEM, batch, day, deleted, create_df, history
from tests.comparing import to_multiset


def with_names_by_token(df, **tokens_by_name):
    """Set `name` based on each row's token, using null for unmapped tokens."""
    name_exprs = [
        F.when(F.col("ts").isin(tokens), name)
        for name, tokens in tokens_by_name.items()
    ]
    return df.withColumn("name", F.coalesce(*name_exprs))


def log(spark, *entries):
    """Build an audit log from (batch ID, table, file name, label, row count, day) tuples."""
    rows = [
        (
            batch_id,
            file_name,
            "east",
            table,
            "shop",
            label,
            row_count,
            day(day_number),
            None,
            None,
        )
        for batch_id, table, file_name, label, row_count, day_number in entries
    ]
    return create_df(spark, rows, SCHEMAS[c.LOAD_LOG_TABLE])


def collect_sorted_rows(df, *columns) -> list[tuple]:
    return sorted(to_multiset(df.select(*columns)).elements(), key=repr)


def test_superseded_rows_identifies_lost_versions(spark):
    superseded_df = superseded_rows(
        batch(spark, {1: "1@4 2@5 3@6 3@7", 2: "9@4"}),
        history(spark, {1: "[1@1]"}),
        ITEM,
    )
    assert collect_sorted_rows(
        superseded_df, "key_sequence_num", "ts", "winner_ts", "fate"
    ) == [
        (2, 3, 3, "same_as_winner"),
        (3, 2, 3, "lost"),
        (4, 1, 3, "already_stored"),
    ]


def test_change_detection_requires_different_token_and_later_file_in_same_row(spark):
    history_df = history(spark, {1: "1@3", 2: "1@3", 3: "1@3", 4: "1@3", 5: "[1@3]"})
    batch_df = batch(
        spark, {1: "2@4 3@5", 2: "1@4 2@3", 3: "2@4 1@5", 4: "-@4", 5: "2@4"}
    )
    assert collect_sorted_rows(
        changes.detect_changes(history_df, batch_df, ITEM), "id"
    ) == [(1,), (3,)]


def test_stale_and_deleted_arrivals_are_dropped(spark):
    batch_df = batch(spark, {1: "7@2 8@3 9@4", (1, "west"): "6@1"})
    assert collect_sorted_rows(
        changes.drop_stale_arrivals(batch_df, history(spark, {1: "[1@3]"}), ITEM), "ts"
    ) == [(6,), (9,)]
    assert collect_sorted_rows(
        changes.drop_deleted_keys(batch_df, deleted(spark, 1, 1, None), ITEM), "ts"
    ) == [(6,)]


def test_delete_feed_audit_reports_status_per_key(spark):
    entries = [
        (1, day(4), ID_FEED),
        (1, day(5), SYNC_FEED),
        (2, None, ID_FEED),
        (3, day(1), SYNC_FEED),
    ]
    deletes_df = create_df(
        spark,
        [*entries, (None, None, ID_FEED)],
        f"id long, {c.FILE_TIME} timestamp_ntz, {FEED_COLUMN} string",
    )
    history_df = history(spark, {1: "1@1", 2: "[1@1]x"})
    batch_df = batch(spark, {1: "2@5 3@6 3@6", 2: "2@9"})
    audit_df = audit_delete_feeds(
        deletes_df.withColumn(c.ENVIRONMENT, F.lit("east")), history_df, batch_df, ITEM
    )
    assert collect_sorted_rows(audit_df.drop(c.ENVIRONMENT), "*") == [
        (1, True, True, day(5), "pending", 3, 2),
        (2, True, False, None, "applied", 1, 0),
        (3, False, True, day(1), "never_loaded", 0, 0),
    ]


def test_profile_landing_reports_metrics_per_file(spark):
    profile_df = profiling.profile_landing(
        batch(spark, {1: "1@4 1@4 -@4 2@-", 2: "1@4", None: "1@4"}), ITEM
    )
    assert collect_sorted_rows(profile_df, "*") == [
        ("file-4", 5, 1, 1, 0, 2, 1, 1),
        ("file-None", 1, 0, 0, 1, 1, 1, 0),
    ]


def test_ties_require_different_tokens_in_latest_file(spark):
    ties_df = profiling.find_latest_row_ties(
        batch(spark, {1: "9@3 2@4 3@4 3@4", 2: "1@4 1@4", 3: "1@4 2@4 3@5"}), ITEM
    )
    assert collect_sorted_rows(ties_df, "*") == [(1, "east", day(4), 3, 2, 1, 3)]


def test_detects_payload_change_with_unchanged_token(spark):
    batch_df = with_names_by_token(
        batch(spark, {1: "1@4", 2: "2@4 2@5", 3: "4@4"}), v2=[2], other=[4]
    )
    silent_changes_df = profiling.find_silent_payload_changes(
        batch_df, history(spark, {1: "[1@1]", 2: "2@1", 3: "3@1"}), ITEM
    )
    assert collect_sorted_rows(silent_changes_df, "*") == [(1, "east", 1, 2, "name")]


def test_detects_reprocessed_files(spark):
    log_df = log(
        spark,
        ("a", "item", "file-4", c.NEW_ROW, 5, 5),
        ("a", "item", "file-4", c.DUPLICATE, 1, 5),
        ("b", "item", "file-4", c.NO_CHANGE, 6, 7),
        ("c", "Item", "file-5", c.NEW_ROW, 1, 7),
    )
    reprocessed_df = profiling.find_reprocessed_files(
        batch(spark, {1: "1@4 1@4 2@5"}), log_df, ITEM
    )
    assert collect_sorted_rows(reprocessed_df, "*") == [
        ("file-4", 2, 2, day(5), day(7))
    ]


def test_skew_counts_null_as_a_value(spark):
    skew_df = profiling.measure_distribution_skew(
        batch(spark, {None: "1@4 2@4 3@4", 1: "4@4"}), ["id", "ts"]
    )
    assert collect_sorted_rows(skew_df, "*") == [
        ("id", 4, 2, 3, 3, 0.75),
        ("ts", 4, 4, 0, 1, 0.25),
    ]


def test_current_snapshot_counts_versions_across_deletes(spark):
    snapshot_df = snapshots.current_snapshot(
        history(spark, {1: "[1@1]x 2@5", 2: "[1@1]x", 3: "1@2 2@3"}), ITEM
    )
    assert collect_sorted_rows(
        snapshot_df, "id", "ts", "first_loaded_dt", "version_count"
    ) == [(1, 2, day(1), 2), (3, 2, day(2), 2)]


def test_column_changes_ignore_token_only_updates(spark):
    changes_df = changelog.get_column_changes(
        with_names_by_token(
            history(spark, {1: "[1@1] [2@2] [3@3]x 4@6"}), a=[1, 2], A=[4]
        ),
        ITEM,
    )
    assert collect_sorted_rows(
        changes_df, c.VALID_FROM, "column_name", "old_value", "new_value"
    ) == [
        (day(3), "name", "a", None),
        (day(6), "name", None, "A"),
    ]


def test_time_in_state_counts_reentry_after_state_change_or_delete(spark):
    history_df = with_names_by_token(
        history(spark, {1: "[1@1] [2@2] [3@3] [4@5]x 5@8"}), open=[1, 2, 4, 5]
    )
    states_df = changelog.compute_time_in_state(history_df, ITEM, "name", day(10))

    def duration_micros(days: int, num_close_gaps: int) -> int:
        return (timedelta(days=days) - num_close_gaps * c.CLOSE_GAP) // timedelta(
            microseconds=1
        )

    assert collect_sorted_rows(
        states_df, "name", "held_micros", "times_entered", "first_entered_dt"
    ) == [
        ("open", duration_micros(5, 3), 3, day(1)),
        (None, duration_micros(2, 1), 1, day(3)),
    ]


def test_accumulating_snapshot_records_first_time_at_each_milestone(spark):
    history_df = with_names_by_token(
        history(spark, {1: "[1@1] [2@2] [3@3] [4@5]x", 2: "2@4"}),
        done=[1, 3],
        begun=[2],
    )
    milestones_df = facts.build_accumulating_snapshot(
        history_df, ITEM, "name", ["begun", "done"]
    )
    assert collect_sorted_rows(
        milestones_df,
        "id",
        "first_loaded_dt",
        "begun_dt",
        "done_dt",
        "deleted_dt",
        "latest_name",
    ) == [
        (1, day(1), day(2), day(1), day(6), None),
        (2, day(4), day(4), None, None, "begun"),
    ]


def test_facts_roll_up_to_ancestors_as_of_event_time(spark):
    accounts_df = history(spark, {1: "10@1", 2: "20@1", 3: "[1@1] 2@5"})
    bridge_df = hierarchy.build_hierarchy_bridge(
        accounts_df.withColumn("owner", F.expr("IF(id = 3, ts, NULL)")), ITEM, "owner"
    )
    charges = [
        (3, "east", day(4), 100),
        (3, "east", day(5), 20),
        (2, "east", day(40), 3),
        (3, "east", day(0), 7),
    ]
    charges_df = create_df(
        spark,
        charges,
        f"id long, {c.ENVIRONMENT} string, booked timestamp_ntz, cents long",
    )
    rollup_df = hierarchy.roll_up_facts(
        charges_df, "booked", ["cents"], bridge_df, ITEM
    )
    assert collect_sorted_rows(
        rollup_df, "ancestor_key", "facts", "own_facts", "cents"
    ) == [
        (1, 1, 0, 100),
        (2, 1, 0, 20),
        (2, 1, 1, 3),
        (3, 2, 2, 120),
    ]


def test_repair_preview_lists_only_changed_rows(spark):
    corrupted_df = history(spark, {1: "1@1 2@3", 2: "1@1", 3: "[1@1] 2@2"}).union(
        history(spark, {2: "1@1"})
    )
    preview_df = integrity.compare_histories(
        corrupted_df, integrity.repair(corrupted_df, ITEM)[0]
    )
    assert collect_sorted_rows(
        preview_df, "id", "ts", c.IS_CURRENT, "left_copies", "right_copies"
    ) == [
        (1, 1, 0, 0, 1),
        (1, 1, 1, 1, 0),
        (2, 1, 1, 2, 1),
    ]


def test_load_run_summary_aggregates_by_label(spark):
    entries = [("f", c.NEW_ROW, 3, 2), ("f", c.DUPLICATE, 1, 2), (None, "other", 8, 1)]
    log_df = log(
        spark,
        *[("a", "item", *entry) for entry in entries],
        ("a", None, "g", c.DELETED_ROW, 0, 2),
    )
    assert collect_sorted_rows(load_log.load_run_summary(log_df), "*") == [
        ("a", "item", day(1), 1, 3, 0, 1, 0, 12, 0.25),
        ("a", None, day(2), 1, 0, 0, 0, 0, 0, None),
    ]


def test_log_history_reconciliation_reports_mismatches_on_both_sides(spark):
    log_df = log(
        spark,
        ("a", "item", "file-1", c.NEW_ROW, 2, 1),
        ("b", "item", "file-2", c.NEW_ROW, 4, 2),
    )
    mismatches_df = load_log.reconcile_log_history(
        log_df, history(spark, {1: "[1@1] 2@3", 2: "1@1"}), ITEM
    )
    assert collect_sorted_rows(mismatches_df, "*") == [
        (day(2), "file-2", 4, 0),
        (day(3), "file-3", 0, 1),
    ]


def test_only_latency_over_one_day_counts_as_late(spark):
    history_df = history(spark, {1: "1@1", 2: "1@2", 3: "1@6"})
    history_df = history_df.withColumn(
        c.VALID_FROM, F.expr("TIMESTAMP_NTZ '2024-01-03'")
    )
    assert collect_sorted_rows(load_log.compute_load_latency(history_df), "*") == [
        ("east", date(2024, 1, 3), 3, 0.0, 2 * 86400.0, 1)
    ]
