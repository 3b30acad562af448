"""Test audit log reports against manually calculated results."""

from everwas import columns as c
from everwas.operators import load_log
from everwas.servicedesk.schemas import SCHEMAS
from tests.building import day, create_df
from tests.comparing import to_multiset


def build_audit_log(spark, loads):
    """Build a log from (batch ID, day, one-letter file names, environment) tuples, with ten new rows per file."""
    rows = [
        (
            batch_id,
            file,
            environment,
            "item",
            "shop",
            c.NEW_ROW,
            10,
            day(day_num),
            None,
            None,
        )
        for batch_id, day_num, files, environment in loads
        for file in files
    ]
    return create_df(spark, rows, SCHEMAS[c.LOAD_LOG_TABLE])


def test_finds_retry_after_many_loads_with_partial_file_overlap(session):
    partial_loads = [
        (f"{file}{n}", n, file + chr(200 + n), "east")
        for file in "ab"
        for n in range(2, 30)
    ]
    loads = [
        ("failed", 1, "ab", "east"),
        ("same time", 1, "abc", "east"),
        ("y", 40, "ab", "east"),
    ]
    retried_df = load_log.find_retried_runs(
        build_audit_log(session, [*loads, ("x", 40, "abd", "east"), *partial_loads])
    )
    assert to_multiset(retried_df) == {("failed", "item", day(1), 2, "x", day(40)): 1}


def test_rollup_counts_only_last_daily_attempt_at_every_level(spark):
    log_df = build_audit_log(
        spark,
        [
            ("failed", 1.1, "ab", "west"),
            ("retry", 1.2, "abc", "east"),
            ("next", 40, "d", "east"),
        ],
    )
    rollup_df = load_log.roll_up_load_counts(log_df).select(
        "detail_level", "runs", "total_rows"
    )
    assert to_multiset(rollup_df) == dict.fromkeys(
        [(3, 1, 30), (3, 1, 10), (2, 2, 40), (1, 2, 40), (0, 2, 40)], 1
    )


def test_finds_missing_days_between_first_feed_load_and_latest_overall_load(spark):
    days_by_env = {"east": (1, 2, 5, 9), "west": (4, 6)}
    log_df = build_audit_log(
        spark,
        [(f"{env}{n}", n, "a", env) for env, days in days_by_env.items() for n in days],
    )
    gaps = load_log.find_missing_load_days(log_df).collect()
    assert {
        (row[1], row.first_missing_date.day, row.last_missing_date.day, *row[4:])
        for row in gaps
    } == {
        ("east", 3, 4, 2, False),
        ("east", 6, 8, 3, False),
        ("west", 5, 5, 1, False),
        ("west", 7, 9, 3, True),
    }
