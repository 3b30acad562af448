from dataclasses import replace
from functools import partial
from threading import Barrier

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from everwas import (
    BadFlagsError,
    CountMismatchError,
    DuplicateKeyError,
    Layout,
    Load,
    MissingHistoryError,
    OldRunTimeError,
    SchemaMismatchError,
    Warehouse,
    create_history,
    load_tables,
    run_load,
)
from everwas import columns as c
from everwas.jobs.backlog import load_backlog
from everwas.jobs.full_extract import FullExtractLoad
from everwas.jobs.load import consume_batch, build_load_report
from everwas.jobs.preflight import run_preflight_checks
from everwas.jobs.quarantine import (
    QUARANTINE_REASON,
    load_with_quarantine,
    quarantine_incomplete_rows,
    quarantine_table,
)
from everwas.operators.integrity import validate_history
from everwas.operators.rewrites import roll_back_history
from everwas.session import run_concurrently, create_isolated_session
from tests.building import (
    ITEM,
    batch,
    day,
    deleted,
    history,
    prepare_load,
    run_at,
    to_shorthand,
    stopped_before_publishing,
    read_stored_shorthand,
    list_table_names,
)
from tests.comparing import to_multiset

TABLES_AFTER_CLEANUP = {"item_hist", "item_incr", c.LOAD_LOG_TABLE}


def logged(warehouse) -> dict:
    return dict(
        warehouse.read(c.LOAD_LOG_TABLE)
        .groupBy(c.COUNT_LABEL)
        .sum("total_rows")
        .collect()
    )


def test_load_publishes_logs_and_cleans_up(spark, warehouse):
    prepare_load(warehouse, {1: "1@1", 2: "1@1", 3: "1@1"}, {1: "2@4 3@5", 2: "1@4"})
    result = run_load(warehouse, ITEM, "run", "parent", deletes=deleted(spark, 3))
    assert (result.outcome, result.landed_rows) == ("published", 3)
    assert read_stored_shorthand(warehouse) == {1: "[1@1] 3@5", 2: "1@1", 3: "[1@1]x"}
    assert logged(warehouse) == {c.NEW_ROW: 1, c.NO_CHANGE: 1, c.DUPLICATE: 1}
    assert warehouse.read("item_incr").isEmpty()
    assert list_table_names(warehouse) == TABLES_AFTER_CLEANUP


def test_initial_load_requires_history_table(spark, warehouse):
    warehouse.materialize("item_incr", batch(spark, {1: "1@4"}))
    with pytest.raises(MissingHistoryError, match="item_hist"):
        run_load(warehouse, ITEM)
    create_history(warehouse, ITEM)
    assert warehouse.read("item_hist").dtypes == history(spark, {}).dtypes
    run_load(warehouse, ITEM)
    assert read_stored_shorthand(warehouse) == {1: "1@4"}


def test_empty_batch_skips_load_and_deletes(spark, warehouse):
    load = prepare_load(warehouse, {1: "1@1"}, {}, deletes=deleted(spark, 1))
    assert load.run(run_at()).outcome == "empty"
    assert read_stored_shorthand(warehouse) == {1: "1@1"}
    assert not warehouse.exists(c.LOAD_LOG_TABLE)


@pytest.mark.parametrize(
    ("before", "landed", "error"),
    [
        ({1: "[1@1] 2@3"}, {1: "1@4"}, CountMismatchError),
        ({1: "1@1"}, {1: "2@4 1@5"}, CountMismatchError),
        ({1: "[1@1]x"}, {1: "1@4"}, CountMismatchError),
        ({}, {None: "1@4"}, CountMismatchError),
        ({1: "1@1"}, {1: "-@4"}, DuplicateKeyError),
    ],
    ids=[
        "token returns",
        "loser closes",
        "only closed versions",
        "null key",
        "null token",
    ],
)
def test_failed_validation_modifies_only_audit_log(
    spark, warehouse, before, landed, error
):
    landed = {**landed, 9: "1@9"}
    with pytest.raises(error):
        prepare_load(warehouse, before, landed).run(run_at())
    assert read_stored_shorthand(warehouse) == before
    assert to_multiset(warehouse.read("item_incr")) == to_multiset(batch(spark, landed))
    assert c.NEW_ROW in logged(warehouse)


def test_retry_reconciles_only_its_own_counts(warehouse):
    load = prepare_load(warehouse, {1: "1@1"}, {1: "-@4", 2: "1@4"})
    warehouse.replace(
        "item_incr", warehouse.read("item_incr"), Layout(partition_by=[c.EXTRACT_RUN])
    )
    failed_result = load.attempt(run_at())
    assert tuple(build_load_report(load, failed_result).first()) == (
        "item",
        "duplicate_keys",
        2,
        3,
        1,
        1,
        2,
    )
    quarantine_incomplete_rows(warehouse, ITEM, failed_result.run)
    assert tuple(build_load_report(load, load.attempt(run_at(1))).first()) == (
        "item",
        "published",
        1,
        1,
        2,
        2,
        0,
    )
    assert warehouse.read(c.LOAD_LOG_TABLE).select("batch_id").distinct().count() == 2
    assert warehouse.layout("item_incr").partition_by == [c.EXTRACT_RUN]
    assert list_table_names(warehouse) == TABLES_AFTER_CLEANUP | {
        quarantine_table(ITEM)
    }


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_load_recovers_from_interruption_at_any_publish_step(spark, warehouse, renames):
    load = prepare_load(warehouse, {1: "1@1"}, {1: "2@4"})
    load.prepare(warehouse.read("item_incr"), run_at())
    for old_name, new_name in [
        ("item_hist", "item_hist_previous"),
        ("item_hist_work", "item_hist"),
    ][:renames]:
        spark.sql(
            f"ALTER TABLE {warehouse.name(old_name)} RENAME TO {warehouse.name(new_name)}"
        )
    load.run(run_at(1))
    assert read_stored_shorthand(warehouse) == {1: "[1@1] 2@4"}
    assert logged(warehouse) == (
        {c.NEW_ROW: 1, c.NO_CHANGE: 1} if renames == 2 else {c.NEW_ROW: 2}
    )
    assert list_table_names(warehouse) == TABLES_AFTER_CLEANUP


@pytest.mark.parametrize(
    "layout",
    [Layout(), Layout(partition_by=[c.EXTRACT_RUN])],
    ids=["plain", "partitioned"],
)
def test_rows_and_deletes_arriving_mid_load_are_deferred_to_next_load(session, layout):
    warehouse = Warehouse.scratch(session)
    warehouse.materialize("item_hist", history(session, {1: "1@1", 2: "1@1"}))
    warehouse.materialize("item_incr", batch(session, {1: "2@4"}), layout)
    warehouse.materialize(
        "gone", deleted(session, 9), Layout(partition_by=[c.ENVIRONMENT])
    )
    late_df = batch(session, {2: "2@4", 3: "1@5"})

    class LoadWithLateArrivals(Load):
        def audit(self, *args):
            warehouse.append("item_incr", late_df)
            warehouse.append("gone", deleted(session, 1))
            super().audit(*args)

    assert (
        LoadWithLateArrivals(warehouse, ITEM, warehouse.read("gone"))
        .run(run_at())
        .landed_rows
        == 1
    )
    assert (read_stored_shorthand(warehouse), logged(warehouse)) == (
        {1: "[1@1] 2@4", 2: "1@1"},
        {c.NEW_ROW: 1},
    )
    assert (
        to_multiset(warehouse.read("item_incr")),
        warehouse.layout("item_incr"),
    ) == (to_multiset(late_df), layout)
    Load(warehouse, ITEM, warehouse.read("gone")).run(run_at(1))
    assert read_stored_shorthand(warehouse) == {
        1: "[1@1] [2@4]x",
        2: "[1@1] 2@4",
        3: "1@5",
    }


@pytest.mark.parametrize("late_run", ["new", "done: 100% a=b"])
def test_removes_only_loaded_rows_from_partitioned_landing_table(
    spark, warehouse, late_run
):
    def build_extract(key, run_id):
        return batch(spark, {key: "1@4"}).withColumn(
            c.EXTRACT_RUN, F.lit(run_id).cast("string")
        )

    batch_df = build_extract(1, "done: 100% a=b").union(build_extract(2, None))
    warehouse.materialize("item_incr", batch_df, Layout(partition_by=[c.EXTRACT_RUN]))
    snapshot = warehouse.snapshot("item_incr")
    warehouse.append("item_incr", build_extract(3, late_run))
    consume_batch(warehouse, snapshot)
    assert to_multiset(warehouse.read("item_incr")) == to_multiset(
        build_extract(3, late_run)
    )


def test_load_is_not_published_when_audit_rows_are_missing(warehouse, monkeypatch):
    original_append = Warehouse.append
    monkeypatch.setattr(
        Warehouse,
        "append",
        lambda self, table, df: original_append(self, table, df.limit(0)),
    )
    with pytest.raises(CountMismatchError):
        prepare_load(warehouse, {1: "1@1"}, {1: "2@4"}).run(run_at())
    assert read_stored_shorthand(warehouse) == {1: "1@1"}


def test_concurrent_loads_do_not_lose_audit_rows(spark, warehouse):
    specs = [replace(ITEM, table=name) for name in "abc"]
    barrier = Barrier(3)

    class SynchronizedLoad(Load):
        def audit(self, *args):
            barrier.wait(timeout=300)
            super().audit(*args)

    def run_isolated_load(spec):
        thread_warehouse = Warehouse(create_isolated_session(spark), warehouse.database)
        prepare_load(thread_warehouse, {}, {1: "1@4 2@5"}, spec)
        return SynchronizedLoad(thread_warehouse, spec).run(run_at()).outcome

    assert (
        run_concurrently(spark, *[partial(run_isolated_load, spec) for spec in specs])
        == ["published"] * 3
    )
    assert logged(warehouse) == {c.NEW_ROW: 3, c.DUPLICATE: 3}


def test_full_extract_closes_missing_keys_unless_newer_or_in_another_environment(
    spark, warehouse
):
    before = {1: "1@1", 2: "1@1", 3: "1@1", 4: "1@4", 5: "1@1", (1, "west"): "1@1"}
    prepare_load(warehouse, before, {1: "1@4", 2: "2@5", 5: "1@4", 6: "1@4"})
    FullExtractLoad(warehouse, ITEM, deleted(spark, 5)).run(run_at())
    assert read_stored_shorthand(warehouse) == {
        **before,
        2: "[1@1] 2@5",
        3: "[1@1]x",
        5: "[1@1]x",
        6: "1@4",
    }


def test_rejects_stale_run_time_and_invalid_flags(warehouse):
    load = prepare_load(warehouse, {1: "1@3"}, {2: "1@4"})
    with pytest.raises(OldRunTimeError):
        load.run(replace(run_at(), time=day(3)))
    assert (
        run_preflight_checks(warehouse, [ITEM], day(3)).first().verdict
        == "old_run_time"
    )
    warehouse.replace(
        "item_hist", warehouse.read("item_hist").withColumn(c.IS_CURRENT, F.lit(2))
    )
    with pytest.raises(BadFlagsError):
        load.run(run_at())


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda df: df.drop("name"), "missing columns: name"),
        (
            lambda df: df.withColumn("ts", F.col("ts").cast("int")),
            "retyped columns: ts",
        ),
    ],
)
def test_always_rejects_missing_columns_and_type_changes(warehouse, change, complaint):
    load = prepare_load(warehouse, {1: "1@1"}, {1: "2@4"}, add_columns=True)
    warehouse.replace("item_incr", change(warehouse.read("item_incr")))
    with pytest.raises(SchemaMismatchError, match=complaint):
        load.run(run_at())
    assert (
        run_preflight_checks(warehouse, [ITEM], run_at().time).first().verdict
        == "schema_mismatch"
    )


def test_new_column_evolves_history_schema_only_when_enabled(warehouse):
    load = prepare_load(warehouse, {1: "1@1", 2: "1@1"}, {1: "2@4", 2: "1@4"})
    warehouse.replace(
        "item_incr", warehouse.read("item_incr").withColumn("colour", F.lit("red"))
    )
    with pytest.raises(SchemaMismatchError, match="added columns: colour"):
        load.run(run_at())
    replace(load, add_columns=True).run(run_at())
    evolved_df = warehouse.read("item_hist")
    assert evolved_df.columns[:4] == ["id", "ts", "name", "colour"]
    assert set(to_multiset(evolved_df.select("id", "ts", "colour"))) == {
        (1, 1, None),
        (1, 2, "red"),
        (2, 1, None),
    }


def test_case_insensitive_load_preserves_case_in_history_and_log(warehouse):
    prepare_load(
        warehouse, {1: "1@1"}, {1: "2@4", (1, "East"): "3@5"}, ignore_case=True
    ).run(run_at())
    assert read_stored_shorthand(warehouse) == {1: "[1@1]", (1, "East"): "3@5"}
    log_df = warehouse.read(c.LOAD_LOG_TABLE).select("environment_name", c.COUNT_LABEL)
    assert set(to_multiset(log_df)) == {("east", c.DUPLICATE), ("East", c.NEW_ROW)}


def test_supports_column_names_with_spaces_and_binary_tokens(spark, warehouse):
    def to_source_schema(df):
        binary_df = df.withColumn("ts", F.unhex(F.lpad(F.hex("ts"), 16, "0")))
        return binary_df.withColumnsRenamed(
            {"id": "Item No", "ts": "Row Version", "name": "select"}
        )

    spec = replace(ITEM, primary_key="Item No", token="Row Version", buckets=2)
    warehouse.materialize(
        "item_hist", to_source_schema(history(spark, {1: "1@1", 2: "1@1"})), spec.layout
    )
    warehouse.materialize(
        "item_incr", to_source_schema(batch(spark, {1: "127@4 128@4", 2: "1@4"}))
    )
    run_load(warehouse, spec)
    decoded_df = warehouse.read("item_hist").selectExpr(
        "*", "`Item No` AS id", "conv(hex(`Row Version`), 16, 10) AS ts"
    )
    assert to_shorthand(decoded_df) == {1: "[1@1] 128@4", 2: "1@1"}


def test_load_preserves_history_bucketing(warehouse):
    prepare_load(
        warehouse, {1: "1@1"}, {1: "2@4", 2: "1@4"}, replace(ITEM, buckets=3)
    ).run(run_at())
    assert read_stored_shorthand(warehouse) == {1: "[1@1] 2@4", 2: "1@4"}
    assert warehouse.layout("item_hist") == replace(ITEM, buckets=3).layout


def test_failed_table_load_does_not_affect_other_tables(warehouse):
    valid_spec, invalid_spec, missing_spec = (
        replace(ITEM, table=name) for name in ("good", "bad", "absent")
    )
    loads = [
        prepare_load(warehouse, {1: "1@1"}, {1: "-@4"}, invalid_spec),
        Load(warehouse, missing_spec),
        prepare_load(warehouse, {}, {1: "1@4"}, valid_spec),
    ]
    results = load_tables(loads, run_at())
    assert [result.outcome for result in results] == [
        "duplicate_keys",
        "missing_history",
        "published",
    ]
    assert read_stored_shorthand(warehouse, valid_spec) == {1: "1@4"}
    runs_df = warehouse.read(c.LOAD_LOG_TABLE).select(
        "batch_id", "parent_pipeline_run_id"
    )
    assert set(to_multiset(runs_df)) == {
        (result.run.batch_id, "parent") for result in (results[0], results[2])
    }


def test_backlog_keeps_intermediate_versions_and_resumes_after_failure(warehouse):
    load = prepare_load(warehouse, {1: "1@1"}, {1: "2@4 3@5 4@6", None: "1@5"})
    assert [result.outcome for result in load_backlog(load, run_at)] == [
        "published",
        "count_mismatch",
    ]
    assert read_stored_shorthand(warehouse) == {1: "[1@1] 2@4"}

    quarantine_incomplete_rows(warehouse, ITEM, run_at())
    assert [result.run.time for result in load_backlog(load, run_at)] == [
        run_at(1).time,
        run_at(2).time,
    ]
    assert read_stored_shorthand(warehouse) == {1: "[1@1] [2@4] [3@5] 4@6"}
    assert warehouse.read("item_incr").isEmpty()
    assert list_table_names(warehouse) == TABLES_AFTER_CLEANUP | {
        quarantine_table(ITEM)
    }


def test_backlog_reprocesses_extract_interrupted_before_publish(warehouse):
    load = prepare_load(warehouse, {1: "1@1"}, {1: "2@4 3@5"})
    with stopped_before_publishing():
        load_backlog(load, run_at)
    assert len(load_backlog(load, run_at)) == 2
    assert read_stored_shorthand(warehouse) == {1: "[1@1] [2@4] 3@5"}


def test_rerun_does_not_duplicate_quarantined_rows(warehouse):
    load = prepare_load(warehouse, {}, {1: "1@4", 2: "-@4 -@4"})
    with stopped_before_publishing():
        load_with_quarantine(load, run_at())
    assert load_with_quarantine(load, run_at(1)).landed_rows == 1
    assert to_multiset(warehouse.read(quarantine_table(ITEM)).select("id")) == {(2,): 2}


def test_quarantines_only_rows_that_would_fail_the_load(spark, warehouse):
    before = {1: "[1@1] 2@3", 2: "1@1", 3: "[1@1]x", 4: "1@1", 5: "1@1"}
    landed = {1: "1@4", 2: "2@4 1@5", 3: "1@4", 4: "-@5 2@4", 5: "2@-"}
    result = load_with_quarantine(
        prepare_load(warehouse, before, landed, deletes=deleted(spark, 5)), run_at()
    )
    assert (result.outcome, result.landed_rows) == ("published", 1)
    assert read_stored_shorthand(warehouse) == {**before, 4: "[1@1] 2@4", 5: "[1@1]x"}
    assert to_multiset(
        warehouse.read(quarantine_table(ITEM)).select("id", QUARANTINE_REASON)
    ) == {
        (1, "old_version_returned"): 1,
        (2, "closed_by_loser"): 2,
        (3, "only_closed_versions"): 1,
        (4, "incomplete_row"): 1,
        (5, "incomplete_row"): 1,
    }
    assert warehouse.read("item_incr").isEmpty()


# Generate valid source data: each record's version token is its file's day number. Files may be late or duplicated.
_landed = st.dictionaries(
    st.integers(1, 12), st.lists(st.integers(1, 9), min_size=1, max_size=3), min_size=4
)


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    batches=st.lists(_landed, min_size=2, max_size=2),
    gone=st.sets(st.integers(1, 12), max_size=3),
)
def test_loads_keep_history_valid_and_support_replay_and_rollback(spark, batches, gone):
    warehouse = Warehouse.scratch(spark)
    load = prepare_load(warehouse, {}, {})
    snapshots = []
    for hour, days_by_key in enumerate([*batches, batches[-1]]):
        batch_df = batch(
            spark,
            {
                key: " ".join(f"{n}@{n}" for n in days)
                for key, days in days_by_key.items()
            },
        )
        warehouse.append("item_incr", batch_df.coalesce(1))
        replace(load, deletes=deleted(spark, *gone) if hour else None).run(run_at(hour))
        snapshots.append(to_multiset(warehouse.read("item_hist")))
    history_df = warehouse.read("item_hist")
    assert snapshots[2] == snapshots[1]
    assert history_df.count() == logged(warehouse)[c.NEW_ROW]
    assert validate_history(history_df, ITEM).isEmpty()
    assert to_multiset(roll_back_history(history_df, run_at(0).time)) == snapshots[0]
