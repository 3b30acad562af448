"""Test that loads and maintenance preserve table layout, distribute hot keys and avoid rewriting closed versions."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from everwas import DuplicateKeyError, Layout, Load, Warehouse, all_versions
from everwas import columns as c
from everwas.jobs import maintenance
from everwas.jobs.backlog import load_backlog
from tests.building import (
    ITEM,
    batch,
    day,
    deleted,
    history,
    prepare_load,
    run_at,
    to_shorthand,
    read_stored_shorthand,
)
from tests.comparing import to_multiset

ARCHIVING_SPEC = replace(ITEM, archive_closed=True)


@pytest.mark.parametrize(
    "layout",
    [
        Layout([c.ENVIRONMENT]),
        Layout([c.IS_CURRENT], 2, ["name"], [c.VALID_FROM, "id"]),
    ],
)
def test_load_and_maintenance_preserve_history_layout(spark, warehouse, layout):
    maintenance.materialize_history(
        warehouse, ITEM, history(spark, {1: "1@1", 2: "1@1", 3: "1@1"}), layout
    )
    warehouse.materialize("item_incr", batch(spark, {1: "2@4", (1, "west"): "1@4"}))
    Load(warehouse, ITEM, deleted(spark, 2)).run(run_at())
    maintenance.apply_pending_deletes(warehouse, ITEM, deleted(spark, 3), run_at(1))
    maintenance.rollback_history(warehouse, ITEM, run_at().time)
    assert read_stored_shorthand(warehouse) == {
        1: "[1@1] 2@4",
        (1, "west"): "1@4",
        2: "[1@1]x",
        3: "1@1",
    }
    assert warehouse.layout("item_hist") == layout


def test_hot_key_stays_distributed_across_files_after_load_and_rollback(strained):
    spec = replace(ITEM, buckets=3)
    warehouse = Warehouse.scratch(strained)
    hot_key_versions = " ".join(f"[{token}@1]" for token in range(100)) + " 100@2"
    initial_history = {0: hot_key_versions, **dict.fromkeys(range(1, 200), "1@1")}

    def count_hot_key_files() -> int:
        return (
            warehouse.read("item_hist")
            .filter("id = 0")
            .select("_metadata.file_name")
            .distinct()
            .count()
        )

    prepare_load(warehouse, initial_history, {0: "101@4", 1: "2@4"}, spec).run(run_at())
    assert count_hot_key_files() > 5
    baseline_load = prepare_load(
        Warehouse.scratch(strained), initial_history, {0: "101@4", 1: "2@4"}
    )
    baseline_load.run(run_at())
    assert to_multiset(warehouse.read("item_hist")) == to_multiset(
        baseline_load.warehouse.read("item_hist")
    )
    maintenance.rollback_history(warehouse, spec, day(3))
    assert count_hot_key_files() > 5


def test_subsequent_loads_do_not_rewrite_archive_files(spark, warehouse):
    load = prepare_load(
        warehouse, {1: "[1@1] 2@2", 2: "[1@1]x", 3: "1@1"}, {1: "3@4"}, ARCHIVING_SPEC
    )
    load.run(run_at())
    initial_archive_files = set(warehouse.read(ITEM.archive_table).inputFiles())
    warehouse.append("item_incr", batch(spark, {1: "4@5 5@6"}))
    load_backlog(load, lambda run_index: run_at(1 + run_index))
    maintenance.apply_pending_deletes(
        warehouse, ARCHIVING_SPEC, deleted(spark, 3), run_at(5)
    )
    assert (
        set()
        < initial_archive_files
        < set(warehouse.read(ITEM.archive_table).inputFiles())
    )
    assert read_stored_shorthand(warehouse) == {1: "5@6", 3: "[1@1]x"}
    assert to_shorthand(all_versions(warehouse, ITEM)) == {
        1: "[1@1] [2@2] [3@4] [4@5] 5@6",
        2: "[1@1]x",
        3: "[1@1]x",
    }

    maintenance.erase_deleted_personal_data(warehouse, ARCHIVING_SPEC, None, ["name"])
    assert to_multiset(
        all_versions(warehouse, ITEM).filter(F.isnull("name")).select("id")
    ) == {(2,): 1, (3,): 1}


def test_closed_versions_are_archived_once_after_failed_or_interrupted_load(
    spark, warehouse
):
    load = prepare_load(warehouse, {1: "[1@1] 2@2"}, {1: "3@4"}, ARCHIVING_SPEC)
    with pytest.raises(DuplicateKeyError):
        load.prepare(batch(spark, {1: "-@4"}), run_at())
    assert not warehouse.exists(ITEM.archive_table)
    load.start()
    load.prepare(load.landed().rows, run_at(1))
    assert to_shorthand(all_versions(warehouse, ITEM)) == {1: "[1@1] 2@2"}
    load.run(run_at(2))
    assert to_shorthand(all_versions(warehouse, ITEM)) == {1: "[1@1] [2@2] 3@4"}
