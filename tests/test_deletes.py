import pytest

from everwas import DeleteLogs, HistorySpec, collect_deletes, deleted_keys
from everwas.jobs.landing import (
    UNRESOLVED_DELETES_TABLE,
    read_routed_deletes,
    store_routed_deletes,
)
from everwas.operators.deletes import (
    collect_deletes_by_table,
    infer_deletes_from_full_extract,
    get_effective_deletes,
)
from everwas.servicedesk.schemas import SCHEMAS
from tests.building import ITEM, batch, day, create_df, history
from tests.comparing import to_multiset


@pytest.fixture(scope="module")
def logs(spark) -> DeleteLogs:
    table_id_rows = [
        (7, "item", "east"),
        (7, "item", "east"),
        (9, "order", "east"),
        (9, "item", "west"),
    ]
    id_log_rows = [
        (1, 7, "east"),
        (2, 9, "east"),
        (3, 9, "west"),
        (4, 7, "west"),
        (None, 9, "east"),
    ]
    sync_log_rows = [
        (1, "item", 0, "east"),
        (5, "item", 1, "east"),
        (6, "Item", 0, "east"),
        (7, "order", 0, None),
    ]
    return DeleteLogs(
        create_df(
            spark, [(*entry, day(2)) for entry in id_log_rows], SCHEMAS["id_log"]
        ),
        create_df(spark, table_id_rows, SCHEMAS["table_ids"]),
        create_df(
            spark, [(*entry, day(3)) for entry in sync_log_rows], SCHEMAS["sync_log"]
        ),
    )


def test_resolves_table_ids_per_environment_and_preserves_duplicates(logs):
    assert to_multiset(collect_deletes(logs, ITEM).select(*ITEM.key)) == {
        (1, "east"): 3,
        (3, "west"): 1,
    }
    assert to_multiset(deleted_keys(logs, ITEM).select(*ITEM.key)) == {
        (1, "east"): 2,
        (3, "west"): 1,
    }


def test_delete_log_timestamp_column_is_optional(logs):
    undated_logs = DeleteLogs(
        logs.id_log.drop("sys_file_dt"),
        logs.table_ids,
        logs.sync_log.drop("sys_file_dt"),
    )
    assert to_multiset(collect_deletes(undated_logs, ITEM).select("sys_file_dt")) == {
        (None,): 4
    }


def test_deleted_keys_rejects_composite_primary_key(logs):
    with pytest.raises(ValueError, match="one column"):
        deleted_keys(logs, HistorySpec("item", ["id", "line"]))


def test_collects_deletes_for_all_tables_with_single_column_keys(logs):
    deletes_by_table = collect_deletes_by_table(
        logs,
        [ITEM, HistorySpec("order", "number"), HistorySpec("line", ["number", "line"])],
    )
    assert set(deletes_by_table) == {"item", "order"}
    assert to_multiset(deletes_by_table["item"]) == to_multiset(
        collect_deletes(logs, ITEM)
    )
    assert [row.number for row in deletes_by_table["order"].dropna().collect()] == [2]


def test_routes_deleted_keys_by_table(logs, warehouse):
    assert store_routed_deletes(warehouse, logs).count() == 4
    assert to_multiset(read_routed_deletes(warehouse, ITEM)) == to_multiset(
        deleted_keys(logs, ITEM).select(*ITEM.key).distinct()
    )
    unresolved_df = warehouse.read(UNRESOLVED_DELETES_TABLE).select(
        "record_key", "reason"
    )
    assert set(to_multiset(unresolved_df)) == {
        (4, "unknown_table"),
        (None, "null_key"),
        (7, "null_environment"),
    }


def test_timestamped_delete_is_superseded_only_by_strictly_later_file(spark):
    entries = [
        (1, day(3)),
        (2, day(4)),
        (3, day(3)),
        (3, None),
        (4, day(2)),
        (5, day(1)),
    ]
    deletes_df = create_df(spark, entries, "id bigint, sys_file_dt timestamp_ntz")
    deletes_df = deletes_df.selectExpr("*", "'east' AS sys_environment_name")
    landing_df = batch(spark, dict.fromkeys((1, 2, 3), "2@4"))
    effective_deletes_df = get_effective_deletes(
        deletes_df, history(spark, {4: "1@3"}), landing_df, ITEM
    )
    assert {row.id for row in effective_deletes_df.collect()} == {2, 3, 5}


def test_infers_deletes_only_for_missing_keys_within_full_extract_scope(spark):
    history_df = history(
        spark, {1: "1@1", 2: "1@1", 3: "[1@1]x", 4: "1@6", (5, "west"): "1@1"}
    )
    assert to_multiset(
        infer_deletes_from_full_extract(
            history_df, batch(spark, {1: "1@4", 9: "1@5"}), ITEM
        )
    ) == {(2, "east"): 1}
