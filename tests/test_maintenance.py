import pytest
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.jobs import maintenance
from everwas.jobs.quarantine import load_with_quarantine
from everwas.operators import integrity, rewrites
from everwas.servicedesk.tables import ASSET, ServiceDesk
from tests.building import (
    ITEM,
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
from tests.odd_tables import write_edge_case_tables

ARCHIVE_TABLE = ITEM.archive_table


def test_reapplying_deletes_does_not_rewrite_files(spark, warehouse):
    warehouse.materialize("item_hist", history(spark, {1: "1@1", 2: "1@1"}))
    deletes_df = deleted(spark, (1, "EAST"))
    files = maintenance.apply_pending_deletes(
        warehouse, ITEM, deletes_df, run_at(), ignore_case=True
    ).inputFiles()
    assert read_stored_shorthand(warehouse) == {1: "[1@1]x", 2: "1@1"}
    assert (
        maintenance.apply_pending_deletes(
            warehouse, ITEM, deleted(spark, 1), run_at(1)
        ).inputFiles()
        == files
    )


def test_retried_repair_preserves_total_row_count_fixes_flags_and_is_idempotent(
    spark, warehouse, tmp_path
):
    corrupt_df = ServiceDesk(spark, write_edge_case_tables(tmp_path, seed=5)).history(
        ASSET
    )
    warehouse.materialize(ASSET.history_table, corrupt_df)
    with stopped_before_publishing():
        maintenance.repair_history(warehouse, ASSET)
    repaired_df = maintenance.repair_history(warehouse, ASSET)
    assert (
        repaired_df.count()
        + warehouse.read(maintenance.dropped_rows_table(ASSET)).count()
        == corrupt_df.count()
    )
    assert {
        row.rule for row in integrity.validate_history(repaired_df, ASSET).collect()
    } == {"repeated_token"}
    assert to_multiset(repaired_df) == to_multiset(
        maintenance.repair_history(warehouse, ASSET)
    )


def test_compaction_preserves_deletes_and_changes_and_is_idempotent(spark, warehouse):
    history_df = history(spark, {1: "[1@1] [2@2]x [3@4] [4@5] [5@6] 6@7"})
    warehouse.materialize(
        "item_hist", history_df.withColumn("name", F.when(F.col("ts") == 4, "other"))
    )
    compacted_df = maintenance.compact_history(warehouse, ITEM).select(
        "ts", c.VALID_FROM, "merged_versions"
    )
    assert set(to_multiset(compacted_df)) == {
        (2, day(1), 2),
        (3, day(4), 1),
        (4, day(5), 1),
        (6, day(6), 2),
    }
    assert warehouse.read("item_hist").dtypes == history_df.dtypes
    assert to_multiset(
        maintenance.compact_history(warehouse, ITEM).select("merged_versions")
    ) == {(1,): 4}


def test_retrying_interrupted_archive_run_does_not_duplicate_rows(spark, warehouse):
    history_df = history(spark, {1: "[1@1] [2@2] [3@3] 4@9", 2: "[1@1]x"})
    # Restore the full history to simulate an interruption just before publishing.
    for _ in range(2):
        maintenance.materialize_history(warehouse, ITEM, history_df)
        maintenance.archive_closed_versions(warehouse, ITEM, day(5))
    assert read_stored_shorthand(warehouse) == {1: "[3@3] 4@9", 2: "[1@1]x"}
    assert to_shorthand(warehouse.read(ARCHIVE_TABLE)) == {1: "[1@1] [2@2]"}
    assert warehouse.layout(ARCHIVE_TABLE).partition_by == [
        rewrites.ARCHIVE_MONTH_COLUMN
    ]

    with pytest.raises(ValueError, match=ARCHIVE_TABLE):
        maintenance.rollback_history(warehouse, ITEM, day(2))
    assert to_shorthand(maintenance.rollback_history(warehouse, ITEM, day(4))) == {
        1: "3@3",
        2: "[1@1]x",
    }


def test_load_detects_archived_tokens_and_archive_schema_evolves(warehouse):
    load = prepare_load(
        warehouse, {1: "[1@1] 2@2", 2: "1@1"}, {1: "1@9", 2: "2@9"}, add_columns=True
    )
    warehouse.replace(
        "item_incr", warehouse.read("item_incr").withColumn("colour", F.lit("red"))
    )
    maintenance.archive_closed_versions(warehouse, ITEM, day(5))
    load_with_quarantine(load, run_at())
    assert read_stored_shorthand(warehouse) == {1: "2@2", 2: "[1@1] 2@9"}
    maintenance.archive_closed_versions(warehouse, ITEM, run_at(1).time)
    assert to_multiset(warehouse.read(ARCHIVE_TABLE).select("id", "colour")) == {
        (1, None): 1,
        (2, None): 1,
    }


def test_personal_data_erasure_includes_archive_and_leaves_no_copies(spark, warehouse):
    warehouse.materialize(
        "item_hist",
        history(spark, {1: "[1@1] 2@2", 2: "[1@1] [2@2]x", 3: "[1@1]x 2@3"}),
    )
    maintenance.archive_closed_versions(warehouse, ITEM, day(5))
    erased_df = maintenance.erase_deleted_personal_data(
        warehouse, ITEM, deleted(spark, 1), ["name"]
    )
    assert set(to_multiset(erased_df.select("id", "name"))) == {
        (1, None),
        (2, None),
        (3, "v2"),
    }
    assert set(to_multiset(warehouse.read(ARCHIVE_TABLE).select("id", "name"))) == {
        (1, None),
        (2, None),
        (3, "v1"),
    }
    assert list_table_names(warehouse) == {"item_hist", ARCHIVE_TABLE}
    with pytest.raises(ValueError, match="only attributes"):
        maintenance.erase_deleted_personal_data(warehouse, ITEM, None, ["ts"])


def test_fingerprint_ignores_layout_and_detects_data_changes(spark):
    history_df = history(spark, {1: "1@1", 2: "1@1"}).withColumns(
        {"a": F.lit("x"), "b": F.lit(None).cast("string")}
    )

    def compute_fingerprint(df):
        return integrity.compute_history_fingerprints(df).first().fingerprint

    assert compute_fingerprint(
        history_df.repartition(3).select(*reversed(history_df.columns))
    ) == compute_fingerprint(history_df)
    variants = [
        history_df,
        history_df.filter("id = 1"),
        history_df.union(history_df),
        history_df.union(history_df).union(history_df),
        history_df.withColumn("b", F.lit("")),
        history_df.withColumns({"a": F.col("b"), "b": F.col("a")}),
        history_df.withColumn(
            c.UPDATED_AT, F.expr(f"{c.UPDATED_AT} + INTERVAL 1 MICROSECOND")
        ),
    ]
    assert len({compute_fingerprint(df) for df in variants}) == len(variants)
