import pytest
from pyspark.sql import functions as F

from everwas import CountMismatchError
from everwas.jobs.feeds import ChangeFeed
from everwas.jobs.marts import refresh_summary, store_dimension, store_fact
from everwas.operators.dimensions import assign_surrogate_keys, build_dimension_rows
from everwas.operators.facts import summarize_as_of
from everwas.operators.hierarchy import flatten_hierarchy, build_hierarchy_bridge
from everwas.servicedesk import marts, marts_sql
from tests.building import ITEM, day, history
from tests.comparing import assert_matches_sql, to_multiset
from tests.odd_tables import write_edge_case_tables


def test_account_dimension_matches_sql_and_has_deterministic_surrogate_keys(
    spark, strained, tmp_path
):
    folder = write_edge_case_tables(tmp_path, seed=2)
    dimension_df = marts.build_account_dimension(spark, folder)
    assert_matches_sql(
        dimension_df.drop("account_sk"), folder, marts_sql.ACCOUNT_DIMENSION_ROWS
    )
    assert to_multiset(marts.build_account_dimension(strained, folder)) == to_multiset(
        dimension_df
    )


def test_surrogate_keys_are_unique_when_sequences_are_shared(spark):
    keyed_df = assign_surrogate_keys(spark.range(200_000), ["id"], "sk")
    assert tuple(keyed_df.agg(F.countDistinct("sk"), F.min("sk") > 0).first()) == (
        200_000,
        True,
    )


def test_surrogate_keys_are_stable_and_never_reused(spark, warehouse):
    def store_and_get_keys(versions):
        dimension_df = store_dimension(
            warehouse,
            "dim",
            build_dimension_rows(history(spark, versions), ITEM, ["name"]),
            ITEM,
        )
        return {(row.id, row.name): row.item_sk for row in dimension_df.collect()}

    initial_keys = store_and_get_keys({5: "1@1"})
    updated_keys = store_and_get_keys({1: "1@2", 5: "[1@1] 2@2"})
    assert updated_keys[5, "v1"] == initial_keys[5, "v1"]
    assert len(set(updated_keys.values())) == 3
    assert store_and_get_keys({5: "1@1"}) == initial_keys
    assert store_and_get_keys({5: "1@1", 7: "1@3"})[7, "v1"] > max(
        updated_keys.values()
    )


def test_fact_table_with_missing_or_changed_rows_is_not_published(spark, warehouse):
    source_df = spark.range(5)
    for fact_df in (
        source_df.filter("id > 0"),
        source_df.withColumn("id", F.col("id") + 1),
    ):
        with pytest.raises(CountMismatchError):
            store_fact(warehouse, "fact", fact_df, source_df, "id")
    assert not warehouse.exists("fact")


def test_summary_refresh_matches_full_rebuild(spark, warehouse):
    history_df = history(spark, {1: "[1@1] [2@3] 3@4", 2: "[1@1]x", 3: "2@3", 4: "4@1"})
    for as_of in (day(0), day(1.5), day(5), day(3)):
        refreshed_df = refresh_summary(
            warehouse, "summary", history_df, ["name"], ["id"], as_of
        )
        assert to_multiset(refreshed_df) == to_multiset(
            summarize_as_of(history_df, ["name"], ["id"], as_of)
        )
    files = refreshed_df.inputFiles()
    assert (
        refresh_summary(
            warehouse, "summary", history_df, ["name"], ["id"], day(3)
        ).inputFiles()
        == files
    )


def test_change_feed_delivers_exactly_once_even_if_watermark_was_not_advanced(
    spark, warehouse, tmp_path
):
    feed = ChangeFeed(warehouse, ITEM, "reader", str(tmp_path))
    initial_df = history(spark, {1: "1@1"})
    updated_df = history(spark, {1: "[1@1] [2@3]x"})
    assert to_multiset(feed.export(initial_df).select("operation")) == {("insert",): 1}
    assert feed.export(initial_df).isEmpty()
    spark.sql(f"DROP TABLE {warehouse.name(feed.mark_table)}")
    feed.export(updated_df)
    assert feed.mark() == day(1)
    feed.export(updated_df)
    events_df = spark.read.parquet(f"{tmp_path}/after-*").select(
        "operation", "change_dt", "previous_ts"
    )
    assert to_multiset(events_df) == {
        ("insert", day(1), None): 1,
        ("update", day(3), 1): 1,
        ("delete", day(4), None): 1,
    }


def test_hierarchy_handles_deep_chains_and_cycles(spark):
    # 0 <- 1 <- ... <- 69 is rooted at 0; 100 to 104 form a cycle, with 105 a child of 104; 200's parent is missing.
    parent_id = F.expr("CASE id WHEN 0 THEN NULL WHEN 100 THEN 104 ELSE id - 1 END")
    history_df = history(
        spark, dict.fromkeys([*range(70), *range(100, 106), 200, 201], "1@1")
    ).withColumn("up", parent_id)
    flattened_df = flatten_hierarchy(history_df, ITEM, "up", day(2)).drop(
        "sys_environment_name"
    )
    assert set(to_multiset(flattened_df)) == {
        *[(key, "rooted", 0, key) for key in range(70)],
        *[(key, "cycle", None, None) for key in range(100, 106)],
        *[(key, "broken", 200, key - 200) for key in (200, 201)],
    }
    bridge_df = (
        build_hierarchy_bridge(history_df, ITEM, "up")
        .filter("id < 200")
        .select("id", "ancestor_key", "depth")
    )
    chain_rows = [
        (key, key - depth, depth) for key in range(70) for depth in range(key + 1)
    ]
    cycle_rows = [
        (key, 100 + (key - depth) % 5, depth)
        for key in range(100, 105)
        for depth in range(5)
    ]
    assert to_multiset(bridge_df) == dict.fromkeys(
        [*chain_rows, *cycle_rows, *[(105, 105 - depth, depth) for depth in range(6)]],
        1,
    )
