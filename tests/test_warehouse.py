from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from everwas import Layout, Warehouse
from everwas.plans.scratch import (
    CHECKPOINT_DIR_CONF,
    checkpoint_to_parquet,
    get_checkpoint_dir,
    work_area,
)
from everwas.session import run_concurrently
from everwas.sources import files
from tests.building import create_df, list_table_names
from tests.comparing import to_multiset


def test_replace_supports_reading_from_target_table(spark, warehouse):
    numbers_df = warehouse.materialize("numbers", spark.range(4))
    doubled_df = warehouse.replace(
        "numbers",
        numbers_df.selectExpr("id * 2 AS id"),
        notes={"everwas.why": r"it's a \ test"},
    )
    assert set(to_multiset(doubled_df)) == {(0,), (2,), (4,), (6,)}
    assert warehouse.notes("numbers") == {"everwas.why": r"it's a \ test"}
    assert list_table_names(warehouse) == {"numbers"}


@pytest.mark.parametrize("folder", ["warehouse", "ware house"])
def test_partition_values_with_special_characters_survive_publish_and_recovery(
    spark, tmp_path, folder
):
    warehouse = Warehouse.open(spark, folder.replace(" ", "_"), str(tmp_path / folder))
    partition_values = ("plain", "2024-04-06T04:15+00:00", "a b", "a/b%2F")
    df = create_df(
        spark, [(1, value) for value in partition_values], "id int, run string"
    )
    for _ in range(3):
        assert to_multiset(
            warehouse.replace("runs", df, Layout(partition_by=["run"]))
        ) == to_multiset(df)
        warehouse.append("runs", df)
    warehouse.set_aside("runs")
    warehouse.recover("runs")
    assert (
        to_multiset(warehouse.read("runs"))
        == to_multiset(warehouse.scan("runs"))
        == to_multiset(df.union(df))
    )
    warehouse.append("plain", df)
    assert (
        to_multiset(warehouse.snapshot("plain").rows)
        == to_multiset(warehouse.scan("plain"))
        == to_multiset(df)
    )


def test_failed_write_preserves_table_and_does_not_block_next_write(spark, warehouse):
    warehouse.materialize("numbers", spark.range(4))
    with pytest.raises(Exception, match="broken on purpose"):
        warehouse.replace(
            "numbers",
            spark.range(1, numPartitions=1).filter(
                F.raise_error("broken on purpose").isNull()
            ),
        )
    assert warehouse.read("numbers").count() == 4
    assert warehouse.replace("numbers", spark.range(2)).count() == 2


def test_publish_without_staged_data_raises_and_preserves_table(spark, warehouse):
    warehouse.materialize("numbers", spark.range(4))
    with pytest.raises(ValueError, match="nothing is staged"):
        warehouse.publish("numbers")
    assert warehouse.exists("numbers")


def test_bucketed_write_stores_each_key_in_one_sorted_file(spark, warehouse):
    df = spark.range(200).selectExpr("id % 7 AS key", "-id AS position")
    bucketed_df = warehouse.materialize(
        "rows",
        df,
        Layout(buckets=3, distribute_by=["key"], order_by=["key", "position"]),
    )
    buckets = [
        [tuple(row) for row in spark.read.parquet(path).collect()]
        for path in bucketed_df.inputFiles()
    ]
    assert all(rows == sorted(rows) for rows in buckets)
    assert sum(len({key for key, _ in rows}) for rows in buckets) == 7


def test_hot_key_is_split_across_files_within_one_bucket(strained):
    skewed_df = strained.range(300).selectExpr("IF(id < 100, 0, id) AS key", "id")
    layout = Layout(buckets=3, distribute_by=["key"], order_by=["key", "id"])
    bucketed_df = Warehouse.scratch(strained).materialize("rows", skewed_df, layout)
    assert (
        bucketed_df.filter("key = 0").select("_metadata.file_name").distinct().count()
        > 5
    )
    assert to_multiset(bucketed_df.groupBy("key").count()) == to_multiset(
        skewed_df.groupBy("key").count()
    )


def test_append_matches_columns_by_name_and_rejects_unknown_columns(spark, warehouse):
    warehouse.append(
        "pairs", create_df(spark, [("a", "b")], "left string, right string")
    )
    warehouse.append(
        "pairs", create_df(spark, [("b", "a")], "right string, left string")
    )
    assert to_multiset(warehouse.read("pairs")) == {("a", "b"): 2}
    with pytest.raises(ValueError, match="middle"):
        warehouse.append(
            "pairs", warehouse.read("pairs").withColumn("middle", F.lit(0))
        )


def test_independent_sessions_can_append_concurrently(spark, warehouse):
    def append_range(writer_id: int) -> None:
        Warehouse(spark.newSession(), warehouse.database).append(
            "numbers", spark.range(10 * writer_id, 10 * writer_id + 10)
        )

    run_concurrently(
        spark, *[partial(append_range, writer_id) for writer_id in range(8)]
    )
    assert to_multiset(warehouse.read("numbers")) == to_multiset(spark.range(80))


@pytest.mark.parametrize("renames", [1, 2])
def test_interrupted_snapshot_removal_preserves_newer_rows(
    spark, warehouse, monkeypatch, renames
):
    warehouse.materialize("numbers", spark.range(2))
    snapshot = warehouse.snapshot("numbers")
    original_rename = Warehouse._rename
    completed_renames = []
    warehouse.append("numbers", spark.range(5, 6))

    def rename_and_interrupt(*args):
        completed_renames.append(original_rename(*args))
        if len(completed_renames) == renames:
            raise InterruptedError

    monkeypatch.setattr(Warehouse, "_rename", rename_and_interrupt)
    with pytest.raises(InterruptedError):
        warehouse.remove(snapshot)
    warehouse.recover("numbers")
    assert to_multiset(warehouse.read("numbers")) == {(0,): 1, (1,): 1, (5,): 1}
    assert list_table_names(warehouse) == {"numbers"}


def test_work_area_cleans_up_only_its_own_checkpoints(spark):
    retained_df = checkpoint_to_parquet(spark.range(3))
    with work_area(spark):
        (temp_file,) = run_concurrently(
            spark, lambda: checkpoint_to_parquet(spark.range(3)).inputFiles()[0]
        )
        assert files.exists(spark, temp_file)
    assert not files.exists(spark, temp_file)
    assert retained_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                conf={CHECKPOINT_DIR_CONF: "/shared"}, sparkContext=spark_context
            )
        )
        == "/shared"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
