import os
from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from everwas import DeleteLogs, DuplicateKeyError, Run, Warehouse
from everwas import columns as c
from everwas.jobs.maintenance import apply_pending_deletes
from everwas.operators.lookups import VersionLookup
from everwas.servicedesk.schemas import SCHEMAS
from everwas.streaming import arrivals
from everwas.streaming.history import BatchLoader, stream_deletes, stream_history
from everwas.streaming.job import (
    BatchPartitionedTable,
    StreamingJob,
    read_landed_stream,
)
from everwas.streaming.memory import KeyedStateTable
from tests.building import (
    ITEM,
    LANDING_SCHEMA,
    batch,
    day,
    deleted,
    remove_last_commit,
    create_df,
    history,
    prepare_load,
    run_at,
    read_stored_shorthand,
)
from tests.comparing import to_multiset, get_physical_plan, get_plan_ancestors


@dataclass
class Inbox:
    spark: SparkSession
    root: Path

    @property
    def checkpoint(self) -> str:
        return str(self.root / "checkpoint")

    def stream(self) -> DataFrame:
        (self.root / "in").mkdir(exist_ok=True)
        return read_landed_stream(self.spark, str(self.root / "in"), LANDING_SCHEMA)

    def land(self, versions_by_key: dict, extract_run: str | None = None) -> None:
        df = batch(self.spark, versions_by_key)
        if extract_run:
            df = df.withColumn(c.EXTRACT_RUN, F.lit(extract_run))
        df.write.mode("append").parquet(str(self.root / "in"))

    def play(self, job: StreamingJob, first_batch: dict, second_batch: dict) -> None:
        """Process two batches, removing the first one's checkpoint commit so that it is replayed."""
        self.land(first_batch)
        job.catch_up()
        remove_last_commit(Path(self.checkpoint))
        self.land(second_batch)
        job.catch_up()


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path)


def logged(warehouse):
    return to_multiset(
        warehouse.read(c.LOAD_LOG_TABLE).select(
            "dest_file_name", c.COUNT_LABEL, "total_rows"
        )
    )


def test_published_batch_is_skipped_on_replay(warehouse, inbox):
    job = stream_history(
        inbox.stream(), prepare_load(warehouse, {1: "1@1"}, {}), inbox.checkpoint
    )
    inbox.play(job, {1: "2@4"}, {1: "3@5"})
    assert read_stored_shorthand(warehouse) == {1: "[1@1] [2@4] 3@5"}
    assert logged(warehouse) == {
        ("file-4", c.NEW_ROW, 1): 1,
        ("file-5", c.NEW_ROW, 1): 1,
    }


def test_restart_after_interrupted_publish_preserves_run_time_and_completes_load_log(
    warehouse, inbox
):
    class InterruptedLoader(BatchLoader):
        def publish(self, load_number):
            warehouse.set_aside("item_hist")
            raise InterruptedError

    load = prepare_load(warehouse, {1: "1@1"}, {})
    inbox.land({1: "2@4 3@5"}, extract_run="both files")
    with pytest.raises(InterruptedError):
        StreamingJob(
            inbox.stream(), InterruptedLoader(load, lambda _: Run()), inbox.checkpoint
        ).catch_up()
    partial_log_df = warehouse.replace(
        c.LOAD_LOG_TABLE,
        warehouse.read(c.LOAD_LOG_TABLE).filter("dest_file_name = 'file-4'"),
    )
    original_run_time = partial_log_df.first()[c.INSERTED_AT]

    stream_history(inbox.stream(), load, inbox.checkpoint).catch_up()
    assert read_stored_shorthand(warehouse) == {1: "[1@1] 3@5"}
    assert (
        warehouse.read("item_hist").filter("ts = 3").first()[c.VALID_FROM]
        == original_run_time
    )
    assert logged(warehouse) == {
        ("file-4", c.DUPLICATE, 1): 1,
        ("file-5", c.NEW_ROW, 1): 1,
    }


@pytest.mark.parametrize("published", [False, True])
def test_maintenance_during_stream_downtime_does_not_block_or_duplicate_batch(
    spark, warehouse, inbox, published
):
    class InterruptedLoader(BatchLoader):
        def publish(self, load_number):
            if published:
                super().publish(load_number)
            raise InterruptedError

    load = prepare_load(warehouse, {1: "1@1", 2: "1@1"}, {})
    inbox.land({1: "2@4"})
    with pytest.raises(InterruptedError):
        StreamingJob(
            inbox.stream(), InterruptedLoader(load, lambda _: Run()), inbox.checkpoint
        ).catch_up()
    apply_pending_deletes(warehouse, ITEM, deleted(spark, 2), Run())

    stream_history(inbox.stream(), load, inbox.checkpoint).catch_up()
    assert read_stored_shorthand(warehouse) == {1: "[1@1] 2@4", 2: "[1@1]x"}
    assert logged(warehouse) == {("file-4", c.NEW_ROW, 1): 1}


@pytest.mark.parametrize("published", [False, True])
def test_backlogged_extract_runs_load_separately_across_restart(
    warehouse, inbox, published
):
    class InterruptedLoader(BatchLoader):
        def publish(self, load_number):
            if load_number == 0 or published:
                super().publish(load_number)
            if load_number == 1:
                raise InterruptedError

    load = prepare_load(warehouse, {1: "1@1"}, {})
    inbox.land({1: "4@6 2@4 3@5"})
    with pytest.raises(InterruptedError):
        StreamingJob(
            inbox.stream(), InterruptedLoader(load, run_at), inbox.checkpoint
        ).catch_up()
    stream_history(inbox.stream(), load, inbox.checkpoint, run_at).catch_up()
    assert read_stored_shorthand(warehouse) == {1: "[1@1] [2@4] [3@5] 4@6"}
    load_log_df = warehouse.read(c.LOAD_LOG_TABLE).select(
        "dest_file_name", c.COUNT_LABEL, c.INSERTED_AT
    )
    assert to_multiset(load_log_df) == {
        (f"file-{4 + i}", c.NEW_ROW, run_at(i).time): 1 for i in range(3)
    }


def test_failed_batch_stops_stream_and_is_logged_once(warehouse, inbox):
    job = stream_history(
        inbox.stream(), prepare_load(warehouse, {1: "1@1"}, {}), inbox.checkpoint
    )
    inbox.land({1: "-@4"})
    for _ in range(2):
        with pytest.raises(DuplicateKeyError):
            job.catch_up()
    assert read_stored_shorthand(warehouse) == {1: "1@1"}
    assert logged(warehouse) == {
        ("file-4", c.NEW_ROW, 1): 1,
        ("file-4", c.NO_CHANGE, 1): 1,
    }


def test_running_stream_applies_deletes_logged_after_start(spark, warehouse, inbox):
    deleted_ids = []
    load = prepare_load(warehouse, {1: "1@1"}, {})
    job = stream_history(
        inbox.stream(),
        load,
        inbox.checkpoint,
        fresh_deletes=lambda: deleted(spark, *deleted_ids),
    )
    query = job.start(every="100 milliseconds")
    try:
        deleted_ids.append(1)
        inbox.land({2: "1@4"})
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_stored_shorthand(warehouse) == {1: "[1@1]x", 2: "1@4"}


def test_streamed_deletes_are_idempotent(spark, warehouse, tmp_path):
    warehouse.materialize("item_hist", history(spark, {1: "1@1", 2: "1@1", 3: "1@1"}))

    def append_to_log_stream(name, *entries):
        create_df(spark, entries, SCHEMAS[name]).write.mode("append").parquet(
            str(tmp_path / name)
        )
        return read_landed_stream(spark, str(tmp_path / name), SCHEMAS[name])

    table_ids_df = create_df(spark, [(7, "item", "east")], SCHEMAS["table_ids"])
    delete_logs = DeleteLogs(
        append_to_log_stream("id_log", (1, 7, "east", None)),
        table_ids_df,
        append_to_log_stream("sync_log"),
    )
    job = stream_deletes(delete_logs, warehouse, ITEM, str(tmp_path / "checkpoint"))
    job.catch_up()
    closed_rows = to_multiset(warehouse.read("item_hist").filter("id = 1"))
    append_to_log_stream(
        "sync_log", (1, "item", 0, "east", None), (2, "item", 0, "east", None)
    )
    job.catch_up()
    assert read_stored_shorthand(warehouse) == {1: "[1@1]x", 2: "[1@1]x", 3: "1@1"}
    assert to_multiset(warehouse.read("item_hist").filter("id = 1")) == closed_rows


def test_late_row_does_not_overwrite_newer_row(warehouse, inbox):
    job = arrivals.stream_latest_per_key(
        inbox.stream(), ITEM, warehouse, "latest", inbox.checkpoint
    )
    inbox.play(job, {1: "2@5", 2: "1@4", 3: "1@1"}, {1: "1@4", 2: "2@5"})
    assert to_multiset(warehouse.read("latest").select("id", "ts")) == {
        (1, 2): 1,
        (2, 2): 1,
        (3, 1): 1,
    }


def test_batch_rewrites_only_affected_partitions(warehouse, inbox):
    job = arrivals.stream_latest_per_key(
        inbox.stream(), ITEM, warehouse, "latest", inbox.checkpoint, F.col("id") % 2
    )
    inbox.land({1: "1@4", 2: "1@4", 3: "1@4"})
    job.catch_up()
    files_before = set(warehouse.read("latest").inputFiles())
    inbox.land({1: "2@5"})
    job.catch_up()
    unchanged_files = files_before & set(warehouse.read("latest").inputFiles())
    assert [Path(path).parent.name for path in unchanged_files] == [
        f"{arrivals.KEY_SLICE}=0"
    ]
    assert to_multiset(warehouse.read("latest").select("id", "ts")) == {
        (1, 2): 1,
        (2, 1): 1,
        (3, 1): 1,
    }


def test_state_table_is_read_without_shuffle_and_compacted_periodically(strained):
    state_table = KeyedStateTable(
        Warehouse.scratch(strained),
        "known",
        ["id"],
        fold=lambda df: df.distinct(),
        fold_every=3,
    )
    for batch_id in range(4):
        state_table.prepare(batch_id, lambda: strained.range(5))
        state_table.add(strained.range(batch_id, batch_id + 6), batch_id)
    state_df = state_table.about(strained.range(4, 20), 3)
    plan = get_physical_plan(state_df)
    (scan,) = [line for line in plan.splitlines() if "FileScan" in line]
    assert "Bucketed: true" in scan and not any(
        "Exchange" in node for node in get_plan_ancestors(plan, scan)
    )
    assert to_multiset(state_df) == to_multiset(strained.range(4, 8))
    assert (
        len(
            {
                Path(path).parent
                for path in state_table.warehouse.read("known").inputFiles()
            }
        )
        == 2
    )


def test_deduplication_state_survives_rollover_to_new_inbox(
    spark, warehouse, tmp_path_factory
):
    warehouse.materialize("item_hist", history(spark, {}))
    sink = BatchPartitionedTable(warehouse, "feed")
    for first_batch_id, versions_by_key in [(0, {1: "1@4"}), (100, {1: "1@5 2@5"})]:
        inbox = Inbox(spark, tmp_path_factory.mktemp("inbox"))
        job = arrivals.stream_unseen_versions(
            inbox.stream(), warehouse, ITEM, sink, inbox.checkpoint
        )
        inbox.land(versions_by_key)
        replace(job, first_number=first_batch_id).catch_up()
    assert to_multiset(sink.read().select("ts")) == {(1,): 1, (2,): 1}


def test_each_unseen_version_is_emitted_once(spark, warehouse, inbox):
    warehouse.materialize("item_hist", history(spark, {1: "[1@1] 2@2"}))
    sink = BatchPartitionedTable(warehouse, "feed")
    job = arrivals.stream_unseen_versions(
        inbox.stream(), warehouse, ITEM, sink, inbox.checkpoint
    )
    inbox.play(job, {1: "1@4 3@5 3@6"}, {1: "3@9 4@1"})
    assert to_multiset(sink.read().select("ts")) == {(3,): 1, (4,): 1}


def test_staleness_is_checked_against_earlier_batches_not_current_batch(
    spark, warehouse, inbox
):
    warehouse.materialize("item_hist", history(spark, {1: "1@3"}))
    sink = BatchPartitionedTable(warehouse, "stale")
    job = arrivals.stream_stale_arrivals(
        inbox.stream(), warehouse, ITEM, sink, inbox.checkpoint
    )
    inbox.play(job, {1: "2@3 3@5 4@7", 2: "5@4"}, {1: "6@6 7@8", 2: "8@4"})
    assert to_multiset(sink.read().select("ts", "newest_known_dt")) == {
        (2, day(3)): 1,
        (6, day(7)): 1,
        (8, day(4)): 1,
    }


def test_late_file_updates_count_for_earlier_window(warehouse, inbox):
    job = arrivals.stream_landing_counts(
        inbox.stream(), warehouse, "counts", inbox.checkpoint
    )
    inbox.play(job, {1: "1@1 2@30"}, {2: "1@1"})
    assert to_multiset(
        warehouse.read("counts").select("window_start", "landed_rows")
    ) == {(day(1), 2): 1, (day(30), 1): 1}


def test_state_partition_override_does_not_change_caller_session(spark, inbox):
    conf_key = "spark.sql.shuffle.partitions"
    observed = []

    def process_batch(batch_df, _):
        observed.append(
            (
                batch_df.sparkSession.conf.get(conf_key),
                spark.conf.get(conf_key),
                len(batch_df.collect()),
            )
        )

    inbox.land({1: "1@4"})
    StreamingJob(
        inbox.stream().groupBy("id").count(),
        process_batch,
        inbox.checkpoint,
        "complete",
        2,
    ).catch_up()
    assert observed == [("2", "8", 1)]


def test_stream_reads_file_with_old_modification_time(warehouse, inbox):
    job = arrivals.stream_latest_per_key(
        inbox.stream(), ITEM, warehouse, "latest", inbox.checkpoint
    )
    inbox.land({1: "1@4"})
    job.catch_up()
    inbox.land({2: "1@1"})
    for path in (inbox.root / "in").iterdir():
        os.utime(path, (86400, 86400))
    job.catch_up()
    assert warehouse.read("latest").count() == 2


def test_facts_are_enriched_once_when_history_is_republished(spark, warehouse, inbox):
    history_df = warehouse.materialize("item_hist", history(spark, {1: "[1@2] 2@5"}))
    sink = BatchPartitionedTable(warehouse, "enriched")
    facts_df = inbox.stream().select(*ITEM.key, c.FILE_TIME)
    lookup = VersionLookup.of(history_df, ITEM, ["name"])
    job = arrivals.stream_point_in_time(
        facts_df, c.FILE_TIME, lookup, sink, inbox.checkpoint
    )
    warehouse.replace("item_hist", history_df)
    inbox.play(job, {1: "0@1 0@5"}, {1: "0@3"})
    assert to_multiset(sink.read().select(c.FILE_TIME, "name")) == {
        (day(1), None): 1,
        (day(3), "v1"): 1,
        (day(5), "v2"): 1,
    }
