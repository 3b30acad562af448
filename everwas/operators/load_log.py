"""Reports on past loads, based on the audit log and history timestamps.

The log does not flag failed attempts, so several reports have to infer them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.times import truncate_to_month, seconds_between
from everwas.functions.values import total
from everwas.plans.ordered import (
    OrderedWindow,
    first_per_key,
    latest,
    position,
    previous,
)
from everwas.plans.scratch import checkpoint_to_parquet
from everwas.plans.skew import HotKeys, skew_join
from everwas.spec import HistorySpec

FEED_KEY = ["table_name", "environment_name"]

# Maps each label to the report column containing its row count.
LABEL_COLUMNS = {
    c.NEW_ROW: "new_rows",
    c.NO_CHANGE: "unchanged_rows",
    c.DUPLICATE: "duplicate_rows",
    c.DELETED_ROW: "deleted_rows",
}

_RUN_KEY = ["batch_id", "table_name"]
_FILE_KEY = ["table_name", "dest_file_name"]
_RETRY_COLUMNS = [*_RUN_KEY, "run_dt", "files", "retry_batch_id", "retry_dt"]

# Number of retry candidates checked in the first iteration, and the growth factor for each later one.
_RETRY_CANDIDATE_GROUP_SIZE = 4


def load_run_summary(audit_log: DataFrame) -> DataFrame:
    """Return one row per load, including failed loads, with its file count and row counts by label."""
    return (
        audit_log.groupBy(*_RUN_KEY)
        .agg(
            F.min(c.INSERTED_AT).alias("run_dt"),
            F.countDistinct("dest_file_name").alias("files"),
            *_label_totals(),
        )
        .withColumn("new_share", F.try_divide("new_rows", "total_rows"))
    )


def get_final_attempts(audit_log: DataFrame) -> DataFrame:
    """Return row counts by label per load and environment, for each table's last attempt on each `load_date`.

    A failed load is rerun the same day, so these are the successful loads.
    """
    attempts = audit_log.groupBy(
        *FEED_KEY, "batch_id", F.col(c.INSERTED_AT).alias("run_dt")
    ).agg(*_label_totals())
    latest_first = Window.partitionBy("table_name", "load_date").orderBy(
        F.desc("run_dt")
    )
    return (
        attempts.withColumn("load_date", F.to_date("run_dt"))
        .withColumn("_rank", F.rank().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def roll_up_load_counts(audit_log: DataFrame) -> DataFrame:
    """Aggregate run and row counts of the final attempts by table, environment and month, with subtotals.

    `detail_level` is the number of those three columns that a row is grouped by.
    """
    rollup_cols = [*FEED_KEY, "load_month"]
    detail_level = sum(1 - F.grouping(name) for name in rollup_cols)
    return (
        get_final_attempts(audit_log)
        .withColumn("load_month", truncate_to_month("load_date"))
        .rollup(*rollup_cols)
        .agg(
            detail_level.cast("int").alias("detail_level"),
            F.countDistinct("batch_id").alias("runs"),
            F.sum("total_rows").alias("total_rows"),
            F.sum("new_rows").alias("new_rows"),
        )
        .select("detail_level", *rollup_cols, "runs", "total_rows", "new_rows")
    )


def find_retried_runs(audit_log: DataFrame) -> DataFrame:
    """Return loads whose files were all reprocessed by one later load, each with its earliest such retry.

    A failed load leaves its files in the landing table, so this identifies failures. A retry must include
    the load's least frequently reloaded file, so only later loads of that file are candidates. They are
    checked chronologically, in growing groups, until each load has a retry or runs out of candidates.
    """
    file_loads = _rank_file_loads(audit_log)
    pending_runs = checkpoint_to_parquet(
        file_loads.groupBy(*_RUN_KEY, "run_dt")
        .agg(
            F.count("*").alias("files"),
            F.min(F.struct("_later", "dest_file_name")).alias("_rarest"),
        )
        .select(*_RUN_KEY, "run_dt", "files", "_rarest.*")
        .filter("_later > 0")
    )
    all_retries = None
    group_size = _RETRY_CANDIDATE_GROUP_SIZE
    while True:
        retries = _find_earliest_retries(pending_runs, file_loads, group_size)
        remaining = pending_runs.withColumn(
            "_later", F.col("_later") - group_size
        ).filter("_later > 0")
        if remaining.isEmpty():
            return retries if all_retries is None else all_retries.unionByName(retries)
        all_retries = checkpoint_to_parquet(
            retries if all_retries is None else all_retries.unionByName(retries)
        )
        pending_runs = checkpoint_to_parquet(
            remaining.join(all_retries, _RUN_KEY, "left_anti")
        )
        group_size = group_size * _RETRY_CANDIDATE_GROUP_SIZE


def _rank_file_loads(audit_log: DataFrame) -> DataFrame:
    """Return one row per load and file, with `_place` ranking each file's loads from latest (1) to earliest.

    Ranks 1 through `_later` belong to loads that ran strictly later than this one.
    """
    file_entries = audit_log.dropna(subset=_FILE_KEY).select(
        *_RUN_KEY, "dest_file_name", c.INSERTED_AT
    )
    runs = file_entries.groupBy(*_RUN_KEY).agg(F.min(c.INSERTED_AT).alias("run_dt"))
    file_loads = HotKeys.find(file_entries, _RUN_KEY).join(
        file_entries.drop(c.INSERTED_AT).distinct(), runs
    )
    is_new_time = ~F.col("run_dt").eqNullSafe(F.col("_later_dt"))
    return checkpoint_to_parquet(
        OrderedWindow.of(
            file_loads,
            _FILE_KEY,
            [F.desc("run_dt"), F.desc("batch_id")],
            HotKeys.find(file_entries, _FILE_KEY),
        )
        .add(_place=position(), _later_dt=previous("run_dt"))
        .add(_later=latest(F.when(is_new_time, F.col("_place") - 1)))
        .rows.drop("_later_dt")
    )


def _find_earliest_retries(
    pending_runs: DataFrame, file_loads: DataFrame, group_size: int
) -> DataFrame:
    """For each pending run, return the earliest of its next `group_size` candidates that includes all its files."""
    retry_loads = file_loads.select(*_FILE_KEY, "_place", "batch_id", "run_dt").toDF(
        *_FILE_KEY, "_place", "retry_batch_id", "retry_dt"
    )
    ranks = F.explode(
        F.sequence(F.greatest(F.col("_later") - group_size + 1, F.lit(1)), "_later")
    )
    candidates = skew_join(
        pending_runs.withColumn("_place", ranks),
        retry_loads,
        [*_FILE_KEY, "_place"],
        "inner",
    )
    required_files = skew_join(
        file_loads.select(*_RUN_KEY, "dest_file_name"),
        candidates.select(*_RETRY_COLUMNS),
        _RUN_KEY,
        "inner",
    )
    matched_files = required_files.join(
        retry_loads, [*_FILE_KEY, "retry_batch_id"], "left_semi"
    )
    full_matches = (
        matched_files.groupBy(*_RETRY_COLUMNS)
        .count()
        .filter("count = files")
        .drop("count")
    )
    return first_per_key(full_matches, _RUN_KEY, ["retry_dt", "retry_batch_id"])


def reconcile_log_history(
    audit_log: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the runs and files whose logged count of new rows differs from the row count in the history.

    Mismatches come from failed attempts and from manual edits to either table.
    """
    logged = audit_log.filter(
        (F.col("table_name") == spec.table) & (F.col(c.COUNT_LABEL) == c.NEW_ROW)
    ).select(c.INSERTED_AT, "dest_file_name", "total_rows", F.lit(0))
    stored = history.select(c.VALID_FROM, c.FILE_NAME, F.lit(0), F.lit(1))
    return (
        logged.union(stored)
        .toDF("run_dt", "file_name", "logged_rows", "stored_rows")
        .groupBy("run_dt", "file_name")
        .agg(
            total("logged_rows").alias("logged_rows"),
            total("stored_rows").alias("stored_rows"),
        )
        .filter("logged_rows <> stored_rows")
    )


def find_missing_load_days(audit_log: DataFrame) -> DataFrame:
    """Return the date ranges in which a table received no rows from a previously active environment.

    Empty loads are not logged, so they only appear as gaps. `still_missing` ranges extend to the log's last day.
    """
    load_days = audit_log.dropna(subset=FEED_KEY).select(
        *FEED_KEY, F.to_date(c.INSERTED_AT).alias("_day")
    )
    after_last_day = load_days.agg(F.max("_day") + 1).scalar()
    # After deduplication, each feed's window partition has at most one row per calendar day.
    gaps = load_days.distinct().withColumn(
        "_next", F.lead("_day").over(Window.partitionBy(*FEED_KEY).orderBy("_day"))
    )
    gap_end_exclusive = F.coalesce("_next", after_last_day)
    return gaps.select(
        *FEED_KEY,
        (F.col("_day") + 1).alias("first_missing_date"),
        (gap_end_exclusive - 1).alias("last_missing_date"),
        (F.datediff(gap_end_exclusive, "_day") - 1).alias("missing_days"),
        F.isnull("_next").alias("still_missing"),
    ).filter("missing_days > 0")


def compute_load_latency(
    history: DataFrame, late_threshold_seconds: int = 24 * 3600
) -> DataFrame:
    """Compute the latency from file time to version start, per environment and load date."""
    latency = seconds_between(c.FILE_TIME, c.VALID_FROM)
    return history.groupBy(
        c.ENVIRONMENT, F.to_date(c.VALID_FROM).alias("load_date")
    ).agg(
        F.count("*").alias("versions"),
        (F.sum(latency).cast("double") / F.count(latency)).alias("mean_seconds"),
        F.max(latency).cast("double").alias("max_seconds"),
        F.count_if(latency > late_threshold_seconds).alias("late_versions"),
    )


def _label_totals() -> list[Column]:
    label_sums = [
        total("total_rows", F.col(c.COUNT_LABEL) == label).alias(name)
        for label, name in LABEL_COLUMNS.items()
    ]
    return [*label_sums, F.sum("total_rows").alias("total_rows")]
