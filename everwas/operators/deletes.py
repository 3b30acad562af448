"""Resolve deleted keys. Extracts contain no deletes; the source reports them in two logs shared by all tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.values import holds, total
from everwas.functions.versions import is_current
from everwas.operators.changes import MAX_FILE_TIME_COLUMN, get_latest_file_times
from everwas.plans.scratch import checkpoint_to_parquet, checkpoint_if_large
from everwas.plans.skew import prefilter_lookup, skew_join
from everwas.spec import HistorySpec

FEED_COLUMN = "feed"
ID_FEED = "id_log"
SYNC_FEED = "sync_log"

# Column names in the source logs, and the only sync log entry type that represents a delete.
ID_LOG_RECORD_COLUMN = "cachedel_table_key"
ID_LOG_TABLE_COLUMN = "cachedel_tblid_key"
TABLE_ID_COLUMN = "tblid_key"
TABLE_NAME_COLUMN = "tblid_name"
SYNC_RECORD_COLUMN = "fpsynch_record_key"
SYNC_TABLE_COLUMN = "fpsynch_table_name"
SYNC_TYPE_COLUMN = "fpsynch_type"
SYNC_DELETE_TYPE = 0


@dataclass(frozen=True)
class DeleteLogs:
    """The source's delete logs, as batch or streaming DataFrames.

    Attributes:
        id_log: Delete entries that reference their table by ID.
        table_ids: Lookup from table ID to table name. IDs are specific to each environment.
        sync_log: Sync entries that reference their table by name. Only some of them are deletes.
    """

    id_log: DataFrame
    table_ids: DataFrame
    sync_log: DataFrame


def deletes_from_id_log(
    id_log: DataFrame, table_ids: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return one table's deletes from the ID log: key, `sys_file_dt` and `feed`."""
    return _filter_entries_for_table(_parse_id_log(id_log, table_ids), spec)


def deletes_from_sync_log(sync_log: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one table's deletes from the sync log: key, `sys_file_dt` and `feed`."""
    return _filter_entries_for_table(_parse_sync_log(sync_log), spec)


def collect_deletes(logs: DeleteLogs, spec: HistorySpec) -> DataFrame:
    """Return one table's deletes from both logs, regardless of age and without deduplication."""
    id_log_deletes = deletes_from_id_log(logs.id_log, logs.table_ids, spec)
    return id_log_deletes.unionByName(deletes_from_sync_log(logs.sync_log, spec))


def deleted_keys(logs: DeleteLogs, spec: HistorySpec) -> DataFrame:
    """Return the same keys as `collect_deletes`, without join fan-out from duplicate `table_ids` rows.

    Use this for loads: the semi join lets the optimizer infer that the result is no larger than the logs.
    """
    table_ids = logs.table_ids.filter(
        F.col(TABLE_NAME_COLUMN) == spec.table
    ).withColumnRenamed(TABLE_ID_COLUMN, ID_LOG_TABLE_COLUMN)
    table_entries = logs.id_log.join(
        table_ids, [ID_LOG_TABLE_COLUMN, c.ENVIRONMENT], "left_semi"
    ).withColumn(TABLE_NAME_COLUMN, F.lit(spec.table))
    return _filter_entries_for_table(
        _normalize_log_entries(
            table_entries, TABLE_NAME_COLUMN, ID_LOG_RECORD_COLUMN, ID_FEED
        ).union(_parse_sync_log(logs.sync_log)),
        spec,
    )


def collect_deletes_by_table(
    logs: DeleteLogs, specs: Sequence[HistorySpec]
) -> dict[str, DataFrame]:
    """Return a mapping of table name to deleted keys, scanning the logs only once.

    Tables with a composite primary key are skipped, because the logs identify records by a single column.
    """
    single_key_specs = [spec for spec in specs if len(spec.primary_key) == 1]
    entries = _parse_id_log(logs.id_log, logs.table_ids).unionByName(
        _parse_sync_log(logs.sync_log)
    )
    filtered = entries.filter(
        F.col("table_name").isin([spec.table for spec in single_key_specs])
    )
    checkpointed = checkpoint_to_parquet(filtered.sortWithinPartitions("table_name"))
    return {
        spec.table: _filter_entries_for_table(checkpointed, spec)
        for spec in single_key_specs
    }


def route_deletes(logs: DeleteLogs) -> tuple[DataFrame, DataFrame]:
    """Resolve both logs for all tables at once.

    Returns the deleted keys (one row per table, record and environment, with entry counts for each
    log) and the entries that could not be resolved to a record, each with a `reason`.
    """
    table_lookup = (
        logs.table_ids.select(TABLE_ID_COLUMN, TABLE_NAME_COLUMN, c.ENVIRONMENT)
        .dropna()
        .distinct()
    )
    reason = (
        F.when(F.isnull("record_key"), "null_key")
        .when(F.isnull(c.ENVIRONMENT), "null_environment")
        .when(F.isnull("table_name"), "unknown_table")
    )
    entries = (
        _parse_id_log(logs.id_log, table_lookup)
        .unionByName(_parse_sync_log(logs.sync_log))
        .withColumn("reason", reason)
    )
    routed = (
        entries.filter("reason IS NULL")
        .groupBy("table_name", "record_key", c.ENVIRONMENT)
        .agg(
            F.count_if(F.col(FEED_COLUMN) == ID_FEED).alias("id_entries"),
            F.count_if(F.col(FEED_COLUMN) == SYNC_FEED).alias("sync_entries"),
            F.max(c.FILE_TIME).alias("last_entry_dt"),
        )
    )
    return routed, entries.filter("reason IS NOT NULL")


def get_effective_deletes(
    deletes: DataFrame, history: DataFrame, batch: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the deleted keys that do not reappear in a later file.

    A load applies a delete for as long as it remains in a log. Passing these keys instead allows
    recreated records to be loaded. A delete without a timestamp always applies.
    """
    delete_time_aggs = F.max(c.FILE_TIME).alias("_deleted_at"), F.bool_or(
        F.isnull(c.FILE_TIME)
    ).alias("_undated")
    delete_times = deletes.groupBy(*spec.key).agg(*delete_time_aggs)
    observations = history.select(*spec.key, c.FILE_TIME).unionByName(
        batch.select(*spec.key, c.FILE_TIME)
    )
    return (
        delete_times.join(
            get_latest_file_times(
                prefilter_lookup(delete_times, observations, spec.key), spec
            ),
            spec.key,
            "left",
        )
        .filter(
            F.col("_undated")
            | ~holds(F.col(MAX_FILE_TIME_COLUMN) > F.col("_deleted_at"))
        )
        .select(*spec.key)
    )


def infer_deletes_from_full_extract(
    history: DataFrame, extract: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Infer deletes from current keys missing from a full extract, for tables that the logs cannot cover.

    Only considers environments present in the extract, and versions that predate that environment's earliest file.
    """
    extract_start_times = checkpoint_if_large(
        extract.groupBy(c.ENVIRONMENT).agg(F.min(c.FILE_TIME).alias("_began"))
    )
    missing_keys = get_latest_file_times(history.filter(is_current()), spec).join(
        extract.select(*spec.key).distinct(), spec.key, "left_anti"
    )
    delete_candidates = skew_join(
        missing_keys, extract_start_times, [c.ENVIRONMENT], "inner"
    )
    return delete_candidates.filter(
        F.col(MAX_FILE_TIME_COLUMN) < F.col("_began")
    ).select(*spec.key)


def audit_delete_feeds(
    deletes: DataFrame, history: DataFrame, batch: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return one row per deleted key with its source logs, delete status and count of blocked incoming rows.

    The audit log only counts incoming rows, so it omits deletes with no matching row in the batch.
    `later_rows` counts blocked rows newer than the delete, which suggest the record was recreated.
    """
    delete_summary = (
        deletes.dropna(subset=spec.key)
        .groupBy(*spec.key)
        .agg(
            F.bool_or(F.col(FEED_COLUMN) == ID_FEED).alias("in_id_log"),
            F.bool_or(F.col(FEED_COLUMN) == SYNC_FEED).alias("in_sync_log"),
            F.max(c.FILE_TIME).alias("last_delete_dt"),
        )
    )
    state_expr = F.when(F.bool_or(is_current()), "pending").otherwise("applied")
    delete_states = (
        prefilter_lookup(delete_summary, history, spec.key)
        .groupBy(*spec.key)
        .agg(state_expr.alias("delete_state"))
    )
    blocked_counts = (
        skew_join(
            batch.select(*spec.key, c.FILE_TIME), delete_summary, spec.key, "inner"
        )
        .groupBy(*spec.key)
        .agg(
            F.count("*").alias("blocked_rows"),
            total(F.lit(1), F.col(c.FILE_TIME) > F.col("last_delete_dt")).alias(
                "later_rows"
            ),
        )
    )
    return (
        delete_summary.join(delete_states, spec.key, "left")
        .join(blocked_counts, spec.key, "left")
        .fillna({"delete_state": "never_loaded", "blocked_rows": 0, "later_rows": 0})
    )


def _parse_id_log(id_log: DataFrame, table_ids: DataFrame) -> DataFrame:
    table_lookup = table_ids.select(
        F.col(TABLE_ID_COLUMN).alias(ID_LOG_TABLE_COLUMN),
        c.ENVIRONMENT,
        TABLE_NAME_COLUMN,
    )
    return _normalize_log_entries(
        id_log.join(table_lookup, [ID_LOG_TABLE_COLUMN, c.ENVIRONMENT], "left"),
        TABLE_NAME_COLUMN,
        ID_LOG_RECORD_COLUMN,
        ID_FEED,
    )


def _parse_sync_log(sync_log: DataFrame) -> DataFrame:
    return _normalize_log_entries(
        sync_log.filter(F.col(SYNC_TYPE_COLUMN) == SYNC_DELETE_TYPE),
        SYNC_TABLE_COLUMN,
        SYNC_RECORD_COLUMN,
        SYNC_FEED,
    )


def _normalize_log_entries(
    log: DataFrame, table_column: str, record_column: str, feed: str
) -> DataFrame:
    file_time = (
        F.col(c.FILE_TIME)
        if c.FILE_TIME in log.columns
        else F.lit(None).cast("timestamp_ntz")
    )
    return log.select(
        F.col(table_column).alias("table_name"),
        F.col(record_column).alias("record_key"),
        c.ENVIRONMENT,
        file_time.alias(c.FILE_TIME),
        F.lit(feed).alias(FEED_COLUMN),
    )


def _filter_entries_for_table(entries: DataFrame, spec: HistorySpec) -> DataFrame:
    if len(spec.primary_key) > 1:
        raise ValueError(
            f"the delete logs name a record by one column, so they cannot name a {spec.table}"
        )
    return entries.filter(F.col("table_name") == spec.table).select(
        F.col("record_key").alias(spec.primary_key[0]),
        c.ENVIRONMENT,
        c.FILE_TIME,
        FEED_COLUMN,
    )
