"""Individual steps of the SCD Type 2 merge and its audit. None of these jobs publishes its result."""

from pyspark.sql import DataFrame, SparkSession

from everwas import columns as c
from everwas.jobs import load
from everwas.operators import arrivals, audit, changes, collation, deletes, merge
from everwas.plans.scratch import checkpoint, checkpoint_if_large
from everwas.servicedesk.tables import (
    ACCOUNT,
    TICKET,
    SAMPLE_RUN,
    ServiceDesk,
    hourly_run,
    format_effective_to,
)
from everwas.session import run_concurrently
from everwas.sources.tables import read_delete_logs
from everwas.spec import HistorySpec


def rank_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the landed ticket rows within each key, latest file first."""
    return arrivals.rank_arrivals(ServiceDesk(spark, folder).landing(TICKET), TICKET)


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest landed row for each account."""
    return arrivals.latest_per_key(ServiceDesk(spark, folder).landing(ACCOUNT), ACCOUNT)


def superseded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed ticket rows superseded by a newer row, flagging versions lost to deduplication."""
    desk = ServiceDesk(spark, folder)
    return arrivals.superseded_rows(desk.landing(TICKET), desk.history(TICKET), TICKET)


def deletes_from_id_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticket deletes from the ID log, which identifies tables by ID."""
    desk = ServiceDesk(spark, folder)
    return deletes.deletes_from_id_log(
        desk.read("id_log"), desk.read("table_ids"), TICKET
    ).drop(deletes.FEED_COLUMN)


def deletes_from_sync_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticket deletes from the sync log, which identifies tables by name."""
    return deletes.deletes_from_sync_log(
        ServiceDesk(spark, folder).read("sync_log"), TICKET
    ).drop(deletes.FEED_COLUMN)


def collect_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticket deletes from both logs, each tagged with its source log."""
    return deletes.collect_deletes(
        read_delete_logs(ServiceDesk(spark, folder)), TICKET
    ).drop(c.FILE_TIME)


def detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current ticket versions that are superseded by landed rows."""
    desk = ServiceDesk(spark, folder)
    changed_df = changes.detect_changes(
        desk.history(TICKET), desk.landing(TICKET), TICKET
    )
    return changed_df.select(
        *TICKET.key, c.VALID_FROM, TICKET.token, c.FILE_NAME, c.FILE_TIME
    )


def drop_seen_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed ticket rows whose version token is not already in the history."""
    desk = ServiceDesk(spark, folder)
    return changes.drop_seen_versions(
        desk.landing(TICKET), desk.history(TICKET), TICKET
    )


def drop_stale_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed ticket rows whose file timestamp is later than any in that ticket's history."""
    desk = ServiceDesk(spark, folder)
    return changes.drop_stale_arrivals(
        desk.landing(TICKET), desk.history(TICKET), TICKET
    )


def drop_deleted_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed ticket rows whose key is in neither delete log."""
    desk = ServiceDesk(spark, folder)
    return changes.drop_deleted_keys(desk.landing(TICKET), desk.deletes(TICKET), TICKET)


def screen_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each landed ticket row with the conditions that prevent a new version: seen, stale and deleted."""
    history_df, batch_df, deletes_df = ServiceDesk(spark, folder).merge_inputs(TICKET)
    projected_df = batch_df.select(
        *TICKET.key, TICKET.token, c.FILE_NAME, c.FILE_TIME, c.EXTRACT_RUN
    )
    return changes.screen_arrivals(projected_df, history_df, deletes_df, TICKET)


def carry_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current ticket versions that the nightly merge leaves open."""
    return format_effective_to(
        merge.carry_current(*ServiceDesk(spark, folder).merge_inputs(TICKET), TICKET)
    )


def carry_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the closed ticket versions, which every merge retains unchanged."""
    return format_effective_to(
        merge.carry_closed(ServiceDesk(spark, folder).history(TICKET))
    )


def open_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new ticket versions that the nightly merge inserts."""
    return format_effective_to(
        merge.open_versions(
            *ServiceDesk(spark, folder).merge_inputs(TICKET), TICKET, SAMPLE_RUN
        )
    )


def close_updated(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticket versions that the nightly merge closes because the ticket was updated."""
    return format_effective_to(
        merge.close_updated(
            *ServiceDesk(spark, folder).merge_inputs(TICKET), TICKET, SAMPLE_RUN
        )
    )


def close_deleted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticket versions that the nightly merge closes because the ticket was deleted."""
    desk = ServiceDesk(spark, folder)
    return format_effective_to(
        merge.close_deleted(
            desk.history(TICKET), desk.deletes(TICKET), TICKET, SAMPLE_RUN
        )
    )


def merge_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full account history after merging the landed rows and both delete logs, before validation."""
    return format_effective_to(
        merge.merge_history(
            *ServiceDesk(spark, folder).merge_inputs(ACCOUNT), ACCOUNT, SAMPLE_RUN
        )
    )


def merge_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticket versions that the nightly merge inserts or closes, for upserting into a history replica."""
    return format_effective_to(
        merge.merge_change_set(
            *ServiceDesk(spark, folder).merge_inputs(TICKET), TICKET, SAMPLE_RUN
        )
    )


def merge_collated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the account history, ignoring case and trailing spaces when comparing environment and table names."""
    desk = ServiceDesk(spark, folder)
    deletes_df = collation.collect_collated_deletes(read_delete_logs(desk), ACCOUNT)
    merged_df = collation.merge_collated(
        desk.history(ACCOUNT), desk.landing(ACCOUNT), deletes_df, ACCOUNT, SAMPLE_RUN
    )
    return format_effective_to(merged_df)


def merge_timed_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the ticket history, reinstating deleted tickets that appear in a file newer than the delete."""
    history_df, batch_df, deletes_df = ServiceDesk(spark, folder).merge_inputs(TICKET)
    effective_deletes_df = checkpoint_if_large(
        deletes.get_effective_deletes(deletes_df, history_df, batch_df, TICKET)
    )
    return format_effective_to(
        merge.merge_history(
            history_df, batch_df, effective_deletes_df, TICKET, SAMPLE_RUN
        )
    )


def classify_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the landed account rows as new, unchanged, duplicate or deleted."""
    classified_df = audit.classify_arrivals(
        *_get_audit_inputs(ServiceDesk(spark, folder), ACCOUNT), ACCOUNT, SAMPLE_RUN
    )
    return classified_df.select(
        *ACCOUNT.primary_key,
        c.FILE_NAME,
        c.ENVIRONMENT,
        c.SOURCE_TABLE,
        c.SOURCE_SYSTEM,
        c.COUNT_LABEL
    )


def count_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that the nightly account load would append to the audit log."""
    return audit.count_load(
        *_get_audit_inputs(ServiceDesk(spark, folder), ACCOUNT), ACCOUNT, SAMPLE_RUN
    )


def append_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Append the nightly ticket load's row counts to the audit log and return the full log."""
    desk = ServiceDesk(spark, folder)
    warehouse, counts_df = run_concurrently(
        spark,
        lambda: desk.working_copy(c.LOAD_LOG_TABLE),
        lambda: checkpoint(
            audit.count_load(*_get_audit_inputs(desk, TICKET), TICKET, SAMPLE_RUN)
        ),
    )
    load.append_load_log(warehouse, counts_df)
    return warehouse.read(c.LOAD_LOG_TABLE)


def duplicate_current_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts that would have multiple current versions after the nightly merge."""
    _, candidate_df, _ = _get_audit_inputs(ServiceDesk(spark, folder), ACCOUNT)
    return audit.duplicate_current_keys(candidate_df, ACCOUNT)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account files whose landed row counts would not match the nightly audit counts."""
    desk = ServiceDesk(spark, folder)
    run = hourly_run()
    batch_df, candidate_df, deletes_df = _get_audit_inputs(desk, ACCOUNT)
    log_df = desk.log().unionByName(
        audit.count_load(batch_df, candidate_df, deletes_df, ACCOUNT, run)
    )
    return audit.reconcile_counts(batch_df, log_df, run)


def diagnose_blocked_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts that make the nightly load fail, with the cause for each."""
    history_df, batch_df, deletes_df = ServiceDesk(spark, folder).merge_inputs(ACCOUNT)
    candidate_df = merge.merge_history(
        history_df, batch_df, deletes_df, ACCOUNT, SAMPLE_RUN
    )
    return audit.diagnose_blocked_keys(
        batch_df, history_df, candidate_df, deletes_df, ACCOUNT
    )


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of up to 20 landed ticket rows per file and label for manual review."""
    classified_df = audit.classify_arrivals(
        *_get_audit_inputs(ServiceDesk(spark, folder), TICKET), TICKET, SAMPLE_RUN
    )
    return audit.audit_sample(classified_df, TICKET, size=20)


def _get_audit_inputs(
    desk: ServiceDesk, spec: HistorySpec
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the landed batch, candidate history and deletes."""
    history_df, batch_df, deletes_df = desk.merge_inputs(spec)
    return (
        batch_df,
        merge.merge_history(history_df, batch_df, deletes_df, spec, SAMPLE_RUN),
        deletes_df,
    )
