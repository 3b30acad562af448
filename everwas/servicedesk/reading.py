"""Queries on the history tables: snapshots, change tracking and temporal joins."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from everwas.jobs.feeds import ChangeFeed
from everwas.operators import changelog, hierarchy, lookups, snapshots
from everwas.plans.scratch import new_scratch_path
from everwas.servicedesk.tables import ACCOUNT, TICKET, ServiceDesk, format_effective_to
from everwas.sources.warehouse import Warehouse


def current_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the current state of every non-deleted ticket."""
    snapshot = snapshots.current_snapshot(
        ServiceDesk(spark, folder).history(TICKET), TICKET
    )
    return Warehouse.scratch(spark).replace("ticket_current", snapshot)


def snapshot_as_of(
    spark: SparkSession, folder: str, time: datetime = datetime(2024, 2, 15, 12)
) -> DataFrame:
    """Return the ticket versions that were current in the warehouse at `time`."""
    return snapshots.snapshot_as_of(
        ServiceDesk(spark, folder).history(TICKET), TICKET, time
    )


def snapshot_diff(
    spark: SparkSession,
    folder: str,
    old: datetime = datetime(2024, 2, 1),
    new: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Return the tickets added, removed or changed between the `old` and `new` timestamps."""
    history = ServiceDesk(spark, folder).history(TICKET)
    return snapshots.snapshot_diff(
        history, TICKET, old, new, shown=[TICKET.token, "status"]
    )


def change_feed(
    spark: SparkSession, folder: str, mark: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Export and return the ticket inserts, updates and deletes after the consumer's watermark `mark`."""
    feed = ChangeFeed(
        Warehouse.scratch(spark),
        TICKET,
        "reporting",
        new_scratch_path(spark, "feed"),
        first_mark=mark,
    )
    return feed.export(ServiceDesk(spark, folder).history(TICKET))


def column_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return column-level account changes with their timestamps and old and new values."""
    return changelog.get_column_changes(
        ServiceDesk(spark, folder).history(ACCOUNT), ACCOUNT
    )


def time_in_status(
    spark: SparkSession, folder: str, until: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Compute how long and how often each ticket has been in each status."""
    return changelog.compute_time_in_state(
        ServiceDesk(spark, folder).history(TICKET), TICKET, "status", until
    )


def source_time_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each ticket's version token history by source file time, including versions that loads discard."""
    desk = ServiceDesk(spark, folder)
    return changelog.build_source_time_history(
        desk.history(TICKET), desk.landing(TICKET), TICKET
    )


def point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each charge with its account's segment and territory as of the booking time."""
    desk = ServiceDesk(spark, folder)
    charges = desk.charges("account_key", "amount_cents", "booked_dt")
    return lookups.point_in_time_join(
        charges, "booked_dt", desk.history(ACCOUNT), ACCOUNT, ["segment", "territory"]
    )


def temporal_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each ticket's status to its account's segment and territory on overlapping validity intervals."""
    desk = ServiceDesk(spark, folder)
    joined = lookups.temporal_join(
        desk.history(TICKET),
        TICKET,
        ["status"],
        desk.history(ACCOUNT),
        ACCOUNT,
        ["segment", "territory"],
    )
    return format_effective_to(joined, "valid_to_dt")


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts that had no valid version at the time a ticket referenced them."""
    desk = ServiceDesk(spark, folder)
    orphans = lookups.find_orphan_references(
        desk.history(TICKET), TICKET, desk.history(ACCOUNT), ACCOUNT
    )
    return orphans.withColumnRenamed("orphan_records", "tickets")


def account_hierarchy(
    spark: SparkSession, folder: str, time: datetime = datetime(2024, 3, 15, 12)
) -> DataFrame:
    """Return each account's root account and depth as of `time`, flagging broken parent links and cycles."""
    return hierarchy.flatten_hierarchy(
        ServiceDesk(spark, folder).history(ACCOUNT), ACCOUNT, "parent_account_key", time
    )
