"""History table maintenance: validation, repair, compaction, archiving and bucketing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from everwas.jobs import maintenance
from everwas.operators import integrity
from everwas.plans.scratch import checkpoint_if_large
from everwas.servicedesk.tables import (
    ACCOUNT,
    ASSET,
    TICKET,
    ServiceDesk,
    with_session_buckets,
    hourly_run,
    format_effective_to,
)
from everwas.sources.warehouse import Warehouse


def materialize_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the ticket history, bucketed by key and sorted by key and effective-from time."""
    history = ServiceDesk(spark, folder).history(TICKET)
    return format_effective_to(
        maintenance.materialize_history(
            Warehouse.scratch(spark), with_session_buckets(spark, TICKET), history
        )
    )


def apply_pending_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Close the current versions of deleted accounts without running a load and return the account history."""
    desk = ServiceDesk(spark, folder)
    warehouse = desk.working_copy(ACCOUNT.history_table)
    return format_effective_to(
        maintenance.apply_pending_deletes(
            warehouse, ACCOUNT, desk.deletes(ACCOUNT), hourly_run()
        )
    )


def validate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the integrity violations in the manually edited asset history, per asset and rule."""
    return integrity.validate_history(ServiceDesk(spark, folder).history(ASSET), ASSET)


def preview_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the asset rows a repair would remove or write, with their counts before and after. Nothing is published."""
    history = ServiceDesk(spark, folder).history(ASSET)
    repaired_df, _ = integrity.repair(history, ASSET)
    diff_df = integrity.compare_histories(history, checkpoint_if_large(repaired_df))
    return format_effective_to(diff_df).withColumnsRenamed(
        {"left_copies": "old_copies", "right_copies": "new_copies"}
    )


def repair_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the validity intervals and flags of the asset history and return it."""
    warehouse = ServiceDesk(spark, folder).working_copy(ASSET.history_table)
    return format_effective_to(maintenance.repair_history(warehouse, ASSET))


def rollback_history(
    spark: SparkSession, folder: str, time: datetime = datetime(2024, 3, 15, 12)
) -> DataFrame:
    """Roll back all loads after `time` and return the ticket history."""
    warehouse = ServiceDesk(spark, folder).working_copy(TICKET.history_table)
    return format_effective_to(maintenance.rollback_history(warehouse, TICKET, time))


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge consecutive versions that differ only in their change token and return the ticket history."""
    warehouse = ServiceDesk(spark, folder).working_copy(TICKET.history_table)
    return format_effective_to(maintenance.compact_history(warehouse, TICKET))


def archive_closed_versions(
    spark: SparkSession, folder: str, before: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Archive ticket versions closed before the cutoff and return all versions, with `store` set to live or archive."""
    warehouse = ServiceDesk(spark, folder).working_copy(TICKET.history_table)
    live_df = maintenance.archive_closed_versions(warehouse, TICKET, before).withColumn(
        "store", F.lit("live")
    )
    archived_df = warehouse.read(TICKET.archive_table).withColumn(
        "store", F.lit("archive")
    )
    return format_effective_to(
        live_df.unionByName(archived_df, allowMissingColumns=True)
    )


def erase_deleted_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the names and email addresses of deleted accounts and return the account history."""
    desk = ServiceDesk(spark, folder)
    warehouse = desk.working_copy(ACCOUNT.history_table)
    pii_columns = ["account_name", "contact_email"]
    return format_effective_to(
        maintenance.erase_deleted_personal_data(
            warehouse, ACCOUNT, desk.deletes(ACCOUNT), pii_columns
        )
    )


def history_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return a fingerprint of the ticket history per environment and load date."""
    return integrity.compute_history_fingerprints(
        ServiceDesk(spark, folder).history(TICKET)
    )
