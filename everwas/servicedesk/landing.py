"""Jobs that ingest extracts and delete logs, and profile landing data before it is loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.jobs import landing
from everwas.operators import changelog, deletes, full_extracts, profiling, sketches
from everwas.servicedesk.tables import (
    ACCOUNT,
    CHARGE,
    EXTRACT_RUN,
    TICKET,
    TICKET_EXTRACT_FORMAT,
    ServiceDesk,
)
from everwas.sources import tables
from everwas.sources.extracts import to_landing
from everwas.sources.warehouse import Warehouse


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ticket landing table and validate its key, token and lineage columns."""
    return tables.read_landing(ServiceDesk(spark, folder), TICKET)


def land_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the archived extracts as text files, ingest them and return the ticket landing table."""
    warehouse = Warehouse.scratch(spark)
    ServiceDesk(spark, folder).land_ticket_extracts(warehouse)
    return tables.read_landing(warehouse, TICKET)


def quarantine_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected extract lines to a quarantine table and return them with their rejection reasons."""
    _, rejected = to_landing(
        ServiceDesk(spark, folder).read("ticket_files"),
        TICKET_EXTRACT_FORMAT,
        EXTRACT_RUN,
    )
    return (
        Warehouse.scratch(spark)
        .materialize(landing.rejected_lines_table(TICKET), rejected)
        .drop(c.EXTRACT_RUN)
    )


def route_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Store the deleted keys of all source tables by table and return them."""
    return landing.store_routed_deletes(
        Warehouse.scratch(spark), tables.read_delete_logs(ServiceDesk(spark, folder))
    )


def unresolved_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Return delete log entries that identify no record and will never be applied, each with the reason."""
    _, unresolved = deletes.route_deletes(
        tables.read_delete_logs(ServiceDesk(spark, folder))
    )
    return unresolved


def missing_from_full_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Find landed charges missing from a later full extract, to detect deletes that the logs cannot identify."""
    desk = ServiceDesk(spark, folder)
    return full_extracts.find_missing_keys(
        desk.landing(CHARGE), desk.read("charge_full"), CHARGE
    )


def delete_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each deleted ticket: which log contains it, whether it is closed, and the landing rows it blocks."""
    history, batch, deleted_keys = ServiceDesk(spark, folder).merge_inputs(TICKET)
    return deletes.audit_delete_feeds(deleted_keys, history, batch, TICKET)


def profile_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each landed account file for incomplete and duplicate rows."""
    return profiling.profile_landing(
        ServiceDesk(spark, folder).landing(ACCOUNT), ACCOUNT
    )


def tied_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Find tickets with multiple tokens at their latest file time."""
    return profiling.find_latest_row_ties(
        ServiceDesk(spark, folder).landing(TICKET), TICKET
    )


def silent_payload_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find ticket payload changes that arrived without a new token."""
    desk = ServiceDesk(spark, folder)
    return profiling.find_silent_payload_changes(
        desk.landing(TICKET), desk.history(TICKET), TICKET
    )


def returning_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Find account tokens that recur after a different token and therefore cannot be loaded."""
    desk = ServiceDesk(spark, folder)
    return changelog.find_recurring_tokens(
        desk.history(ACCOUNT), desk.landing(ACCOUNT), ACCOUNT
    )


def reprocessed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find landed ticket files that an earlier load has already logged."""
    desk = ServiceDesk(spark, folder)
    return profiling.find_reprocessed_files(desk.landing(TICKET), desk.log(), TICKET)


def distribution_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the skew of five candidate distribution keys in the ticket landing and history tables."""
    desk = ServiceDesk(spark, folder)
    candidate_cols = [
        "ticket_key",
        "account_key",
        TICKET.token,
        c.ENVIRONMENT,
        c.FILE_NAME,
    ]

    def measure_skew(table: str) -> DataFrame:
        return profiling.measure_distribution_skew(
            desk.read(table), candidate_cols
        ).select(F.lit(table).alias("table_name"), "*")

    return measure_skew(TICKET.landing_table).unionByName(
        measure_skew(TICKET.history_table)
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which tickets account for at least 1% of the landing rows."""
    return sketches.approx_hot_keys(
        ServiceDesk(spark, folder).landing(TICKET), TICKET, share=0.01
    )
