"""Load monitoring: preflight checks, run metrics, gap detection and forecasts."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from everwas import columns as c
from everwas.jobs import preflight
from everwas.models import churn, volume
from everwas.operators import changelog, load_log, sketches
from everwas.plans.scratch import checkpoint
from everwas.servicedesk.tables import (
    ACCOUNT,
    ASSET,
    CHARGE,
    LOAD_TIME,
    TICKET,
    ServiceDesk,
)
from everwas.sources.tables import TableFolder
from everwas.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def load_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each source table's nightly load is ready, will be skipped or must be rejected."""
    # Read with the stored schemas instead of the declared ones so that schema drift is detected.
    return preflight.run_preflight_checks(
        TableFolder(spark, folder), [TICKET, ACCOUNT, CHARGE, ASSET], LOAD_TIME
    )


def load_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per load run."""
    return load_log.load_run_summary(ServiceDesk(spark, folder).log())


def retried_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return failed load runs, each paired with the retry that reprocessed its files."""
    return load_log.find_retried_runs(ServiceDesk(spark, folder).log())


def load_counts_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up loaded row counts by table, environment and month, with subtotals."""
    return load_log.roll_up_load_counts(ServiceDesk(spark, folder).log())


def reconcile_log_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticket loads and files whose row counts differ between the audit log and the history."""
    desk = ServiceDesk(spark, folder)
    return load_log.reconcile_log_history(desk.log(), desk.history(TICKET), TICKET)


def missing_load_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges in which a table received no data from an environment."""
    return load_log.find_missing_load_days(ServiceDesk(spark, folder).log())


def load_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the source-to-history latency of ticket changes per environment and day."""
    return load_log.compute_load_latency(ServiceDesk(spark, folder).history(TICKET))


def history_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of inserted, reinserted, updated and deleted tickets, with cumulative growth."""
    return changelog.compute_history_churn(
        ServiceDesk(spark, folder).history(TICKET), TICKET
    )


def approx_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct changed tickets per day, per month and overall from materialized daily sketches."""
    daily_sketches = sketches.build_daily_key_sketches(
        ServiceDesk(spark, folder).history(TICKET), TICKET
    )
    return sketches.approx_changed_keys(
        Warehouse.scratch(spark).materialize("ticket_daily_sketches", daily_sketches)
    )


def approx_version_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of how long ticket versions stay current, per environment and status."""
    return sketches.approx_version_lifetimes(
        ServiceDesk(spark, folder).history(TICKET), [c.ENVIRONMENT, "status"]
    )


def forecast_load_volume(
    spark: SparkSession,
    folder: str,
    first: date = date(2024, 1, 2),
    last: date = date(2024, 3, 24),
) -> DataFrame:
    """Forecast row counts per table and environment for the week after `last`, training on data since `first`."""
    forecast = checkpoint(
        volume.forecast_load_volume(ServiceDesk(spark, folder).log(), first, last)
    )
    _report_model_errors("load_volume_errors", volume.compute_forecast_errors(forecast))
    return forecast


def predict_record_changes(
    spark: SparkSession, folder: str, cut: datetime = datetime(2024, 3, 24)
) -> DataFrame:
    """Predict the probability that each ticket changes in the week after `cut`."""
    history = ServiceDesk(spark, folder).history(TICKET)
    predictions = checkpoint(
        churn.predict_record_changes(history, TICKET, "status", cut)
    )
    _report_model_errors(
        "ticket_change_errors", churn.compute_prediction_errors(predictions)
    )
    return predictions


def flag_unusual_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return every successful load per environment, flagging anomalies in volume or label distribution."""
    return volume.flag_unusual_loads(ServiceDesk(spark, folder).log())


def _report_model_errors(table: str, metrics: DataFrame) -> None:
    """Store and log the holdout error metrics of a model and its baseline."""
    stored_metrics = Warehouse.scratch(metrics.sparkSession).materialize(table, metrics)
    logger.info("%s: %s", table, stored_metrics.first().asDict())
