"""Dimension, fact and summary tables built from the history tables. Each job returns its persisted table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.jobs.marts import refresh_summary, store_dimension, store_fact
from everwas.operators import facts, hierarchy
from everwas.operators.dimensions import build_dimension_rows
from everwas.operators.lookups import join_nearest_version
from everwas.plans.scratch import checkpoint_if_large, work_area
from everwas.servicedesk.tables import ACCOUNT, TICKET, ServiceDesk, format_effective_to
from everwas.sources.warehouse import Warehouse


def build_account_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 account dimension, with a new row and surrogate key per segment or territory change."""
    dimension_df = build_dimension_rows(
        ServiceDesk(spark, folder).history(ACCOUNT),
        ACCOUNT,
        tracked=["segment", "territory"],
        latest={"latest_name": "account_name"},
        previous=["segment"],
    )
    return format_effective_to(
        store_dimension(Warehouse.scratch(spark), "dim_account", dimension_df, ACCOUNT),
        "valid_to_dt",
    )


def build_charge_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the charge fact table, joining each charge to the ticket and account versions as of its booking time."""
    desk = ServiceDesk(spark, folder)
    with work_area(spark):
        charges_df = desk.charges(
            "account_key", "charge_type", "amount_cents", "booked_dt"
        )
        with_ticket_df = checkpoint_if_large(
            join_nearest_version(charges_df, "booked_dt", desk.history(TICKET), TICKET)
        )
        enriched_df = join_nearest_version(
            with_ticket_df, "booked_dt", desk.history(ACCOUNT), ACCOUNT
        )
        fact_df = enriched_df.withColumn(
            "booked_dt", F.to_date("booked_dt")
        ).withColumnRenamed("booked_dt", "booked_date")
        return store_fact(
            Warehouse.scratch(spark),
            "fact_charge",
            fact_df,
            source=charges_df,
            amount="amount_cents",
        )


def daily_snapshot_fact(
    spark: SparkSession,
    folder: str,
    first: date = date(2024, 1, 2),
    last: date = date(2024, 4, 1),
) -> DataFrame:
    """Build a periodic snapshot of ticket counts and estimate totals by status at the start of each day."""
    history_df = ServiceDesk(spark, folder).history(TICKET)
    with work_area(spark):
        snapshot_df = facts.build_periodic_snapshot(
            history_df,
            TICKET,
            [c.ENVIRONMENT, "status"],
            ["estimate_cents"],
            first,
            last,
        )
        return Warehouse.scratch(spark).replace(
            "fact_ticket_daily",
            snapshot_df.withColumnRenamed(facts.RECORD_COUNT_COLUMN, "tickets"),
        )


def ticket_milestone_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build an accumulating snapshot of when each ticket was loaded, assigned, resolved, closed and deleted."""
    history_df = ServiceDesk(spark, folder).history(TICKET)
    snapshot_df = facts.build_accumulating_snapshot(
        history_df,
        TICKET,
        "status",
        ["assigned", "resolved", "closed"],
        ["account_key"],
    )
    return Warehouse.scratch(spark).replace("fact_ticket_milestones", snapshot_df)


def refresh_account_summary(
    spark: SparkSession,
    folder: str,
    built: datetime = datetime(2024, 3, 25),
    time: datetime = datetime(2024, 4, 1),
) -> DataFrame:
    """Store ticket counts and estimate totals per account as of `built`, then refresh them to `time`."""
    history_df = ServiceDesk(spark, folder).history(TICKET)
    warehouse = Warehouse.scratch(spark)
    refresh_summary(
        warehouse, "account_summary", history_df, ACCOUNT.key, ["estimate_cents"], built
    )
    summary_df = refresh_summary(
        warehouse, "account_summary", history_df, ACCOUNT.key, ["estimate_cents"], time
    )
    return summary_df.withColumnRenamed(facts.RECORD_COUNT_COLUMN, "tickets")


def hierarchy_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the effective-dated bridge table that links each account to all its ancestors."""
    return format_effective_to(
        _materialize_bridge(ServiceDesk(spark, folder), Warehouse.scratch(spark)),
        "valid_to_dt",
    )


def charges_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly charges per account, including those of its descendant accounts as of booking time."""
    desk = ServiceDesk(spark, folder)
    warehouse = Warehouse.scratch(spark)
    bridge_df = _materialize_bridge(desk, warehouse)
    with work_area(spark):
        charges_df = desk.charges("account_key", "amount_cents", "booked_dt")
        rollup_df = hierarchy.roll_up_facts(
            charges_df, "booked_dt", ["amount_cents"], bridge_df, ACCOUNT
        )
        fact_df = rollup_df.withColumnsRenamed(
            {"month": "booked_month", "facts": "charges", "own_facts": "own_charges"}
        )
        return warehouse.replace("fact_owner_charges", fact_df)


def _materialize_bridge(desk: ServiceDesk, warehouse: Warehouse) -> DataFrame:
    with work_area(desk.spark):
        bridge_df = hierarchy.build_hierarchy_bridge(
            desk.history(ACCOUNT), ACCOUNT, "parent_account_key"
        )
        return warehouse.replace("bridge_account_owner", bridge_df)
