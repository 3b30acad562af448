"""Ingest source files and delete logs into the tables that loads read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.operators.deletes import DeleteLogs, route_deletes
from everwas.session import run_concurrently
from everwas.sources.extracts import ExtractFormat, read_extracts, to_landing
from everwas.sources.warehouse import Warehouse
from everwas.spec import HistorySpec, Layout

DELETED_KEYS_TABLE = "deleted_keys"
UNRESOLVED_DELETES_TABLE = "unresolved_deletes"

_EXTRACT_RUN_LAYOUT = Layout(partition_by=[c.EXTRACT_RUN])


def rejected_lines_table(spec: HistorySpec) -> str:
    """Return the name of the quarantine table for lines rejected during ingestion."""
    return f"{spec.table}_rejected_lines"


def land_extract_files(
    warehouse: Warehouse, extract_format: ExtractFormat, root: str, extract_run_id: str
) -> None:
    """Ingest the extract files under `root` into the landing table and quarantine invalid lines."""
    land_extracts(
        warehouse,
        extract_format,
        read_extracts(warehouse.spark, root, extract_format),
        extract_run_id,
    )


def land_extracts(
    warehouse: Warehouse,
    extract_format: ExtractFormat,
    raw_df: DataFrame,
    extract_run_id: str,
) -> None:
    """Ingest `raw_df` as one extract run. Each run has its own partition, so reruns are idempotent."""
    accepted_df, rejected_df = to_landing(raw_df, extract_format, extract_run_id)

    def write_run_partition(table: str, df: DataFrame) -> None:
        warehouse.ensure(table, df.schema, _EXTRACT_RUN_LAYOUT)
        warehouse.write_partition(table, c.EXTRACT_RUN, extract_run_id, df)

    run_concurrently(
        warehouse.spark,
        lambda: write_run_partition(extract_format.spec.landing_table, accepted_df),
        lambda: write_run_partition(
            rejected_lines_table(extract_format.spec), rejected_df
        ),
    )


def create_landing(
    warehouse: Warehouse, extract_format: ExtractFormat, raw_df: DataFrame
) -> None:
    """Create the landing and quarantine tables if missing, so they can be queried before any file arrives."""
    accepted_df, rejected_df = to_landing(raw_df, extract_format, "")
    warehouse.ensure(
        extract_format.spec.landing_table, accepted_df.schema, _EXTRACT_RUN_LAYOUT
    )
    warehouse.ensure(
        rejected_lines_table(extract_format.spec),
        rejected_df.schema,
        _EXTRACT_RUN_LAYOUT,
    )


def store_routed_deletes(warehouse: Warehouse, logs: DeleteLogs) -> DataFrame:
    """Resolve the shared delete logs once for all tables, write the keys partitioned by table and return them.

    Entries that do not resolve to a record are written to `unresolved_deletes`.
    """
    routed_df, unresolved_df = route_deletes(logs)
    partitioned_df = routed_df.withColumn(
        "table_folder", _safe_partition_name(F.col("table_name"))
    ).hint("rebalance", "table_folder")
    stored_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            DELETED_KEYS_TABLE, partitioned_df, Layout(partition_by=["table_folder"])
        ),
        lambda: warehouse.replace(UNRESOLVED_DELETES_TABLE, unresolved_df),
    )
    return stored_df.drop("table_folder")


def read_routed_deletes(warehouse: Warehouse, spec: HistorySpec) -> DataFrame:
    """Read one table's deleted keys, scanning only its partition of the `store_routed_deletes` output."""
    (key_column,) = spec.primary_key
    partition_df = warehouse.read(DELETED_KEYS_TABLE).filter(
        F.col("table_folder") == _safe_partition_name(F.lit(spec.table))
    )
    return partition_df.filter(F.col("table_name") == spec.table).select(
        F.col("record_key").alias(key_column), c.ENVIRONMENT
    )


def _safe_partition_name(table_name: Column) -> Column:
    """Sanitize any logged table name into a path-safe partition value. Different names may share a partition."""
    return F.concat(
        F.lit("_"),
        F.regexp_replace(F.lower(table_name), "[^a-z0-9_]", "").substr(1, 100),
    )
