"""Read a load's input tables by name, regardless of where they are stored."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from everwas import columns as c
from everwas.errors import MissingHistoryError, SchemaMismatchError
from everwas.operators.deletes import DeleteLogs
from everwas.sources import files
from everwas.spec import HistorySpec


class TableSource(Protocol):
    """Interface for reading tables by name, implemented by e.g. `Warehouse` and `TableFolder`."""

    spark: SparkSession

    def exists(self, table: str) -> bool: ...

    def read(self, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class TableFolder:
    """A read-only folder in which each table is a file or folder named `<table>.<format>`.

    Tables listed in `schemas` are read with the declared schema, which avoids a schema inference job.
    """

    spark: SparkSession
    path: str
    format: str = "parquet"
    schemas: Mapping[str, str] = field(default_factory=dict)

    def exists(self, table: str) -> bool:
        return files.exists(self.spark, self._location(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.load(
            self._location(table), self.format, self.schemas.get(table)
        )

    def _location(self, table: str) -> str:
        return f"{self.path}/{table}.{self.format}"


def read_landing(tables: TableSource, spec: HistorySpec) -> DataFrame:
    """Read the payload, lineage and extract run columns of all pending landing rows, across all source files."""
    return select_batch_columns(tables.read(spec.landing_table), spec)


def select_batch_columns(batch: DataFrame, spec: HistorySpec) -> DataFrame:
    """Select landing columns in the order loads expect. Key, change token, lineage and extract run are required."""
    required_columns = (
        *spec.primary_key,
        spec.token,
        *c.LINEAGE_COLUMNS,
        c.EXTRACT_RUN,
    )
    if missing_columns := [
        name for name in required_columns if name not in batch.columns
    ]:
        raise SchemaMismatchError(
            f"{spec.landing_table} lacks the columns {', '.join(missing_columns)}"
        )
    return batch.select(*spec.payload(batch.columns), *c.LINEAGE_COLUMNS, c.EXTRACT_RUN)


def read_history(tables: TableSource, spec: HistorySpec) -> DataFrame:
    """Read the history table. It is never created automatically, because a missing table may indicate data loss."""
    if not tables.exists(spec.history_table):
        raise MissingHistoryError(f"The table {spec.history_table} does not exist.")
    return tables.read(spec.history_table)


def read_delete_logs(
    tables: TableSource,
    id_log: str = "id_log",
    table_ids: str = "table_ids",
    sync_log: str = "sync_log",
) -> DeleteLogs:
    """Read the shared delete logs from the named tables."""
    return DeleteLogs(
        tables.read(id_log), tables.read(table_ids), tables.read(sync_log)
    )
