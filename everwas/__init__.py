"""Audited SCD Type 2 history tables on Apache Spark."""

from everwas.errors import (
    BadFlagsError,
    CheckFailedError,
    CountMismatchError,
    DuplicateKeyError,
    HistoryError,
    MissingHistoryError,
    OldRunTimeError,
    SchemaMismatchError,
)
from everwas.jobs.load import Load, LoadResult, create_history, load_tables, run_load
from everwas.jobs.storage import all_versions
from everwas.operators.deletes import DeleteLogs, collect_deletes, deleted_keys
from everwas.operators.merge import merge_history
from everwas.session import build_session
from everwas.sources.tables import TableFolder, read_delete_logs
from everwas.sources.warehouse import Warehouse
from everwas.spec import HistorySpec, Layout, Run

__all__ = [
    "BadFlagsError",
    "CheckFailedError",
    "CountMismatchError",
    "DeleteLogs",
    "DuplicateKeyError",
    "HistoryError",
    "HistorySpec",
    "Layout",
    "Load",
    "LoadResult",
    "MissingHistoryError",
    "OldRunTimeError",
    "Run",
    "SchemaMismatchError",
    "TableFolder",
    "Warehouse",
    "all_versions",
    "build_session",
    "collect_deletes",
    "create_history",
    "deleted_keys",
    "load_tables",
    "merge_history",
    "read_delete_logs",
    "run_load",
]
