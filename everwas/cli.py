"""Command-line interface for schedulers: `python -m everwas WAREHOUSE.toml COMMAND [TABLE ...]`.

The config file describes a warehouse whose tables are in the session's catalog:

    database = "staging"

    [delete_logs]               # Omit if the source has no delete logs.
    id_log = "id_log"
    table_ids = "table_ids"
    sync_log = "sync_log"

    [tables.ticket]
    primary_key = ["ticket_key"]
    buckets = 512               # Optional, as are token, archive_closed, add_columns and ignore_case.

A failure in one table does not block the others. Each command prints its outcomes as JSON lines and exits
with status 1 if any table reports an unsuccessful outcome.
"""

import json
import logging
import tomllib
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from everwas.errors import HistoryError
from everwas.jobs import maintenance
from everwas.jobs.backlog import load_backlog
from everwas.jobs.full_extract import FullExtractLoad
from everwas.jobs.load import EMPTY, PUBLISHED, Load, LoadResult, create_history
from everwas.jobs.preflight import run_preflight_checks
from everwas.jobs.quarantine import load_with_quarantine
from everwas.jobs.storage import all_versions
from everwas.operators.collation import collect_collated_deletes
from everwas.operators.deletes import DeleteLogs, collect_deletes_by_table
from everwas.operators.integrity import validate_history
from everwas.plans.scratch import work_area
from everwas.session import build_session, run_concurrently
from everwas.sources.tables import read_delete_logs
from everwas.sources.warehouse import Warehouse
from everwas.spec import HistorySpec, Run

DONE = "done"
_SUCCESS_OUTCOMES = {PUBLISHED, EMPTY, DONE, "ready", "sound"}
_COMMANDS_APPLYING_DELETES = {"load", "full", "backlog", "quarantine", "deletes"}


def build_load_from_config(warehouse: Warehouse, table: str, settings: Mapping) -> Load:
    """Build a `Load` from a `[tables.<name>]` config section, with no deletes attached."""
    options = {
        name: settings[name]
        for name in ("add_columns", "ignore_case")
        if name in settings
    }
    spec = HistorySpec(
        table,
        **{name: value for name, value in settings.items() if name not in options},
    )
    return Load(warehouse, spec, **options)


def attach_deletes(loads: Sequence[Load], logs: DeleteLogs) -> list[Load]:
    """Return the loads with their deleted keys attached. Loads that match keys exactly share one scan of the logs."""
    deletes_by_table = collect_deletes_by_table(logs, [load.spec for load in loads])

    def get_deletes(load: Load) -> DataFrame | None:
        deletes_df = deletes_by_table.get(load.spec.table)
        return (
            collect_collated_deletes(logs, load.spec)
            if load.ignore_case and deletes_df is not None
            else deletes_df
        )

    return [replace(load, deletes=get_deletes(load)) for load in loads]


def _run_create(load: Load, run: Run, _: Namespace) -> list[dict]:
    """Create an empty history table for a new source table."""
    create_history(load.warehouse, load.spec)
    return [{"outcome": DONE}]


def _run_preflight(load: Load, run: Run, _: Namespace) -> list[dict]:
    """Check whether a table is ready to load."""
    checks_df = run_preflight_checks(
        load.warehouse, [load.spec], run.time
    ).withColumnRenamed("verdict", "outcome")
    return [checks_df.drop("table_name").first().asDict()]


def _run_load(load: Load, run: Run, _: Namespace) -> list[dict]:
    """Merge the landing table into the history table."""
    return [_result_to_dict(load.attempt(run))]


def _run_full_load(load: Load, run: Run, _: Namespace) -> list[dict]:
    """Load a full extract from the landing table and soft-delete records missing from it."""
    return [_result_to_dict(FullExtractLoad(**vars(load)).attempt(run))]


def _backlog(load: Load, run: Run, _: Namespace) -> list[dict]:
    """Load the landed rows one extract run at a time."""
    return [
        _result_to_dict(result)
        for result in load_backlog(load, lambda _: run.sibling())
    ] or [{"outcome": EMPTY}]


def _quarantine(load: Load, run: Run, _: Namespace) -> list[dict]:
    """Load valid rows and quarantine the rest."""
    return [_result_to_dict(load_with_quarantine(load, run))]


def _deletes(load: Load, run: Run, _: Namespace) -> list[dict]:
    """Apply pending soft deletes without waiting for a batch."""
    if load.deletes is not None:
        maintenance.apply_pending_deletes(
            load.warehouse, load.spec, load.deletes, run, load.ignore_case
        )
    return [{"outcome": DONE}]


def _run_archive(load: Load, run: Run, arguments: Namespace) -> list[dict]:
    """Archive versions that were closed more than --keep-days days ago."""
    maintenance.archive_closed_versions(
        load.warehouse, load.spec, run.time - timedelta(days=arguments.keep_days)
    )
    return [{"outcome": DONE}]


def _run_validate(load: Load, run: Run, _: Namespace) -> list[dict]:
    """Count the history rows that violate each integrity rule."""
    violations_df = validate_history(all_versions(load.warehouse, load.spec), load.spec)
    violation_counts = dict(violations_df.groupBy("rule").sum("bad_rows").collect())
    return [{"outcome": "damaged" if violation_counts else "sound", **violation_counts}]


COMMANDS = {
    "create": _run_create,
    "preflight": _run_preflight,
    "load": _run_load,
    "full": _run_full_load,
    "backlog": _backlog,
    "quarantine": _quarantine,
    "deletes": _deletes,
    "archive": _run_archive,
    "validate": _run_validate,
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    config = tomllib.loads(arguments.warehouse.read_text())
    if unknown_tables := [
        table for table in arguments.tables if table not in config["tables"]
    ]:
        parser.error(
            f"{arguments.warehouse} does not describe {', '.join(unknown_tables)}"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session()
    warehouse = Warehouse.open(spark, config["database"], config.get("location"))
    tables = dict.fromkeys(arguments.tables or config["tables"])
    loads = [
        build_load_from_config(warehouse, table, config["tables"][table])
        for table in tables
    ]
    with work_area(spark):
        if "delete_logs" in config and arguments.command in _COMMANDS_APPLYING_DELETES:
            loads = attach_deletes(
                loads, read_delete_logs(warehouse, **config["delete_logs"])
            )
        tasks = [partial(_run_table_command, load, arguments) for load in loads]
        reports = [
            report
            for result in run_concurrently(spark, *tasks, at_once=arguments.at_once)
            for report in result
        ]
    for report in reports:
        print(json.dumps(report, default=str))
    return 0 if all(report["outcome"] in _SUCCESS_OUTCOMES for report in reports) else 1


def _run_table_command(load: Load, arguments: Namespace) -> list[dict]:
    run = Run(run_id=arguments.run_id, parent_run_id=arguments.parent_run_id)
    try:
        reports = COMMANDS[arguments.command](load, run, arguments)
    except Exception as error:
        logging.exception("%s: %s failed", load.spec.table, arguments.command)
        reports = [
            {
                "outcome": getattr(error, "outcome", HistoryError.outcome),
                "error": str(error),
            }
        ]
    return [{"table": load.spec.table, **report} for report in reports]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "everwas",
        description=__doc__,
        epilog="\n".join(
            f"{name:12}{command.__doc__}" for name, command in COMMANDS.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "warehouse", type=Path, help="the TOML description of the warehouse"
    )
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument("tables", nargs="*", help="all tables if none is named")
    parser.add_argument(
        "--run-id", help="the scheduler's id for this run, for the audit log"
    )
    parser.add_argument(
        "--parent-run-id", help="the id of the run that started this one"
    )
    parser.add_argument(
        "--at-once", type=int, default=4, help="how many tables to work on side by side"
    )
    parser.add_argument(
        "--keep-days",
        type=float,
        default=30,
        help="how long closed versions stay in the history",
    )
    return parser


def _result_to_dict(result: LoadResult) -> dict:
    return {
        "outcome": result.outcome,
        "batch_id": result.run.batch_id,
        "landed_rows": result.landed_rows,
        "error": result.error and str(result.error),
    }
