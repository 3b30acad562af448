"""Test helpers that build small histories and batches from a shorthand notation.

`2@4` is token 2 in a file dated 4 January, and `-` is a null token or file time. In a history, `[2@4]` is closed and
`[2@4]x` was closed by a delete. A key is an (ID, environment) pair, or a bare ID in the "east" environment.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from everwas import HistorySpec, Load, Run, Warehouse
from everwas import columns as c

ITEM = HistorySpec("item", "id")
NOW = datetime(2024, 1, 20)

_ROW_SCHEMA = "id bigint, ts bigint, name string, " + ", ".join(
    f"{name} {dtype}" for name, dtype in c.LINEAGE_COLUMNS.items()
)
LANDING_SCHEMA = f"{_ROW_SCHEMA}, {c.EXTRACT_RUN} string"
HISTORY_SCHEMA = f"{_ROW_SCHEMA}, " + ", ".join(
    f"{name} {dtype}" for name, dtype in c.CONTROL_COLUMNS.items()
)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def day(day_number: float) -> datetime:
    return datetime(2023, 12, 31) + timedelta(days=day_number)


def run_at(hours: int = 0) -> Run:
    return Run(NOW + timedelta(hours=hours), "run", "parent")


def batch(spark: SparkSession, shorthand_by_key: Mapping) -> DataFrame:
    rows = [
        _parse_shorthand_row(key, entry)
        for key, shorthand in shorthand_by_key.items()
        for entry in shorthand.split()
    ]
    return create_df(
        spark,
        [(*row, row[3].replace("file", "extract")) for row in rows],
        LANDING_SCHEMA,
    )


def history(spark: SparkSession, shorthand_by_key: Mapping) -> DataFrame:
    """Build a history DataFrame in which each version is valid from its file date.

    A closed version ends when the next one starts, or after one day if it was deleted or has no successor.
    """
    rows = []
    for key, shorthand in shorthand_by_key.items():
        versions = [
            (entry, _parse_shorthand_row(key, entry)) for entry in shorthand.split()
        ]
        start_times = [row[4] or day(0) for _, row in versions]
        for (entry, row), start, next_start in zip(
            versions, start_times, [*start_times[1:], None]
        ):
            if entry.startswith("["):
                is_deleted = entry.endswith("x")
                closed_at = (
                    next_start
                    if next_start and not is_deleted
                    else start + timedelta(days=1)
                )
                audit_values = (
                    closed_at,
                    c.DELETE_OPERATION if is_deleted else c.UPDATE_OPERATION,
                )
                rows.append(
                    (
                        *row,
                        start,
                        closed_at - c.CLOSE_GAP,
                        0,
                        int(is_deleted),
                        start,
                        "earlier",
                        *audit_values,
                    )
                )
            else:
                rows.append(
                    (
                        *row,
                        start,
                        c.OPEN_END,
                        1,
                        0,
                        start,
                        "earlier",
                        start,
                        c.INSERT_OPERATION,
                    )
                )
    return create_df(spark, rows, HISTORY_SCHEMA)


def deleted(spark: SparkSession, *keys) -> DataFrame:
    return create_df(
        spark, map(_normalize_key, keys), f"id bigint, {c.ENVIRONMENT} string"
    )


def to_shorthand(history_df: DataFrame) -> dict:
    """Convert a history DataFrame to the shorthand accepted by `history`."""
    entries_by_key = defaultdict(list)
    for row in sorted(
        history_df.collect(), key=lambda row: (row[c.VALID_FROM], row[c.IS_CURRENT])
    ):
        entry = f"{'-' if row.ts is None else row.ts}@{row[c.FILE_TIME].day if row[c.FILE_TIME] else '-'}"
        key = row.id if row[c.ENVIRONMENT] == "east" else (row.id, row[c.ENVIRONMENT])
        entries_by_key[key].append(
            entry if row[c.IS_CURRENT] else f"[{entry}]" + "x" * row[c.IS_DELETED]
        )
    return {key: " ".join(entries) for key, entries in entries_by_key.items()}


def prepare_load(
    warehouse: Warehouse,
    history_data: Mapping,
    landing_data: Mapping,
    spec: HistorySpec = ITEM,
    **options,
) -> Load:
    warehouse.materialize(
        spec.history_table,
        history(warehouse.spark, history_data).coalesce(1),
        spec.layout,
    )
    warehouse.materialize(
        spec.landing_table, batch(warehouse.spark, landing_data).coalesce(1)
    )
    return Load(warehouse, spec, **options)


def read_stored_shorthand(warehouse: Warehouse, spec: HistorySpec = ITEM) -> dict:
    return to_shorthand(warehouse.read(spec.history_table))


def list_table_names(warehouse: Warehouse) -> set[str]:
    return {
        row.tableName
        for row in warehouse.spark.sql(f"SHOW TABLES IN {warehouse.database}").collect()
    }


@contextmanager
def stopped_before_publishing() -> Iterator[None]:
    """Interrupt the enclosed job at its first attempt to publish a table."""
    with patch.object(
        Warehouse, "publish", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        yield


def remove_last_commit(checkpoint: Path) -> None:
    """Delete the checkpoint's commit files to simulate a stream stopping just before committing its only batch."""
    for name in ("0", ".0.crc"):
        (checkpoint / "commits" / name).unlink()


def _normalize_key(key) -> tuple:
    return key if isinstance(key, tuple) else (key, "east")


def _parse_shorthand_row(key, entry: str) -> tuple:
    record_id, environment = _normalize_key(key)
    token, file_day = (
        None if part == "-" else int(part) for part in re.findall(r"\d+|-", entry)
    )
    return (
        record_id,
        token,
        f"v{token}",
        f"file-{file_day}",
        file_day and day(file_day),
        environment,
        "shop",
        "item",
        "job",
    )
