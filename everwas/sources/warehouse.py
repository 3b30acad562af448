"""Parquet tables in a single Spark catalog database, with crash-safe table replacement.

A table is never rewritten in place. New data is staged as `<table>_work`, where it can be validated,
and then swapped in with two renames. During the swap, the old data is kept as `<table>_previous`.
`recover` restores a consistent state after a failure at any step. Each table supports one such writer
at a time, but concurrent appends are safe on tables that are neither partitioned nor bucketed.

Tables are created, truncated and dropped only through the catalog; this module never deletes a path directly.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from everwas.plans.scratch import new_scratch_path
from everwas.plans.skew import HotKeys
from everwas.session import create_isolated_session
from everwas.sources import files
from everwas.spec import Layout

TableProperties = Mapping[str, str]
Partition = tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table: `rows` excludes later appends, and `files` maps each file to its row count."""

    table: str
    rows: DataFrame
    files: Mapping[str, int]

    @property
    def count(self) -> int:
        return sum(self.files.values())


def work_table_name(table: str) -> str:
    return f"{table}_work"


def previous_table_name(table: str) -> str:
    return f"{table}_previous"


@dataclass(frozen=True)
class Warehouse:
    """The managed tables of one database."""

    spark: SparkSession
    database: str

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> Self:
        """Open the database, creating it at `location` or the catalog's default location if it does not exist."""
        location_clause = f" LOCATION {_quote_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}{location_clause}"
        )
        return cls(spark, database)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty scratch database in the cluster's shared checkpoint folder."""
        return cls.open(
            spark, f"everwas_{uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def name(self, table: str) -> str:
        """Return the database-qualified table name, quoted for SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table so that writes from other sessions and streams are visible."""
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def scan(self, table: str) -> DataFrame:
        """Read the table's Parquet files directly, with a fresh file listing and splits by size rather than by bucket."""
        return self.spark.read.schema(self._schema(table)).parquet(
            files.escape_glob(self._details(table)["location"])
        )

    def snapshot(self, table: str) -> Snapshot:
        """Snapshot the table's current files. No data is copied, so truncating or replacing the table invalidates it."""
        df = self.read(table)
        path_expr = self._file_in_table(table)
        row_counts = dict(df.groupBy(F.expr(path_expr)).count().collect())
        return Snapshot(
            table, df.filter(_is_in_files(path_expr, row_counts)), row_counts
        )

    def notes(self, table: str) -> TableProperties:
        """Return the `everwas.*` table properties, which are published together with the data they describe."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
        return {
            name: value for name, value in properties if name.startswith("everwas.")
        }

    def layout(self, table: str) -> Layout:
        """Return the table's partitioning, bucketing and sort order so that a rewrite can preserve them."""
        details = self._details(table)
        return Layout(
            partition_by=details.get("partition_columns", ()),
            buckets=details.get("num_buckets"),
            distribute_by=details.get("bucket_columns", ()),
            order_by=details.get("sort_columns", ()),
        )

    def create(
        self,
        table: str,
        schema: StructType,
        layout: Layout = Layout(),
        notes: TableProperties | None = None,
    ) -> None:
        """Create an empty table with `notes` as its table properties. Fails if the table already exists."""
        clauses = [
            f"CREATE TABLE {self.name(table)} ({schema.toNullable().toDDL()}) USING parquet"
        ]
        if layout.partition_by:
            clauses.append(
                f"PARTITIONED BY ({_quote_identifiers(layout.partition_by)})"
            )
        if layout.buckets:
            clauses.append(f"CLUSTERED BY ({_quote_identifiers(layout.distribute_by)})")
            if layout.order_by:
                clauses.append(f"SORTED BY ({_quote_identifiers(layout.order_by)})")
            clauses.append(f"INTO {layout.buckets} BUCKETS")
        if notes:
            properties_sql = ", ".join(
                f"{_quote_literal(name)} = {_quote_literal(value)}"
                for name, value in notes.items()
            )
            clauses.append(f"TBLPROPERTIES ({properties_sql})")
        self.spark.sql(" ".join(clauses))

    def ensure(self, table: str, schema: StructType, layout: Layout = Layout()) -> None:
        """Create an empty table if it does not exist, tolerating concurrent creation by another caller."""
        try:
            if not self.exists(table):
                self.create(table, schema, layout)
        except AnalysisException:
            if not self.exists(table):
                raise

    def add_columns(self, table: str, columns: StructType) -> None:
        """Add columns without rewriting the table. The new columns are null for existing rows."""
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} ADD COLUMNS ({columns.toNullable().toDDL()})"
        )

    def materialize(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout = Layout(),
        notes: TableProperties | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Write the rows to a new table and read it back. Set `arranged` if `repartition_by_bucket` was already applied.

        The table is created before the insert so that the catalog tracks anything left by a failed write.
        """
        self.create(table, rows.schema, layout, notes)
        self._insert(table, rows if arranged else repartition_by_bucket(rows, layout))
        return self.read(table)

    def append(self, table: str, rows: DataFrame, widen: bool = False) -> None:
        """Append rows, creating the table if needed. With `widen`, evolve the schema to include new columns.

        Concurrent Spark inserts into a table share one staging folder and can lose each other's rows. For
        unpartitioned, unbucketed tables, each call therefore writes to its own staging folder and moves the files in.
        """
        self.ensure(table, rows.schema)
        table_schema = self._schema(table)
        layout = self.layout(table)
        if widen and (
            new_fields := [
                field for field in rows.schema if field.name not in table_schema.names
            ]
        ):
            self.add_columns(table, StructType(new_fields))
        if layout.partition_by or layout.buckets:
            self._insert(table, rows)
            return
        with files.adding_to(
            self.spark, self._details(table)["location"]
        ) as staging_folder:
            self._in_table_order(table, rows).to(self._schema(table)).write.parquet(
                staging_folder
            )
        self.spark.catalog.refreshTable(self.name(table))

    def remove(self, snapshot: Snapshot) -> None:
        """Delete the snapshot's rows from its table, preserving rows appended since the snapshot.

        If none of the snapshot's partitions has new files, they are truncated. Otherwise, or if the table is unpartitioned,
        an empty table is swapped in to receive further appends, and the newer rows are then copied from the old table.
        """
        table = snapshot.table
        layout = self.layout(snapshot.table)
        is_newer = ~_is_in_files(self._file_in_table(table), snapshot.files)
        if layout.partition_by:
            snapshot_partitions = _parse_partitions(snapshot.files)
            if snapshot_partitions.isdisjoint(
                _parse_partitions(self.snapshot(table).files.keys() - snapshot.files)
            ):
                for partition in snapshot_partitions:
                    self.truncate(table, partition)
                return
        self.create(
            work_table_name(table), self._schema(table), layout, self.notes(table)
        )
        self._rename(table, _drained_table_name(table))
        self._rename(work_table_name(table), table)
        if not (
            newer_df := self.read(_drained_table_name(table)).filter(is_newer)
        ).isEmpty():
            self.append(table, newer_df)
        self.drop(_drained_table_name(table))

    def write_partition(
        self, table: str, column: str, value: str | int, rows: DataFrame
    ) -> None:
        """Overwrite a single partition with the rows. The write is idempotent."""
        data_df = self._in_table_order(table, rows, without=column)
        target = (
            f"{self.name(table)} PARTITION ({_quote_identifier(column)} = {{value}})"
        )
        rows.sparkSession.sql(
            f"INSERT OVERWRITE {target} SELECT * FROM {{rest}}",
            value=value,
            rest=data_df,
        )

    def truncate(self, table: str, partition: Partition = ()) -> None:
        """Truncate the table or one of its partitions."""
        partition_spec = ", ".join(
            f"{_quote_identifier(column)} = {_quote_literal(value)}"
            for column, value in partition
        )
        self.spark.sql(
            f"TRUNCATE TABLE {self.name(table)}"
            + (f" PARTITION ({partition_spec})" if partition else "")
        )

    def replace_partitions(self, table: str, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite).

        The rows may be read from the table itself. They are staged first so that `recover` can finish an interrupted write.
        """
        self.replace(_changes_table_name(table), rows)
        self._apply_changes(table)

    def stage(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout = Layout(),
        notes: TableProperties | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Write the rows to the staging table using `materialize`. Call `recover` first."""
        return self.materialize(work_table_name(table), rows, layout, notes, arranged)

    def set_aside(self, table: str) -> None:
        """Rename the table to `<table>_previous` as a backup. This is the first step of `publish`."""
        if self.exists(table):
            self._rename(table, previous_table_name(table))

    def publish(self, table: str) -> None:
        """Swap in the staging table and drop the previous table."""
        if not self.exists(work_table_name(table)):
            raise ValueError(f"nothing is staged for {table}")
        self.set_aside(table)
        self._rename(work_table_name(table), table)
        self.drop(previous_table_name(table))

    def replace(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout = Layout(),
        notes: TableProperties | None = None,
    ) -> DataFrame:
        """Stage and publish the rows, then return the table. The rows may be read from the table itself."""
        self.recover(table)
        self.stage(table, rows, layout, notes)
        self.publish(table)
        return self.read(table)

    def recover(self, table: str) -> None:
        """Restore the table's last published state, and complete or discard the writes of an interrupted job."""
        for backup_table in (previous_table_name(table), _drained_table_name(table)):
            if self.exists(backup_table) and not self.exists(table):
                self._rename(backup_table, table)
        if self.exists(_drained_table_name(table)):
            self.append(table, self.read(_drained_table_name(table)))
            self.drop(_drained_table_name(table))
        if self.exists(_changes_table_name(table)):
            self._apply_changes(table)
        self.drop(previous_table_name(table))
        self.drop(work_table_name(table))

    def drop(self, table: str) -> None:
        if self.exists(table):
            self.spark.sql(f"DROP TABLE {self.name(table)}")

    def _details(self, table: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name(table)} AS JSON").first()[0]
        )

    def _schema(self, table: str) -> StructType:
        return self.spark.table(self.name(table)).schema

    def _file_in_table(self, table: str) -> str:
        """Return a SQL expression for a row's file path relative to the table location, which is stable across renames."""
        return f"substring_index(_metadata.file_path, '/', -{1 + len(self.layout(table).partition_by)})"

    def _insert(self, table: str, rows: DataFrame) -> None:
        self._in_table_order(table, rows).write.insertInto(self.name(table))

    def _apply_changes(self, table: str) -> None:
        session = create_isolated_session(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        )
        changes_df = session.table(self.name(_changes_table_name(table))).hint(
            "rebalance", *self.layout(table).partition_by
        )
        self._in_table_order(table, changes_df).write.insertInto(
            self.name(table), overwrite=True
        )
        self.drop(_changes_table_name(table))

    def _in_table_order(
        self, table: str, rows: DataFrame, without: str | None = None
    ) -> DataFrame:
        table_columns = self._schema(table).names
        if unknown_columns := [
            name for name in rows.columns if name not in table_columns
        ]:
            raise ValueError(
                f"{table} has no place for the columns {', '.join(unknown_columns)}"
            )
        output_columns = [name for name in table_columns if name != without]
        return (
            rows
            if rows.columns == output_columns
            else rows.select(*map(_quote_identifier, output_columns))
        )

    def _rename(self, old_name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name(old_name)} RENAME TO {self.name(new_name)}"
        )
        # Spark's built-in catalog can leave stale or malformed partition locations after a rename. Without a repair, their
        # rows would be missing, and dropping this table would delete files of the next table to use the old name.
        if self.layout(new_name).partition_by:
            self.spark.sql(f"REPAIR TABLE {self.name(new_name)} SYNC PARTITIONS")


def repartition_by_bucket(
    rows: DataFrame, layout: Layout, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Repartition rows for a bucketed write, salting hot keys. Spark skips the shuffle if the partitioning already matches.

    If `hot_keys` is not given, hot keys are detected by sampling the bucket columns.
    """
    if not layout.buckets:
        return rows
    bucket_columns = layout.distribute_by
    hot_keys = HotKeys.find(rows, bucket_columns) if hot_keys is None else hot_keys
    if not hot_keys:
        return rows.repartition(layout.buckets, *bucket_columns)
    bucket_id = F.pmod(F.hash(*bucket_columns), F.lit(layout.buckets))
    return (
        hot_keys.salted(rows)
        .repartition(layout.buckets + hot_keys.pieces, bucket_id, "_salt")
        .drop("_salt")
    )


def _drained_table_name(table: str) -> str:
    return f"{table}_drained"


def _changes_table_name(table: str) -> str:
    return f"{table}_changed_partitions"


def _is_in_files(path_expr: str, paths: Iterable[str]) -> Column:
    return F.expr(f"{path_expr} IN ({', '.join(map(_quote_literal, ['', *paths]))})")


def _parse_partitions(paths: Iterable[str]) -> set[Partition]:
    """Parse the distinct partitions, as (column, value) pairs, from file paths relative to the table location."""
    partition_paths = {tuple(unquote(path).split("/")[:-1]) for path in paths}
    return {
        tuple(tuple(map(unquote, segment.split("=", 1))) for segment in path)
        for path in partition_paths
    }


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(_quote_identifier, names))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
