"""Dataclasses for history table configuration, storage layout and run metadata."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from uuid import uuid4

from everwas import columns as c


@dataclass(frozen=True)
class Layout:
    """A table's storage layout: partitioned by `partition_by` and hash-bucketed by `distribute_by`.

    One task writes each bucket, except that a hot key is spread across tasks, producing multiple files in its bucket.
    """

    partition_by: Sequence[str] = ()
    buckets: int | None = None
    distribute_by: Sequence[str] = ()
    order_by: Sequence[str] = ()

    def __post_init__(self):
        if bool(self.buckets) != bool(self.distribute_by):
            raise ValueError("buckets and distribute_by must be given together")
        if self.order_by and not self.buckets:
            raise ValueError(
                "order_by orders the rows of a bucket, so it needs buckets"
            )


@dataclass(frozen=True)
class HistorySpec:
    """Configuration for the SCD Type 2 history of a source table.

    Attributes:
        table: The table name used in the delete logs. Data lands in `<table>_incr` and is versioned in `<table>_hist`.
        primary_key: One or more columns that, together with the environment, identify a record.
        token: The change token column, which the source updates on every change to a record. It must never
            repeat an earlier value, so a content hash is not suitable.
        close_gap: The interval subtracted from the load time to get the end time of the versions it closes.
        buckets: If set, a history that is not already bucketed is stored in this many buckets by key, so merges
            don't shuffle it.
        archive_closed: Whether loads move closed versions to the append-only archive instead of rewriting them.
            Needed for frequent loads. Readers then get the full history from `all_versions`.
    """

    table: str
    primary_key: Sequence[str]
    token: str = "ts"
    close_gap: timedelta = c.CLOSE_GAP
    buckets: int | None = None
    archive_closed: bool = False

    def __post_init__(self):
        key_columns = (
            (self.primary_key,)
            if isinstance(self.primary_key, str)
            else tuple(self.primary_key)
        )
        if not key_columns:
            raise ValueError("primary_key needs at least one column")
        if self.close_gap < timedelta(0):
            raise ValueError("close_gap cannot be negative")
        object.__setattr__(self, "primary_key", key_columns)

    @property
    def key(self) -> list[str]:
        """The primary key and environment columns, since a primary key is only unique within an environment."""
        return [*self.primary_key, c.ENVIRONMENT]

    @property
    def landing_table(self) -> str:
        return f"{self.table}_incr"

    @property
    def history_table(self) -> str:
        return f"{self.table}_hist"

    @property
    def archive_table(self) -> str:
        return f"{self.table}_hist_archive"

    @property
    def layout(self) -> Layout:
        """The storage layout of the history table."""
        if not self.buckets:
            return Layout()
        return Layout(
            buckets=self.buckets,
            distribute_by=self.key,
            order_by=[*self.key, c.VALID_FROM],
        )

    def payload(self, columns: Iterable[str]) -> list[str]:
        """Return the non-system columns in `columns`, including the primary key and change token."""
        system_columns = {*c.LINEAGE_COLUMNS, *c.CONTROL_COLUMNS, c.EXTRACT_RUN}
        return [name for name in columns if name not in system_columns]

    def attributes(self, columns: Iterable[str]) -> list[str]:
        """Return the payload columns in `columns`, excluding the primary key and change token."""
        return [
            name
            for name in self.payload(columns)
            if name not in (*self.primary_key, self.token)
        ]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all history timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A single attempt to load one table. The timestamp is captured once so that all affected rows share it.

    Attributes:
        time: The timestamp written to the versions the run opens or closes and to its audit rows.
        run_id: The caller-supplied run ID, copied to the audit log.
        parent_run_id: The ID of the parent run that triggered the caller, copied to the audit log.
        batch_id: Uniquely identifies this attempt in the audit log.
    """

    time: datetime = field(default_factory=utc_now)
    run_id: str | None = None
    parent_run_id: str | None = None
    batch_id: str = field(default_factory=lambda: str(uuid4()))

    def sibling(self, time: datetime | None = None) -> "Run":
        """Create a run with the same run and parent IDs and a new batch ID, at `time` or the current time."""
        return Run(time or utc_now(), self.run_id, self.parent_run_id)
