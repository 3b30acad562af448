"""Exceptions that abort a job and leave its tables unchanged."""


class HistoryError(Exception):
    """Base class for everwas errors. `outcome` is the status code used in reports."""

    outcome = "failed"


class MissingHistoryError(HistoryError):
    """The history table has not been created."""

    outcome = "missing_history"


class SchemaMismatchError(HistoryError):
    """The landing table's schema is incompatible with the history table's."""

    outcome = "schema_mismatch"


class BadFlagsError(HistoryError):
    """The history table has versions with an invalid current flag, which a merge would drop."""

    outcome = "bad_flags"


class OldRunTimeError(HistoryError):
    """The run timestamp is not later than the history table's last update."""

    outcome = "old_run_time"


class CheckFailedError(HistoryError):
    """A staged result failed validation and was not published."""


class DuplicateKeyError(CheckFailedError):
    """At least one key would have multiple current versions."""

    outcome = "duplicate_keys"


class CountMismatchError(CheckFailedError):
    """Input and output row counts do not reconcile."""

    outcome = "count_mismatch"
