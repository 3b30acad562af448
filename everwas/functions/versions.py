"""Predicates on the control columns of a history table."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.times import timestamp_ntz_lit
from everwas.functions.values import holds


def is_current() -> Column:
    return F.col(c.IS_CURRENT) == 1


def is_closed() -> Column:
    return F.col(c.IS_CURRENT) == 0


def has_invalid_current_flag() -> Column:
    """Match versions whose current flag is null or any value other than 0 or 1."""
    return ~holds(F.col(c.IS_CURRENT).isin(0, 1))


def is_closed_by_delete() -> Column:
    return F.col(c.IS_DELETED).eqNullSafe(1)


def is_valid_at(timestamp: datetime) -> Column:
    """Match versions that were valid at `timestamp`. Both interval bounds are inclusive."""
    return timestamp_ntz_lit(timestamp).between(F.col(c.VALID_FROM), F.col(c.VALID_TO))
