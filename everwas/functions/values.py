"""Helpers for comparing, aggregating and hashing columns of any type."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def holds(condition: Column | str) -> Column:
    """Coalesce a null condition to false so it can be safely negated or returned."""
    return F.coalesce(condition, F.lit(False))


def any_null(column_names: Iterable[str]) -> Column:
    return reduce(or_, map(F.isnull, column_names))


def total(column: Column | str, condition: Column | None = None) -> Column:
    """Sum a column, optionally filtered by `condition`, returning 0 instead of null if there are no values."""
    return F.coalesce(
        F.sum(column if condition is None else F.when(condition, as_column(column))),
        F.lit(0),
    )


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def is_orderable(data_type: DataType) -> bool:
    """Return whether Spark can sort and hash the type, i.e. it contains no map or variant at any depth."""
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def to_orderable_columns(
    df: DataFrame, column_names: Iterable[str]
) -> list[Column | str]:
    """Return sortable, hashable columns, serializing those that contain maps or variants to JSON."""
    schema = df.schema
    return [
        name if is_orderable(schema[name].dataType) else F.to_json(name).alias(name)
        for name in column_names
    ]


def row_hash(df: DataFrame, seed: int) -> Column:
    """Return a 64-bit hash of all columns, sorted by column name.

    `xxhash64` skips nulls, so each value is preceded by a null indicator. Otherwise, swapping a value
    with an adjacent null would produce the same hash.
    """
    columns = to_orderable_columns(df, sorted(df.columns))
    return F.xxhash64(
        F.lit(seed),
        *[expr for column in columns for expr in (F.isnull(column), column)]
    )
