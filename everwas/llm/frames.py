"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from everwas.plans.scratch import new_scratch_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_KEYS = 1_000_000


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def lookup_sorted(keys: Column, values: Column, search_key: Column) -> Column:
    """Return the value for the last occurrence of `search_key` in the ascending `keys`, or null if absent.

    Uses binary search, whereas Spark's map lookup is a linear scan. Bind the arrays with `bind_once` first.
    """

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(keys, next_index) <= search_key, next_index).otherwise(
            index
        )

    def get_value_if_match(index: Column) -> Column:
        return F.when(F.get(keys, index) == search_key, F.get(values, index))

    return F.aggregate(
        F.sequence(F.log2(F.size(keys) + 1).cast("int"), F.lit(0)),
        F.lit(0),
        advance,
        get_value_if_match,
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    temp_name = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_name, struct_col)
    return struct_df.withColumns(
        {
            name: F.col(temp_name)[name]
            for name in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def row_key() -> tuple[Column, Column]:
    """Return a non-null (id, hash) key that distinguishes documents even if different texts have a null or equal id."""
    doc_id = F.col("doc_id").cast("long")
    return F.coalesce(doc_id, F.lit(0)), F.xxhash64(doc_id, "text")


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by `key`, for joining back to a DataFrame that may be skewed on that key.

    Spark splits a skewed join only if both sides come directly from a shuffle. Returning the key as an
    aggregate hides the result's existing partitioning from the planner, which forces a new shuffle.
    """
    group_key = unique_column_name(df, "group")
    return (
        df.groupBy(F.col(key).alias(group_key))
        .agg(F.max(key).alias(key), *aggregates)
        .drop(group_key)
    )


def broadcast_if_small(
    keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint if `keys` has at most `max_rows` rows. Runs a count; expects narrow, materialized input."""
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def persist_shared(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory, so it outlives the work area in which it was computed."""
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
