"""Hot key detection and skew-aware joins.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. Most joins
here have a per-key aggregate on one side, so they are salted explicitly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from everwas.functions.values import to_orderable_columns, row_hash
from everwas.plans.sizes import (
    fits_one_task,
    get_shuffle_partitions,
    will_broadcast,
    should_prefilter,
)

HOT_KEY_ROWS_CONF = "spark.everwas.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# The sampling fraction is chosen to yield about this many rows for the smallest possible hot key.
_SAMPLES_PER_HOT_KEY = 200
# A key at the hot threshold gets this many splits, small enough for hash partitioning to distribute evenly.
_SPLITS_PER_HOT_KEY = 4


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys of a DataFrame that must be split across tasks. They affect the plan, never the result."""

    keys: Sequence[str]
    table: DataFrame | None = None
    pieces: int = 0

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Sample `df` to detect keys that exceed the row threshold and would fill half a shuffle partition.

        There can be at most two such keys per partition, so the broadcast hot key table stays bounded
        regardless of data volume. Detection is skipped for small inputs.
        """
        if fits_one_task(df, keys):
            return cls(keys)
        spark = df.sparkSession
        max_hot_keys = 2 * get_shuffle_partitions(spark)
        min_rows = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
        min_samples = min(_SAMPLES_PER_HOT_KEY, min_rows)
        # The first row is the grand total of the sample.
        top_keys_df = (
            df.select(*keys)
            .sample(min_samples / min_rows, seed=0)
            .groupingSets([list(keys), []], *keys)
            .agg(F.count("*").alias("_samples"), F.grouping_id().alias("_is_total"))
            .filter(F.col("_samples") > min_samples)
            .orderBy(F.desc("_samples"), F.desc("_is_total"))
            .limit(max_hot_keys + 1)
        )
        top_keys_arrow = top_keys_df.toArrow()
        sample_size, *key_counts = top_keys_arrow["_samples"].to_pylist() or [0]
        threshold = max(min_samples, sample_size / max_hot_keys)
        split_size = threshold / _SPLITS_PER_HOT_KEY
        split_counts = [
            math.ceil(count / split_size) for count in key_counts if count > threshold
        ]
        if not split_counts:
            return cls(keys)
        hot_keys_df = spark.createDataFrame(
            top_keys_arrow.slice(1, len(split_counts)), top_keys_df.schema
        )
        return cls(
            keys,
            hot_keys_df.select(
                *keys, F.ceil(F.col("_samples") / split_size).alias("_pieces")
            ),
            sum(split_counts),
        )

    def __bool__(self) -> bool:
        return self.table is not None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into non-skewed rows and hot-key rows, in that order."""
        return self._match(df, "left_anti"), self._match(df, "left_semi")

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "left",
        extra_condition: Column | None = None,
    ) -> DataFrame:
        """Left, inner, semi or anti join to a `lookup` with few rows per key, on the keys and any `extra_condition`.

        Hot-key rows are salted, and their lookup rows are replicated for each salt value.
        """
        if not self:
            return _join(df, lookup, self.keys, "=", how, extra_condition)
        salt_values = F.explode(
            F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1)
        )
        replicated_lookup = (
            self._match(lookup, "left").withColumn("_salt", salt_values).drop("_pieces")
        )
        return _join(
            self.salted(df),
            replicated_lookup,
            [*self.keys, "_salt"],
            "=",
            how,
            extra_condition,
        ).drop("_salt")

    def salted(self, df: DataFrame) -> DataFrame:
        """Add a `_salt` column that distributes each hot key's rows across its splits and is 0 for other keys.

        The salt depends on a row's values and input partition but not on row order, so it is
        deterministic across task retries.
        """
        salt_hash = F.xxhash64(
            F.spark_partition_id(), *to_orderable_columns(df, df.columns)
        )
        salt = F.pmod(salt_hash, F.coalesce("_pieces", F.lit(1)))
        return self._match(df, "left").withColumn("_salt", salt).drop("_pieces")

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        return join_null_safe(df, F.broadcast(self.table), self.keys, how)


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with `HotKeys.join`, salting the hot keys of `df` unless `lookup` is small enough to broadcast."""
    hot = HotKeys(keys) if will_broadcast(lookup) else HotKeys.find(df, keys)
    return hot.join(df, lookup, how)


def prefilter_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `lookup` to the keys in `df` when a broadcast semi join can avoid shuffling most of it."""
    if not should_prefilter(lookup, df, keys):
        return lookup
    return _join(lookup, df.select(*keys).distinct(), keys, "=", "left_semi")


def anti_join_by_row_hash(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that are not in `existing_df`, comparing a 128-bit hash of the latter's columns."""
    hash_cols = {f"_hash_{seed}": row_hash(existing_df, seed) for seed in (1, 2)}
    existing_hashes = existing_df.select(
        *(expr.alias(name) for name, expr in hash_cols.items())
    )
    return _join(
        df.withColumns(hash_cols), existing_hashes, list(hash_cols), "=", "left_anti"
    ).drop(*hash_cols)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, so nulls match each other as they do in `groupBy`."""
    return _join(left, right, keys, "<=>", how)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    equality_op: str,
    how: str,
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join on `keys`, preserving the left side's column order, unlike a join by column names."""
    right_aliases = {name: f"_twin_{name}" for name in keys}
    keys_match = F.expr(
        " AND ".join(
            f"`{name}` {equality_op} `{alias}`" for name, alias in right_aliases.items()
        )
    )
    condition = keys_match if extra_condition is None else keys_match & extra_condition
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
