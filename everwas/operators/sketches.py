"""Sketch-based approximations for aggregates whose exact computation would shuffle every key."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.times import truncate_to_month, seconds_between
from everwas.functions.versions import is_closed
from everwas.spec import HistorySpec

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14

# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 256

_MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def build_daily_key_sketches(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count new versions and build a HyperLogLog sketch of their keys, per environment and day."""
    sketch = F.hll_sketch_agg(F.xxhash64(*spec.primary_key), _REGISTER_BITS)
    daily_groups = history.groupBy(
        c.ENVIRONMENT, F.to_date(c.VALID_FROM).alias("load_date")
    )
    return daily_groups.agg(F.count("*").alias("versions"), sketch.alias("sketch"))


def approx_changed_keys(sketches: DataFrame) -> DataFrame:
    """Estimate distinct changed keys at the `day`, `month` and `all` grains by merging daily sketches."""
    periods = sketches.withColumn("_month", truncate_to_month("load_date")).selectExpr(
        "*",
        "stack(3, 'day', load_date, 'month', _month, 'all', DATE(NULL)) AS (grain, period_start)",
    )
    return periods.groupBy(c.ENVIRONMENT, "grain", "period_start").agg(
        F.sum("versions").alias("versions"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_keys"),
    )


def approx_version_lifetimes(
    history: DataFrame,
    group_by: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate lifetime percentiles of closed versions in seconds, with a rank error of 0.1%."""
    lifetime = seconds_between(c.VALID_FROM, c.VALID_TO).cast("double")
    estimates = F.percentile_approx(
        lifetime, [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    agg_exprs = [
        estimates[index].alias(f"p{percentile}_seconds")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        history.filter(is_closed())
        .groupBy(*group_by)
        .agg(F.count("*").alias("versions"), *agg_exprs)
    )


def approx_hot_keys(
    batch: DataFrame, spec: HistorySpec, share: float = 0.01
) -> DataFrame:
    """Return a batch's hot keys with `approx_rows` and the exact `total_rows`. Only sketches are shuffled.

    Every key with at least `share` of the rows is reported, and none with less than half of that. The count
    error is below a quarter of `share`: an eighth from the frequent-items sketches (with n counters, the
    error is below 4/n of their rows), and a sixteenth from summing only the top items of each sketch.
    """
    num_counters = math.ceil(32 / share)
    key_json = F.to_json(F.struct(*spec.key), _MICROSECOND_TIMESTAMP_FORMATS)
    return (
        batch.select(
            key_json.alias("_key"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("_group"),
        )
        .groupBy("_group")
        .agg(F.expr(f"approx_top_k(_key, {num_counters // 2}, {num_counters}) AS _top"))
        .select(F.inline("_top"))
        .groupBy("item")
        .agg(F.sum("count").alias("approx_rows"))
        .withColumn("total_rows", batch.agg(F.count("*")).scalar())
        .filter(F.col("approx_rows") >= 0.75 * share * F.col("total_rows"))
        .withColumn(
            "_key",
            F.from_json(
                "item", batch.select(*spec.key).schema, _MICROSECOND_TIMESTAMP_FORMATS
            ),
        )
        .select("_key.*", "approx_rows", "total_rows")
    )
