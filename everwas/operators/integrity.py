"""Integrity checks and repairs for a history. Loads validate keys and counts, but not validity intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.times import timestamp_ntz_lit
from everwas.functions.values import to_orderable_columns, holds, row_hash
from everwas.functions.versions import (
    is_closed_by_delete,
    has_invalid_current_flag,
    is_closed,
    is_current,
)
from everwas.plans.ordered import (
    OrderedWindow,
    lead_value,
    position,
    previous,
    running_max,
)
from everwas.plans.scratch import checkpoint_to_parquet
from everwas.plans.skew import HotKeys, skew_join
from everwas.spec import HistorySpec

DROP_REASON_COLUMN = "sys_drop_reason"


def validate_history(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one row per key and violated `rule`, with the number of `bad_rows`.

    repeated_row       Exact duplicates of a row. The other rules run on deduplicated rows.
    bad_flag           Neither current nor closed.
    several_current    One of multiple current rows for the key.
    flag_end_mismatch  Current but end-dated, or closed but open-ended.
    repeated_token     Has the same token as another row.
    bad_interval       Has a null start or end, or ends before it starts. The next two rules skip it.
    overlap            Validity interval overlaps that of another row.
    gap                Not deleted, but the next start is more than the close gap after its end.
    """
    key_cols = spec.key
    deduplicated = checkpoint_to_parquet(
        history.groupBy(*to_orderable_columns(history, history.columns))
        .agg(F.count("*").alias("_copies"))
        .select(
            *key_cols,
            spec.token,
            c.VALID_FROM,
            c.VALID_TO,
            c.IS_CURRENT,
            c.IS_DELETED,
            "_copies",
        )
    )
    start = F.col(c.VALID_FROM)
    end = F.col(c.VALID_TO)
    is_open = end == timestamp_ntz_lit(c.OPEN_END)

    current_count = F.count_if(is_current())
    row_violations = _count_rule_violations(
        deduplicated,
        key_cols,
        repeated_row=F.sum(F.col("_copies") - 1),
        bad_flag=F.count_if(has_invalid_current_flag()),
        several_current=F.when(current_count > 1, current_count),
        flag_end_mismatch=F.count_if(
            (is_current() & ~is_open) | (is_closed() & is_open)
        ),
        bad_interval=F.count_if(~holds(start <= end)),
    )

    token_counts = (
        deduplicated.dropna(subset=spec.token)
        .groupBy(*key_cols, spec.token)
        .agg(F.count("*").alias("_rows"))
    )
    token_violations = _count_rule_violations(
        token_counts.filter("_rows > 1"), key_cols, repeated_token=F.sum("_rows")
    )

    valid_intervals = deduplicated.filter(start <= end)
    starts = valid_intervals.groupBy(*key_cols, c.VALID_FROM).agg(
        F.count("*").alias("_sharing"), F.max(end).alias("_end")
    )
    neighbor_bounds = (
        OrderedWindow.of(
            starts, key_cols, [c.VALID_FROM], HotKeys.find(valid_intervals, key_cols)
        )
        .add(_next=lead_value(c.VALID_FROM), _reach=running_max("_end"))
        .add(_earlier_reach=previous("_reach"))
        .rows
    )
    interval_violations = _count_rule_violations(
        skew_join(valid_intervals, neighbor_bounds, [*key_cols, c.VALID_FROM]),
        key_cols,
        overlap=F.count_if(
            (F.col("_sharing") > 1)
            | (F.col("_earlier_reach") >= start)
            | (F.col("_next") <= end)
        ),
        gap=F.count_if(
            ~is_closed_by_delete() & (F.col("_next") - spec.close_gap > end)
        ),
    )
    return row_violations.unionByName(token_violations).unionByName(interval_violations)


def repair(history: DataFrame, spec: HistorySpec) -> tuple[DataFrame, DataFrame]:
    """Return a repaired history that loads can run on, and the dropped rows with their `sys_drop_reason`.

    Start times are assumed correct. The latest row per key and start is kept and ends just before the
    next start; the last version is current. A delete is preserved if its end time is valid, and keeps
    that end unless the next version starts sooner. The repair is idempotent.
    """
    start = F.col(c.VALID_FROM)
    end = F.col(c.VALID_TO)
    open_end = timestamp_ntz_lit(c.OPEN_END)
    version_key = [*spec.key, c.VALID_FROM]
    order_cols = dict.fromkeys(
        name
        for name in (c.FILE_TIME, spec.token, *history.columns)
        if name not in version_key
    )
    latest_first = [
        F.desc(column) for column in to_orderable_columns(history, order_cols)
    ]
    drop_reason = F.when(start.isNull(), "null_start").when(
        F.col("_rank") > 1, "repeated_start"
    )
    ranked = (
        OrderedWindow.of(history, version_key, latest_first).add(_rank=position()).rows
    )
    flagged = checkpoint_to_parquet(
        ranked.select(*history.columns, drop_reason.alias(DROP_REASON_COLUMN))
    )

    is_deleted = holds(is_closed_by_delete() & (start <= end) & (end < open_end))
    max_end = F.when(F.isnull("_next"), open_end).otherwise(
        F.greatest(F.col("_next") - spec.close_gap, start)
    )
    repaired_values = {
        c.VALID_TO: F.when(is_deleted, F.least(max_end, end)).otherwise(max_end),
        c.IS_CURRENT: (F.isnull("_next") & ~is_deleted).cast("int"),
        c.IS_DELETED: is_deleted.cast("int"),
    }
    retained = (
        OrderedWindow.of(
            flagged.filter(F.isnull(DROP_REASON_COLUMN)), spec.key, [c.VALID_FROM]
        )
        .add(_next=lead_value(start))
        .rows
    )
    return retained.withColumns(repaired_values).select(
        *history.columns
    ), flagged.dropna(subset=DROP_REASON_COLUMN)


def compute_history_fingerprints(history: DataFrame) -> DataFrame:
    """Compute counts and a 128-bit digest per environment and load date, to compare two copies of a history.

    Row hashes are summed exactly, so the digest ignores row order and file layout but detects duplicates.
    """
    hash_sums = [
        F.sum(row_hash(history, seed).cast("decimal(28,0)")) for seed in (1, 2)
    ]
    return history.groupBy(
        c.ENVIRONMENT, F.to_date(c.VALID_FROM).alias("load_date")
    ).agg(
        F.count("*").alias("versions"),
        F.count_if(is_current()).alias("current_versions"),
        F.md5(F.concat_ws(":", *hash_sums)).alias("fingerprint"),
    )


def compare_histories(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows whose counts differ between two copies of a history, with `left_copies` and `right_copies`.

    The copies are first compared by 128-bit row hashes, so only mismatched rows are shuffled in full.
    """

    def add_row_hashes(history: DataFrame, side: int) -> DataFrame:
        hashes = [row_hash(history, seed).alias(f"_hash_{seed}") for seed in (1, 2)]
        return history.select(
            *to_orderable_columns(history, left.columns),
            *hashes,
            F.lit(side).alias("_side"),
        )

    hash_cols = ["_hash_1", "_hash_2"]
    combined = add_row_hashes(left, 1).union(add_row_hashes(right, -1))
    mismatched_hashes = (
        combined.groupBy(*hash_cols)
        .agg(F.sum("_side").alias("_balance"))
        .filter("_balance <> 0")
    )
    return (
        skew_join(
            combined, checkpoint_to_parquet(mismatched_hashes), hash_cols, "left_semi"
        )
        .groupBy(*left.columns)
        .agg(
            F.count_if(F.col("_side") > 0).alias("left_copies"),
            F.count_if(F.col("_side") < 0).alias("right_copies"),
        )
    )


def _count_rule_violations(
    df: DataFrame, key_cols: list[str], **rule_aggs: Column
) -> DataFrame:
    violation_counts = df.groupBy(*key_cols).agg(
        *[count.alias(rule) for rule, count in rule_aggs.items()]
    )
    return violation_counts.unpivot(
        key_cols, list(rule_aggs), "rule", "bad_rows"
    ).filter("bad_rows > 0")
