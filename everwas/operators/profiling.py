"""Pre-load profiling of landed rows, to find data that a load would silently ignore or process slowly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.values import any_null, to_orderable_columns, row_hash, total
from everwas.plans.ordered import first_per_key
from everwas.plans.scratch import checkpoint_to_parquet, checkpoint_if_large
from everwas.plans.skew import skew_join
from everwas.spec import HistorySpec


def profile_landing(batch: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count the rows, distinct keys, extract runs, and incomplete or duplicate rows in each landed file.

    A duplicate row matches another on every column, ignoring the extract run.
    """
    compare_cols = [
        name for name in batch.columns if name not in (c.FILE_NAME, c.EXTRACT_RUN)
    ]
    return batch.groupBy(c.FILE_NAME).agg(
        F.count("*").alias("landed_rows"),
        F.count_if(any_null(spec.key)).alias("null_key_rows"),
        F.count_if(F.isnull(spec.token)).alias("null_token_rows"),
        F.count_if(F.isnull(c.FILE_TIME)).alias("null_time_rows"),
        F.countDistinct(*spec.key).alias("distinct_keys"),
        F.countDistinct(c.EXTRACT_RUN).alias("extract_runs"),
        (
            F.count("*")
            - F.countDistinct(F.struct(*to_orderable_columns(batch, compare_cols)))
        ).alias("repeated_rows"),
    )


def find_latest_row_ties(batch: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return keys with multiple tokens at their latest file time, where only the tie-breaker selects the row."""
    group_cols = [*spec.key, c.FILE_TIME]
    tie_flags = batch.groupBy(*group_cols).agg(
        (F.min(spec.token) != F.max(spec.token)).alias("_tied")
    )
    tied_keys = first_per_key(tie_flags, spec.key, [F.desc(c.FILE_TIME)]).filter(
        "_tied"
    )
    tied_rows = skew_join(
        batch.select(*group_cols, spec.token, c.FILE_NAME),
        checkpoint_if_large(tied_keys),
        group_cols,
        "left_semi",
    )
    return tied_rows.groupBy(*group_cols).agg(
        F.count("*").alias("tied_rows"),
        F.countDistinct(spec.token).alias("tied_tokens"),
        F.countDistinct(c.FILE_NAME).alias("tied_files"),
        F.max(spec.token).alias(f"chosen_{spec.token}"),
    )


def find_silent_payload_changes(
    batch: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the key and token pairs that have multiple distinct payloads, with the columns that differ.

    A merge compares only the token, so these changes never reach the history. Payloads are first
    compared by two 64-bit hashes, so only the few with mismatched hashes are shuffled.
    """
    version_key = [*spec.key, spec.token]
    attributes = spec.attributes(batch.columns)
    combined = batch.select(*version_key, *attributes).unionByName(
        history.select(*version_key, *attributes)
    )
    hashes = [row_hash(combined, seed) for seed in (1, 2)]
    hashes_differ = F.greatest(*[F.min(digest) != F.max(digest) for digest in hashes])
    conflicting_keys = checkpoint_to_parquet(
        combined.groupBy(*version_key)
        .agg(hashes_differ.alias("_varies"))
        .filter("_varies")
        .select(*version_key)
    )
    # Wrap each value in a struct so that min and max don't skip nulls.
    changed_cols = [
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in attributes
    ]
    return (
        skew_join(combined, conflicting_keys, version_key, "left_semi")
        .select(*version_key, *to_orderable_columns(combined, attributes))
        .distinct()
        .groupBy(*version_key)
        .agg(
            F.count("*").alias("payloads"),
            F.concat_ws(",", *changed_cols).alias("changed_columns"),
        )
    )


def find_reprocessed_files(
    batch: DataFrame, audit_log: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return landed files already recorded in the audit log, with their run count and first and last load times."""
    landed_files = batch.groupBy(c.FILE_NAME).agg(F.count("*").alias("landed_rows"))
    logged_files = (
        audit_log.filter(F.col("table_name") == spec.table)
        .groupBy(F.col("dest_file_name").alias(c.FILE_NAME))
        .agg(
            F.countDistinct("batch_id").alias("earlier_runs"),
            F.min(c.INSERTED_AT).alias("first_logged_dt"),
            F.max(c.INSERTED_AT).alias("last_logged_dt"),
        )
    )
    return landed_files.join(logged_files, c.FILE_NAME)


def measure_distribution_skew(
    df: DataFrame, candidate_cols: Sequence[str]
) -> DataFrame:
    """Measure the data skew of each candidate distribution column in a single scan."""
    column_name = F.coalesce(
        *[F.when(F.grouping(candidate) == 0, candidate) for candidate in candidate_cols]
    )
    value_counts = df.groupingSets(
        [[candidate] for candidate in candidate_cols], *candidate_cols
    ).agg(column_name.alias("column_name"), F.count("*").alias("_rows"))
    is_null = F.least(
        F.lit(True), *[F.isnull(candidate) for candidate in candidate_cols]
    )
    return (
        value_counts.groupBy("column_name")
        .agg(
            F.sum("_rows").alias("total_rows"),
            F.count("*").alias("distinct_values"),
            total("_rows", is_null).alias("null_rows"),
            F.max("_rows").alias("top_value_rows"),
        )
        .withColumn("top_share", F.col("top_value_rows") / F.col("total_rows"))
    )
