"""Infer unlogged deletes from keys that are missing from a full extract of the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.plans.scratch import checkpoint_to_parquet
from everwas.spec import HistorySpec


def find_missing_keys(
    existing: DataFrame, extract: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return keys of `existing` rows or versions missing from the extract, with `last_seen_dt` and `extract_dt`.

    An environment's extract time is its earliest file time. Keys seen at or after that time are excluded
    because they may be newer than the extract. Environments with no extracted rows are also excluded,
    so an empty extract never deletes records.
    """
    # Materialize so Spark knows how few environments there are and can avoid shuffling keys by environment.
    extract_start_times = checkpoint_to_parquet(
        extract.groupBy(c.ENVIRONMENT).agg(F.min(c.FILE_TIME).alias("extract_dt"))
    )
    observations = existing.select(
        *spec.key, c.FILE_TIME, F.lit(False).alias("_extracted")
    ).dropna(subset=spec.key)
    grouped_by_key = observations.union(
        extract.select(*spec.key, F.lit(None), F.lit(True))
    ).groupBy(*spec.key)
    key_summary = grouped_by_key.agg(
        F.max(c.FILE_TIME).alias("last_seen_dt"),
        F.bool_or("_extracted").alias("_extracted"),
    )
    delete_candidates = key_summary.filter("NOT _extracted").join(
        extract_start_times, c.ENVIRONMENT
    )
    return delete_candidates.filter("last_seen_dt < extract_dt").select(
        *spec.key, "last_seen_dt", "extract_dt"
    )
