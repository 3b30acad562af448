"""Synchronize a history table with a full extract when no delete log covers the source table."""

from pyspark.sql import DataFrame

from everwas.functions.versions import is_current
from everwas.jobs.load import Load
from everwas.operators.changes import cast_keys_to_match
from everwas.operators.full_extracts import find_missing_keys


class FullExtractLoad(Load):
    """An audited load whose landing table holds a full extract. Records missing from the extract are soft-deleted.

    Deletes and changes are published together, and any logged `deletes` are also applied.
    """

    def deleted_keys(self, history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        key_columns = self.spec.key
        missing_df = find_missing_keys(
            history_df.filter(is_current()), batch_df, self.spec
        ).select(*key_columns)
        logged_df = super().deleted_keys(history_df, batch_df)
        return (
            missing_df
            if logged_df is None
            else missing_df.union(
                cast_keys_to_match(logged_df, missing_df, key_columns)
            )
        )
