"""The history schema: the landing table's payload and lineage columns, followed by the control columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from everwas import columns as c
from everwas.errors import SchemaMismatchError
from everwas.spec import HistorySpec


@dataclass(frozen=True)
class SchemaDrift:
    """Schema differences between a landing table and its history, as lists of column names."""

    added: list[str]
    missing: list[str]
    retyped: list[str]

    def __bool__(self) -> bool:
        return bool(self.added or self.missing or self.retyped)

    def __str__(self) -> str:
        return "; ".join(
            f"{drift_type} columns: {', '.join(names)}"
            for drift_type, names in vars(self).items()
            if names
        )


def detect_schema_drift(
    batch: DataFrame, history: DataFrame, spec: HistorySpec
) -> SchemaDrift:
    """Compare column names and data types, ignoring column order and nullability."""
    batch_types = dict(batch.dtypes)
    history_types = dict(history.dtypes)
    data_cols = [name for name in history_types if name not in c.CONTROL_COLUMNS]
    required_cols = dict.fromkeys(
        [*data_cols, *spec.key, spec.token, *c.LINEAGE_COLUMNS, c.EXTRACT_RUN]
    )
    return SchemaDrift(
        added=[
            name
            for name in batch_types
            if name not in history_types and name != c.EXTRACT_RUN
        ],
        missing=[name for name in required_cols if name not in batch_types]
        + [name for name in c.CONTROL_COLUMNS if name not in history_types],
        retyped=[
            name
            for name, dtype in (batch_types | c.CONTROL_COLUMNS).items()
            if history_types.get(name, dtype) != dtype
        ],
    )


def create_empty_history(batch: DataFrame, spec: HistorySpec) -> DataFrame:
    """Create an empty history with a schema derived from `batch`."""
    control_cols = [
        F.lit(None).cast(dtype).alias(name) for name, dtype in c.CONTROL_COLUMNS.items()
    ]
    return batch.select(
        *spec.payload(batch.columns), *c.LINEAGE_COLUMNS, *control_cols
    ).limit(0)


def validate_added_columns(
    batch: DataFrame, history: DataFrame, spec: HistorySpec, allow_new_columns: bool
) -> StructType:
    """Return the batch columns that the history lacks. New columns are an error unless `allow_new_columns` is set.

    Missing columns and type changes are always rejected, since loading them would lose or alter values.
    """
    drift = detect_schema_drift(batch, history, spec)
    if drift.missing or drift.retyped or (drift.added and not allow_new_columns):
        raise SchemaMismatchError(
            f"{spec.landing_table} does not fit {spec.history_table}: {drift}"
        )
    return StructType([batch.schema[name] for name in drift.added])
