"""Predict which current versions will close soon, to distinguish volatile records from stable ones.

The model is a hierarchy of change rates. Records are grouped by state, then by version age, then by
number of recent changes. Each group's rate is shrunk towards its parent group's rate, so a group with
few records cannot perform much worse than the baseline rate for its state.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.times import timestamp_ntz_lit
from everwas.functions.versions import is_valid_at
from everwas.plans.scratch import checkpoint_to_parquet
from everwas.plans.skew import skew_join
from everwas.spec import HistorySpec

# Weight of the prior (the parent group's rate), as a pseudo-count of records.
_PRIOR_RECORDS = 50
# Ages and recent change counts are bucketed into log2 bands, capped at this value.
_MAX_BAND = 6
# Lookback period for recent changes, in horizons.
_RECENT_HORIZONS = 3


def predict_record_changes(
    history: DataFrame,
    spec: HistorySpec,
    state_column: str,
    cutoff: datetime,
    horizon: timedelta = timedelta(days=7),
) -> DataFrame:
    """For each record valid at `cutoff`, predict the `change_probability` that its version ends within the horizon.

    Rates are fitted on the records as of one horizon earlier, whose outcomes were known by the cutoff.
    `baseline_probability` is the state's overall rate in that training set, and `changed` is the actual outcome.
    """
    rates = checkpoint_to_parquet(
        _fit_rates(
            _build_examples(history, spec, state_column, cutoff - horizon, horizon)
        )
    )
    baseline = F.coalesce("_state_rate", F.lit(0.0))
    prediction = F.coalesce(
        F.try_element_at("_by_cell", "_cell"),
        F.try_element_at("_by_age", "_age"),
        baseline,
    )
    return skew_join(
        _build_examples(history, spec, state_column, cutoff, horizon), rates, ["_state"]
    ).select(
        *spec.key,
        "changed",
        baseline.alias("baseline_probability"),
        prediction.alias("change_probability"),
    )


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean squared error (Brier score) of the model and the baseline."""
    return predictions.selectExpr(
        "count(*) AS rows",
        "avg(pow(change_probability - INT(changed), 2)) AS model_error",
        "avg(pow(baseline_probability - INT(changed), 2)) AS baseline_error",
    )


def _build_examples(
    history: DataFrame,
    spec: HistorySpec,
    state_column: str,
    cutoff: datetime,
    horizon: timedelta,
) -> DataFrame:
    """Build one example per record valid at the cutoff. Only the `changed` label uses data from after the cutoff."""
    valid_version = F.max_by(
        F.struct(state_column, c.VALID_FROM, c.VALID_TO),
        F.when(is_valid_at(cutoff), F.col(c.VALID_FROM)),
    )
    recent_changes = F.count_if(
        F.col(c.VALID_FROM) > timestamp_ntz_lit(cutoff - _RECENT_HORIZONS * horizon)
    )
    version = F.col("_version")
    age_band = _log2_band(
        F.datediff(F.lit(cutoff.date()), F.to_date(version[c.VALID_FROM]))
    )
    return (
        history.filter(F.col(c.VALID_FROM) <= timestamp_ntz_lit(cutoff))
        .groupBy(*spec.key)
        .agg(valid_version.alias("_version"), recent_changes.alias("_recent"))
        .filter(version.isNotNull())
        .select(
            *spec.key,
            (version[c.VALID_TO] < timestamp_ntz_lit(cutoff + horizon)).alias(
                "changed"
            ),
            # Wrap the state in a struct to make the join null-safe.
            F.struct(version[state_column].alias("value")).alias("_state"),
            age_band.alias("_age"),
            (age_band * (_MAX_BAND + 1) + _log2_band(F.col("_recent"))).alias("_cell"),
        )
    )


def _fit_rates(examples: DataFrame) -> DataFrame:
    """Return one row per state with its change rate and maps of smoothed rates by age band and by cell."""
    counts = examples.groupBy("_state", "_age", "_cell").agg(
        F.count("*").alias("_records"), F.count_if("changed").alias("_changed")
    )

    def estimate_rate(group_columns: list[str], prior: Column, weight: int) -> Column:
        window = Window.partitionBy(*group_columns)
        return (F.sum("_changed").over(window) + weight * prior) / (
            F.sum("_records").over(window) + weight
        )

    return (
        counts.withColumn("_state_rate", estimate_rate(["_state"], F.lit(0), 0))
        .withColumn(
            "_age_rate",
            estimate_rate(["_state", "_age"], F.col("_state_rate"), _PRIOR_RECORDS),
        )
        .withColumn(
            "_cell_rate",
            estimate_rate(
                ["_state", "_age", "_cell"], F.col("_age_rate"), _PRIOR_RECORDS
            ),
        )
        .groupBy("_state", "_state_rate")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("_age", "_age_rate"))).alias(
                "_by_age"
            ),
            F.map_from_entries(F.collect_list(F.struct("_cell", "_cell_rate"))).alias(
                "_by_cell"
            ),
        )
    )


def _log2_band(count: Column) -> Column:
    return F.least(F.floor(F.log2(count + 1)), F.lit(_MAX_BAND))
