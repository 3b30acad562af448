"""Load volume forecasting and anomaly detection per feed (one table from one environment).

A feed's volume is modelled as a linear trend multiplied by a weekday factor. The fit uses medians and clipped
values to stay robust to the spikes and drops it is meant to detect. Each fitted group has one row per
calendar day, regardless of the size of the audit log.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from everwas.functions.values import names_where
from everwas.operators.load_log import FEED_KEY, LABEL_COLUMNS, get_final_attempts
from everwas.plans.scratch import checkpoint

# Weight of the prior (weekday seasonality pooled across all feeds), in weeks of a feed's own data.
_WEEKDAY_PRIOR_WEEKS = 8
# The slope is shrunk towards zero, and gets half weight with this many days of data.
_MIN_TREND_DAYS = 5
# Before fitting the trend, daily volumes are clipped to between the median divided and multiplied by this factor.
_CLIP_SIGMAS = 2.0
# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745
# Minimum number of loads required to score a feed.
_MIN_LOADS = 7


def aggregate_daily_volumes(log: DataFrame) -> DataFrame:
    """Sum the rows loaded per feed and `load_date`, by label, excluding failed attempts."""
    min_exprs = [F.min(name).alias(name) for name in ("batch_id", "run_dt")]
    sum_exprs = [
        F.sum(name).alias(name) for name in (*LABEL_COLUMNS.values(), "total_rows")
    ]
    return (
        get_final_attempts(log.dropna(subset=FEED_KEY))
        .groupBy(*FEED_KEY, "load_date")
        .agg(*min_exprs, *sum_exprs)
    )


def fit_volume_model(volumes: DataFrame) -> DataFrame:
    """Return one row per feed with `mean_rows`, the trend (`level` at `mid_day`, `slope`) and `weekday_factors`."""
    daily_volumes = volumes.select(
        *FEED_KEY,
        "total_rows",
        F.unix_date("load_date").alias("_day"),
        F.weekday("load_date").alias("_weekday"),
    )
    median = F.median("_adjusted").over(Window.partitionBy(*FEED_KEY))
    slope_weight = F.count("*") / (F.count("*") + _MIN_TREND_DAYS)
    return (
        daily_volumes.join(_fit_weekday_factors(daily_volumes), FEED_KEY)
        .withColumn(
            "_adjusted", F.expr("greatest(total_rows, 0) / weekday_factors[_weekday]")
        )
        .withColumn(
            "_clipped",
            F.least(
                F.greatest("_adjusted", median / _CLIP_SIGMAS), median * _CLIP_SIGMAS
            ),
        )
        .groupBy(*FEED_KEY)
        .agg(
            F.avg("total_rows").alias("mean_rows"),
            F.avg("_clipped").alias("level"),
            F.avg("_day").alias("mid_day"),
            (
                F.coalesce(F.regr_slope("_clipped", "_day"), F.lit(0.0)) * slope_weight
            ).alias("slope"),
            F.first("weekday_factors").alias("weekday_factors"),
        )
    )


def _fit_weekday_factors(daily_volumes: DataFrame) -> DataFrame:
    """Fit seven weekday factors per feed (Monday first), shrinking its medians towards the mean across all feeds."""
    weekdays = range(7)
    log_volume = F.log1p(F.greatest("total_rows", F.lit(0)))
    lifts = daily_volumes.withColumn(
        "_lift", log_volume - F.median(log_volume).over(Window.partitionBy(*FEED_KEY))
    )
    feed_lifts = lifts.groupBy(*FEED_KEY).agg(
        F.array(
            *[F.expr(f"median(IF(_weekday = {day}, _lift, NULL))") for day in weekdays]
        ).alias("_lifts"),
        F.array(*[F.expr(f"count_if(_weekday = {day})") for day in weekdays]).alias(
            "_weeks"
        ),
    )
    pooled = feed_lifts.agg(
        F.array(*[F.expr(f"coalesce(avg(_lifts[{day}]), 0)") for day in weekdays])
    ).scalar()

    def smooth_factor(pooled_lift: Column, day: Column) -> Column:
        feed_lift = F.coalesce(F.get("_lifts", day), F.lit(0.0))
        weeks = F.get("_weeks", day)
        return F.exp(
            (feed_lift * weeks + pooled_lift * _WEEKDAY_PRIOR_WEEKS)
            / (weeks + _WEEKDAY_PRIOR_WEEKS)
        )

    return feed_lifts.withColumn("_pooled", pooled).select(
        *FEED_KEY, F.transform("_pooled", smooth_factor).alias("weekday_factors")
    )


def expected_rows(date_column: str) -> Column:
    """Return the expected volume on the date in `date_column`, for rows joined to the output of `fit_volume_model`."""
    trend = F.col("level") + F.col("slope") * (
        F.unix_date(date_column) - F.col("mid_day")
    )
    return F.greatest(trend, F.lit(0.0)) * F.get(
        "weekday_factors", F.weekday(date_column)
    )


def forecast_load_volume(
    log: DataFrame, train_start: date, train_end: date, horizon_days: int = 7
) -> DataFrame:
    """Fit on `train_start` through `train_end` only, and forecast `predicted_rows` per feed for the next `horizon_days`.

    `baseline_rows` is the training mean, and `actual_rows` is the logged volume for that date, if any.
    """
    volumes = checkpoint(
        aggregate_daily_volumes(log).select(*FEED_KEY, "load_date", "total_rows")
    )
    dates = F.explode(
        F.lit(
            [train_end + timedelta(days=offset + 1) for offset in range(horizon_days)]
        )
    )
    actual = volumes.toDF(*FEED_KEY, "forecast_date", "actual_rows")
    return (
        fit_volume_model(
            volumes.filter(F.col("load_date").between(train_start, train_end))
        )
        .withColumn("forecast_date", dates)
        .join(actual, [*FEED_KEY, "forecast_date"], "left")
        .select(
            *actual.columns,
            F.col("mean_rows").alias("baseline_rows"),
            expected_rows("forecast_date").alias("predicted_rows"),
        )
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and the baseline over the `rows` that have an actual volume."""
    return forecast.selectExpr(
        "count(actual_rows) AS rows",
        "avg(abs(predicted_rows - actual_rows)) AS model_error",
        "avg(abs(baseline_rows - actual_rows)) AS baseline_error",
    )


def flag_unusual_loads(log: DataFrame, threshold: float = 4.5) -> DataFrame:
    """Score each successful load per feed, and flag those that exceed `threshold` as anomalies.

    Scores are robust z-scores per feed, with the standard deviation floored at the sampling noise.
    `volume_score` is signed; `mix_score` is the largest increase in any label's share. `reasons` lists
    `volume_spike`, `volume_drop` and `many_<label column>`. A feed's initial load is a full extract, so
    it is excluded from both fitting and scoring.
    """
    feed_window = Window.partitionBy(*FEED_KEY)
    volumes = checkpoint(
        aggregate_daily_volumes(log).withColumn(
            "_routine", F.col("load_date") > F.min("load_date").over(feed_window)
        )
    )
    subsequent_loads = volumes.filter("_routine")
    labels = list(LABEL_COLUMNS.values())
    row_count = F.greatest("total_rows", F.lit(0))

    # Transform each metric to a scale with known sampling noise: log for volumes, arcsine square root for shares.
    metrics = {"_volume": F.log1p(row_count) - F.log1p("expected_rows")}
    noise_floor = {"_volume": 1 / F.sqrt(F.col("expected_rows") + 1)}
    for label in labels:
        metrics[f"_{label}"] = F.when(
            F.col(label).between(0, row_count),
            F.asin(F.sqrt(F.try_divide(label, row_count))),
        )
        noise_floor[f"_{label}"] = 0.5 / F.sqrt(row_count + 1)

    def compute_z_score(name: str) -> Column:
        robust_std = F.median(F.abs(name)).over(feed_window) / _MAD_PER_SIGMA
        return F.when(
            F.count("*").over(feed_window) >= _MIN_LOADS,
            F.col(name) / F.greatest(robust_std, noise_floor[name]),
        )

    scored = (
        subsequent_loads.join(fit_volume_model(subsequent_loads), FEED_KEY)
        .withColumn("expected_rows", expected_rows("load_date"))
        .withColumns(metrics)
        .withColumns(
            {name: F.col(name) - F.median(name).over(feed_window) for name in metrics}
        )
        .withColumns({name: compute_z_score(name) for name in metrics})
    )
    reasons = names_where(
        {
            "volume_spike": F.col("_volume") > threshold,
            "volume_drop": F.col("_volume") < -threshold,
            **{f"many_{label}": F.col(f"_{label}") > threshold for label in labels},
        }
    )
    return scored.unionByName(
        volumes.filter("NOT _routine"), allowMissingColumns=True
    ).select(
        "batch_id",
        *FEED_KEY,
        "run_dt",
        "total_rows",
        "expected_rows",
        *labels,
        F.col("_volume").alias("volume_score"),
        F.greatest(*[f"_{label}" for label in labels]).alias("mix_score"),
        (F.size(reasons) > 0).alias("is_unusual"),
        F.array_join(reasons, ",").alias("reasons"),
    )
