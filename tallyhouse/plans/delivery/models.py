"""Regression model for delivery duration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.operators.salting import salted_lookup
from tallyhouse.plans.delivery.cleaning import is_delivered
from tallyhouse.sources.scratch import truncate_lineage

# Runs picked up on a day of the month divisible by this are held out of training.
HOLDOUT_MODULUS = 5
# Candidate shrinkage strengths: each runner or hour gets a prior of this many minutes of runs
# whose actual duration equals the prediction.
PRIOR_MINUTES = (20, 60, 200, 600, 2_000)
# Minimum relative reduction in squared error required to apply an adjustment factor.
MIN_GAIN = 0.005


def estimate_durations(runs: DataFrame) -> DataFrame:
    """Return a `predicted_duration` for each delivered run with a distance and a pickup time.

    The prediction is a linear regression on distance, scaled by a per-runner pace factor and a
    per-hour traffic factor. The model is trained on non-`holdout` runs with a positive duration;
    predictions are null only if there are no such runs.
    """
    dataset = truncate_lineage(
        runs.filter(is_delivered() & all_not_null(["distance", "pickup_time"])).select(
            "order_id",
            "runner_id",
            "distance",
            "duration",
            (F.dayofmonth("pickup_time") % HOLDOUT_MODULUS == 0).alias("holdout"),
            F.hour("pickup_time").alias("hour"),
        )
    )
    baseline = dataset.withColumn(
        "predicted_duration", _fit_linear_regression(dataset.filter(_is_training_row()))
    )
    with_runner_totals = salted_lookup(
        baseline, _sum_durations_by_key(baseline, "runner_id"), ["runner_id"], "left"
    )
    runner_adjusted = _rescale_with_shrinkage(truncate_lineage(with_runner_totals))
    hourly_totals = F.broadcast(_sum_durations_by_key(runner_adjusted, "hour"))
    return _rescale_with_shrinkage(
        runner_adjusted.join(hourly_totals, "hour", "left")
    ).drop("hour")


def _is_training_row() -> Column:
    return ~F.col("holdout") & (F.col("duration") > 0)


def _fit_linear_regression(training: DataFrame) -> Column:
    """Fit duration on distance by least squares and return the prediction, clipped below at 0.

    The slope is 0 if all distances are equal.
    """
    slope, mean_distance, mean_duration = training.agg(
        F.regr_slope("duration", "distance"), F.avg("distance"), F.avg("duration")
    ).first()
    if mean_duration is None:
        return F.lit(None).cast("double")
    prediction = mean_duration + (slope or 0.0) * (F.col("distance") - mean_distance)
    return F.greatest(prediction, F.lit(0.0))


def _sum_durations_by_key(predictions: DataFrame, key: str) -> DataFrame:
    """Sum the actual (`real`) and predicted (`due`) minutes of the training rows per key."""
    sums = [F.sum("duration").alias("real"), F.sum("predicted_duration").alias("due")]
    return predictions.filter(_is_training_row()).groupBy(key).agg(*sums)


def _rescale_with_shrinkage(with_totals: DataFrame) -> DataFrame:
    """Scale each prediction by its key's ratio of `real` to `due` minutes, shrunk toward 1.

    The shrinkage strength is chosen by leave-one-out (LOO) cross-validation within each key.
    Predictions are unchanged unless the squared error improves by more than `MIN_GAIN`.
    """
    duration, prediction, actual_sum, predicted_sum = map(
        F.col, ["duration", "predicted_duration", "real", "due"]
    )
    loo_factors = [
        (actual_sum - duration + prior) / (predicted_sum - prediction + prior)
        for prior in PRIOR_MINUTES
    ]
    sse_exprs = [
        F.sum((prediction * factor - duration) ** 2) for factor in (1, *loo_factors)
    ]
    baseline_sse, *loo_sses = (
        with_totals.filter(_is_training_row() & actual_sum.isNotNull())
        .agg(*sse_exprs)
        .first()
    )
    if baseline_sse is not None and min(loo_sses) < (1 - MIN_GAIN) * baseline_sse:
        _, best_prior = min(zip(loo_sses, PRIOR_MINUTES))
        prediction *= F.coalesce(
            (actual_sum + best_prior) / (predicted_sum + best_prior), F.lit(1.0)
        )
    return with_totals.withColumn("predicted_duration", prediction).drop("real", "due")
