"""Tests for the ML models: holdout performance and the invariants that callers rely on."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.delivery import queries as delivery
from tallyhouse.plans.delivery import sql as delivery_sql
from tallyhouse.plans.delivery.cleaning import clean_runs
from tallyhouse.plans.delivery.models import estimate_durations
from tallyhouse.plans.telemetry import models, queries, sql
from tests.support import (
    assert_rows_equal,
    assert_results_equal,
    make_df,
    collect_rows,
    run_sql,
)

FEATURES_SCHEMA = (
    "usr_id string, sessions_day1 bigint, time_day1 bigint, ftue_completed_flag int, "
    "toy_unlocked_flag int"
)
FLAG_COLUMNS = ["ftue_completed_flag", "toy_unlocked_flag"]
LABELS_SCHEMA = "usr_id string, holdout boolean, retained int"


@pytest.mark.parametrize(
    "query",
    [queries.user_segments, queries.retention_model, delivery.delivery_duration_model],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert_rows_equal(query(spark, empty_dir), [])


@pytest.mark.parametrize("tables", ["small_dir", "large_dir", "messy_dir"])
def test_segments_are_deterministic_and_no_worse_than_flag_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    segments_df = queries.user_segments(spark, data_dir)
    assert_results_equal(
        segments_df.drop("segment"), run_sql(data_dir, sql.USER_FEATURES)
    )
    assert_results_equal(
        models.user_segments(segments_df.drop("segment").repartition(5)), segments_df
    )

    users = segments_df.toPandas()
    features = np.log1p(users[["sessions_day1", "time_day1"]]).join(users[FLAG_COLUMNS])
    features = (features / features.std(ddof=0)).replace(np.inf, 0).fillna(0)
    centroids = features.groupby(users.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.sum(axis=1).is_monotonic_increasing
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).all()
    baseline_residuals = features - features.groupby(
        [users[flag] for flag in FLAG_COLUMNS]
    ).transform("mean")
    assert (
        squared_distances.min(axis=1).sum()
        <= (baseline_residuals.to_numpy() ** 2).sum() + 1e-6
    )


@pytest.mark.parametrize("distinct", [1, 2, 3, 4, 5])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, distinct):
    rows = [(f"u{n}", 1, 10 * (n % distinct), 0, 1) for n in range(10)]
    segments = (
        models.user_segments(make_df(spark, FEATURES_SCHEMA, rows))
        .select("segment")
        .distinct()
    )
    assert_rows_equal(segments, [(n,) for n in range(min(distinct, 4))])


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_retention_scores_are_calibrated_and_meet_baseline_holdout_auc(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    features = run_sql(data_dir, sql.USER_FEATURES).to_pandas()
    users = queries.retention_model(spark, data_dir).toPandas().merge(features)
    train = users[~users.holdout]
    holdout = users[users.holdout]
    assert users.score.between(0, 1).all()
    assert train.score.mean() == pytest.approx(train.retained.mean(), abs=0.002)
    baseline_auc = roc_auc(holdout.sessions_day1, holdout.retained)
    assert roc_auc(holdout.score, holdout.retained) >= baseline_auc - 0.01


def test_retention_labels_match_reference_sql(spark, messy_dir):
    labels_sql = f"""
        SELECT usr_id, day(install_date) % 5 = 0 AS holdout, (usr_id IN (
            SELECT usr_id FROM ({sql.DAILY_ACTIVITY}) WHERE day_since_install = 7))::INT AS retained
        FROM ({sql.LOAD_USER_DIMENSION})"""
    scored_df = queries.retention_model(spark, messy_dir).where(
        F.col("score").between(0, 1)
    )
    assert_results_equal(scored_df.drop("score"), run_sql(messy_dir, labels_sql))


def test_holdout_labels_do_not_leak_into_scores(spark):
    features = make_df(
        spark, FEATURES_SCHEMA, [(f"u{n}", n % 4, n, n % 2, 0) for n in range(40)]
    )

    def predict_scores(holdout_label):
        labels = [
            (f"u{n}", n >= 30, holdout_label if n >= 30 else n % 2) for n in range(40)
        ]
        return models.predict_retention(
            features, make_df(spark, LABELS_SCHEMA, labels)
        ).drop("retained")

    assert_results_equal(predict_scores(0), predict_scores(1))


@pytest.mark.parametrize(
    ("holdout", "label", "score"), [(True, 1, 0.5), (False, 0, 0), (False, 1, 1)]
)
def test_scores_are_constant_for_empty_or_single_class_training_set(
    spark, holdout, label, score
):
    features = make_df(spark, FEATURES_SCHEMA, [("a", 1, 5, 0, 0), ("b", 0, 0, 1, 1)])
    labels = make_df(spark, LABELS_SCHEMA, [(user, holdout, label) for user in "ab"])
    assert_rows_equal(
        models.predict_retention(features, labels).select("score"), [(score,)] * 2
    )


def test_constant_features_predict_base_rate(spark):
    features = make_df(spark, FEATURES_SCHEMA, [(user, 0, 0, 0, 0) for user in "abcd"])
    labels = make_df(
        spark, LABELS_SCHEMA, [(user, False, int(user == "a")) for user in "abcd"]
    )
    scores = models.predict_retention(features, labels).select("score").distinct()
    assert collect_rows(scores) == [pytest.approx((0.25,))]


def error_ratio_to_linear_baseline(predictions_df):
    """Return the model's holdout RMSE divided by that of a linear regression on distance."""
    labelled = predictions_df.where("duration > 0").toPandas()
    train = labelled[~labelled.holdout]
    holdout = labelled[labelled.holdout]
    baseline = np.polyval(
        np.polyfit(train.distance, train.duration, 1), holdout.distance
    )

    def rmse(predictions):
        return np.sqrt(((predictions - holdout.duration) ** 2).mean())

    return rmse(holdout.predicted_duration) / rmse(baseline)


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_duration_model_beats_linear_baseline_on_holdout(spark, request, tables):
    predictions_df = delivery.delivery_duration_model(
        spark, request.getfixturevalue(tables)
    )
    assert error_ratio_to_linear_baseline(predictions_df) < 0.8


@pytest.mark.parametrize(("runners", "first_duration"), [(1500, 30), (40, 999_999_999)])
def test_duration_model_does_not_overfit_noise_or_outliers(
    spark, runners, first_duration
):
    rng = np.random.default_rng(5)
    distances = rng.integers(1, 20, 4000)
    durations = [first_duration, *(3 * distances + rng.integers(1, 30, 4000))[1:]]
    runs = [
        (
            n,
            int(rng.integers(runners)),
            f"2021-01-{1 + n % 28:02}",
            str(distance),
            str(duration),
        )
        for n, (distance, duration) in enumerate(zip(distances, durations))
    ]
    predictions_df = estimate_durations(
        clean_runs(make_df(spark, "runner_orders", runs))
    )
    assert error_ratio_to_linear_baseline(predictions_df) < 1.005


def test_every_delivered_run_has_finite_prediction(spark, messy_dir):
    expected_sql = f"""
        SELECT order_id, runner_id, distance, duration, day(pickup_time) % 5 = 0 AS holdout
        FROM ({delivery_sql.CLEAN_DELIVERIES})
        WHERE cancellation IS NULL AND distance IS NOT NULL AND pickup_time IS NOT NULL"""
    predictions_df = delivery.delivery_duration_model(spark, messy_dir)
    finite_df = predictions_df.where(F.col("predicted_duration").between(0, 1e300))
    assert_results_equal(
        finite_df.drop("predicted_duration"), run_sql(messy_dir, expected_sql)
    )


def test_holdout_durations_do_not_leak_into_predictions(spark):
    def predict_durations(*runs):
        predictions_df = estimate_durations(
            clean_runs(make_df(spark, "runner_orders", runs))
        )
        return predictions_df.select("order_id", "predicted_duration")

    train_run = (1, 7, "2021-01-04", "2", "10")
    for minutes in ("1", "500"):
        holdout_run = (2, None, "2021-01-05", "9", minutes)
        assert_rows_equal(predict_durations(train_run, holdout_run), [(1, 10), (2, 10)])
        assert_rows_equal(predict_durations(holdout_run), [(2, None)])
