"""Engagement segmentation and retention prediction models built on the user features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.clustering import (
    DECIMAL_PLACES,
    fit_centroids,
    nearest_centroid,
)
from tallyhouse.plans.telemetry.metrics import active_days
from tallyhouse.sources.scratch import truncate_lineage

NUM_SEGMENTS = 4

# Users whose install day of month is divisible by this value are held out of training.
HOLDOUT_MODULUS = 5
# Minimal L2 regularisation to keep the coefficients finite when the classes are separable.
RIDGE_PENALTY = 1e-3
DEFAULT_SCORE = 0.5


def _feature_columns() -> dict[str, Column]:
    """Return the four feature expressions, log-transforming the two long-tailed ones."""
    return {
        "log_sessions": F.log1p("sessions_day1"),
        "log_time": F.log1p("time_day1"),
        "onboarded": F.col("ftue_completed_flag").cast("double"),
        "unlocked": F.col("toy_unlocked_flag").cast("double"),
    }


def user_segments(features: DataFrame) -> DataFrame:
    """Add a `segment` column to the user features, from 0 (least engaged) to 3 (most engaged).

    Segments are k-means clusters of the standardised features. K-means is initialised from the best
    grouping by two binary flags, so the final clustering cost is no higher than that of any such
    grouping.
    """
    features = truncate_lineage(features)
    feature_cols = list(_feature_columns().values())
    stddevs = features.agg(
        *[F.round(F.stddev_pop(col), DECIMAL_PLACES) for col in feature_cols]
    ).first()
    scaled_cols = [
        col / stddev if stddev else F.lit(0.0)
        for col, stddev in zip(feature_cols, stddevs)
    ]

    retained = (F.col("sessions_day1") > 0).cast("int")
    onboarded = F.col("ftue_completed_flag")
    unlocked = F.col("toy_unlocked_flag")
    initial_assignments = [
        2 * onboarded + unlocked,
        2 * retained + onboarded,
        2 * retained + unlocked,
    ]
    centroids = fit_centroids(features, scaled_cols, initial_assignments, NUM_SEGMENTS)
    return features.withColumn("segment", nearest_centroid(scaled_cols, centroids))


def build_retention_labels(
    users: DataFrame, sessions: DataFrame, day: int = 7
) -> DataFrame:
    """Return each user's `holdout` flag and `retained` label for the given day since install."""
    retained_users = active_days(users, sessions).filter(
        F.col("day_since_install") == day
    )
    return users.join(
        retained_users.select("usr_id", "session_count"), "usr_id", "left"
    ).select(
        "usr_id",
        (F.dayofmonth("install_date") % HOLDOUT_MODULUS == 0).alias("holdout"),
        F.col("session_count").isNotNull().cast("int").alias("retained"),
    )


def predict_retention(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the predicted retention probability, `score`, to the output of `build_retention_labels`.

    Fits a logistic regression on the users outside the holdout set. Users with identical features
    and label are first aggregated into one weighted example, so training iterates over far fewer
    rows than there are users.
    """
    feature_cols = _feature_columns()
    examples = truncate_lineage(labels.join(features, "usr_id")).withColumns(
        feature_cols
    )
    train_df = truncate_lineage(
        examples.filter(~F.col("holdout")).groupBy(*feature_cols, "retained").count()
    )
    min_label, max_label = train_df.agg(F.min("retained"), F.max("retained")).first()
    if min_label == max_label:
        constant_score = DEFAULT_SCORE if min_label is None else float(min_label)
        return examples.select(*labels.columns, F.lit(constant_score).alias("score"))

    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    estimator = LogisticRegression(
        labelCol="retained", weightCol="count", regParam=RIDGE_PENALTY
    )
    model = estimator.fit(assembler.transform(train_df))
    return model.transform(assembler.transform(examples)).select(
        *labels.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )
